"""Column expressions. All use Spark built-in functions, so rows never leave the JVM."""
