"""Prebuilt jobs that mirror a card issuer's database; ``jobs.tables`` describes their input.

Every job takes a session and the folder of the input tables, and returns its result as a DataFrame. Intermediate
output goes to a new folder under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module that
defines the expected results in plain DuckDB SQL, and the tests compare the two.
"""
