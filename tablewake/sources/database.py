"""Source systems: Spark tables and DataFrames, or a relational database accessed over JDBC."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tablewake.functions.columns import INSERT, MARKER, UPDATE, quote_identifier
from tablewake.sources.ranges import (
    ByKey,
    Partitioning,
    Split,
    even_cuts,
    range_predicates,
)

logger = logging.getLogger(__name__)

# Takes column names and returns a single row with the maximum of each column.
MaxValuesFn = Callable[[Sequence[str]], DataFrame]

_SPLITTABLE_TYPES = (
    IntegralType,
    DecimalType,
    DateType,
    TimestampNTZType,
    StringType,
    BinaryType,
)
# Standard SQL templates for string literals, binary literals and fetching the row at an offset, with dialect overrides.
_STANDARD_SQL = {
    "text": "'{}'",
    "backslash": "\\",
    "binary": "X'{}'",
    "row": "OFFSET {} ROWS FETCH NEXT 1 ROWS ONLY",
}
_DIALECT_OVERRIDES = {
    "sqlserver": {"text": "N'{}'", "binary": "0x{}"},
    "postgresql": {"binary": "decode('{}', 'hex')"},
    "oracle": {"binary": "HEXTORAW('{}')"},
    "mysql": {"backslash": "\\\\", "row": "LIMIT 1 OFFSET {}"},
    "mariadb": {"backslash": "\\\\", "row": "LIMIT 1 OFFSET {}"},
}


class Source(Protocol):
    """A source system. ``relation``, ``identifier`` and ``literal`` render tables, columns and values in its SQL."""

    def relation(self, name: str) -> str: ...

    def identifier(self, name: str) -> str: ...

    def literal(self, value: int | bytes) -> str: ...

    def table(
        self, spark: SparkSession, name: str, split: Split = ByKey()
    ) -> DataFrame: ...

    def query(
        self, spark: SparkSession, sql: str, split: Split = ByKey()
    ) -> DataFrame: ...

    def maxima(self, spark: SparkSession, sql: str) -> MaxValuesFn | None:
        """Return a function that pushes MAX aggregates down to the source, or ``None`` to compute them in Spark."""


@dataclass(frozen=True)
class SparkSource:
    """A source that resolves table names against the given DataFrames, falling back to the session catalog.

    Spark partitions these scans itself, so a ``Split`` has no effect.
    """

    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def relation(self, name: str) -> str:
        parts = [name] if name in self.tables else name.split(".")
        return ".".join(
            part if part.isascii() and part.isidentifier() else quote_identifier(part)
            for part in parts
        )

    def identifier(self, name: str) -> str:
        return quote_identifier(name)

    def literal(self, value: int | bytes) -> str:
        return f"X'{value.hex()}'" if isinstance(value, bytes) else f"{value:d}"

    def maxima(self, spark: SparkSession, sql: str) -> None:
        return None

    def table(
        self, spark: SparkSession, name: str, split: Split = ByKey()
    ) -> DataFrame:
        return (
            self.tables[name]
            if name in self.tables
            else spark.table(self.relation(name))
        )

    def query(self, spark: SparkSession, sql: str, split: Split = ByKey()) -> DataFrame:
        # CTEs scope the names to this query, so concurrent syncs cannot see each other's tables.
        # Wrapping the SQL in a subquery also prevents it from running a command.
        dfs = {
            f"table_{n}": df.alias(name)
            for n, (name, df) in enumerate(self.tables.items())
        }
        ctes = ", ".join(
            f"{quote_identifier(name)} AS (TABLE {{{param}}})"
            for name, param in zip(self.tables, dfs)
        )
        select = f"SELECT * FROM {_subquery(sql)}"
        if not dfs:
            return spark.sql(select)
        return spark.sql(
            f"WITH {ctes} {select.replace('{', '{{').replace('}', '}}')}", **dfs
        )


@dataclass(frozen=True)
class JdbcSource:
    """A relational database read over JDBC. Queries use its SQL dialect, and filters are pushed down.

    ``options`` are Spark JDBC reader options, such as ``user`` and ``password``. Unqualified table names
    are resolved in ``schema``. Unless a read specifies its own ``Partitioning``, it is split into
    roughly ``ranges`` partitions; see ``ByKey``.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    ranges: int = 8
    identifier_quote: str = '"'

    def spelled(self, template_key: str, *values: object) -> str:
        return (_STANDARD_SQL | _DIALECT_OVERRIDES.get(self.url.split(":")[1], {}))[
            template_key
        ].format(*values)

    def identifier(self, name: str) -> str:
        quote = self.identifier_quote
        return quote + name.replace(quote, quote * 2) + quote

    def relation(self, name: str) -> str:
        parts = (
            [self.schema, name] if self.schema and "." not in name else name.split(".")
        )
        return ".".join(map(self.identifier, parts))

    def literal(self, value: int | Decimal | date | str | bytes) -> str:
        match value:
            case str():
                return self.spelled(
                    "text",
                    value.replace("\\", self.spelled("backslash")).replace("'", "''"),
                )
            case bytes() | bytearray():
                return self.spelled("binary", value.hex())
            case datetime():
                return f"{{ts '{value.isoformat(' ', 'seconds')}'}}"
            case date():
                return f"{{d '{value}'}}"
        return f"{Decimal(value):f}"

    def table(
        self, spark: SparkSession, name: str, split: Split = ByKey()
    ) -> DataFrame:
        return _Relation(self, spark, self.relation(name)).scan(split)

    def query(self, spark: SparkSession, sql: str, split: Split = ByKey()) -> DataFrame:
        return _Relation(self, spark, _subquery(sql)).scan(split)

    def maxima(self, spark: SparkSession, sql: str) -> MaxValuesFn:
        def query_max_values(columns: Sequence[str]) -> DataFrame:
            max_exprs = ", ".join(
                f"MAX({name}) AS {name}"
                for name in map(self.identifier, dict.fromkeys(columns))
            )
            return self.query(spark, f"SELECT {max_exprs} FROM {_subquery(sql)}", None)

        return query_max_values


@dataclass(frozen=True)
class _Relation:
    """A database table or subquery, with helper queries that find its partition boundaries."""

    source: JdbcSource
    spark: SparkSession
    text: str

    def _read(self, predicates: list[str] | None = None) -> DataFrame:
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.source.options,
        }
        return self.spark.read.jdbc(
            self.source.url,
            self.text,
            predicates=predicates or None,
            properties=options,
        )

    def _ask(self, select_list: str, where: str) -> Row | None:
        return self.source.query(
            self.spark, f"SELECT {select_list} FROM {self.text} WHERE {where}", None
        ).first()

    def scan(self, split: Split) -> DataFrame:
        if isinstance(split, Partitioning):
            return self._read(self._stated_ranges(split))
        df = self._read()
        return (
            df
            if split is None or self.source.ranges == 1
            else self._read(self._key_ranges(split, df.schema))
        )

    def _stated_ranges(self, split: Partitioning, where: str = "1 = 1") -> list[str]:
        column = self.source.identifier(split.column)
        bounds = split.cuts
        if bounds is None:
            bounds = even_cuts(
                *self._ask(
                    f"MIN({column}) AS low_end, MAX({column}) AS high_end", where
                ),
                split.ranges,
            )
        subranges = self._stated_ranges(split.then_by) if split.then_by else ()
        return range_predicates(column, sorted(map(int, bounds)), lambda _: subranges)

    def _key_ranges(self, split: ByKey, schema: StructType) -> list[str]:
        source = self.source
        types = {column.name: column.dataType for column in schema}
        timestamp_cols = [
            source.identifier(name)
            for name in split.stamps
            if split.since and name in types
        ]
        where = f"({' OR '.join(f'{name} >= {source.literal(split.since)}' for name in timestamp_cols) or '1 = 1'})"
        integer_cols = [name for name in types if isinstance(types[name], IntegralType)]
        if len(split.keys) == 1 and split.keys[0] in integer_cols:
            return self._stated_ranges(
                Partitioning(split.keys[0], source.ranges), where
            )
        candidates = split.keys or dict.fromkeys([*integer_cols, *types])
        split_cols = [
            source.identifier(name)
            for name in candidates
            if isinstance(types.get(name), _SPLITTABLE_TYPES)
        ]
        return self._ranges_of_size(
            self._count(where) // source.ranges + 1, split_cols, where
        )

    def _count(self, where: str) -> int:
        # In some databases COUNT overflows at 32 bits.
        return int(self._ask("SUM(CAST(1 AS DECIMAL(19))) AS n_rows", where)[0] or 0)

    def _ranges_of_size(
        self, size: int, columns: Sequence[str], where: str
    ) -> list[str]:
        if not columns:
            return []

        def get_subranges(predicate: str) -> list[str]:
            clause = f"{where} AND {predicate}"
            return (
                self._ranges_of_size(size, columns[1:], clause)
                if columns[1:] and self._count(clause) > size
                else []
            )

        try:
            bounds = self._cuts(size, columns[0], where)
        except (Py4JJavaError, PySparkException):
            # Spark reports unsortable LOB columns as plain strings. Connection errors will resurface in the scan.
            logger.warning(
                "the database did not order by %s, so rows are not divided by it",
                columns[0],
            )
            return self._ranges_of_size(size, columns[1:], where)
        return range_predicates(columns[0], bounds, get_subranges)

    def _cuts(self, size: int, column: str, where: str) -> list[str]:
        """Find partition bounds by keyset pagination, so they ascend in any collation, even with concurrent writes."""
        bounds = []
        seek_condition = "IS NOT NULL"
        max_bounds = 2 * self.source.ranges
        pagination = f"ORDER BY {column} {self.source.spelled('row', size)}"
        while len(bounds) < max_bounds and (
            row := self._ask(
                column, f"{where} AND {column} {seek_condition} {pagination}"
            )
        ):
            bound = self.source.literal(row[0])
            seek_condition = f"> {bound}" if bound in bounds else f">= {bound}"
            bounds.append(bound)
        return bounds


def _subquery(sql: str) -> str:
    return f"(\n{sql.strip().removesuffix(';')}\n) base_query"


def build_marker_query(source: Source, base_query: str, condition: str) -> str:
    """Add a source-side marker column to the query: update where ``condition`` is true, otherwise insert."""
    marker = f"CASE WHEN (\n{condition}\n) THEN {UPDATE} ELSE {INSERT} END"
    return f"SELECT base_query.*, {marker} AS {source.identifier(MARKER)} FROM {_subquery(base_query)}"


def scan_table(
    spark: SparkSession, source: Source, table: str, split: Split = ByKey()
) -> DataFrame:
    """Read all rows and columns of a source table, preserving the source types."""
    return source.table(spark, table, split)


def scan_query(
    spark: SparkSession, source: Source, base_query: str, split: Split = ByKey()
) -> DataFrame:
    """Read the result of a source query, which can be mirrored like any table."""
    return source.query(spark, base_query, split)
