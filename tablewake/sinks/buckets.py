"""Parquet directories bucketed by key, so that joins and aggregations on the key avoid a shuffle.

Spark only supports bucketing through its catalog, so each read or write registers a temporary external table.
Dropping that table does not affect its files or any DataFrame created from it.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.types import StructType

from tablewake.functions.columns import quote_identifiers
from tablewake.sources.files import Location, escape_glob

# The largest power of two that Spark allows by default.
MAX_BUCKETS = 1 << 16
# Spark suffixes each bucket file name with the bucket ID, zero-padded to five digits.
_BUCKET_FILE = re.compile(r"part-.*_([0-9]{5})\.")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tablewake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def list_buckets(directory: Location) -> set[int]:
    return {
        int(match[1]) for match in map(_BUCKET_FILE.match, directory.names()) if match
    }


def build_bucket_glob(bucket_ids: Iterable[int]) -> str:
    """Build a glob matching the given buckets' files. IDs are grouped by prefix to keep matching fast."""
    by_prefix = groupby(
        (f"{bucket_id:05d}" for bucket_id in sorted(bucket_ids)),
        lambda padded_id: padded_id[:3],
    )
    alternatives = (
        f"{prefix}{{{','.join(padded_id[3:] for padded_id in group)}}}"
        for prefix, group in by_prefix
    )
    return f"part-*_{{{','.join(alternatives)}}}.*"


class Bucketing(NamedTuple):
    keys: list[str]
    n_buckets: int

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by key into one partition per bucket."""
        return df.repartition(self.n_buckets, *quote_identifiers(self.keys))

    def buckets_of(self, df: DataFrame) -> set[int]:
        bucket_id = pmod(F.hash(*quote_identifiers(self.keys)), lit(self.n_buckets))
        return set(df.agg(collect_set(bucket_id)).first()[0])

    def write(self, df: DataFrame, directory: Location) -> None:
        with _temporary_table(df.sparkSession) as table_name:
            writer = (
                self.dealt(df)
                .write.bucketBy(self.n_buckets, *self.keys)
                .sortBy(*self.keys)
            )
            # Spark reads the new table's directory once and must not interpret its path as a glob.
            writer.option("__globPaths__", False).saveAsTable(
                table_name, "parquet", path=directory.qualified()
            )

    def read(
        self, root: Location, patterns: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the files under ``root`` that match any of the glob patterns as a single bucketed relation."""
        location = f"{escape_glob(root.qualified())}/{{{','.join(patterns)}}}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(root.spark) as table_name:
            root.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet LOCATION '{escaped_location}'"
                f" CLUSTERED BY ({', '.join(quote_identifiers(self.keys))}) INTO {self.n_buckets} BUCKETS"
            )
            return root.spark.table(table_name)
