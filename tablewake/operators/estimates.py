"""Low-cost estimates for planning loads and merges, using sketches or hashes to avoid shuffling full rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    to_json,
    xxhash64,
)

from tablewake.functions.columns import (
    SEQ,
    quote_identifiers,
    column,
    hash_row,
    quote_identifier,
    struct_of,
)
from tablewake.functions.stamps import seconds_between
from tablewake.operators.batch_history import running_aggregate
from tablewake.operators.compare import union_source_and_replica
from tablewake.operators.skew import with_range_no
from tablewake.session import get_parallelism

# Preserve microsecond precision for timestamps in key columns.
_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def estimate_changed_key_counts(
    changes: DataFrame, keys: Sequence[str], precision: int = 15
) -> DataFrame:
    """Return ``n_rows`` for each batch, with approximate per-batch and cumulative distinct key counts.

    Each batch is reduced to a HyperLogLog sketch, and the cumulative count merges those sketches. The
    standard error is about ``1.04 / sqrt(2 ** precision)``, which is 0.6% by default.
    """
    sketch = hll_sketch_agg(xxhash64(*quote_identifiers(keys)), precision)
    sketches = changes.groupBy(SEQ).agg(
        count("*").alias("n_rows"), sketch.alias("sketch")
    )
    return sketches.select(
        SEQ,
        "n_rows",
        hll_sketch_estimate("sketch").alias("approx_keys"),
        hll_sketch_estimate(running_aggregate(hll_union_agg("sketch"))).alias(
            "approx_keys_so_far"
        ),
    )


def estimate_replication_lag(
    changes: DataFrame,
    changed_at_col: str,
    landed_at_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 2000,
) -> DataFrame:
    """Return each batch's change-to-landing lag in seconds: the exact ``max_lag`` and the named approximate quantiles.

    A quantile's rank error is at most ``n_rows / accuracy``. Rows missing either timestamp are excluded.
    """
    lags = changes.select(
        SEQ, seconds_between(column(changed_at_col), column(landed_at_col)).alias("lag")
    ).dropna()
    summary = lags.groupBy(SEQ).agg(
        count("*").alias("n_rows"),
        F.max("lag").alias("max_lag"),
        percentile_approx("lag", list(quantiles.values()), accuracy).alias("quantiles"),
    )
    return summary.select(
        SEQ,
        "n_rows",
        "max_lag",
        *(get("quantiles", i).alias(q) for i, q in enumerate(quantiles)),
    )


def find_frequent_keys(
    changes: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return keys that account for at least ``min_share`` of all rows, with ``approx_changes`` and ``total_changes``.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the total, and
    ``m`` is chosen to keep that below a quarter of ``min_share``. So no frequent key is missed, and no
    key with less than half that share is reported. Sketches are merged in two stages for parallelism.
    """
    num_counters = math.ceil(16 / min_share)
    share_threshold = 0.75 * min_share
    items = changes.select(
        to_json(struct_of(keys), _EXACT_JSON).alias("item"),
        pmod(spark_partition_id(), lit(get_parallelism(changes.sparkSession))).alias(
            "merger"
        ),
    )
    partial_sketches = items.groupBy("merger").agg(
        expr(f"approx_top_k_accumulate(item, {num_counters}) AS sketch"),
        count("*").alias("n_rows"),
    )
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {math.ceil(2 / min_share)})"
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"{top_k} AS top"), F.sum("n_rows").alias("total_changes")
    )
    frequent_items = merged.select(inline("top"), "total_changes").filter(
        f"count >= {share_threshold} * total_changes"
    )
    key = from_json(
        "item", changes.select(*quote_identifiers(keys)).schema, _EXACT_JSON
    )
    decoded = frequent_items.select(
        key.alias("key"), col("count").alias("approx_changes"), "total_changes"
    )
    return decoded.select("key.*", "approx_changes", "total_changes")


def estimate_range_boundaries(
    df: DataFrame, key: str, num_ranges: int, sketch_size: int = 8192
) -> list[int]:
    """Split an integer column into ranges with similar row counts and return the upper bounds of all but the last.

    A KLL sketch preserves 64-bit values exactly, and its rank error is about 0.05% at the default size.
    """
    if num_ranges < 2:
        return []
    quantiles = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
    sketch = f"kll_sketch_agg_bigint(BIGINT({quote_identifier(key)}), {sketch_size})"
    boundaries = f"IF(count({quote_identifier(key)}) > 0, kll_sketch_get_quantile_bigint({sketch}, array({quantiles})), array())"
    return df.agg(expr(boundaries)).first()[0]


def extract_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return the non-empty ranges from ``estimate_range_boundaries``, numbered in key order.

    The output columns are ``range_no``, ``low``, ``high`` and ``n_rows``.
    """
    key_col = column(key)
    range_stats = (
        with_range_no(
            df.filter(key_col.isNotNull()),
            key_col,
            estimate_range_boundaries(df, key, num_ranges),
            "__range__",
        )
        .groupBy("__range__")
        .agg(
            F.min(key_col).alias("low"),
            F.max(key_col).alias("high"),
            count("*").alias("n_rows"),
        )
    )
    return range_stats.select(
        row_number().over(Window.orderBy("low")).alias("range_no"),
        "low",
        "high",
        "n_rows",
    )


def change_shares(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with both snapshots' row counts and the fractions of all keys inserted, updated and deleted.

    Every row is read, but only its key and a 64-bit hash are shuffled. An update is missed only on a hash collision.
    """
    combined = union_source_and_replica(new, old)
    hashed = combined.select(
        *quote_identifiers(keys),
        "__source__",
        hash_row(combined.schema[:-1]).alias("__hash__"),
    )
    key_stats = hashed.groupBy(*quote_identifiers(keys)).agg(
        expr("count_if(NOT __source__) AS __old__"),
        expr("count_if(__source__) AS __new__"),
        expr("min(__hash__) != max(__hash__) AS __differs__"),
    )
    share_conditions = {
        "inserted_share": "__old__ = 0",
        "updated_share": "__old__ > 0 AND __new__ > 0 AND __differs__",
        "deleted_share": "__new__ = 0",
    }
    return key_stats.selectExpr(
        "zeroifnull(sum(__old__)) AS old_rows",
        "zeroifnull(sum(__new__)) AS new_rows",
        *(
            f"zeroifnull(avg(INT({condition}))) AS {name}"
            for name, condition in share_conditions.items()
        ),
    )
