"""Compare two snapshots of a table, using null-safe equality and exact string comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    bool_or,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from tablewake.errors import DefinitionError
from tablewake.functions.columns import (
    DELETE,
    INSERT,
    MARKER,
    UPDATE,
    quote_identifiers,
    column,
    comparable,
    data_columns,
    hash_row,
    quote_identifier,
    require_columns,
    struct_of,
)
from tablewake.operators.schema import align_to_schema, merge_schemas

CHANGED_COLUMNS = "changed_columns"
OLD = "__old__"
NEW = "__new__"


def _align_schemas(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    old, new = (df.select(*quote_identifiers(data_columns(df))) for df in (old, new))
    schema = merge_schemas([new.schema, old.schema])
    return align_to_schema(old, schema), align_to_schema(new, schema)


def with_unique_key_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a lazy assertion that fails on duplicate keys. A join on the same keys reuses its shuffle and sort."""
    counted = df.withColumn(
        "__copies__", count("*").over(Window.partitionBy(*quote_identifiers(keys)))
    )
    error_message = f"rows cannot be compared by {list(keys)}, whose values repeat"
    return counted.filter(
        assert_true(col("__copies__") == 1, error_message).isNull()
    ).drop("__copies__")


def join_snapshots(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    how: str = "full",
    null_keys_match: bool = True,
) -> DataFrame:
    """Join snapshots into one row per key with ``__old__`` and ``__new__`` structs, null where the key is missing.

    Keys must be unique on both sides; use ``with_unique_key_check`` if the source does not enforce this.
    Disable ``null_keys_match`` if either side has no null keys, because a null-safe join cannot use bucketing.
    """
    if not keys:
        raise DefinitionError("rows can only be paired by a key")
    require_columns(new, keys, "key")
    old, new = _align_schemas(old, new)
    payload = struct_of([name for name in new.columns if name not in keys] or keys)
    left = old.select(
        *(column(key).alias(f"old_{i}") for i, key in enumerate(keys)),
        payload.alias(OLD),
    )
    right = new.select(
        *(column(key).alias(f"new_{i}") for i, key in enumerate(keys)),
        payload.alias(NEW),
    )
    join_condition = F.expr(
        " AND ".join(
            f"old_{i} {'<=>' if null_keys_match else '='} new_{i}"
            for i in range(len(keys))
        )
    )
    key_exprs = (
        f"coalesce(new_{i}, old_{i}) AS {quote_identifier(key)}"
        for i, key in enumerate(keys)
    )
    return left.join(right, join_condition, how).selectExpr(*key_exprs, OLD, NEW)


def _compared(
    pairs: DataFrame, names: Sequence[str] | None = None
) -> list[StructField]:
    payload_schema = pairs.schema[NEW].dataType
    return (
        list(payload_schema)
        if names is None
        else [payload_schema[name] for name in names]
    )


def _differs(field: StructField) -> str:
    return f"NOT ({comparable(field, OLD)} <=> {comparable(field, NEW)})"


def pair_marker(pairs: DataFrame, compare: Sequence[str] | None = None) -> Column:
    """Return the insert, update or delete marker for an old/new row pair, or null if the rows are equal."""
    is_changed = " OR ".join(map(_differs, _compared(pairs, compare))) or "false"
    return F.expr(
        f"CASE WHEN {OLD} IS NULL THEN {INSERT} WHEN {NEW} IS NULL THEN {DELETE} WHEN {is_changed} THEN {UPDATE} END"
    )


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    explain: bool = False,
    null_keys_match: bool = True,
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old`` into ``new``, one per changed key.

    ``compare`` restricts which columns are compared. ``explain`` adds ``changed_columns``, the
    columns that differ in an update.
    """
    pairs = join_snapshots(old, new, keys, null_keys_match=null_keys_match)
    output_cols = [
        quote_identifier(name) if name in keys else f"{NEW}.{quote_identifier(name)}"
        for name in data_columns(new)
    ]
    if explain:
        is_update = col(MARKER) == UPDATE
        changed_cols = (
            when(is_update & F.expr(_differs(field)), field.name)
            for field in _compared(pairs, compare)
        )
        output_cols.append(array_compact(array(*changed_cols)).alias(CHANGED_COLUMNS))
    marked = pairs.withColumn(MARKER, pair_marker(pairs, compare))
    return marked.filter(f"{MARKER} IS NOT NULL").select(*output_cols, MARKER)


def find_new_or_changed_rows(
    candidates: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the candidate rows whose key is missing from the table or whose values have changed."""
    output_cols = quote_identifiers(data_columns(candidates))
    table, candidates = _align_schemas(table, candidates)
    existing_rows = table.select(struct_of(table.columns).alias(OLD))
    join_condition = " AND ".join(
        f"{comparable(field)} {'=' if field.name in keys else '<=>'} {comparable(field, OLD)}"
        for field in candidates.schema
    )
    return candidates.join(existing_rows, F.expr(join_condition), "left_anti").select(
        *output_cols
    )


def to_change_images(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert row pairs to a change feed whose ``change_type`` is insert, delete, update_before or update_after."""
    images = f"""inline(CASE {MARKER}
        WHEN {INSERT} THEN array(struct('insert' AS change_type, {NEW} AS image))
        WHEN {DELETE} THEN array(struct('delete' AS change_type, {OLD} AS image))
        WHEN {UPDATE} THEN array(struct('update_before' AS change_type, {OLD} AS image),
                                 struct('update_after' AS change_type, {NEW} AS image)) END)"""
    payload_cols = [
        f"image.{quote_identifier(field.name)}"
        for field in _compared(pairs)
        if field.name not in keys
    ]
    feed = pairs.withColumn(MARKER, pair_marker(pairs)).selectExpr(
        *quote_identifiers(keys), images
    )
    return feed.select(*quote_identifiers(keys), *payload_cols, "change_type")


def profile_column_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str], stamp: str
) -> DataFrame:
    """Count changes per ``column_name`` for the keys present in both snapshots.

    ``n_unstamped`` counts changes that did not update the ``stamp`` column, which a timestamp sync would miss.
    All columns are counted in one pass, and the single row of counts is unpivoted afterwards.
    """
    pairs = join_snapshots(old, new, keys, "inner")
    timestamp_changed = _differs(*_compared(pairs, [stamp]))

    def count_changes(field: StructField) -> Column:
        before, after = (
            f"{side}.{quote_identifier(field.name)}" for side in (OLD, NEW)
        )
        conditions = {
            "n_compared": "true",
            "n_changed": _differs(field),
            "n_to_null": f"{before} IS NOT NULL AND {after} IS NULL",
            "n_from_null": f"{before} IS NULL AND {after} IS NOT NULL",
            "n_unstamped": f"{_differs(field)} AND NOT ({timestamp_changed})",
        }
        count_exprs = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
        return struct(lit(field.name).alias("column_name"), *count_exprs)

    profile = array(
        *(count_changes(field) for field in _compared(pairs) if field.name != stamp)
    )
    return pairs.agg(profile.alias("profile")).select(inline("profile"))


def union_source_and_replica(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Union both sides on a merged schema. The last column, ``__source__``, is true for source rows."""
    replica, source = _align_schemas(replica, source)
    return source.withColumn("__source__", lit(True)).union(
        replica.withColumn("__source__", lit(False))
    )


def diff_keyless(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return each distinct row whose ``source_copies`` and ``replica_copies`` counts differ.

    Both sides are counted in one aggregation, so duplicate rows are partially aggregated before the shuffle.
    """
    combined = union_source_and_replica(source, replica)
    row_counts = combined.groupBy(*quote_identifiers(combined.columns[:-1])).agg(
        F.expr("count_if(__source__) AS source_copies"),
        F.expr("count_if(NOT __source__) AS replica_copies"),
    )
    return row_counts.filter("source_copies != replica_copies")


def reconcile_totals(
    source: DataFrame,
    replica: DataFrame,
    group_by: Mapping[str, Column],
    amount_col: str,
) -> DataFrame:
    """Return both sides' control totals per group, and whether the counts and sums match (``agrees``)."""
    groups = union_source_and_replica(source, replica).groupBy(
        *(expr.alias(name) for name, expr in group_by.items())
    )
    totals = groups.agg(
        F.expr("count_if(__source__) AS source_rows"),
        F.expr("count_if(NOT __source__) AS replica_rows"),
        F.expr(
            f"coalesce(sum({quote_identifier(amount_col)}) FILTER (WHERE __source__), 0) AS source_amount"
        ),
        F.expr(
            f"coalesce(sum({quote_identifier(amount_col)}) FILTER (WHERE NOT __source__), 0) AS replica_amount"
        ),
    )
    return totals.withColumn(
        "agrees",
        F.expr("source_rows = replica_rows AND source_amount = replica_amount"),
    )


def _floor_div(value: str, divisor: str | int) -> str:
    """Build SQL for integer division that also rounds negative values down, without casting to double."""
    return f"({value} DIV {divisor} - IF({value} % {divisor} < 0, 1, 0))"


def find_drift_ranges(
    source: DataFrame, replica: DataFrame, key: str, widths: Sequence[int]
) -> DataFrame:
    """Return the integer key ranges in which source and replica differ, at each width, with their row counts.

    Range ``range_no`` covers the keys from ``range_no * range_width`` up to the next range. This is a
    checksum tree built bottom-up: one scan aggregates the narrowest ranges to counts and a sum of row
    hashes, and a wider range differs if any range inside it does. Only aggregates are shuffled, and a
    mismatched leaf is missed only if its 64-bit hashes collide.
    """
    leaf_width = min(widths)
    if any(width % leaf_width for width in widths):
        raise ValueError(
            f"every width must be a multiple of the smallest, {leaf_width}"
        )
    combined = union_source_and_replica(source, replica)
    hashed = combined.select(
        F.expr(_floor_div(quote_identifier(key), leaf_width)).alias("leaf_no"),
        F.expr("IF(__source__, 1, -1) AS side"),
        hash_row(combined.schema[:-1]).alias("row_hash"),
    )
    # Sum the low and high 32 bits of the hash separately to avoid overflow.
    checksum_mismatch = "sum(side * (row_hash & 4294967295)) != 0 OR sum(side * shiftright(row_hash, 32)) != 0"
    leaves = hashed.groupBy("leaf_no").agg(
        F.expr("count_if(side < 0) AS replica_rows"),
        F.expr("count_if(side > 0) AS source_rows"),
        F.expr(f"sum(side) != 0 OR {checksum_mismatch} AS differs"),
    )
    levels = leaves.withColumn("range_width", explode(lit(sorted(set(widths)))))
    return (
        levels.filter(f"differs OR range_width > {leaf_width}")
        .groupBy(
            "range_width",
            F.expr(_floor_div("leaf_no", f"(range_width DIV {leaf_width})")).alias(
                "range_no"
            ),
        )
        .agg(
            F.sum("replica_rows").alias("replica_rows"),
            F.sum("source_rows").alias("source_rows"),
            bool_or("differs").alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )
