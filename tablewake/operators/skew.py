"""Window functions and lookup joins that stay parallel under data skew.

A window or shuffle join sends all rows of a key to one task. This module detects skewed keys from a small
sample and splits their rows into slices. The sample only determines the slice boundaries: every row is
processed, and the result does not depend on where the boundaries fall.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType

from tablewake.functions.columns import (
    quote_identifiers,
    order_keys_for_grouping,
    quote_identifier,
    struct_of,
)
from tablewake.session import computed_once, get_parallelism

# A key with fewer rows than this setting is never worth splitting.
MIN_SLICE_ROWS = "spark.tablewake.skew.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 5_000
# Caps the number of collected boundaries and broadcast rows, regardless of table size.
MAX_SLICES = 8192
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32

_SEARCH_VALUE = "__sought__"
_SLICE = "__slice__"
_KEY = "__key_values__"


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed per slice and then combined across a key's slices."""

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous_row(*col_names: str) -> WindowScan:
    """Build a lag scan that returns the previous row's columns as a struct, or null on a key's first row."""
    value = struct_of(col_names)
    return WindowScan(
        within=lag(value).over,
        summarize=lambda position: max_by(value, position),
        carry=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def next_row(*col_names: str) -> WindowScan:
    """Build a lead scan that returns the next row's columns as a struct, or null on a key's last row."""
    value = struct_of(col_names)
    return WindowScan(
        within=lead(value).over,
        summarize=lambda position: min_by(value, position),
        carry=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def _make_running_scan(
    aggregate: Callable, value: Column, combine: Callable
) -> WindowScan:
    return WindowScan(
        within=lambda rows: aggregate(value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarize=lambda position: aggregate(value),
        carry=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine,
    )


def running_sum(value: Column) -> WindowScan:
    """Build a running sum per key, including the current row. ``value`` must never be null."""
    return _make_running_scan(
        F.sum, value, lambda partial_sum, offset: partial_sum + zeroifnull(offset)
    )


def running_min(value: Column) -> WindowScan:
    """Build a running minimum per key, including the current row."""
    return _make_running_scan(F.min, value, least)


def row_number() -> WindowScan:
    """Build a 64-bit row number per key, starting at 1."""
    return running_sum(lit(1))


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(quote_identifiers(keys))})" if keys else "0L"


def _sort_position(keys: Sequence[str], order: Sequence[str]) -> Column:
    fields = "".join(
        f", {quote_identifier(name)} AS order_{n}" for n, name in enumerate(order)
    )
    return expr(f"struct({_key_hash(keys)} AS key_hash{fields})")


def _sample_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_while_sampling: bool = False,
) -> dict[int, list[dict]]:
    """Map the hash of each skewed key to the boundaries that split its rows into evenly sized slices."""
    min_slice_rows = (
        int(rows.sparkSession.conf.get(MIN_SLICE_ROWS, str(DEFAULT_MIN_SLICE_ROWS)))
        if keys
        else 1
    )
    position = _sort_position(keys, order).alias("place")
    if not count_while_sampling:
        return _compute_slice_boundaries(
            rows.select(position), rows.count(), min_slice_rows
        )
    # Sample at the rate the smallest slices would need, then downsample once the row count is known.
    fraction = _SAMPLES_PER_SLICE / max(min_slice_rows, _SAMPLES_PER_SLICE)
    observation = Observation()
    with computed_once(
        rows.observe(observation, expr("count(1) AS rows"))
        .sample(fraction, seed=0)
        .select(position)
    ) as positions_df:
        return _compute_slice_boundaries(
            positions_df, observation.get["rows"], min_slice_rows, fraction
        )


def _compute_slice_boundaries(
    positions_df: DataFrame, n_rows: int, min_slice_rows: int, fraction: float = 1.0
) -> dict[int, list[dict]]:
    """Compute boundaries for slices of at least ``min_slice_rows``, from the positions of a ``fraction`` of ``n_rows``."""
    n_slices = min(
        MAX_SLICES, _SLICES_PER_TASK * get_parallelism(positions_df.sparkSession)
    )
    rows_per_slice = max(min_slice_rows, n_rows // n_slices)
    if n_rows <= rows_per_slice:
        return {}
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = positions_df.sample(step / rows_per_slice / fraction, seed=0)
    boundaries = expr(
        f"filter(sort_array(collect_list(place)), (place, n) -> n > 0 AND n % {step} = 0)"
    )
    skewed_keys_df = (
        sample_df.groupBy("place.key_hash")
        .agg(boundaries.alias("cuts"))
        .filter("size(cuts) > 0")
    )
    return {
        key_hash: json.loads(boundaries_json)
        for key_hash, boundaries_json in skewed_keys_df.selectExpr(
            "key_hash", "to_json(cuts)"
        ).collect()
    }


def with_range_no(
    rows: DataFrame, value: Column, boundaries: Sequence, output_col: str
) -> DataFrame:
    """Add a range index: the number of ``boundaries`` (sorted JSON values) less than each row's value.

    The binary search is unrolled into one projection per level, which, unlike a loop, stays in Spark codegen.
    """
    array_type = ArrayType(rows.select(value).schema[0].dataType).toNullable()
    rows = rows.withColumns(
        {_SEARCH_VALUE: value.cast(array_type.elementType), output_col: lit(0)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = from_json(
            lit(json.dumps(boundaries[(1 << bit) - 1 :: 2 << bit])), array_type
        )
        is_above_midpoint = get(midpoints, col(output_col)) < col(_SEARCH_VALUE)
        rows = rows.withColumn(
            output_col, col(output_col) * 2 + when(is_above_midpoint, 1).otherwise(0)
        )
    return rows.drop(_SEARCH_VALUE)


def _with_slices(
    rows: DataFrame, position: Column, boundaries: dict[int, list[dict]]
) -> DataFrame:
    """Add a slice ID. Positions sort by key hash first, so a key without boundaries stays in one slice."""
    return with_range_no(
        rows,
        position,
        [
            boundary
            for key_hash in sorted(boundaries)
            for boundary in boundaries[key_hash]
        ],
        _SLICE,
    )


def _has_lossless_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> bool:
    """Check whether boundaries round-trip through JSON exactly. Timestamps, for example, lose precision."""
    are_keys_lossless = all(
        isinstance(rows.schema[name].dataType, IntegralType | StringType)
        for name in keys
    )
    return are_keys_lossless and all(
        isinstance(rows.schema[name].dataType, IntegralType) for name in order
    )


def _scan_overlapping_slices(
    rows: DataFrame,
    position: Column,
    boundaries: dict[int, list[dict]],
    slice_window: WindowSpec,
    scans: dict[str, WindowScan],
) -> DataFrame:
    """Copy each slice's last (boundary) row into the next slice, apply the window, then drop the copies."""
    distinct_boundaries = {
        key_hash: [boundary for boundary, _ in groupby(boundaries[key_hash])]
        for key_hash in sorted(boundaries)
    }
    boundaries_json = json.dumps(
        [
            boundary
            for key_boundaries in distinct_boundaries.values()
            for boundary in key_boundaries
        ]
    )
    upper_bounds = from_json(
        lit(boundaries_json), ArrayType(rows.select(position).schema[0].dataType)
    )
    slice_id = col(_SLICE)
    is_last = get(upper_bounds, slice_id).eqNullSafe(position)
    is_copy = get(upper_bounds, slice_id - 1).eqNullSafe(position)
    slice_ids = when(is_last, array(slice_id, slice_id + 1)).otherwise(array(slice_id))
    overlapping_df = _with_slices(rows, position, distinct_boundaries).withColumn(
        _SLICE, explode(slice_ids)
    )
    scanned_df = overlapping_df.withColumns(
        {name: scan.within(slice_window) for name, scan in scans.items()}
    )
    return scanned_df.filter(~is_copy).drop(_SLICE)


def scan_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_by: DataFrame | None = None,
    may_overlap: bool = False,
    count_while_sampling: bool = False,
    **scans: WindowScan,
) -> DataFrame:
    """Add a column per scan, partitioned by ``keys`` and sorted by ``order``. With no keys, the window is global.

    A skewed key is split into consecutive slices, and the window runs per slice. Values needed from other
    slices come from a summary with one row per slice, so the table is shuffled only once.
    ``order`` must be unique within each key, and ``rows`` must be deterministic across reads.
    ``sized_by`` is a DataFrame that is cheaper to sample and has about the same keys and order values.

    Building the summary evaluates ``rows`` a second time. Overlapping the slices by one row avoids this. Set
    ``may_overlap`` only if every scan is a ``previous_row`` and ``sized_by`` is a subset of ``rows``.

    By default, rows are counted and then sampled. If counting requires a scan, as for filtered data or a streaming
    micro-batch, ``count_while_sampling`` does both in one pass and temporarily stores the sample in the shared folder.
    """
    use_overlap = may_overlap and _has_lossless_boundaries(rows, keys, order)
    # Keys with colliding hashes share boundaries, but a key's overlapping slices must end at rows of that key.
    boundary_cols = [*keys, *order] if use_overlap else order
    boundaries = _sample_slice_boundaries(
        rows if sized_by is None else sized_by,
        keys,
        boundary_cols,
        count_while_sampling,
    )
    if not boundaries:
        key_window = Window.partitionBy(*order_keys_for_grouping(rows, keys)).orderBy(
            *quote_identifiers(order)
        )
        return rows.withColumns(
            {name: scan.within(key_window) for name, scan in scans.items()}
        )

    slice_window = Window.partitionBy(
        *order_keys_for_grouping(rows, keys), _SLICE
    ).orderBy(*quote_identifiers(order))
    if use_overlap:
        return _scan_overlapping_slices(
            rows, _sort_position(keys, boundary_cols), boundaries, slice_window, scans
        )

    is_skewed = expr(
        f"{_key_hash(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in boundaries)})"
    )
    key_values = struct_of(keys) if keys else lit(0)
    sliced_df = _with_slices(rows, _sort_position(keys, order), boundaries)

    summary_df = (
        sliced_df.filter(is_skewed)
        .groupBy(key_values.alias(_KEY), _SLICE)
        .agg(
            *(
                scan.summarize(struct_of(order)).alias(name)
                for name, scan in scans.items()
            )
        )
    )
    summary_window = Window.partitionBy(_KEY).orderBy(_SLICE)
    carry_values = struct(
        *(
            scan.carry(col(name), summary_window).alias(name)
            for name, scan in scans.items()
        )
    )
    # Safe to broadcast: at most two rows per boundary, or about 2 * MAX_SLICES in total.
    carry_df = summary_df.select(_KEY, _SLICE, carry_values.alias("__carried__"))

    partial_df = sliced_df.withColumns(
        {name: scan.within(slice_window) for name, scan in scans.items()}
    )
    joined_df = partial_df.withColumn(_KEY, key_values).join(
        broadcast(carry_df), [_KEY, _SLICE], "left"
    )
    result_cols = (
        scan.combine(col(name), col(f"__carried__.{name}")).alias(name)
        for name, scan in scans.items()
    )
    return joined_df.select(*quote_identifiers(rows.columns), *result_cols)


def number_rows(
    rows: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers in ``order`` from ``after + 1``, without shuffling to a single partition."""
    return scan_by_key(rows, (), order, **{output_col: row_number()}).withColumn(
        output_col, col(output_col) + after
    )


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Left-join facts to a lookup table of any size that has one row per key.

    Fact rows with a skewed key, including null, are salted by the ``spread_by`` columns, and only the
    lookup rows for those keys are replicated. See ``scan_by_key`` for ``sized_by``.
    """
    boundaries = _sample_slice_boundaries(
        fact_df if sized_by is None else sized_by, keys, ()
    )
    if not boundaries:
        return fact_df.join(lookup_df, list(keys), "left")
    # Join key types must match so that equal values have the same hash on both sides.
    lookup_df = lookup_df.withColumns(
        {
            key: col(quote_identifier(key)).try_cast(fact_df.schema[key].dataType)
            for key in keys
        }
    )
    skewed_hashes_sql = ", ".join(f"{key_hash}L" for key_hash in boundaries)
    salt_counts_sql = ", ".join(
        f"{key_hash}L, {len(key_boundaries) + 1}"
        for key_hash, key_boundaries in boundaries.items()
    )
    n_salts = f"IF({_key_hash(keys)} IN ({skewed_hashes_sql}), map({salt_counts_sql})[{_key_hash(keys)}], 1)"
    salted_df = fact_df.withColumn(
        _SLICE,
        expr(f"pmod(hash({', '.join(quote_identifiers(spread_by))}), {n_salts})"),
    )
    replicated_df = lookup_df.withColumn(
        _SLICE, expr(f"explode(sequence(0, {n_salts} - 1))")
    )
    return salted_df.join(replicated_df, [*keys, _SLICE], "left").drop(_SLICE)
