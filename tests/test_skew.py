import random
from bisect import bisect_left

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, timestamp_micros

from tablewake import session
from tablewake.functions.columns import create_local_df
from tablewake.operators import skew
from tablewake.operators.skew import (
    MIN_SLICE_ROWS,
    scan_by_key,
    join_lookup,
    next_row,
    number_rows,
    previous_row,
    row_number,
    running_min,
    running_sum,
)
from tests.support import to_multiset, configured, physical_plan

KEYS = ["a", "b"]
ORDER_COLUMNS = ["position", "step"]


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame with three hot keys. Two have the same hash because Spark's hashes skip nulls."""
    rng = random.Random(1)
    hot_keys = [("x", "y"), ("x", None), (None, "x")]
    values = [
        (
            *(
                rng.choice(hot_keys)
                if rng.random() < 0.8
                else (str(rng.randrange(200)), "z")
            ),
            rng.choice([None, b"\xff", rng.randbytes(10)]),
            step,
            rng.choice([None, rng.randrange(10**6)]),
        )
        for step in range(3000)
    ]
    with configured(spark, {MIN_SLICE_ROWS: 50}):
        yield create_local_df(
            spark, values, "a string, b string, position binary, step int, value int"
        )


def test_sliced_scans_match_native_window_functions(rows):
    window = Window.partitionBy(*KEYS).orderBy(*ORDER_COLUMNS)
    value = struct("value")
    window_functions = (
        lag(value),
        lead(value),
        F.row_number(),
        F.sum("step"),
        F.min("value"),
    )
    sliced_df = scan_by_key(
        rows,
        KEYS,
        ORDER_COLUMNS,
        before=previous_row("value"),
        after=next_row("value"),
        number=row_number(),
        total=running_sum(col("step")),
        least=running_min(col("value")),
    )
    assert "__slice__" in physical_plan(sliced_df)
    assert to_multiset(sliced_df) == to_multiset(
        rows.select("*", *(function.over(window) for function in window_functions))
    )


@pytest.mark.parametrize(
    "order, is_summarized", [(["value", "step"], False), (["stamp"], True)]
)
def test_slices_overlap_only_at_exact_boundaries_and_match_native_window(
    rows, order, is_summarized
):
    rows = rows.withColumn("stamp", timestamp_micros("step"))
    sliced_df = scan_by_key(
        rows, KEYS, order, may_overlap=True, before=previous_row("step")
    )
    plan = physical_plan(sliced_df)
    assert "__slice__" in plan and ("Join" in plan) == is_summarized
    assert to_multiset(sliced_df) == to_multiset(
        rows.select(
            "*", lag(struct("step")).over(Window.partitionBy(*KEYS).orderBy(*order))
        )
    )


def test_hot_key_is_split_into_balanced_slices(rows):
    hot_key_df = rows.filter("b = 'y'")
    sliced_df = skew._with_slices(
        hot_key_df,
        skew._sort_position(KEYS, ORDER_COLUMNS),
        skew._sample_slice_boundaries(rows, KEYS, ORDER_COLUMNS),
    )
    slice_sizes = [
        row["count"] for row in sliced_df.groupBy("__slice__").count().collect()
    ]
    assert max(slice_sizes) < hot_key_df.count() / 4


@pytest.mark.parametrize("floor", [1, 50, 200])
def test_count_while_sampling_produces_balanced_slices_and_leaves_no_files(
    spark, rows, floor, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    with configured(spark, {MIN_SLICE_ROWS: floor}):
        boundaries = skew._sample_slice_boundaries(
            rows, KEYS, ORDER_COLUMNS, count_while_sampling=True
        )
        assert not skew._sample_slice_boundaries(
            rows.limit(0), KEYS, ORDER_COLUMNS, count_while_sampling=True
        )
    sliced_df = skew._with_slices(
        rows.filter("b = 'y'"), skew._sort_position(KEYS, ORDER_COLUMNS), boundaries
    )
    slice_sizes = [
        row["count"] for row in sliced_df.groupBy("__slice__").count().collect()
    ]
    assert max(slice_sizes) < 2 * max(floor, 100)
    assert not list(tmp_path.glob("*/*"))


def test_scan_without_hot_keys_shuffles_once(rows):
    plan = physical_plan(
        scan_by_key(rows.filter("b = 'z'"), KEYS, ORDER_COLUMNS, number=row_number())
    )
    assert plan.count("Exchange") == 1


def test_row_numbering_is_consecutive_ordered_and_distributed(rows):
    numbered_df = number_rows(rows, ORDER_COLUMNS, "number", after=10)
    assert "hashpartitioning(__slice__" in physical_plan(numbered_df)
    assert [
        row.number for row in numbered_df.orderBy(*ORDER_COLUMNS).collect()
    ] == list(range(11, 3011))


@pytest.mark.parametrize("cuts", [[], [5], [0, 3, 3, 4, 9], list(range(1, 9))])
def test_range_numbers_match_bisect_left(spark, cuts):
    result_df = skew.with_range_no(spark.range(-1, 11), col("id"), cuts, "range_no")
    assert to_multiset(result_df) == to_multiset(
        (value, bisect_left(cuts, value)) for value in range(-1, 11)
    )


def test_salted_lookup_matches_unsalted_join(spark, rows):
    lookup_df = create_local_df(
        spark, [("x", 1), ("7", 2), ("unused", 3), (None, 4)], "a string, label int"
    )
    joined_df = join_lookup(rows, lookup_df, ["a"], spread_by=["step"])
    assert "__slice__" in physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(rows.join(lookup_df, "a", "left"))


@pytest.mark.parametrize(
    "limit, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", limit)
    joined_df = spark.range(100).join(session.prepare_lookup(spark.range(10)), "id")
    assert join in physical_plan(joined_df)
    assert joined_df.count() == 10


@pytest.mark.parametrize(
    "values, max_bytes, is_broadcast",
    [
        ([], 999, True),
        (["a", "a", None], 999, True),
        (["a", "a", None], 1, False),
        (["a", "a", "", None], 999, False),
    ],
)
def test_materialized_lookup_stays_on_disk_only_if_too_large_to_broadcast(
    spark, tmp_path, monkeypatch, values, max_bytes, is_broadcast
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", max_bytes)
    df = create_local_df(spark, zip(values), "name string")
    lookup_df = session.prepare_lookup(df, write_first=True)
    assert to_multiset(lookup_df) == to_multiset(df)
    assert (
        "SortMergeJoin" in physical_plan(df.join(lookup_df, "name"))
    ) != is_broadcast
    assert len(list(tmp_path.glob("*/*"))) == (0 if is_broadcast else 1)
