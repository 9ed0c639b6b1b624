from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from tablewake.functions.columns import create_local_df
from tablewake.operators.apply import apply_changes
from tablewake.operators.compare import (
    diff_keyless,
    diff_snapshots,
    find_drift_ranges,
    find_new_or_changed_rows,
)
from tablewake.operators.quality import find_candidate_keys, validate_keys
from tests.support import ITEMS_SCHEMA, KEY, to_multiset

tables = st.dictionaries(
    st.integers(-9, 9), st.sampled_from([None, "", "é", "e\u0301", "É"]), min_size=5
)


@given(old=tables, new=tables)
def test_applying_snapshot_diff_produces_new_snapshot(spark, old, new):
    old_df, new_df = (
        create_local_df(spark, table.items(), ITEMS_SCHEMA) for table in (old, new)
    )
    changes_df = diff_snapshots(old_df, new_df, KEY)
    assert to_multiset(apply_changes(old_df, changes_df, KEY)) == to_multiset(
        new.items()
    )
    assert changes_df.count() == len({key for key, _ in old.items() ^ new.items()})
    assert to_multiset(find_new_or_changed_rows(new_df, old_df, KEY)) == to_multiset(
        new.items() - old.items()
    )


def test_diff_compares_only_selected_columns_and_matches_null_keys(spark):
    schema = "id int, name string, seen int"
    old_df = create_local_df(spark, [(1, "a", 1), (2, "b", 1), (None, "c", 1)], schema)
    new_df = create_local_df(spark, [(1, "a", 2), (2, None, 2), (None, "c", 2)], schema)
    assert to_multiset(
        diff_snapshots(old_df, new_df, KEY, compare=["name"], explain=True)
    ) == to_multiset([(2, None, 2, ["name"], 1)])


def test_diff_supports_key_only_tables_and_map_columns(spark):
    assert to_multiset(
        diff_snapshots(spark.range(0, 2), spark.range(1, 3), KEY)
    ) == to_multiset([(0, 2), (2, 0)])
    old_df = spark.sql("VALUES (1, map('a', 1, 'b', 2)), (2, map('a', 1)) t(id, tags)")
    new_df = spark.sql("VALUES (1, map('b', 2, 'a', 1)), (2, map('a', 9)) t(id, tags)")
    assert [row.id for row in diff_snapshots(old_df, new_df, KEY).collect()] == [2]


def test_keyless_diff_counts_duplicate_rows(spark):
    source_df = create_local_df(
        spark, [(None, None)] * 3 + [(1, "a"), (2, "b")], ITEMS_SCHEMA
    )
    replica_df = create_local_df(
        spark, [(None, None), (1, "a"), (2, "B")], ITEMS_SCHEMA
    )
    assert to_multiset(diff_keyless(source_df, replica_df)) == to_multiset(
        [(None, None, 3, 1), (2, "b", 1, 0), (2, "B", 0, 1)]
    )


def test_checksums_detect_swapped_values_and_shifted_nulls(spark):
    schema = "id bigint, a string, b string"
    old_rows = [
        (-1, "x", None),
        (0, "p", "p"),
        (1, "q", "q"),
        (4, "ab", "c"),
        (8, "same", None),
        (16, "same", None),
    ]
    new_rows = [
        (-1, None, "x"),
        (0, "q", "q"),
        (1, "p", "p"),
        (4, "a", "bc"),
        (8, "same", None),
        (16, "same", None),
    ]
    ranges_df = find_drift_ranges(
        create_local_df(spark, new_rows, schema),
        create_local_df(spark, old_rows, schema),
        "id",
        [16, 4],
    )
    assert to_multiset(ranges_df) == to_multiset(
        [(4, -1, 1, 1), (4, 0, 2, 2), (4, 1, 1, 1), (16, -1, 1, 1), (16, 0, 4, 4)]
    )


def test_key_validation_reports_only_duplicate_and_null_keys(spark):
    df = create_local_df(spark, [(1, "a"), (2, "a"), (3, None)], ITEMS_SCHEMA)
    assert validate_keys(df, KEY).isEmpty()
    assert to_multiset(validate_keys(df, ["name"])) == to_multiset(
        [("a", "duplicate", 2), (None, "null_key", 1)]
    )


@given(
    rows=st.lists(
        st.tuples(*[st.sampled_from([None, 0, 1, 2])] * 5), min_size=6, max_size=14
    )
)
def test_candidate_keys_match_brute_force_search(spark, rows):
    distinct_rows, expected = set(rows), {}
    for subset in (
        subset for size in range(1, 6) for subset in combinations(range(5), size)
    ):
        values = [tuple(row[i] for i in subset) for row in distinct_rows]
        if len(set(values)) == len(values) and not any(
            set(key) < set(subset) for key in expected
        ):
            expected[subset] = sum(None in value for value in values)
    candidate_keys_df = find_candidate_keys(
        create_local_df(spark, rows, "a int, b int, c int, d int, e int")
    )
    assert to_multiset(candidate_keys_df) == to_multiset(
        (["abcde"[i] for i in key], null_count) for key, null_count in expected.items()
    )
