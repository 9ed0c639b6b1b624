from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tablewake.errors import DefinitionError
from tablewake.functions.columns import MARKER, create_local_df
from tablewake.functions.stamps import (
    format_cursor_column,
    format_cursor,
    truncate_to_hour,
    parse_cursor,
    seconds_between,
)
from tablewake.operators.extract import (
    changed_since,
    changed_since_inclusive,
    created_since,
    compute_created_cursor,
    compute_created_modified_cursor,
    compute_cursor,
    filter_up_to_cursor,
    take_cursor,
)
from tablewake.operators.markers import (
    mark_by_condition,
    mark_by_modified,
    mark_deletes,
    mark_only_insert,
)
from tests.support import KEY, to_multiset, day, make_timestamped_df

TIMESTAMP_COLUMNS = ["created_on", "modified_on"]
# This local time does not exist in the session time zone because it falls in the DST gap.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 120)


@pytest.fixture
def items(spark):
    days = [(1, None), (10, None), (11, None), (11, 12), (1, 13), (1, 10), (None, None)]
    return make_timestamped_df(
        spark, *((key, "x", *pair) for key, pair in enumerate(days, 1))
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_incremental_filters_differ_on_boundary_and_modified_rows(items):
    assert ids(created_since(items, day(10))) == [3, 4]
    assert ids(changed_since(items, day(10))) == [3, 4, 5]
    assert ids(changed_since_inclusive(items, day(10), TIMESTAMP_COLUMNS)) == [
        2,
        3,
        4,
        5,
        6,
    ]


def test_selects_all_rows_without_cursor(items):
    assert ids(changed_since(items, None)) == [1, 2, 3, 4, 5, 6, 7]


def test_upper_bound_excludes_rows_with_any_later_timestamp(items):
    assert ids(filter_up_to_cursor(items, day(11), TIMESTAMP_COLUMNS)) == [
        1,
        2,
        3,
        6,
        7,
    ]


def test_computes_cursor_as_max_timestamp(items):
    assert compute_created_cursor(items).first().cursor == day(11)
    assert compute_created_modified_cursor(items).first().cursor == day(13)
    assert compute_cursor(items.limit(0), TIMESTAMP_COLUMNS).first().cursor is None


def test_cursor_uses_modified_timestamp_when_all_created_timestamps_are_null(spark):
    assert take_cursor(
        make_timestamped_df(spark, (1, "a", None, 5)), TIMESTAMP_COLUMNS
    ) == day(5)


def test_finds_cursor_below_expected_lower_bound(items):
    assert take_cursor(items, TIMESTAMP_COLUMNS, expected_from=day(20)) == day(13)


def test_timezone_aware_and_date_columns_share_utc_cursor(spark):
    df = spark.sql(
        "SELECT 1 AS id, TIMESTAMP'2024-03-10 02:30:00.000120Z' AS at, DATE'2024-03-10' AS on"
    )
    assert take_cursor(df, ["at", "on"]) == DST_GAP_TIMESTAMP
    assert ids(changed_since_inclusive(df, DST_GAP_TIMESTAMP, ["at"])) == [1]
    assert ids(changed_since(df, DST_GAP_TIMESTAMP, "at", "on")) == []


@pytest.mark.parametrize("stamps", [[], ["name"], ["missing"]])
def test_rejects_invalid_timestamp_columns(items, stamps):
    with pytest.raises(DefinitionError):
        changed_since_inclusive(items, day(1), stamps)


def test_assigns_insert_and_update_markers(items):
    def collect_markers(df):
        assert df.columns[-1] == MARKER
        return [row[MARKER] for row in df.orderBy("id").collect()]

    assert collect_markers(mark_only_insert(items)) == [0] * 7
    assert collect_markers(mark_by_modified(items)) == [0, 0, 0, 1, 1, 1, 0]
    assert collect_markers(mark_by_condition(items, "day(modified_on) > 10")) == [
        0,
        0,
        0,
        1,
        1,
        0,
        0,
    ]


def test_mark_deletes_nulls_non_key_columns_and_preserves_types(items):
    deletes_df = mark_deletes(items.filter("id = 4"), KEY)
    assert to_multiset(deletes_df) == to_multiset([(4, None, None, None, 2)])
    assert deletes_df.dtypes[:-1] == items.dtypes


def test_cursor_format_round_trips_and_matches_spark(spark):
    timestamps = [
        DST_GAP_TIMESTAMP,
        datetime(2024, 1, 1),
        datetime(999, 12, 31, 23, 59, 59, 500000),
        None,
    ]
    rows = (
        create_local_df(spark, zip(timestamps), "at timestamp_ntz")
        .select(format_cursor_column(col("at")))
        .collect()
    )
    assert [text for (text,) in rows] == list(map(format_cursor, timestamps))
    assert [parse_cursor(text) for (text,) in rows] == timestamps
    assert rows[0][0] == "2024-03-10T02:30:00.0001200"


def test_parse_cursor_rounds_to_microseconds_in_requested_direction():
    assert parse_cursor("2024-01-01 00:00:00.0000015").microsecond == 1
    assert parse_cursor("2024-01-01 00:00:00.0000015", round_up=True).microsecond == 2
    assert parse_cursor("2024-01-01 00:00:00.0000010", round_up=True).microsecond == 1


@pytest.mark.parametrize(
    "text",
    ["None", "2024-02-30 00:00:00", str(date(2024, 1, 1)), "2024-01-01 00:00:00Z"],
)
def test_rejects_invalid_cursors(text):
    with pytest.raises(DefinitionError):
        parse_cursor(text)


def test_timestamp_arithmetic_ignores_dst(spark):
    df = create_local_df(
        spark, [(day(10), DST_GAP_TIMESTAMP)], "a timestamp_ntz, b timestamp_ntz"
    )
    result = df.select(
        truncate_to_hour(col("b")), seconds_between(col("a"), col("b"))
    ).first()
    assert tuple(result) == (datetime(2024, 3, 10, 2), 9000.00012)
