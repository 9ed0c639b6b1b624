from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tablewake.errors import SchemaConflictError
from tablewake.functions.columns import MARKER, MARKERS, REASON, create_local_df
from tablewake.operators.apply import (
    apply_changes,
    apply_deletes,
    apply_inserts,
    apply_updates,
    apply_upserts,
    compact_changes,
    replay_changes,
)
from tablewake.operators.batch_history import drop_noop_changes
from tablewake.operators.conform import conform_batch
from tablewake.operators.schema import union_evolving
from tablewake.sources.manifest import Manifest
from tests.support import (
    ITEM_CHANGES_SCHEMA,
    ITEMS_SCHEMA,
    KEY,
    MARKED_ITEMS_SCHEMA,
    to_multiset,
    replayed,
)

names = st.sampled_from([None, "", "a", "A", "a "])
tables = st.dictionaries(st.integers(0, 12), names, min_size=3).map(
    lambda table: list(table.items())
)
change_strategy = st.tuples(
    st.integers(0, 12), names, st.integers(1, 4), st.sampled_from(MARKERS)
)
history_strategy = st.lists(change_strategy, min_size=25).map(
    lambda changes: [
        (key, name, seq, pos, marker)
        for pos, (key, name, seq, marker) in enumerate(changes)
    ]
)


def test_each_operation_applies_only_rows_with_its_marker(spark):
    base_df = create_local_df(spark, [(1, "a"), (2, "b"), (3, "c")], ITEMS_SCHEMA)
    rows = [
        (1, "again", 0),
        (2, None, 1),
        (7, "unseen", 1),
        (3, "ignored", 2),
        (8, None, 2),
        (9, "new", 4),
    ]
    changes_df = create_local_df(spark, rows, MARKED_ITEMS_SCHEMA)
    assert to_multiset(apply_inserts(base_df, changes_df, KEY)) == to_multiset(
        [(1, "again"), (2, "b"), (3, "c")]
    )
    assert to_multiset(apply_updates(base_df, changes_df, KEY)) == to_multiset(
        [(1, "a"), (2, None), (3, "c"), (7, "unseen")]
    )
    assert to_multiset(apply_deletes(base_df, changes_df, KEY)) == to_multiset(
        [(1, "a"), (2, "b")]
    )
    assert to_multiset(apply_upserts(base_df, changes_df, KEY)) == to_multiset(
        [(1, "a"), (2, "b"), (3, "c"), (9, "new")]
    )


def test_unmarked_rows_are_appended_to_keyless_table_without_deduplication(spark):
    df = create_local_df(spark, [(1, "a"), (None, None)], ITEMS_SCHEMA)
    assert to_multiset(apply_inserts(df, df)) == to_multiset(
        [(1, "a"), (None, None)] * 2
    )


@given(table=tables, history=history_strategy)
def test_replay_noop_removal_and_compaction_match_reference_implementation(
    spark, table, history
):
    base_df = create_local_df(spark, table, ITEMS_SCHEMA)
    changes_df = create_local_df(spark, history, ITEM_CHANGES_SCHEMA)
    expected = to_multiset(replayed(history, table))
    assert (
        to_multiset(replay_changes(changes_df, KEY, base_df).select("id", "name"))
        == expected
    )
    assert (
        to_multiset(
            replayed(drop_noop_changes(changes_df, KEY, base_df).collect(), table)
        )
        == expected
    )
    compacted_df = compact_changes(changes_df, KEY)
    assert (
        to_multiset(
            apply_changes(apply_changes(base_df, compacted_df, KEY), compacted_df, KEY)
        )
        == expected
    )
    early_changes = [change for change in history if change[2] <= 2]
    assert to_multiset(
        replay_changes(changes_df, KEY, upto_seq=2).select("id", "name")
    ) == to_multiset(replayed(early_changes))


def test_column_names_support_special_characters(spark):
    changes_df = create_local_df(
        spark, [(1, "a", 1, 0, 0), (1, "b", 1, 1, 1)], ITEM_CHANGES_SCHEMA
    )
    renamed_df = changes_df.withColumnsRenamed({"id": "order.id", "name": "the `name`"})
    assert to_multiset(compact_changes(renamed_df, ["order.id"])) == to_multiset(
        [(1, "b", 4)]
    )


def test_union_matches_columns_by_name_and_widens_types(spark):
    first_df = create_local_df(
        spark, [(1, Decimal("1.50"))], "id int, price decimal(4,2)"
    )
    second_df = create_local_df(
        spark,
        [("x", Decimal("12345.6"), 2**40)],
        "note string, price decimal(6,1), id bigint",
    )
    combined_df = union_evolving([first_df, second_df])
    assert combined_df.dtypes == [
        ("id", "bigint"),
        ("price", "decimal(7,2)"),
        ("note", "string"),
    ]
    assert to_multiset(combined_df) == to_multiset(
        [(1, Decimal("1.5"), None), (2**40, Decimal("12345.6"), "x")]
    )
    assert union_evolving([first_df, second_df], "ignore").columns == ["id", "price"]
    with pytest.raises(SchemaConflictError, match="note"):
        union_evolving([first_df, second_df], "error")


def test_incompatible_types_raise_schema_conflict(spark):
    with pytest.raises(SchemaConflictError, match="'id' cannot be both int and string"):
        union_evolving(
            [
                create_local_df(spark, [], "id int"),
                create_local_df(spark, [], "id string"),
            ]
        )


def test_conform_batch_casts_valid_rows_and_reports_rejection_reasons(spark):
    rows = [
        ("007", "a", 0),
        ("1", None, 2),
        ("4.5", "b", 0),
        (None, "c", 3),
        ("2", "d", None),
        ("3", None, 1),
    ]
    changes_df = create_local_df(spark, rows, f"id string, name string, {MARKER} int")
    manifest = Manifest(
        ("id",),
        StructType.fromDDL("id int not null, name string not null, note string"),
    )
    valid_df, rejected_df = conform_batch(changes_df, manifest)
    assert to_multiset(valid_df) == to_multiset([(7, "a", None, 0), (1, None, None, 2)])
    expected_reasons = [
        ("4.5", "bad_type"),
        (None, "null_key"),
        ("2", "bad_marker"),
        ("3", "null_required"),
    ]
    assert to_multiset(rejected_df.select("id", REASON)) == to_multiset(
        expected_reasons
    )


def test_keyless_table_accepts_only_inserts(spark):
    valid_df, rejected_df = conform_batch(
        create_local_df(spark, [(None, "a", 0), (1, "b", 4)], MARKED_ITEMS_SCHEMA),
        Manifest(()),
    )
    assert to_multiset(valid_df) == to_multiset([(None, "a", 0)])
    assert to_multiset(rejected_df) == to_multiset([(1, "b", 4, "needs_key")])
