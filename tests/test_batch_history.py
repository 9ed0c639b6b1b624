import random
import re
from decimal import Decimal

import pytest

from tablewake.functions.columns import (
    DELETE,
    INSERT,
    MARKER,
    MARKERS,
    POS,
    SEQ,
    UPDATE,
    create_local_df,
)
from tablewake.operators.batch_history import (
    drop_noop_changes,
    totals_by_batch,
    with_effects,
)
from tablewake.operators.skew import MIN_SLICE_ROWS
from tablewake.session import materialize
from tests.support import (
    ITEM_CHANGES_SCHEMA,
    ITEMS_SCHEMA,
    KEY,
    to_multiset,
    configured,
    physical_plan,
)

AMOUNT_CHANGES_SCHEMA = f"id int, name string, amount decimal(5,2), {SEQ} bigint, {POS} bigint, {MARKER} int"


@pytest.fixture
def hot_changes(spark):
    """Create synthetic changes skewed toward key 0 and the null key. Some rows appear twice and one 300 times."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice([0, None, rng.randrange(50)]),
            rng.choice([None, "a"]),
            seq,
            pos,
            rng.choice(MARKERS),
        )
        for seq in (1, 2, 5)
        for pos in (None, *range(400))
    ]
    return create_local_df(
        spark,
        rows + rows[::7] + [(0, "again", 3, 0, UPDATE)] * 300,
        ITEM_CHANGES_SCHEMA,
    )


@pytest.fixture
def base(spark):
    return create_local_df(
        spark, [(0, "a"), (None, None), (7, None), (99, "a")], ITEMS_SCHEMA
    )


def test_effects_do_not_depend_on_whether_hot_keys_are_sliced(spark, hot_changes, base):
    unsliced_df = with_effects(hot_changes, KEY, base)
    with configured(spark, {MIN_SLICE_ROWS: 20}):
        sliced_df = with_effects(hot_changes, KEY, base)
        assert not with_effects(hot_changes.limit(0), KEY, base).count()
    assert "__slice__" in physical_plan(sliced_df) and "__slice__" not in physical_plan(
        unsliced_df
    )
    assert to_multiset(sliced_df) == to_multiset(unsliced_df)


def test_noop_removal_with_hot_keys_scans_each_input_once(spark, hot_changes, base):
    with configured(spark, {MIN_SLICE_ROWS: 20}):
        plan = physical_plan(
            drop_noop_changes(materialize(hot_changes), KEY, materialize(base))
        )
    assert "__slice__" in plan
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 1)


@pytest.fixture
def amounts(spark):
    """Create changes with null keys, groups, amounts and positions, a duplicate row, and deletes with an amount."""
    rows = [
        (1, "a", Decimal("1.50"), 1, 0, INSERT),
        (1, "a", Decimal("1.50"), 1, 0, INSERT),
        (2, "a", None, 1, None, INSERT),
        (None, None, Decimal(4), 1, 2, INSERT),
        (1, "a", Decimal(9), 2, 0, UPDATE),
        (1, "a", Decimal(9), 2, 1, DELETE),
        (3, "b", Decimal(7), 2, 2, DELETE),
        (2, "a", Decimal(8), 4, None, DELETE),
        (2, "a", Decimal(-2), 4, 0, UPDATE),
        (None, None, None, 4, 1, UPDATE),
    ]
    return materialize(create_local_df(spark, rows, AMOUNT_CHANGES_SCHEMA))


@pytest.mark.parametrize("keys", [["id"], ["id", "name"]])
def test_totals_distinguish_null_amounts_from_deletes(amounts, keys):
    totals_df = totals_by_batch(amounts, keys, ["name"], "amount", [1, 2, 3, 4])
    group_a_totals = [
        (1, "a", 2, Decimal("1.50")),
        (2, "a", 1, 0),
        (3, "a", 1, 0),
        (4, "a", 1, -2),
    ]
    assert to_multiset(totals_df) == to_multiset(
        [
            *group_a_totals,
            (1, None, 1, 4),
            (2, None, 1, 4),
            (3, None, 1, 4),
            (4, None, 1, 0),
        ]
    )
    assert dict(totals_df.dtypes)["total"] == "decimal(25,2)"
    assert not totals_by_batch(amounts.limit(0), keys, ["name"], "amount", []).count()


def test_totals_partially_aggregate_only_the_amount_before_shuffle(amounts):
    plan = physical_plan(
        totals_by_batch(amounts, ["id", "name"], ["name"], "amount", [1, 2, 3, 4])
    )
    assert re.findall(r"partial_max_by\((\w+)", plan) == ["__amount__"]
