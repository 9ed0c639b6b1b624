"""Validate estimates against exact results, and models against held-out or synthetic data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from tablewake.functions.columns import SEQ, create_local_df
from tablewake.jobs import drift, planning, text_zone
from tablewake.jobs.tables_sql import ACCOUNT_CHANGES_CTE
from tablewake.jobs.text_zone_sql import DECODED_RECORDS_CTE
from tablewake.operators.estimates import (
    change_shares,
    estimate_changed_key_counts,
    extract_ranges,
    find_frequent_keys,
)
from tablewake.operators.models import ChangeModel, flag_outliers, forecast_hourly_rows
from tests.support import KEY, assert_matches_sql, connect_duckdb


def get_valid_keys(data_dir) -> list[tuple]:
    sql = (
        f"WITH {ACCOUNT_CHANGES_CTE} SELECT batch_seq, (branch, account_id) FROM valid"
    )
    return connect_duckdb(data_dir).sql(sql).fetchall()


def get_transactions_by_id(data_dir, run_no: int) -> dict:
    rows = (
        connect_duckdb(data_dir)
        .sql(f"SELECT * EXCLUDE (run_no) FROM txn_states WHERE run_no = {run_no}")
        .fetchall()
    )
    return {row[0]: row for row in rows}


def test_approx_changed_keys_within_tolerance(spark, any_dir):
    rows = get_valid_keys(any_dir)
    estimates = planning.approx_changed_keys(spark, any_dir).collect()
    assert {row.batch_seq: row.n_rows for row in estimates} == Counter(
        seq for seq, _ in rows
    )
    for row in estimates:
        n_batch_keys = len({key for seq, key in rows if seq == row.batch_seq})
        n_cumulative_keys = len({key for seq, key in rows if seq <= row.batch_seq})
        assert (row.approx_keys, row.approx_keys_so_far) == pytest.approx(
            (n_batch_keys, n_cumulative_keys), rel=0.05, abs=2
        )


def test_estimates_changed_keys_when_cardinality_exceeds_sketch_size(spark):
    changes_df = spark.range(900_000).selectExpr(
        "id % 500000 AS id", f"id DIV 300000 AS {SEQ}"
    )
    estimates = estimate_changed_key_counts(changes_df, KEY).orderBy(SEQ).collect()
    assert [row.approx_keys_so_far for row in estimates] == pytest.approx(
        [300_000, 500_000, 500_000], rel=0.03
    )


def test_replication_lag_quantiles_within_tolerance(spark, any_dir):
    lags = defaultdict(list)
    sql = "SELECT batch_seq, epoch(landed_at - modified_on) AS lag FROM account_batches WHERE batch_seq > 1"
    for seq, lag in (
        connect_duckdb(any_dir)
        .sql(f"{sql} AND lag IS NOT NULL ORDER BY lag")
        .fetchall()
    ):
        lags[seq].append(lag)
    estimates = planning.approx_replication_lag(spark, any_dir).collect()
    assert {row.batch_seq for row in estimates} == set(lags)
    for row in estimates:
        sorted_lags, n = lags[row.batch_seq], row.n_rows
        assert (n, row.max_lag) == (len(sorted_lags), pytest.approx(sorted_lags[-1]))
        for name, q in planning.LAG_QUANTILES.items():
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert (
                sorted_lags[min_rank - 1] - 1e-7
                <= row[name]
                <= sorted_lags[max_rank - 1] + 1e-7
            )


def assert_frequent_keys(estimates: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {key for key, n in exact_counts.items() if n >= 0.002 * total} <= {
        tuple(row[:-2]) for row in estimates
    }
    for *key, estimate, total_changes in estimates:
        assert total_changes == total
        assert exact_counts[tuple(key)] >= 0.001 * total
        assert abs(estimate - exact_counts[tuple(key)]) <= 0.001 * total


def test_detects_hot_keys(spark, any_dir):
    assert_frequent_keys(
        planning.approx_hot_keys(spark, any_dir).collect(),
        Counter(key for _, key in get_valid_keys(any_dir)),
    )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_size(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 330 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3 ELSE id END AS id"
    changes_df = spark.range(0, 300_000, numPartitions=20).selectExpr(key_expr)
    exact_counts = Counter(zip(changes_df.toArrow()["id"].to_pylist()))
    assert_frequent_keys(
        find_frequent_keys(changes_df, KEY, 0.002).collect(), exact_counts
    )


def assert_balanced_ranges(ranges_df, ids: list[int]) -> None:
    ranges = sorted(map(tuple, ranges_df.collect()))
    assert [number for number, *_ in ranges] == list(range(1, 17 if ids else 1))
    assert all(previous[2] < current[1] for previous, current in pairwise(ranges))
    assert sum(size for *_, size in ranges) == len(ids)
    for _, low, high, size in ranges:
        assert size == sum(low <= key <= high for key in ids)
        assert abs(size - len(ids) / 16) <= 0.005 * len(ids) + 2


def test_extract_ranges_are_balanced(spark, any_dir):
    assert_balanced_ranges(
        planning.approx_extract_ranges(spark, any_dir),
        list(get_transactions_by_id(any_dir, 3)),
    )


def test_extract_ranges_are_balanced_for_keys_beyond_double_precision(spark):
    df = spark.range(60_000).selectExpr(f"IF(id % 2 = 0, {2**62} + id, -id * id) AS id")
    assert_balanced_ranges(extract_ranges(df, "id", 16), df.toArrow()["id"].to_pylist())


def test_change_shares_match_exact_ratios(spark, any_dir):
    estimates = drift.approx_change_share(spark, any_dir).orderBy("run_no").collect()
    for run_no, row in zip((2, 3), estimates, strict=True):
        old, new = get_transactions_by_id(any_dir, run_no - 1), get_transactions_by_id(
            any_dir, run_no
        )
        counts = (
            len(new.keys() - old),
            sum(old[key] != new[key] for key in old.keys() & new),
            len(old.keys() - new),
        )
        assert row[:3] == (run_no, len(old), len(new))
        assert row[3:] == pytest.approx(
            [count / max(len(old | new), 1) for count in counts]
        )


def test_change_shares_are_exact_for_large_table(spark):
    old_df = spark.range(900_000).selectExpr("id", "0 AS value")
    new_df = spark.range(20_000, 1_000_000).selectExpr(
        "id", "INT(id % 10 = 0) AS value"
    )
    assert change_shares(old_df, new_df, KEY).first() == (
        900_000,
        980_000,
        0.1,
        0.088,
        0.02,
    )


def test_forecast_matches_least_squares_with_zero_filled_hours(spark):
    rng = random.Random(4)
    start = datetime(2024, 3, 1)
    timestamps = [
        start + timedelta(rng.randrange(-2, 23), hours=rng.choice([2, 2.9, 23.5]))
        for _ in range(400)
    ]
    df = create_local_df(spark, zip([*timestamps, None]), "at timestamp_ntz")
    forecast = dict(
        forecast_hourly_rows(
            df, "at", start.date(), date(2024, 3, 21), days_ahead=3
        ).collect()
    )
    days = [start + timedelta(n) for n in range(24)]
    design_matrix = np.array(
        [[1, n, day.weekday() >= 5] for n, day in enumerate(days)], dtype=float
    )
    counts = Counter((ts.date(), ts.hour) for ts in timestamps)
    assert len(forecast) == 72
    for hour in range(24):
        coefficients = np.linalg.lstsq(
            design_matrix[:21], [counts[day.date(), hour] for day in days[:21]]
        )[0]
        predicted = [forecast[day + timedelta(hours=hour)] for day in days[21:]]
        assert predicted == pytest.approx(design_matrix[21:] @ coefficients, abs=1e-9)


def test_change_scores_meet_auc_threshold_on_held_out_run(spark, data_dir):
    scored = pd.DataFrame(
        planning.predict_row_changes(spark, data_dir).collect(),
        columns=["id", "score", "changed"],
    )
    current_txns = get_transactions_by_id(data_dir, 2)
    next_txns = get_transactions_by_id(data_dir, 3)
    assert dict(zip(scored.id, scored.changed)) == {
        key: next_txns.get(key) != row for key, row in current_txns.items()
    }
    assert len(scored) == len(current_txns) and scored.score.between(0, 1).all()
    positives = scored.changed.sum()
    negatives = (~scored.changed).sum()
    auc = (
        scored.score.rank()[scored.changed].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.75


def test_change_scores_have_no_leakage_from_predicted_run(
    spark, distorted_dir, tmp_path
):
    connect_duckdb(distorted_dir).sql("FROM txn_states WHERE run_no < 3").write_parquet(
        str(tmp_path / "txn_states.parquet")
    )
    scores_with_holdout, scores_without_holdout = (
        dict(planning.predict_row_changes(spark, folder).drop("changed").collect())
        for folder in (distorted_dir, str(tmp_path))
    )
    assert (
        scores_with_holdout == scores_without_holdout
        and None not in scores_without_holdout.values()
    )


def test_unseen_and_null_features_fall_back_to_parent_groups(spark):
    history = (
        [("open", 1, True)] * 90 + [("open", 2, False)] * 10 + [(None, 1, False)] * 100
    )
    model = ChangeModel.fit(
        create_local_df(spark, history, "state string, age int, changed boolean"),
        ["state", "age"],
    )
    global_rate = (90 + 20 * 0.5) / 220
    open_state_rate = (90 + 20 * global_rate) / 120
    null_state_rate = 20 * global_rate / 120
    expected = {
        ("open", 1): (90 + 20 * open_state_rate) / 110,
        ("open", 2): 20 * open_state_rate / 30,
        ("open", None): open_state_rate,
        (None, 1): 20 * null_state_rate / 120,
        ("new", 1): global_rate,
    }
    scored = model.score(
        create_local_df(spark, expected, "state string, age int")
    ).collect()
    assert {row[:2]: row[2] for row in scored} == pytest.approx(expected)


def test_flags_only_injected_anomalies(spark):
    rng = np.random.default_rng(5)
    batches = {
        ("young", 2): (10, 0, 0),
        ("young", 3): (9000, 9000, 0),
        ("large", 1): (10**6, 0, 0),
    }
    for folder, baseline_size in (("small", 15), ("large", 5000)):
        for seq in range(2, 80):
            size = int(rng.poisson(baseline_size * rng.lognormal(0, 0.2)))
            batches[folder, seq] = (
                size,
                int(rng.binomial(size, 0.1)),
                int(rng.binomial(size, 0.01)),
            )
    batches |= {
        ("small", 10): (5000, 500, 50),
        ("large", 20): (0, 0, 0),
        ("large", 30): (5000, 3000, 900),
    }
    schema = f"folder string, {SEQ} bigint, n_records bigint, n_deletes bigint, n_rejects bigint"
    df = create_local_df(
        spark, [(*batch, *counts) for batch, counts in batches.items()], schema
    )
    flagged = (
        flag_outliers(df, {"n_deletes": "deletes", "n_rejects": "rejects"})
        .where("is_unusual")
        .collect()
    )
    assert {(row.folder, row[SEQ]): row.reasons for row in flagged} == {
        ("small", 10): ["high_size"],
        ("large", 20): ["low_size"],
        ("large", 30): ["high_deletes", "high_rejects"],
    }


def test_anomaly_detection_profiles_every_batch_file(spark, any_dir):
    sql = f"""WITH {DECODED_RECORDS_CTE}
              SELECT folder, batch_seq, count(line_no) AS n_records, count(reason) AS n_rejects
              FROM batches LEFT JOIN records USING (folder, batch_seq) GROUP BY ALL"""
    flagged_df = text_zone.flag_unusual_batches(spark, any_dir)
    assert_matches_sql(
        flagged_df.select("folder", "batch_seq", "n_records", "n_rejects"), sql, any_dir
    )
