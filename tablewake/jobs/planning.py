"""Capacity planning jobs: estimates and forecasts for sizing loads, merges and sync intervals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tablewake.functions.columns import SEQ, any_null
from tablewake.jobs.tables import (
    ACCOUNT_KEY,
    RUNS,
    TXN_KEY,
    load_account_changes,
    load,
    txns_at,
    load_valid_account_changes,
    rename_report_columns,
)
from tablewake.operators.estimates import (
    estimate_changed_key_counts,
    extract_ranges,
    find_frequent_keys,
    estimate_replication_lag,
)
from tablewake.operators.models import (
    ChangeModel,
    age_bucket,
    forecast_hourly_rows,
    label_changes,
)

LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
HISTORY = (date(2024, 1, 1), date(2024, 2, 29))
CHANGE_FEATURES = ("is_incomplete", "txn_status", "was_modified", "age_class")
# Nulls in these transaction columns tend to be filled in by a later update.
ESSENTIAL_COLUMNS = (
    "card_id",
    "merchant_id",
    "amount",
    "currency",
    "txn_status",
    "created_on",
)


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts changed, per batch and cumulatively."""
    return rename_report_columns(
        estimate_changed_key_counts(
            load_valid_account_changes(spark, data_dir), ACCOUNT_KEY
        )
    )


def approx_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case replication lag (change to landing) for each batch after the full load."""
    changes = load_account_changes(spark, data_dir, "landed_at").filter(col(SEQ) > 1)
    return rename_report_columns(
        estimate_replication_lag(changes, "modified_on", "landed_at", LAG_QUANTILES)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find hot keys: accounts with a disproportionate share of all changes."""
    return find_frequent_keys(
        load_valid_account_changes(spark, data_dir), ACCOUNT_KEY, min_share
    )


def approx_extract_ranges(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Partition the transaction IDs into ranges of roughly equal size for parallel reads."""
    id_ranges = extract_ranges(txns_at(spark, data_dir, 3), "txn_id", ranges)
    return id_ranges.withColumnsRenamed({"low": "low_id", "high": "high_id"})


def forecast_change_volume(
    spark: SparkSession, data_dir: str, days_ahead: int = 7
) -> DataFrame:
    """Forecast hourly counts of new transactions and payments for the next ``days_ahead`` days."""

    def forecast(table_name: str, df: DataFrame) -> DataFrame:
        hourly_forecast = forecast_hourly_rows(df, "created_on", *HISTORY, days_ahead)
        return hourly_forecast.select(lit(table_name).alias("table_name"), "*")

    return forecast("txns", txns_at(spark, data_dir, 3)).union(
        forecast("payments", load(spark, data_dir, "payments"))
    )


def predict_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a change model on runs 1 and 2 and score the run 2 transactions. Run 3 only provides evaluation labels."""
    run1_df, run2_df, run3_df = (txns_at(spark, data_dir, run) for run in RUNS)

    def build_features(txns: DataFrame) -> dict[str, Column]:
        return {
            "is_incomplete": any_null(ESSENTIAL_COLUMNS),
            "was_modified": isnotnull("modified_on"),
            "age_class": age_bucket(txns, "created_on"),
        }

    training_df = label_changes(run1_df, run2_df, TXN_KEY).withColumns(
        build_features(run1_df)
    )
    scored_df = ChangeModel.fit(training_df, CHANGE_FEATURES).score(
        run2_df.withColumns(build_features(run2_df))
    )
    return label_changes(scored_df, run3_df, TXN_KEY).select(
        "txn_id", "change_score", "changed"
    )
