"""Lightweight statistical models for sync planning. Each is fitted from aggregates in one pass over the data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    count,
    count_if,
    expr,
    floor,
    greatest,
    grouping_id,
    lit,
    log2,
    percentile,
    size,
    struct,
    unix_date,
    when,
)

from tablewake.functions.columns import (
    SEQ,
    quote_identifiers,
    column,
    data_columns,
    payload_columns,
    quote_identifier,
)
from tablewake.operators.compare import OLD, pair_marker, join_snapshots
from tablewake.session import prepare_lookup

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def forecast_hourly_rows(
    df: DataFrame, stamp: str, start_date: date, end_date: date, days_ahead: int
) -> DataFrame:
    """Forecast ``predicted_rows`` per ``hour_start`` for the days after ``end_date``, from a timezone-naive column.

    For each hour of the day, daily counts are fitted by least squares with an intercept, a trend and a
    weekend indicator. All 24 regressions share a design matrix, so Spark computes only three sums per hour.
    Hours without rows add nothing to the sums and so count as zero.
    """
    n_days = (end_date - start_date).days + 1
    days = [start_date + timedelta(n) for n in range(n_days + days_ahead)]
    design_matrix = np.array(
        [[1, n, day.weekday() >= 5] for n, day in enumerate(days)], dtype=float
    )
    x_train = design_matrix[:n_days]
    x_forecast = design_matrix[n_days:]
    weights = np.linalg.lstsq(x_train.T @ x_train, x_forecast.T)[0].T

    timestamp_col = quote_identifier(stamp)
    history_filter = f"{timestamp_col} >= TIMESTAMP_NTZ'{start_date}' AND {timestamp_col} < TIMESTAMP_NTZ'{end_date + timedelta(1)}'"
    features_df = df.filter(history_filter).selectExpr(
        f"hour({timestamp_col}) AS hour",
        "1 AS level",
        f"datediff(DATE({timestamp_col}), DATE'{start_date}') AS trend",
        f"INT(weekday(DATE({timestamp_col})) >= 5) AS weekend",
    )
    all_hours_df = df.sparkSession.range(0, 24, numPartitions=1).selectExpr(
        "INT(id)", "0", "0", "0"
    )
    sums_df = (
        features_df.union(all_hours_df)
        .groupBy("hour")
        .agg(*(F.sum(feature).alias(feature) for feature in features_df.columns[1:]))
    )
    forecasts_sql = ", ".join(
        f"struct(TIMESTAMP_NTZ'{day}' + hour * INTERVAL 1 HOUR AS hour_start,"
        f" level * {level!r}D + trend * {trend!r}D + weekend * {weekend!r}D AS predicted_rows)"
        for day, (level, trend, weekend) in zip(days[n_days:], weights.tolist())
    )
    return sums_df.selectExpr(f"inline(array({forecasts_sql}))")


def label_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each old row as ``changed`` if it is missing from ``new_df`` or differs in a column of ``new_df``."""
    joined_df = join_snapshots(old_df, new_df, keys, "left")
    old_cols = [
        quote_identifier(name) if name in keys else f"{OLD}.{quote_identifier(name)}"
        for name in data_columns(old_df)
    ]
    return joined_df.select(
        *old_cols,
        pair_marker(joined_df, payload_columns(new_df, keys))
        .isNotNull()
        .alias("changed"),
    )


def age_bucket(df: DataFrame, stamp: str) -> Column:
    """Bucket each row's age in days on a log2 scale, relative to the snapshot date.

    The snapshot date is estimated as a high percentile of the timestamps, so a few future-dated rows do not
    shift it. The percentile is exact and needs one counter per distinct day.
    """
    day = unix_date(column(stamp).cast("date"))
    snapshot_day = df.agg(ceil(percentile(day, 0.999))).first()[0]
    return when(
        day.isNotNull(), floor(log2(greatest((snapshot_day or 0) - day, lit(0)) + 1))
    )


@dataclass(frozen=True)
class ChangeModel:
    """Estimate a row's change probability from the change rate of similar rows, with hierarchical smoothing.

    ``features`` are ordered from most to least informative, and each one subdivides the previous group.
    Each group's rate is shrunk towards its parent's rate, using ``prior_rows`` as a pseudocount. Rare and
    unseen feature combinations therefore back off to the parent group's estimate.
    """

    features: tuple[str, ...]
    counts: DataFrame
    prior_rows: float = 20.0

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, features: Sequence[str], label_col: str = "changed"
    ) -> "ChangeModel":
        """Count rows and changes for every prefix of the feature list in a single rollup."""
        counts_df = labelled_df.rollup(*quote_identifiers(features)).agg(
            (len(features) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("n_rows"),
            count_if(column(label_col)).alias("n_changed"),
        )
        return cls(tuple(features), counts_df)

    def score(self, df: DataFrame, output_col: str = "change_score") -> DataFrame:
        """Add a column with each row's change probability, which is never null.

        Probabilities are computed once per distinct feature combination and then joined back to the rows.
        """
        features = quote_identifiers(self.features)
        feature_key = struct(*features).alias("__cell__")
        masked_features = (
            f"IF(depth > {n}, __cell__.{feature}, NULL) AS {feature}"
            for n, feature in enumerate(features)
        )
        groups_df = (
            df.select(feature_key)
            .distinct()
            .selectExpr("__cell__", f"explode(sequence(0, {len(features)})) AS depth")
            .selectExpr(
                "__cell__",
                "depth",
                f"struct({', '.join(masked_features)}) AS __group__",
            )
        )
        counts_df = self.counts.select(
            "depth", struct(*features).alias("__group__"), "n_rows", "n_changed"
        )
        smoothed_rate = expr(
            f"""aggregate(sort_array(collect_list(struct(depth, n_rows, n_changed))), 0.5D,
            (wider, g) -> (zeroifnull(g.n_changed) + {self.prior_rows}D * wider)
                          / (zeroifnull(g.n_rows) + {self.prior_rows}D))"""
        )
        scores_df = (
            groups_df.join(counts_df, ["depth", "__group__"], "left")
            .groupBy("__cell__")
            .agg(smoothed_rate.alias(output_col))
        )
        return (
            df.select("*", feature_key)
            .join(prepare_lookup(scores_df), "__cell__", "left")
            .drop("__cell__")
        )


def flag_outliers(
    batches_df: DataFrame,
    ratio_names: Mapping[str, str],
    threshold: float = 4.0,
    min_history: int = 5,
) -> DataFrame:
    """Flag batches that are outliers within their folder, using robust z-scores.

    ``batches_df`` has ``folder``, ``__seq__``, ``n_records`` and the count columns that ``ratio_names`` maps
    to metric names. Each deviation from the folder's median is scaled by the folder's median absolute
    deviation (MAD) combined with the sampling noise for a batch of that size. Using medians keeps the
    outliers from distorting the baseline.

    Adds ``usual_records``, ``score`` (the largest absolute z-score), ``reasons`` and ``is_unusual``. The
    score is null for batch 1, which is a full load, and for folders with fewer than ``min_history``
    subsequent batches.
    """
    # Apply variance-stabilizing transforms to the counts and ratios.
    metrics = {"size": "ln(n_records + 1)"} | {
        name: f"asin(sqrt(try_divide({count_col}, n_records)))"
        for count_col, name in ratio_names.items()
    }
    # A ratio has sampling error in both this batch and the baseline, where a rare category may never appear.
    ratio_variance = "0.25D * (try_divide(1, n_records) + exp(-usual_size))"
    variances = {"size": "exp(-usual_size)"} | dict.fromkeys(
        ratio_names.values(), ratio_variance
    )
    metrics_df = batches_df.withColumns(
        {name: expr(f"IF({SEQ} > 1, {sql}, NULL)") for name, sql in metrics.items()}
    )

    def compute_medians(df: DataFrame, **expressions: str) -> DataFrame:
        aggregates = (
            expr(f"percentile_approx({sql}, 0.5) AS {name}")
            for name, sql in expressions.items()
        )
        return df.groupBy("folder").agg(count("size").alias("n_history"), *aggregates)

    baseline_df = compute_medians(
        metrics_df, **{f"usual_{name}": name for name in metrics}
    ).drop("n_history")
    with_baseline_df = metrics_df.join(baseline_df, "folder")
    mad_df = compute_medians(
        with_baseline_df,
        **{f"spread_{name}": f"abs({name} - usual_{name})" for name in metrics},
    )
    z_scores_sql = ", ".join(
        f"struct('{name}' AS measure,"
        f" ({name} - usual_{name}) / sqrt(power({_MAD_TO_SIGMA} * spread_{name}, 2) + {variances[name]}) AS z)"
        for name in metrics
    )
    scored_df = with_baseline_df.join(mad_df, "folder").withColumn(
        "deviations",
        expr(f"IF(n_history >= {min_history}, array({z_scores_sql}), array())"),
    )
    return scored_df.selectExpr(
        *quote_identifiers(batches_df.columns),
        "BIGINT(round(exp(usual_size) - 1)) AS usual_records",
        "array_max(transform(deviations, d -> abs(d.z))) AS score",
        f"""transform(filter(deviations, d -> abs(d.z) > {threshold}),
                      d -> IF(d.z > 0, 'high_', 'low_') || d.measure) AS reasons""",
    ).withColumn("is_unusual", size("reasons") > 0)
