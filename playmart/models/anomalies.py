"""Hourly anomaly detection on each source system's volume, reject rate and late-arrival rate.

Baselines use medians, so they are robust to the incidents being detected. Every score can be read as a
z-score. All window functions run over hourly aggregates, never over individual deliveries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    hour,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    median,
    nullif,
    nullifzero,
    sort_array,
    sqrt,
    timestamp_diff,
    to_date,
    when,
    zeroifnull,
)

from playmart.functions.text import concat_matching_names

_COUNT_COLUMNS = ("deliveries", "unusable", "late")
# Median absolute deviation (MAD) of the standard normal distribution.
_NORMAL_MAD = 0.6745
# A system with no deliveries for this long is considered down, and those hours are excluded from its baselines.
_OUTAGE_THRESHOLD_HOURS = 24


def score_hours(
    hourly_counts: DataFrame, threshold: float = 4.0, context_days: int = 7
) -> DataFrame:
    """Score every hour of `hourly_arrivals`, including missing hours, and label anomalies beyond `threshold`.

    Volume is compared with the same hour of day over the `context_days` before and after, which accounts for daily
    seasonality and trend. Rates are compared with the system's median daily rate. During downtime the baseline volume
    is forward-filled, and all those hours are labeled `outage` if a day without deliveries is anomalous.
    """
    partition_cols = "source_system", hour("hour_start")
    context_window = Window.partitionBy(*partition_cols, "down_since").orderBy(
        "hour_start"
    )
    context_counts = collect_list("deliveries").over(
        context_window.rowsBetween(-context_days, context_days)
    )
    rolling_median = expr("IF(down_since IS NULL, nearby[size(nearby) DIV 2], NULL)")
    baseline = last(rolling_median, ignorenulls=True).over(
        Window.partitionBy(*partition_cols).orderBy("hour_start")
    )
    hourly_df = (
        _fill_missing_hours(hourly_counts)
        .withColumn("nearby", sort_array(context_counts))
        .withColumns(
            {
                "normal_deliveries": zeroifnull(baseline),
                "usable": expr("deliveries - unusable"),
            }
        )
    )
    hourly_df = _with_baseline_rate(
        hourly_df, "normal_reject_rate", "unusable", "deliveries"
    )
    hourly_df = _with_baseline_rate(hourly_df, "normal_late_rate", "late", "usable")
    scores = {
        "volume_score": _poisson_score(col("deliveries"), col("normal_deliveries")),
        "reject_score": _binomial_score("unusable", "deliveries", "normal_reject_rate"),
        "late_score": _binomial_score("late", "usable", "normal_late_rate"),
    }
    hourly_df = hourly_df.withColumns(scores).withColumns(
        {name: _adjust_for_overdispersion(name) for name in scores}
    )
    expected_per_day = 24 * avg("normal_deliveries").over(
        Window.partitionBy("source_system", "down_since")
    )
    anomaly_conditions = {
        "surge": col("volume_score") > threshold,
        "drop": col("volume_score") < -threshold,
        "outage": isnotnull("down_since")
        & (_poisson_score(lit(0), expected_per_day) < -threshold),
        "rejects": col("reject_score") > threshold,
        "lateness": col("late_score") > threshold,
    }
    return hourly_df.select(
        "hour_start",
        "source_system",
        *_COUNT_COLUMNS,
        "normal_deliveries",
        "normal_reject_rate",
        "normal_late_rate",
        *scores,
        nullif(concat_matching_names(anomaly_conditions), lit("")).alias("anomalies"),
    ).withColumn("flagged", isnotnull("anomalies"))


def _fill_missing_hours(hourly_counts: DataFrame) -> DataFrame:
    """Zero-fill each system's missing hours up to the latest hour of any system, since outages produce no rows."""
    end_hour = hourly_counts.agg(expr("max(hour_start) + INTERVAL 1 HOUR")).scalar()
    next_hour = lead("hour_start").over(
        Window.partitionBy("source_system").orderBy("hour_start")
    )
    gap_hours = timestamp_diff("HOUR", "hour_start", coalesce(next_hour, end_hour)) - 1
    return (
        hourly_counts.withColumn("silent", gap_hours)
        .selectExpr("*", "explode(sequence(0, int(silent))) AS later")
        .selectExpr(
            "source_system",
            f"IF(later > 0 AND silent >= {_OUTAGE_THRESHOLD_HOURS}, hour_start, NULL) AS down_since",
            "timestampadd(HOUR, later, hour_start) AS hour_start",
            *(f"IF(later = 0, {column}, 0) AS {column}" for column in _COUNT_COLUMNS),
        )
    )


def _with_baseline_rate(
    hourly_df: DataFrame, output_col: str, events: str, trials: str
) -> DataFrame:
    """Add each system's median daily rate, smoothed with a pseudocount of 0.5 per day to avoid rates of 0 and 1."""
    day_window = Window.partitionBy("source_system", to_date("hour_start"))
    daily_rate = (F.sum(events).over(day_window) + 0.5) / (
        nullifzero(F.sum(trials).over(day_window)) + 1
    )
    return hourly_df.withColumn(output_col, daily_rate).withColumn(
        output_col, median(output_col).over(Window.partitionBy("source_system"))
    )


def _poisson_score(observed: Column, expected: Column) -> Column:
    """Return the z-score of a Poisson count, using the variance-stabilizing Anscombe transform."""
    return 2 * (sqrt(observed + 0.375) - sqrt(expected + 0.375))


def _binomial_score(events: str, trials: str, rate: str) -> Column:
    """Return the binomial deviance residual, which is approximately normal even with few trials."""

    def deviance_term(observed: str, expected: str) -> str:
        return f"IF({observed} > 0, ({observed}) * ln(({observed}) / ({expected})), 0)"

    deviance = f"2 * ({deviance_term(events, f'{trials} * {rate}')} + {deviance_term(f'{trials} - {events}', f'{trials} * (1 - {rate})')})"
    return expr(
        f"coalesce(sign({events} - {trials} * {rate}) * sqrt(greatest({deviance}, 0)), 0)"
    )


def _adjust_for_overdispersion(score_col: str) -> Column:
    """Scale down scores by each system's robust standard deviation, as real traffic varies more than modeled."""
    uptime_abs_score = when(isnull("down_since"), F.abs(score_col))
    robust_stddev = (
        median(uptime_abs_score).over(Window.partitionBy("source_system")) / _NORMAL_MAD
    )
    return col(score_col) / greatest(robust_stddev, lit(1.0))
