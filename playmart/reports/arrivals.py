"""Reports on ingestion latency and data quality for the source systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    percentile_approx,
    to_date,
    when,
    window,
)

from playmart.warehouse.deliveries import (
    arrived_within,
    delay_micros,
    first_events,
    is_late_delivery,
    is_usable,
    latest_events,
)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def hourly_arrivals(deliveries: DataFrame) -> DataFrame:
    """Count total, unusable, late and early deliveries per hour and source system, for batch or streaming input."""
    valid_started_at = when(is_usable(), col("started_at").try_cast("timestamp"))
    hourly_metrics = (
        deliveries.withColumn("started_at", valid_started_at)
        .groupBy(window("ingested_at", "1 hour"), "source_system")
        .agg(
            count("*").alias("deliveries"),
            count_if(isnull("started_at")).alias("unusable"),
            count_if(is_late_delivery()).alias("late"),
            count_if(delay_micros() < 0).alias("early"),
            F.min("started_at").alias("oldest_play"),
        )
    )
    return hourly_metrics.selectExpr("window.start AS hour_start", "* EXCEPT (window)")


def daily_completeness(deliveries: DataFrame) -> DataFrame:
    """Count events per play date that first arrived within 1, 3 and 7 days, to help size the refresh window."""
    return (
        first_events(deliveries)
        .groupBy(to_date("started_at").alias("play_date"))
        .agg(
            count("*").alias("event_count"),
            count_if(arrived_within(24)).alias("within_1_day"),
            count_if(arrived_within(3 * 24)).alias("within_3_days"),
            count_if(arrived_within(7 * 24)).alias("within_7_days"),
            F.max("ingested_at").alias("complete_at"),
        )
    )


def delay_percentiles(deliveries: DataFrame) -> DataFrame:
    """Estimate play-to-ingestion latency percentiles per source system, using the deliveries retained in Silver."""
    percentiles = percentile_approx(
        delay_micros() / 1e6, [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    metrics = (
        latest_events(deliveries)
        .groupBy("source_system")
        .agg(
            count("*").alias("event_count"),
            count_if("is_late").alias("late_events"),
            percentiles.alias("p"),
        )
    )
    return metrics.selectExpr(
        "* EXCEPT (p)",
        "p[0] AS p50_seconds",
        "p[1] AS p90_seconds",
        "p[2] AS p99_seconds",
    )
