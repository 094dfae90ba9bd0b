"""Approximate audience sizes and heavy hitters, computed from mergeable sketches of bounded size."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
    to_date,
)

from playmart.functions.dates import DEFAULT_CALENDAR, Calendar
from playmart.reports.tiers import tier_and_month
from playmart.sources.tables import TableSpec

DAILY_SKETCHES = TableSpec(
    "play_date date, plan_code string, plays bigint, listeners binary",
    key=("play_date", "plan_code"),
)

# 2^14 HyperLogLog (HLL) registers: at most 16 KB per sketch and a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Pre-aggregate partial sketches into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _REGISTER_BITS)


def monthly_audience(plays: DataFrame, item: str = "content_id") -> DataFrame:
    """Return exact play counts and approximate distinct listener and item counts per tier and month."""
    return plays.groupBy(*tier_and_month()).agg(
        count("*").alias("plays"),
        hll_sketch_estimate(_distinct_sketch("user_id")).alias("listeners"),
        hll_sketch_estimate(_distinct_sketch(item)).alias("distinct_items"),
    )


def daily_sketches(plays: DataFrame) -> DataFrame:
    """Return play counts and listener HLL sketches per day and tier, which can be merged over any date range."""
    return plays.groupBy(to_date("started_at").alias("play_date"), "plan_code").agg(
        count("*").alias("plays"), _distinct_sketch("user_id").alias("listeners")
    )


def rolling_audience(
    sketches: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, days: int = 30
) -> DataFrame:
    """Return plays and approximate listeners per tier over a rolling window of `days` ending on each calendar date."""
    window_end_dates = explode(sequence("play_date", date_add("play_date", days - 1)))
    return (
        sketches.withColumn("full_date", window_end_dates)
        .filter(col("full_date").between(calendar.first_day, calendar.last_day))
        .groupBy("full_date", "plan_code")
        .agg(
            F.sum("plays").alias(f"plays_{days}d"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias(f"listeners_{days}d"),
        )
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all users and items with at least `min_share` of events, and none with less than half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is sized to
    keep the error within `min_share` / 5, and the cutoff is midway between the inclusion and exclusion bounds.
    """
    num_counters = ceil(17.5 / min_share)
    top_k = ceil(2 / min_share)
    keys = events.selectExpr(
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
        "stack(2, 'user', user_id, 'content', content_id) AS (kind, key_id)",
    )
    sketches = (
        keys.groupBy("kind", "merge_group")
        .agg(
            count("*").alias("plays"),
            expr(f"approx_top_k_accumulate(key_id, {num_counters}) AS sketch"),
        )
        .groupBy("kind")
        .agg(
            F.sum("plays").alias("plays"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
    )
    return (
        sketches.selectExpr(
            "kind", "plays", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(col("count") >= 0.75 * min_share * col("plays"))
        .selectExpr("kind", "bigint(item) AS key_id", "count AS estimated_plays")
    )
