"""Listening reports by tier, with each play attributed to the user's tier at play time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    month,
    when,
    year,
)

from playmart.functions.measures import TOTAL_TYPE, total_or_zero, percent_of, total
from playmart.warehouse.history import FREE_PLAN

CUBE_ATTRIBUTES = ("plan_code", "country", "content_type", "device_type")


def tier_and_month() -> list[Column]:
    """Return the grouping columns for the monthly reports."""
    return [
        col("plan_code"),
        year("started_at").alias("year"),
        month("started_at").alias("month"),
    ]


def minutes_by_tier(plays: DataFrame) -> DataFrame:
    """Sum minutes played per tier."""
    return plays.groupBy("plan_code").agg(total("minutes_played").alias("minutes"))


def monthly_listening(plays: DataFrame) -> DataFrame:
    """Aggregate minutes and plays by tier and month, with each row's overall share and rank by minutes."""
    totals = plays.groupBy(*tier_and_month()).agg(
        total("minutes_played").alias("minutes"), F.sum("play_count").alias("plays")
    )
    # Both windows are unpartitioned, but their input has only one row per tier and month.
    grand_total = F.sum("minutes").over(Window.partitionBy())
    rank = F.rank().over(Window.orderBy(desc("minutes")))
    return totals.withColumns(
        {
            "pct_of_total": percent_of(col("minutes"), grand_total),
            "tier_rank": rank.cast("bigint"),
        }
    ).orderBy(desc("minutes"), "plan_code", "year", "month")


def compare_attributions(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Compare minutes per tier under point-in-time attribution and current-tier attribution."""
    current_plans = history.filter("is_current").selectExpr(
        "user_id", "plan_code AS current_plan"
    )
    user_totals = plays.groupBy("user_id", "plan_code").agg(
        F.sum("minutes_played").alias("minutes")
    )
    # Stack one row per attribution method to compute both aggregates in a single scan of the plays.
    stacked = user_totals.join(current_plans, "user_id").selectExpr(
        "stack(2, plan_code, minutes, NULL, current_plan, NULL, minutes) AS (plan_code, at_play, at_present)"
    )
    return (
        stacked.groupBy("plan_code")
        .agg(
            F.sum("at_play").cast(TOTAL_TYPE).alias("minutes_point_in_time"),
            F.sum("at_present").cast(TOTAL_TYPE).alias("minutes_naive_current"),
            total_or_zero(total("at_play") - total("at_present")).alias("difference"),
        )
        .orderBy("plan_code")
    )


def listening_per_user_and_tier(plays: DataFrame) -> DataFrame:
    """Return the first and last play time, play count and total minutes per user and tier."""
    return plays.groupBy("user_id", "plan_code").agg(
        F.min("started_at").alias("first_play"),
        F.max("started_at").alias("last_play"),
        count("*").alias("plays"),
        total("minutes_played").alias("minutes"),
    )


def listening_per_country(plays: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate listening by country and tier at play time.

    `moved_minutes` covers users whose current country differs from their country at play time.
    The plays must have been attributed using `versions` that track the country.
    """
    current_countries = versions.filter("is_current").selectExpr(
        "user_id", "country AS final_country"
    )
    user_totals = plays.groupBy("user_id", "country", "plan_code").agg(
        count("*").alias("plays"), F.sum("minutes_played").alias("minutes")
    )
    return (
        user_totals.join(current_countries, "user_id")
        .groupBy("country", "plan_code")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("listeners"),
            total("minutes").alias("minutes"),
            total(expr("IF(country <=> final_country, NULL, minutes)")).alias(
                "moved_minutes"
            ),
        )
    )


def listening_after_billing_end(plays: DataFrame) -> DataFrame:
    """Measure listening attributed to a paid tier after its billing period ended, per tier and month.

    The history fills gaps from pauses and cancellations; this quantifies the impact. Requires `ended_at` in `plays`.
    """
    is_unbilled = col("started_at") >= col("ended_at")
    totals = (
        plays.filter(col("plan_code") != FREE_PLAN)
        .groupBy(*tier_and_month())
        .agg(
            count("*").alias("plays"),
            count_if(is_unbilled).alias("unbilled_plays"),
            total("minutes_played").alias("minutes"),
            total(when(is_unbilled, col("minutes_played"))).alias("unbilled_minutes"),
        )
    )
    return totals.withColumn(
        "pct_unbilled", percent_of(col("unbilled_minutes"), col("minutes"))
    )


def top_artists(plays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top artist names by minutes per tier and month. Ties share a rank.

    Requires `artist_name` in `plays`. Spark applies the rank limit in each task, so only candidate rows are shuffled.
    """
    totals = (
        plays.filter("artist_name IS NOT NULL")
        .groupBy(*tier_and_month(), "artist_name")
        .agg(total("minutes_played").alias("minutes"), count("*").alias("plays"))
    )
    rank = F.rank().over(
        Window.partitionBy("plan_code", "year", "month").orderBy(desc("minutes"))
    )
    top_ranked = totals.withColumn("artist_rank", rank).filter(
        col("artist_rank") <= top_n
    )
    return top_ranked.withColumn("artist_rank", col("artist_rank").cast("bigint"))


def measure_cube(plays: DataFrame) -> DataFrame:
    """Cube the additive measures over `CUBE_ATTRIBUTES`; `rolled_up` is the grouping ID bitmask.

    Plays are pre-aggregated at the finest grain, so only aggregated rows expand into the 16 grouping sets.
    """
    pre_aggregated = plays.groupBy(*CUBE_ATTRIBUTES).agg(
        count("*").alias("plays"),
        F.sum("completed_plays").alias("completed_plays"),
        F.sum("minutes_played").alias("minutes"),
    )
    cube = pre_aggregated.cube(*CUBE_ATTRIBUTES).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("plays").alias("plays"),
        F.sum("completed_plays").alias("completed_plays"),
        total("minutes").alias("minutes"),
    )
    return cube.select(
        "rolled_up", *CUBE_ATTRIBUTES, "plays", "completed_plays", "minutes"
    )
