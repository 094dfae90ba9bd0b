"""Reports on each user's listening activity over time.

Plays are aggregated by day or week before applying window functions, so even the most active user has one
row per period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    element_at,
    explode,
    expr,
    floor,
    lag,
    lit,
    min_by,
    sequence,
    to_date,
    unix_date,
)

from playmart.functions.dates import DEFAULT_CALENDAR, Calendar, week_start
from playmart.functions.measures import TOTAL_TYPE, total
from playmart.warehouse.history import FREE_PLAN


def weekly_minutes(plays: DataFrame) -> DataFrame:
    """Return total minutes and the last play time per user and week (starting Monday). Inactive weeks have no row."""
    return plays.groupBy("user_id", week_start("started_at").alias("week_start")).agg(
        total("minutes_played").alias("minutes"), F.max("started_at").alias("last_play")
    )


def with_previous_week(weekly_totals: DataFrame) -> DataFrame:
    """Add the user's previous active week, its minutes and the change in minutes. The weeks need not be adjacent."""
    window = Window.partitionBy("user_id").orderBy("week_start")
    lagged = weekly_totals.withColumns(
        {
            "previous_week": lag("week_start").over(window),
            "previous_minutes": lag("minutes").over(window),
        }
    )
    return lagged.withColumn(
        "minutes_change", expr("minutes - previous_minutes").cast(TOTAL_TYPE)
    )


def audience_flow(plays: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Count first-time, retained and returning listeners per full week, and those lost since the previous week."""
    full_weeks = calendar.full_weeks()
    weekly_counts = (
        with_previous_week(
            weekly_minutes(plays.filter(full_weeks.contains("started_at")))
        )
        .groupBy("week_start")
        .agg(
            count("*").alias("listeners"),
            expr("count_if(previous_week IS NULL)").alias("first_time"),
            expr("count_if(previous_week = week_start - 7)").alias("retained"),
        )
    )
    # Carry each week's listener count forward, so the next week gets a row even if it has no listeners.
    stacked_counts = weekly_counts.selectExpr(
        """stack(2, week_start, listeners, first_time, retained, 0L, week_start + 7, 0L, 0L, 0L, listeners)
        AS (week_start, listeners, first_time, retained, week_before)"""
    )
    return (
        stacked_counts.filter(col("week_start") < full_weeks.end.date())
        .groupBy("week_start")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("listeners", "first_time", "retained")
            ),
            expr("sum(listeners - first_time - retained)").alias("returned"),
            expr("sum(week_before - retained)").alias("lost"),
        )
    )


def trailing_minutes(plays: DataFrame) -> DataFrame:
    """Return daily minutes and rolling 7-day and 28-day totals for each user's active days."""
    daily_totals = plays.groupBy(
        "user_id", to_date("started_at").alias("play_date")
    ).agg(F.sum("minutes_played").alias("minutes"))
    window = Window.partitionBy("user_id").orderBy("day")

    def rolling_sum(num_days: int) -> Column:
        return (
            F.sum("minutes").over(window.rangeBetween(1 - num_days, 0)).cast(TOTAL_TYPE)
        )

    return daily_totals.withColumn("day", unix_date("play_date")).select(
        "user_id",
        "play_date",
        col("minutes").cast(TOTAL_TYPE),
        rolling_sum(7).alias("minutes_7d"),
        rolling_sum(28).alias("minutes_28d"),
        (col("day") - lag("day").over(window)).alias("days_since_previous"),
    )


def client_sessions(plays: DataFrame, plan_codes: Sequence[str]) -> DataFrame:
    """Aggregate plays by user and client-assigned session ID; `tiers` > 1 indicates a mid-session plan change.

    Each tier is encoded as its position in `plan_codes`, which must list all tiers, and tier sets as bitmasks.
    Numeric-only buffers let Spark use hash aggregation, whereas strings would force sort aggregation.
    """
    plan_code_array = lit(list(plan_codes)).cast("array<string>")
    mask_indices = range(len(plan_codes) // 64 + 1)
    tier_count = " + ".join(
        f"bit_count(bit_or(IF(tier DIV 64 = {i}, shiftleft(1L, tier), 0)))"
        for i in mask_indices
    )
    return (
        plays.withColumn(
            "tier", array_position(plan_code_array, col("plan_code")).cast("int")
        )
        .groupBy("user_id", "session_id")
        .agg(
            F.min("started_at").alias("first_play"),
            F.max("started_at").alias("last_play"),
            count("*").alias("plays"),
            F.sum("completed_plays").alias("completed_plays"),
            count_distinct("content_id").alias("distinct_items"),
            total("minutes_played").alias("minutes"),
            element_at(plan_code_array, min_by("tier", "started_at")).alias(
                "first_tier"
            ),
            expr(tier_count).cast("bigint").alias("tiers"),
        )
    )


def signup_retention(
    plays: DataFrame, users: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return weekly active users and retention for each weekly signup cohort, starting from its signup week."""
    cohort_users = users.filter(
        col("signup_date").between(calendar.first_day, calendar.last_day)
    ).select("user_id", week_start("signup_date").alias("cohort_week"))
    max_week_number = floor(datediff(lit(calendar.last_day), "cohort_week") / 7).cast(
        "int"
    )
    cohort_weeks = (
        cohort_users.groupBy("cohort_week")
        .agg(count("*").alias("cohort_size"))
        .withColumn("week_number", explode(sequence(lit(0), max_week_number)))
    )
    week_number = (
        floor(datediff("started_at", "cohort_week") / 7)
        .cast("int")
        .alias("week_number")
    )
    activity = (
        plays.join(cohort_users, "user_id")
        .groupBy("user_id", "cohort_week", week_number)
        .agg(bool_or(col("plan_code") != FREE_PLAN).alias("paid"))
        .groupBy("cohort_week", "week_number")
        .agg(
            count("*").alias("active_users"),
            count_if("paid").alias("paid_active_users"),
        )
    )
    retention = cohort_weeks.join(
        activity, ["cohort_week", "week_number"], "left"
    ).fillna(0)
    return retention.selectExpr("*", "active_users / cohort_size AS retention")
