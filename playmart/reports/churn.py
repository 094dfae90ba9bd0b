"""Churn risk reports for paying users with declining listening time or no recent activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    expr,
    isnull,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from playmart.folders import materialize
from playmart.functions.dates import DEFAULT_CALENDAR, Calendar
from playmart.functions.measures import total_or_zero, total
from playmart.reports.habits import weekly_minutes, with_previous_week
from playmart.warehouse.history import paying_users

MIN_COMPARISONS = 2
IDLE_PERIOD = timedelta(days=30)


def user_trends(weekly_totals: DataFrame) -> DataFrame:
    """Summarize active weeks in one row per user, including how often minutes declined between them."""
    return (
        with_previous_week(weekly_totals)
        .groupBy("user_id")
        .agg(
            count("previous_minutes").alias("weeks_compared"),
            expr("count_if(minutes < previous_minutes)").alias("weeks_declined"),
            F.max("week_start").alias("last_week"),
            max_by("minutes", "week_start").alias("last_minutes"),
            F.max("last_play").alias("last_play"),
            total("minutes").alias("minutes"),
        )
    )


def has_only_declines(min_comparisons: int = MIN_COMPARISONS) -> Column:
    """Return a predicate for `user_trends` rows with at least `min_comparisons` comparisons, all of them declines."""
    return (col("weeks_compared") >= min_comparisons) & (
        col("weeks_declined") == col("weeks_compared")
    )


def declining_payers(
    plays: DataFrame, history: DataFrame, min_comparisons: int = MIN_COMPARISONS
) -> DataFrame:
    """Return paying users whose minutes strictly decreased from each active week to the next."""
    declining_users = user_trends(weekly_minutes(plays)).filter(
        has_only_declines(min_comparisons)
    )
    payers = declining_users.join(paying_users(history), "user_id", "left_semi")
    return payers.select("user_id", "weeks_compared", "weeks_declined")


def _payers_with_inactivity(
    activity: DataFrame, history: DataFrame, idle_period: timedelta
) -> DataFrame:
    """Flag inactive paying users relative to the latest play in the dataset, so results are reproducible."""
    activity = materialize(activity, "activity")
    cutoff = activity.agg(F.max("last_play") - lit(idle_period)).scalar()
    payers = paying_users(history).join(activity, "user_id", "left")
    return payers.withColumn(
        "inactive", isnull("last_play") | (col("last_play") < cutoff)
    )


def idle_payers(
    plays: DataFrame, history: DataFrame, idle_period: timedelta = IDLE_PERIOD
) -> DataFrame:
    """Return paying users with no plays in the dataset's last `idle_period`, including those who never played."""
    activity = plays.groupBy("user_id").agg(F.max("started_at").alias("last_play"))
    payers = _payers_with_inactivity(activity, history, idle_period)
    return payers.filter("inactive").select("user_id", "plan_code").orderBy("user_id")


def payers_at_risk(
    plays: DataFrame,
    history: DataFrame,
    min_comparisons: int = MIN_COMPARISONS,
    idle_period: timedelta = IDLE_PERIOD,
) -> DataFrame:
    """Return paying users who are declining, inactive or both, with their monthly price as the revenue at risk."""
    payers = _payers_with_inactivity(
        user_trends(weekly_minutes(plays)), history, idle_period
    )
    return payers.select(
        "user_id",
        "plan_code",
        "monthly_price",
        coalesce(has_only_declines(min_comparisons), lit(False)).alias("declining"),
        "inactive",
        "last_play",
        total_or_zero("minutes").alias("minutes"),
    ).filter("declining OR inactive")


def decline_streaks(
    plays: DataFrame,
    history: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    min_weeks: int = 3,
) -> DataFrame:
    """Return paying users' maximal streaks of at least `min_weeks` consecutive weekly declines.

    Only full calendar weeks are included, and inactive weeks count as zero minutes. A decline can only follow
    an active week, so comparing each active week with the week after it avoids gap-filling inactive weeks.
    """
    full_weeks = calendar.full_weeks()
    final_week = lit(full_weeks.end.date() - timedelta(weeks=1))
    payer_plays = plays.filter(full_weeks.contains("started_at")).join(
        paying_users(history), "user_id", "left_semi"
    )

    window = Window.partitionBy("user_id").orderBy("week_start")
    next_week = date_add("week_start", 7)
    next_minutes = total_or_zero(
        when(lead("week_start").over(window) == next_week, lead("minutes").over(window))
    )
    declines = (
        weekly_minutes(payer_plays)
        .withColumns({"next_week": next_week, "next_minutes": next_minutes})
        .filter(
            (col("next_minutes") < col("minutes")) & (col("next_week") <= final_week)
        )
    )
    # Gaps and islands: the week start minus its row number in weeks is constant within a streak.
    streak_key = date_sub("week_start", row_number().over(window) * 7)
    streaks = (
        declines.withColumn("run", streak_key)
        .groupBy("user_id", "run")
        .agg(
            F.min("next_week").alias("first_week"),
            F.max("next_week").alias("last_week"),
            count("*").alias("weeks_declined"),
            F.max("minutes").alias("minutes_before"),
            F.min("next_minutes").alias("minutes_last"),
            (F.max("next_week") == final_week).alias("ongoing"),
        )
    )
    return streaks.filter(col("weeks_declined") >= min_weeks).drop("run")
