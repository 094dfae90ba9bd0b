"""Subscriber reports: counts per tier, revenue and tier transitions.

Each day is attributed to the user version valid at the start of that day. Versions are converted to date
ranges and never exploded into one row per user and day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    month,
    product,
    to_date,
    when,
    year,
)

from playmart.folders import materialize
from playmart.functions.dates import DEFAULT_CALENDAR, Calendar, instant
from playmart.functions.measures import TOTAL_TYPE, total_or_zero, total
from playmart.operators.point_in_time import point_in_time_join
from playmart.operators.timeline import (
    merge_consecutive_versions,
    with_earlier_sum,
    with_next,
    with_previous,
)


def _subscriber_days(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return versions valid at any midnight in the calendar, with the `first_day` and `last_day` they cover."""

    def last_date_before(timestamp_column: str) -> Column:
        return to_date(col(timestamp_column) - lit(timedelta.resolution))

    date_bounds = {
        "first_day": greatest(
            date_add(last_date_before("valid_from"), 1), lit(calendar.first_day)
        ),
        "last_day": least(last_date_before("valid_to"), lit(calendar.last_day)),
    }
    return history.withColumns(date_bounds).filter("first_day <= last_day")


def accrued_revenue(
    history: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute revenue per tier and month, prorated daily at the monthly price in effect on each day."""
    version_months = _subscriber_days(history, calendar).selectExpr(
        "*",
        "explode(sequence(trunc(first_day, 'month'), last_day, INTERVAL 1 MONTH)) AS month_start",
    )
    active_days = expr(
        "datediff(least(last_day, last_day(month_start)), greatest(first_day, month_start)) + 1"
    )
    totals = version_months.groupBy("plan_code", "month_start").agg(
        count_distinct("user_id").alias("subscribers"),
        F.sum(active_days).alias("subscriber_days"),
        F.sum(active_days * col("monthly_price")).alias("price_days"),
    )
    return totals.selectExpr(
        "plan_code",
        "year(month_start) AS year",
        "month(month_start) AS month",
        "subscribers",
        "subscriber_days",
        f"CAST(round(price_days / day(last_day(month_start)), 2) AS {TOTAL_TYPE}) AS revenue",
    )


def versions_at_month_start(
    history: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each user's version as of each month start (`moment`), for the calendar's months and the next one."""
    month_starts = array(*(lit(instant(day)) for day in calendar.month_starts())).cast(
        "array<timestamp>"
    )
    exploded = history.withColumn("moment", explode(month_starts))
    return exploded.filter(
        "valid_from <= moment AND (valid_to IS NULL OR moment < valid_to)"
    )


def recurring_revenue_changes(
    history: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute opening and closing monthly recurring revenue (MRR), with the change split by movement type."""
    monthly_prices = versions_at_month_start(history, calendar).selectExpr(
        "add_months(moment, -1) AS month_start",
        "coalesce(lag(monthly_price) OVER (PARTITION BY user_id ORDER BY moment), 0) AS before",
        "monthly_price AS after",
    )
    delta = col("after") - col("before")
    movement_types = {
        "started_paying": "before = 0",
        "raised": "before <> 0 AND after > before",
        "lowered": "before <> 0 AND after < before AND after <> 0",
        "stopped_paying": "after = 0 AND after < before",
    }
    return (
        monthly_prices.filter(col("month_start") >= calendar.first_day)
        .groupBy("month_start")
        .agg(
            total("before").alias("opening"),
            *(
                total(when(expr(condition), delta)).alias(name)
                for name, condition in movement_types.items()
            ),
            total("after").alias("closing"),
        )
    )


def daily_engagement(
    plays: DataFrame, history: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute daily subscribers, listeners, minutes and minutes per subscriber for each tier."""
    subscribers = (
        _subscriber_days(history, calendar)
        .groupBy("plan_code", "first_day", "last_day")
        .count()
        .selectExpr(
            "explode(sequence(first_day, last_day)) AS full_date", "plan_code", "count"
        )
        .groupBy("full_date", "plan_code")
        .agg(F.sum("count").alias("subscribers"))
    )
    listening = plays.groupBy(
        to_date("started_at").alias("full_date"), "plan_code"
    ).agg(
        count_distinct("user_id").alias("listeners"),
        F.sum("minutes_played").alias("minutes"),
    )
    metrics = subscribers.join(listening, ["full_date", "plan_code"], "full").fillna(
        0, ["subscribers", "listeners"]
    )
    return metrics.withColumn("minutes", total_or_zero("minutes")).selectExpr(
        "*", "try_divide(double(minutes), subscribers) AS minutes_per_subscriber"
    )


def plan_transitions(history: DataFrame) -> DataFrame:
    """Return one transition per pair of consecutive user versions, even if the plan is unchanged."""
    lagged = with_previous(
        history,
        "user_id",
        "valid_from",
        from_plan="plan_code",
        from_price="monthly_price",
    )
    return lagged.filter("from_plan IS NOT NULL").selectExpr(
        "user_id",
        "valid_from AS changed_at",
        "from_plan",
        "plan_code AS to_plan",
        "monthly_price - from_price AS price_change",
    )


def monthly_transitions(history: DataFrame) -> DataFrame:
    """Aggregate transitions by month and tier pair, with upgrades, downgrades and net monthly price change."""
    month_columns = year("changed_at").alias("year"), month("changed_at").alias("month")
    return (
        plan_transitions(history)
        .groupBy(*month_columns, "from_plan", "to_plan")
        .agg(
            count("*").alias("moves"),
            count_distinct("user_id").alias("movers"),
            expr("count_if(price_change > 0)").alias("upgrades"),
            expr("count_if(price_change < 0)").alias("downgrades"),
            total("price_change").alias("price_change"),
        )
    )


def survival_on_tier(
    history: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of tenures on each tier that last longer than `days`.

    A tenure is a run of consecutive versions with the same plan code. Tenures still open when the calendar ends
    are right-censored: they count as at risk while observed. Returns a row for each duration at which one ended.
    """
    observed = history.filter(col("valid_from") < calendar.window.end).select(
        "user_id", "valid_from", "plan_code"
    )
    tenures = merge_consecutive_versions(observed, "user_id", "plan_code")
    duration_days = datediff(
        coalesce("valid_to", lit(calendar.window.end)), "valid_from"
    )
    duration_counts = tenures.groupBy("plan_code", duration_days.alias("days")).agg(
        count("*").alias("stays"), count("valid_to").alias("departures")
    )
    duration_window = Window.partitionBy("plan_code").orderBy("days")
    at_risk = F.sum("stays").over(
        duration_window.rowsBetween(0, Window.unboundedFollowing)
    )
    survival_probability = product(expr("1 - departures / at_risk")).over(
        duration_window
    )
    return (
        duration_counts.withColumn("at_risk", at_risk)
        .filter("departures > 0")
        .select(
            "plan_code",
            "days",
            "at_risk",
            "departures",
            survival_probability.alias("surviving"),
        )
    )


def listening_around_switches(
    plays: DataFrame,
    history: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    span_days: int = 14,
) -> DataFrame:
    """Aggregate each user's plays and minutes over the `span_days` before and after each tier switch.

    Only switches with both spans inside the calendar are included. Spans of nearby switches overlap, so joining
    plays to switches would fan out the plays. Instead, span boundaries split each timeline into disjoint
    segments, each play joins to at most one, and a span's total is the difference between the cumulative
    sums at its boundaries.
    """
    span = timedelta(days=span_days)
    switch_key = ["user_id", "changed_at", "from_plan", "to_plan"]
    spans_in_calendar = (col("changed_at") >= calendar.window.start + span) & (
        col("changed_at") < calendar.window.end - span
    )
    switches = materialize(
        plan_transitions(history)
        .filter(spans_in_calendar)
        .filter("from_plan <> to_plan"),
        "switches",
    )
    bounds = switches.selectExpr(
        *switch_key,
        f"""stack(3,
            changed_at - INTERVAL {span_days} DAYS, -1, 0,
            changed_at, 1, -1,
            changed_at + INTERVAL {span_days} DAYS, 0, 1
        ) AS (valid_from, sign_before, sign_after)""",
    )

    join_key = ["user_id", "valid_from"]
    segments = materialize(
        with_next(bounds.select(join_key).distinct(), *join_key, valid_to="valid_from"),
        "segments",
    )
    segment_totals = (
        point_in_time_join(plays, segments, "user_id", "started_at")
        .groupBy(join_key)
        .agg(count("*").alias("plays"), F.sum("minutes_played").alias("minutes"))
    )
    running_totals = with_earlier_sum(
        segments.join(segment_totals, join_key, "left"),
        *join_key,
        plays_so_far="plays",
        minutes_so_far="minutes",
    )
    return (
        bounds.join(running_totals, join_key)
        .groupBy(switch_key)
        .agg(
            expr("sum(sign_before * plays_so_far)").alias("plays_before"),
            total(expr("sign_before * minutes_so_far")).alias("minutes_before"),
            expr("sum(sign_after * plays_so_far)").alias("plays_after"),
            total(expr("sign_after * minutes_so_far")).alias("minutes_after"),
        )
    )
