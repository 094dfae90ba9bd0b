"""Estimate how upgrading from the free tier affects listening, using matched difference-in-differences.

Each upgrader is compared with control users who stayed free around the same week and had similar prior
listening time. Matching on the week controls for seasonality, and matching on prior listening for regression
to the mean. Neither controls for confounders that affect both upgrading and listening.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    sequence,
)

from playmart.functions.dates import DEFAULT_CALENDAR, Calendar
from playmart.operators.timeline import merge_consecutive_versions
from playmart.reports.habits import weekly_minutes
from playmart.warehouse.history import FREE_PLAN


def _get_free_tier_periods(history: DataFrame) -> DataFrame:
    """Return each user's continuous free-tier periods; `upgraded_at` is null for an ongoing period."""
    versions = history.select(
        "user_id", "valid_from", (col("plan_code") == FREE_PLAN).alias("is_free")
    )
    periods = merge_consecutive_versions(versions, "user_id", "is_free")
    return periods.filter("is_free").withColumnRenamed("valid_to", "upgraded_at")


def _build_user_week_panel(
    plays: DataFrame, history: DataFrame, calendar: Calendar, weeks: int
) -> DataFrame:
    """Build one row per eligible upgrader or control and week, with mean weekly minutes before and after."""
    span = lit(timedelta(weeks=weeks))
    observed = calendar.full_weeks()
    week = col("week").cast("timestamp")
    week_end = date_add("week", 7).cast("timestamp")
    all_weeks = sequence(
        lit(observed.start.date()), lit(observed.end.date()), expr("INTERVAL 7 DAYS")
    )
    upgraded = coalesce(
        (col("upgraded_at") >= week) & (col("upgraded_at") < week_end), lit(False)
    )
    stayed_free = isnull("upgraded_at") | (col("upgraded_at") >= week_end + span)
    user_weeks = (
        _get_free_tier_periods(history)
        .withColumn("week", explode(all_weeks))
        .filter(
            (greatest("valid_from", lit(observed.start)) <= week - span)
            & (week_end + span <= observed.end)
        )
        .filter(upgraded | stayed_free)
        .select("user_id", "week", upgraded.alias("upgraded"))
    )
    pre_post_minutes = (
        weekly_minutes(plays)
        .selectExpr("*", f"explode(sequence(-{weeks}, {weeks})) AS distance")
        .groupBy("user_id", expr("date_sub(week_start, 7 * distance) AS week"))
        .agg(
            expr(f"double(sum(IF(distance < 0, minutes, 0))) / {weeks} AS before"),
            expr(f"double(sum(IF(distance > 0, minutes, 0))) / {weeks} AS after"),
        )
    )
    return user_weeks.join(pre_post_minutes, ["user_id", "week"], "left").fillna(
        0.0, ["before", "after"]
    )


def estimate_upgrade_effects(
    plays: DataFrame,
    history: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    weeks: int = 3,
) -> DataFrame:
    """Estimate the effect on weekly minutes over the `weeks` following the upgrade week.

    Returns one row per `upgrade_week` and a total row with a null week. Upgraders without a matched control
    are counted but have zero weight. The standard error estimates each stratum's variance from its controls
    and treats weeks as independent, although the same control can appear in several weeks.
    """
    baseline_bucket = floor(log2(col("before") + 1))
    strata = (
        _build_user_week_panel(plays, history, calendar, weeks)
        .withColumn("change", col("after") - col("before"))
        .groupBy(col("week").alias("upgrade_week"), baseline_bucket)
        .agg(
            expr("count_if(upgraded) AS upgraders"),
            expr("count_if(NOT upgraded) AS controls"),
            expr("avg(before) FILTER (WHERE upgraded) AS baseline"),
            expr("avg(change) FILTER (WHERE upgraded) AS upgrader_change"),
            expr("avg(change) FILTER (WHERE NOT upgraded) AS control_change"),
            expr(
                "coalesce(variance(change) FILTER (WHERE NOT upgraded), variance(change)) AS spread"
            ),
        )
        .filter("upgraders > 0")
        .withColumn("matched", expr("IF(controls > 0, upgraders, 0)"))
    )

    def weighted_mean(value: str) -> Column:
        return expr(f"try_divide(sum(matched * ({value})), sum(matched))")

    variance = "sum(spread * (matched + try_divide(matched * matched, controls)))"
    return strata.rollup("upgrade_week").agg(
        F.sum("upgraders").alias("upgraders"),
        F.sum("matched").alias("matched_upgraders"),
        F.sum("controls").alias("controls"),
        weighted_mean("baseline").alias("weekly_minutes_before"),
        weighted_mean("upgrader_change").alias("upgrader_change"),
        weighted_mean("control_change").alias("control_change"),
        weighted_mean("upgrader_change - control_change").alias("effect"),
        expr(f"try_divide(sqrt({variance}), sum(matched))").alias("standard_error"),
    )
