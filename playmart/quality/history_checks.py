"""Integrity checks for the SCD Type 2 user history and an audit of its source subscriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from playmart.folders import materialize
from playmart.operators.point_in_time import point_in_time_join
from playmart.operators.timeline import with_earlier_max, with_next


def users_without_one_current(versions: DataFrame) -> DataFrame:
    """Return users who do not have exactly one current version."""
    counts = versions.groupBy("user_id").agg(
        count_if("is_current").alias("current_rows")
    )
    return counts.filter("current_rows <> 1")


def overlapping_versions(dim_user: DataFrame) -> DataFrame:
    """Return pairs of a user's versions where `b` starts strictly after `a` starts and while `a` is still valid.

    Only versions that extend past the user's next start are joined, and only over that overlap, so the
    join cost scales with the number of violations and a valid history produces no pairs.
    """
    starts = dim_user.select("user_id", "valid_from").distinct()
    next_starts = with_next(starts, "user_id", "valid_from", next_start="valid_from")
    overlaps = (
        dim_user.join(next_starts, ["user_id", "valid_from"])
        .filter(
            "next_start IS NOT NULL AND (valid_to IS NULL OR valid_to > next_start)"
        )
        .selectExpr(
            "user_id",
            "user_sk AS a_sk",
            "valid_from AS a_from",
            "next_start AS valid_from",
            "valid_to",
        )
    )
    candidates = dim_user.selectExpr(
        "user_id", "user_sk AS b_sk", "valid_from AS b_from"
    )
    pairs = point_in_time_join(
        candidates, materialize(overlaps, "overruns"), "user_id", "b_from"
    )
    return pairs.select("user_id", "a_sk", "b_sk", "a_from", "b_from")


def history_gaps(versions: DataFrame) -> DataFrame:
    """Return gaps between each user's validity intervals, ignoring empty intervals."""
    # Sort open-ended intervals after all closed ones.
    end_sort_key = expr("struct(valid_to IS NULL AS is_open, valid_to)")
    intervals = (
        versions.filter("valid_to IS NULL OR valid_to > valid_from")
        .groupBy("user_id", "valid_from")
        .agg(F.max(end_sort_key).alias("end"))
    )
    return (
        with_earlier_max(intervals, "user_id", "valid_from", covered="end")
        .filter("covered.valid_to < valid_from")
        .selectExpr("user_id", "covered.valid_to AS gap_from", "valid_from AS gap_to")
    )


def anomalous_subscriptions(
    subscriptions: DataFrame, plans: DataFrame, users: DataFrame
) -> DataFrame:
    """Return subscriptions that the history drops or gives a different end time, each with its first finding."""
    periods = subscriptions.join(
        users.selectExpr("user_id", "true AS known_user"), "user_id", "left"
    ).join(plans.selectExpr("plan_id", "true AS known_plan"), "plan_id", "left")
    starts = (
        periods.filter("known_user AND known_plan")
        .groupBy("user_id", "started_at")
        .agg(F.max("subscription_id").alias("kept_id"))
    )
    versions = with_next(starts, "user_id", "started_at", next_start="started_at")
    finding_sql = """CASE
        WHEN known_user IS NULL THEN 'unknown_user'
        WHEN known_plan IS NULL THEN 'unknown_plan'
        WHEN subscription_id < kept_id THEN 'same_start'
        WHEN next_start IS NULL AND ended_at IS NOT NULL THEN 'ended_but_current'
        WHEN next_start IS NOT NULL AND ended_at IS NULL THEN 'never_closed'
        WHEN ended_at < next_start THEN 'gap'
        WHEN ended_at > next_start THEN 'overlap'
    END"""
    return (
        periods.join(versions, ["user_id", "started_at"], "left")
        .selectExpr(
            "subscription_id",
            "user_id",
            f"{finding_sql} AS finding",
            "ended_at",
            "IF(subscription_id = kept_id, next_start, NULL) AS next_start",
        )
        .filter("finding IS NOT NULL")
    )
