"""Apply and roll back plan changes in the warehouse's working copy of the subscriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from playmart.folders import materialize
from playmart.operators.dedup import latest_per_key
from playmart.operators.skew import prepare_for_skew_join
from playmart.operators.timeline import with_next
from playmart.sources.tables import Table


def copy_subscriptions(periods: Table, subscriptions: DataFrame) -> None:
    """Overwrite the working copy with the application's subscriptions."""
    initial_periods = subscriptions.selectExpr(
        "*",
        "'subscription' AS origin",
        "subscription_id AS origin_id",
        "false AS mended",
    )
    periods.replace_all(initial_periods)


def as_subscriptions(periods: Table) -> DataFrame:
    """Return the working copy as subscriptions for building the user history.

    An applied change never shares a start time with another period, so its ID is never used as a tiebreaker.
    """
    return periods.read().withColumnRenamed("origin_id", "subscription_id")


def apply_changes(
    periods: Table, changes: DataFrame, plans: DataFrame, users: DataFrame
) -> None:
    """Apply plan changes in chronological order, each expiring the user's open periods and opening a new one.

    A change is applied only if it is later than the user's latest period start, so replays are idempotent.
    """
    existing = periods.read()
    deduplicated = latest_per_key(
        changes.join(plans, "plan_id"), ["user_id", "changed_at"], ["change_id"]
    )
    last_starts = existing.groupBy("user_id").agg(
        F.max("started_at").alias("last_start")
    )
    known_users = users.select("user_id").join(last_starts, "user_id", "left")
    pending_changes = (
        deduplicated.join(prepare_for_skew_join(known_users), "user_id")
        .filter("last_start IS NULL OR changed_at > last_start")
        .selectExpr(
            "change_id AS origin_id", "user_id", "plan_id", "changed_at AS started_at"
        )
    )
    pending_changes = materialize(pending_changes, "plan-changes")
    if pending_changes.isEmpty():
        return

    new_periods = with_next(
        pending_changes, "user_id", "started_at", ended_at="started_at"
    ).selectExpr(
        "*",
        "'change' AS origin",
        "IF(ended_at IS NULL, 'active', 'expired') AS status",
        "false AS mended",
    )
    first_changes = pending_changes.groupBy("user_id").agg(
        F.min("started_at").alias("first_change")
    )
    should_expire = expr("ended_at IS NULL AND first_change IS NOT NULL")
    updated_periods = existing.join(
        prepare_for_skew_join(first_changes), "user_id", "left"
    ).withColumns(
        {
            "ended_at": coalesce("ended_at", "first_change"),
            "status": when(should_expire, "expired").otherwise(col("status")),
            "prior_status": when(should_expire, col("status")).otherwise(
                col("prior_status")
            ),
        }
    )
    periods.replace_all(
        updated_periods.unionByName(new_periods, allowMissingColumns=True)
    )


def roll_back_changes(periods: Table) -> None:
    """Fully reverse `apply_changes`: delete the periods it added and reopen those it closed."""
    periods.delete_where(col("origin") == "change")
    reopen_assignments = {
        "ended_at": lit(None),
        "status": col("prior_status"),
        "prior_status": lit(None),
    }
    periods.update_where(isnotnull("prior_status"), reopen_assignments)


def revert_billing_changes(periods: Table, changes: DataFrame) -> None:
    """Revert changes applied by the billing system, matching them on user, plan and time.

    Matching periods are deleted, except at a user's earliest start. A period that ended where a deleted one
    began is extended to the user's next remaining start, or reopened as active if there is none.
    """
    existing = periods.read()
    change_keys = changes.selectExpr(
        "user_id", "plan_id", "changed_at AS started_at", "true AS listed"
    ).distinct()
    first_starts = existing.groupBy("user_id").agg(
        F.min("started_at").alias("first_start")
    )
    flagged = (
        existing.join(
            prepare_for_skew_join(change_keys),
            ["user_id", "plan_id", "started_at"],
            "left",
        )
        .join(prepare_for_skew_join(first_starts), "user_id")
        .selectExpr(
            *existing.columns, "listed IS TRUE AND started_at > first_start AS removed"
        )
    )
    flagged = materialize(flagged, "plan-periods")
    remaining = flagged.filter("NOT removed")
    removed_starts = (
        flagged.filter("removed")
        .selectExpr("user_id", "started_at AS ended_at", "true AS mends")
        .distinct()
    )
    remaining_starts = remaining.select("user_id", "started_at").distinct()
    next_starts = with_next(
        remaining_starts, "user_id", "started_at", next_start="started_at"
    )
    repaired_periods = (
        remaining.join(
            prepare_for_skew_join(removed_starts), ["user_id", "ended_at"], "left"
        )
        .join(next_starts, ["user_id", "started_at"])
        .withColumns(
            {
                "ended_at": expr("IF(mends, next_start, ended_at)"),
                "status": expr("IF(mends AND next_start IS NULL, 'active', status)"),
                "mended": expr("mended OR mends IS TRUE"),
            }
        )
    )
    periods.replace_all(repaired_periods)
