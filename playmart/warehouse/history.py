"""User plan history (SCD Type 2), with contiguous, non-overlapping versions per user.

A version is valid until the next one starts. Billing's `ended_at` and `status` are ignored, so a version
extends across a pause and a user who cancelled stays on their last plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playmart.folders import materialize
from playmart.operators.constraints import OnePerGroup
from playmart.operators.dedup import latest_per_key
from playmart.operators.joins import force_shuffle_join
from playmart.operators.skew import prepare_for_skew_join
from playmart.operators.timeline import close_intervals
from playmart.sources.tables import Table

FREE_PLAN = "free"
START_COLUMNS = ("user_id", "country", "plan_code", "monthly_price", "valid_from")

_VERSION_KEY = ["user_id", "valid_from"]
ONE_CURRENT = OnePerGroup("one_current", "user_id", "is_current")


def _resolve_version_starts(
    df: DataFrame,
    plans: DataFrame,
    users: DataFrame,
    time_column: str,
    id_column: str,
    *extra_columns: str
) -> DataFrame:
    """Return version starts for known users and plans, keeping the highest `id_column` per user and timestamp."""
    starts = df.select(
        "user_id",
        "plan_id",
        col(time_column).alias("valid_from"),
        id_column,
        *extra_columns
    )
    deduplicated = latest_per_key(
        starts.join(plans, "plan_id"), _VERSION_KEY, [id_column]
    )
    return deduplicated.join(force_shuffle_join(users), "user_id").select(
        *START_COLUMNS, id_column, *extra_columns
    )


def version_starts(
    subscriptions: DataFrame, plans: DataFrame, users: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return versions without end timestamps, for callers that only need the sequence of plans."""
    starts = _resolve_version_starts(
        subscriptions, plans, users, "started_at", "subscription_id", *extra_columns
    )
    return starts.drop("subscription_id")


def build_user_history(
    subscriptions: DataFrame, plans: DataFrame, users: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one version per subscription of a known user and plan, with `extra_columns`. Versions are not merged."""
    return close_intervals(
        version_starts(subscriptions, plans, users, *extra_columns), "user_id"
    )


def displaced_periods(
    subscriptions: DataFrame, plans: DataFrame, users: DataFrame
) -> DataFrame:
    """Return subscriptions superseded in the history by one with the same user and start time and a higher ID."""
    matched = subscriptions.join(plans, "plan_id", "left_semi").join(
        force_shuffle_join(users), "user_id", "left_semi"
    )
    duplicate_keys = (
        matched.groupBy("user_id", "started_at")
        .agg(F.max("subscription_id").alias("winner"), count("*").alias("periods"))
        .filter("periods > 1")
    )
    duplicates = matched.join(
        force_shuffle_join(prepare_for_skew_join(duplicate_keys)),
        ["user_id", "started_at"],
    )
    return duplicates.filter("subscription_id < winner").select(subscriptions.columns)


def paying_users(history: DataFrame) -> DataFrame:
    """Return the current versions of users not on the free plan. Price is ignored, so trials are included."""
    current_versions = history.filter(
        col("is_current") & (col("plan_code") != FREE_PLAN)
    )
    return current_versions.select("user_id", "plan_code", "monthly_price")


def merge_plan_changes(
    history: Table, changes: DataFrame, plans: DataFrame, users: DataFrame
) -> None:
    """Start a new version at each change's timestamp, even if it falls before or between existing versions.

    On timestamp ties, a change overrides a subscription and the highest `change_id` takes precedence, so the merge
    is idempotent and independent of arrival order. Intervals are recomputed only for affected users.
    """
    history.recover()
    existing = history.read()
    applied = existing.filter("change_id IS NOT NULL").selectExpr(
        *_VERSION_KEY, "change_id AS applied_id"
    )
    incoming = _resolve_version_starts(changes, plans, users, "changed_at", "change_id")
    incoming = incoming.join(force_shuffle_join(applied), _VERSION_KEY, "left")
    upserts = incoming.filter("applied_id IS NULL OR change_id > applied_id").drop(
        "applied_id"
    )
    upserts = materialize(upserts, "plan-changes")
    if upserts.isEmpty():
        return
    affected_users = prepare_for_skew_join(upserts.select("user_id").distinct())
    starts = (
        existing.join(force_shuffle_join(affected_users), "user_id", "left_semi")
        .select(upserts.columns)
        .union(upserts)
    )
    versions = close_intervals(
        latest_per_key(starts, _VERSION_KEY, ["change_id"]), "user_id"
    )
    history.replace_groups(affected_users, versions, [ONE_CURRENT])
