"""Jobs that build the user history and dimension tables and apply changes to them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, to_date, when, zeroifnull

from playmart.folders import materialize
from playmart.functions.dates import ALL_TIME, DEFAULT_CALENDAR, Calendar, TimestampLike
from playmart.plans.inputs import Inputs
from playmart.warehouse import plan_periods
from playmart.warehouse.build import store_user_history
from playmart.warehouse.catalogue import upsert_content
from playmart.warehouse.dimensions import (
    build_dim_content,
    build_dim_date,
    build_dim_device,
    build_dim_user,
)
from playmart.warehouse.history import (
    build_user_history,
    merge_plan_changes,
    version_starts,
)
from playmart.warehouse.layout import Warehouse
from playmart.warehouse.profiles import build_user_profiles

_PERIOD_COLUMNS = ("user_id", "plan_id", "started_at", "ended_at", "status")


def user_history_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return each user's plan history as SCD Type 2 versions with validity intervals."""
    return store_user_history(Warehouse.scratch(spark), Inputs(spark, source_dir))


def user_history_merge(
    spark: SparkSession,
    source_dir: str,
    cuts: Sequence[TimestampLike] = ("2024-02-15", "2024-04-01"),
) -> DataFrame:
    """Merge plan changes into the history table in batches by arrival time, then replay the first batch."""
    inputs = Inputs(spark, source_dir)
    history = Warehouse.scratch(spark).user_history
    history.replace_all(build_user_history(*inputs.billing()))
    changes = inputs.read("user_changes")
    reference_dfs = inputs.plans_and_users()
    batches = [
        changes.filter(window.contains("received_at"))
        for window in ALL_TIME.split(*cuts)
    ]
    for batch in [*batches, batches[0]]:
        merge_plan_changes(history, batch, *reference_dfs)
    return history.read().drop("change_id")


def user_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return a user dimension with SCD Type 2, Type 1 and Type 0 attributes."""
    inputs = Inputs(spark, source_dir)
    profiles = Warehouse.scratch(spark).user_profiles
    starts = version_starts(*inputs.billing())
    profiles.replace_all(
        build_user_profiles(
            starts, inputs.read("app_users"), inputs.read("user_changes")
        )
    )
    return profiles.read()


def dim_user_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the user dimension, adding dense surrogate keys to the user history."""
    dim_user = Warehouse.scratch(spark).draft_star().dim_user
    dim_user.replace_all(
        build_dim_user(build_user_history(*Inputs(spark, source_dir).billing()))
    )
    return dim_user.read()


def dim_content_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the content dimension with artist names and dense surrogate keys."""
    inputs = Inputs(spark, source_dir)
    dim_content = Warehouse.scratch(spark).draft_star().dim_content
    dim_content.replace_all(
        build_dim_content(inputs.read("content_items"), inputs.read("artists"))
    )
    return dim_content.read().drop("changed_at", "change_id")


def dim_device_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the device dimension with dense surrogate keys."""
    dim_device = Warehouse.scratch(spark).draft_star().dim_device
    dim_device.replace_all(build_dim_device(Inputs(spark, source_dir).read("devices")))
    return dim_device.read()


def dim_date_load(
    spark: SparkSession,
    source_dir: str,
    first_day: date = DEFAULT_CALENDAR.first_day,
    last_day: date = DEFAULT_CALENDAR.last_day,
) -> DataFrame:
    """Write the date dimension and return it with the source play count for each day."""
    calendar = Calendar(first_day, last_day)
    dim_date = Warehouse.scratch(spark).draft_star().dim_date
    dim_date.replace_all(build_dim_date(spark, calendar))
    events = (
        Inputs(spark, source_dir)
        .read("playback_events")
        .filter(calendar.window.contains("started_at"))
    )
    daily_counts = events.groupBy(to_date("started_at").alias("full_date")).count()
    dates_with_counts = dim_date.read().join(daily_counts, "full_date", "left")
    return dates_with_counts.select(
        *dim_date.spec.columns, zeroifnull("count").alias("source_plays")
    )


def content_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the content change feed twice and return every item with its upsert outcome."""
    inputs = Inputs(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    dim_content = warehouse.draft_star().dim_content
    artists = inputs.read("artists")
    dim_content.replace_all(build_dim_content(inputs.read("content_items"), artists))
    initial_count = dim_content.read().count()
    for _ in range(2):
        upsert_content(
            dim_content,
            warehouse.rejected_content_changes,
            inputs.read("content_changes"),
            artists,
        )
    outcome = (
        when(col("content_sk") > initial_count, "inserted")
        .when(isnotnull("change_id"), "updated")
        .otherwise("kept")
    )
    return (
        dim_content.read()
        .withColumn("outcome", outcome)
        .drop("content_sk", "changed_at", "change_id")
    )


def apply_plan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the plan change feed twice to a copy of the subscriptions and return the copy."""
    inputs = Inputs(spark, source_dir)
    periods = Warehouse.scratch(spark).plan_periods
    plan_periods.copy_subscriptions(periods, inputs.read("subscriptions"))
    for _ in range(2):
        plan_periods.apply_changes(
            periods, inputs.read("user_changes"), *inputs.plans_and_users()
        )
    return periods.read().select("origin", "origin_id", *_PERIOD_COLUMNS)


def revert_plan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the subscriptions, revert the plan changes applied by billing, and return the copy."""
    inputs = Inputs(spark, source_dir)
    periods = Warehouse.scratch(spark).plan_periods
    plan_periods.copy_subscriptions(periods, inputs.read("subscriptions"))
    plan_periods.revert_billing_changes(periods, inputs.read("user_changes"))
    return plan_periods.as_subscriptions(periods).select(
        "subscription_id", *_PERIOD_COLUMNS, "mended"
    )


def plan_change_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return affected users' versions before the plan changes, after applying them and after rollback."""
    inputs = Inputs(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    periods = warehouse.plan_periods
    history = warehouse.user_history
    reference_dfs = inputs.plans_and_users()

    def rebuild_history(phase: str) -> DataFrame:
        history.replace_all(
            build_user_history(plan_periods.as_subscriptions(periods), *reference_dfs)
        )
        return (
            history.read()
            .select(lit(phase).alias("phase"), "*")
            .drop("country", "change_id")
        )

    plan_periods.copy_subscriptions(periods, inputs.read("subscriptions"))
    history_before = materialize(rebuild_history("before"), "history")
    plan_periods.apply_changes(periods, inputs.read("user_changes"), *reference_dfs)
    changed_users = materialize(
        periods.read().filter("origin = 'change'").select("user_id").distinct(), "users"
    )
    history_after = materialize(rebuild_history("after change"), "history")
    plan_periods.roll_back_changes(periods)
    snapshots = history_before.union(history_after).union(
        rebuild_history("after teardown")
    )
    return snapshots.join(changed_users, "user_id", "left_semi").select(
        history_before.columns
    )
