"""Reconciliation between warehouse layers, identifying the events that the fact load silently excludes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
    to_date,
    when,
)

from playmart.functions.dates import DEFAULT_CALENDAR, Calendar
from playmart.functions.measures import total_or_zero, total
from playmart.operators.point_in_time import point_in_time_join
from playmart.warehouse.deliveries import daily_stage_counts, latest_events
from playmart.warehouse.history import FREE_PLAN

# Matches rows from `with_missing_references` that are excluded from the fact table.
IS_HELD_BACK = "(no_version OR no_content OR no_date)"


def _compare_measure(
    silver: DataFrame, fact: DataFrame, measure: Column, suffix: str
) -> DataFrame:
    fact_value = fact.agg(measure).scalar()
    return silver.agg(measure.alias(f"silver_{suffix}")).withColumn(
        f"fact_{suffix}", fact_value
    )


def stale_fact(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each table's latest `started_at` if they differ. Return no rows if either table is empty."""
    return _compare_measure(silver, fact, F.max("started_at"), "max").filter(
        "silver_max <> fact_max"
    )


def row_counts(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Return exactly one row with both tables' row counts and their difference."""
    return _compare_measure(silver, fact, count("*"), "rows").selectExpr(
        "*", "silver_rows - fact_rows AS difference"
    )


def with_missing_references(
    events: DataFrame,
    history: DataFrame,
    content: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Flag each reason an event is excluded from the fact table: `no_version`, `no_content` and `no_date`."""
    items = content.selectExpr("content_id", "true AS known_content")
    versions = history.select("user_id", "valid_from", "valid_to")
    joined = point_in_time_join(
        events.join(items, "content_id", "left"),
        versions,
        "user_id",
        "started_at",
        "left",
    )
    return joined.select(
        *events.columns,
        isnull("valid_from").alias("no_version"),
        isnull("known_content").alias("no_content"),
        (~calendar.window.contains("started_at")).alias("no_date"),
    )


def missing_events(
    silver: DataFrame,
    fact: DataFrame,
    history: DataFrame,
    content: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return Silver events missing from the fact table, with reason flags. Unflagged events are not yet loaded."""
    missing = silver.select("event_id", "user_id", "started_at", "content_id").join(
        fact, "event_id", "left_anti"
    )
    return with_missing_references(missing, history, content, calendar).drop(
        "content_id"
    )


def reconcile_loads(
    deliveries: DataFrame, silver: DataFrame, plays: DataFrame
) -> DataFrame:
    """Reconcile Bronze `deliveries`, Silver events and their `plays` per load and arrival date."""
    group_keys = "load_number", to_date("ingested_at").alias("arrival_date")
    bronze_counts = deliveries.groupBy(*group_keys).agg(count("*").alias("bronze_rows"))
    events = silver.join(
        plays.select("event_id", "plan_code", "minutes_played"), "event_id", "left"
    )
    event_metrics = events.groupBy(*group_keys).agg(
        count("*").alias("silver_rows"),
        count_if("is_late").alias("late_events"),
        count("minutes_played").alias("fact_rows"),
        count_if(isnull("minutes_played")).alias("difference"),
        total("minutes_played").alias("minutes"),
        total(when(col("plan_code") != FREE_PLAN, col("minutes_played"))).alias(
            "paid_minutes"
        ),
    )
    summary = bronze_counts.join(
        event_metrics, ["load_number", "arrival_date"], "left"
    ).fillna(0)
    return summary.withColumns(
        {name: total_or_zero(name) for name in ("minutes", "paid_minutes")}
    )


def restated_plays(
    old_fact: DataFrame, new_fact: DataFrame, dim_user: DataFrame
) -> DataFrame:
    """Return events `added`, `removed` or `changed` between two fact snapshots that share the same dimensions."""
    row_struct = struct(*old_fact.drop("event_id", "load_number").columns)
    old_rows = old_fact.select("event_id", row_struct.alias("before"))
    new_rows = new_fact.select("event_id", row_struct.alias("after"))
    outcome = "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS outcome"
    changes = (
        old_rows.join(new_rows, "event_id", "full")
        .filter("NOT before <=> after")
        .selectExpr("*", outcome)
    )
    for side in ("before", "after"):
        changes = changes.join(
            dim_user, expr(f"{side}.user_sk = user_sk"), "left"
        ).selectExpr(
            *changes.columns,
            f"{side}.started_at AS started_{side}",
            f"plan_code AS plan_{side}",
            f"{side}.minutes_played AS minutes_{side}",
            f"{side}.completed_plays AS completed_{side}",
        )
    return changes.drop("before", "after")


def count_delivery_outcomes(
    deliveries: DataFrame,
    history: DataFrame,
    content: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Count deliveries dropped at each pipeline stage and those that reach the fact table, per arrival date."""
    events = latest_events(deliveries).select(
        "user_id", "content_id", "started_at", "ingested_at"
    )
    deduplicated_counts = (
        with_missing_references(events, history, content, calendar)
        .groupBy(to_date("ingested_at").alias("arrival_date"))
        .agg(count("*").alias("kept"), expr(f"count_if(NOT {IS_HELD_BACK}) AS loaded"))
    )
    return (
        daily_stage_counts(deliveries)
        .join(deduplicated_counts, "arrival_date", "left")
        .fillna(0)
        .selectExpr(
            "arrival_date",
            "deliveries",
            "deliveries - passed AS gated_out",
            "passed - usable AS untypable",
            "usable - kept AS superseded",
            "kept - loaded AS not_in_fact",
            "loaded",
        )
    )
