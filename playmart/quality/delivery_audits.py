"""Audits of raw deliveries: event lineage, conflicting duplicates and payload consistency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    struct,
)

from playmart.functions.text import parse_json_object, concat_matching_names
from playmart.warehouse.deliveries import (
    arrival_order,
    numeric_event_id,
    usable_deliveries,
)
from playmart.warehouse.specs import EVENT_COLUMNS

AUDITED_FIELDS = ("event_id", "user_id", "content_id", "ms_played")


def most_delivered_event(deliveries: DataFrame) -> int | None:
    """Return the event ID with the most usable deliveries (lowest ID on ties), or None if none are usable."""
    top_row = (
        usable_deliveries(deliveries)
        .groupBy("event_id")
        .count()
        .orderBy(desc("count"), "event_id")
        .first()
    )
    return top_row["event_id"] if top_row else None


def trace_event(deliveries: DataFrame, event_id: int | None) -> DataFrame:
    """Return an event's usable deliveries; `kept` flags the one a single load would write to Silver."""
    event_deliveries = usable_deliveries(
        deliveries.filter(numeric_event_id() == lit(event_id))
    )
    latest_bronze_id = event_deliveries.agg(
        max_by("bronze_id", struct(*arrival_order(deliveries)))
    ).scalar()
    is_latest = (col("bronze_id") == latest_bronze_id).alias("kept")
    return event_deliveries.select(
        "bronze_id", "event_id", "started_at", "ingested_at", "is_late", is_latest
    )


def conflicting_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Return events whose usable deliveries differ after casting, making Silver dependent on load timing."""
    arrival = struct(*arrival_order(deliveries), "ms_played")
    variants = (
        usable_deliveries(deliveries)
        .groupBy(*EVENT_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min(arrival).alias("first"),
            F.max(arrival).alias("last"),
        )
    )
    events = variants.groupBy("event_id").agg(
        F.sum("copies").alias("deliveries"),
        count("*").alias("variants"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return events.filter("variants > 1").selectExpr(
        "event_id",
        "deliveries",
        "variants",
        "first.ingested_at AS first_arrival",
        "last.ingested_at AS last_arrival",
        "first.ms_played AS first_ms",
        "last.ms_played AS last_ms",
    )


def payload_findings(deliveries: DataFrame) -> DataFrame:
    """Return usable deliveries whose JSON payload is missing, malformed or inconsistent with their columns."""
    payload = parse_json_object("raw_payload", dict.fromkeys(AUDITED_FIELDS, "bigint"))
    mismatches = concat_matching_names(
        {field: expr(f"NOT payload.{field} <=> {field}") for field in AUDITED_FIELDS}
    )
    finding_sql = """CASE
        WHEN raw_payload IS NULL THEN 'missing' WHEN payload IS NULL THEN 'malformed' ELSE 'mismatch'
    END"""
    return (
        usable_deliveries(deliveries)
        # Use explode instead of a plain projection so the filter does not reparse the JSON for each field.
        .withColumn("payload", explode(array(payload)))
        .withColumn("differing", mismatches)
        .filter("differing <> ''")
        .selectExpr(
            "bronze_id",
            "event_id",
            f"{finding_sql} AS finding",
            "IF(payload IS NULL, NULL, differing) AS bad_fields",
        )
    )
