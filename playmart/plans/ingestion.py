"""Jobs that ingest deliveries into Bronze and merge them into Silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr

from playmart.functions.dates import ALL_TIME, TimestampLike, TimeWindow
from playmart.plans.inputs import Inputs
from playmart.warehouse.bronze import append_deliveries, land_files, land_once
from playmart.warehouse.deliveries import unusable_deliveries
from playmart.warehouse.layout import Warehouse
from playmart.warehouse.silver import merge_deliveries, merge_days_strict


def split_by_arrival(deliveries: DataFrame, *cuts: TimestampLike) -> list[DataFrame]:
    """Split deliveries into batches by ingestion time, with each cutoff starting a new batch."""
    return [
        deliveries.filter(window.contains("ingested_at"))
        for window in ALL_TIME.split(*cuts)
    ]


def bronze_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the application's plays twice and return Bronze. The second load is a no-op."""
    events = Inputs(spark, source_dir).read("playback_events")
    bronze = Warehouse.scratch(spark).bronze
    land_once(bronze, events)
    land_once(bronze, events)
    return bronze.read().drop("sender_id")


def bronze_append(
    spark: SparkSession,
    source_dir: str,
    cuts: Sequence[TimestampLike] = ("2024-03-01",),
) -> DataFrame:
    """Load Bronze, append the raw deliveries in batches, and summarize it by source system and file."""
    inputs = Inputs(spark, source_dir)
    bronze = Warehouse.scratch(spark).bronze
    land_once(bronze, inputs.read("playback_events"))
    for batch_number, batch in enumerate(
        split_by_arrival(inputs.deliveries(), *cuts), start=1
    ):
        append_deliveries(bronze, f"raw-{batch_number}", batch)
    return (
        bronze.read()
        .groupBy("source_system", "source_file")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("bronze_id").alias("distinct_ids"),
            F.min("ingested_at").alias("first_arrival"),
            F.max("ingested_at").alias("last_arrival"),
        )
    )


def ingest_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """Ingest a directory of JSON Lines files into Bronze and return line and data quality counts per arrival date."""
    bronze_lines = Warehouse.scratch(spark).bronze_lines
    land_files(bronze_lines, "files", files_dir)
    return (
        bronze_lines.read()
        .groupBy("arrival_date")
        .agg(
            count("*").alias("line_count"),
            count_if("is_malformed").alias("malformed_lines"),
            expr("count_if(NOT is_malformed AND ms_played IS NULL)").alias(
                "lines_without_ms"
            ),
            count_distinct("event_id").alias("distinct_events"),
        )
    )


def silver_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the raw deliveries into Silver twice and return its events. The second merge is a no-op."""
    deliveries = Inputs(spark, source_dir).deliveries()
    warehouse = Warehouse.scratch(spark)
    merge_deliveries(warehouse, deliveries, load_number=1)
    merge_deliveries(warehouse, deliveries, load_number=2)
    return warehouse.silver.read().drop("load_number", "silver_loaded_at")


def silver_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    cuts: Sequence[TimestampLike] = ("2024-02-01", "2024-03-15"),
) -> DataFrame:
    """Merge deliveries before each cutoff into Silver, then all of them twice; return events with their load number."""
    deliveries = Inputs(spark, source_dir).deliveries()
    warehouse = Warehouse.scratch(spark)
    loads = list(enumerate([*cuts, None], start=1))
    for load_number, cutoff in [*loads, loads[-1]]:
        cumulative_batch = deliveries.filter(
            TimeWindow.between(None, cutoff).contains("ingested_at")
        )
        merge_deliveries(warehouse, cumulative_batch, load_number)
    return warehouse.silver.read().drop("silver_loaded_at")


def silver_strict_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load Silver, accepting or rejecting each arrival date as a whole, and return each date's load status."""
    return merge_days_strict(
        Warehouse.scratch(spark), Inputs(spark, source_dir).deliveries()
    )


def delivery_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine deliveries that fail Silver validation and return them with the failed stage and invalid columns."""
    quarantine = Warehouse.scratch(spark).rejected_deliveries
    quarantine.insert_new(unusable_deliveries(Inputs(spark, source_dir).deliveries()))
    return quarantine.read().select(
        "bronze_id", "stage", "bad_columns", "source_file", "ingested_at"
    )
