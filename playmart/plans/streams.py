"""The streaming jobs, run on a replay of the source tables.

A job stops after each part of the replay and is started again from its checkpoint for the next one.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    zeroifnull,
)

from playmart.folders import create_scratch_dir
from playmart.functions.dates import DEFAULT_CALENDAR, Calendar
from playmart.plans.inputs import Inputs
from playmart.streaming import live_tables, loads
from playmart.streaming.files import replay, start_stream
from playmart.warehouse.layout import Warehouse


class DrillStop(Exception):
    """Ends a stream in the middle of a batch, to rehearse its recovery."""


def _stream_plays_into(inputs: Inputs, table: live_tables.LiveTable) -> DataFrame:
    for events in replay(inputs.read("playback_events"), "event_id"):
        table.start(events).awaitTermination()
    return table.read()


def stream_bronze_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the stream of plays in Bronze exactly once, and sum up the stored rows per source file."""
    warehouse = Warehouse.scratch(spark)
    for events in replay(Inputs(spark, source_dir).read("playback_events"), "event_id"):
        loads.land_stream(events, warehouse).awaitTermination()
    return (
        warehouse.bronze.read()
        .groupBy("source_file")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("event_id").alias("distinct_events"),
            count_if(isnull("device_id")).alias("null_devices"),
            zeroifnull(F.sum(col("ms_played").cast("bigint"))).alias("total_ms"),
        )
    )


def stream_silver_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the stream of raw deliveries into Silver in order of arrival, and return Silver."""
    warehouse = Warehouse.scratch(spark)
    for deliveries in replay(Inputs(spark, source_dir).deliveries(), "ingested_at"):
        loads.merge_stream(deliveries, warehouse).awaitTermination()
    return warehouse.silver.read().drop("load_number", "silver_loaded_at")


def _simulate_crash_after_silver(deliveries: DataFrame, warehouse: Warehouse) -> None:
    """Leave the fact job as a crash between its two writes would: Silver written, the batch uncommitted."""

    def merge_and_stop(batch: DataFrame, batch_id: int) -> None:
        loads.merge_batch(warehouse, loads.FACT_JOB, batch, batch_id)
        raise DrillStop

    try:
        start_stream(
            deliveries,
            loads.get_checkpoint_folder(warehouse, loads.FACT_JOB),
            merge_and_stop,
        ).awaitTermination()
    except StreamingQueryException as failure:
        if DrillStop.__name__ not in str(failure):
            raise


def stream_fact_load(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Carry the stream of raw deliveries into the fact, recovering once from a stop between the two writes."""
    inputs = Inputs(spark, source_dir, calendar)
    warehouse = Warehouse.scratch(spark)
    star = warehouse.draft_star()
    dimensions = inputs.dimension_keys()
    for part, deliveries in enumerate(replay(inputs.deliveries(), "ingested_at")):
        if part == 0:
            _simulate_crash_after_silver(deliveries, warehouse)
        loads.load_fact_stream(
            deliveries, warehouse, star, dimensions
        ).awaitTermination()
    return star.fact.read().drop("load_number")


def stream_tier_totals(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Keep daily listening totals per tier while plays stream in, and return the final totals."""
    inputs = Inputs(spark, source_dir)
    folder = create_scratch_dir(spark, "tier-totals")
    return _stream_plays_into(
        inputs,
        live_tables.LiveTierTotals(
            folder, inputs.history, inputs.content_ids(), calendar
        ),
    )


def stream_declining_listeners(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Keep each paying user's churn flag while plays stream in, and return the final flags."""
    inputs = Inputs(spark, source_dir)
    folder = create_scratch_dir(spark, "churn-flags")
    return _stream_plays_into(
        inputs,
        live_tables.LiveChurnFlags(
            folder, inputs.history, inputs.content_ids(), calendar
        ),
    )


def stream_listening_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut the stream of plays into sessions by inactivity, and return the final sessions."""
    return _stream_plays_into(
        Inputs(spark, source_dir),
        live_tables.LiveSessions(create_scratch_dir(spark, "sessions")),
    )


def stream_arrival_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the raw stream's unusable, late and early deliveries per hour and system."""
    monitor = live_tables.ArrivalMonitor(create_scratch_dir(spark, "arrival-monitor"))
    for deliveries in replay(Inputs(spark, source_dir).deliveries(), "ingested_at"):
        monitor.start(deliveries).awaitTermination()
    return monitor.read()
