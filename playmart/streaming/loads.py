"""Streaming loads for the Bronze, Silver and Gold layers.

Every micro-batch lands in Bronze first and gets its load number from the same ledger as batch loads, so
streaming and batch loads can write to the same warehouse, one at a time.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from playmart.folders import Folder
from playmart.streaming.files import start_stream
from playmart.warehouse.bronze import append_deliveries, as_deliveries
from playmart.warehouse.dimensions import Dimensions
from playmart.warehouse.fact import load_fact, reconcile
from playmart.warehouse.layout import Warehouse
from playmart.warehouse.silver import STREAM_BATCH_PREFIX, merge_pending_batches
from playmart.warehouse.star import Star

BRONZE_JOB = "bronze"
SILVER_JOB = "silver"
FACT_JOB = "fact"


def get_checkpoint_folder(warehouse: Warehouse, job: str) -> Folder:
    """Return a job's checkpoint folder. It is stored with the tables because batch IDs are checkpoint-specific."""
    return warehouse.root / "checkpoints" / job


def land_stream(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of application play events into Bronze, one Bronze batch per micro-batch."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        append_deliveries(
            warehouse.bronze,
            f"{STREAM_BATCH_PREFIX}{BRONZE_JOB}-{batch_id}",
            as_deliveries(batch),
        )

    return start_stream(
        events, get_checkpoint_folder(warehouse, BRONZE_JOB), ingest_batch, every
    )


def merge_batch(warehouse: Warehouse, job: str, batch: DataFrame, batch_id: int) -> int:
    """Append a job's micro-batch to Bronze, merge it into Silver, and return the latest load number."""
    warehouse.recover()
    append_deliveries(warehouse.bronze, f"{STREAM_BATCH_PREFIX}{job}-{batch_id}", batch)
    return merge_pending_batches(warehouse)


def merge_stream(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream deliveries into Bronze and insert their events into Silver, deduplicated against all history."""
    handle_batch = partial(merge_batch, warehouse, SILVER_JOB)
    return start_stream(
        deliveries, get_checkpoint_folder(warehouse, SILVER_JOB), handle_batch, every
    )


def load_fact_stream(
    deliveries: DataFrame,
    warehouse: Warehouse,
    star: Star,
    dimensions: Dimensions | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream deliveries through Bronze and Silver into the fact table of `star`, using its dimensions by default.

    Each batch applies all pending loads, including those from other jobs, and reconciles the fact table.
    """
    dimensions = (dimensions or star.dimensions()).for_many_loads()

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_number = merge_batch(warehouse, FACT_JOB, batch, batch_id)
        last_fact_load = star.last_load()
        if load_number > last_fact_load:
            events = warehouse.silver.read()
            load_fact(
                star.fact,
                events.filter(col("load_number") > last_fact_load),
                dimensions,
                load_number,
            )
            reconcile(events, star.fact)
            star.record_load(load_number)

    return start_stream(
        deliveries, get_checkpoint_folder(warehouse, FACT_JOB), load_batch, every
    )
