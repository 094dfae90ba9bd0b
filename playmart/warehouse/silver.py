"""Silver layer: one typed row per event. Loads are insert-only, so an event keeps its originally loaded values."""

from collections.abc import Callable
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    to_date,
    unix_date,
    zeroifnull,
)

from playmart.folders import materialize, scratch_scope
from playmart.operators.dedup import latest_per_key
from playmart.session import run_concurrently
from playmart.warehouse.bronze import EXPORT_DELAY
from playmart.warehouse.deliveries import (
    arrival_order,
    choose_among_copies,
    daily_stage_counts,
    first_events,
    latest_events,
    numeric_event_id,
    passes_precheck,
    unusable_deliveries,
    usable_deliveries,
)
from playmart.warehouse.fact import filter_valid_events
from playmart.warehouse.layout import Warehouse

# Name prefix for Bronze batches written by streaming ingestion.
STREAM_BATCH_PREFIX = "stream-"


def with_load_metadata(events: DataFrame, load_number: int) -> DataFrame:
    return events.withColumns(
        {"load_number": lit(load_number), "silver_loaded_at": current_timestamp()}
    )


def merge_plays(warehouse: Warehouse, plays: DataFrame, load_number: int = 1) -> None:
    """Insert valid application plays that are not yet in Silver. They are already typed and bypass Bronze."""
    ingestion_columns = {
        "ingested_at": col("started_at") + lit(EXPORT_DELAY),
        "is_late": lit(False),
    }
    warehouse.silver.insert_new(
        with_load_metadata(
            filter_valid_events(plays).withColumns(ingestion_columns), load_number
        )
    )


def merge_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    load_number: int = 1,
    choose: Callable[[DataFrame], DataFrame] = latest_events,
    quarantine_gated: bool = False,
) -> None:
    """Idempotently insert events that are not yet in Silver.

    `choose` deduplicates the raw deliveries into one typed row per event. Deliveries that cannot be parsed are
    quarantined; those that fail the precheck are dropped unless `quarantine_gated` is set. Previously merged
    deliveries can be omitted, since any event they could add is already stored.
    """
    events = with_load_metadata(choose(deliveries), load_number)
    rejects = unusable_deliveries(
        deliveries if quarantine_gated else deliveries.filter(passes_precheck())
    )
    warehouse.silver.create()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.silver.insert_new(
            events, among=_id_range(warehouse, deliveries)
        ),
        lambda: warehouse.rejected_deliveries.insert_new(rejects),
    )


def _id_range(warehouse: Warehouse, deliveries: DataFrame) -> Column | None:
    """Build a filter on the batch's event ID range. IDs mostly increase over time, so scans can skip older files."""
    if not warehouse.silver.was_written():
        return None
    return col("event_id").between(
        *deliveries.agg(F.min(numeric_event_id()), F.max(numeric_event_id())).first()
    )


def merge_pending_batches(warehouse: Warehouse) -> int:
    """Merge unprocessed Bronze batches into Silver and return the latest load number.

    Consecutive export batches form one load that keeps each event's latest valid delivery. Consecutive streaming
    batches form one that keeps the earliest, so an ordered stream's result is independent of micro-batch boundaries.
    Each load is recorded in the ledger before merging, so the next run resumes an interrupted load under its number.
    """
    batches = warehouse.bronze.batches
    load_number = warehouse.loads.last()
    if load_number:
        _merge_load(warehouse, load_number)
    pending = range(warehouse.last_batch_of(load_number) + 1, batches.last() + 1)
    for _, batch_group in groupby(
        pending, lambda number: batches.name(number).startswith(STREAM_BATCH_PREFIX)
    ):
        load_number = warehouse.loads.add(str(max(batch_group)))
        _merge_load(warehouse, load_number)
    return load_number


def _merge_load(warehouse: Warehouse, load_number: int) -> None:
    marker_dir = warehouse.silver.folder / "_merged"
    if not marker_dir.is_marked(str(load_number)):
        batch_names = warehouse.batches_of(load_number)
        is_streaming = batch_names[0].startswith(STREAM_BATCH_PREFIX)
        deliveries = warehouse.bronze.read_batches(batch_names)
        deduplicate = partial(
            choose_among_copies, choose=first_events if is_streaming else latest_events
        )
        with scratch_scope():
            merge_deliveries(
                warehouse,
                deliveries,
                load_number,
                deduplicate,
                quarantine_gated=is_streaming,
            )
        marker_dir.mark(str(load_number))


def merge_days_strict(
    warehouse: Warehouse, deliveries: DataFrame, load_number: int = 1
) -> DataFrame:
    """Merge or reject each arrival date as a whole, in date order, and return the validation results per date.

    Any delivery that passes the precheck but cannot be parsed is quarantined and causes its date to be rejected.
    No loop over dates is needed: each event is loaded from the earliest accepted date with a valid delivery for it.
    """
    dated_deliveries = deliveries.withColumn("arrival_date", to_date("ingested_at"))
    daily_results = materialize(daily_stage_counts(deliveries), "verdicts").selectExpr(
        "arrival_date",
        "deliveries",
        "deliveries - passed AS gated_out",
        "passed - usable AS violations",
        "passed = usable AS accepted",
    )

    def deduplicate_accepted(df: DataFrame) -> DataFrame:
        accepted = usable_deliveries(df).join(
            daily_results.filter("accepted"), "arrival_date", "left_semi"
        )
        ranked = accepted.withColumn("earliness", -unix_date("arrival_date"))
        return latest_per_key(ranked, ["event_id"], ["earliness", *arrival_order(df)])

    merge_deliveries(warehouse, dated_deliveries, load_number, deduplicate_accepted)
    loaded_events = warehouse.silver.read().filter(col("load_number") == load_number)
    insert_counts = loaded_events.groupBy(
        to_date("ingested_at").alias("arrival_date")
    ).count()
    return daily_results.join(insert_counts, "arrival_date", "left").select(
        *daily_results.columns, zeroifnull("count").alias("inserted")
    )
