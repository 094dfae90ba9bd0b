"""Data corrections for an existing warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.folders import materialize
from playmart.session import run_concurrently
from playmart.warehouse.deliveries import numeric_event_id
from playmart.warehouse.layout import Warehouse


def events_sent_by(deliveries: DataFrame, source_system: str) -> DataFrame:
    """Return the numeric event IDs of all deliveries from `source_system`, including invalid deliveries."""
    source_deliveries = deliveries.filter(col("source_system") == source_system)
    return source_deliveries.select(numeric_event_id().alias("event_id")).dropna()


def remove_events(warehouse: Warehouse, event_ids: DataFrame) -> None:
    """Delete the given events from the live fact tables, Silver, quarantine and Bronze, regardless of source system.

    Bronze is processed last so that IDs derived from it can be recomputed if the deletion is interrupted.
    """
    ids_to_delete = materialize(event_ids.distinct(), "removals")
    typed_tables = [warehouse.silver, *(star.fact for star in warehouse.live_stars())]
    run_concurrently(
        warehouse.spark,
        *(
            partial(table.delete_listed, col("event_id"), ids_to_delete)
            for table in typed_tables
        ),
        partial(
            warehouse.rejected_deliveries.delete_listed,
            numeric_event_id(),
            ids_to_delete,
        ),
    )
    warehouse.bronze.delete_listed(numeric_event_id(), ids_to_delete)
