"""Keyed state for a streaming job, stored as a change log to which each batch appends only changed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from playmart.folders import Folder
from playmart.functions.dates import TimeWindow
from playmart.operators.dedup import latest_per_key
from playmart.sources.tables import MonthlyTable, Table, TableSpec


class ChangeLog:
    """A state table in which the latest row per key is the current value.

    Every `compact_every` batches, partitions written since the last compaction are reduced to their current rows.
    A batch reads only what earlier batches wrote, so a replay by Spark is safe: it writes the same rows again.
    If `time_column` is given, it must be part of the key, and rows are partitioned by its date.
    """

    compact_every = 32

    def __init__(
        self, folder: Folder, spec: TableSpec, time_column: str | None = None
    ) -> None:
        self.spec = spec
        log_spec = TableSpec(f"{spec.ddl}, batch_id bigint, is_live boolean")
        self.table = (
            MonthlyTable(folder, log_spec, time_column)
            if time_column
            else Table(folder, log_spec)
        )

    def read(
        self,
        before_batch: int | None = None,
        window: TimeWindow | None = None,
        keys: Column | None = None,
    ) -> DataFrame:
        """Return the current state, or the state before `before_batch`. `window` and `keys` are pushed-down filters."""
        df = self.table.read_window(window) if window else self.table.read()
        return self._current(
            df if keys is None else df.filter(keys), before_batch
        ).select(self.spec.columns)

    def begin(self, batch_id: int) -> None:
        """Recover the table and compact it if due. Earlier batches are committed, so superseded rows can be dropped."""
        self.table.recover()
        if batch_id and batch_id % self.compact_every == 0:
            is_recent = col("batch_id") >= batch_id - self.compact_every
            self.table.rewrite(
                lambda df: df.filter(is_recent), lambda df: self._current(df, batch_id)
            )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Append new or changed rows. A key is deleted if its only row in the batch has `is_live` set to false."""
        is_live = col("is_live") if "is_live" in df.columns else lit(True)
        self.table.append(
            df.withColumns({"batch_id": lit(batch_id), "is_live": is_live})
        )

    def _current(self, df: DataFrame, before_batch: int | None) -> DataFrame:
        if before_batch is not None:
            df = df.filter(col("batch_id") < before_batch)
        return latest_per_key(df, self.spec.key, ["batch_id", "is_live"]).filter(
            "is_live"
        )
