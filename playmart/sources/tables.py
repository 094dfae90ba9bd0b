"""Parquet tables with a declared schema and constraints.

Parquet has no row-level writes, so inserts use an anti-join and an append, while updates and deletes rewrite
the affected partitions. Rows are staged and validated before commit, so a job can read the data it overwrites,
a failed job leaves the table unchanged, and the next writer completes any interrupted commit.
Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    current_timestamp,
    expr,
    lit,
    pmod,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from playmart.folders import Folder, materialize
from playmart.functions.dates import ALL_TIME, TimeWindow, date_key, month_key
from playmart.functions.text import pack_uuid, unpack_uuid
from playmart.operators.constraints import (
    Constraint,
    enforce_constraints,
    with_failed_checks,
)
from playmart.operators.dedup import latest_per_key
from playmart.operators.joins import force_shuffle_join, with_bloom_filter_flag
from playmart.sources.ledger import Ledger
from playmart.sources.staging import PartitionedFiles, StagedWrite, UnfinishedCommit

TARGET_FILE_BYTES = 128 << 20
_MAX_BROADCAST_VALUES = 1 << 21


@dataclass(frozen=True)
class TableSpec:
    """A table's DDL schema, key columns and constraints enforced on write.

    `uuids` lists string columns that mostly contain UUIDs; these are packed as bytes for shuffles.
    """

    ddl: str
    key: tuple[str, ...] = ()
    constraints: tuple[Constraint, ...] = ()
    uuids: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.names


class PartitionedTable:
    """Base class for tables, providing reads with the declared schema and partition rewrites."""

    levels: Mapping[str, str]

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.spec = spec
        self.files = PartitionedFiles(folder, spec.ddl, self.levels)

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.folder.create()

    def recover(self) -> None:
        """Complete any interrupted commit from an earlier writer. Called before every write."""
        for staged_write in StagedWrite.unfinished(self.files):
            staged_write.commit()

    def was_written(self) -> bool:
        return bool(self.files.outer_folders())

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def read(self) -> DataFrame:
        """Read the current rows. Any write to the table invalidates the DataFrame, so read again afterwards."""
        return self._scan().drop(*self.levels)

    def rewrite(
        self,
        select_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        shuffles: bool = True,
    ) -> None:
        """Rewrite the partitions containing rows from `select_affected`, applying `transform` to all their rows.

        Pass `shuffles=False` if `transform` does not shuffle, to preserve the stored layout without repartitioning.
        """
        self.recover()
        if partitions := self.files.partitions_of(select_affected(self._scan())):
            rows = transform(self._scan(partitions))
            self._stage(self._arranged(rows) if shuffles else rows, partitions).commit()

    def delete_where(self, condition: Column) -> None:
        """Delete rows where `condition` is true, rewriting only the affected partitions."""
        should_keep = ~condition.eqNullSafe(True)
        self.rewrite(
            lambda rows: rows.filter(condition),
            lambda rows: rows.filter(should_keep),
            shuffles=False,
        )

    def delete_listed(self, key_expr: Column, keys_df: DataFrame) -> None:
        """Delete rows whose `key_expr` appears in `keys_df`, a single-column DataFrame of any size."""
        keys_df, is_large = (
            keys_df.toDF("_listed"),
            keys_df.count() > _MAX_BROADCAST_VALUES,
        )
        args = keys_df if is_large else broadcast(keys_df), key_expr == col("_listed")
        self.rewrite(
            lambda rows: rows.join(*args, "left_semi"),
            lambda rows: rows.join(*args, "left_anti"),
            is_large,
        )

    def _scan(self, paths: Collection[str] | None = None) -> DataFrame:
        if StagedWrite.unfinished(self.files):
            raise UnfinishedCommit(
                f"a write to {self.folder.path} is under way, or has stopped and must be recovered"
            )
        return self.files.read(paths)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Distribute rows across tasks to match the desired file layout. A no-op by default."""
        return rows

    def _stage(
        self,
        rows: DataFrame,
        replaced_partitions: Collection[str],
        validate: Callable[[DataFrame], None] | None = None,
    ) -> StagedWrite:
        """Stage, validate and seal a write. Discard the staged data if writing or validation fails."""
        staged_write = StagedWrite(self.files)
        try:
            staged_write.files.write(rows, "append")
            if validate and staged_write.files.outer_folders():
                validate(staged_write.files.read())
        except BaseException:
            staged_write.close()
            raise
        staged_write.seal(replaced_partitions)
        return staged_write


class Table(PartitionedTable):
    """A table that validates each batch before commit. It has one partition unless a subclass overrides that.

    Batch columns are resolved against the declared schema by name; missing columns are filled with nulls.
    """

    levels = {"snapshot": "string"}

    def report(self, name: str, ddl: str, key: tuple[str, ...] = ()) -> "Table":
        """Return a report table for this table, stored in a subdirectory that Spark readers ignore."""
        return Table(self.folder / "_reports" / name, TableSpec(ddl, key))

    def advisories(self) -> "Table":
        """Return the log table of rows that were accepted despite failing advisory checks."""
        ddl = f"{self.spec.ddl}, broken_rules string, reported_at timestamp"
        return self.report("advisories", ddl, (*self.spec.key, "broken_rules"))

    def unseen(self, rows: DataFrame, among: Column | None = None) -> DataFrame:
        """Return rows whose key is not in the table. `among` prunes the table scan and must not exclude any match."""
        self.recover()
        if not self.was_written():
            return rows
        existing = self._possible_matches(rows)
        return rows.join(
            force_shuffle_join(existing if among is None else existing.filter(among)),
            list(self.spec.key),
            "left_anti",
        )

    def few_unseen(self, rows: DataFrame) -> DataFrame:
        """Like `unseen`, for batches with few new keys. Scans `rows` twice so existing rows shuffle only their key."""
        key = list(self.spec.key)
        new_keys = materialize(
            self.unseen(rows.select(key)).toDF(
                *(f"_missing_{column}" for column in key)
            ),
            "missing",
        )
        candidates = (
            with_bloom_filter_flag(rows, key, new_keys, "_likely")
            .filter("_likely")
            .drop("_likely")
        )
        join_condition = [
            col(column).eqNullSafe(col(f"_missing_{column}")) for column in key
        ]
        return candidates.join(
            force_shuffle_join(new_keys), join_condition, "left_semi"
        )

    def append(self, rows: DataFrame, constraints: Sequence[Constraint] = ()) -> None:
        """Append a batch, rejecting all of it if it violates the table's constraints or the extra `constraints`."""
        self.recover()
        self._store(rows, constraints)

    def insert_new(self, rows: DataFrame, among: Column | None = None) -> None:
        """Insert rows whose key is not in the table. Existing rows are never updated, so this is idempotent."""
        self.append(self.unseen(rows, among))

    def insert_ignore(self, rows: DataFrame) -> None:
        """Like `insert_new`, but deduplicate by key first, breaking ties deterministically on non-key values."""
        non_key_columns = [
            column for column in rows.columns if column not in self.spec.key
        ]
        self.insert_new(latest_per_key(rows, self.spec.key, non_key_columns))

    def replace_all(
        self, rows: DataFrame, constraints: Sequence[Constraint] = ()
    ) -> None:
        """Overwrite the table, leaving it unchanged if the new rows violate a constraint."""
        self.recover()
        self._store(rows, constraints, self.files.partitions())

    def replace_groups(
        self, groups: DataFrame, rows: DataFrame, constraints: Sequence[Constraint] = ()
    ) -> None:
        """Delete existing rows that match `groups` on all its columns (null-safe) and insert `rows`."""
        self.recover()
        keys_df = force_shuffle_join(
            groups.toDF(*(f"_listed_{column}" for column in groups.columns))
        )
        same_group = [
            col(column).eqNullSafe(col(f"_listed_{column}"))
            for column in groups.columns
        ]
        self._store(
            rows,
            constraints,
            self.files.partitions(),
            self._scan().join(keys_df, same_group, "left_anti"),
        )

    def update_where(
        self, condition: Column, assignments: Mapping[str, Column]
    ) -> None:
        """Update matching rows. The condition and all assignments are evaluated against the original row."""
        self.recover()
        updates = {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
        self.replace_all(self.read().withColumns(updates))

    def _partition_values(self) -> dict[str, Column]:
        return {"snapshot": lit("current")}

    def _possible_matches(self, rows: DataFrame) -> DataFrame:
        return self.read()

    def _store(
        self,
        rows: DataFrame,
        constraints: Sequence[Constraint],
        replaced_partitions: Collection[str] = (),
        kept: DataFrame | None = None,
    ) -> None:
        """Append `rows`, or overwrite `replaced_partitions` with `rows` plus `kept`, the existing rows to retain."""
        constraints = [*self.spec.constraints, *constraints]

        def validate(staged_df: DataFrame) -> None:
            if advisories := enforce_constraints(
                staged_df, constraints, self.folder.name
            ):
                violations = with_failed_checks(staged_df, advisories).filter(
                    "broken_rules <> ''"
                )
                self.advisories().insert_new(
                    violations.withColumn("reported_at", current_timestamp())
                )

        batch = rows.to(self.spec.schema).withColumns(self._partition_values())
        if replaced_partitions and kept is not None:
            batch = batch.unionByName(kept)
        self._stage(
            self._arranged(batch),
            replaced_partitions,
            validate if constraints else None,
        ).commit()


class MonthlyTable(Table):
    """A table partitioned by the UTC month and day of a timestamp column, which must not be null."""

    levels = {"play_month": "int", "play_day": "int"}

    def __init__(
        self, folder: Folder, spec: TableSpec, time_column: str = "started_at"
    ) -> None:
        super().__init__(folder, spec)
        self.time_column = time_column

    def months(self) -> list[int]:
        return [int(name.partition("=")[2]) for name in self.files.outer_folders()]

    def read_window(self, window: TimeWindow) -> DataFrame:
        """Read the rows in a time window, scanning only the overlapping day partitions."""
        rows = self._scan(self._months_in(window)).filter(
            col("play_day").between(*window.day_keys())
        )
        return rows.filter(window.contains(self.time_column)).drop(*self.levels)

    def read_days(self, days: Collection[date]) -> DataFrame:
        return self._scan(self._paths_of(days)).drop(*self.levels)

    def replace_window(
        self,
        window: TimeWindow,
        rows: DataFrame,
        constraints: Sequence[Constraint] = (),
    ) -> None:
        """Overwrite a time window with the `rows` that fall in it. Other day partitions are untouched."""
        self.recover()
        partitions = self._days_in(window)
        in_window = window.contains(self.time_column)
        self._store(
            rows.filter(in_window),
            constraints,
            partitions,
            self._scan(partitions).filter(~in_window),
        )

    def replace_days(
        self,
        days: Collection[date],
        rows: DataFrame,
        constraints: Sequence[Constraint] = (),
    ) -> None:
        """Overwrite the given day partitions with the `rows` that fall on those days, in a single job."""
        self.recover()
        existing_partitions = [
            path for path in self._paths_of(days) if (self.folder / path).exists()
        ]
        self._store(
            rows.filter(to_date(self.time_column).isin(list(days))),
            constraints,
            existing_partitions,
        )

    def file_sizes(self, window: TimeWindow = ALL_TIME) -> dict[date, list[int]]:
        """Return data file sizes in bytes for each non-empty day partition that overlaps the window."""
        sizes = {
            path.rpartition("=")[2]: (self.folder / path).data_file_sizes()
            for path in self._days_in(window)
        }
        return {
            date.fromisoformat(key.zfill(8)): day_sizes
            for key, day_sizes in sizes.items()
            if day_sizes
        }

    def stage_compaction(
        self, window: TimeWindow, target_bytes: int = TARGET_FILE_BYTES
    ) -> StagedWrite | None:
        """Stage a small-file compaction and return the sealed write, or None if there is nothing to compact."""
        self.recover()
        target_counts = {
            day: ceil(sum(sizes) / target_bytes)
            for day, sizes in self.file_sizes(window).items()
            if len(sizes) > 1 + 2 * sum(sizes) / target_bytes
        }
        if not target_counts:
            return None
        num_files_sql = f"map({', '.join(f'{day:%Y%m%d}, {count}' for day, count in target_counts.items())})[play_day]"
        bucket = pmod(F.hash(*self.spec.columns), expr(num_files_sql))
        paths = self._paths_of(target_counts)
        repartitioned = self._scan(paths).repartition("play_day", bucket)
        return self._stage(
            repartitioned.sortWithinPartitions(*self.levels, self.time_column), paths
        )

    def compact(
        self, window: TimeWindow = ALL_TIME, target_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact small files from incremental loads in the day partitions that overlap the window.

        A partition is skipped if it has at most one file, plus one for every `target_bytes / 2` of data.
        The target should not exceed `spark.sql.files.maxPartitionBytes`, above which Spark splits files on read.
        """
        if staged_write := self.stage_compaction(window, target_bytes):
            staged_write.commit()

    def _months_in(self, window: TimeWindow) -> list[str]:
        return [
            f"play_month={month}"
            for month in self.months()
            if window.overlaps_month(month)
        ]

    def _days_in(self, window: TimeWindow) -> list[str]:
        first_day_key, last_day_key = window.day_keys()
        partitions = self.files.partitions(self._months_in(window))
        return [
            path
            for path in partitions
            if first_day_key <= int(path.rpartition("=")[2]) <= last_day_key
        ]

    def _paths_of(self, days: Collection[date]) -> list[str]:
        return [
            f"play_month={day.year}{day:%m}/play_day={day.year}{day:%m%d}"
            for day in days
        ]

    def _arranged(self, rows: DataFrame) -> DataFrame:
        packed = rows.withColumns({name: pack_uuid(name) for name in self.spec.uuids})
        return packed.hint("rebalance", "play_day").withColumns(
            {name: unpack_uuid(name) for name in self.spec.uuids}
        )

    def _partition_values(self) -> dict[str, Column]:
        return {
            "play_month": month_key(self.time_column),
            "play_day": date_key(self.time_column),
        }

    def _possible_matches(self, rows: DataFrame) -> DataFrame:
        if self.time_column not in self.spec.key:
            return self.read()
        with_partition_columns = rows.dropna(subset=self.time_column).withColumns(
            self._partition_values()
        )
        return self._scan(self.files.partitions_of(with_partition_columns))


class BatchTable(PartitionedTable):
    """An append-only table with one partition per named batch, which makes batch redelivery idempotent.

    `batches` assigns sequence numbers to fully written batches, oldest first.
    """

    levels = {"batch": "string"}

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        super().__init__(folder, spec)
        self.batches = Ledger(folder / "_batches")

    def read_batches(self, names: Collection[str]) -> DataFrame:
        return self._scan([f"batch={name}" for name in names]).drop("batch")

    def put(self, name: str, rows: DataFrame) -> None:
        """Write a batch as is, unless it is already recorded. A partial write from an earlier attempt is replaced."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
            raise ValueError(
                f"a batch name has only ASCII letters, digits, '-' and '_', unlike {name!r}"
            )
        self.recover()
        if name not in self.batches:
            self.files.write(
                rows.to(self.spec.schema).withColumn("batch", lit(name)), "overwrite"
            )
            self.batches.add(name)
