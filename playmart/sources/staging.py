"""Partitioned Parquet datasets and a stage-then-commit write protocol.

Rows are written once to a staging directory, where they can be validated. Sealing is the commit point: staged
rows are then retained until all of them are in the table, so an interrupted commit can always be resumed.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from playmart.folders import Folder, OwnFolder

_STAGING = "_staging"
_SEALED = "_SEALED"
_FINISHED = "_FINISHED"
# Maximum bytes a task buffers per open output file.
_ROW_GROUP_BYTES = 16 << 20


class UnfinishedCommit(RuntimeError):
    """Raised when a table has an incomplete commit, so a read could miss rows."""


@dataclass(frozen=True)
class PartitionedFiles:
    """A partitioned Parquet dataset. Partitions are identified by relative path, such as `month=1/day=105`.

    `levels` maps partition columns to types, outermost first. The innermost value must determine the others.
    """

    folder: Folder
    ddl: str
    levels: Mapping[str, str]

    def outer_folders(self) -> list[str]:
        return [name for name in self.folder.children() if "=" in name]

    def partitions(self, outer_folders: Collection[str] | None = None) -> list[str]:
        paths = list(self.outer_folders() if outer_folders is None else outer_folders)
        for _ in range(len(self.levels) - 1):
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in (self.folder / path).children()
                if "=" in name
            ]
        return paths

    def partitions_of(self, df: DataFrame) -> set[str]:
        partition_values = df.select(*self.levels).distinct().collect()
        return {
            "/".join(f"{column}={row[column]}" for column in self.levels)
            for row in partition_values
        }

    def read(self, paths: Collection[str] | None = None) -> DataFrame:
        """Read rows with their partition columns, optionally limited to leaf or top-level partition `paths`."""
        schema = ", ".join([self.ddl, *map(" ".join, self.levels.items())])
        reader = self.folder.spark.read.schema(schema)
        roots = (
            [self.folder]
            if paths is None
            else [self.folder / name for name in {p.split("/")[0] for p in paths}]
        )
        if not (existing_paths := [folder.path for folder in roots if folder.exists()]):
            return reader.parquet()
        df = reader.option("basePath", self.folder.path).parquet(*existing_paths)
        if paths is None:
            return df
        (column, *_), values = zip(
            *(path.split("/")[-1].split("=") for path in paths), strict=True
        )
        return df.filter(
            f"{column} IN ({', '.join(f'{self.levels[column]}({value!r})' for value in values)})"
        )

    def write(self, df: DataFrame, mode: str) -> None:
        """Append `df` or dynamically overwrite its partitions, depending on `mode`."""
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy(*self.levels).parquet(self.folder.path, compression="zstd")


class StagedWrite:
    """A write staged in `files`, pending commit to the `target` table."""

    def __init__(self, target: PartitionedFiles, folder: Folder | None = None) -> None:
        self.target = target
        self._folder = folder or (target.folder / _STAGING).new_child("write")
        self.files = replace(target, folder=self._folder / "rows")

    @classmethod
    def unfinished(cls, target: PartitionedFiles) -> list["StagedWrite"]:
        """Return the table's writes that are sealed but not fully committed."""
        folders = (
            target.folder / _STAGING / name
            for name in (target.folder / _STAGING).children()
        )
        sealed = (folder for folder in folders if folder.is_marked(_SEALED))
        return [
            cls(target, folder) for folder in sealed if not folder.is_marked(_FINISHED)
        ]

    def seal(self, replaced_partitions: Collection[str]) -> None:
        """Record the commit decision and the partitions to replace. An empty collection means append."""
        self._folder.write_note(_SEALED, "\n".join(sorted(replaced_partitions)))

    def replaced(self) -> list[str]:
        return self._folder.read_note(_SEALED).split()

    def swap(self, partitions: Collection[str]) -> None:
        """Overwrite the given target partitions with their staged rows. This is idempotent."""
        staged_partitions = set(self.files.partitions()).intersection(partitions)
        if staged_partitions:
            self.target.write(self.files.read(staged_partitions), "overwrite")
        # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
        empty_writer = (
            self.files.read([])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        for partition in set(partitions) - staged_partitions:
            empty_writer.partitionBy(*self.target.levels).parquet(
                (self.target.folder / partition).path
            )

    def commit(self) -> None:
        """Commit a sealed write, resuming it if interrupted. Appended files are renamed rather than rewritten."""
        if replaced_partitions := self.replaced():
            self.swap({*replaced_partitions, *self.files.partitions()})
        else:
            self.files.folder.move_data_into(self.target.folder)
        self.close()

    def close(self) -> None:
        """Delete the staged data. Data left by an earlier run is only marked as finished."""
        if isinstance(self._folder, OwnFolder):
            self._folder.remove(first=_SEALED)
        else:
            self._folder.mark(_FINISHED)
