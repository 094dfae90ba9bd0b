"""Directory helpers for Hadoop-compatible file systems, and shared scratch space for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playmart.session import configure

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A directory that supports empty marker files for recording completed work."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "Folder | None" = None
    ) -> None:
        self.spark, self._parent = spark, parent
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _handle(self):
        """The Hadoop FileSystem and Path. A subdirectory derives them from its parent in a single JVM call."""
        if self._parent:
            file_system, parent_path = self._parent._handle
            return file_system, parent_path.suffix(
                self.path.removeprefix(self._parent.path)
            )
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._handle
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self._handle
        file_system.mkdirs(path)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        file_system, path = self._handle
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def _data_entries(self) -> dict:
        """Map entry names to their FileStatus, skipping the hidden entries that Spark readers ignore."""
        file_system, path = self._handle
        statuses = file_system.listStatus(path) if file_system.exists(path) else []
        return {
            name: status
            for status in statuses
            if not (name := status.getPath().getName()).startswith(("_", "."))
        }

    def data_file_sizes(self) -> list[int]:
        return [status.getLen() for status in self._data_entries().values()]

    def _rename(self, target: "Folder") -> None:
        file_system, path = self._handle
        if not file_system.rename(path, target._handle[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def move_data_into(self, target: "Folder") -> None:
        """Move data files into `target`, preserving the directory structure. A retry moves any remaining files."""
        target.create()
        for name, status in self._data_entries().items():
            if status.isDirectory() and (target / name).exists():
                (self / name).move_data_into(target / name)
            else:
                (self / name)._rename(target / name)

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_file = self / f"{name}.draft"
        file_system, path = temp_file._handle
        with closing(file_system.create(path)) as stream:
            stream.write(text.encode())
        temp_file._rename(self / name)

    def read_note(self, name: str) -> str:
        file_system, path = (self / name)._handle
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def mark(self, marker: str) -> None:
        file_system, path = (self / marker)._handle
        file_system.createNewFile(path)

    def is_marked(self, marker: str) -> bool:
        return (self / marker).exists()

    def new_child(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        return OwnFolder(self, prefix)


class OwnFolder(Folder):
    """A uniquely named directory created and owned by the current run. Only owned directories can be deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}", parent
        )
        self.create()

    def remove(self, first: str | None = None) -> None:
        """Delete the directory recursively, starting with the entry `first` if given."""
        for folder in [self / first, self] if first else [self]:
            file_system, path = folder._handle
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)

    def remove_on_exit(self) -> None:
        file_system, path = self._handle
        file_system.deleteOnExit(path)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Append `rows` to the directory as Parquet and read it back."""
        rows.write.mode("append").parquet(self.path)
        return self.spark.read.schema(rows.schema).parquet(self.path)


def get_scratch_root(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`. Only a local session without one gets a temporary folder."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create a scratch directory in shared storage, where it survives executor loss.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is no scope.
    """
    folder = Folder(configure(spark), get_scratch_root(spark)).new_child(prefix)
    folder.remove_on_exit()
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block. They must not be read afterwards."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage, isolates the result from later changes to its inputs, and gives the planner
    accurate size statistics for choosing between a broadcast join and a shuffle join.
    """
    return create_scratch_dir(rows.sparkSession, prefix).keep(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost cache blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
