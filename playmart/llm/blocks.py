"""Helpers for running NumPy code over a DataFrame in size-bounded blocks and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.folders import OwnFolder, create_scratch_dir, scratch_scope
from playmart.llm.arrays import find_run_offsets
from playmart.session import configure, overridden

Columns = Mapping[str, np.ndarray | pa.Array | list]

BLOCK_BYTES = 1 << 20
_ROW_OVERHEAD = 16
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 8 << 20


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each partition as an iterator of blocks, and return the columns it yields as a DataFrame.

    Blocks are never empty, and the size of `column` in a block exceeds `block_bytes` by at most one row.
    """
    spark = configure(df.sparkSession)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_OVERHEAD
            )
            for start, end in pairwise(
                find_run_offsets(np.cumsum(sizes) // block_bytes)
            ):
                yield batch.slice(start, end - start)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches)):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def add_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    column: str = "text",
    keep_input: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, computed from `column` block by block, without a shuffle.

    Existing columns with the same names are replaced. If `keep_input` is false, `column` is not sent back
    from the Python workers.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop(
        *computed_schema.names, *([] if keep_input else [column])
    ).schema

    def process_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            yield {
                **{name: block[name] for name in passthrough_schema.names},
                **compute(block[column]),
            }

    return map_blocks(
        df,
        process_blocks,
        StructType([*passthrough_schema, *computed_schema]),
        column,
        block_bytes,
    )


def materialize_to(folder: OwnFolder, df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in `folder` and clean up its shuffle files."""
    with overridden(
        folder.spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        return folder.keep(df)


def compute_and_materialize(
    spark: SparkSession, compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize `compute()` in shared scratch space and clean up its intermediate tables and shuffle files."""
    folder = create_scratch_dir(spark, prefix)
    with scratch_scope():
        return materialize_to(folder, compute())


def materialize_and_cleanup(df: DataFrame, prefix: str) -> DataFrame:
    return compute_and_materialize(df.sparkSession, lambda: df, prefix)


def text_checksum(docs: DataFrame) -> Column:
    """Return a checksum of `text`, used to distinguish rows with a duplicate or null `doc_id`."""
    return F.hash(docs["text"]).alias("text_check")


def document_join_condition(docs: DataFrame, findings: DataFrame) -> Column:
    """Build the condition for joining documents to findings on `doc_id` (null-safe) and `text_check`."""
    return docs["doc_id"].eqNullSafe(findings["doc_id"]) & (
        F.hash(docs["text"]) == findings["text_check"]
    )
