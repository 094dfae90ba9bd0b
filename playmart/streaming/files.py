"""Helpers to stream a folder of Parquet files, start streaming queries and replay a table as a stream."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart.folders import Folder, create_scratch_dir, scratch_scope
from playmart.session import configure


def read_inbox(
    inbox: Folder, schema: StructType | str, max_batch_size: str | None = None
) -> DataFrame:
    """Stream the Parquet files that appear under a folder, in batches of up to `max_batch_size`, such as "64g"."""
    reader = (
        configure(inbox.spark)
        .readStream.schema(schema)
        .option("recursiveFileLookup", "true")
    )
    if max_batch_size:
        reader = reader.option("maxBytesPerTrigger", max_batch_size)
    return reader.parquet(inbox.path)


def start_stream(
    stream: DataFrame,
    checkpoint: Folder,
    handle_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query. Without a `trigger_interval`, such as "10 minutes", it stops once it has caught up."""

    def handle_and_clean_up(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handle_batch(batch, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_and_clean_up)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )


class Inbox:
    """An input folder that feeds stored rows to a streaming job, for a backfill or a test run."""

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.folder = folder
        self.stream = read_inbox(folder, schema)

    def replay(
        self, df: DataFrame, order_column: str, parts: int = 3
    ) -> Iterator[DataFrame]:
        """Feed rows to the stream in parts of similar size, in ascending order of the non-null `order_column`.

        Rows with equal values go in the same part. The same stream is yielded after each part. The caller runs
        its job until it has caught up, so each later part resumes the job from its checkpoint.
        """
        sort_key = (
            unix_micros(order_column)
            if dict(df.dtypes)[order_column] == "timestamp"
            else col(order_column)
        )
        probabilities = [part / parts for part in range(1, parts + 1)]
        (quantiles,) = df.agg(percentile_approx(sort_key, probabilities, 100)).first()
        boundaries = set((quantiles or [])[:-1])
        staging_dir = create_scratch_dir(df.sparkSession, "replay")
        part = sum(
            ((sort_key > boundary).cast("int") for boundary in boundaries), lit(0)
        )
        df.withColumn("part", part).write.mode("append").partitionBy("part").parquet(
            staging_dir.path
        )
        for part_index in range(len(boundaries) + 1):
            (staging_dir / f"part={part_index}").move_data_into(
                self.folder.new_child("part")
            )
            yield self.stream


def replay(df: DataFrame, order_column: str, parts: int = 3) -> Iterator[DataFrame]:
    """Run `Inbox.replay` on a new inbox in a scratch directory."""
    return Inbox(create_scratch_dir(df.sparkSession, "inbox"), df.schema).replay(
        df, order_column, parts
    )
