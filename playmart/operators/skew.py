"""Handle skewed keys when joining rows back to their per-key aggregates."""

from pyspark.sql import DataFrame


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance the result of a `groupBy` or `distinct` for a join on the same key.

    Spark's skew join optimization applies only when both sides come directly from a shuffle. An aggregate is
    already partitioned by its key and would be joined in place, with all rows of a key in one task.
    Rebalancing it first shuffles one row per key and lets Spark split the other side's skewed partitions.
    """
    return aggregated.hint("rebalance")
