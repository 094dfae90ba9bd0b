"""Deduplicate rows by key.

Spark plans a filter on `row_number() = 1` as a window group limit that also runs before the shuffle, so each
task emits at most one row per key and a heavily retried event does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc


def _first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending `order_by` order, with nulls first."""
    return _first_per_key(df, key, [asc(column) for column in order_by])


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in descending `order_by` order, with nulls last."""
    return _first_per_key(df, key, [desc(column) for column in order_by])
