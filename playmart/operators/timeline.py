"""Skew-resistant lead, lag and running aggregates over each key's timeline.

A plain window sorts all rows of a key in one task. Here each timeline is partitioned by hour and processed in
parallel. A second window over the boundary rows propagates values between hours, so a window partition holds
either one hour of one key or two rows per hour. Timestamps must be non-null and unique within each key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    struct,
    when,
    zeroifnull,
)


def _repartition_by_hour(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Repartition by key and hour explicitly, as Spark would otherwise reuse a join's per-key partitioning."""
    return df.withColumn(
        "_hour", expr(f"unix_seconds(`{time_col}`) DIV 3600")
    ).repartition(key, "_hour")


def _with_neighbour(
    df: DataFrame, key: str, time_col: str, order_by: Column, columns: dict[str, str]
) -> DataFrame:
    payload = struct(*(col(column).alias(name) for name, column in columns.items()))
    within_hour = Window.partitionBy(key, "_hour").orderBy(order_by)
    # The first and last row of every hour have a null `_inside`, which puts them in the same window partition.
    across_hours = Window.partitionBy(key, "_inside").orderBy(order_by)
    return (
        _repartition_by_hour(df, key, time_col)
        .withColumns(
            {
                "_ahead": lead(payload).over(within_hour),
                "_behind": lag(time_col).over(within_hour),
            }
        )
        .withColumn(
            "_inside", expr("IF(_ahead IS NULL OR _behind IS NULL, NULL, _hour)")
        )
        .withColumn("_ahead", coalesce("_ahead", lead(payload).over(across_hours)))
        .select(*df.columns, "_ahead.*")
    )


def with_next(df: DataFrame, key: str, time_col: str, **columns: str) -> DataFrame:
    """Add columns from the key's next row, given as `new_name="column"`; null on its last row."""
    return _with_neighbour(df, key, time_col, asc(time_col), columns)


def with_previous(df: DataFrame, key: str, time_col: str, **columns: str) -> DataFrame:
    """Add columns from the key's previous row, given as `new_name="column"`; null on its first row."""
    return _with_neighbour(df, key, time_col, desc(time_col), columns)


def _with_running_aggregate(
    df: DataFrame,
    key: str,
    time_col: str,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column | str, Column | str], Column],
    columns: dict[str, str],
) -> DataFrame:
    within_hour = Window.partitionBy(key, "_hour")
    earlier_in_hour = within_hour.orderBy(time_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # The last row of every hour has a null `_inside` and carries the aggregate for that hour.
    interior_hour = when(
        lead(time_col).over(within_hour.orderBy(time_col)).isNotNull(), col("_hour")
    )
    earlier_hours = (
        Window.partitionBy(key, "_inside")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    partial_aggs = {
        name: aggregate(column).over(earlier_in_hour)
        for name, column in columns.items()
    }
    carryover_aggs = {
        f"_{name}": when(
            isnull("_inside"), aggregate(combine(name, column)).over(earlier_hours)
        )
        for name, column in columns.items()
    }
    final_aggs = [
        combine(name, F.max(f"_{name}").over(within_hour)).alias(name)
        for name in columns
    ]
    return (
        _repartition_by_hour(df, key, time_col)
        .withColumns({**partial_aggs, "_inside": interior_hour})
        .withColumns(carryover_aggs)
        .select(*df.columns, *final_aggs)
    )


def with_earlier_max(
    df: DataFrame, key: str, time_col: str, **columns: str
) -> DataFrame:
    """Add the running maximum over the key's strictly earlier rows, as `new_name="column"`; null if none."""
    return _with_running_aggregate(df, key, time_col, F.max, greatest, columns)


def with_earlier_sum(
    df: DataFrame, key: str, time_col: str, **columns: str
) -> DataFrame:
    """Add the running sum over the key's strictly earlier rows, as `new_name="column"`; zero if none."""
    return _with_running_aggregate(
        df, key, time_col, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), columns
    )


def close_intervals(df: DataFrame, key: str) -> DataFrame:
    """Build SCD Type 2 versions: set `valid_to` to the key's next `valid_from` and mark the last row as current."""
    versions = with_next(df, key, "valid_from", valid_to="valid_from")
    return versions.withColumn("is_current", isnull("valid_to"))


def merge_consecutive_versions(df: DataFrame, key: str, column: str) -> DataFrame:
    """Like `close_intervals`, but merge consecutive rows with the same value in `column`, which must be non-null."""
    lagged = with_previous(df, key, "valid_from", _previous=column)
    return close_intervals(
        lagged.filter(~col(column).eqNullSafe(col("_previous"))).drop("_previous"), key
    )
