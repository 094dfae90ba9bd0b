"""Assign consecutive, deterministic row numbers without a global window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from playmart.folders import materialize

# `monotonically_increasing_id` stores the row's position in the lower 33 bits and the partition id in the upper bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers starting at `first`, in ascending `order_by` order.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of earlier partitions.
    Range boundaries are sampled, so the sorted rows are materialized before counting to keep a retry from
    moving rows between partitions. The numbering is deterministic if `order_by` is unique.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id()),
        output_col,
    )
    partition_id = f"int(shiftright(_id, {_POSITION_BITS}))"
    sizes = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=first
    )
    partition_offset = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    row_number = expr(f"{partition_offset} + (_id & {2**_POSITION_BITS - 1})")
    return sorted_df.select(row_number.alias(output_col), *df.columns)
