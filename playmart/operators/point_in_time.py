"""Join events to the versions that were valid at event time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_size,
    col,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
    zeroifnull,
)

from playmart.folders import materialize
from playmart.functions.dates import TimeWindow
from playmart.operators.joins import force_shuffle_join
from playmart.operators.skew import prepare_for_skew_join

# Comparing an event with this many versions costs about as much as shuffling it.
MAX_UNBUCKETED_VERSIONS = 256
# Each pass splits a skewed group into at most 2^10 time buckets.
_BUCKET_BITS = 10


def clip_versions(versions: DataFrame, window: TimeWindow) -> DataFrame:
    """Return the versions that overlap `window`, with `valid_from` clipped to the window start."""
    if window.end:
        versions = versions.filter(col("valid_from") < lit(window.end))
    if window.start:
        start = lit(window.start)
        versions = versions.filter(isnull("valid_to") | (col("valid_to") > start))
        versions = versions.withColumn("valid_from", greatest("valid_from", start))
    return versions


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    how: str = "inner",
    shallow_versions: int = MAX_UNBUCKETED_VERSIONS,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join each event to its key's versions with `valid_from <= time_col < valid_to`; a null end is open-ended.

    This is an equi-join with a range predicate, so Spark broadcasts versions that it knows to be small and
    splits a key with many events. A key with many versions would still cost O(events * versions), so its
    timeline is bucketed at quantiles of the version bounds and the bucket is added to the join key.
    Buckets that are still skewed are split again, which limits the non-matching comparisons per event.

    `versions` is scanned eagerly to find skewed keys and should be stored or materialized.
    `how` is "inner" or "left". If `may_broadcast` is false, `versions` is shuffled even when small.
    """
    join_keys = [key]
    # `_bounds` holds the version's endpoints that lie strictly inside its bucket.
    versions = versions.filter(
        "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_from < valid_to)"
    ).selectExpr(
        "*",
        "IF(valid_to IS NULL, array(valid_from), array(valid_from, valid_to)) AS _bounds",
    )
    while (
        splits := _get_skewed_group_splits(versions, join_keys, 2 * shallow_versions)
    ) is not None:
        bucket_col = f"_cell_{len(join_keys)}"
        events = events.join(splits, join_keys, "left").select(
            *events.columns, _bucket_index(col(time_col)).alias(bucket_col)
        )
        versions = _explode_into_buckets(
            versions.join(splits, join_keys, "left"), bucket_col
        ).select(*versions.columns, bucket_col)
        join_keys.append(bucket_col)

    key_aliases = {column: f"_version_{column}" for column in join_keys}
    conditions = [f"`{column}` = `{alias}`" for column, alias in key_aliases.items()]
    conditions += [
        f"valid_from <= `{time_col}`",
        f"(valid_to IS NULL OR `{time_col}` < valid_to)",
    ]
    versions = force_shuffle_join(
        versions.withColumnsRenamed(key_aliases), unless=may_broadcast
    )
    joined = events.join(versions, expr(" AND ".join(conditions)), how)
    return joined.drop("_bounds", *join_keys[1:], *key_aliases.values())


def _get_skewed_group_splits(
    versions: DataFrame, keys: list[str], max_bounds: int
) -> DataFrame | None:
    """Return sorted split points (`_cuts`) per group with over `max_bounds` bounds, or None if there are none."""
    counts = versions.groupBy(keys).agg(expr("sum(array_size(_bounds)) AS bounds"))
    skewed = counts.filter(f"bounds > {max_bounds} AND `{keys[0]}` IS NOT NULL")
    if skewed.isEmpty():
        return None
    n_quantiles = 2**_BUCKET_BITS - 2
    quantiles = ", ".join(f"{i / n_quantiles}D" for i in range(1, n_quantiles))
    # Quantiles are computed as doubles. Adding the exact min and max ensures that every pass removes some bounds.
    splits = f"sort_array(array_union(percentile_approx(bound, array({quantiles})), array(min(bound), max(bound))))"
    bounds = versions.join(prepare_for_skew_join(skewed), keys, "left_semi").withColumn(
        "bound", explode("_bounds")
    )
    return materialize(bounds.groupBy(keys).agg(expr(splits).alias("_cuts")), "cuts")


def _bucket_index(timestamp: Column) -> Column:
    """Count the `_cuts` at or before `timestamp` by binary search; 0 if there are none."""
    strides = lit([2**bit for bit in reversed(range(_BUCKET_BITS))])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get("_cuts", index + stride - 1) <= timestamp, index + stride
        ).otherwise(index)

    return zeroifnull(when(isnotnull("_cuts"), aggregate(strides, lit(0), advance)))


def _explode_into_buckets(versions: DataFrame, bucket_col: str) -> DataFrame:
    """Explode each version into one row per bucket that it overlaps."""
    last_bucket = when(isnull("valid_to"), zeroifnull(array_size("_cuts"))).otherwise(
        _bucket_index(col("valid_to") - lit(timedelta.resolution))
    )
    exploded = versions.withColumn(
        bucket_col, explode(sequence(_bucket_index(col("valid_from")), last_bucket))
    )
    inner_bounds = F.filter(
        "_bounds",
        lambda bound: (_bucket_index(bound) == col(bucket_col))
        & ~array_contains("_cuts", bound),
    )
    return exploded.withColumn("_bounds", inner_bounds)
