"""Sessionize plays by inactivity gap, using partial aggregates that can be merged in any order.

Plays in the same gap-length time slot always share a session. They are therefore pre-aggregated into slots
before the shuffle, and only slots are sorted, so even the most active user has at most one row per slot.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, unix_micros

SESSION_GAP = timedelta(minutes=30)


def aggregate_time_slots(
    events: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate each user's plays into fixed time slots of length `max_gap`."""
    start = unix_micros("started_at")
    slot = start - pmod(start, lit(max_gap // timedelta.resolution))
    return events.groupBy("user_id", slot.alias("slot")).agg(
        F.min("started_at").alias("first_play"),
        F.max("started_at").alias("last_play"),
        count("*").alias("plays"),
        F.sum("ms_played").alias("total_ms"),
    )


def with_sessions(intervals: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add a per-user `session` number to time slots or existing sessions, which may overlap.

    An interval starts a new session if its first play is more than `max_gap` after all earlier plays.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_play")
    expires_at = F.max("last_play").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(max_gap)
    flagged = intervals.withColumn("opens", col("first_play") > expires_at)
    return flagged.withColumn("session", count_if("opens").over(user_window)).drop(
        "opens"
    )
