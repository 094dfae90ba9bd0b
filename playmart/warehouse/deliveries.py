"""Validation and parsing rules that convert raw text deliveries into typed events.

Validation has two stages. The precheck requires an all-digit event ID and duration, and a non-empty session ID.
The type check then requires every column to be parseable. A delivery that passes both is usable.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    to_date,
    when,
)

from playmart.folders import materialize
from playmart.functions.text import concat_matching_names
from playmart.operators.dedup import earliest_per_key, latest_per_key
from playmart.operators.joins import with_bloom_filter_flag

LATE_AFTER_HOURS = 24

# Accepted formats. Spark's casts are more lenient: they trim line endings and accept partial dates.
_DIGITS = "[0-9]+"
_SIGNED = " *[+-]?[0-9]+ *"
_UUID = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?"
_OFFSET = "Z|[+-][0-9]{2}(?::[0-9]{2})?"


def _matches_pattern_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A{pattern}\z'"


def _is_castable_sql(column: str, pattern: str, data_type: str) -> str:
    return f"{_matches_pattern_sql(column, pattern)} AND try_cast({column} AS {data_type}) IS NOT NULL"


_PRECHECK_RULE = f"{_matches_pattern_sql('event_id', _DIGITS)} AND {_matches_pattern_sql('ms_played', _DIGITS)} AND session_id <> ''"

_COLUMN_RULES = {
    "event_id": _is_castable_sql("event_id", _DIGITS, "bigint"),
    "user_id": _is_castable_sql("user_id", _SIGNED, "bigint"),
    "content_id": _is_castable_sql("content_id", _SIGNED, "bigint"),
    "device_id": f"device_id IS NULL OR device_id = '' OR {_is_castable_sql('device_id', _SIGNED, 'bigint')}",
    "session_id": _matches_pattern_sql("session_id", _UUID),
    "started_at": _is_castable_sql(
        "started_at", f"{_DATE}[ T]{_TIME}(?:{_OFFSET})?", "timestamp"
    ),
    "ms_played": _is_castable_sql("ms_played", _DIGITS, "int"),
    "completed": "completed IS NOT NULL",
    "source": "length(source) <= 20",
}

_TYPED_COLUMNS = (
    "try_cast(event_id AS bigint) AS event_id",
    "try_cast(user_id AS bigint) AS user_id",
    "try_cast(content_id AS bigint) AS content_id",
    "try_cast(nullif(device_id, '') AS bigint) AS device_id",
    "lower(session_id) AS session_id",
    "try_cast(started_at AS timestamp) AS started_at",
    "try_cast(ms_played AS int) AS ms_played",
    "completed = 'true' AS completed",
    "source",
)


def _satisfies_rule(rule: str) -> Column:
    return expr(f"({rule}) IS TRUE")


def passes_precheck() -> Column:
    """Return whether a raw delivery passes the precheck; never null."""
    return _satisfies_rule(_PRECHECK_RULE)


def is_usable() -> Column:
    """Return whether every column of a raw delivery is parseable, which implies passing the precheck; never null."""
    return _satisfies_rule(" AND ".join(f"({rule})" for rule in _COLUMN_RULES.values()))


def numeric_event_id() -> Column:
    """Parse a raw delivery's event ID as a number, so that '007' equals '7'; null if it is invalid."""
    return expr(
        f"IF({_matches_pattern_sql('event_id', _DIGITS)}, try_cast(event_id AS bigint), NULL)"
    )


def extract_user_id() -> Column:
    """Parse a raw delivery's numeric user ID, falling back to the payload, which may be truncated after the ID."""
    column_user_id = expr(
        f"IF({_matches_pattern_sql('user_id', _SIGNED)}, try_cast(user_id AS bigint), NULL)"
    )
    payload_user_id = regexp_extract(
        "raw_payload", r'"user_id"\s*:\s*"?([+-]?[0-9]+)["\s,}]', 1
    )
    return coalesce(column_user_id, payload_user_id.try_cast("bigint"))


def delay_micros() -> Column:
    """Return the microseconds from play start (timestamp or string) to ingestion; clock skew can make it negative."""
    return expr(
        "unix_micros(ingested_at) - unix_micros(try_cast(started_at AS timestamp))"
    )


def arrived_within(hours: int) -> Column:
    return delay_micros() <= hours * 3_600_000_000


def is_late_delivery() -> Column:
    """Return whether the delay is strictly greater than `LATE_AFTER_HOURS`; false without a parseable start time."""
    return coalesce(~arrived_within(LATE_AFTER_HOURS), lit(False))


def arrival_order(deliveries: DataFrame) -> list[str]:
    """Return the columns that sort deliveries by arrival. `sender_id` breaks timestamp ties, nulls first."""
    return [
        column
        for column in ("ingested_at", "sender_id", "bronze_id")
        if column in deliveries.columns
    ]


def usable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return usable deliveries with typed columns, provenance columns and an `is_late` flag. Duplicates are kept."""
    provenance_columns = [
        column for column in deliveries.columns if column not in _COLUMN_RULES
    ]
    typed_deliveries = deliveries.filter(is_usable()).selectExpr(
        *_TYPED_COLUMNS, *provenance_columns
    )
    return typed_deliveries.withColumn("is_late", is_late_delivery())


def latest_events(deliveries: DataFrame) -> DataFrame:
    """Return the last usable delivery to arrive for each event, ignoring newer unusable duplicates."""
    return latest_per_key(
        usable_deliveries(deliveries), ["event_id"], arrival_order(deliveries)
    )


def first_events(deliveries: DataFrame) -> DataFrame:
    """Return the first usable delivery to arrive for each event."""
    return earliest_per_key(
        usable_deliveries(deliveries), ["event_id"], arrival_order(deliveries)
    )


def choose_among_copies(
    deliveries: DataFrame, choose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate stored deliveries with `choose` (`latest_events` or `first_events`), scanning them three times.

    Duplicates are detected from the event IDs alone, so events delivered only once can skip the sort and shuffle.
    """
    id_counts = (
        deliveries.select(numeric_event_id().alias("event_id"))
        .groupBy("event_id")
        .count()
    )
    duplicate_ids = materialize(
        id_counts.filter("count > 1").drop("count"), "repeated-events"
    )
    flagged = with_bloom_filter_flag(
        deliveries, [numeric_event_id()], duplicate_ids, "_repeated"
    )

    def invalidate_unless(condition: Column) -> DataFrame:
        # Blank the ID instead of filtering. With a filter, Spark would validate every delivery in both branches.
        return flagged.withColumn(
            "event_id", when(condition, col("event_id")).otherwise("")
        ).drop("_repeated")

    unique_events = usable_deliveries(invalidate_unless(~col("_repeated")))
    return unique_events.unionByName(choose(invalidate_unless(col("_repeated"))))


def daily_stage_counts(deliveries: DataFrame) -> DataFrame:
    """Count all `deliveries`, those that `passed` the precheck and those that are `usable`, per `arrival_date`."""
    return deliveries.groupBy(to_date("ingested_at").alias("arrival_date")).agg(
        count("*").alias("deliveries"),
        count_if(passes_precheck()).alias("passed"),
        count_if(is_usable()).alias("usable"),
    )


def unusable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return rejected deliveries with their raw values, the failed validation `stage` and all `bad_columns`."""
    violations = {
        column: ~_satisfies_rule(rule) for column, rule in _COLUMN_RULES.items()
    }
    return deliveries.filter(~is_usable()).withColumns(
        {
            "stage": when(passes_precheck(), "type").otherwise("gate"),
            "bad_columns": concat_matching_names(violations),
        }
    )
