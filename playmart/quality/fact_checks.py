"""Checks for a fact table that may have been written without constraints. Violations are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit

from playmart.functions.text import concat_matching_names
from playmart.warehouse.specs import FACT_GRAIN, MEASURES

REQUIRED_COLUMNS = ("user_sk", "content_sk", "date_key", "started_at", "minutes_played")

_NEGATIVE = " OR ".join(f"{measure} < 0" for measure in MEASURES)


def repeated_grain(fact: DataFrame) -> DataFrame:
    """Return grain keys that appear in more than one row, treating nulls as equal."""
    return (
        fact.groupBy(*FACT_GRAIN)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_duplicate_plays(events: DataFrame) -> DataFrame:
    """Find plays with the same user, item and start time under multiple event IDs, which the grain check misses."""
    plays = events.groupBy("user_id", "content_id", "started_at").agg(
        count("*").alias("event_ids"),
        F.min("event_id").alias("first_id"),
        F.max("event_id").alias("last_id"),
    )
    return plays.filter("event_ids > 1")


def orphaned_rows(
    fact: DataFrame, dim_user: DataFrame, dim_content: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return rows whose user, content or date foreign key is null or missing from its dimension."""
    lookups = {
        "missing_user": ("user_sk", dim_user),
        "missing_content": ("content_sk", dim_content),
        "missing_date": ("date_key", dim_date),
    }
    for flag, (join_key, dimension) in lookups.items():
        fact = fact.join(
            dimension.select(join_key, lit(False).alias(flag)), join_key, "left"
        )
    return fact.select("event_id", *lookups).fillna(True).filter(" OR ".join(lookups))


def negative_measures(fact: DataFrame) -> DataFrame:
    """Return rows with a negative measure."""
    return fact.filter(_NEGATIVE).select("event_id", *MEASURES)


def missing_values(fact: DataFrame) -> DataFrame:
    """Return rows with nulls in required columns, listing the affected column names."""
    null_columns = concat_matching_names(
        {column: isnull(column) for column in REQUIRED_COLUMNS}
    )
    incomplete_rows = fact.filter(
        " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS)
    )
    return incomplete_rows.select("event_id", null_columns.alias("null_columns"))


def uncovered_plays(fact: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Return plays that start outside the validity interval of the user version they reference."""
    out_of_range = fact.join(dim_user, "user_sk").filter(
        "started_at < valid_from OR started_at >= valid_to"
    )
    return out_of_range.select("event_id", "started_at", "user_sk")


def get_distinct_valid_rows(fact: DataFrame) -> DataFrame:
    """Return deduplicated rows to retain in a repair: no negative measures and no nulls except the device key."""
    required_columns = [*FACT_GRAIN, "user_sk", "content_sk", "date_key", *MEASURES]
    return fact.dropna(subset=required_columns).filter(f"NOT ({_NEGATIVE})").distinct()
