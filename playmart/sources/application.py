"""Schemas and a reader for the source tables exported by the streaming service."""

import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from playmart.session import configure

_PLAY = """
    event_id bigint, user_id bigint, content_id bigint, device_id bigint, session_id string,
    started_at timestamp, ms_played int, completed boolean, source string"""

SOURCE_SCHEMAS = {
    # One row per play, from the application database and from a separate export for newly released items.
    "playback_events": _PLAY,
    "new_item_plays": _PLAY,
    # One row per play event delivered by a client: unvalidated strings, possibly with duplicates.
    "playback_events_raw": """
        bronze_id bigint, event_id string, user_id string, content_id string, device_id string,
        session_id string, started_at string, ms_played string, completed string, source string,
        source_system string, source_file string, raw_payload string, ingested_at timestamp""",
    "app_users": """
        user_id bigint, country string, email string, display_name string, age_band string,
        signup_date date, marketing_source string""",
    "price_plans": "plan_id bigint, plan_code string, monthly_price decimal(6,2)",
    # One row per period that a user spent on a plan.
    "subscriptions": """
        subscription_id bigint, user_id bigint, plan_id bigint, started_at timestamp, ended_at timestamp,
        status string""",
    "content_items": """
        content_id bigint, title string, content_type string, artist_id bigint, duration_seconds int,
        release_date date, is_explicit boolean""",
    "artists": "artist_id bigint, artist_name string",
    "devices": "device_id bigint, device_type string, os_version string",
    # Account change feed with partial updates; null means unchanged.
    "user_changes": """
        change_id bigint, user_id bigint, changed_at timestamp, received_at timestamp, plan_id bigint,
        country string, email string, display_name string, age_band string, signup_date date,
        marketing_source string""",
    # Catalogue change feed; each row is an item's full state after the change.
    "content_changes": """
        change_id bigint, content_id bigint, changed_at timestamp, title string, content_type string,
        artist_id bigint, duration_seconds int, release_date date, is_explicit boolean""",
    # User dimension and fact table from an external warehouse, supplied for auditing.
    "audit_dim_user": """
        user_sk bigint, user_id bigint, country string, plan_code string, monthly_price decimal(6,2),
        valid_from timestamp, valid_to timestamp, is_current boolean""",
    "audit_fact": """
        event_id bigint, started_at timestamp, user_sk bigint, content_sk bigint, device_sk bigint,
        date_key int, minutes_played decimal(10,2), play_count int, completed_plays int""",
}


class Sources:
    """Reader for source tables, each stored in `folder` as a file or directory named `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self._stand_ins: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name in self._stand_ins:
            return self._stand_ins[name]
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the named tables overridden by DataFrames, e.g. to read one of several exports."""
        sources = copy.copy(self)
        sources._stand_ins = self._stand_ins | overrides
        return sources
