"""The four Gold dimensions. Surrogate keys are assigned from 1 in natural key order."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, isnull, lit

from playmart.functions.dates import DEFAULT_CALENDAR, Calendar, date_key
from playmart.operators.constraints import (
    Check,
    Constraint,
    ForeignKey,
    build_foreign_key,
)
from playmart.operators.numbering import number_rows
from playmart.session import run_concurrently


def build_dim_user(history: DataFrame) -> DataFrame:
    """Build the user dimension, with one row per user version."""
    return number_rows(history, ["user_id", "valid_from"], "user_sk")


def with_artist_name(content: DataFrame, artists: DataFrame) -> DataFrame:
    """Replace `artist_id` with the artist's name. Items without a matching artist are kept."""
    return content.join(artists, "artist_id", "left").drop("artist_id")


def build_dim_content(content: DataFrame, artists: DataFrame) -> DataFrame:
    """Build the content dimension, with one row per catalogue item."""
    return number_rows(with_artist_name(content, artists), ["content_id"], "content_sk")


def build_dim_device(devices: DataFrame) -> DataFrame:
    """Build the device dimension, with one row per device."""
    return number_rows(devices, ["device_id"], "device_sk")


def build_dim_date(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    offsets = spark.range(0, calendar.day_count, numPartitions=1)
    day = date_add(lit(calendar.first_day), col("id").cast("int"))
    return offsets.select(
        date_key(day).alias("date_key"), day.alias("full_date")
    ).selectExpr(
        "*",
        "year(full_date) AS year",
        "month(full_date) AS month",
        "weekofyear(full_date) AS iso_week",
        "date_format(full_date, 'EEEE') AS weekday",
    )


@dataclass(frozen=True)
class Dimensions:
    """Lookups for a fact load: surrogate keys for user versions, content and devices, plus the calendar.

    If `may_broadcast` is true, small dimensions are broadcast again on every load.
    """

    user: DataFrame
    content: DataFrame
    device: DataFrame
    calendar: Calendar = DEFAULT_CALENDAR
    may_broadcast: bool = True

    @classmethod
    def keys_only(
        cls,
        history: DataFrame,
        content: DataFrame,
        devices: DataFrame,
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> "Dimensions":
        """Build the same keys as the full dimensions, without sorting and storing their descriptive attributes."""
        key_lookups = run_concurrently(
            history.sparkSession,
            lambda: build_dim_user(history),
            lambda: number_rows(
                content.select("content_id"), ["content_id"], "content_sk"
            ),
            lambda: build_dim_device(devices.select("device_id")),
        )
        return cls(*key_lookups, calendar)

    def for_many_loads(self) -> "Dimensions":
        """Return a copy with broadcasting disabled, so repeated small loads do not collect dimensions to the driver."""
        return replace(self, may_broadcast=False)

    @property
    def date(self) -> DataFrame:
        return build_dim_date(self.user.sparkSession, self.calendar)

    @cached_property
    def fact_constraints(self) -> list[Constraint]:
        """The foreign key and date range constraints that fact rows must satisfy."""
        foreign_keys = run_concurrently(
            self.user.sparkSession,
            lambda: build_foreign_key(
                "user_key", "user_sk", self.user.select("user_sk")
            ),
            lambda: build_foreign_key(
                "content_key", "content_sk", self.content.select("content_sk")
            ),
            lambda: build_foreign_key(
                "device_key", "device_sk", self.device.select("device_sk")
            ),
        )
        return [
            *foreign_keys,
            ForeignKey("date_key", "date_key", self.date.select("date_key")),
            Check(
                "month_range",
                isnull("started_at") | self.calendar.window.contains("started_at"),
            ),
        ]
