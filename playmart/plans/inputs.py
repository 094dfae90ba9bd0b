"""Shared job inputs derived from the source tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playmart.folders import materialize
from playmart.functions.dates import DEFAULT_CALENDAR, Calendar
from playmart.sources.application import Sources
from playmart.warehouse.dimensions import Dimensions, with_artist_name
from playmart.warehouse.fact import attribute_plays, filter_valid_events
from playmart.warehouse.history import build_user_history


class Inputs(Sources):
    """Source tables and derived datasets for the `calendar` date range. Requires no persisted warehouse."""

    def __init__(
        self, spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
    ) -> None:
        super().__init__(spark, folder)
        self.calendar = calendar

    def deliveries(self) -> DataFrame:
        return self.read("playback_events_raw")

    def events(self) -> DataFrame:
        """Return the application's playback events that are valid for the fact table."""
        return filter_valid_events(self.read("playback_events"))

    def content_ids(self) -> DataFrame:
        return self.read("content_items").select("content_id")

    def catalogue(self) -> DataFrame:
        """Return content items enriched with artist names."""
        return with_artist_name(self.read("content_items"), self.read("artists"))

    def plan_codes(self) -> list[str]:
        """Return all plan codes, sorted. Safe to collect because the price list does not grow with data volume."""
        return sorted({plan.plan_code for plan in self.read("price_plans").collect()})

    def plans_and_users(self) -> tuple[DataFrame, DataFrame]:
        return self.read("price_plans"), self.read("app_users")

    def billing(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the subscription, plan and user tables used to build the user history."""
        return self.read("subscriptions"), *self.plans_and_users()

    @cached_property
    def history(self) -> DataFrame:
        return materialize(build_user_history(*self.billing()), "history")

    def plays(self, content: DataFrame | None = None) -> DataFrame:
        """Return fact rows with natural keys, so reports can skip surrogate key generation.

        `content` is the catalogue, including any columns the report needs joined onto each play.
        """
        items = self.content_ids() if content is None else content
        return attribute_plays(self.events(), self.history, items, self.calendar)

    def dimension_keys(self) -> Dimensions:
        history = build_user_history(*self.billing())
        return Dimensions.keys_only(
            history, self.content_ids(), self.read("devices"), self.calendar
        )
