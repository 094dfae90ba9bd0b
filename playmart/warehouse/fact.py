"""The playback fact: one row per play, tied to the user version that was valid when it was played."""

import logging
from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, to_date

from playmart.functions.dates import DEFAULT_CALENDAR, Calendar, TimeWindow, date_key
from playmart.functions.measures import minutes_played
from playmart.operators.joins import force_shuffle_join
from playmart.operators.point_in_time import clip_versions, point_in_time_join
from playmart.session import run_concurrently
from playmart.sources.literals import create_local_df
from playmart.sources.tables import MonthlyTable, Table
from playmart.warehouse.dimensions import Dimensions
from playmart.warehouse.specs import FACT

log = logging.getLogger(__name__)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """The application's plays that have a length and a session, as Silver's gate demands of text."""
    return events.filter("ms_played >= 0 AND session_id <> ''")


def attribute_plays(
    events: DataFrame,
    versions: DataFrame,
    content: DataFrame | None,
    calendar: Calendar = DEFAULT_CALENDAR,
    may_broadcast: bool = True,
) -> DataFrame:
    """Give each event its measures and the columns of its item and of its user's version at play time.

    A play at the instant of a change belongs to the new version. Events without a version, an item or a
    calendar day are left out. The user is joined last, so that grouping by user needs no further shuffle.
    Without `content`, joining the items is left to the caller.
    """
    known = events.filter(calendar.window.contains("started_at"))
    if content is not None:
        known = known.join(
            force_shuffle_join(content, unless=may_broadcast), "content_id"
        )
    versions = clip_versions(versions, calendar.window)
    plays = point_in_time_join(
        known, versions, "user_id", "started_at", may_broadcast=may_broadcast
    )
    return plays.drop("valid_from", "valid_to").withColumns(
        {
            "minutes_played": minutes_played("ms_played"),
            "play_count": lit(1),
            "completed_plays": expr("IF(completed, 1, 0)"),
        }
    )


def fact_rows(
    events: DataFrame, dimensions: Dimensions, load_number: int = 1
) -> DataFrame:
    """The fact rows of typed events. A null or unknown device gives a null key and loses no play."""
    plays = attribute_plays(
        events,
        dimensions.user.select("user_id", "user_sk", "valid_from", "valid_to"),
        dimensions.content.select("content_id", "content_sk"),
        dimensions.calendar,
        dimensions.may_broadcast,
    )
    devices = force_shuffle_join(
        dimensions.device.select("device_id", "device_sk"),
        unless=dimensions.may_broadcast,
    )
    return (
        plays.join(devices, "device_id", "left")
        .withColumns(
            {"date_key": date_key("started_at"), "load_number": lit(load_number)}
        )
        .to(FACT.schema)
    )


def load_fact(
    fact: MonthlyTable,
    events: DataFrame,
    dimensions: Dimensions,
    load_number: int = 1,
    mostly_stored: bool = False,
) -> None:
    """Add the events that the fact lacks. Stored rows never change.

    Stored events are filtered out before the dimension joins, so offering all of Silver again is cheap.
    Saying that they are `mostly_stored` makes it cheaper still, and has no bearing on the result.
    """
    rows = fact_rows(
        fact.few_unseen(events) if mostly_stored else fact.unseen(events),
        dimensions,
        load_number,
    )
    fact.append(rows, dimensions.fact_constraints)


def refresh_window(
    fact: MonthlyTable,
    silver: MonthlyTable,
    dimensions: Dimensions,
    window: TimeWindow,
    load_number: int = 1,
) -> None:
    """Rebuild one window of the fact from Silver, which absorbs late events. Repeating it changes nothing."""
    rows = fact_rows(silver.read_window(window), dimensions, load_number)
    fact.replace_window(window, rows, dimensions.fact_constraints)


def get_event_dates(events: DataFrame, calendar: Calendar) -> list[date]:
    """The calendar days on which any of the events started; the calendar bounds their number."""
    days = (
        events.filter(calendar.window.contains("started_at"))
        .select(to_date("started_at"))
        .distinct()
    )
    return sorted(day for (day,) in days.collect())


def refresh_days(
    fact: MonthlyTable,
    silver: MonthlyTable,
    dimensions: Dimensions,
    days: Collection[date],
    load_number: int = 1,
) -> None:
    """Rebuild the given days of the fact from Silver."""
    if days:
        rows = fact_rows(silver.read_days(days), dimensions, load_number)
        fact.replace_days(days, rows, dimensions.fact_constraints)


def get_reconciliation_log(fact: MonthlyTable) -> Table:
    """The log that `reconcile` writes."""
    return fact.report(
        "reconciliations", "event_rows bigint, fact_rows bigint, reported_at timestamp"
    )


def reconcile(events: DataFrame, fact: MonthlyTable) -> None:
    """Record both sides of a load. The fact may lack events, but must not have more rows than there are."""
    offered, stored = run_concurrently(fact.spark, events.count, fact.read().count)
    report = get_reconciliation_log(fact)
    report.append(
        create_local_df(
            fact.spark, [(offered, stored, datetime.now(UTC))], report.spec.ddl
        )
    )
    log.info("%d events, %d fact rows, %d left out", offered, stored, offered - stored)
    if stored > offered:
        raise RuntimeError(f"the fact has {stored} rows for only {offered} events")
