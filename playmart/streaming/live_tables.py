"""Reports updated incrementally from streams of plays and deliveries. Each is stored in its own folder."""

from abc import ABC, abstractmethod
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    isnotnull,
    lag,
    lit,
    max_by,
    struct,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from playmart.folders import Folder, cached, materialize
from playmart.functions.dates import DEFAULT_CALENDAR, Calendar, TimeWindow, instant
from playmart.functions.measures import total
from playmart.operators.sessions import SESSION_GAP, aggregate_time_slots, with_sessions
from playmart.reports.arrivals import hourly_arrivals
from playmart.reports.churn import has_only_declines
from playmart.reports.habits import weekly_minutes
from playmart.session import overridden, run_concurrently
from playmart.sources.tables import Table, TableSpec
from playmart.streaming.change_log import ChangeLog
from playmart.streaming.files import start_stream
from playmart.warehouse.fact import attribute_plays, filter_valid_events
from playmart.warehouse.history import paying_users


class LiveTable(ABC):
    """A table maintained from a stream of application play events, which may arrive out of order.

    Each batch is reduced to partial aggregates. These are merged with only the stored rows they can affect, and
    only changed rows are written. Both steps run as batch jobs, where Spark can split skewed keys, which it cannot
    do in a stateful streaming plan.
    """

    spec: TableSpec
    time_column: str | None = None

    def __init__(self, folder: Folder) -> None:
        self._checkpoint = folder / "checkpoint"
        self._report = ChangeLog(folder / "report", self.spec, self.time_column)

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(
            self._narrow(events), self._checkpoint, self._absorb, trigger_interval
        )

    def read(self) -> DataFrame:
        return self._report.read()

    @abstractmethod
    def _narrow(self, events: DataFrame) -> DataFrame:
        """Select the required rows and columns. Pushdown to the file scan works only here, before micro-batching."""

    @abstractmethod
    def _summarize(self, batch: DataFrame) -> DataFrame:
        """Compute the partial aggregates for a batch."""

    @abstractmethod
    def _revise(self, batch_totals: DataFrame, batch_id: int) -> None:
        """Merge the non-empty `batch_totals` into the stored state and write the changed rows."""

    def _absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._report.begin(batch_id)
        batch_totals = materialize(self._summarize(batch), "totals")
        if not batch_totals.isEmpty():
            self._revise(batch_totals, batch_id)


class _LiveListening(LiveTable):
    """A live table of plays joined to a static user history and content catalogue."""

    def __init__(
        self,
        folder: Folder,
        history: DataFrame,
        content: DataFrame,
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> None:
        super().__init__(folder)
        self._history = history
        self._content = content
        self._calendar = calendar

    def _narrow(self, events: DataFrame) -> DataFrame:
        return filter_valid_events(events).select(
            "user_id", "content_id", "started_at", "ms_played", "completed"
        )

    def _plays(self, batch: DataFrame) -> DataFrame:
        return attribute_plays(batch, self._history, self._content, self._calendar)


class LiveTierTotals(_LiveListening):
    """Plays, completions and minutes per day and tier. A late play updates the totals for its start date."""

    spec = TableSpec(
        "play_date date, plan_code string, plays bigint, completed_plays bigint, minutes decimal(20,2)",
        key=("play_date", "plan_code"),
    )

    def _added_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.spec.key).agg(
            F.sum("plays").alias("plays"),
            F.sum("completed_plays").alias("completed_plays"),
            total("minutes").alias("minutes"),
        )

    def _summarize(self, batch: DataFrame) -> DataFrame:
        plays = self._plays(batch).withColumnsRenamed(
            {"play_count": "plays", "minutes_played": "minutes"}
        )
        return self._added_up(plays.withColumn("play_date", to_date("started_at")))

    def _revise(self, batch_totals: DataFrame, batch_id: int) -> None:
        existing = self._report.read(batch_id).join(
            batch_totals, list(self.spec.key), "left_semi"
        )
        self._report.write(batch_id, self._added_up(existing.unionByName(batch_totals)))


class LiveChurnFlags(_LiveListening):
    """Weekly listening trend and churn flag per paying user. A late play can set or clear the flag.

    Each weekly row also stores the minutes of the user's previous active week. A batch therefore reads only from
    its earliest week onward, and applies the resulting deltas to the user's counts.
    """

    spec = TableSpec(
        """user_id bigint, active_weeks bigint, weeks_declined bigint, last_week date,
        last_minutes decimal(20,2), flagged boolean""",
        key=("user_id",),
    )
    weeks_spec = TableSpec(
        "user_id bigint, week_start date, minutes decimal(20,2), previous_minutes decimal(20,2)",
        key=("user_id", "week_start"),
    )

    def __init__(
        self,
        folder: Folder,
        history: DataFrame,
        content: DataFrame,
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> None:
        super().__init__(folder, history, content, calendar)
        self._weeks = ChangeLog(folder / "weeks", self.weeks_spec, "week_start")

    def _summarize(self, batch: DataFrame) -> DataFrame:
        weekly = weekly_minutes(self._plays(batch)).selectExpr(
            "user_id", "week_start", "minutes AS added"
        )
        return weekly.join(paying_users(self._history), "user_id", "left_semi")

    def _absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._weeks.begin(batch_id)
        super()._absorb(batch, batch_id)

    def _revise(self, batch_totals: DataFrame, batch_id: int) -> None:
        first_week, *user_range = batch_totals.agg(
            F.min("week_start"), F.min("user_id"), F.max("user_id")
        ).first()
        user_filter = col("user_id").between(*user_range)
        existing = self._weeks.read(
            batch_id, TimeWindow.between(first_week, None), user_filter
        )
        existing = existing.join(batch_totals, "user_id", "left_semi").toDF(
            "user_id", "week_start", "old_minutes", "old_previous"
        )

        user_window = Window.partitionBy("user_id").orderBy("week_start")
        full_window = user_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        first_existing = first(
            when(isnotnull("old_minutes"), struct("old_previous")), True
        ).over(full_window)
        baseline = when(first_existing.isNull(), col("last_minutes")).otherwise(
            first_existing["old_previous"]
        )
        weeks = (
            existing.join(batch_totals, ["user_id", "week_start"], "full")
            .join(self._report.read(batch_id, keys=user_filter), "user_id", "left")
            .withColumn("minutes", zeroifnull("old_minutes") + zeroifnull("added"))
            .withColumn(
                "previous_minutes", coalesce(lag("minutes").over(user_window), baseline)
            )
        )
        changed_weeks = weeks.filter(
            "NOT (minutes <=> old_minutes AND previous_minutes <=> old_previous)"
        )
        decline_delta_sql = "count_if(minutes < previous_minutes) - count_if(old_minutes < old_previous)"
        trends = weeks.groupBy("user_id").agg(
            expr(
                "zeroifnull(max(active_weeks)) + count(*) - count(old_minutes) - 1 AS weeks_compared"
            ),
            expr(
                f"zeroifnull(max(weeks_declined)) + {decline_delta_sql} AS weeks_declined"
            ),
            F.max("week_start").alias("last_week"),
            max_by("minutes", "week_start").alias("last_minutes"),
        )
        flags = trends.withColumns(
            {"active_weeks": col("weeks_compared") + 1, "flagged": has_only_declines()}
        )
        run_concurrently(
            batch_totals.sparkSession,
            lambda: self._weeks.write(batch_id, changed_weeks),
            lambda: self._report.write(batch_id, flags),
        )


class LiveSessions(LiveTable):
    """Listening sessions separated by an inactivity gap. A late play can extend a session or merge two.

    Sessions are partitioned by end date. A batch reads the sessions within the gap of its play dates,
    and writes the sessions that it creates or changes.
    """

    spec = TableSpec(
        "user_id bigint, first_play timestamp, last_play timestamp, plays bigint, total_ms bigint",
        key=("user_id", "first_play", "last_play"),
    )
    time_column = "last_play"

    def _narrow(self, events: DataFrame) -> DataFrame:
        return events.filter("ms_played >= 0").select(
            "user_id", "started_at", "ms_played"
        )

    def _summarize(self, batch: DataFrame) -> DataFrame:
        return aggregate_time_slots(batch).select(self.spec.columns)

    def _nearby_sessions(self, batch_totals: DataFrame, batch_id: int) -> DataFrame:
        """Read the sessions this batch may affect. The date range filters skip other files via Parquet statistics."""
        day_starts = {
            instant(day)
            for (day,) in batch_totals.select(to_date("first_play"))
            .distinct()
            .collect()
        }
        day_ends = {day + timedelta(days=1) for day in day_starts}
        range_filters = (
            (col("last_play") >= start - SESSION_GAP)
            & (col("first_play") <= end + SESSION_GAP)
            for start, end in zip(
                sorted(day_starts - day_ends),
                sorted(day_ends - day_starts),
                strict=True,
            )
        )
        sessions = self._report.read(
            batch_id,
            TimeWindow(min(day_starts) - SESSION_GAP),
            reduce(or_, range_filters),
        )
        return sessions.join(
            batch_totals.select("user_id").distinct(), "user_id", "left_semi"
        )

    def _revise(self, batch_totals: DataFrame, batch_id: int) -> None:
        existing = self._nearby_sessions(batch_totals, batch_id).withColumn(
            "is_new", lit(False)
        )
        segments = with_sessions(
            existing.unionByName(batch_totals.withColumn("is_new", lit(True)))
        )
        flagged = segments.withColumn(
            "touched", F.max("is_new").over(Window.partitionBy("user_id", "session"))
        )
        tombstones = flagged.filter("touched AND NOT is_new").selectExpr(
            *self.spec.columns, "false AS is_live"
        )
        merged = segments.groupBy("user_id", "session").agg(
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
            F.sum("plays").alias("plays"),
            F.sum("total_ms").alias("total_ms"),
            F.max("is_new").alias("is_live"),
        )
        self._report.write(
            batch_id, merged.filter("is_live").drop("session").unionByName(tombstones)
        )


class ArrivalMonitor:
    """Hourly delivery counts per source system, from a streaming aggregation with one state row per group."""

    state_partitions = 4
    spec = TableSpec(
        """hour_start timestamp, source_system string, deliveries bigint, unusable bigint, late bigint,
        early bigint, oldest_play timestamp""",
        key=("hour_start", "source_system"),
    )

    def __init__(self, folder: Folder) -> None:
        self._checkpoint = folder / "checkpoint"
        self._table = Table(folder / "report", self.spec)

    def start(
        self, deliveries: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Limit shuffle partitions: Spark keeps one state store per partition, and a large cluster has thousands.
        with overridden(
            deliveries.sparkSession,
            "spark.sql.shuffle.partitions",
            self.state_partitions,
        ):
            return start_stream(
                hourly_arrivals(deliveries),
                self._checkpoint,
                self._upsert,
                trigger_interval,
                "update",
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def _upsert(self, changed_hours: DataFrame, _batch_id: int) -> None:
        with cached(changed_hours) as updates:
            self._table.replace_groups(updates.select(*self.spec.key), updates)
