"""Time windows, the warehouse calendar and date keys. All times are UTC."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, trunc, year

TimestampLike = datetime | date | str


def instant(moment: TimestampLike) -> datetime:
    """Convert a datetime, date or ISO 8601 string to a UTC datetime. Naive values are treated as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    elif not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def month_key(moment: Column | str) -> Column:
    """Return the month as a YYYYMM integer."""
    return year(moment) * 100 + F.month(moment)


def date_key(moment: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return month_key(moment) * 100 + dayofmonth(moment)


def week_start(moment: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    return trunc(moment, "week")


def month_key_from_date(day: date) -> int:
    """Return the YYYYMM month key for a Python date."""
    return day.year * 100 + day.month


@dataclass(frozen=True)
class TimeWindow:
    """The half-open time interval [`start`, `end`). A bound of None leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if any(
            bound and bound.utcoffset() != timedelta(0)
            for bound in (self.start, self.end)
        ):
            raise ValueError(
                "the bounds of a window must be in UTC; TimeWindow.between converts them"
            )
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"the window ends at {self.end}, before its start at {self.start}"
            )

    @classmethod
    def between(
        cls, start: TimestampLike | None, end: TimestampLike | None
    ) -> "TimeWindow":
        """Create a window from bounds in any format that `instant` accepts."""
        return cls(instant(start) if start else None, instant(end) if end else None)

    def contains(self, column: str) -> Column:
        """Return a predicate that is true for timestamps in the window and false otherwise, including for null."""
        timestamp = col(column)
        in_window = timestamp.isNotNull()
        if self.start:
            in_window &= timestamp >= lit(self.start)
        if self.end:
            in_window &= timestamp < lit(self.end)
        return in_window

    def overlaps_month(self, month: int) -> bool:
        """Return whether the window overlaps the given YYYYMM month."""
        has_started = not self.start or month_key_from_date(self.start) <= month
        return has_started and (
            not self.end
            or month <= month_key_from_date(self.end - timedelta.resolution)
        )

    def day_keys(self) -> tuple[int, int]:
        """Return the YYYYMMDD keys of the first and last days that overlap the window."""
        days = self.start or date.min, (
            self.end - timedelta.resolution if self.end else date.max
        )
        return tuple(month_key_from_date(day) * 100 + day.day for day in days)

    def split(self, *boundaries: TimestampLike) -> list["TimeWindow"]:
        """Split into consecutive windows at the given boundaries, which must be in ascending order."""
        return [
            TimeWindow.between(start, end)
            for start, end in pairwise([self.start, *boundaries, self.end])
        ]


ALL_TIME = TimeWindow()


@dataclass(frozen=True)
class Calendar:
    """The warehouse's inclusive reporting date range. Plays outside it are excluded from Gold."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the calendar ends on {self.last_day}, before its start on {self.first_day}"
            )

    @property
    def day_count(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def window(self) -> TimeWindow:
        return TimeWindow.between(self.first_day, self.last_day + timedelta(days=1))

    def month_starts(self) -> list[date]:
        """Return the month start dates from `first_day` through the day after `last_day`."""
        days = (
            self.first_day + timedelta(days=offset)
            for offset in range(self.day_count + 1)
        )
        return [day for day in days if day.day == 1]

    def full_weeks(self) -> TimeWindow:
        """Return the window covering the calendar's complete Monday-to-Sunday weeks."""
        first_monday = self.first_day + timedelta(days=-self.first_day.weekday() % 7)
        weeks = max(0, ((self.last_day - first_monday).days + 1) // 7)
        return TimeWindow.between(first_monday, first_monday + timedelta(weeks=weeks))


DEFAULT_CALENDAR = Calendar(date(2024, 1, 1), date(2024, 4, 30))
