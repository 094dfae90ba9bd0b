from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from playmart.functions.dates import (
    ALL_TIME,
    DEFAULT_CALENDAR,
    Calendar,
    TimeWindow,
    date_key,
    instant,
    week_start,
)
from playmart.functions.measures import minutes_played, percent_of
from playmart.functions.text import parse_json_object
from playmart.sources.literals import create_local_df
from tests.builders import collect_sorted_tuples


def test_instant_defaults_to_utc_and_respects_offsets():
    midnight = datetime(2024, 3, 1, tzinfo=UTC)
    assert (
        instant("2024-03-01")
        == instant(date(2024, 3, 1))
        == instant("2024-03-01T01:00+01:00")
        == midnight
    )


def test_overlaps_month_treats_window_end_as_exclusive():
    window = TimeWindow.between("2023-12-31 23:00", "2024-02-01")
    assert [
        month
        for month in (202311, 202312, 202401, 202402)
        if window.overlaps_month(month)
    ] == [202312, 202401]


def test_split_windows_have_no_gaps_or_overlaps(spark):
    timestamps = [
        (instant(text),)
        for text in (
            "1970-01-01",
            "2024-01-31 23:59:59.999999",
            "2024-02-01",
            "2031-01-01",
        )
    ]
    df = create_local_df(spark, [*timestamps, (None,)], "at timestamp")
    assert [
        df.filter(window.contains("at")).count()
        for window in ALL_TIME.split("2024-02-01")
    ] == [2, 2]


def test_rejects_reversed_and_timezone_naive_bounds():
    with pytest.raises(ValueError, match="before its start"):
        TimeWindow.between("2024-02-01", "2024-01-01")
    with pytest.raises(ValueError, match="UTC"):
        TimeWindow(datetime(2024, 1, 1))
    with pytest.raises(ValueError, match="before its start"):
        Calendar(date(2024, 2, 1), date(2024, 1, 1))


def test_calendar_weeks_and_months():
    assert DEFAULT_CALENDAR.full_weeks() == TimeWindow.between(
        "2024-01-01", "2024-04-29"
    )
    midweek_calendar = Calendar(date(2024, 1, 31), date(2024, 2, 29))
    assert midweek_calendar.full_weeks() == TimeWindow.between(
        "2024-02-05", "2024-02-26"
    )
    assert midweek_calendar.month_starts() == [date(2024, 2, 1), date(2024, 3, 1)]


def test_week_starts_on_monday(spark):
    df = create_local_df(
        spark,
        [(instant("2024-03-03 23:59:59"),), (instant("2024-03-04"),)],
        "at timestamp",
    )
    assert collect_sorted_tuples(
        df.select(date_key("at").alias("key"), week_start("at").alias("week"))
    ) == [
        (20240303, date(2024, 2, 26)),
        (20240304, date(2024, 3, 4)),
    ]


def test_ms_to_minutes_rounds_half_up(spark):
    expected = {
        0: "0.00",
        299: "0.00",
        300: "0.01",
        1500: "0.03",
        2**31 - 1: "35791.39",
    }
    df = create_local_df(spark, [(ms,) for ms in expected], "ms int").withColumn(
        "minutes", minutes_played("ms")
    )
    assert {ms: str(minutes) for ms, minutes in collect_sorted_tuples(df)} == expected


@pytest.mark.parametrize(
    ("part", "whole", "percent"),
    [
        ("1", "16", "6.3"),
        ("624999999999.99", "10000000000000", "6.2"),
        ("5", "5", "100.0"),
        ("0", "0", "None"),
    ],
)
def test_percent_of_avoids_double_rounding(spark, part, whole, percent):
    df = create_local_df(
        spark,
        [(Decimal(part), Decimal(whole))],
        "part decimal(20,2), whole decimal(30,2)",
    )
    assert str(df.select(percent_of(col("part"), col("whole"))).first()[0]) == percent


def test_parse_json_object_requires_single_complete_object(spark):
    expected = {'{"a":1}': 1, ' {"b":[{}], "a":2}\n': 2} | dict.fromkeys(
        ["{}", '{"a":"1"}', '{"a":1.0}', '{"A":1}']
    )
    # Synthetic malformed payloads.
    invalid = [
        "",
        "null",
        "1",
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1}]',
        '{"a":1} x',
        "{},{}",
        "{'a':1}",
        '{"a":NaN}',
    ]
    df = create_local_df(
        spark, [(text,) for text in [*expected, *invalid, None]], "text string"
    )
    parsed_df = df.withColumn(
        "parsed", parse_json_object("text", {"a": "bigint"})
    ).filter("parsed IS NOT NULL")
    assert dict(collect_sorted_tuples(parsed_df, "text", "parsed.a")) == expected
