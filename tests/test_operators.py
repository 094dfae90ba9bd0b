"""Test the distributed operators against brute-force Python reference implementations."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from playmart.functions.dates import instant
from playmart.operators.components import connected_components
from playmart.operators.constraints import (
    Check,
    ConstraintViolation,
    ForeignKey,
    OnePerGroup,
    Unique,
    count_violations,
    enforce_constraints,
    max_lengths,
    not_null,
    build_foreign_key,
)
from playmart.operators.dedup import earliest_per_key, latest_per_key
from playmart.operators.numbering import number_rows
from playmart.operators.point_in_time import point_in_time_join
from playmart.operators.sessions import aggregate_time_slots, with_sessions
from playmart.operators.timeline import (
    with_earlier_max,
    with_earlier_sum,
    with_next,
    with_previous,
)
from playmart.sources.literals import create_local_df
from tests.builders import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

EPOCH = instant("1970-01-01")


def around_epoch(minutes: int):
    return EPOCH + timedelta(minutes=minutes)


def test_timeline_operators_span_hourly_buckets(spark):
    rng = random.Random(1)
    # One key has many rows per hour, one has hours without rows, one has a single row, and one is null.
    timelines = {
        key: [
            (around_epoch(minute), rng.choice([None, -3, 0, 5, minute]))
            for minute in sorted(minutes)
        ]
        for key, minutes in {
            1: rng.sample(range(-200, 200), 150),
            2: rng.sample(range(-900, 900), 25),
            3: [7],
            None: [1, 2, 500],
        }.items()
    }
    expected = set()
    for key, points in timelines.items():
        values = [value for _, value in points]
        for index, (ts, value) in enumerate(points):
            preceding_values = [x for x in values[:index] if x is not None]
            lag_and_lead = [None, *values][index], [*values, None][index + 1]
            expected.add(
                (
                    key,
                    ts,
                    value,
                    *lag_and_lead,
                    max(preceding_values, default=None),
                    sum(preceding_values),
                )
            )

    df = create_local_df(
        spark, [row[:3] for row in expected], "key int, time timestamp, value int"
    )
    df = with_next(
        with_previous(df, "key", "time", before="value"), "key", "time", after="value"
    )
    df = with_earlier_sum(
        with_earlier_max(df, "key", "time", peak="value"), "key", "time", so_far="value"
    )
    assert set(collect_sorted_tuples(df)) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("shallow_versions", [1000, 4])
def test_point_in_time_join_matches_all_versions_valid_at_event_time(
    spark, how, shallow_versions
):
    rng = random.Random(2)
    starts = [
        around_epoch(minute) for minute in sorted(rng.sample(range(-100, 100), 60))
    ]
    versions = [(1, start, end) for start, end in pairwise([*starts, None])]
    # Cover overlapping, empty and reversed intervals, versions with the same start time, and a short history.
    versions += [
        (2, rng.choice(starts), rng.choice([None, *starts])) for _ in range(30)
    ]
    versions += [(3, starts[9], end) for end in starts[5:15]] + [
        (4, starts[20], starts[30])
    ]
    events = [
        (key, around_epoch(minute))
        for key in (None, 1, 2, 3, 4, 5)
        for minute in range(-110, 110)
    ]
    events.append((1, None))

    expected = []
    for key, ts in events:
        intervals = [
            (start, end)
            for k, start, end in versions
            if k == key and ts and start <= ts and (end is None or ts < end)
        ]
        expected += [
            (key, ts, *interval)
            for interval in intervals or [(None, None)] * (how == "left")
        ]
    schema = "key int, time timestamp, valid_from timestamp, valid_to timestamp"
    joined_df = point_in_time_join(
        create_local_df(spark, events, "key int, time timestamp"),
        create_local_df(
            spark, versions, "key int, valid_from timestamp, valid_to timestamp"
        ),
        "key",
        "time",
        how,
        shallow_versions,
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        create_local_df(spark, expected, schema)
    )


def test_point_in_time_join_avoids_quadratic_cost_on_hot_key(spark):
    # 300,000 versions within a second, long after the first one. A pairwise join would need 10^11 comparisons.
    num_rows, burst_start = 300_000, 10**15
    versions_df = spark.range(num_rows).selectExpr(
        "1 AS key",
        "id AS version",
        f"timestamp_micros(IF(id = 0, 0, {burst_start} + 2 * id)) AS valid_from",
        f"timestamp_micros({burst_start} + 2 * id + 2) AS valid_to",
    )
    events_df = spark.range(num_rows).selectExpr(
        "1 AS key", "id", f"timestamp_micros({burst_start} + 2 * id + id % 2) AS time"
    )
    joined_df = point_in_time_join(events_df, versions_df, "key", "time")
    assert collect_sorted_tuples(
        joined_df.selectExpr("count(*) AS pairs", "count_if(id = version) AS right")
    ) == [(num_rows, num_rows)]


def test_point_in_time_join_handles_shared_far_future_valid_to(spark):
    far_future = instant("9999-12-30 23:59:59.999999")
    rows = [(1, around_epoch(minute), far_future) for minute in range(20)] + [
        (None, EPOCH, far_future),
        (1, None, None),
    ] * 20
    versions_df = create_local_df(
        spark, rows, "key int, valid_from timestamp, valid_to timestamp"
    )
    events_df = create_local_df(
        spark, [(1, around_epoch(4)), (1, far_future)], "key int, time timestamp"
    )
    assert (
        point_in_time_join(
            events_df, versions_df, "key", "time", shallow_versions=2
        ).count()
        == 5
    )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_are_consecutive_and_depend_only_on_sort_keys(spark, size):
    keys = sorted(
        (random.Random(n).choice([-(2**63), 7, 7, 7, n, 2**63 - 1]), n)
        for n in range(size)
    )
    df = create_local_df(
        spark, random.Random(3).sample(keys, size), "major bigint, minor int"
    ).repartition(5)
    numbered_df = number_rows(df, ["major", "minor"], "number", first=10)
    assert collect_sorted_tuples(numbered_df) == [
        (row_number, *key) for row_number, key in enumerate(keys, start=10)
    ]


def test_deduplication_ranks_nulls_lowest(spark):
    df = create_local_df(
        spark,
        [(1, None, 9), (1, 2, 1), (1, 2, 2), (None, 1, 1), (None, 1, 1)],
        "k int, a int, b int",
    )
    assert collect_sorted_tuples(latest_per_key(df, ["k"], ["a", "b"])) == [
        (None, 1, 1),
        (1, 2, 2),
    ]
    assert collect_sorted_tuples(earliest_per_key(df, ["k"], ["a", "b"])) == [
        (None, 1, 1),
        (1, None, 9),
    ]


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(4)
    edges = [*pairwise(rng.sample(range(-150, 150), 300)), *pairwise(range(1000, 1100))]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(130)
    ]
    edges += [(3050, leaf) for leaf in range(3000, 3100)] + [(5000, 5000)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        create_local_df(spark, [*edges, *edges[:9], (1, None)], "a bigint, b bigint")
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_sessions_split_only_when_gap_exceeds_thirty_minutes(spark):
    times = [around_epoch(minute) for minute in (-29, 29, 29, 59, 89)] + [
        around_epoch(119) + timedelta.resolution
    ]
    events_df = create_local_df(
        spark,
        [(1, ts, 10) for ts in times],
        "user_id int, started_at timestamp, ms_played int",
    )
    grouped_sessions = with_sessions(aggregate_time_slots(events_df)).groupBy(
        "user_id", "session"
    )
    totals_df = grouped_sessions.agg(
        F.min("first_play"), F.max("last_play"), F.sum("plays"), F.sum("total_ms")
    )
    assert collect_sorted_tuples(totals_df.drop("session")) == [
        (1, times[0], times[0], 1, 10),
        (1, times[1], times[4], 4, 40),
        (1, times[5], times[5], 1, 10),
    ]


def test_nulls_violate_only_not_null_constraint(spark):
    df = create_local_df(
        spark,
        [
            (1, "🎵🎵", True),
            (1, "abc", True),
            (1, None, False),
            (None, "a", True),
            (None, "a", False),
            (-2, "", False),
        ],
        "id int, code string, flag boolean",
    )
    constraints = [
        not_null("id", "code"),
        Unique("key", ("id",)),
        Check("positive", "id > 0"),
        max_lengths(code=2),
        ForeignKey("parent", "id", spark.range(5)),
        OnePerGroup("one_flag", "id", "flag"),
    ]
    expected = {
        "not_null": 3,
        "key": 3,
        "positive": 1,
        "length": 1,
        "parent": 1,
        "one_flag": 2,
    }
    assert count_violations(df, constraints) == expected
    assert count_violations(df.limit(0), constraints) == dict.fromkeys(expected, 0)


@pytest.mark.parametrize(
    ("keys", "kind", "orphans"),
    [([3, 1, 2], Check, 2), ([1, 3], ForeignKey, 3), ([], ForeignKey, 5)],
)
def test_foreign_key_uses_range_check_only_for_contiguous_keys(
    spark, keys, kind, orphans
):
    constraint = build_foreign_key(
        "parent", "id", create_local_df(spark, [(key,) for key in keys], "key bigint")
    )
    assert isinstance(constraint, kind)
    assert count_violations(spark.range(5), [constraint]) == {"parent": orphans}


def test_advisory_checks_warn_and_enforced_checks_raise(spark, caplog):
    enforce_constraints(
        spark.range(3), [Check("small", "id < 1", advisory=True)], "numbers"
    )
    assert "{'small': 2}" in caplog.text
    with pytest.raises(ConstraintViolation, match="numbers rejected") as exc_info:
        enforce_constraints(spark.range(3), [Check("small", "id < 1")], "numbers")
    assert exc_info.value.violations == {"small": 2}
