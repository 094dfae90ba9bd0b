"""Tests that each data quality check flags a synthetic violation and accepts a valid edge case."""

from decimal import Decimal

import pytest

from playmart.functions.dates import TimestampLike, instant
from playmart.plans import audits
from tests.builders import delivery, play, collect_sorted_tuples, write_sources

NOON = instant("2024-01-10 12:00")


def row(event_id: int, **overrides) -> dict:
    keys = {"user_sk": 1, "content_sk": 1, "device_sk": 1, "date_key": 20240110}
    measures = {"minutes_played": Decimal(3), "play_count": 1, "completed_plays": 1}
    return {"event_id": event_id, "started_at": NOON} | keys | measures | overrides


def version(
    user_sk: int,
    user_id: int,
    start: TimestampLike,
    end: TimestampLike | None = None,
    **overrides,
) -> dict:
    validity = {
        "valid_from": instant(start),
        "valid_to": end and instant(end),
        "is_current": not end,
    }
    return {"user_sk": user_sk, "user_id": user_id} | validity | overrides


@pytest.fixture
def findings(spark, tmp_path):
    def run_check(check, **tables) -> list[tuple]:
        tables.setdefault("audit_dim_user", [version(1, 1, "2024-01-01")])
        return collect_sorted_tuples(check(spark, write_sources(tmp_path, **tables)))

    return run_check


def test_grain_check_flags_duplicates_on_event_id_and_start_time(findings):
    fact = [
        row(1),
        row(1, play_count=2),
        row(2),
        row(2, started_at=instant("2024-01-10 12:00:00.000001")),
    ]
    assert findings(audits.check_grain, audit_fact=fact) == [(1, NOON, 2)]


def test_foreign_key_check_flags_orphan_keys_except_device(findings):
    orphans = [row(1, user_sk=9), row(2, content_sk=None), row(3, date_key=20240501)]
    violations = findings(
        audits.check_foreign_keys,
        audit_fact=[*orphans, row(4, device_sk=9, date_key=20240430)],
    )
    assert violations == [
        (1, True, False, False),
        (2, False, True, False),
        (3, False, False, True),
    ]


def test_range_check_flags_negative_measures_but_allows_zero(findings):
    fact = [
        row(1, minutes_played=Decimal("-0.01")),
        row(2, minutes_played=Decimal(0), play_count=None),
    ]
    assert findings(audits.check_ranges, audit_fact=fact) == [
        (1, Decimal("-0.01"), 1, 1)
    ]


def test_required_check_allows_null_device(findings):
    fact = [row(1, user_sk=None, minutes_played=None), row(2, device_sk=None)]
    assert findings(audits.check_required, audit_fact=fact) == [
        (1, "user_sk,minutes_played")
    ]


@pytest.mark.parametrize(
    ("hour", "expected"), [(13, [(instant("2024-01-10 13:00"), NOON)]), (12, [])]
)
def test_fact_is_stale_only_if_behind_latest_source_timestamp(findings, hour, expected):
    deliveries = [
        delivery(1),
        delivery(2, content_id="404", started_at=f"2024-01-10 {hour}:00:00"),
    ]
    assert findings(audits.check_freshness, playback_events_raw=deliveries) == expected


def test_user_must_have_exactly_one_current_version(findings):
    versions = [
        *(version(1, 1, "2024-01-01", "2024-02-01"), version(2, 1, "2024-02-01")),
        *(
            version(3, 2, "2024-01-01", "2024-02-01", is_current=True),
            version(4, 2, "2024-02-01"),
        ),
        version(5, 3, "2024-01-01", is_current=False),
    ]
    assert findings(audits.check_one_current, audit_dim_user=versions) == [
        (2, 2),
        (3, 0),
    ]


def test_overlap_check_includes_nonconsecutive_versions_and_allows_shared_boundaries(
    findings,
):
    versions = [
        version(1, 1, "2024-01-01", "2024-03-01 00:00:00.000001"),
        version(2, 1, "2024-02-01", "2024-03-01"),
        version(3, 1, "2024-03-01"),
        version(4, 2, "2024-01-15"),
    ]
    assert [
        pair[:3] for pair in findings(audits.check_overlaps, audit_dim_user=versions)
    ] == [(1, 1, 2), (1, 1, 3)]


def test_validity_interval_includes_start_and_excludes_end(findings):
    versions = [version(1, 1, "2024-01-01", NOON), version(2, 1, NOON)]
    violations = findings(
        audits.check_coverage,
        audit_dim_user=versions,
        audit_fact=[row(1), row(2, user_sk=2)],
    )
    assert violations == [(1, NOON, 1)]


def test_gap_check_ignores_intervals_covered_by_a_longer_version(findings):
    versions = [
        version(1, 1, "2024-01-01", "2024-03-01"),
        version(2, 1, "2024-01-05", "2024-01-06"),
        version(3, 1, "2024-03-01", "2024-03-10"),
        version(4, 1, "2024-03-12"),
    ]
    gap = 1, instant("2024-03-10"), instant("2024-03-12")
    assert findings(audits.check_history_gaps, audit_dim_user=versions) == [gap]


def test_duplicate_plays_require_same_user_content_and_start_time(findings):
    events = [
        play(1),
        play(5),
        play(2, content_id=2),
        play(3, user_id=2),
        play(4, at="2024-01-10 12:00:01"),
    ]
    assert findings(audits.duplicate_plays, playback_events=events) == [
        (1, 1, NOON, 2, 1, 5)
    ]
