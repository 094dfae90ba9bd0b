"""Tests for reports, using small datasets whose results can be verified by hand."""

from datetime import date, timedelta
from itertools import count

from playmart.functions.dates import instant
from playmart.plans import analytics
from tests.builders import (
    FREE,
    HOUSEHOLD,
    SOLO,
    TRIAL,
    period,
    play,
    collect_sorted_tuples,
    write_sources,
)


def write_report_sources(
    directory, plan_by_user: dict[int, int], events: list[dict]
) -> str:
    return write_sources(
        directory,
        app_users=[{"user_id": user_id} for user_id in plan_by_user],
        subscriptions=[
            period(user_id, user_id, plan_id)
            for user_id, plan_id in plan_by_user.items()
        ],
        playback_events=events,
    )


def weekly_plays(minutes_by_user: dict[int, list[int | None]]) -> list[dict]:
    event_ids = count()
    return [
        play(
            next(event_ids),
            user_id,
            instant("2024-01-03") + timedelta(weeks=week),
            minutes,
        )
        for user_id, weekly_minutes in minutes_by_user.items()
        for week, minutes in enumerate(weekly_minutes)
        if minutes is not None
    ]


def test_listening_by_tier_is_sorted_and_ties_share_rank(spark, tmp_path):
    events = [
        play(1, 1, minutes=2),
        play(2, 2, minutes=4),
        play(3, 3, "2024-02-01", minutes=4),
    ]
    report_df = analytics.listening_by_tier(
        spark, write_report_sources(tmp_path, {1: FREE, 2: SOLO, 3: HOUSEHOLD}, events)
    )
    assert [tuple(row) for row in report_df.collect()] == [
        ("household", 2024, 2, 4, 1, 40, 1),
        ("solo", 2024, 1, 4, 1, 40, 1),
        ("free", 2024, 1, 2, 1, 20, 3),
    ]


def test_results_are_independent_of_session_timezone_and_ansi_mode(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": "false",
        }
    )
    source_dir = write_sources(
        tmp_path, playback_events=[play(1, at="2024-01-31 23:00", minutes=0)]
    )
    assert collect_sorted_tuples(analytics.listening_by_tier(spark, source_dir)) == [
        ("solo", 2024, 1, 0, 1, None, 1)
    ]


def test_declining_listeners_requires_strict_decrease_and_skips_inactive_weeks(
    spark, tmp_path
):
    minutes_by_user = {
        1: [9, 5],
        2: [9, 5, 5],
        3: [4, 9, 5, 2],
        4: [9, None, 5, 2],
        5: [9, 5, 2, 0],
        6: [9, 5, 2],
    }
    source_dir = write_report_sources(
        tmp_path,
        dict.fromkeys(minutes_by_user, SOLO) | {5: TRIAL, 6: FREE},
        weekly_plays(minutes_by_user),
    )
    assert collect_sorted_tuples(analytics.declining_listeners(spark, source_dir)) == [
        (4, 2, 2),
        (5, 3, 3),
    ]


def test_declining_streak_includes_first_inactive_week(spark, tmp_path):
    minutes_by_user = {
        1: [4, 9, 5, 2],
        2: [9, None, 5, 2],
        3: [None] * 13 + [8, 7, 6, 5, 4],
    }
    source_dir = write_report_sources(
        tmp_path, dict.fromkeys(minutes_by_user, SOLO), weekly_plays(minutes_by_user)
    )
    assert collect_sorted_tuples(analytics.declining_streaks(spark, source_dir)) == [
        (1, date(2024, 1, 15), date(2024, 1, 29), 3, 9, 0, False),
        (3, date(2024, 4, 8), date(2024, 4, 22), 3, 8, 5, True),
    ]


def test_inactivity_is_measured_from_latest_play_across_all_users(spark, tmp_path):
    plan_by_user = {4: SOLO, 3: SOLO, 2: SOLO, 1: FREE}
    events = [
        play(1, 1, "2024-03-31"),
        play(2, 2, "2024-03-01"),
        play(3, 3, "2024-02-29 23:59:59.999999"),
    ]
    for case_name, plays, expected_user_ids in [
        ("plays", events, [3, 4]),
        ("silence", [], [2, 3, 4]),
    ]:
        report_df = analytics.inactive_payers(
            spark, write_report_sources(tmp_path / case_name, plan_by_user, plays)
        )
        assert [row.user_id for row in report_df.collect()] == expected_user_ids


def test_session_summary_supports_more_than_64_tiers(spark, tmp_path):
    start_times = {
        plan_id: instant("2024-01-10") - timedelta(hours=plan_id)
        for plan_id in range(70)
    }
    source_dir = write_sources(
        tmp_path,
        price_plans=[
            {"plan_id": plan_id, "plan_code": f"tier {plan_id}", "monthly_price": 1}
            for plan_id in start_times
        ],
        subscriptions=[
            period(plan_id, 1, plan_id, start) for plan_id, start in start_times.items()
        ],
        playback_events=[
            play(plan_id, at=start) for plan_id, start in start_times.items()
        ],
    )
    assert collect_sorted_tuples(
        analytics.session_summary(spark, source_dir), "first_tier", "tiers"
    ) == [("tier 69", 70)]


def test_earliest_plays_are_ordered_by_time_then_event_id(spark, tmp_path):
    events = [
        play(9, at="2024-01-02"),
        play(3, at="2024-01-03"),
        play(2, at="2024-01-03"),
        play(1, at="2023-12-31"),
    ]
    preview_df = analytics.earliest_plays(
        spark, write_sources(tmp_path, playback_events=events), count=2
    )
    assert [row.event_id for row in preview_df.collect()] == [9, 2]
