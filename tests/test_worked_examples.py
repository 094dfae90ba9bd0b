"""Test jobs on a few synthetic users against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from playmart.functions.dates import Calendar, instant
from playmart.plans import analytics, dimensions
from tests.builders import (
    FREE,
    HOUSEHOLD,
    SOLO,
    SOLO_DEARER,
    period,
    play,
    collect_sorted_tuples,
    user_change,
    write_sources,
)


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job, *job_args, **tables) -> list[tuple]:
        users = [{"user_id": user_id, "country": "NA"} for user_id in (1, 2, 3)]
        return collect_sorted_tuples(
            job(
                spark,
                write_sources(tmp_path, **{"app_users": users} | tables),
                *job_args,
            )
        )

    return run_job


def test_revert_plan_changes_reopens_or_extends_previous_period(result):
    february = instant("2024-02-01")
    march = instant("2024-03-01")
    subscriptions = [
        period(1, 1, FREE, ended_at=february, status="expired"),
        period(2, 1, SOLO, february),
        period(3, 2, FREE, ended_at=february, status="expired"),
        period(4, 2, SOLO, february, ended_at=march, status="expired"),
        period(5, 2, HOUSEHOLD, march),
        period(6, 3, SOLO, february),
    ]
    changes = [
        user_change(user_id, user_id, february, plan_id=SOLO) for user_id in (1, 2, 3)
    ]
    reverted = result(
        dimensions.revert_plan_changes,
        subscriptions=subscriptions,
        user_changes=changes,
    )
    assert [(row[0], *row[4:]) for row in reverted] == [
        (1, None, "active", True),
        (3, march, "expired", True),
        (5, None, "active", False),
        (6, None, "active", False),
    ]


def test_user_attribute_history_applies_scd_types_0_1_and_2(result):
    changes = [
        user_change(
            1,
            1,
            "2024-01-10",
            country="DE",
            marketing_source="friend",
            signup_date=date(2024, 1, 10),
        ),
        user_change(
            2,
            1,
            "2024-01-20",
            country="DE",
            marketing_source="search",
            email="new@example.invalid",
        ),
    ]
    profiles = result(
        dimensions.user_attribute_history,
        app_users=[
            {
                "user_id": 1,
                "country": "NA",
                "email": "old@example.invalid",
                "signup_date": date(2022, 5, 5),
            }
        ],
        subscriptions=[
            period(1, 1, SOLO),
            period(2, 1, SOLO, "2024-02-01"),
            period(3, 1, SOLO_DEARER, "2024-03-01"),
        ],
        user_changes=changes,
    )
    assert [row[1:7] for row in profiles] == [
        ("DE", "solo", 8, instant("2024-01-10"), instant("2024-03-01"), False),
        ("DE", "solo", 10.5, instant("2024-03-01"), None, True),
        ("NA", "solo", 8, instant("2023-01-01"), instant("2024-01-10"), False),
    ]
    assert {row[7:] for row in profiles} == {
        ("new@example.invalid", None, None, date(2022, 5, 5), "friend")
    }


def test_plays_are_attributed_to_country_at_event_time(result):
    events = [
        play(1, minutes=2),
        play(2, at="2024-02-01", minutes=5),
        play(3, user_id=2, minutes=7),
    ]
    tables = {
        "subscriptions": [period(1, 1, SOLO), period(2, 2, SOLO)],
        "playback_events": events,
    }
    country_changes = [user_change(1, 1, "2024-02-01", country="DE")] * 2
    assert result(
        analytics.listening_by_country, user_changes=country_changes, **tables
    ) == [
        ("DE", "solo", 1, 1, 5, 0),
        ("NA", "solo", 2, 2, 9, 2),
    ]


def test_revenue_accrues_daily_at_price_in_effect_at_midnight(result):
    subscriptions = [
        period(1, 1, SOLO, "2024-03-30 09:00"),
        period(2, 1, HOUSEHOLD, "2024-04-10 08:00"),
        period(3, 1, SOLO_DEARER, "2024-04-10 20:00"),
    ]
    # March: 8.00 / 31. April: (10 * 8.00 + 20 * 10.50) / 30.
    assert result(analytics.revenue_by_tier, subscriptions=subscriptions) == [
        ("solo", 2024, 3, 1, 1, Decimal("0.26")),
        ("solo", 2024, 4, 1, 30, Decimal("9.67")),
    ]


def test_cohort_retention_includes_inactive_users_and_weeks(result):
    users = [
        {"user_id": user_id, "signup_date": date(2024, 4, day)}
        for user_id, day in ((1, 15), (2, 21))
    ]
    subscriptions = [period(1, 1, FREE), period(2, 1, SOLO, "2024-04-25")]
    events = [
        play(1, at="2024-04-16"),
        play(2, at="2024-04-21"),
        play(3, at="2024-04-29"),
    ]
    assert result(
        analytics.cohort_retention,
        app_users=users,
        subscriptions=subscriptions,
        playback_events=events,
    ) == [
        (date(2024, 4, 15), 0, 2, 1, 0, 0.5),
        (date(2024, 4, 15), 1, 2, 0, 0, 0),
        (date(2024, 4, 15), 2, 2, 1, 1, 0.5),
    ]


def test_unbilled_listening_treats_subscription_end_as_exclusive(result):
    tables = {
        "subscriptions": [period(1, 1, SOLO, ended_at=instant("2024-01-20"))],
        "playback_events": [play(1, minutes=4), play(2, at="2024-01-20", minutes=2)],
    }
    assert result(analytics.unbilled_listening, **tables) == [
        ("solo", 2024, 1, 2, 1, 6, 2, Decimal("33.3"))
    ]


def test_audience_flow_counts_new_retained_churned_and_reactivated_listeners(result):
    events = [play(day, at=f"2024-01-{day:02}") for day in (1, 7, 8, 22)]
    assert result(analytics.weekly_audience_flow, playback_events=events) == [
        (date(2024, 1, 1), 1, 1, 0, 0, 0),
        (date(2024, 1, 8), 1, 0, 1, 0, 0),
        (date(2024, 1, 15), 0, 0, 0, 0, 1),
        (date(2024, 1, 22), 1, 0, 0, 1, 0),
        (date(2024, 1, 29), 0, 0, 0, 0, 1),
    ]


def test_revenue_bridge_tracks_expansion_contraction_and_churn(result):
    monthly_plans = enumerate([SOLO, HOUSEHOLD, SOLO_DEARER, FREE], start=1)
    subscriptions = [
        period(month, 1, plan, date(2024, month, 15)) for month, plan in monthly_plans
    ]
    assert [
        row[1:]
        for row in result(
            analytics.recurring_revenue_bridge, subscriptions=subscriptions
        )
    ] == [
        (0, 8, 0, 0, 0, 8),
        (8, 0, 8, 0, 0, 16),
        (16, 0, 0, -5.5, 0, 10.5),
        (10.5, 0, 0, 0, -10.5, 0),
    ]


def test_tier_survival_right_censors_ongoing_subscriptions(result):
    subscriptions = [
        *(period(1, 1, SOLO, "2024-01-01"), period(2, 1, FREE, "2024-01-11")),
        *(
            period(3, 2, SOLO, "2024-01-01"),
            period(4, 2, SOLO_DEARER, "2024-01-05"),
            period(5, 2, FREE, "2024-01-31"),
        ),
        period(6, 3, SOLO, "2024-04-11"),
    ]
    survival_curve = result(analytics.tier_survival, subscriptions=subscriptions)
    assert survival_curve == [
        ("solo", 10, 3, 1, pytest.approx(2 / 3)),
        ("solo", 30, 1, 1, 0),
    ]


def test_reports_use_provided_calendar(result):
    calendar = Calendar(date(2025, 6, 1), date(2025, 6, 30))
    events = [play(1), play(2, at="2025-06-30 23:00")]
    assert result(analytics.listening_by_tier, calendar, playback_events=events) == [
        ("solo", 2025, 6, 3, 1, 100, 1)
    ]
    assert [
        row[0]
        for row in result(analytics.playback_wide, calendar, playback_events=events)
    ] == [2]
    assert result(analytics.revenue_by_tier, calendar) == [("solo", 2025, 6, 1, 30, 8)]
