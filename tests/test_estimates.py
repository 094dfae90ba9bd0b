"""Tests comparing sketches with exact counts, and models with brute force, held-out data or synthetic ground truth."""

import random
from datetime import timedelta
from math import ceil, floor

import numpy as np
import pandas as pd
import pytest

from playmart.functions.dates import instant
from playmart.models.anomalies import score_hours
from playmart.models.tastes import build_sharded_ratings, recommend_items
from playmart.plans import analytics, estimates
from playmart.plans.sql import with_shared_definitions
from playmart.reports.audience import heavy_hitters
from playmart.sources.literals import create_local_df
from tests.awkward_sources import EdgeCaseSources
from tests.builders import (
    FREE,
    SOLO,
    period,
    play,
    collect_sorted_tuples,
    write_sources,
)
from tests.comparison import query

on_all_data_sets = pytest.mark.parametrize(
    "source_dir", ["sample", "awkward", "empty"], indirect=True
)


@pytest.fixture
def source_dir(request, source_dirs) -> str:
    return source_dirs[request.param]


@pytest.fixture
def large_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


def query_exact_result(source_dir: str, sql: str) -> pd.DataFrame:
    return query(source_dir, with_shared_definitions(sql)).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_close_counts(estimated, expected: pd.DataFrame, n_key_cols: int) -> None:
    """Assert that keys and play counts match exactly and the trailing distinct counts are within 5 percent or 2."""
    for row, expected_row in zip(
        collect_sorted_tuples(estimated),
        sorted(expected.itertuples(index=False)),
        strict=True,
    ):
        assert row[: n_key_cols + 1] == expected_row[: n_key_cols + 1]
        assert row[n_key_cols + 1 :] == pytest.approx(
            expected_row[n_key_cols + 1 :], rel=0.05, abs=2
        )


@on_all_data_sets
def test_monthly_audience(spark, source_dir):
    sql = """SELECT plan_code, year(full_date), month(full_date), count(*), count(DISTINCT user_id),
        count(DISTINCT content_id) FROM plays GROUP BY ALL"""
    assert_close_counts(
        analytics.approx_listeners_by_tier(spark, source_dir),
        query_exact_result(source_dir, sql),
        3,
    )


@on_all_data_sets
def test_rolling_audience(spark, source_dir):
    sql = """SELECT c.full_date, plan_code, count(*), count(DISTINCT user_id)
        FROM calendar c JOIN plays p ON p.full_date BETWEEN c.full_date - 29 AND c.full_date GROUP BY ALL"""
    assert_close_counts(
        analytics.approx_rolling_listeners(spark, source_dir),
        query_exact_result(source_dir, sql),
        2,
    )


@on_all_data_sets
def test_delay_percentiles_are_within_rank_error_tolerance(spark, source_dir):
    sql = """SELECT source_system, list_sort(list((epoch_us(ingested_at) - epoch_us(started_at)) / 1e6))
        FROM latest GROUP BY ALL"""
    delays_by_system = dict(query_exact_result(source_dir, sql).itertuples(index=False))
    for system, n_events, n_late, *percentiles in collect_sorted_tuples(
        analytics.approx_arrival_delays(spark, source_dir)
    ):
        delays = delays_by_system.pop(system)
        assert (n_events, n_late) == (len(delays), (delays > 86400).sum())
        for q, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            low = max(floor((q - 0.002) * n_events), 1)
            high = min(ceil((q + 0.002) * n_events) + 1, n_events)
            assert delays[low - 1] <= value <= delays[high - 1]
    assert not delays_by_system


@on_all_data_sets
def test_heavy_hitters(spark, source_dir):
    sql = """SELECT 'user', user_id, count(*) FROM playback_events GROUP BY ALL
        UNION ALL SELECT 'content', content_id, count(*) FROM playback_events GROUP BY ALL"""
    exact = {
        (kind, key): plays
        for kind, key, plays in query_exact_result(source_dir, sql).itertuples(
            index=False
        )
    }
    tolerance = 0.001 * sum(exact.values()) / 2
    estimated = {
        (kind, key): plays
        for kind, key, plays in collect_sorted_tuples(
            analytics.approx_heavy_hitters(spark, source_dir)
        )
    }
    assert {
        key for key, plays in exact.items() if plays >= 2 * tolerance
    } <= estimated.keys()
    assert all(
        exact[key] >= tolerance and abs(plays - exact[key]) <= tolerance
        for key, plays in estimated.items()
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    # Of 400,000 plays, user -1 has exactly 0.2 percent and user -2 just under 0.1 percent; all others play once.
    user_id_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1000 = 1 AND id > 1 THEN -2 ELSE id END"
    events_df = spark.range(400_000, numPartitions=7).selectExpr(
        f"{user_id_expr} AS user_id", "id AS content_id"
    )
    assert collect_sorted_tuples(heavy_hitters(events_df)) == [
        ("user", -1, pytest.approx(800, abs=400))
    ]


@on_all_data_sets
def test_device_groups(spark, source_dir):
    sql = "SELECT list(DISTINCT user_id) AS users FROM playback_events SEMI JOIN app_users USING (user_id)"
    groups = {}
    for users in query_exact_result(
        source_dir, f"{sql} GROUP BY device_id, if(device_id ISNULL, user_id, 0)"
    ).users:
        merged = set(users).union(*(groups.get(user, ()) for user in users))
        groups.update(dict.fromkeys(merged, merged))
    payers = set(query_exact_result(source_dir, "FROM payers").user_id)
    expected = sorted(
        (user, min(group), len(group), len(group & payers))
        for user, group in groups.items()
    )
    assert (
        collect_sorted_tuples(estimates.shared_device_groups(spark, source_dir))
        == expected
    )


@on_all_data_sets
def test_tier_projection_matches_transition_matrix_powers(spark, source_dir):
    sql = """SELECT user_id, month, plan_code FROM range(1, 6) AS firsts(month) JOIN versions
        ON valid_from <= make_date(2024, month, 1) AND make_date(2024, month, 1) < coalesce(valid_to, 'infinity')"""
    monthly_tiers = {
        (user, month): tier
        for user, month, tier in query_exact_result(source_dir, sql).itertuples(
            index=False
        )
    }
    tiers = sorted(set(monthly_tiers.values()))
    transition_counts = np.zeros((len(tiers), len(tiers)))
    user_counts = np.zeros(len(tiers))
    for (user, month), tier in monthly_tiers.items():
        if month == 5:
            user_counts[tiers.index(tier)] += 1
        else:
            transition_counts[
                tiers.index(tier), tiers.index(monthly_tiers[user, month + 1])
            ] += 1
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    projected = collect_sorted_tuples(estimates.tier_mix_projection(spark, source_dir))
    assert [row[:2] for row in projected] == [
        (months, tier) for months in range(13) for tier in tiers
    ]
    expected = [
        value
        for months in range(13)
        for value in user_counts @ np.linalg.matrix_power(transition_matrix, months)
    ]
    assert [row[2] for row in projected] == pytest.approx(expected)


@on_all_data_sets
def test_lapse_risk_scores_exactly_the_paying_listeners(spark, source_dir):
    sql = """SELECT user_id, DATE '2024-04-01' - max(full_date) FILTER (full_date < '2024-04-01') AS idle,
            max(full_date) < '2024-04-01'
        FROM plays SEMI JOIN (
            FROM versions WHERE plan_code <> 'free' AND valid_from < '2024-04-01'
                AND coalesce(valid_to, 'infinity') >= '2024-04-01') USING (user_id)
        GROUP BY user_id HAVING idle NOTNULL"""
    scored = collect_sorted_tuples(estimates.lapse_risk_model(spark, source_dir))
    assert [row[:3] for row in scored] == sorted(
        query_exact_result(source_dir, sql).itertuples(index=False)
    )
    assert all(0 < risk < 1 for *_, risk in scored)


def test_lapse_risk_outperforms_days_idle_baseline(spark, large_dir):
    scored = to_pandas(estimates.lapse_risk_model(spark, large_dir))
    # Comparing the mean rank of lapsed users is equivalent to comparing ROC AUC.
    assert (
        scored.risk.rank()[scored.lapsed].mean()
        > scored.days_idle.rank()[scored.lapsed].mean()
    )
    assert scored.risk.mean() == pytest.approx(scored.lapsed.mean(), abs=0.05)


@on_all_data_sets
def test_completion_model_scores_every_holdout_play(spark, source_dir):
    sql = "SELECT event_id, completed FROM playback_events SEMI JOIN content_items USING (content_id)"
    holdout = query_exact_result(source_dir, f"{sql} WHERE started_at >= '2024-04-01'")
    scored = collect_sorted_tuples(estimates.completion_model(spark, source_dir))
    assert [row[:2] for row in scored] == sorted(holdout.itertuples(index=False))
    assert all(0 < probability < 1 for *_, probability in scored)


def test_completion_model_outperforms_base_rate_on_holdout(spark, large_dir):
    scored = to_pandas(estimates.completion_model(spark, large_dir))

    def log_loss(probability) -> float:
        return -np.log(np.where(scored.completed, probability, 1 - probability)).mean()

    assert log_loss(scored.probability) < 0.9 * log_loss(scored.completed.mean())


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (estimates.completion_model, ["event_id", "probability"]),
        (estimates.lapse_risk_model, ["user_id", "risk"]),
        (estimates.content_recommendations, ["user_id", "item_rank", "content_id"]),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, source_dirs, tmp_path, job, columns
):
    tables = EdgeCaseSources(seed=1).tables()
    cutoff = instant("2024-04-01")
    for event in tables["playback_events"]:
        if event["started_at"] >= cutoff:
            event.update(completed=not event["completed"], ms_played=None)
            if job is estimates.content_recommendations:
                event.update(content_id=1)
    for subscription in tables["subscriptions"]:
        if not subscription["ended_at"] or subscription["ended_at"] >= cutoff:
            subscription.update(ended_at=cutoff, status="cancelled")
    original = collect_sorted_tuples(job(spark, source_dirs["awkward"]), *columns)
    altered = collect_sorted_tuples(
        job(spark, write_sources(tmp_path, **tables)), *columns
    )
    assert original and altered == [pytest.approx(row) for row in original]


@on_all_data_sets
def test_recommends_ten_unplayed_items_per_user_or_all_remaining(spark, source_dir):
    sql = """SELECT user_id, list(content_id) FROM playback_events JOIN app_users USING (user_id)
        JOIN content_items USING (content_id) WHERE started_at < '2024-04-01' GROUP BY ALL"""
    played = {
        user: set(items)
        for user, items in query_exact_result(source_dir, sql).itertuples(index=False)
    }
    catalogue = set().union(*played.values())
    recommendations = {user: {} for user in played}
    for user, rank, content_id in collect_sorted_tuples(
        estimates.content_recommendations(spark, source_dir)
    ):
        recommendations[user][content_id] = rank
    for user, ranks in recommendations.items():
        assert ranks.keys() <= catalogue - played[user]
        assert list(ranks.values()) == list(
            range(1, min(10, len(catalogue - played[user])) + 1)
        )


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, large_dir):
    sql = """SELECT DISTINCT user_id, content_id, started_at >= '2024-04-01' AS later
        FROM playback_events JOIN app_users USING (user_id) JOIN content_items USING (content_id)"""
    pairs = query_exact_result(large_dir, sql)
    train_items, holdout_items = (
        split.groupby("user_id").content_id.agg(set)
        for _, split in pairs.groupby("later")
    )
    popular_items = pairs[~pairs.later].content_id.value_counts().index
    baseline_recs = {
        user: set(popular_items[~popular_items.isin(items)][:10])
        for user, items in train_items.items()
    }
    model_recs = (
        to_pandas(estimates.content_recommendations(spark, large_dir))
        .groupby("user_id")
        .content_id.agg(set)
    )

    def count_hits(recommendations) -> int:
        return sum(
            bool(items & holdout_items.get(user, set()))
            for user, items in recommendations.items()
        )

    assert count_hits(model_recs) > 1.3 * count_hits(baseline_recs)


def test_skewed_users_and_items_are_sharded_without_losing_pairs(spark):
    pairs = [(0, item) for item in range(1, 400)] + [(user, 0) for user in range(400)]
    ratings_df, _ = build_sharded_ratings(
        create_local_df(spark, pairs, "user_id bigint, content_id bigint"),
        shard_pairs=50,
    )
    sharded_ratings = to_pandas(ratings_df)
    assert len(sharded_ratings.drop_duplicates()) == len(pairs)
    assert (
        max(
            sharded_ratings.user.value_counts().max(),
            sharded_ratings.item.value_counts().max(),
        )
        < 80
    )


@pytest.mark.parametrize(
    ("pairs", "expected"), [([(1, 1)], []), ([(1, 1), (1, 2), (2, 1)], [(2, 1, 2)])]
)
def test_recommender_handles_minimal_training_data(spark, pairs, expected):
    interactions_df = create_local_df(spark, pairs, "user_id bigint, content_id bigint")
    assert (
        collect_sorted_tuples(recommend_items(interactions_df, shard_pairs=1))
        == expected
    )


@on_all_data_sets
def test_listener_profiles(spark, source_dir):
    sql = """SELECT user_id, count(*), count(DISTINCT started_at::DATE), avg(completed::INT), avg(ms_played / 60000)
        FROM playback_events WHERE ms_played >= 0 GROUP BY ALL ORDER BY user_id"""
    profiles = [
        row[:-1]
        for row in collect_sorted_tuples(estimates.listener_segments(spark, source_dir))
    ]
    assert profiles == [
        pytest.approx(tuple(row))
        for row in query_exact_result(source_dir, sql).itertuples(index=False)
    ]


def test_segments_converge_with_cost_near_best_kmeans_restart(spark, large_dir):
    users = to_pandas(estimates.listener_segments(spark, large_dir))
    points = np.c_[
        np.log(users.plays),
        np.log(users.active_days),
        users.completion_rate,
        np.log1p(users.mean_minutes),
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels) -> np.ndarray:
        centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    costs = []
    for seed in range(10):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(50):
            labels = compute_squared_distances(labels).argmin(axis=1)
        costs.append(compute_squared_distances(labels).min(axis=1).sum())
    squared_distances = compute_squared_distances(users.segment)
    assert set(users.segment) == set(range(5))
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert squared_distances[users.index, users.segment].sum() <= 1.1 * min(costs)


def test_identical_listeners_share_a_segment(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, playback_events=[play(user_id, user_id) for user_id in range(3)]
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    estimates.listener_segments(spark, source_dir), "segment"
                )
            )
        )
        == 1
    )


def test_each_listener_gets_own_segment_when_segments_outnumber_listeners(
    spark, tmp_path
):
    source_dir = write_sources(
        tmp_path, playback_events=[play(user, user, minutes=user) for user in range(3)]
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    estimates.listener_segments(spark, source_dir), "segment"
                )
            )
        )
        == 3
    )


def test_simulated_upgrade_effect_is_recovered_despite_trend_and_selection_bias(
    spark, tmp_path
):
    rng = random.Random(5)
    start = instant("2024-01-03")
    subscriptions, events = [], []
    for user in range(400):
        baseline_minutes = rng.choice([10, 80])
        # Heavy listeners are more likely to upgrade, and their listening grows faster whether or not they upgrade.
        upgrade_week = (
            rng.randrange(4, 12) if rng.random() < baseline_minutes / 200 else 99
        )
        subscriptions.append(period(2 * user, user, FREE))
        subscriptions.append(
            period(2 * user + 1, user, SOLO, start + timedelta(weeks=upgrade_week))
        )
        for week in range(17):
            minutes = (
                baseline_minutes
                + week * baseline_minutes // 40
                + rng.randrange(5)
                + 12 * (week >= upgrade_week)
            )
            events.append(
                play(100 * user + week, user, start + timedelta(weeks=week), minutes)
            )
    users = [{"user_id": user} for user in range(400)]
    source_dir = write_sources(
        tmp_path, app_users=users, subscriptions=subscriptions, playback_events=events
    )
    overall = (
        estimates.upgrade_effect(spark, source_dir)
        .where("upgrade_week IS NULL")
        .first()
    )
    assert overall.upgrader_change > 17
    assert overall.effect == pytest.approx(12, abs=0.6)
    assert 0 < overall.standard_error < 0.4


def test_flags_injected_anomalies_but_not_daily_seasonality(spark):
    rng, start, hourly_counts = np.random.default_rng(6), instant("2024-01-01"), {}
    for hour in range(21 * 24):
        deliveries = int(rng.poisson(400 if hour % 24 >= 8 else 40))
        hourly_counts[hour] = (
            deliveries,
            int(rng.binomial(deliveries, 0.02)),
            int(rng.binomial(deliveries, 0.06)),
        )
    hourly_counts |= {60: (900, 18, 54), 130: (400, 80, 20), 200: (400, 8, 150)}
    del hourly_counts[300]
    rows = [
        (start + timedelta(hours=hour), None, *counts)
        for hour, counts in hourly_counts.items()
    ]
    schema = "hour_start timestamp, source_system string, deliveries bigint, unusable bigint, late bigint"
    flagged_df = score_hours(create_local_df(spark, rows, schema)).where("flagged")
    incidents = [(60, "surge"), (130, "rejects"), (200, "lateness"), (300, "drop")]
    expected = [(start + timedelta(hours=hour), kind) for hour, kind in incidents]
    assert collect_sorted_tuples(flagged_df, "hour_start", "anomalies") == expected


def test_flags_every_hour_of_long_and_permanent_outages(spark):
    rng = np.random.default_rng(7)
    start = instant("2024-01-01")
    all_hours = range(60 * 24)
    outages = {
        "paused": range(500, 500 + 288),
        "dead": range(20 * 24, 60 * 24),
        "quiet and dead": range(900, 60 * 24),
    }
    rows = [
        (
            start + timedelta(hours=hour),
            system,
            2 if "quiet" in system else int(rng.poisson(400)),
            0,
            0,
        )
        for system, gap in outages.items()
        for hour in all_hours
        if hour not in gap
    ]
    rows += [
        (start + timedelta(days=day), "weekly", 1, 0, 0) for day in range(0, 60, 7)
    ]
    schema = "hour_start timestamp, source_system string, deliveries bigint, unusable bigint, late bigint"
    scored_hours = to_pandas(score_hours(create_local_df(spark, rows, schema)))
    flagged = scored_hours[
        scored_hours.flagged & scored_hours.anomalies.str.contains("outage")
    ]
    assert len(scored_hours) == 4 * len(all_hours)
    assert scored_hours.flagged.sum() - len(flagged) < 0.001 * len(
        scored_hours
    ), "more flags than chance explains"
    offsets = (flagged.hour_start - start) // timedelta(hours=1)
    assert offsets.groupby(flagged.source_system).agg(sorted).to_dict() == {
        s: list(gap) for s, gap in outages.items()
    }


@on_all_data_sets
def test_every_delivery_is_in_a_scored_hour(spark, source_dir):
    scored_hours = to_pandas(estimates.ingest_anomalies(spark, source_dir))
    assert scored_hours.deliveries.sum() == len(
        query_exact_result(source_dir, "SELECT 1 FROM playback_events_raw")
    )
    assert np.isfinite(scored_hours.filter(like="_score").to_numpy()).all()


@on_all_data_sets
def test_weekly_upgrader_counts_sum_to_overall_total(spark, source_dir):
    cohorts = to_pandas(estimates.upgrade_effect(spark, source_dir))
    is_overall = cohorts.upgrade_week.isna()
    assert cohorts.upgraders[is_overall].sum() == cohorts.upgraders[~is_overall].sum()
    assert (cohorts.matched_upgraders <= cohorts.upgraders).all()
