"""Tests for the physical plan properties that determine whether a job scales to large data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from playmart.folders import materialize
from playmart.operators.skew import prepare_for_skew_join
from playmart.plans import analytics, audits
from playmart.plans.inputs import Inputs
from playmart.reports.tiers import listening_per_user_and_tier
from playmart.warehouse.deliveries import latest_events
from playmart.warehouse.fact import attribute_plays, fact_rows
from playmart.warehouse.history import build_user_history


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def source_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


def test_single_month_report_prunes_to_one_partition(spark, source_dir, plan_of):
    plan = plan_of(analytics.minutes_in_window(spark, source_dir))
    assert re.search(r"PartitionFilters: \[[^\]]*\(play_month#\d+ = 202401\)", plan)


def test_listening_by_tier_prunes_columns_and_pushes_down_filters(
    spark, source_dir, plan_of
):
    (scan,) = re.findall(
        r"FileScan.*playback_events.*",
        plan_of(analytics.listening_by_tier(spark, source_dir)),
    )
    assert (
        "GreaterThanOrEqual(started_at" in scan
        and "GreaterThanOrEqual(ms_played,0)" in scan
    )
    assert "device_id" not in scan and "event_id" not in scan


def test_deduplication_and_top_n_apply_group_limit_before_shuffle(
    spark, source_dir, plan_of
):
    deliveries_df = Inputs(spark, source_dir).deliveries()
    for df in (
        latest_events(deliveries_df),
        analytics.top_artists_by_tier(spark, source_dir),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(df)
        )


def test_payload_is_validated_once_and_parsed_once_for_all_fields(
    spark, source_dir, plan_of
):
    assert plan_of(audits.payload_audit(spark, source_dir)).count("from_json") == 2


@pytest.mark.parametrize(
    "job",
    [
        analytics.playback_wide,
        analytics.churn_watchlist,
        analytics.daily_tier_engagement,
        analytics.listening_around_plan_change,
        audits.check_overlaps,
        audits.check_freshness,
        audits.missing_from_fact,
    ],
)
def test_jobs_use_equi_joins_without_forced_broadcasts(
    spark, source_dir, plan_of, as_if_large, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|EvalPython", plan_of(job(spark, source_dir))
    )


@pytest.mark.parametrize(
    ("job", "joins"), [(analytics.playback_wide, 4), (audits.missing_from_fact, 2)]
)
def test_no_table_is_joined_twice(spark, source_dir, plan_of, as_if_large, job, joins):
    assert len(re.findall(r"\w+Join ", plan_of(job(spark, source_dir)))) == joins


def test_user_history_is_partitioned_by_hour_after_join_on_user_id(
    spark, source_dir, plan_of, as_if_large
):
    plan = plan_of(build_user_history(*Inputs(spark, source_dir).billing()))
    assert re.search(r"Exchange hashpartitioning\(user_id#\w+, _hour", plan)


@pytest.fixture
def hot_events(spark, data_dir, settings):
    """Return events where one user has a third of the rows, and lower the AQE thresholds so Spark detects the skew."""
    inputs = Inputs(spark, data_dir / "sf0.01")
    skewed_user_id = when(
        col("event_id") % 3 == 0, inputs.history.first()["user_id"]
    ).otherwise(col("user_id"))
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return materialize(
        inputs.events().withColumn("user_id", skewed_user_id).repartition(8), "events"
    )


def test_history_lookup_uses_skew_join_for_hot_user(
    spark, data_dir, plan_of, hot_events
):
    inputs = Inputs(spark, data_dir / "sf0.01")
    summary_df = listening_per_user_and_tier(
        attribute_plays(hot_events, inputs.history, inputs.content_ids())
    )
    summary_df.collect()
    assert re.search(r"Join\(skew=true\) \[user_id", plan_of(summary_df))


@pytest.mark.parametrize("key", ["content_id", "device_id"])
def test_fact_build_uses_skew_join_for_hot_content_and_null_device(
    spark, data_dir, plan_of, hot_events, key
):
    inputs = Inputs(spark, data_dir / "sf0.01")
    hot_value = inputs.content_ids().first()[0] if key == "content_id" else None
    skewed_key = when(pmod(F.hash("event_id"), lit(3)) == 0, hot_value).otherwise(
        col(key)
    )
    fact_df = fact_rows(hot_events.withColumn(key, skewed_key), inputs.dimension_keys())
    fact_df.collect()
    assert re.search(rf"Join\(skew=true\) \[{key}", plan_of(fact_df))


def test_join_to_per_user_aggregate_uses_skew_join(plan_of, hot_events):
    joined_df = hot_events.join(
        prepare_for_skew_join(hot_events.groupBy("user_id").count()), "user_id"
    )
    joined_df.collect()
    assert re.search(r"Join\(skew=true\) \[user_id", plan_of(joined_df))
