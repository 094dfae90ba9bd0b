"""Tests for how much data loads and revisions shuffle, sort and collect to the driver. All rows are synthetic."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import broadcast, col, expr, lit, sha2

from playmart.models import tastes
from playmart.plans.inputs import Inputs
from playmart.sources import tables
from playmart.streaming.files import replay
from playmart.streaming.loads import load_fact_stream
from playmart.warehouse import revisions
from playmart.warehouse.silver import merge_plays
from tests.builders import (
    SESSION,
    SOLO,
    delivery,
    period,
    play,
    source_frame,
    collect_sorted_tuples,
    write_sources,
)

N_PLAYS, N_USERS = 3000, 40_000


@pytest.fixture
def work_of(spark):
    """Return a function that runs an action and aggregates its stage metrics."""
    scala_sc = spark.sparkContext._jsc.sc()

    def collect_stage_metrics(action) -> Counter:
        first_stage_id = scala_sc.dagScheduler().nextStageId()
        action()
        scala_sc.listenerBus().waitUntilEmpty()
        metrics = Counter()
        for stage_id in range(first_stage_id, scala_sc.dagScheduler().nextStageId()):
            if spark.sparkContext.statusTracker().getStageInfo(stage_id):
                stage = scala_sc.statusStore().lastStageAttempt(stage_id)
                metrics["shuffled_rows"] += stage.shuffleWriteRecords()
                metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
                metrics["largest_result"] = max(
                    metrics["largest_result"],
                    stage.resultSize() - 10_000 * stage.numTasks(),
                )
                metrics["most_tasks"] = max(metrics["most_tasks"], stage.numTasks())
                if stage.outputRecords():
                    metrics["writer_memory"] = max(
                        metrics["writer_memory"],
                        stage.peakExecutionMemory() / stage.numTasks(),
                    )
        return metrics

    return collect_stage_metrics


@pytest.fixture
def plays(spark):
    """Return plays spread over three days, each with a unique session ID."""
    template_df = source_frame(spark, "playback_events", [play(0)]).drop("event_id")
    events_df = spark.range(N_PLAYS).toDF("event_id").crossJoin(broadcast(template_df))
    session_id_expr = "regexp_replace(md5(string(event_id)), '(.{8})(.{4})(.{4})(.{4})(.*)', '$1-$2-$3-$4-$5')"
    started_at_expr = "started_at + make_dt_interval(int(event_id % 3))"
    return events_df.withColumns(
        {"session_id": expr(session_id_expr), "started_at": expr(started_at_expr)}
    )


@pytest.fixture
def many_users(tmp_path) -> str:
    """Write sources with one play and enough users that broadcasting them would show in the stage metrics."""
    return write_sources(
        tmp_path / "sources",
        app_users=[{"user_id": user, "country": "NA"} for user in range(N_USERS)],
        subscriptions=[period(user, user, SOLO) for user in range(N_USERS)],
        playback_events=[play(1)],
        playback_events_raw=[delivery(1)],
    )


def test_delete_listed_handles_lists_above_broadcast_threshold(
    spark, warehouse, plays, monkeypatch, as_if_large
):
    monkeypatch.setattr(tables, "_MAX_BROADCAST_VALUES", 5)
    merge_plays(warehouse, plays)
    warehouse.silver.delete_listed(col("event_id"), spark.range(2, N_PLAYS))
    assert collect_sorted_tuples(warehouse.silver.read(), "event_id") == [(0,), (1,)]


def test_streaming_load_does_not_collect_dimensions_to_driver(
    spark, warehouse, many_users, work_of
):
    inputs = Inputs(spark, many_users)
    star = warehouse.draft_star()
    dimensions = inputs.dimension_keys()
    stream = next(replay(inputs.deliveries(), "ingested_at", parts=1))
    metrics = work_of(
        lambda: load_fact_stream(stream, warehouse, star, dimensions).awaitTermination()
    )
    assert metrics["largest_result"] < N_USERS
    assert collect_sorted_tuples(star.fact.read(), "event_id", "user_sk") == [(1, 2)]


def test_task_count_scales_with_candidate_count(spark, monkeypatch, work_of):
    monkeypatch.setattr(tastes, "_PAIRS_PER_TASK", 20)
    interactions_df = spark.range(200).selectExpr(
        "id AS user_id", "id % 4 AS content_id"
    )
    listeners_df = interactions_df.selectExpr(
        "user_id", "1L AS items_heard", "0 AS taste"
    )
    actual = []
    metrics = work_of(
        lambda: actual.extend(
            collect_sorted_tuples(
                tastes.get_top_unplayed_items(interactions_df, listeners_df, count=2)
            )
        )
    )
    assert metrics["most_tasks"] >= 70
    top_items = {0: (1, 2), 1: (0, 2), 2: (0, 1), 3: (0, 1)}
    assert actual == [
        (user, rank, item)
        for user in range(200)
        for rank, item in enumerate(top_items[user % 4], start=1)
    ]


def test_existing_rows_shuffle_only_their_keys(warehouse, plays, work_of, as_if_large):
    merge_plays(warehouse, plays.filter("event_id > 1"))
    null_id_df = plays.filter("event_id = 7").withColumn("event_id", lit(None))
    batch_df = (
        plays.union(plays.filter("event_id = 0"))
        .union(null_id_df)
        .withColumn("note", sha2("session_id", 512))
    )
    actual, expected = [], []
    key_only_metrics = work_of(
        lambda: actual.extend(
            collect_sorted_tuples(warehouse.silver.few_unseen(batch_df))
        )
    )
    full_row_metrics = work_of(
        lambda: expected.extend(
            collect_sorted_tuples(warehouse.silver.unseen(batch_df))
        )
    )
    assert actual == expected and [row[0] for row in actual] == [None, 0, 0, 1]
    assert key_only_metrics["shuffled_bytes"] < full_row_metrics["shuffled_bytes"] / 3


def test_session_ids_are_shuffled_as_binary_and_stored_unchanged(
    spark, warehouse, folder, plays, work_of
):
    noncanonical_ids = [
        SESSION.upper(),
        f"{SESSION}\n",
        SESSION.replace("-", ""),
        "\0sixteen letters.",
        "séance",
    ]
    edge_case_plays = [
        play(N_PLAYS + i, session_id=session_id)
        for i, session_id in enumerate(noncanonical_ids)
    ]
    plays = plays.unionByName(source_frame(spark, "playback_events", edge_case_plays))
    merge_plays(warehouse, plays)
    silver = warehouse.silver
    string_table = tables.MonthlyTable(folder, replace(warehouse.silver.spec, uuids=()))
    string_metrics = work_of(lambda: string_table.append(silver.read()))
    binary_metrics = work_of(lambda: silver.replace_all(silver.read()))
    assert binary_metrics["shuffled_bytes"] < 0.85 * string_metrics["shuffled_bytes"]
    assert collect_sorted_tuples(
        silver.read(), "event_id", "session_id"
    ) == collect_sorted_tuples(plays, "event_id", "session_id")
