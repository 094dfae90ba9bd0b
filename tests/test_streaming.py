"""Streaming tests with explicit micro-batch boundaries, including batches that Spark replays after a failure."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from playmart.folders import Folder
from playmart.functions.dates import instant
from playmart.plans.inputs import Inputs
from playmart.plans.sql import expected_sql
from playmart.sources.application import SOURCE_SCHEMAS
from playmart.streaming import live_tables, loads
from playmart.streaming.change_log import ChangeLog
from playmart.streaming.files import read_inbox, replay, start_stream
from tests.builders import (
    SOLO,
    delivery,
    period,
    play,
    source_frame,
    collect_sorted_tuples,
    write_sources,
)
from tests.comparison import assert_same_table, query


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends source table rows to an inbox directory and reads it as a stream."""
    inbox = Folder(spark, tmp_path / "inbox")

    def append_rows(table_name: str, *rows: dict):
        source_frame(spark, table_name, rows).write.mode("append").parquet(inbox.path)
        return read_inbox(inbox, SOURCE_SCHEMAS[table_name])

    return append_rows


def delete_checkpoint_commit(checkpoint: Folder, batch_id: int) -> None:
    """Delete the batch's commit file to simulate a failure after its writes, so that Spark replays the batch."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        Path(checkpoint.path, "commits", filename).unlink(missing_ok=True)


def test_replay_emits_every_row_exactly_once_in_order(spark, folder):
    batches = []

    def collect_batch(batch_df, _batch_id):
        batches.append([value for (value,) in collect_sorted_tuples(batch_df)])

    for stream_df in replay(
        spark.range(90).selectExpr("id DIV 4 AS position"), "position"
    ):
        start_stream(stream_df, folder, collect_batch).awaitTermination()
    assert len(batches) == 3
    assert sum(batches, []) == [i // 4 for i in range(90)]
    assert batches[0][-1] < batches[1][0]


def test_bronze_load_is_idempotent_on_batch_replay(warehouse, deliver):
    loads.land_stream(deliver("playback_events", play(1)), warehouse).awaitTermination()
    delete_checkpoint_commit(
        loads.get_checkpoint_folder(warehouse, loads.BRONZE_JOB), 0
    )
    streaming_query = loads.land_stream(
        deliver("playback_events", play(2)), warehouse, every="100 milliseconds"
    )
    streaming_query.processAllAvailable()
    streaming_query.stop()
    assert [
        event_id
        for _, event_id in collect_sorted_tuples(
            warehouse.bronze.read(), "bronze_id", "event_id"
        )
    ] == ["1", "2"]


def test_late_duplicates_do_not_update_facts_or_recover_unmatched_events(
    spark, warehouse, deliver, tmp_path
):
    load_args = (
        warehouse,
        warehouse.draft_star(),
        Inputs(spark, write_sources(tmp_path)).dimension_keys(),
    )
    initial_df = deliver(
        "playback_events_raw",
        delivery(1),
        delivery(2, user_id="404"),
        delivery(3, ms_played=""),
    )
    loads.load_fact_stream(initial_df, *load_args).awaitTermination()
    delete_checkpoint_commit(loads.get_checkpoint_folder(warehouse, loads.FACT_JOB), 0)
    duplicates = (
        delivery(10 + i, "2030-01-01", event_id=str(i), ms_played="60000")
        for i in (1, 2, 3)
    )
    loads.load_fact_stream(
        deliver("playback_events_raw", *duplicates), *load_args
    ).awaitTermination()
    assert collect_sorted_tuples(
        warehouse.draft_star().fact.read(), "event_id", "minutes_played"
    ) == [(1, 3), (3, 1)]
    assert collect_sorted_tuples(warehouse.rejected_deliveries.read(), "sender_id") == [
        (3,)
    ]


def live_table(job: str, folder: Folder, inputs: Inputs) -> live_tables.LiveTable:
    if job == "stream_listening_sessions":
        return live_tables.LiveSessions(folder)
    return live_tables.LiveChurnFlags(folder, inputs.history, inputs.content_ids())


def write_listener_sources(tmp_path: Path, events: list[dict]) -> str:
    users = [{"user_id": user_id} for user_id in range(20)]
    subscriptions = [period(user_id, user_id, SOLO) for user_id in range(20)]
    return write_sources(
        tmp_path / "sources",
        playback_events=events,
        app_users=users,
        subscriptions=subscriptions,
    )


@pytest.mark.parametrize(
    "job", ["stream_declining_listeners", "stream_listening_sessions"]
)
def test_results_are_unaffected_by_event_order_replay_and_compaction(
    spark, folder, deliver, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(ChangeLog, "compact_every", 2)
    rng = random.Random(3)
    start = instant("2024-01-07 22:00")
    timestamps = (
        start + timedelta(weeks=rng.randrange(6), minutes=10 * rng.randrange(24))
        for _ in range(300)
    )
    events = [
        play(event_id, rng.randrange(20), ts, rng.randrange(3))
        for event_id, ts in enumerate(timestamps)
    ]
    source_dir = write_listener_sources(tmp_path, events)
    table = live_table(job, folder, Inputs(spark, source_dir))
    for batch_id in range(4):
        if batch_id == 3:
            delete_checkpoint_commit(folder / "checkpoint", 2)
        table.start(deliver("playback_events", *events[batch_id::4])).awaitTermination()
    assert_same_table(table.read(), query(source_dir, expected_sql(job)))


@pytest.mark.parametrize(
    "job", ["stream_declining_listeners", "stream_listening_sessions"]
)
def test_small_batch_does_not_read_old_partitions_or_rewrite_state(
    spark, folder, deliver, tmp_path, job
):
    timestamps = [instant("2024-01-02") + timedelta(weeks=week) for week in range(12)]
    events = [
        play(100 * user_id + week, user_id, ts)
        for user_id in range(20)
        for week, ts in enumerate(timestamps)
    ]
    events.append(play(-1, 7, timestamps[-1] + timedelta(minutes=5)))
    source_dir = write_listener_sources(tmp_path, events)
    table = live_table(job, folder, Inputs(spark, source_dir))
    table.start(deliver("playback_events", *events[:-1])).awaitTermination()

    original_contents = {
        file: file.read_bytes() for file in Path(folder.path).rglob("*.parquet")
    }
    # Deliberately corrupt these files so that the batch fails if it reads any of them.
    old_files = [
        file for file in original_contents if file.parent.name < "play_day=20240318"
    ]
    for file in old_files:
        file.write_bytes(b"spoiled")
    table.start(deliver("playback_events", events[-1])).awaitTermination()
    for file in old_files:
        file.write_bytes(original_contents[file])

    new_files = [
        str(file)
        for file in Path(folder.path).rglob("*.parquet")
        if file not in original_contents
    ]
    assert (
        len(old_files) >= 11
        and all(map(Path.exists, original_contents))
        and spark.read.parquet(*new_files).count() == 2
    )
    assert_same_table(table.read(), query(source_dir, expected_sql(job)))


def test_late_event_merges_two_sessions(folder, deliver):
    sessions = live_tables.LiveSessions(folder)
    initial_events = (
        play(1, at="2024-01-10 10:00"),
        play(2, at="2024-01-10 11:00"),
        play(3, user_id=2),
    )
    sessions.start(deliver("playback_events", *initial_events)).awaitTermination()
    assert collect_sorted_tuples(sessions.read(), "user_id", "plays") == [
        (1, 1),
        (1, 1),
        (2, 1),
    ]
    delete_checkpoint_commit(folder / "checkpoint", 0)
    sessions.start(
        deliver("playback_events", play(4, at="2024-01-10 10:30"))
    ).awaitTermination()
    assert collect_sorted_tuples(sessions.read(), "user_id", "plays") == [
        (1, 3),
        (2, 1),
    ]


def test_multi_day_session_extends_across_month_boundary(folder, deliver):
    sessions = live_tables.LiveSessions(folder)
    end = instant("2024-02-29 23:50")
    long_session_events = (
        play(step, at=end - timedelta(minutes=30 * step)) for step in range(200)
    )
    sessions.start(
        deliver("playback_events", play(-1, at="2024-01-05"), *long_session_events)
    ).awaitTermination()
    january_files = set(Path(folder.path, "report", "play_month=202401").rglob("*"))
    sessions.start(
        deliver("playback_events", play(-2, at="2024-03-01 00:20"))
    ).awaitTermination()
    assert collect_sorted_tuples(sessions.read(), "plays") == [(1,), (201,)]
    assert (
        set(Path(folder.path, "report", "play_month=202401").rglob("*"))
        == january_files
    )


def test_late_event_clears_churn_flag(spark, folder, deliver, tmp_path):
    inputs = Inputs(spark, write_sources(tmp_path))
    flags = live_tables.LiveChurnFlags(folder, inputs.history, inputs.content_ids())
    declining_plays = (
        play(day, at=f"2024-01-{day}", minutes=30 - day) for day in (10, 17, 24)
    )
    flags.start(deliver("playback_events", *declining_plays)).awaitTermination()
    assert collect_sorted_tuples(flags.read(), "weeks_declined", "flagged") == [
        (2, True)
    ]
    flags.start(
        deliver("playback_events", play(99, at="2024-01-16", minutes=7))
    ).awaitTermination()
    assert collect_sorted_tuples(flags.read(), "weeks_declined", "flagged") == [
        (1, False)
    ]


def test_arrival_monitor_accumulates_hourly_counts_across_batches(folder, deliver):
    monitor = live_tables.ArrivalMonitor(folder)
    first_batch = delivery(1, source_system=None), delivery(2, "2024-06-01")
    monitor.start(deliver("playback_events_raw", *first_batch)).awaitTermination()
    delete_checkpoint_commit(folder / "checkpoint", 0)
    monitor.start(
        deliver("playback_events_raw", delivery(3, source_system=None, user_id=""))
    ).awaitTermination()
    assert collect_sorted_tuples(
        monitor.read(), "source_system", "deliveries", "unusable", "late"
    ) == [
        (None, 2, 1, 0),
        ("web_player", 1, 0, 1),
    ]
