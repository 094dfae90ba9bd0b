"""Tests for Bronze and Silver ingestion. The invalid deliveries are synthetic."""

import json
from datetime import date

import pytest

from playmart.functions.dates import instant
from playmart.plans.ingestion import bronze_landing, ingest_files
from playmart.quality.delivery_audits import payload_findings
from playmart.sources.application import Sources
from playmart.warehouse.deliveries import unusable_deliveries, usable_deliveries
from playmart.warehouse.silver import merge_deliveries, merge_days_strict
from tests.builders import SESSION, delivery, source_frame, collect_sorted_tuples


@pytest.fixture
def raw(spark):
    return lambda *rows: source_frame(spark, "playback_events_raw", rows)


@pytest.mark.parametrize("data_set", ["sample", "awkward", "empty"])
def test_bronze_strings_round_trip_to_source_values(spark, source_dirs, data_set):
    events_df = Sources(spark, source_dirs[data_set]).read("playback_events")
    bronze_df = bronze_landing(spark, source_dirs[data_set])
    assert collect_sorted_tuples(
        bronze_df.select(
            *(bronze_df[name].cast(dtype) for name, dtype in events_df.dtypes)
        )
    ) == collect_sorted_tuples(events_df)
    assert (
        bronze_df.select("bronze_id").dropna().distinct().count() == events_df.count()
    )


def test_payload_cannot_spoof_end_of_input_sentinel(spark, raw, tmp_path):
    fields = '"event_id":1,"user_id":1,"content_id":1,"started_at":"2024-01-10T12:00:00+00:00","ms_played":180000'
    valid = f'{{{fields},"_sentinel":true}}'
    malformed = f'{{{fields}}},{{"_sentinel":true}}]'
    findings_df = payload_findings(
        raw(
            delivery(1, raw_payload=valid),
            delivery(2, event_id="1", raw_payload=malformed),
        )
    )
    assert [
        (row[0], "malformed" in row) for row in collect_sorted_tuples(findings_df)
    ] == [(2, True)]

    for day, line in (("01", valid), ("02", malformed)):
        (tmp_path / f"arrival_date=2024-01-{day}").mkdir()
        (tmp_path / f"arrival_date=2024-01-{day}" / "plays.jsonl").write_text(line)
    assert [
        row[1:] for row in collect_sorted_tuples(ingest_files(spark, str(tmp_path)))
    ] == [(1, 0, 0, 1), (1, 1, 0, 0)]


def test_rejected_rows_report_failed_stage_and_columns(raw):
    rejected_df = unusable_deliveries(
        raw(
            delivery(1, event_id="12\n"),
            delivery(2, ms_played="-5", user_id="abc"),
            delivery(3, session_id=""),
            delivery(4, session_id="abc", device_id="abc"),
            delivery(5, ms_played="99999999999"),
            delivery(6, started_at="2023-02-29 00:00:00", completed=None),
            delivery(7),
        )
    )
    assert collect_sorted_tuples(rejected_df, "bronze_id", "stage", "bad_columns") == [
        (1, "gate", "event_id"),
        (2, "gate", "user_id,ms_played"),
        (3, "gate", "session_id"),
        (4, "type", "device_id,session_id"),
        (5, "type", "ms_played"),
        (6, "type", "started_at,completed"),
    ]


def test_casts_parseable_non_canonical_values(raw):
    fields = {
        "event_id": "007",
        "user_id": " +3 ",
        "device_id": "",
        "session_id": SESSION.upper(),
        "completed": "TRUE",
    }
    typed_df = usable_deliveries(
        raw(delivery(1, started_at="2024-01-10T08:30:00.5-03:30", **fields))
    )
    assert collect_sorted_tuples(typed_df, *fields, "started_at") == [
        (7, 3, None, SESSION, False, instant("2024-01-10 12:00:00.5"))
    ]


def test_is_late_only_when_delay_exceeds_one_day(raw):
    typed_df = usable_deliveries(
        raw(delivery(1, "2024-01-11 12:00"), delivery(2, "2024-01-11 12:00:00.000001"))
    )
    assert collect_sorted_tuples(typed_df, "event_id", "is_late") == [
        (1, False),
        (2, True),
    ]


def test_merge_keeps_latest_duplicate_per_batch_and_is_insert_only(warehouse, raw):
    first_load = [
        delivery(1, "2024-01-11", event_id="7", ms_played="1"),
        delivery(2, "2024-01-12", event_id="007", ms_played="2"),
        delivery(3, "2024-01-13", event_id="7", ms_played="3", user_id="guest"),
        delivery(4, "2024-01-14", event_id="7", ms_played=""),
    ]
    merge_deliveries(warehouse, raw(*first_load))
    merge_deliveries(
        warehouse,
        raw(*first_load, delivery(5, "2024-01-15", event_id="7"), delivery(8)),
        2,
    )
    assert collect_sorted_tuples(
        warehouse.silver.read(), "event_id", "ms_played", "load_number"
    ) == [(7, 2, 1), (8, 180000, 2)]
    assert warehouse.silver.read().filter("silver_loaded_at IS NULL").isEmpty()
    assert collect_sorted_tuples(
        warehouse.rejected_deliveries.read(), "bronze_id", "user_id"
    ) == [(3, "guest")]


def test_batch_without_valid_event_ids_leaves_silver_unchanged(warehouse, raw):
    for batch_df in (raw(delivery(1)), raw(delivery(2, event_id="x")), raw()):
        merge_deliveries(warehouse, batch_df)
    assert collect_sorted_tuples(warehouse.silver.read(), "event_id") == [(1,)]


def test_strict_merge_rejects_day_with_violation_but_accepts_redelivered_events(
    warehouse, raw
):
    deliveries_df = raw(
        delivery(1, "2024-01-11", event_id="7", ms_played="1"),
        delivery(2, "2024-01-11", user_id="guest"),
        delivery(3, "2024-01-12 01:00", event_id="7", ms_played="2"),
        delivery(4, "2024-01-12 02:00", event_id="7", ms_played="3"),
        delivery(5, "2024-01-12", session_id=None),
        delivery(6, "2024-01-13", event_id="7", ms_played="4"),
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(merge_days_strict(warehouse, deliveries_df))
    ] == [
        (2, 0, 1, False, 0),
        (3, 1, 0, True, 1),
        (1, 0, 0, True, 0),
    ]
    assert collect_sorted_tuples(warehouse.silver.read(), "event_id", "ms_played") == [
        (7, 3)
    ]
    assert collect_sorted_tuples(warehouse.rejected_deliveries.read(), "bronze_id") == [
        (2,)
    ]
