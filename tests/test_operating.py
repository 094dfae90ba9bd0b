"""Lifecycle tests for a persisted warehouse, using the CLI wherever a command exists."""

from pathlib import Path

import pytest

from playmart.cli import main
from playmart.functions.dates import instant
from playmart.plans.catalog import discover_jobs
from playmart.warehouse.layout import Warehouse
from tests.builders import (
    FREE,
    delivery,
    item,
    play,
    collect_sorted_tuples,
    user_change,
    write_sources,
)
from tests.comparison import query

PLAYS = {
    "playback_events": [play(1), play(2, at="2024-03-10")],
    "playback_events_raw": [delivery(3)],
}


def fact_ids(warehouse: Warehouse) -> list[int]:
    return [
        event_id
        for (event_id,) in collect_sorted_tuples(
            warehouse.published_star().fact.read(), "event_id"
        )
    ]


def test_revise_extend_and_replay_preserve_surrogate_keys(spark, warehouse, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources",
        playback_events=[
            play(1),
            play(2, at="2024-03-10"),
            play(3, content_id=0),
            play(4, at="2024-06-30"),
        ],
        content_changes=[item(0, change_id=1, changed_at=instant("2024-04-01"))],
        user_changes=[
            user_change(1, 1, "2024-03-01", plan_id=FREE),
            user_change(2, 1, "2020-01-01", plan_id=FREE),
        ],
    )
    export_dir = write_sources(
        tmp_path / "export",
        playback_events_raw=[delivery(1, "2024-02-01", ms_played="60000")],
    )
    root = warehouse.root.path
    revised_rows = [(1, 1, 1, 3), (2, 3, 1, 3), (3, 1, 2, 3)]
    expected_by_command = {
        f"build {source_dir} {root}": [(1, 1, 1, 3), (2, 1, 1, 3)],
        f"revise {source_dir} {root}": revised_rows,
        f"extend {root} --first-day 2024-06-01 --last-day 2024-06-30": [
            *revised_rows,
            (4, 3, 1, 3),
        ],
        f"update {export_dir} {root} --batch correction": [*revised_rows, (4, 3, 1, 3)],
        f"replay {root}": [(1, 1, 1, 1), *revised_rows[1:], (4, 3, 1, 3)],
    }
    for command, expected in expected_by_command.items():
        main(command.split())
        fact_df = warehouse.published_star().fact.read()
        assert (
            collect_sorted_tuples(
                fact_df, "event_id", "user_sk", "content_sk", "minutes_played"
            )
            == expected
        )
    assert warehouse.published_star().dim_date.read().count() == 182


def test_cli_lists_and_runs_jobs_by_name(spark, data_dir, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    main(["run", str(data_dir / "sf0.001"), "check_grain"])
    assert "row_count" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
