from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, raise_error

from playmart.folders import (
    Folder,
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_scratch_root,
)
from playmart.functions.dates import TimeWindow, instant
from playmart.operators.constraints import (
    ConstraintViolation,
    Unique,
    max_lengths,
    not_null,
)
from playmart.sources.ledger import Ledger
from playmart.sources.literals import create_local_df
from playmart.sources.staging import StagedWrite, UnfinishedCommit
from playmart.sources.tables import BatchTable, MonthlyTable, Table, TableSpec
from tests.builders import collect_sorted_tuples

KEY = ("id", "started_at")
SPEC = TableSpec(
    "id int, started_at timestamp, note string",
    KEY,
    (not_null(*KEY), Unique("key", KEY)),
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(
        spark, [(key, instant(day), note) for key, day, note in values], SPEC.ddl
    )


@pytest.fixture
def monthly(folder, rows):
    table = MonthlyTable(folder, SPEC)
    table.append(
        rows(
            (1, "2024-01-01", "a"),
            (2, "2024-01-20", None),
            (3, "2024-02-01", "c"),
            (4, "2024-03-01", "d"),
        )
    )
    return table


def ids(table) -> list[int]:
    return [key for (key,) in collect_sorted_tuples(table.read(), "id")]


def files(table, month: int | str = "*", day: int | str = "*") -> set[Path]:
    return set(
        Path(table.folder.path).glob(f"play_month={month}/play_day={day}/*.parquet")
    )


def test_missing_or_new_table_is_empty_with_declared_schema(folder):
    table = MonthlyTable(folder, SPEC)
    for _ in range(2):
        assert table.is_empty() and table.read().count() == 0
        assert table.read().schema == SPEC.schema
        table.create()


def test_insert_ignore_preserves_existing_rows(monthly, rows):
    monthly.insert_ignore(
        rows((1, "2024-01-01", "z"), (1, "2024-05-01", "x"), (1, "2024-05-01", "y"))
    )
    assert collect_sorted_tuples(monthly.read().filter("id = 1"), "note") == [
        ("a",),
        ("y",),
    ]


@pytest.mark.parametrize("write", [MonthlyTable.append, MonthlyTable.replace_all])
def test_constraint_violation_leaves_table_unchanged(monthly, rows, write):
    files_before = files(monthly)
    with pytest.raises(ConstraintViolation):
        write(monthly, rows((8, "2024-01-02", "sound"), (None, "2024-01-02", "broken")))
    assert files(monthly) == files_before


def test_rows_failing_advisory_check_are_written_and_reported(monthly, rows):
    monthly.append(
        rows((8, "2024-01-02", "x"), (9, "2024-01-02", "long")),
        [max_lengths(advisory=True, note=1)],
    )
    assert ids(monthly) == [1, 2, 3, 4, 8, 9]
    assert collect_sorted_tuples(monthly.advisories().read(), "id", "broken_rules") == [
        (9, "length")
    ]


def test_failed_rewrite_leaves_table_unchanged(folder, rows):
    table = Table(folder, TableSpec(SPEC.ddl))
    table.append(rows((1, "2024-01-01", "a"), (2, "2024-01-01", "b")))
    with pytest.raises(Exception, match="task lost"):
        table.update_where(col("id") == 2, {"note": raise_error("task lost")})
    assert collect_sorted_tuples(table.read(), "note") == [("a",), ("b",)]


def test_replace_window_preserves_outside_rows_and_clears_emptied_partition(
    monthly, rows
):
    march_files = files(monthly, 202403)
    replacement_df = rows((5, "2024-01-15", "inside"), (6, "2024-03-01", "outside"))
    for _ in range(2):
        monthly.replace_window(
            TimeWindow.between("2024-01-15", "2024-03-01"), replacement_df
        )
        assert ids(monthly) == [1, 4, 5]
    assert files(monthly, 202403) == march_files


def test_cleared_partition_can_be_repopulated_and_cleared_again(monthly, rows):
    february_window = TimeWindow.between("2024-02-01", "2024-03-01")
    monthly.replace_window(february_window, rows())
    monthly.append(rows((7, "2024-02-07", "back")))
    assert ids(monthly) == [1, 2, 4, 7]
    monthly.replace_window(february_window, rows((8, "2024-02-08", "instead")))
    assert ids(monthly) == [1, 2, 4, 8]
    monthly.replace_window(february_window, rows())
    assert ids(monthly) == [1, 2, 4]


def test_replace_window_populates_empty_partition_directory(monthly, rows):
    (monthly.folder / "play_month=202404").create()
    monthly.replace_window(
        TimeWindow.between("2024-04-01", None), rows((5, "2024-04-02", "e"))
    )
    assert ids(monthly) == [1, 2, 3, 4, 5]


def test_replace_days_does_not_rewrite_intervening_months(monthly, rows):
    february_files = files(monthly, 202402)
    monthly.replace_days(
        [date(2024, 1, 20), date(2024, 4, 2)], rows((5, "2024-04-02", "new month"))
    )
    assert ids(monthly) == [1, 3, 4, 5]
    assert files(monthly, 202402) == february_files


def test_replacing_one_day_does_not_rewrite_other_partitions(monthly, rows):
    other_files = files(monthly) - files(monthly, day=20240120)
    monthly.replace_window(
        TimeWindow.between("2024-01-20", "2024-01-21"),
        rows((5, "2024-01-20 23:00", "e")),
    )
    assert ids(monthly) == [1, 3, 4, 5]
    assert files(monthly) - files(monthly, day=20240120) == other_files


def test_replacing_partial_day_preserves_other_rows_in_partition(monthly, rows):
    hour_window = TimeWindow.between("2024-01-20 06:00", "2024-01-20 07:00")
    monthly.replace_window(hour_window, rows((5, "2024-01-20 06:30", "e")))
    assert ids(monthly) == [1, 2, 3, 4, 5]


def test_batch_is_not_cached_or_left_in_staging(spark, monthly, rows, monkeypatch):
    monkeypatch.setattr(
        type(rows()), "persist", Mock(side_effect=AssertionError("cached"))
    )
    monthly.append(rows((5, "2024-01-05", "e")))
    with pytest.raises(ConstraintViolation):
        monthly.append(rows((None, "2024-01-05", "f")))
    assert (monthly.folder / "_staging").children() == []


def test_next_writer_recovers_interrupted_partition_swap(monthly, monkeypatch):
    def delete_partition_files_and_fail(*_):
        for file in files(monthly, day=20240101):
            file.unlink()
        raise OSError("application lost")

    monthly.append(monthly.read().filter("id = 1").withColumn("id", lit(5)))
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="application lost"
    ):
        patched.setattr(StagedWrite, "swap", delete_partition_files_and_fail)
        monthly.delete_where(col("id").isin(1, 3))
    reopened_table = MonthlyTable(monthly.folder, SPEC)
    with pytest.raises(UnfinishedCommit):
        reopened_table.read()
    reopened_table.delete_where(col("id") == 4)
    assert ids(reopened_table) == [2, 5]


def test_retry_completes_interrupted_append_without_duplicates(
    monthly, rows, monkeypatch
):
    batch_df = rows((5, "2024-01-01", "e"), (6, "2024-02-01", "f"))
    original_move = Folder.move_data_into

    def fail_on_february_partition(source, target):
        if source.name == "play_month=202402":
            raise OSError("application lost")
        original_move(source, target)

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="application lost"
    ):
        patched.setattr(Folder, "move_data_into", fail_on_february_partition)
        monthly.insert_new(batch_df)
    monthly.insert_new(batch_df)
    assert ids(monthly) == [1, 2, 3, 4, 5, 6]


def test_compaction_merges_partition_files_idempotently_and_preserves_rows(
    monthly, rows
):
    monthly.append(rows((5, "2024-01-20", "e"), (6, "2024-02-01", "f")))
    rows_before = collect_sorted_tuples(monthly.read())
    other_files = files(monthly) - files(monthly, day=20240120)
    monthly.compact(TimeWindow.between("2024-01-01", "2024-02-01"))
    (compacted_file,) = files(monthly, day=20240120)
    monthly.compact(TimeWindow.between("2024-01-01", "2024-02-01"))
    assert collect_sorted_tuples(monthly.read()) == rows_before and files(monthly) == {
        compacted_file,
        *other_files,
    }


def test_ledger_assigns_consecutive_sequence_numbers(folder):
    ledger = Ledger(folder)
    for seq_num in range(1, 20):
        assert ledger.last() == seq_num - 1 and f"load-{seq_num}" not in ledger
        assert ledger.add(f"load-{seq_num}") == seq_num
    assert all(f"load-{seq_num}" in Ledger(folder) for seq_num in range(1, 20))


def test_deletes_rewrite_only_partitions_with_matching_rows(spark, monthly):
    march_files = files(monthly, 202403)
    monthly.delete_where(col("note") == "a")
    assert ids(monthly) == [2, 3, 4]
    monthly.delete_listed(
        col("id"), create_local_df(spark, [(3,), (3,), (None,), (99,)], "id int")
    )
    assert ids(monthly) == [2, 4]
    assert files(monthly, 202403) == march_files


def test_update_evaluates_assignments_against_original_values(monthly):
    monthly.update_where(
        col("id") == 1, {"id": lit(10), "note": col("id").cast("string")}
    )
    assert collect_sorted_tuples(monthly.read(), "id", "note") == [
        (2, None),
        (3, "c"),
        (4, "d"),
        (10, "1"),
    ]


def test_replace_groups_matches_null_keys(spark, monthly, rows):
    monthly.replace_groups(
        create_local_df(spark, [(None,), ("c",)], "note string"),
        rows((5, "2024-01-05", None)),
    )
    assert ids(monthly) == [1, 4, 5]


def test_replace_all_with_empty_df_truncates_table(monthly, rows):
    monthly.replace_all(rows())
    assert monthly.is_empty()


def test_put_is_idempotent_and_overwrites_uncommitted_batch(folder, rows):
    table = BatchTable(folder, SPEC)
    rows((9, "2024-01-01", "left by a crash")).write.parquet(f"{folder.path}/batch=z")
    for batch_name, key in [("z", 1), ("a-1", 2), ("z", 3)]:
        table.put(batch_name, rows((key, "2024-01-01", None)))
    assert [table.batches.name(seq_num) for seq_num in (1, 2, 3)] == ["z", "a-1", None]
    assert ids(table) == [1, 2]
    with pytest.raises(ValueError, match="batch name"):
        table.put("../up", rows())


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_dirs(spark):
    unscoped_dir = create_scratch_dir(spark, "before")
    with scratch_scope():
        outer_dir = create_scratch_dir(spark, "outer")
        with scratch_scope():
            inner_dir = create_scratch_dir(spark, "inner")
        assert outer_dir.exists() and not inner_dir.exists()
    assert unscoped_dir.exists() and not outer_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    no_checkpoint_attrs = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(Mock(**no_checkpoint_attrs, **{"sparkContext.master": master}))
