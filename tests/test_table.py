"""Tests for atomic and idempotent table writes."""

from datetime import date
from pathlib import Path

import pytest

from ratetide.sources import table as table_module
from ratetide.sources.files import HadoopFileSystem
from ratetide.sources.snapshots import SnapshotTable
from ratetide.sources.table import ConcurrentWriteError, Table
from tests.support import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "notes"),
        "id bigint, note string",
        ["id"],
        grows_along="id",
    )


@pytest.fixture
def notes(spark):
    def make_notes(note, *ids):
        return spark.sql("SELECT explode(?) AS id, ? AS note", [list(ids), note])

    return make_notes


def test_new_table_is_empty(table):
    assert table.is_new()
    assert table.read().columns == ["id", "note"]
    assert table.read().isEmpty()


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_insert_absent_preserves_existing_rows(
    table, notes, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(table_module, "BROADCAST_KEYS", broadcast_keys)
    table.insert_absent(notes("old", 1, 3))
    assert_rows_equal(table.insert_absent(notes("new", 2, 3)), [(2, "new")])
    assert_rows_equal(table.read(), [(1, "old"), (2, "new"), (3, "old")])


def test_reads_have_snapshot_isolation(table, notes):
    table.append(notes("old", 1))
    snapshot_df = table.read()
    table.upsert(notes("new", 1, 2))
    table.compact()
    assert_rows_equal(snapshot_df, [(1, "old")])
    assert_rows_equal(table.read(), [(1, "new"), (2, "new")])


def test_failed_validation_rolls_back_write(table, notes):
    def reject_rows(staged_df):
        raise ValueError(f"{staged_df.count()} rows refused")

    with pytest.raises(ValueError, match="2 rows refused"):
        table.insert_absent(notes("bad", 1, 2), check=reject_rows)
    assert table.is_new()
    assert list(Path(table.path).iterdir()) == []


def test_tagged_write_is_idempotent_after_compaction(table, notes):
    table.append(notes("first", 1), tag="stream.1")
    table.append(notes("other", 2))
    table.compact()
    assert_rows_equal(table.append(notes("again", 1), tag="stream.1"), [(1, "first")])
    assert_rows_equal(table.read(), [(1, "first"), (2, "other")])


@pytest.mark.parametrize("bytes_per_piece, folders", [(0, 3), (2**20, 2)])
def test_appends_are_compacted_only_within_rewrite_budget(
    table, notes, monkeypatch, bytes_per_piece, folders
):
    monkeypatch.setattr(table_module, "_WRITES_BETWEEN_SIZE_CHECKS", 2)
    monkeypatch.setattr(table_module, "_REWRITE_BYTES_PER_PIECE", bytes_per_piece)
    for row_id in range(3):
        table.append(notes("added", row_id))
    assert len(table.plain_folders()) == folders
    assert_rows_equal(table.read(), [(row_id, "added") for row_id in range(3)])


def test_upsert_compaction_preserves_incremental_reads(table, notes, monkeypatch):
    monkeypatch.setattr(table_module, "_WRITES_BETWEEN_SIZE_CHECKS", 5)
    monkeypatch.setattr(table_module, "_REWRITE_BYTES_PER_PIECE", 0)
    table.append(notes("base", 1, 2, 3))
    for i in range(5):
        table.upsert(notes(f"update {i}", 1, 10 + i))
    newer_rows = [(1, "update 4"), (13, "update 3"), (14, "update 4")]
    older_rows = [
        (2, "base"),
        (3, "base"),
        (10, "update 0"),
        (11, "update 1"),
        (12, "update 2"),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert table.version() == 7
    assert_rows_equal(table.read(), older_rows + newer_rows)
    assert_rows_equal(table.read_since(4), newer_rows)


def test_adopt_reads_source_in_place_without_modifying_it(
    spark, table, notes, tmp_path
):
    source_path = str(tmp_path / "source")
    notes("old", 1, 2).selectExpr("bigint(id) AS id", "note").write.parquet(source_path)
    table.adopt(source_path)
    table.upsert(notes("new", 2))
    assert_rows_equal(
        spark.read.parquet(*table.plain_folders()), [(1, "old"), (2, "new")]
    )
    assert_rows_equal(spark.read.parquet(source_path), [(1, "old"), (2, "old")])


def test_write_aborts_if_concurrent_writer_commits_first(table, notes):
    with pytest.raises(ConcurrentWriteError):
        table.insert_absent(
            notes("slow", 1), check=lambda _: table.append(notes("fast", 1))
        )
    assert_rows_equal(table.read(), [(1, "fast")])


def test_only_one_writer_commits_in_rename_race(table, notes, monkeypatch):
    original_rename = HadoopFileSystem._rename

    def rename_after_concurrent_write(fs, *args):
        monkeypatch.setattr(HadoopFileSystem, "_rename", original_rename)
        table.insert_absent(notes("fast", 1), tag="fast.1")
        original_rename(fs, *args)

    monkeypatch.setattr(HadoopFileSystem, "_rename", rename_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        table.insert_absent(notes("slow", 1), tag="slow.1")
    assert_rows_equal(table.read(), [(1, "fast")])


def test_cleanup_removes_only_replaced_files_from_current_run(spark, table, notes):
    table.append(notes("earlier run", 1))
    reopened_table = Table(spark, table.path, "id bigint, note string", ["id"])
    reopened_table.append(notes("this run", 2))
    reopened_table.compact()
    assert reopened_table.remove_replaced() == [
        f"{table.path}/commit=00000001/rows=all"
    ]
    commits_with_data = {
        file.parents[1].name for file in Path(table.path).rglob("*.parquet")
    }
    assert commits_with_data == {"commit=00000001", "commit=00000003"}
    assert_rows_equal(table.read_since(1), [(1, "earlier run"), (2, "this run")])
    with pytest.raises(PermissionError):
        HadoopFileSystem(spark, table.path).remove_own(table.path)


def test_snapshot_replace_overwrites_only_given_date_range(spark, tmp_path):
    day1, day2, day3 = (date(2025, 6, day) for day in (1, 2, 3))
    snapshots = SnapshotTable(
        spark, str(tmp_path / "days"), "day date, note string", "day"
    )

    def make_snapshots(note, end_date):
        return spark.sql(
            "SELECT explode(sequence(?, ?)) AS day, ? AS note", [day1, end_date, note]
        )

    snapshots.replace(make_snapshots("old", day3), day1, day3)
    snapshots.replace(make_snapshots("new", day1), day1, day2)
    assert_rows_equal(snapshots.read(day1, day3), [(day1, "new"), (day3, "old")])
    with pytest.raises(LookupError, match="2025-06-04"):
        snapshots.read(day1, date(2025, 6, 4))
