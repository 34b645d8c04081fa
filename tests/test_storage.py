"""Table writes are atomic, and only scratch data is ever deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, upper, when

from songmart.jobs.maintenance import compact_table, superseded_folders
from songmart.operators.frames import create_literal_df
from songmart.storage import yearly
from songmart.storage.files import move_into
from songmart.storage.release import Release
from songmart.storage.scratch import Scratch, resolve_shared_folder
from songmart.storage.table import FOLDERS_PER_MERGE, MAX_PENDING_UPSERTS, Table
from songmart.storage.yearly import YearPartitionedTable
from tests.support.shops import get_file_mtimes, rows_of


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "key int, value string"
    ).coalesce(1)


@pytest.fixture
def breaking(spark):
    """Return a DataFrame whose last partition raises an error, causing a partial write."""
    value = when(col("id") < 3, "half").otherwise(raise_error("stopped"))
    df = spark.range(4, numPartitions=4).select(col("id").cast("int"), value)
    return df.toDF("key", "value")


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs, breaking):
    table = Table(spark, str(tmp_path))
    table.replace(pairs((1, "old")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(breaking, label="second")
    assert rows_of(Table(spark, str(tmp_path)).read()) == [(1, "old")]
    table.replace(pairs((2, "new")), label="second")
    assert rows_of(table.read()) == [(2, "new")]


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(pairs((1, "old")))
    table.replace(snapshot_df.withColumn("value", upper("value")))
    assert (rows_of(snapshot_df), rows_of(table.read())) == ([(1, "old")], [(1, "OLD")])


def test_folders_are_superseded_after_two_full_writes(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.append(pairs((1, "a")))
    table.append(pairs((2, "b")))
    compact_table(spark, table.path)
    assert superseded_folders(spark, table.path).isEmpty()
    assert rows_of(compact_table(spark, table.path)) == [(1, "a"), (2, "b")]
    append_folders = [(f"{tmp_path}/00000{version}.append",) for version in (1, 2)]
    assert rows_of(superseded_folders(spark, table.path)) == append_folders


def test_labelled_write_is_idempotent(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.append(pairs((1, "a")), "batch-0")
    table.append(pairs((2, "b")), "batch-1")
    assert rows_of(table.append(pairs((3, "c")), "batch-1")) == [(2, "b")]
    assert rows_of(table.read()) == [(1, "a"), (2, "b")]
    assert rows_of(table.read(before="batch-1")) == [(1, "a")]
    assert rows_of(table.read(before="batch-0", like=pairs((0, "")))) == []


def test_appends_use_tiered_compaction(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    batch_count = FOLDERS_PER_MERGE**2 + 1
    for batch_id in range(batch_count):
        table.append(pairs((batch_id, "a")), f"batch-{batch_id}")
        assert len(table.current_folders()) < 2 * FOLDERS_PER_MERGE
    assert len(table.current_folders()) == 2
    assert rows_of(table.append(pairs((0, "again")), "batch-7")) == [(7, "a")]
    assert rows_of(table.read()) == [(batch_id, "a") for batch_id in range(batch_count)]
    assert table.read(before=f"batch-{batch_count - 2}").count() == batch_count - 2


def test_upserts_match_null_keys_and_survive_compaction(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), ["key"])
    table.replace(pairs((1, "kept"), (None, "first")))
    for i in range(MAX_PENDING_UPSERTS + 2):
        table.upsert(pairs((None, str(i)), (2, None)))
    assert len(table.current_folders()) < MAX_PENDING_UPSERTS
    assert rows_of(table.read()) == [(None, str(i)), (1, "kept"), (2, None)]
    with pytest.raises(ValueError, match="needs its key"):
        Table(spark, table.path).read()
    assert rows_of(table.read()) == rows_of(compact_table(spark, table.path, ["key"]))
    assert len(table.current_folders()) == 1


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_release_is_resumed_only_under_the_same_label(spark, tmp_path, pairs):
    folder = str(tmp_path)
    Release.begin(spark, folder, "monday").write("t", lambda: pairs((1, "first try")))
    with pytest.raises(FileNotFoundError):
        Release.latest(spark, folder)
    resumed_release = Release.begin(spark, folder, "monday")
    assert rows_of(resumed_release.write("t", lambda: pairs((1, "again")))) == [
        (1, "first try")
    ]
    new_release = Release.begin(spark, folder, "tuesday")
    new_release.write("t", lambda: pairs((1, "newer")))
    new_release.publish()
    assert rows_of(Release.latest(spark, folder).read("t")) == [(1, "newer")]


def test_selected_year_partitions_are_overwritten_safely(
    spark, tmp_path, pairs, breaking
):
    table = YearPartitionedTable(spark, str(tmp_path))
    table.replace(
        pairs((1, "a"), (2, "b"), (3, "c"), (None, "d")).toDF("year", "value")
    )
    original_mtimes = get_file_mtimes(tmp_path / "rows" / "year=3")
    with pytest.raises(Exception, match="stopped"):
        table.replace(breaking.toDF("year", "value"), range(0, 4))
    table.replace(pairs((1, "new")).toDF("year", "value"), range(1, 3))
    assert rows_of(table.read().select("year", "value")) == [
        (None, "d"),
        (1, "new"),
        (3, "c"),
    ]
    assert get_file_mtimes(tmp_path / "rows" / "year=3") == original_mtimes


@pytest.mark.parametrize("moves", [1, 3])
def test_next_write_finishes_interrupted_partition_swap(
    spark, tmp_path, pairs, monkeypatch, moves
):
    table = YearPartitionedTable(spark, str(tmp_path))
    completed_moves = []
    table.replace(pairs((1, "old"), (2, "old"), (3, "old")).toDF("year", "value"))

    def move_or_fail(*args):
        if len(completed_moves) == moves:
            raise OSError("stopped")
        completed_moves.append(move_into(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(yearly, "move_into", move_or_fail)
        table.replace(pairs((1, "new"), (2, "new")).toDF("year", "value"), range(1, 3))
    with pytest.raises(OSError, match="run again"):
        table.read()
    table.replace(pairs((3, "newer")).toDF("year", "value"), range(3, 4))
    assert rows_of(spark.read.parquet(str(tmp_path))) == [
        ("new", 1),
        ("new", 2),
        ("newer", 3),
    ]
    assert superseded_folders(spark, str(tmp_path)).count() == 2


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, pairs):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "not-ours").touch()
    with Scratch(spark) as scratch:
        (scratch_file,) = scratch.keep(pairs((1, "a"))).inputFiles()
        scratch_file = Path(scratch_file.removeprefix("file://"))
        assert scratch_file.exists() and scratch_file.is_relative_to(checkpoint_dir)
    assert not scratch_file.exists() and (checkpoint_dir / "not-ours").exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
