"""Test stored tables and scratch directories, including interrupted writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import get_part_file_mtimes
from tests.comparison import assert_same_rows
from tests.stops import InjectedFailure, stop_at_write
from tillbook import schemas, scratch
from tillbook.filesystem import Folder
from tillbook.sources.store import Partitioned, PartitionPatch


def test_unwritten_collection_is_empty(store):
    assert store.sales.version == 0
    assert store.sales.read().schema == schemas.SALE_DOCUMENT
    assert store.sales.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        store.table("unknown").read()


def test_table_can_be_replaced_with_rows_derived_from_itself(spark, store):
    table = store.table("numbers")
    table.append(spark.range(2))
    for _ in range(3):
        table.replace(table.read().select((F.col("id") + 10).alias("id")))
    table.append(spark.range(1))
    assert_same_rows(table.read(), [(30,), (31,), (0,)])
    assert table.version == 4
    assert len(list(Path(table.path).glob("*/"))) == 2


def test_failed_replace_leaves_table_unchanged(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(100).select(
                F.when(F.col("id") < 99, 1).otherwise(F.raise_error("broken row"))
            )
        )
    assert_same_rows(table.read(), [(0,), (1,)])


def test_append_does_not_commit_stale_output_from_interrupted_append(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(1))
    stale_task_dir = f"{table.path}/rows-0/_temporary/0/task_202401010000_0000_m_000000"
    spark.range(1, 2).write.parquet(stale_task_dir)
    table.append(spark.range(1, 2))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_rows_state_and_ledger_commit_atomically(spark, store):
    table = store.incremental_table("totals")
    table.rebuild(
        spark.range(1), absorbed=spark.range(10, 11), state=spark.range(20, 21)
    )
    with stop_at_write(1), pytest.raises(InjectedFailure):
        table.advance(
            spark.range(1, 2), absorbed=spark.range(11, 12), state=spark.range(21, 22)
        )
    assert [df.collect() for df in (table.read(), table.ledger(), table.state())] == [
        [(0,)],
        [(10,)],
        [(20,)],
    ]

    table.advance(
        spark.range(2, 3), absorbed=spark.range(12, 13), state=spark.range(22, 23)
    )
    assert_same_rows(table.ledger(), [(10,), (12,)])
    table.replace(spark.range(3))
    assert not table.is_built
    with pytest.raises(RuntimeError, match="build it"):
        table.ledger()


def test_ledger_compaction_preserves_all_keys_without_rewriting_base(spark, store):
    table = store.incremental_table("totals")
    table.rebuild(spark.range(1), absorbed=spark.range(1))
    base_mtimes = get_part_file_mtimes(f"{table.path}/ledger-0")
    for key in range(1, 7):
        table.advance(spark.range(1), absorbed=spark.range(key, key + 1))
    assert_same_rows(table.ledger(), spark.range(7))
    assert base_mtimes.items() < get_part_file_mtimes(table.path).items()
    assert len(list(Path(table.path).glob("ledger-*/*/"))) == 4


def test_patch_updates_adds_and_clears_partitions_atomically(spark, store):
    table = store.table("numbers")
    table.replace(Partitioned(spark.range(6), "int(id / 2)"))
    unpatched_mtimes = get_part_file_mtimes(f"{table.path}/rows-0/_partition=2")
    with stop_at_write(1), pytest.raises(InjectedFailure):
        table.replace(PartitionPatch(spark.range(0, 9, 8), [0, 4]))
    assert_same_rows(table.read(), spark.range(6))

    table.replace(PartitionPatch(spark.range(1, 3), [0, 1]))
    table.replace(PartitionPatch(spark.range(3, 7, 3), [0, 1, 3, 4]))
    assert_same_rows(table.read(), spark.range(3, 7))
    table.append(spark.range(3))
    assert_same_rows(table.read(), spark.range(7))
    assert (
        unpatched_mtimes
        and unpatched_mtimes.items() < get_part_file_mtimes(table.path).items()
    )
    with pytest.raises(ValueError, match="outside its partitions"):
        table.replace(PartitionPatch(spark.range(4), [0]))


def test_marker_is_overwritten_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.trial.link./shop", tmp_path.as_uri()
    )
    folder = Folder(spark, "viewfs://trial/shop")
    for text in ("first", "second"):
        folder.write_marker("_COMMIT", text)
        assert folder.read_marker("_COMMIT") == text


def test_read_marker_returns_none_if_deleted_during_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Folder, "exists", Mock(side_effect=[True, False]))
    assert Folder(spark, tmp_path).read_marker("_COMMIT") is None


def test_scratch_dirs_are_unique_and_under_shared_root(spark):
    first = scratch.create_scratch_dir(spark, "trial")
    second = scratch.create_scratch_dir(spark, "trial")
    assert first != second and first.startswith(scratch.get_shared_root(spark))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert scratch.get_shared_root(mock_spark) == "hdfs:///shared"
