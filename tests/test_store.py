from pathlib import Path
from urllib.parse import urlparse

import pytest

from clickloom.plans import tables
from clickloom.sources import compaction
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from tests.compare import collect_sorted


def numbers(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", "CAST(id % 2 AS INT) AS parity"
    )


def test_readers_have_snapshot_isolation(spark, tmp_path):
    store = Store(spark, tmp_path)
    snapshot_df = store.replace("numbers", numbers(spark, 0, 2))
    with store.transaction():
        store.replace("numbers", snapshot_df.union(numbers(spark, 2, 3)))
        assert store.read("numbers").count() == 3
        assert Store(spark, tmp_path).read("numbers").count() == 2
    assert Store(spark, tmp_path).read("numbers").count() == 3
    assert snapshot_df.count() == 2


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.append("numbers", numbers(spark, 0, 2))
        store.progress["note"] = "half done"
        raise ZeroDivisionError
    for reader in (store, Store(spark, tmp_path)):
        assert reader.names == [] and reader.progress == {}
    assert len(store.unused_folders()) == 1


def test_conflicting_write_fails_without_overwriting_first_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.append("numbers", numbers(spark, 0, 1))
    with pytest.raises(FileExistsError):
        second_writer.append("numbers", numbers(spark, 1, 2))
    assert collect_sorted(Store(spark, tmp_path).read("numbers")) == [(0, 0)]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    store.append("numbers", numbers(spark, 0, 4), partition_by="parity")
    even_folders = store.folders("numbers", [0])
    odd_folders = store.folders("numbers", [1])
    store.replace_partitions("numbers", numbers(spark, 7, 8), [1])
    assert collect_sorted(store.read("numbers"), "id") == [(0,), (2,), (7,)]
    assert store.unused_folders() == odd_folders
    store.replace_partitions("numbers", numbers(spark, 0, 0), [1])
    assert store.folders("numbers") == even_folders


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append("numbers", numbers(spark, 0, 4), partition_by="parity")
    store.append("numbers", numbers(spark, 5, 6))
    tables.compact_table(spark, tmp_path, "numbers")

    compacted_store = Store(spark, tmp_path)
    assert collect_sorted(compacted_store.read("numbers")) == collect_sorted(
        store.read("numbers")
    )
    assert compacted_store.folders("numbers", [0]) == store.folders("numbers", [0])
    assert len(compacted_store.folders("numbers", [1])) == 1


def test_list_folders_includes_referencing_table(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("numbers", numbers(spark, 0, 1))
    [old_folder] = store.folders("numbers")
    store.replace("numbers", numbers(spark, 0, 2))
    assert collect_sorted(tables.list_folders(spark, tmp_path)) == [
        (None, old_folder),
        ("numbers", *store.folders("numbers")),
    ]


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    outer_df = materialize(numbers(spark, 0, 2))
    with temporary_tables(spark):
        temp_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert temp_file.exists()
    assert not temp_file.exists()
    assert outer_df.count() == 2


def test_compaction_uses_target_file_size_and_is_idempotent(spark, tmp_path):
    store = Store(spark, tmp_path)
    df = spark.range(0, 40_000, numPartitions=12).selectExpr(
        "int(id % 400 = 0) AS rare", "xxhash64(id) AS id"
    )
    store.append("numbers", df, partition_by="rare", rebalance=False)
    compaction.compact(store, "numbers", file_bytes=100_000)
    file_stats = compaction.get_partition_file_stats(store, "numbers")
    folders = store.folders("numbers")
    assert file_stats["1"][0] == 1 and 1 < file_stats["0"][0] <= 4
    assert collect_sorted(store.read("numbers")) == collect_sorted(df)
    compaction.compact(store, "numbers", file_bytes=100_000)
    assert store.folders("numbers") == folders


def test_next_job_finalizes_export_committed_before_crash(spark, tmp_path, monkeypatch):
    Store(spark, tmp_path).export("numbers", numbers(spark, 0, 1))
    with monkeypatch.context() as patch:
        patch.setattr(Store, "_put_exports_in_place", lambda *_: None)
        Store(spark, tmp_path).export("numbers", numbers(spark, 0, 3))
    store = Store(spark, tmp_path)
    assert store.read("numbers").count() == 3
    store.drop("other")
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3
    assert len(store.unused_folders()) == 1
