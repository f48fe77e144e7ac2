"""Tests that TableStore commits tables atomically without deleting existing files."""

import pytest
from pyspark.errors import PySparkException

from chronoledger.sources.store import TableStore, collect_partitions
from tests.support.comparing import values

TENS_PARTITION_SPEC = {"tens": "id DIV 10"}


def test_failed_write_commits_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path)).publish({"a": spark.range(2)})
    failing_df = spark.range(1).selectExpr("id + 1 DIV id AS id")
    with pytest.raises(PySparkException):
        store.publish({"a": spark.range(5), "b": failing_df})
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert reader.tables == ["a"]
        assert values(reader.read("a"), "id") == [0, 1]


def test_replace_overwrites_drops_appends_to_or_preserves_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.update() as txn:
        txn.replace("t", spark.range(0, 40, 10), TENS_PARTITION_SPEC)
    untouched_folders = store.folders("t")["tens=3"]
    with store.update() as txn:
        stale_partitions = collect_partitions(
            spark.range(0, 20, 10), TENS_PARTITION_SPEC
        )
        txn.replace("t", spark.range(1, 22, 20), TENS_PARTITION_SPEC, stale_partitions)
    assert values(store.read("t"), "id") == [1, 20, 21, 30]
    assert values(store.read("t", ["tens=2"]), "id") == [20, 21]
    assert store.read("t", []).isEmpty()
    assert store.folders("t")["tens=3"] == untouched_folders


def test_earlier_versions_stay_readable_and_are_listed_as_unused(spark, tmp_path):
    store = TableStore(spark, str(tmp_path)).publish({"t": spark.range(1)})
    (first_folder,) = store.folders("t")[""]
    store.publish({"t": spark.range(5, 6)})
    assert values(store.read("t"), "id") == [5]
    assert values(TableStore(spark, str(tmp_path), version=1).read("t"), "id") == [0]
    assert store.unused_folders() == [f"{tmp_path}/{first_folder}"]


def test_batch_id_is_committed_with_tables(spark, tmp_path):
    with TableStore(spark, str(tmp_path)).update(batch=3) as txn:
        txn.append("t", spark.range(1))
    reopened = TableStore(spark, str(tmp_path)).publish({"other": spark.range(1)})
    assert reopened.has_applied(3)
    assert not reopened.has_applied(4)


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    stale_store = TableStore(spark, str(tmp_path))
    TableStore(spark, str(tmp_path)).publish({"t": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_store.publish({"t": spark.range(9)})
    assert TableStore(spark, str(tmp_path)).read("t").count() == 1


def test_prevents_path_traversal_in_table_names(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "root")).publish({"../up": spark.range(1)})
    assert store.read("../up").count() == 1
    assert [entry.name for entry in tmp_path.iterdir()] == ["root"]


def test_append_rejects_incompatible_schema(spark):
    store = TableStore(spark).publish({"t": spark.range(1)})
    with pytest.raises(TypeError, match="change the type"), store.update() as txn:
        txn.append("t", spark.range(1).selectExpr("double(id) AS id"))
    assert values(store.read("t"), "id") == [0]
