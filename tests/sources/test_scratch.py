"""Tests for scratch tables stored in the shared checkpoint directory."""

from os.path import exists
from types import SimpleNamespace
from urllib.parse import urlparse

from chronoledger.concurrency import in_parallel
from chronoledger.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_scratch_root,
)


def test_materialized_rows_are_read_from_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    root = get_scratch_root(spark)
    assert df.count() == 3
    assert all(
        urlparse(file).path.startswith(urlparse(root).path) for file in df.inputFiles()
    )


def test_scope_removes_only_its_own_folders_across_threads(spark):
    outer_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            scratch_folder(spark),
            *in_parallel(spark, scratch_folder, [spark]),
        ]
    folders = [outer_folder, *scoped_folders, scratch_folder(spark)]
    assert [exists(urlparse(folder).path) for folder in folders] == [
        True,
        False,
        False,
        True,
    ]


def test_falls_back_to_warehouse_only_when_checkpoint_dir_is_unset():
    fake_spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    assert get_scratch_root(fake_spark) == "hdfs:///warehouse/chronoledger-scratch"
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///checkpoints"
    assert get_scratch_root(fake_spark) == "hdfs:///checkpoints"
