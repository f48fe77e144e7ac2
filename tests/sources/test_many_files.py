"""Tests for listing and reading raw files in Spark tasks. The malformed contents are synthetic."""

import pytest

from chronoledger.sources import many_files
from chronoledger.sources.files import TemporaryFolder
from chronoledger.sources.json_logs import count_raw_files, read_raw_files
from chronoledger.sources.many_files import ParallelFileReader
from tests.support.comparing import assert_same_rows, values

FILES = {
    "cards/1.json": b"{}",
    "cards/2.json": b"",
    "cards/3.json.gz": b"\xff{",
    "cards/_SUCCESS": b"x",
    "cards/.hidden": b"x",
    "cards/4.json._COPYING_": b"x",
    "odd [1] 100%/5 +é.json": b"[]",
}


@pytest.fixture
def root(tmp_path):
    root = tmp_path / "raw 1%20é"
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_file_listing_is_not_held_on_driver(spark, root, monkeypatch):
    monkeypatch.setattr(many_files, "NAMES_PER_BATCH", 2)
    monkeypatch.setattr(many_files, "BYTES_PER_BATCH", 1)
    files = read_raw_files(spark, root, numbered=True)
    assert files.inputFiles() == []
    assert values(files, "seq", "body") == [(1, "{}"), (2, ""), (3, "�{"), (5, "[]")]


def test_spark_reader_fallback_returns_same_files(spark, root, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.raw.link./mounted", tmp_path.as_uri())
    remote_root = root.replace(str(tmp_path), "viewfs://raw/mounted")
    assert ParallelFileReader.under(spark, remote_root) is None
    assert_same_rows(read_raw_files(spark, remote_root), read_raw_files(spark, root))
    assert count_raw_files(spark, remote_root) == count_raw_files(spark, root) == 5


def test_missing_folder_raises_and_empty_folder_list_returns_no_files(spark, root):
    with pytest.raises(FileNotFoundError):
        read_raw_files(spark, root, ["cards", "loans"])
    assert read_raw_files(spark, root, []).count() == 0


def test_removing_temporary_folder_preserves_symlink_targets(spark, root, tmp_path):
    folder = TemporaryFolder(spark, str(tmp_path))
    (tmp_path / folder.path / "link").symlink_to(root)
    folder.remove()
    assert not folder.has()
    assert all((tmp_path / root / name).exists() for name in FILES)
