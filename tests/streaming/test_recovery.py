"""Tests for exactly-once processing when a stream restarts after a failure."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chronoledger.sources.files import Folder
from chronoledger.sources.store import TableStore
from chronoledger.streaming.streams import build_stream_writer
from tests.support.building import make_arrow_table, make_raw_file
from tests.support.comparing import values


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in" / "log_files.parquet"
    folder.mkdir(parents=True)
    for seq in (1, 2):
        file = {**make_raw_file({"id": "c", "ts": seq, "set": {"n": seq}}), "seq": seq}
        pq.write_table(make_arrow_table("log_files", [file]), folder / f"{seq}.parquet")
    return str(folder.parent)


def run(spark, input_dir, output_dir):
    store = TableStore(spark, str(output_dir))
    writer = build_stream_writer("raw_files", input_dir, store, files_per_batch=1)
    writer.trigger(availableNow=True).start().awaitTermination()
    return store


@pytest.mark.parametrize("after_commit", [False, True])
def test_recovers_from_crash_before_or_after_commit(
    spark, inbox, tmp_path, monkeypatch, after_commit
):
    commit = Folder.create

    def crash(*args):
        if after_commit:
            commit(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create", crash)
        run(spark, inbox, tmp_path / "out")
    events = run(spark, inbox, tmp_path / "out").read("events")
    assert values(events, "seq", "set_json") == [(1, '{"n":1}'), (2, '{"n":2}')]


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, inbox, tmp_path):
    with TableStore(spark, str(tmp_path / "out")).update(batch=5):
        pass
    with pytest.raises(StreamingQueryException, match="behind the tables"):
        run(spark, inbox, tmp_path / "out")
