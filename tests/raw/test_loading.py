"""Test validation, ingestion and archiving of raw files. Malformed bodies are synthetic."""

import pytest

from chronoledger.changelog import ChangeLog
from chronoledger.domains import CARDS
from chronoledger.operators.replay import current_state
from chronoledger.raw import archive
from chronoledger.raw.ingest import ingest_files
from chronoledger.raw.validation import RejectedFilesError, raw_file_quarantine
from chronoledger.sources.store import TableStore, StoreTransaction
from tests.support.building import frame, ms, make_raw_file, write_tables
from tests.support.comparing import assert_same_rows, values

FILES = [
    make_raw_file(
        {
            "id": "c",
            "op": "c",
            "ts": 1,
            "data": {"card_id": "k", "tier": [1], "note": None},
        }
    ),
    make_raw_file('{"id": "c",\r\n'),
    make_raw_file(
        {"id": "c", "op": "u", "ts": 2, "set": {"credit_used": 5}},
        landed=ms("2024-02-01"),
    ),
    make_raw_file({"id": "c", "op": "u", "ts": 3, "set": {"credit_used": "6"}}),
    make_raw_file(None, folder=""),
    make_raw_file("", folder="a/b*"),
]


def test_overlapping_batches_ingest_each_file_once(spark):
    store = TableStore(spark)
    ingest_files(frame(spark, "log_files", FILES[:2]), store)
    ingest_files(frame(spark, "log_files", FILES[:4]), store)
    cards_df = store.read("cards")
    assert values(cards_df, "seq", "extras") == [
        (1, '{"note":null,"tier":[1]}'),
        (3, "{}"),
    ]
    assert values(store.read("quarantine"), "reason", "field_name", "body") == [
        ("bad_type", "credit_used", FILES[3]["body"]),
        ("malformed", None, FILES[1]["body"]),
    ]
    assert values(
        current_state(ChangeLog(CARDS, cards_df)), "card_id", "credit_used"
    ) == [("k", 5)]


def test_strict_validation_publishes_only_if_all_files_are_valid(spark, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(RejectedFilesError):
        raw_file_quarantine(
            spark, write_tables(tmp_path, {"log_files": FILES}), str(output_dir), True
        )
    assert not output_dir.exists()
    valid_input_dir = write_tables(tmp_path / "good", {"log_files": FILES[:1]})
    assert raw_file_quarantine(
        spark, valid_input_dir, str(output_dir), strict=True
    ).isEmpty()


def test_archive_verifies_writes_and_resumes_without_duplicates(spark, monkeypatch):
    store = TableStore(spark)
    files_df = frame(spark, "log_files", FILES)
    archive.archive_files(files_df.where("seq <= 2"), store)
    original_written = StoreTransaction.written
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differs"):
        patch.setattr(
            StoreTransaction,
            "written",
            lambda *args: original_written(*args).fillna("", ["body"]),
        )
        archive.archive_files(files_df, store)
    archive.archive_files(files_df, store)
    assert_same_rows(store.read("archive"), files_df)
    assert "source=cards/month=2024-02-01" in store.folders("archive")
