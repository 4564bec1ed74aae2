"""Tests for exactly-once streaming ingestion of a workbook directory, using synthetic files and injected faults."""

import os
from pathlib import Path

import pytest
from schoolmark.sources.ledger import Ledger
from schoolmark.streaming.intake import InboxIntakeStream
from tests.helpers import rows_of


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in 100% box"
    (folder / "late").mkdir(parents=True)
    return folder


def run_stream_to_completion(spark, inbox):
    job = InboxIntakeStream(spark, str(inbox), str(inbox.parent / "job"))
    job.start().awaitTermination()
    return job


def taken(job):
    file_statuses = rows_of(
        job.workbooks().verdicts(), "file_id", "file_path", "file_status"
    )
    return [
        (file_id, os.path.basename(path), status)
        for file_id, path, status in file_statuses
    ]


def test_ledger_reuses_index_of_truncated_entry(tmp_path):
    ledger = Ledger(f"file:{tmp_path}/ledger")
    assert ledger.count() == 0
    ledger.write(0, ["é"])
    Path(tmp_path, "ledger", "1.json").write_text('["cut o')

    assert ledger.count() == 1
    ledger.write(1, [])
    assert [ledger.read(index) for index in range(ledger.count())] == [["é"], []]
