"""Tests that streaming matches batch output regardless of batching, ordering or interruptions."""

import random
import shutil

import pytest

from tests import awkward
from tests.example import make_response, make_use_request
from tests.support import make_df
from wardstone.sources.store import TableStore, StoredTable
from wardstone.streaming.merges import EvidenceLog


def split_into_three_batches(name):
    rows = random.Random(name).sample(awkward.TABLES[name], k=len(awkward.TABLES[name]))
    return [rows[start::3] for start in range(3)]


def test_evidence_merge_is_write_only_and_idempotent_after_compaction(
    spark, output, monkeypatch
):
    log = EvidenceLog(TableStore(spark, output))

    def merge_batch(batch_id):
        replies = [
            make_response(2 * batch_id + i, {"request_id": "e"}) for i in range(2)
        ]
        with monkeypatch.context() as patch:
            patch.delattr(StoredTable, "read")
            log.merge(make_df(spark, replies, "recorded_responses"), batch_id)

    for batch_id in range(3):
        merge_batch(batch_id)
    log.compact()
    merge_batch(2)
    assert [(row.log_id, row.times_logged) for row in log.read().collect()] == [(5, 6)]
    assert log.evidence.read().count() == 2
