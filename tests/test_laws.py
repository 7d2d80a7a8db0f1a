"""Laws the jobs promise, checked on the test tables and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from inloom.plans import contacts, loads, offsets


def _dirs():
    root = os.environ.get("TEST_DATA_DIR", "")
    return [d for d in (f"{root}/sf0.01", f"{root}/odd") if os.path.isdir(d)]


@pytest.fixture(params=_dirs(), ids=lambda d: os.path.basename(d))
def data_dir(request):
    return request.param


def test_audit_counts_add_up(spark, data_dir):
    for r in offsets.ingest_audit_counts(spark, data_dir).collect():
        assert r.read_rows == r.skipped + r.taken + r.left_rows
        assert r.taken == r.accepted + r.rejected and r.taken <= 20


def test_positions_never_move_back(spark, data_dir):
    rows = offsets.offset_high_water(spark, data_dir).collect()
    assert rows and all(r.new_position >= r.old_position for r in rows)


def test_capped_take_per_partition(spark, data_dir):
    counts = offsets.capped_batch_take(spark, data_dir).groupBy("topic", "partition").count().collect()
    assert all(r["count"] <= 20 for r in counts)


def test_encode_round_trips(spark, data_dir):
    enc = contacts.utf8_payload_encode(spark, data_dir)
    ser = contacts.record_serialize(spark, data_dir)
    back = enc.select("id", F.col("value").cast("string").alias("line"))
    assert back.exceptAll(ser).count() == 0 and ser.exceptAll(back).count() == 0


def test_surrogate_ids_consecutive(spark, data_dir):
    ids = sorted(r.id for r in loads.surrogate_id_assign(spark, data_dir).collect())
    assert ids == list(range(ids[0], ids[0] + len(ids)))
