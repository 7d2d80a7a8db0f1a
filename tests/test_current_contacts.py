"""The keyed contact table, whatever the order of arrival."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from inloom.streaming.current_contacts import CurrentContacts

ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def _messages() -> list[tuple]:
    """Made-up changes: settings, deletions, unusable values, equal times, and keys that name nobody."""
    rng, rows = random.Random(4), []
    for k in range(120):
        key = rng.choice([b"a", b"b", b"B", b"c", b"raw", None])
        value = rng.choice([b"n%d;x\ny;;e" % k, b"n%d;x;p;e" % k, None, b"\xffa;b;c;d", b"three;fields;only"])
        rows.append((key, value, "t", k % 2, k, dt.datetime(2026, 3, 1, 0, rng.randrange(40), tzinfo=dt.timezone.utc)))
    return rows


@pytest.mark.parametrize("seed, size", [(0, 120), (1, 25), (2, 40)])
def test_arrival_order_and_batches_do_not_matter(spark, scratch_dir, seed, size):
    rows, want, refused = _messages(), {}, set()
    for key, value, topic, partition, offset, time in sorted(rows, key=lambda r: (r[5], r[2], r[3], r[4])):
        if key in (None, b"raw"):
            continue
        fields = value and value.split(b";")
        if value is None:
            want.pop(key, None)
        elif len(fields) == 4 and b"\xff" not in value:
            want[key] = (*[f.decode().replace("\n", " ") for f in fields], topic, partition, offset)
        else:
            refused.add(offset)
    arriving = random.Random(seed).sample(rows, len(rows)) + rows[:9]  # and some redelivered
    contacts = CurrentContacts(scratch_dir, snapshot_every=2)
    for batch_id, start in enumerate(range(0, len(arriving), size)):
        batch = spark.createDataFrame([tuple(bytearray(x) if isinstance(x, bytes) else x for x in r) for r in arriving[start : start + size]], ENVELOPE)
        contacts(batch, batch_id)
        if batch_id == 1:
            contacts(batch, batch_id)  # tried again after its snapshot was written
    assert {bytes(r.key): tuple(r)[1:8] for r in contacts.table(spark).collect()} == want
    assert {r.offset for r in contacts.refused(spark).collect()} == refused
