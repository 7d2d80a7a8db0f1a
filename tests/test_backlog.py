"""Backlog drain schedule against a direct simulation of repeated capped runs."""

from __future__ import annotations

from collections import Counter

from inloom.operators.backlog import drain_schedule
from inloom.sources.tables import read_table

ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
PROGRESS = "group_id string, topic string, partition int, last_offset bigint, updated_at timestamp_ntz"


def simulate(messages, progress, group="kafka_connection", cap=20):
    start = {}
    for g, t, p, last in progress:
        if g == group:
            start[(t, p)] = max(start.get((t, p), -1), last)
    parts = {}
    for t, p, o in messages:
        parts.setdefault((t, p), []).append(o)
    out = []
    for key, offs in parts.items():
        pos = start.get(key, -1)
        rows = sorted(o for o in offs if o > pos)
        run = 0
        while rows:
            run += 1
            take = rows[:cap]
            out += [(key[0], key[1], o, run) for o in take]
            pos = max(take)
            rows = [o for o in rows[cap:] if o > pos]
    return Counter(out)


def test_small_backlog_with_copies(spark):
    # Offsets 0..29 of partition 0 with copies of 4 and of 19 (at a run boundary), gaps in partition 1.
    offs = [(0, o) for o in range(30)] + [(0, 4), (0, 19), (0, 19)] + [(1, o) for o in range(5, 200, 7)]
    msgs = spark.createDataFrame([(None, b"x", "t", p, o, None) for p, o in offs], ENVELOPE)
    prog = spark.createDataFrame([("kafka_connection", "t", 1, 40, None)], PROGRESS)
    want = simulate([("t", p, o) for p, o in offs], [("kafka_connection", "t", 1, 40)], cap=3)
    for chunk in (1 << 20, 4, 1):
        got = Counter(tuple(r) for r in drain_schedule(msgs, prog, cap=3, chunk_offsets=chunk).collect())
        assert got == want, chunk


def test_drain_of_topic_table(spark, sf_dir):
    msgs, prog = read_table(spark, sf_dir, "topic_messages"), read_table(spark, sf_dir, "consumer_progress")
    want = simulate(
        [(r.topic, r.partition, r.offset) for r in msgs.select("topic", "partition", "offset").collect()],
        [(r.group_id, r.topic, r.partition, r.last_offset) for r in prog.collect()],
    )
    got = Counter(tuple(r) for r in drain_schedule(msgs, prog, chunk_offsets=1000).collect())
    assert got == want
    per_run = Counter((t, p, r) for (t, p, _, r), n in got.items() for _ in range(n))
    assert max(per_run.values()) <= 20
