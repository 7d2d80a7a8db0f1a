"""Stream loads on a small made-up topic log: exactly-once rows, restart, landing and reports."""

from __future__ import annotations

import datetime as dt
import os

from inloom.sinks.tables import TargetTable
from inloom.sinks.topic_log import write_envelopes
from inloom.streaming import landing, reports
from inloom.sources.tables import ENVELOPE_SCHEMA

UTC = dt.timezone.utc


def _segments():
    # Made-up contact messages: two partitions, a copy across segments, a late one and bad records.
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    seg = [[], [], []]
    for p in (0, 1):
        for o in range(12):
            value = f"N{p}{o};A {o}\r\nB;P{o};e{o}@example.com".encode()
            ts = t0 + dt.timedelta(minutes=7 * o) - (dt.timedelta(hours=3) if (p, o) == (1, 9) else dt.timedelta())
            seg[o // 4].append((b"raw" if o % 3 else None, value, "t", p, o, ts))
    seg[2].append(seg[0][1])                              # a redelivered copy arriving later
    seg[2].append((None, b"\xffa", "t", 0, 20, t0))       # not UTF-8
    seg[2].append(seg[1].pop(0))                          # a message overtaken by higher offsets
    old = (None, b"Old;A;P;old@example.com", "t", 0, 30, t0 - dt.timedelta(days=10))
    seg[2].append(old)                                    # ten days older than the rest
    seg[2].append((None, b"a;b;c", "t", 1, 20, t0))       # three fields
    return seg


def _write_log(spark, folder):
    for rows in _segments():
        write_envelopes(spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1), folder)


def test_staging_stream_loads_new_files_once(spark, scratch_dir):
    from inloom.sinks.text import append_lines
    from inloom.streaming import staging_stream as ss

    # Made-up staged contact lines; file 2 has a short line that is rejected.
    files = {1: ["Ann;Elm;555;a@example.com", "Bo;Oak;556;b@example.com;x"],
             2: ["Cy;Ash;557;c@example.com", "short;line"],
             3: ["Di;Fir;558;d@example.com"]}

    def stage(fid):
        df = spark.createDataFrame([(i + 1, ln) for i, ln in enumerate(files[fid])], "line_no long, line string")
        append_lines(df, f"{scratch_dir}/staging", order_cols=["line_no"], file_id=fid)

    target = TargetTable(f"{scratch_dir}/wh", "mdm", "contacts")
    load = ss.StagingFileLoad(target, f"{scratch_dir}/state", first_id=10)
    for wave in ((1, 2), (3,)):
        for fid in wave:
            stage(fid)
        stream = ss.read_staging_stream(spark, f"{scratch_dir}/staging", files_per_batch=1)
        ss.run_staging_stream(stream, load, f"{scratch_dir}/ck")
    rows = sorted((r.file_id, r.line_no, r.name, r.id) for r in ss.staged_loaded_rows(spark, load).collect())
    assert [(f, n, name) for f, n, name, _ in rows] == [(1, 1, "Ann"), (1, 2, "Bo"), (2, 1, "Cy"), (3, 1, "Di")]
    assert sorted(r[3] for r in rows) == [11, 12, 13, 14]
    assert target.read(spark).count() == 4
