"""Jobs that run again: changed inputs, crashes between steps, and replaced files."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.errors import PySparkException

from inloom.operators import messages as msg
from inloom.operators import offsets as off
from inloom.plans import loads
from inloom.sinks.tables import  TargetTable
from inloom.sinks.text import append_lines
from inloom.sources.tables import ENVELOPE_SCHEMA, read_table

T0 = dt.datetime(2026, 3, 1)
HEADER = "EMPLOYEE_ID,FIRST_NAME,LAST_NAME,EMAIL,PHONE_NUMBER,HIRE_DATE,JOB_ID,SALARY,COMMISSION_PCT,MANAGER_ID,DEPARTMENT_ID"


def _messages(spark, values):
    rows = [(b"raw", v.encode(), "t", 0, k, T0) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_second_run_reads_changed_positions_and_leaves_nothing_cached(spark, scratch_dir):
    messages = _messages(spark, [f"N{k};A;P;E" for k in range(10)])
    progress = f"{scratch_dir}/progress"
    counts = []
    for last in (2, 6):
        spark.createDataFrame([("g", "t", 0, last, T0)], "group_id string, topic string, partition int, last_offset bigint, updated_at timestamp_ntz") \
            .coalesce(1).write.mode("overwrite").parquet(progress)
        counts.append(off.unseen(messages, off.group_positions(spark.read.parquet(progress), "g")).count())
    assert counts == [7, 3]
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == 0


def test_short_records_fail_whatever_is_selected(spark):
    short = _messages(spark, ["Ann;Elm;555;a@example.com", "Ann;Elm"])
    for rows in (msg.fail_on_short(short), msg.arity_report(short)):
        with pytest.raises(PySparkException):
            rows.count()
    with pytest.raises(PySparkException):
        msg.fail_on_short(short).select("email").collect()
    assert [r.accepted for r in msg.arity_report(short, mark=True).orderBy("offset").collect()] == [True, False]


def test_crash_before_files_are_marked_adds_each_line_once(spark, scratch_dir, monkeypatch):
    def stage(file_id, names):
        lines = spark.createDataFrame([(k, f"{n};A;P;E") for k, n in enumerate(names)], "line_no long, line string")
        append_lines(lines, f"{scratch_dir}/staging", order_cols=["line_no"], file_id=file_id)

    target = TargetTable(f"{scratch_dir}/wh", "mdm", "contacts")
    stage(1, ["Ann", "Bo"])
    appended = loads.append_contacts

    def dies(*args, **kwargs):
        appended(*args, **kwargs)
        raise RuntimeError("lost after the append")

    monkeypatch.setattr(loads, "append_contacts", dies)
    with pytest.raises(RuntimeError):
        loads.load_staging(spark, f"{scratch_dir}/staging", target, f"{scratch_dir}/consumed")
    monkeypatch.setattr(loads, "append_contacts", appended)
    stage(2, ["Cy"])
    loads.load_staging(spark, f"{scratch_dir}/staging", target, f"{scratch_dir}/consumed")
    loads.load_staging(spark, f"{scratch_dir}/staging", target, f"{scratch_dir}/consumed")
    rows = target.read(spark).collect()
    assert sorted(r.name for r in rows) == ["Ann", "Bo", "Cy"]
    assert len({r.id for r in rows}) == 3
