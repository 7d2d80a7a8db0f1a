"""Loads into target tables: ids, load times, retries, staging files and schema checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inloom.plans import contacts, loads
from inloom.plans.contacts import SchemaConflict, check_append
from inloom.sinks.tables import CONTACT_SCHEMA, TargetTable, copy_into
from inloom.sinks.text import append_lines
from inloom.sources.tables import read_table

T = dt.datetime(2026, 4, 1, 12, 0, 0)

# Made-up staged contact lines for the tests (not real people).
STAGED = [
    (1, 1, "Ann Lee;1 Elm St;555-0100;ann@example.com"),
    (1, 2, "Bo;2 Oak St;555-0101;bo@example.com;extra"),
    (1, 3, "short;line"),
    (2, 1, "Cy;3 Ash St;;"),
    (2, 2, "Cy;3 Ash St;;"),
]


def _staging(spark, folder, rows):
    df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")
    for fid in sorted({r[0] for r in rows}):
        append_lines(df.filter(F.col("file_id") == fid), folder, order_cols=["line_no"], file_id=fid)


def test_staging_load_once_and_again(spark, scratch_dir):
    _staging(spark, f"{scratch_dir}/staging", STAGED)
    target = TargetTable(f"{scratch_dir}/wh", "mdm", "contacts")
    rows = loads.load_staging(spark, f"{scratch_dir}/staging", target, f"{scratch_dir}/consumed", T,
                              rejects=f"{scratch_dir}/rejects")
    got = sorted((r.id, r.name, r.email, r.date_created) for r in rows.collect())
    assert got == [(1, "Ann Lee", "ann@example.com", T), (2, "Bo", "bo@example.com", T),
                   (3, "Cy", "", T), (4, "Cy", "", T)]
    rejected = spark.read.parquet(f"{scratch_dir}/rejects").collect()
    assert [(r.file_id, r.line_no) for r in rejected] == [(1, 3)]
    again = loads.load_staging(spark, f"{scratch_dir}/staging", target, f"{scratch_dir}/consumed", T,
                               rejects=f"{scratch_dir}/rejects")
    assert again.count() == 0
    assert target.read(spark).count() == 4


def test_staging_default_mode_fails_on_short_line(spark, scratch_dir):
    _staging(spark, f"{scratch_dir}/staging", STAGED)
    target = TargetTable(f"{scratch_dir}/wh", "mdm", "contacts")
    with pytest.raises(loads.RejectedRecords):
        loads.load_staging(spark, f"{scratch_dir}/staging", target, f"{scratch_dir}/consumed", T)
    assert not target.exists(spark) or target.read(spark).count() == 0


def test_empty_staging_is_a_no_op(spark, scratch_dir):
    target = TargetTable(f"{scratch_dir}/wh", "mdm", "contacts")
    rows = loads.load_staging(spark, f"{scratch_dir}/nothing", target, f"{scratch_dir}/consumed", T)
    assert rows.count() == 0 and target.read(spark).count() == 0


def test_retried_batch_adds_rows_once_with_same_ids(spark, scratch_dir):
    target = TargetTable(f"{scratch_dir}/wh", "mdm", "contacts")
    seed = spark.createDataFrame([(7, T, "a", "b", "c", "d")], CONTACT_SCHEMA)
    copy_into(seed, target, CONTACT_SCHEMA)
    batch = spark.createDataFrame([(i, f"n{i}", "x", "y", "z") for i in range(10)],
                                  "k int, name string, address string, phone string, email string")
    first = sorted((r.k, r.id) for r in loads.append_contacts(batch, target, ["k"], T, batch="b1").collect())
    second = sorted((r.k, r.id) for r in loads.append_contacts(batch, target, ["k"], T, batch="b1").collect())
    assert first == second == [(k, 8 + k) for k in range(10)]
    assert target.read(spark).count() == 11


def test_table_append_doubles_rows(spark, sf_dir, scratch_dir):
    target = TargetTable(scratch_dir, "mdm", "contacts")
    src = read_table(spark, sf_dir, "contact_records")
    copy_into(src, target, CONTACT_SCHEMA)
    out = loads.append_batch(target, src.select("name", "address", "phone", "email"), T)
    n = src.count()
    assert out.count() == 2 * n
    new = out.filter(F.col("date_created") == F.lit(T))
    assert new.select("id").distinct().count() == n
    assert new.agg(F.min("id")).first()[0] > src.agg(F.max("id")).first()[0]


def test_create_keeps_existing_table(spark, sf_dir, scratch_dir):
    target = TargetTable(scratch_dir, "mdm", "contacts")
    copy_into(read_table(spark, sf_dir, "contact_records"), target, CONTACT_SCHEMA)
    report = loads.create_contact_table(spark, target).collect()
    assert [r.column_name for r in report] == ["id", "date_created", "name", "address", "phone", "email"]
    assert {r.row_count for r in report} == {read_table(spark, sf_dir, "contact_records").count()}


def test_schema_conflict_refuses_append(spark, sf_dir):
    batch = read_table(spark, sf_dir, "contact_records").select("name", "address", "phone", "email")
    with pytest.raises(SchemaConflict):
        check_append(batch, read_table(spark, sf_dir, "employee_records").schema)
    check_append(batch, CONTACT_SCHEMA)
    diffs = {(r.column_name, r.side) for r in contacts.schema_conflict_check(spark, sf_dir).collect()}
    assert ("name", "batch_only") in diffs and ("salary", "target_only") in diffs
    assert not any(c == "email" for c, _ in diffs)


def test_sql_type_mapping(spark, sf_dir):
    got = {(r.table_name, r.column_name): (r.spark_type, r.sql_type)
           for r in contacts.sql_type_mapping(spark, sf_dir).collect()}
    assert got[("topic_messages", "partition")] == ("int", "integer")
    assert got[("topic_messages", "offset")] == ("bigint", "text")
    assert got[("topic_messages", "timestamp")] == ("timestamp", "timestamp")
    assert got[("staged_lines", "staged_at")] == ("timestamp_ntz", "timestamp")
    assert got[("employee_records", "salary")] == ("double", "double precision")
    assert got[("topic_messages", "value")] == ("binary", "text")


def test_load_time_is_one_value(spark, sf_dir):
    rows = loads.load_time_stamp(spark, sf_dir)
    assert rows.select("date_created").distinct().count() == 1
    assert rows.count() == loads.loadable(read_table(spark, sf_dir, "staged_lines")).count()


def test_preview_rows_are_table_rows(spark, sf_dir):
    rows = contacts.preview_rows(spark, sf_dir).collect()
    table = {tuple(r) for r in read_table(spark, sf_dir, "contact_records").collect()}
    assert len(rows) == 5 and len({r.id for r in rows}) == 5 and all(tuple(r) in table for r in rows)


def test_published_messages_round_trip(spark, sf_dir):
    out = loads.message_publish(spark, sf_dir, partitions=3).collect()
    lines = [r.line for r in read_table(spark, sf_dir, "staged_lines").collect() if r.line != ""]
    assert sorted(bytes(r.value).decode() for r in out) == sorted(lines)
    assert len({(r.partition, r.offset) for r in out}) == len(out)
    assert {bytes(r.key) for r in out} == {b"raw"}


def test_synthetic_contacts_are_repeatable_records(spark, sf_dir):
    a = loads.synthetic_contacts(spark, sf_dir, rows=500, seed=7)
    b = loads.synthetic_contacts(spark, sf_dir, rows=500, seed=7).repartition(5)
    ra = sorted(tuple(r) for r in a.collect())
    assert ra == sorted(tuple(r) for r in b.collect()) and len(ra) == 500
    line = loads.msg.record_line()
    lines = [r[0] for r in a.select(line).collect()]
    assert all(len(x.split(";")) == 4 and "\n" not in x and "\r" not in x for x in lines)
    assert ra != sorted(tuple(r) for r in loads.synthetic_contacts(spark, sf_dir, rows=500, seed=8).collect())


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_refuses_other_columns(spark, sf_dir, scratch_dir):
    target = TargetTable(scratch_dir, "mdm", "contacts")
    copy_into(read_table(spark, sf_dir, "contact_records").limit(3), target, CONTACT_SCHEMA)
    employees = read_table(spark, sf_dir, "employee_records").select("first_name", "email")
    with pytest.raises(SchemaConflict):
        loads.append_batch(target, employees, T)
    assert target.read(spark).count() == 3
