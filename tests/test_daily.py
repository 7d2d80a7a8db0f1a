"""Daily reports and merged contacts on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from inloom.operators.contacts import master_records
from inloom.operators.daily import payroll_by_day
from inloom.plans import contacts, offsets
from inloom.sinks.tables import TargetTable


def test_payroll_follows_moves_and_fills_quiet_days(spark):
    rows = [
        (1, 1, 10, 100.0, dt.datetime(2024, 1, 1, 9)),
        (1, 2, 20, 150.0, dt.datetime(2024, 1, 1, 23)),  # the version at the day's end counts
        (2, 1, 20, None, dt.datetime(2024, 1, 1, 9)),
        (1, 3, None, 150.0, dt.datetime(2024, 1, 3, 9)),
        (2, 2, 20, 70.0, dt.datetime(2024, 1, 4, 9)),
    ]
    versions = spark.createDataFrame(rows, "employee_id int, version_no int, department_id int, salary double, valid_from timestamp_ntz")
    got = {(r.day.day, r.department_id): (r.headcount, r.payroll, r.joined, r.departed) for r in payroll_by_day(versions).collect()}
    assert got == {
        (1, 20): (2, 150.0, 2, 0), (2, 20): (2, 150.0, 0, 0), (3, 20): (1, 0.0, 0, 1), (4, 20): (1, 70.0, 0, 0),
        (3, None): (1, 150.0, 1, 0), (4, None): (1, 150.0, 0, 0),
    }
    assert payroll_by_day(versions.limit(0)).count() == 0


def test_newer_empty_fields_keep_known_values(spark):
    rows = [(1, "Ann", "Road 1", None, " A@x.org "), (2, " ", "Road 2", "", "a@X.org"), (3, "Bob", None, None, "  "), (4, "Cy", None, None, None)]
    masters, unmatched = master_records(spark.createDataFrame(rows, "id long, name string, address string, phone string, email string"))
    assert [tuple(r) for r in masters.collect()] == [("a@x.org", "Ann", "Road 2", None, 2, 1, 2)]
    assert sorted(r.id for r in unmatched.collect()) == [3, 4]


def test_every_contact_is_merged_or_unmatched_also_after_a_rerun(spark, small_dir, scratch_dir):
    unmatched = TargetTable(scratch_dir, "contacts", "unmatched")
    for _ in range(2):
        merged = contacts.contact_master_merge(spark, small_dir, unmatched)
    total = sum(r.row_count for r in merged.collect()) + unmatched.read(spark).count()
    assert total == spark.read.parquet(f"{small_dir}/contact_records.parquet").count()


def test_days_do_not_depend_on_the_session_time_zone(spark, small_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = {tuple(r) for r in offsets.ingest_daily_report(spark, small_dir).collect()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert {tuple(r) for r in offsets.ingest_daily_report(spark, small_dir).collect()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
