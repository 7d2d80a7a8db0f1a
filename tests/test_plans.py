"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from inloom.plans import contacts, employees, offsets


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cap_is_limited_before_the_shuffle(spark, sf_dir):
    text = plan(offsets.capped_batch_take(spark, sf_dir))
    assert text.count("WindowGroupLimit") >= 2  # a partial limit below the exchange, a final one above
    assert "BroadcastHashJoin" in text
    assert "EqualTo(group_id,kafka_connection)" in text  # the group filter reaches the scan


def test_projection_reaches_the_scan(spark, sf_dir):
    text = plan(employees.column_selection(spark, sf_dir))
    assert "ReadSchema: struct<first_name:string,last_name:string,hire_date:string,job_id:string>" in text
    assert "Exchange" not in text


def test_preview_is_a_top_k(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan(employees.employee_preview(spark, sf_dir))


def test_load_history_does_not_join_the_table_with_itself(spark, sf_dir):
    text = plan(contacts.contact_load_history(spark, sf_dir))
    assert "Window" not in text
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 2  # one scan per aggregation, joined on small per-load tables


def test_lag_pairs_groups_without_a_cross_join(spark, sf_dir):
    text = plan(offsets.consumer_lag(spark, sf_dir))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    assert "Generate" in text
