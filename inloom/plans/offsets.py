"""Reading a topic as a consumer group: stored positions, capped runs, lag and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inloom.operators import offsets as off
from inloom.operators.backlog import drain_schedule
from inloom.operators.daily import daily_report
from inloom.operators.ids import utc_now, wall_time_literal
from inloom.session import run_folder
from inloom.sinks.versions import write_version
from inloom.sources.tables import ENVELOPE_COLUMNS, read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "topic_messages"), read_table(spark, data_dir, "consumer_progress")


def seen_offset_filter(spark: SparkSession, data_dir: str, group: str = off.DEFAULT_GROUP) -> DataFrame:
    """Messages above the group's stored position (-1 without one); copies above it all pass."""
    messages, progress = _inputs(spark, data_dir)
    return off.unseen(messages, off.group_positions(progress, group)).select(*ENVELOPE_COLUMNS)


SEEN_OFFSET_FILTER_SQL = """
WITH p AS (SELECT topic, "partition", max(last_offset) AS pos FROM consumer_progress
           WHERE group_id = 'kafka_connection' GROUP BY topic, "partition")
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM topic_messages m LEFT JOIN p USING (topic, "partition")
WHERE m."offset" > coalesce(p.pos, -1)
"""


def capped_batch_take(spark: SparkSession, data_dir: str, group: str = off.DEFAULT_GROUP,
                      cap: int = off.DEFAULT_CAP) -> DataFrame:
    """At most ``cap`` unseen rows per partition, lowest offsets first, without waiting for more."""
    messages, progress = _inputs(spark, data_dir)
    return off.taken_envelopes(messages, off.group_positions(progress, group), cap)


CAPPED_BATCH_TAKE_SQL = """
WITH p AS (SELECT topic, "partition", max(last_offset) AS pos FROM consumer_progress
           WHERE group_id = 'kafka_connection' GROUP BY topic, "partition"),
r AS (SELECT m.*, row_number() OVER (PARTITION BY m.topic, m."partition" ORDER BY m."offset") AS rn
      FROM topic_messages m LEFT JOIN p USING (topic, "partition")
      WHERE m."offset" > coalesce(p.pos, -1))
SELECT key, value, topic, "partition", "offset", "timestamp" FROM r WHERE rn <= 20
"""


def offset_high_water(spark: SparkSession, data_dir: str, group: str = off.DEFAULT_GROUP,
                      cap: int = off.DEFAULT_CAP, progress_out: str | None = None) -> DataFrame:
    """Old and new stored position per partition after one capped run; saves the merged table.

    The merged progress table is written as a new version under ``progress_out``.
    """
    messages, progress = _inputs(spark, data_dir)
    positions = off.new_positions(messages, progress, group, cap)
    merged = off.merge_positions(progress, positions, utc_now())
    write_version(merged, progress_out or f"{run_folder(spark, 'progress')}/consumer_progress")
    return positions


OFFSET_HIGH_WATER_SQL = """
WITH p AS (SELECT topic, "partition", max(last_offset) AS pos FROM consumer_progress
           WHERE group_id = 'kafka_connection' GROUP BY topic, "partition"),
r AS (SELECT m.topic, m."partition", m."offset",
             row_number() OVER (PARTITION BY m.topic, m."partition" ORDER BY m."offset") AS rn
      FROM topic_messages m LEFT JOIN p USING (topic, "partition")
      WHERE m."offset" > coalesce(p.pos, -1)),
t AS (SELECT topic, "partition", max("offset") AS mx FROM r WHERE rn <= 20 GROUP BY 1, 2),
k AS (SELECT DISTINCT topic, "partition" FROM topic_messages UNION SELECT topic, "partition" FROM p)
SELECT 'kafka_connection' AS group_id, k.topic, k."partition",
       coalesce(p.pos, -1) AS old_position, coalesce(t.mx, p.pos, -1) AS new_position
FROM k LEFT JOIN p USING (topic, "partition") LEFT JOIN t USING (topic, "partition")
"""


def ingest_audit_counts(spark: SparkSession, data_dir: str, group: str = off.DEFAULT_GROUP,
                        cap: int = off.DEFAULT_CAP, audit_table: str | None = None) -> DataFrame:
    """Per partition: read, skipped, taken, accepted, rejected and left rows of one run.

    The counts are appended to a per-run audit table with the run's time.
    """
    messages, progress = _inputs(spark, data_dir)
    counts = off.audit_counts(messages, progress, group, cap)
    run_at = utc_now()
    (
        counts.withColumn("group_id", F.lit(group))
        .withColumn("run_at", wall_time_literal(run_at))
        .write.mode("append")
        .parquet(audit_table or f"{run_folder(spark, 'audit')}/ingest_audit")
    )
    return counts


INGEST_AUDIT_COUNTS_SQL = """
WITH p AS (SELECT topic, "partition", max(last_offset) AS pos FROM consumer_progress
           WHERE group_id = 'kafka_connection' GROUP BY topic, "partition"),
m AS (SELECT m.*, coalesce(p.pos, -1) AS pos FROM topic_messages m LEFT JOIN p USING (topic, "partition")),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS rn
      FROM m WHERE "offset" > pos),
ok AS (SELECT topic, "partition",
              CASE WHEN value IS NOT NULL AND try(decode(value)) IS NOT NULL
                        AND len(string_split(try(decode(value)), ';')) = 4 THEN 1 ELSE 0 END AS acc
       FROM r WHERE rn <= 20),
t AS (SELECT topic, "partition", count(*) AS taken, sum(acc) AS accepted, count(*) - sum(acc) AS rejected
      FROM ok GROUP BY 1, 2),
a AS (SELECT topic, "partition", count(*) AS read_rows, count(*) FILTER (WHERE "offset" <= pos) AS skipped
      FROM m GROUP BY 1, 2)
SELECT a.topic, a."partition", a.read_rows, a.skipped, coalesce(t.taken, 0) AS taken,
       coalesce(t.accepted, 0) AS accepted, coalesce(t.rejected, 0) AS rejected,
       a.read_rows - a.skipped - coalesce(t.taken, 0) AS left_rows
FROM a LEFT JOIN t USING (topic, "partition")
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and partition: position, high water, pending distinct offsets, oldest pending time."""
    messages, progress = _inputs(spark, data_dir)
    return off.consumer_lag(messages, progress)


CONSUMER_LAG_SQL = """
WITH d AS (SELECT topic, "partition", "offset", min("timestamp") AS ts FROM topic_messages GROUP BY 1, 2, 3),
ps AS (SELECT topic, "partition", max("offset") AS hw FROM d GROUP BY 1, 2),
g AS (SELECT DISTINCT group_id FROM consumer_progress),
s AS (SELECT group_id, topic, "partition", max(last_offset) AS pos FROM consumer_progress GROUP BY 1, 2, 3),
k AS (SELECT g.group_id, ps.topic, ps."partition" FROM g, ps
      UNION SELECT group_id, topic, "partition" FROM s)
SELECT k.group_id, k.topic, k."partition", coalesce(s.pos, -1) AS position, ps.hw AS high_water,
       (SELECT count(*) FROM d WHERE d.topic = k.topic AND d."partition" = k."partition"
                                 AND d."offset" > coalesce(s.pos, -1)) AS pending,
       (SELECT min(ts) FROM d WHERE d.topic = k.topic AND d."partition" = k."partition"
                                AND d."offset" > coalesce(s.pos, -1)) AS oldest_pending
FROM k LEFT JOIN s USING (group_id, topic, "partition") LEFT JOIN ps USING (topic, "partition")
"""


def topic_message_read(spark: SparkSession, data_dir: str, group: str = off.DEFAULT_GROUP,
                       reset: str = off.RESET_LATEST) -> DataFrame:
    """What the group reads: above its position; partitions without one follow the reset rule."""
    messages, progress = _inputs(spark, data_dir)
    return off.read_as_group(messages, off.group_positions(progress, group), reset).select(*ENVELOPE_COLUMNS)


TOPIC_MESSAGE_READ_SQL = """
WITH p AS (SELECT topic, "partition", max(last_offset) AS pos FROM consumer_progress
           WHERE group_id = 'kafka_connection' GROUP BY topic, "partition")
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM topic_messages m JOIN p USING (topic, "partition") WHERE m."offset" > p.pos
"""


def backlog_drain_schedule(spark: SparkSession, data_dir: str, group: str = off.DEFAULT_GROUP,
                           cap: int = off.DEFAULT_CAP) -> DataFrame:
    """Which of the repeated capped runs takes each message until the backlog is consumed."""
    messages, progress = _inputs(spark, data_dir)
    return drain_schedule(messages, progress, group, cap)


def ingest_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """By day: messages, rejects, staged lines, fetches, failures, and rows loaded by both pipelines."""
    tables = ("topic_messages", "staged_lines", "contact_records", "csv_sources", "employee_records")
    return daily_report(*[read_table(spark, data_dir, name) for name in tables])


INGEST_DAILY_REPORT_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") value, "timestamp" FROM topic_messages),
e AS (SELECT ("timestamp" AT TIME ZONE 'UTC')::date AS day, 'm' AS kind,
             value IS NULL OR try(decode(value)) IS NULL OR len(string_split(try(decode(value)), ';')) <> 4 AS bad FROM m
      UNION ALL SELECT staged_at::date, 's', false FROM staged_lines
      UNION ALL SELECT date_created::date, 'c', false FROM contact_records
      UNION ALL SELECT requested_at::date, 'f', http_status IS DISTINCT FROM 200 FROM csv_sources
      UNION ALL SELECT date_created::date, 'e', false FROM employee_records)
SELECT day, count(*) FILTER (kind = 'm') AS messages, count(*) FILTER (kind = 'm' AND bad) AS rejected,
       count(*) FILTER (kind = 's') AS staged, count(*) FILTER (kind = 'c') AS contacts_loaded,
       count(*) FILTER (kind = 'f') AS fetches, count(*) FILTER (kind = 'f' AND bad) AS failed_fetches,
       count(*) FILTER (kind = 'e') AS employees_loaded
FROM e WHERE day IS NOT NULL GROUP BY day
"""
