"""Loading contact records: ids, load times, staging files, target appends and publishing.

The contact target table has columns id, date_created, name, address, phone,
email. Loads give new rows ids above the target's largest id and one load time
per load, write each load as one replaceable batch of the target, and mark
staging files consumed only after the rows are committed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inloom.functions.payload import encode_utf8, utf8_literal
from inloom.functions.records import (
    ARITY_AT_LEAST, CONTACT_FIELDS, arity_ok, field_count, positional, split_fields,
)
from inloom.operators import contacts as con
from inloom.plans.contacts import check_append
from inloom.operators import messages as msg
from inloom.operators import offsets as off
from inloom.operators.ids import assign_ids, load_time_column, max_id, utc_now
from inloom.session import ensure_rdd_checkpoint_dir, run_folder
from inloom.sinks.id_ranges import IdRanges
from inloom.sinks.tables import BATCH_COLUMN, CONTACT_SCHEMA, TargetTable
from inloom.sinks.text import append_lines
from inloom.sinks.topic_log import publish, read_log
from inloom.sinks.versions import write_version
from inloom.sources.staging import file_list, loaded_list, read_staging
from inloom.sources.synthetic import generate_contacts
from inloom.sources.tables import read_table

RAW_KEY = "raw"
ORIGIN_STAGED = "staged"
ORIGIN_NEW = "new"


class RejectedRecords(ValueError):
    """Raised by loads in default mode when a record does not have enough fields."""


def loadable(lines: DataFrame) -> DataFrame:
    """Lines splitting at ';' into at least four fields (empty lines have one)."""
    return lines.filter(arity_ok(field_count("line"), 4, ARITY_AT_LEAST))


def contact_rows(lines: DataFrame) -> DataFrame:
    """name, address, phone, email = fields 1-4 of each line, verbatim; later fields dropped."""
    return lines.withColumn("_f", split_fields("line")).select(
        *[c for c in lines.columns if c != "line"], *positional("_f")
    )


# --- ids and load time -------------------------------------------------------------------

def surrogate_id_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids continuing after the contact target's largest id, in (file_id, line_no) order."""
    staged = loadable(read_table(spark, data_dir, "staged_lines"))
    start = max_id(read_table(spark, data_dir, "contact_records"))
    return assign_ids(staged.select("file_id", "line_no"), ["file_id", "line_no"], start).select(
        "file_id", "line_no", "id"
    )


SURROGATE_ID_ASSIGN_SQL = """
SELECT file_id, line_no,
       (SELECT coalesce(max(id), 0) FROM contact_records) + row_number() OVER (ORDER BY file_id, line_no) AS id
FROM staged_lines WHERE len(string_split(line, ';')) >= 4
"""


def load_time_stamp(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Each loadable staged line stamped with one load time (taken once on the driver)."""
    staged = loadable(read_table(spark, data_dir, "staged_lines"))
    return staged.select("file_id", "line_no", load_time_column(load_time).alias("date_created"))


# --- appends to a contact target ---------------------------------------------------------

def append_contacts(records: DataFrame, target: TargetTable, order_cols: list[str],
                    load_time: dt.datetime | None = None, batch: str | None = None) -> DataFrame:
    """Give ``records`` new ids and one load time and append them as one batch of ``target``.

    The target is created if missing. Rewriting the same ``batch`` replaces
    its earlier rows and reuses the same ids, so a retried load adds rows once.
    Returns the appended rows with ``order_cols`` kept.
    """
    spark = records.sparkSession
    target.create_if_missing(spark, CONTACT_SCHEMA)
    batch = batch or uuid.uuid4().hex
    with_ids = assign_ids(records, order_cols, lambda count: IdRanges(target).reserve(spark, batch, count))
    rows = with_ids.select(*order_cols, "id", load_time_column(load_time).alias("date_created"), *CONTACT_FIELDS)
    target.append(rows, batch)
    return rows


def append_batch(target: TargetTable, batch_rows: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Append name, address, phone, email; the target assigns id and date_created. Returns the target.

    The batch's columns are compared with the target's first; any difference refuses the append.
    """
    spark = batch_rows.sparkSession
    target.create_if_missing(spark, CONTACT_SCHEMA)
    check_append(batch_rows, target.schema(spark))
    ordered = batch_rows.select(*CONTACT_FIELDS, F.monotonically_increasing_id().alias("_seq"))
    append_contacts(ordered, target, ["_seq"], load_time)
    return target.read(batch_rows.sparkSession)


def create_contact_table(spark: SparkSession, target: TargetTable) -> DataFrame:
    """Create the contact target if missing; report its columns and row count."""
    target.create_if_missing(spark, CONTACT_SCHEMA)
    count = target.read(spark).count()
    return spark.createDataFrame(
        [(i + 1, f.name, count) for i, f in enumerate(target.schema(spark).fields)],
        "position int, column_name string, row_count bigint",
    )


# --- staging files -----------------------------------------------------------------------

def _batch_key(files: DataFrame, prefix: str) -> str:
    """A key naming a set of staging files, the same whenever the same files load."""
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("file_id").cast("decimal(38,0)"))).first()
    return f"{prefix}-{row[0]}-{row[1]}"


def load_staging(spark: SparkSession, staging: str, target: TargetTable, consumed: str | None = None,
                 load_time: dt.datetime | None = None, rejects: str | None = None) -> DataFrame:
    """Load every waiting staging file into ``target``; then list the files as loaded.

    The list is the staging area's own, which then reads as empty, unless
    ``consumed`` names another.

    Lines with at least four fields load (fields 1-4 verbatim); shorter lines
    fail the load unless ``rejects`` names a folder for them. Repeated lines
    all load. An empty staging area is a no-op.

    A load writes the list of its files beside ``consumed`` before it appends
    them as one batch. If it dies before they are marked, the next run first
    repeats that batch with the same files, which replaces what was appended,
    and loads files that came since as a batch of their own.
    """
    ensure_rdd_checkpoint_dir(spark)
    consumed = consumed or loaded_list(staging)
    planned_path = f"{consumed.rstrip('/')}-planned"
    lines = read_staging(spark, staging, consumed).checkpoint()  # many small files, opened once for all steps
    done = file_list(spark, consumed, "file_id bigint")
    planned = file_list(spark, planned_path, "file_id bigint, batch string")
    broken = planned.join(done, "file_id", "left_anti")
    new = lines.select(F.col("file_id").cast("bigint")).distinct().join(planned, "file_id", "left_anti")
    loads = [(r.batch, broken.filter(F.col("batch") == r.batch).select("file_id")) for r in broken.select("batch").distinct().collect()]
    if not new.isEmpty():
        loads.append((_batch_key(new, "staging"), new))
    loaded = None
    for batch, files in loads:
        files = files.checkpoint(eager=True)
        rows = lines.join(files, "file_id", "left_semi")
        short = rows.filter(~arity_ok(field_count("line"), 4, ARITY_AT_LEAST))
        if rejects:
            short.write.mode("overwrite").parquet(f"{rejects}/{BATCH_COLUMN}={batch}")
        elif bad := short.select("file_id", "line_no").limit(5).collect():
            raise RejectedRecords(f"staged lines with fewer than 4 fields: {bad}")
        if planned.filter(F.col("batch") == batch).isEmpty():
            files.withColumn("batch", F.lit(batch)).write.mode("append").parquet(planned_path)
        appended = append_contacts(contact_rows(loadable(rows)), target, ["file_id", "line_no"], load_time, batch)
        files.write.mode("append").parquet(consumed)
        loaded = appended if loaded is None else loaded.unionByName(appended)
    if loaded is not None:
        return loaded
    target.create_if_missing(spark, CONTACT_SCHEMA)
    return spark.createDataFrame([], "id bigint, date_created timestamp_ntz, name string, "
                                     "address string, phone string, email string")


# --- writing and publishing --------------------------------------------------------------

def accepted_lines(messages: DataFrame) -> DataFrame:
    """Distinct accepted messages as staging lines (fields joined by ';', CR/LF as spaces)."""
    acc = msg.accepted_records(msg.dedup_redeliveries(messages), flatten=True)
    return acc.select(*msg.POSITION, msg.record_line().alias("line"))


def staged_text_write(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append each accepted message once as a line to a staging folder; read the folder back."""
    folder = folder or f"{run_folder(spark, 'staging')}/staging"
    append_lines(accepted_lines(read_table(spark, data_dir, "topic_messages")), folder)
    return spark.read.text(folder).select(F.col("value").alias("line"))


def message_publish(spark: SparkSession, data_dir: str, topic: str = "contacts", partitions: int = 1,
                    log_path: str | None = None) -> DataFrame:
    """Publish every non-empty staged line with key 'raw'; return the envelopes read back."""
    log_path = log_path or f"{run_folder(spark, 'topic')}/log"
    staged = read_table(spark, data_dir, "staged_lines").filter(F.col("line") != F.lit(""))
    messages = staged.select(
        utf8_literal(RAW_KEY).alias("key"), encode_utf8("line").alias("value"), "file_id", "line_no"
    )
    publish(messages, log_path, topic, partitions, order_cols=["file_id", "line_no"])
    return read_log(spark, log_path, topic).select("key", "value", "topic", "partition", "offset")


def contact_bulk_publish(spark: SparkSession, data_dir: str, topic: str = "contacts", partitions: int = 1,
                         work: str | None = None) -> DataFrame:
    """Publish every contact row as a message; rows with ';' in a field are reported, not sent."""
    work = work or run_folder(spark, "bulk-publish")
    messages, refused = con.publishable(read_table(spark, data_dir, "contact_records"))
    refused.write.mode("append").parquet(f"{work}/refused")
    publish(messages, f"{work}/log", topic, partitions, order_cols=["id"])
    return read_log(spark, f"{work}/log", topic).select("key", "value")


# --- one scheduled read run --------------------------------------------------------------

def read_run(messages: DataFrame, progress: DataFrame, group: str = off.DEFAULT_GROUP,
             cap: int = off.DEFAULT_CAP) -> DataFrame:
    """Rows taken by one capped run with status, reason, staging line and new position."""
    positions = off.group_positions(progress, group)
    taken = msg.classify(off.take_capped(messages, positions, cap))
    fields = split_fields(F.col("value").cast("string"))
    line = F.when(
        F.col("status") == F.lit(msg.STATUS_ACCEPTED),
        msg.join_fields([msg.flatten_newlines(F.get(fields, i)) for i in range(4)]),
    )
    new_pos = taken.groupBy(*off.PARTITION_KEY).agg(F.max("offset").alias("new_position"))
    return (
        taken.withColumn("line", line)
        .join(new_pos, off.PARTITION_KEY, "left")
        .select("topic", "partition", "offset", "status", "reason", "line", "new_position")
    )


def run_file_id(progress: DataFrame, group: str) -> int:
    """Staging file id of a run, derived from the group's positions when it starts.

    A rerun after a crash (positions not yet saved) gets the same id and
    replaces its own staging file instead of staging the messages twice.
    """
    positions = off.group_positions(progress, group)
    digest = positions.agg(F.sum(F.xxhash64("topic", "partition", "position").cast("decimal(38,0)"))).first()[0]
    return int(digest or 0) % (1 << 62)


def run_and_stage(messages: DataFrame, progress: DataFrame, staging: str, work: str,
                  group: str = off.DEFAULT_GROUP, cap: int = off.DEFAULT_CAP, file_id: int | None = None,
                  rejects_mode: bool = False) -> DataFrame:
    """One scheduled read run: stage accepted lines as one file, quarantine rejects, save positions.

    Positions are written after the staging file, so a crash in between
    re-reads the same messages and rewrites the same staging file instead of
    losing or doubling them. In default mode a rejected message fails the run
    before anything is written.
    """
    spark = messages.sparkSession
    run = read_run(messages, progress, group, cap).checkpoint(eager=True)
    rejected = run.filter(F.col("status") == F.lit(msg.STATUS_REJECTED))
    if not rejects_mode and rejected.limit(1).count():
        raise RejectedRecords("a taken message is not a valid contact record")
    if run.limit(1).count() == 0:
        return run
    file_id = file_id if file_id is not None else run_file_id(progress, group)
    accepted = run.filter(F.col("status") == F.lit(msg.STATUS_ACCEPTED))
    append_lines(accepted, staging, order_cols=["topic", "partition", "offset"], file_id=file_id, replace_file=True)
    rejected.withColumn("file_id", F.lit(file_id)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(f"{work}/quarantine")
    positions = off.new_positions(messages, progress, group, cap)
    write_version(off.merge_positions(progress, positions, utc_now()), f"{work}/consumer_progress")
    return run


def contact_topic_read_run(spark: SparkSession, data_dir: str, group: str = off.DEFAULT_GROUP,
                           cap: int = off.DEFAULT_CAP) -> DataFrame:
    """One scheduled read run in rejects mode over the topic and stored positions."""
    work = run_folder(spark, "read-run")
    return run_and_stage(
        read_table(spark, data_dir, "topic_messages"), read_table(spark, data_dir, "consumer_progress"),
        f"{work}/staging", work, group, cap, rejects_mode=True,
    )


CONTACT_TOPIC_READ_RUN_SQL = """
WITH p AS (SELECT topic, "partition", max(last_offset) AS pos FROM consumer_progress
           WHERE group_id = 'kafka_connection' GROUP BY topic, "partition"),
r AS (SELECT m.*, row_number() OVER (PARTITION BY m.topic, m."partition" ORDER BY m."offset") AS rn
      FROM topic_messages m LEFT JOIN p USING (topic, "partition") WHERE m."offset" > coalesce(p.pos, -1)),
t AS (SELECT *, string_split(try(decode(value)), ';') AS f,
             CASE WHEN value IS NULL THEN 'null_value' WHEN try(decode(value)) IS NULL THEN 'bad_utf8'
                  WHEN len(string_split(decode(value), ';')) <> 4 THEN 'arity' END AS reason
      FROM r WHERE rn <= 20)
SELECT topic, "partition", "offset", CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       reason,
       CASE WHEN reason IS NULL THEN concat_ws(';', translate(f[1], chr(13) || chr(10), '  '),
            translate(f[2], chr(13) || chr(10), '  '), translate(f[3], chr(13) || chr(10), '  '),
            translate(f[4], chr(13) || chr(10), '  ')) END AS line,
       max("offset") OVER (PARTITION BY topic, "partition") AS new_position
FROM t
"""


def scheduled_load(messages: DataFrame, progress: DataFrame, staging: str, target: TargetTable,
                   work: str, group: str = off.DEFAULT_GROUP, cap: int = off.DEFAULT_CAP,
                   load_time: dt.datetime | None = None) -> DataFrame:
    """One incremental run end to end: read and stage, load every staged line, save positions.

    Staged files from earlier runs load together with this run's new file;
    the files are marked consumed only after the append commits. Returns the
    loaded rows with their origin ('staged' or 'new').
    """
    spark = messages.sparkSession
    new_file = run_file_id(progress, group)
    run_and_stage(messages, progress, staging, work, group, cap, file_id=new_file, rejects_mode=True)
    rows = load_staging(spark, staging, target, load_time=load_time, rejects=f"{work}/rejects")
    origin = F.when(F.col("file_id") == F.lit(new_file), F.lit(ORIGIN_NEW)).otherwise(F.lit(ORIGIN_STAGED))
    if "file_id" not in rows.columns:
        return rows.select(F.lit(None).cast("string").alias("origin"), *rows.columns)
    return rows.select(origin.alias("origin"), "id", "date_created", *CONTACT_FIELDS)


# --- exactly-once batch writes -----------------------------------------------------------

def write_batches(rows: DataFrame, folder: str, batch_col: str = "batch_id") -> None:
    """Write rows as one partition per batch number; a rewritten batch replaces its partition.

    The batch number and its rows become visible in the same commit, so a
    batch retried after a failure between write and commit still adds its rows once.
    """
    (
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col).parquet(folder)
    )


def idempotent_batch_retry(spark: SparkSession, data_dir: str, batches: int = 8,
                           retried: tuple[int, ...] = (0, 3, 5), folder: str | None = None) -> DataFrame:
    """Write accepted messages in numbered batches, rewrite some batches, and read the target back."""
    folder = folder or f"{run_folder(spark, 'batches')}/target"
    acc = msg.accepted_records(msg.dedup_redeliveries(read_table(spark, data_dir, "topic_messages")))
    numbered = acc.withColumn("batch_id", F.pmod(F.xxhash64(*msg.POSITION), F.lit(batches)).cast("int"))
    write_batches(numbered, folder)
    write_batches(numbered.filter(F.col("batch_id").isin(list(retried))), folder)
    return spark.read.parquet(folder).select(*msg.POSITION, *CONTACT_FIELDS)


IDEMPOTENT_BATCH_RETRY_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
                  string_split(decode(value), ';') AS f
           FROM topic_messages WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL)
SELECT topic, "partition", "offset",
       translate(f[1], chr(13) || chr(10), '  ') AS name, translate(f[2], chr(13) || chr(10), '  ') AS address,
       translate(f[3], chr(13) || chr(10), '  ') AS phone, translate(f[4], chr(13) || chr(10), '  ') AS email
FROM d WHERE len(f) = 4
"""

STAGED_TEXT_WRITE_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") string_split(decode(value), ';') AS f
           FROM topic_messages WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL)
SELECT concat_ws(';', translate(f[1], chr(13) || chr(10), '  '), translate(f[2], chr(13) || chr(10), '  '),
                 translate(f[3], chr(13) || chr(10), '  '), translate(f[4], chr(13) || chr(10), '  ')) AS line
FROM d WHERE len(f) = 4
"""

CONTACT_BULK_PUBLISH_SQL = """
SELECT encode('raw') AS key,
       encode(concat_ws(';', translate(coalesce(name, ''), chr(13) || chr(10), '  '),
                        translate(coalesce(address, ''), chr(13) || chr(10), '  '),
                        translate(coalesce(phone, ''), chr(13) || chr(10), '  '),
                        translate(coalesce(email, ''), chr(13) || chr(10), '  '))) AS value
FROM contact_records
WHERE NOT (coalesce(contains(name, ';'), false) OR coalesce(contains(address, ';'), false)
           OR coalesce(contains(phone, ';'), false) OR coalesce(contains(email, ';'), false))
"""


def synthetic_contacts(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = 42) -> DataFrame:
    """Seeded contact records, as many as the contact target holds unless ``rows`` is given."""
    contacts = read_table(spark, data_dir, "contact_records")
    return generate_contacts(spark, contacts, rows if rows is not None else contacts.count(), seed)
