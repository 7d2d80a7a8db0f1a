"""Message payloads: decoding, record splitting, validation and per-message reports.

Every transform here is a projection or filter (a narrow stage), except the
ones that reduce redelivered copies to one row per (topic, partition, offset).
Those shuffle on the three position columns, whose values are nearly unique,
so a hot topic partition still spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inloom.functions.payload import (
    decode_utf8, is_valid_utf8, utf8_literal, utf8_status,
)
from inloom.functions.records import (
    ARITY_AT_LEAST, ARITY_EXACT, CONTACT_FIELDS, arity_ok, field_count, flatten_newlines,
    join_fields, positional, reject_reason, split_fields,
)
from inloom.sources.tables import ENVELOPE_COLUMNS

POSITION = ["topic", "partition", "offset"]
STATUS_ACCEPTED = "accepted"
STATUS_REJECTED = "rejected"
RAW_KEY = "raw"


def dedup_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are equal, so any serves."""
    return messages.dropDuplicates(POSITION)


def decode_report(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, text (NULL unless valid UTF-8), status ok/null/invalid."""
    return messages.select(
        *POSITION, decode_utf8("value").alias("text"), utf8_status("value").alias("status")
    )


def decoded(messages: DataFrame) -> DataFrame:
    """Rows whose value is valid UTF-8, with the decoded ``text``; NULL and invalid are skipped."""
    return messages.filter(is_valid_utf8("value")).withColumn("text", F.col("value").cast("string"))


def split_report(messages: DataFrame) -> DataFrame:
    fields = split_fields("text")
    return decoded(messages).select(
        *POSITION, fields.alias("fields"), F.size(fields).cast("int").alias("field_count")
    )


def _or_fail(rows: DataFrame, ok: F.Column, message: str) -> DataFrame:
    """``rows`` unchanged; evaluating any that is not ``ok`` fails the job, whatever is selected from it."""
    return rows.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(message)).cast("boolean")))


def arity_report(messages: DataFrame, arity: int = 4, mark: bool = False) -> DataFrame:
    """Field count per decoded message. One with another count fails the job, or is marked when ``mark`` is set."""
    count = field_count("text")
    rows = decoded(messages).select(
        *POSITION, count.alias("field_count"), arity_ok(count, arity, ARITY_EXACT).alias("accepted")
    )
    return rows if mark else _or_fail(rows, F.col("accepted"), f"record does not have {arity} fields")


def with_fields(messages: DataFrame) -> DataFrame:
    """Decoded rows with ``_fields`` (split text) and ``_count`` (field count)."""
    return (
        decoded(messages)
        .withColumn("_fields", split_fields("text"))
        .withColumn("_count", F.size("_fields"))
    )


def positional_records(messages: DataFrame, arity: int = 4) -> tuple[DataFrame, DataFrame]:
    """(records, short): at least ``arity`` fields give a record of the first four, verbatim.

    ``short`` holds the decoded rows with fewer fields and their field count.
    """
    rows = with_fields(messages)
    ok = arity_ok(F.col("_count"), arity, ARITY_AT_LEAST)
    records = rows.filter(ok).select(*POSITION, *positional("_fields"))
    short = rows.filter(~ok).select(*POSITION, "text", F.col("_count").alias("field_count"))
    return records, short


def fail_on_short(messages: DataFrame, arity: int = 4) -> DataFrame:
    """Positional records; a record with fewer fields fails the job when evaluated."""
    rows = with_fields(messages)
    enough = arity_ok(F.col("_count"), arity, ARITY_AT_LEAST)
    return _or_fail(rows, enough, f"record has fewer than {arity} fields").select(*POSITION, *positional("_fields"))


def accepted_records(messages: DataFrame, flatten: bool = True) -> DataFrame:
    """Rows splitting into exactly four fields, named; CR and LF become spaces when ``flatten``."""
    rows = with_fields(messages).filter(F.col("_count") == 4)
    cols = [F.get("_fields", i) for i in range(4)]
    if flatten:
        cols = [flatten_newlines(c) for c in cols]
    return rows.select(*POSITION, *[c.alias(n) for c, n in zip(cols, CONTACT_FIELDS)])


def record_line(prefix: str = "") -> F.Column:
    """The four contact fields joined by ';' (NULL fields as '')."""
    return join_fields([f"{prefix}{n}" for n in CONTACT_FIELDS])


def classify(messages: DataFrame) -> DataFrame:
    """Messages with status accepted/rejected and the first failing reason."""
    reason = reject_reason("value")
    return (
        messages.withColumn("reason", reason)
        .withColumn(
            "status",
            F.when(F.col("reason").isNull(), F.lit(STATUS_ACCEPTED)).otherwise(F.lit(STATUS_REJECTED)),
        )
    )


def quarantine_split(messages: DataFrame) -> DataFrame:
    """Each distinct message once: topic, partition, offset, status, reason, raw value bytes."""
    return classify(dedup_redeliveries(messages)).select(
        *POSITION, "status", "reason", F.col("value").alias("raw")
    )


def late_messages(messages: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Messages whose timestamp is below the greatest timestamp of a smaller offset.

    prior_max is a running maximum along the offsets of a partition. To keep a
    hot partition from landing in one task, offsets are cut into blocks: a
    block's prior maximum comes from the per-block maxima (a small table), and
    the running maximum inside a block is a window over that block only. The
    messages are partitioned once on (topic, partition, block), and the
    de-duplication and the in-block window reuse that partitioning; the
    per-block maxima are a small aggregate over a second, narrow scan.
    """
    part = ["topic", "partition"]
    blocked = (
        messages.select(*POSITION, "timestamp")
        .withColumn("block", F.floor(F.col("offset") / F.lit(block_size)))
        .repartition(*part, "block")
    )
    distinct = blocked.groupBy(*part, "block", "offset").agg(F.max("timestamp").alias("timestamp"))
    block_max = distinct.groupBy(*part, "block").agg(F.max("timestamp").alias("block_max"))
    before_block = block_max.withColumn(
        "before_block",
        F.max("block_max").over(
            Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*part, "block", "before_block")
    in_block = distinct.withColumn(
        "in_block",
        F.max("timestamp").over(
            Window.partitionBy(*part, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    prior = F.greatest(F.col("before_block"), F.col("in_block"))
    return (
        in_block.join(before_block, [*part, "block"], "left")
        .withColumn("prior_max", prior)
        .filter(F.col("timestamp") < F.col("prior_max"))
        .select(
            *POSITION, "timestamp", "prior_max",
            ((F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0))
            .alias("lateness_seconds"),
        )
    )


def arrival_windows(messages: DataFrame, minutes: int = 5) -> DataFrame:
    """Distinct messages per partition and window of producer time, aligned to 00:00 UTC.

    A message counts in the window of its own timestamp, however late it is.
    Copies share offset and timestamp, so the first aggregation (by window and
    offset) removes them without moving the value bytes; both aggregations
    combine partially on the map side.
    """
    width = minutes * 60 * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(width)) * F.lit(width))
    raw = utf8_literal(RAW_KEY)
    per_offset = (
        messages.select(
            "topic", "partition", "offset", start.alias("window_start"),
            (F.col("key") == raw).alias("is_raw"), F.col("key").isNull().alias("is_null"),
        )
        .groupBy("topic", "partition", "window_start", "offset")
        .agg(F.max("is_raw").alias("is_raw"), F.max("is_null").alias("is_null"))
    )
    return per_offset.groupBy("topic", "partition", "window_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.coalesce("is_raw", F.lit(False))).alias("raw_key"),
        F.count_if("is_null").alias("null_key"),
    )


def approx_daily_emails(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct emails per UTC day of accepted messages (HyperLogLog++).

    Copies carry the same email, and a distinct count ignores repeats, so no
    de-duplication shuffle is needed. ``rsd`` is the relative standard deviation.
    """
    rows = with_fields(messages).filter(F.col("_count") == 4)
    email = F.lower(F.trim(F.get("_fields", 3)))
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    return (
        rows.select(day.alias("day"), email.alias("email"))
        .filter(F.col("email") != F.lit(""))
        .groupBy("day")
        .agg(F.approx_count_distinct("email", rsd).cast("double").alias("approx_emails"))
    )


def envelope(df: DataFrame) -> DataFrame:
    return df.select(*ENVELOPE_COLUMNS)
