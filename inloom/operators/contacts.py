"""Reports over the contact target table (id, date_created, name, address, phone, email)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inloom.functions.payload import encode_utf8, utf8_literal
from inloom.functions.records import CONTACT_FIELDS, contains_delimiter, flatten_newlines, join_fields
from inloom.operators.messages import accepted_records, dedup_redeliveries

RAW_KEY = "raw"


def preview(contacts: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the table; a limit, so only as many tasks run as needed to fill it."""
    return contacts.limit(n)


def serialize(contacts: DataFrame) -> DataFrame:
    """id and the ';'-joined record line (NULL fields as '')."""
    return contacts.select("id", join_fields(CONTACT_FIELDS).alias("line"))


def encode_messages(contacts: DataFrame) -> DataFrame:
    """id, key = UTF-8 'raw', value = UTF-8 of the joined record (characters as they are)."""
    return contacts.select(
        "id", utf8_literal(RAW_KEY).alias("key"), encode_utf8(join_fields(CONTACT_FIELDS)).alias("value")
    )


def publishable(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, refused): rows whose fields hold ';' cannot round-trip and are refused.

    Published values have every CR and LF replaced by a space.
    """
    bad = contains_delimiter(CONTACT_FIELDS)
    ok = contacts.filter(~bad)
    value = join_fields([flatten_newlines(F.col(c)) for c in CONTACT_FIELDS])
    messages = ok.select("id", utf8_literal(RAW_KEY).alias("key"), encode_utf8(value).alias("value"))
    refused = contacts.filter(bad).select("id", *CONTACT_FIELDS)
    return messages, refused


def duplicate_loads(contacts: DataFrame) -> DataFrame:
    """Groups of rows equal in all four fields (exact; NULL equals NULL), with copies and id range."""
    return (
        contacts.groupBy(*CONTACT_FIELDS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter(F.col("copies") > 1)
    )


def load_history(contacts: DataFrame) -> DataFrame:
    """Per load time: rows, id range, and rows repeating an earlier row's four fields.

    In every group of equal four-field tuples exactly one row (the smallest id)
    is not a repeat, so a load's repeats are its rows minus the tuple groups
    whose first row it holds. That needs two aggregations and a join of two
    small per-load tables, never a join of the table with itself.
    """
    per_load = contacts.groupBy("date_created").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    firsts = (
        contacts.groupBy(*CONTACT_FIELDS)
        .agg(F.min(F.struct("id", "date_created")).alias("first"))
        .groupBy(F.col("first.date_created").alias("date_created"))
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    joined = per_load.join(firsts, per_load["date_created"].eqNullSafe(firsts["date_created"]), "left")
    return joined.select(
        per_load["date_created"], "row_count", "min_id", "max_id",
        (F.col("row_count") - F.coalesce(F.col("firsts"), F.lit(0))).alias("repeats"),
    )


def load_differences(messages: DataFrame, loaded: DataFrame) -> DataFrame:
    """Contacts that a load lost or added too often: those whose accepted messages and ``loaded`` rows differ in number.

    Target rows do not name their message, so contacts are compared by their
    four fields, exactly. Both sides are counted in one grouping.
    """
    expected = accepted_records(dedup_redeliveries(messages)).select(*CONTACT_FIELDS, F.lit(1).alias("expected"), F.lit(0).alias("loaded"))
    found = loaded.select(*CONTACT_FIELDS, F.lit(0).alias("expected"), F.lit(1).alias("loaded"))
    counts = expected.unionByName(found).groupBy(*CONTACT_FIELDS).agg(F.sum("expected").alias("expected"), F.sum("loaded").alias("loaded"))
    return counts.filter("expected != loaded").withColumn("status", F.when(F.col("loaded") < F.col("expected"), "lost").otherwise("surplus"))


def _email_key() -> Column:
    return F.lower(F.trim("email"))


def master_records(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(masters, unmatched): one row per email with the newest known value of each field, and the rows without email.

    Emails are compared in lower case without outer spaces. A field that is
    null, empty or only spaces never replaces a known value.
    """
    known = F.coalesce(_email_key() != "", F.lit(False))

    def newest(field: str) -> Column:
        return F.max(F.when(F.trim(field) != "", F.struct("id", field)))[field].alias(field)

    masters = contacts.filter(known).groupBy(_email_key().alias("email")).agg(
        *[newest(c) for c in CONTACT_FIELDS if c != "email"],
        F.count("*").alias("row_count"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return masters, contacts.filter(~known)
