"""Seeded bulk generation of contact records for load tests.

Vocabularies (first names, last names, addresses, email domains) are taken
from an existing contact table, so generated records look like the real ones
and the vocabulary grows with the data. Record k picks each part by a hash of
(seed, k, part) into the vocabulary, so the same seed and size always give
the same records, on any number of tasks. Addresses have line breaks replaced
by spaces, and no field holds the ';' delimiter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inloom.functions.records import flatten_newlines
from inloom.operators.ids import assign_ids


def _vocabulary(values: DataFrame) -> DataFrame:
    """Distinct non-empty words with a dense 0-based index."""
    words = values.toDF("word").filter(F.col("word").isNotNull() & (F.col("word") != F.lit(""))) \
        .filter(~F.contains("word", F.lit(";"))).distinct()
    return assign_ids(words, ["word"], -1, id_col="idx")


def _pick(vocab: DataFrame, size: int, seed: int, part: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("k"), F.lit(part)), F.lit(size))


def generate_contacts(spark: SparkSession, contacts: DataFrame, rows: int, seed: int = 42) -> DataFrame:
    """``rows`` contact records (k, name, address, phone, email) drawn from ``contacts``' vocabularies."""
    name_parts = F.split(F.trim("name"), " ")
    vocabs = {
        "first": _vocabulary(contacts.select(F.get(name_parts, 0))),
        "last": _vocabulary(contacts.select(F.element_at(name_parts, -1))),
        "address": _vocabulary(contacts.select(flatten_newlines("address"))),
        "domain": _vocabulary(contacts.select(F.lower(F.substring_index("email", "@", -1)))),
    }
    sizes = {k: v.count() for k, v in vocabs.items()}
    if min(sizes.values()) == 0:
        raise ValueError("the contact table has no usable names, addresses or emails")
    out = spark.range(rows).withColumnRenamed("id", "k")
    for part, vocab in vocabs.items():
        out = out.withColumn(f"_{part}", _pick(vocab, sizes[part], seed, part))
        out = out.join(vocab.withColumnRenamed("idx", f"_{part}").withColumnRenamed("word", part),
                       f"_{part}").drop(f"_{part}")
    phone = F.format_string("555-%04d", F.pmod(F.xxhash64(F.lit(seed), F.col("k"), F.lit("phone")), F.lit(10_000)))
    local = F.regexp_replace(F.lower(F.concat_ws(".", "first", "last")), "[^a-z0-9.]", "")
    return out.select(
        "k", F.concat_ws(" ", "first", "last").alias("name"), "address", phone.alias("phone"),
        F.concat(local, F.lit("@"), F.col("domain")).alias("email"),
    )
