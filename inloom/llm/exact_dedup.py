"""Exact duplicates by sorting the corpus by content.

Splitters sampled from the rows cut the order (start of the text, hash, id) in
even ranges, so a text copied a billion times still spreads over tasks. Within
a range the external sort puts equal texts side by side, and each text is
compared in full with its neighbour. Only digests and ids leave that step;
groups that a splitter cut are joined again by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inloom.llm.steps import giving_back, saved

SPLITTER_CHARS = 32  # of a text that its splitter holds; the whole text decides equality


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_text = last_id = digest = None
    for batch in batches:
        digests, again = [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist()):
            same = text == last_text
            if not same:
                digest = hashlib.sha256(text).hexdigest()
            again.append(same and key == last_id)
            digests.append(digest)
            last_text, last_id = text, key
        yield pa.record_batch([batch.column(0), pa.array(digests, pa.string()), pa.array(again, pa.bool_())],
                              names=["id", "text_sha256", "again"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     normalise: Column | None = None) -> DataFrame:
    """Group equal texts and keep the row with the ``smallest`` or ``largest`` id of each group.

    Texts are compared as they are, or as ``normalise`` (an expression over the
    columns of ``docs``) makes them. Returns ``id_col, keep_id, group_size,
    kept, text_sha256``, one row per input row. Null counts as empty, so all
    null and empty texts are one group. A row without id is kept only in a
    group without ids; of rows that repeat both id and text, one is kept.
    """
    text = F.coalesce(F.col(text_col) if normalise is None else normalise, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    order = [F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text")]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = saved(
        rows.repartitionByRange(tasks, *order, "id").sortWithinPartitions(*order, "text", "id")
        .mapInArrow(giving_back(_neighbours), f"id {kind}, text_sha256 string, again boolean"), "compared-texts"
    )
    chosen = F.min("id") if keep == "smallest" else F.max("id")
    # Saved, so that the join alone reads the rows of a large group and Spark can split them.
    groups = saved(compared.groupBy("text_sha256").agg(chosen.alias("keep_id"), F.count("*").alias("group_size")), "text-groups")
    return compared.join(groups, "text_sha256").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & ~F.col("again")).alias("kept"), "text_sha256",
    )
