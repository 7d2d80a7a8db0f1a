"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the stage
before it kept. All but the last return the columns of the documents table.
Empty tables pass through; null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inloom.llm.exact_dedup import exact_duplicates
from inloom.llm.language_id import UNKNOWN, language_of, train_on
from inloom.llm.minhash_dedup import near_duplicates
from inloom.llm.packing import pack_documents
from inloom.llm.source_mixing import mixed_documents
from inloom.llm.steps import saved


def _kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    kept = decisions.filter("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose predicted language is ``und``: null, empty and letterless texts.

    Every other prediction keeps its document, whatever the language and the
    score. The label ``und`` counts as none. Where no document has a label, no
    language can be predicted, and all texts with letters stay.
    """
    net = train_on(docs, usable=F.col("lang") != UNKNOWN)
    return docs.filter(language_of("text", net)["lang"] != UNKNOWN if net.labels else F.col("text").rlike(r"\p{L}"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each text; of rows that repeat an id and its text, one."""
    kept = _kept_rows(docs, exact_duplicates(docs))
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _kept_rows(docs, near_duplicates(docs))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring sources to their weights: documents repeat, go, or are cut at the source's last word."""
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack in sequences of 4096 tokens; returns one row per piece."""
    return pack_documents(docs)


STAGES = [
    ("language", drop_unidentified),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each one's result written and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
