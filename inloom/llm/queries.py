"""The text jobs over the corpus tables, one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inloom.llm.embedding_dedup import near_vectors
from inloom.llm.exact_dedup import exact_duplicates
from inloom.llm.language_id import identify_languages
from inloom.llm.language_id import train_on as train_language_net
from inloom.llm.minhash_dedup import near_duplicates
from inloom.llm.packing import pack_documents
from inloom.llm.passage_dedup import without_repeated_passages
from inloom.llm.quality_classifier import score_quality
from inloom.llm.quality_classifier import train_on as train_quality_model
from inloom.llm.source_mixing import mix_sources
from inloom.llm.tokenizer_alignment import align_tokenizers
from inloom.llm.warc import archive_report, write_archives
from inloom.session import run_folder

QUALITY_CUT = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone, so it never changes sides."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces of 4096-token sequences, each piece with a checksum of its tokens."""
    pieces = pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix one and a half times the corpus, sources weighing 5, 2, 1 in turn."""
    return mix_sources(_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, max_epochs=2)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and say what each page's record holds."""
    folder = run_folder(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), folder)
    return archive_report(spark, folder)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of twenty words found earlier are removed."""
    cleaned = without_repeated_passages(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, of which the latest stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; one fold in five is never learned from."""
    docs = _table(spark, data_dir, "documents")
    model = train_quality_model(docs, _table(spark, data_dir, "labels"), usable=_fold(5) != 0)
    return score_quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents; one fold in three is never learned from."""
    docs = _table(spark, data_dir, "documents")
    net = train_language_net(docs, usable=_fold(3) != 1)
    return identify_languages(docs, net).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, with a digest of the groups they form."""
    return align_tokenizers(_table(spark, data_dir, "documents"), digest=True).withColumnRenamed("groups", "groups_sha256")
