"""Mixing sources to target weights, to the word.

Each source gets a word budget from its weight. Its documents are put in a
random order that reruns repeat (the hash of their ids), the order is cut in
key ranges of even size, and prefix sums, first over ranges and then inside
them, tell which words of which document fall within the budget. No source,
however large, passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inloom.llm.steps import saved

WORD = r"[^\x20\x09-\x0D]+"
RANGE_DOCS = 10_000  # documents of one source in a key range, on average


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Word budgets of sources, from ``source, source_size``.

    Sources in code point order, null last, take the ``weights`` in turn and
    split ``share`` times all words in proportion. None gets more than
    ``max_epochs`` times its own size; what that frees goes to the others by
    weight. All sources below their limit therefore get the same number of
    words per unit of weight. That level is the largest found when sources are
    set to their limit one after another, those that reach it soonest first.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.col("source").isNull(), "source")) - 1
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(pattern, place % len(weights))).withColumn("limit", max_epochs * F.col("source_size"))
    before = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        weighted.withColumn("level", left / weight_left).withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document go into a mix of ``share`` times the corpus.

    Returns ``id_col, size, source_size, target, taken``, one row per input row.
    ``taken`` counts repeats: a source below its target is used as often as it
    takes, the last time in part, and a document at the cut is taken in part.
    The words taken of a source add up to its target, rounded.

    Null, empty and blank texts have size 0 and give nothing. Null is a source
    of its own. Rows that repeat an id are taken one after the other; those
    without id are put in order by their texts. Other columns are not read.
    """
    sized = saved(docs.select(*_measures(seed, id_col, text_col, source_col)), "document-sizes")
    return _with_shares(sized, sized, weights, share, max_epochs).select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")


def _measures(seed: int, id_col: str, text_col: str, source_col: str) -> list[Column]:
    """What places a document in the order of its source, and its size."""
    return [
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col))).alias("key"),
        F.xxhash64(text_col).alias("text_key"),
    ]


def _with_shares(rows: DataFrame, sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add ``source_size, target, taken`` to ``rows``; ``sized`` holds the measures of the same rows."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / RANGE_DOCS).alias("ranges"))
    targets = saved(source_targets(sources, weights, share, max_epochs).join(
        sources.select(F.col("source").alias("same"), "ranges"), F.col("source").eqNullSafe(F.col("same"))).drop("same"), "source-targets")

    def placed(documents: DataFrame) -> DataFrame:
        place = F.floor((F.col("key") / 2.0**64 + 0.5) * F.col("ranges"))
        return _with(documents, targets, "source").withColumn("range", F.least(place, F.col("ranges") - 1))

    ranges = placed(sized).groupBy("source", "range").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "range", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("range_start"))
    inside = Window.partitionBy("source", "range").orderBy("key", "id", "size", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    return _with(placed(rows), saved(ranges, "key-ranges"), "source", "range").withColumn("start", start).withColumn("taken", _words_taken())


def _words_taken() -> Column:
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    return (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("start")))).cast("long")


def _with(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Join on keys that may be null."""
    other = table.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in table.columns if c not in keys])
    condition = F.lit(True)
    for k in keys:
        condition = condition & rows[k].eqNullSafe(other[f"_{k}"])
    return rows.join(other, condition).drop(*[f"_{k}" for k in keys])


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2,
                    seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of the mix that ``mix_sources`` describes: each document as often as it is taken, the last copy cut to the words still due.

    Each row is taken by its own share, so ids may repeat or be missing.
    """
    measured = docs.select(*_measures(seed, id_col, text_col, source_col), F.struct("*").alias("row"))
    sized = saved(measured.drop("row"), "document-sizes")
    copies = _with_shares(measured, sized, weights, share, max_epochs).filter("taken > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    due = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    whole = F.col("row")[text_col]
    words = F.regexp_extract_all(whole, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(due >= F.col("size"), whole).otherwise(F.array_join(F.slice(words, 1, due), ""))
    return copies.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
