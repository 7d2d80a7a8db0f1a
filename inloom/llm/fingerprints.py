"""Document fingerprints by I-Match: hashes of the terms that tell documents apart.

The lexicon holds terms that are neither too common nor too rare in the
corpus. A document's lexicon terms are sorted and hashed once for each of
several random parts of the lexicon, so a change to some terms leaves the
hashes of the other parts as they were. Parts come in three sizes, which suit
short, average and long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inloom.llm.steps import saved

LEVELS = (4, 7, 10)  # parts of a level hold one term in 2**level
PARTS = 16  # per level
LEAST_PARTS = 6  # a likeness rests on at least so many
NO_TERMS = "-"


def _terms(text: Column) -> Column:
    """64-bit hashes of the distinct lower-case runs of letters and digits."""
    found = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.transform(found, lambda t: F.xxhash64(t)))  # numbers are told apart sooner than words


def lexicon(docs: DataFrame, low_idf: float = 0.2, high_idf: float = 0.9, text_col: str = "text") -> DataFrame:
    """The lexicon of ``docs``: one row per ``term``, as its 64-bit hash.

    A term belongs when its inverse document frequency, as a share of that of a
    term found once, lies between the bounds. Frequencies are counted over all
    documents.
    """
    count = docs.agg(F.greatest(F.count("*"), F.lit(2)).cast("double")).scalar()
    idf = 1 - F.log(F.col("df").cast("double")) / F.log(count)
    terms = docs.select(F.explode(_terms(F.col(text_col))).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    return saved(terms.filter((idf >= low_idf) & (idf <= high_idf)).select("term"), "lexicon")


def _in_parts(terms: Column, level: int) -> Column:
    """The terms of each part, in order, by bits of a term's hash that no other level uses.

    Terms are cut in four and each share in four again, which passes over them half as often as a pass per part.
    """
    first = sum(k for k in LEVELS if k < level)
    outside = ((1 << level) - PARTS) << first
    groups = F.array(F.filter(terms, lambda t: t.bitwiseAND(F.lit(outside).cast("long")) == 0) if outside else terms)
    for shift in (first + 2, first):
        quarters = F.array(*[F.lit(k << shift).cast("long") for k in range(4)])
        groups = F.flatten(F.transform(groups, lambda group: F.transform(
            quarters, lambda k: F.filter(group, lambda t: t.bitwiseAND(F.lit(3 << shift).cast("long")) == k))))
    return groups


def with_fingerprints(docs: DataFrame, lexicon_terms: DataFrame, columns: dict[str, str], block_col: str) -> DataFrame:
    """Add a fingerprint column for each text column: ``{"text": "fingerprint"}``.

    A fingerprint is the hashes of a text's terms in each part of the lexicon,
    ``-`` where it has none. Texts without any lexicon term get a hash of the
    whole text instead. Null counts as empty; equal texts have equal fingerprints.

    Rows of equal ``block_col`` look their terms up together, so a term found
    in many of them travels once. Some hundreds of rows a block serve best; the
    result does not depend on them, but rows without block find no terms. A new column replaces one of the same name.
    """
    # In steps: an expression used several times over is worked out once only if it is a column.
    texts = {name: F.coalesce(F.col(text_col), F.lit("")) for text_col, name in columns.items()}
    found = docs.withColumns({f"_{name}": _terms(text) for name, text in texts.items()})
    both = F.array_distinct(F.flatten(F.array(*[f"_{name}" for name in texts])))
    known = found.select(F.col(block_col).alias("_block"), F.explode(both).alias("term")).distinct().join(lexicon_terms, "term")
    known = known.groupBy("_block").agg(F.collect_list("term").alias("_known"))
    marked = found.join(known, F.col(block_col) == F.col("_block"), "left").withColumn(
        "_known", F.array_intersect(F.coalesce("_known", F.array().cast("array<bigint>")), both))  # hashes the row's terms, not the block's
    marked = marked.withColumns({f"_{name}": F.sort_array(F.array_intersect(f"_{name}", "_known")) for name in texts})
    return marked.withColumns({name: _fingerprint(text, F.col(f"_{name}")) for name, text in texts.items()}).drop("_block", "_known", *[f"_{name}" for name in texts])


def _fingerprint(text: Column, terms: Column) -> Column:
    def hashes(level: int) -> Column:
        return F.transform(_in_parts(terms, level), lambda p: F.when(F.size(p) == 0, NO_TERMS).otherwise(F.hex(F.hash(p).cast("long").bitwiseAND(0xFFFFFFFF))))

    return F.when(F.size(terms) == 0, F.hex(F.xxhash64(text))).otherwise(F.array_join(F.concat(*[hashes(level) for level in LEVELS]), "."))


def likeness(a: str, b: str) -> Column:
    """How alike two fingerprints are, 0 to 1: the share of equal parts, at the level where it is largest.

    Parts that are empty in both do not count, and a level with few parts to
    compare counts as if it had ``LEAST_PARTS``. Equal fingerprints are 1.
    """
    pairs = F.arrays_zip(F.split(a, r"\.").alias("a"), F.split(b, r"\.").alias("b"))
    shares = []
    for k in range(len(LEVELS)):
        level = F.slice(pairs, k * PARTS + 1, PARTS)
        filled = F.filter(level, lambda p: (F.coalesce(p["a"], F.lit(NO_TERMS)) != NO_TERMS) | (F.coalesce(p["b"], F.lit(NO_TERMS)) != NO_TERMS))
        equal = F.filter(filled, lambda p: p["a"] == p["b"])
        shares.append(F.size(equal) / F.greatest(F.size(filled), F.lit(LEAST_PARTS)))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.greatest(*shares))
