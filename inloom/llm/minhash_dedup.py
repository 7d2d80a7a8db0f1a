"""Near-duplicate documents by b-bit MinHash.

1. Every document becomes its set of word shingles, and the set a signature:
   band keys for finding candidates, and the low bits of the minima, packed in
   bit planes, for estimating similarity.
2. Documents with equal sets form a class, represented by its smallest id, so
   copies are never compared with one another.
3. In each band bucket, members are compared with one member, then with
   another. These candidates pass a loose test on the collision-corrected
   estimate, read from bit counts, and are confirmed on their full shingle sets.
4. Buckets whose members are still not in one component are compared in full,
   in blocks, so no link between different texts is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inloom.llm.components import connected_components
from inloom.llm.steps import checkpointed, giving_back, saved
from inloom.llm.word_hashes import RangeHasher, WordHasher, mixed, ngram_hashes

BANDS, ROWS = 32, 4  # a pair of similarity 0.75 shares no band in 5 cases of a million
HASHES = BANDS * ROWS
LOW_BITS = 4
ESTIMATE_MARGIN = 0.2  # five standard errors of the estimate
BLOCK_SETS = 400  # of a bucket that are compared with one another at once


def _shingle_sets(batch: pa.RecordBatch, width: int, hasher: WordHasher, ranges: RangeHasher) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row; a text shorter than a shingle is one shingle."""
    for words in hasher(batch.column(1)):
        grams = ngram_hashes(words.hashes, width)
        first = words.first
        whole = ranges(words.hashes, first[:-1], first[1:])
        for row in range(len(first) - 1):
            start, end = first[row], first[row + 1]
            if end - start >= width:
                yield np.unique(grams[start : end - width + 1])
            else:
                yield whole[row : row + (end > start)]


def _signatures(width: int):
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)

    def minima(shingles: np.ndarray) -> np.ndarray:
        low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
        codes = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(codes), 1024):
            np.minimum(low, (codes[at : at + 1024, None] * factors + shifts).min(axis=0), out=low)
        return low

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, ranges = WordHasher(lower=True), RangeHasher()
        for batch in batches:
            n = batch.num_rows
            sizes, keys, low = np.zeros(n, np.int64), np.zeros((2, n), np.uint64), np.zeros((n, HASHES), np.uint32)
            for row, shingles in enumerate(_shingle_sets(batch, width, hasher, ranges)):
                sizes[row] = len(shingles)
                if len(shingles):
                    keys[0, row] = shingles.sum(dtype=np.uint64)
                    keys[1, row] = mixed(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)
                    low[row] = minima(shingles)
            bands = low.reshape(n, BANDS, ROWS).astype(np.uint64)
            band_keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(n, 0)
            for j in range(ROWS):
                band_keys = mixed(band_keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, j])
            spread = mixed(low.astype(np.uint64))
            planes = np.concatenate([np.packbits((spread >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1) for b in range(LOW_BITS)], axis=1)
            yield pa.record_batch([
                batch.column(0), pa.array(sizes), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                _lists(band_keys.view(np.int64)), _lists(np.ascontiguousarray(planes).view(np.int64)),
            ], names=["id", "n_shingles", "set_a", "set_b", "bands", "planes"])

    return run


def _lists(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, (n + 1) * width, width), pa.int32()), pa.array(rows.ravel()))


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, ranges = WordHasher(lower=True), RangeHasher()
        for batch in batches:
            sets = list(_shingle_sets(batch, width, hasher, ranges))
            ends = np.cumsum([0, *map(len, sets)])
            values = np.concatenate(sets or [np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))], names=["id", "shingles"])

    return run


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two packed signatures: equal low bits counted, less those equal by chance."""
    longs = HASHES // 64
    differing = []
    for k in range(longs):
        planes = [F.get(a, F.lit(p * longs + k)).bitwiseXOR(F.get(b, F.lit(p * longs + k))) for p in range(LOW_BITS)]
        union = planes[0]
        for plane in planes[1:]:
            union = union.bitwiseOR(plane)
        differing.append(F.bit_count(union))
    equal = 1 - sum(differing[1:], differing[0]) / F.lit(HASHES)
    chance = 2.0**-LOW_BITS
    return (equal - chance) / (1 - chance)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 75) -> DataFrame:
    """Group documents whose word shingle sets overlap by ``percent`` or more, directly or in a chain.

    Returns ``id_col, n_shingles, component_id, kept``, one row per input row:
    the size of its set, the smallest id of its group, and whether it is the
    one that stays. Words are runs of non-space characters with A-Z folded; a
    text shorter than ``width`` words is one shingle. Null, empty and blank
    texts have no shingles and stay alone. Rows that repeat an id share its
    result; a row without id joins its group but is kept only where no other
    row could stand for it. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = saved(texts.mapInArrow(
        giving_back(_signatures(width)),
        f"id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, planes array<bigint>",
    ), "signatures")
    filled = signed.filter("n_shingles > 0 and id is not null")
    # Aggregated sides are saved before their joins, so that Spark can split the rows of a large group.
    classes = saved(filled.groupBy("set_a", "set_b").agg(F.min("id").alias("rep")), "set-classes")
    first = filled.join(classes, (filled.id == classes.rep) & (filled.set_a == classes.set_a)).select("rep", "bands", "planes").dropDuplicates(["rep"])
    buckets = first.select("rep", F.explode("bands").alias("band"))
    shared = saved(buckets.groupBy("band").agg(F.min("rep").alias("centre"), F.count("*").alias("n")).filter("n > 1").drop("n"), "shared-bands")
    members = saved(buckets.join(shared, "band"), "buckets")
    involved = members.select(F.col("rep").alias("id")).distinct()
    sets = saved(
        texts.join(involved, "id", "left_semi").mapInArrow(giving_back(_sets(width)), f"id {kind}, shingles array<bigint>")
        .join(signed.select("id", "planes"), "id").dropDuplicates(["id"]), "shingle-sets"
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter("a != b").distinct()
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("planes").alias(f"planes_{side}")), side)
        pairs = pairs.filter(estimated_similarity("planes_a", "planes_b") >= percent / 100 - ESTIMATE_MARGIN).select("a", "b")
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
        both = F.size(F.array_intersect("set_a", "set_b"))
        return pairs.filter(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")

    roots = connected_components(confirmed(members.select(F.col("rep").alias("a"), F.col("centre").alias("b"))))
    for compare_all in (False, True):
        placed = members.select("band", "rep").join(roots, members.rep == roots.node, "left").select("band", "rep", F.coalesce("root", "rep").alias("root"))
        split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("band")
        placed = checkpointed(placed.join(split, "band"))
        if placed.isEmpty():
            break
        links = _bucket_links(placed, sets, percent, kind) if compare_all else confirmed(_spread_stars(placed))
        roots = connected_components(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    result = (
        signed.select("id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
        .join(roots, F.col("rep") == F.col("node"), "left")
        .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "rep")).otherwise(F.col("id")).alias("component_id"))
    )
    return result.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _spread_stars(placed: DataFrame) -> DataFrame:
    """Each member with one member of its bucket picked by hash, so buckets differ in their centres."""
    centre = placed.groupBy("band").agg(F.min_by(F.struct("rep", "root"), F.xxhash64("band", "rep")).alias("centre"))
    return placed.join(centre, "band").filter("root != centre.root").select(F.col("rep").alias("a"), F.col("centre.rep").alias("b"))


def _bucket_links(placed: DataFrame, sets: DataFrame, percent: int, kind: str) -> DataFrame:
    """Links that join components inside a bucket, from comparing all its members' full sets.

    Buckets with the same members are compared once. A large bucket is cut in
    blocks, and each pair of blocks is one group of bounded size; a group
    returns one link per member at most, whatever the number of similar pairs.
    """
    buckets = placed.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("members"))
    buckets = buckets.groupBy("n", "members").agg(F.min("band").alias("band")).select("band", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.hash("rep"), F.col("blocks"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    rows = placed.join(buckets, "band").select("band", "rep", "root", F.explode(others).alias("pair"))
    rows = rows.join(sets.select(F.col("id").alias("rep"), "shingles"), "rep")
    return rows.groupBy("band", "pair").applyInArrow(_joined(percent), f"a {kind}, b {kind}")


def _joined(percent: int):
    def run(members: pa.Table) -> pa.Table:
        members = members.combine_chunks()
        reps, sets = members["rep"].combine_chunks(), members["shingles"].combine_chunks()
        n, sizes = len(reps), np.diff(sets.offsets.to_numpy())
        both = _intersections(sets.flatten().to_numpy(), np.repeat(np.arange(n), sizes), n)
        root = members["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        near = (100 * both >= percent * (sizes[:, None] + sizes - both)) | (root[:, None] == root)
        least = np.arange(n)
        while True:  # the smallest place reachable from each member
            lower = np.where(near, least, n).min(1)
            if (lower == least).all():
                break
            least = lower
        moved = np.flatnonzero(root[least] != root)
        return pa.table({"a": reps.take(pa.array(moved)), "b": reps.take(pa.array(least[moved]))})

    return run


def _intersections(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, added up over a few thousand shingles at a time."""
    _, code, count = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = count > 1
    column, used = (np.cumsum(shared) - 1)[code], shared[code]
    column, owner = column[used], owner[used]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((n, n), np.int64)
    for start in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        has = np.zeros((n, min(4096, int(shared.sum()) - start)), np.float32)
        has[owner[part], column[part] - start] = 1
        both += (has @ has.T).astype(np.int64)
    return both
