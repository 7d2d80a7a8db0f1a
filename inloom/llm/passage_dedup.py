"""Removal of repeated passages: long word sequences that occur earlier in the corpus.

Every window of ``width`` consecutive words is an edge of the corpus's De
Bruijn graph. Shipping each edge would cost many times the input, so edges are
compacted to paths before they leave a task:

1. *Anchors.* A window's anchor is the short word sequence inside it with the
   smallest hash. Neighbouring windows mostly share one, so a document becomes
   a list of paths, one row per seven or so windows, each with its source
   coordinates and a hash of all its words. Equal windows have equal anchors.
2. *Repeated paths.* Anchors that occur once are dropped by a join. Where all
   paths of an anchor have the same words, the path does not branch: its first
   occurrence stays and every later one is repeated as a whole.
3. *Branching paths.* Where they differ, one occurrence of each is opened to
   its windows again, which are compared one by one.
4. The coordinates found are joined back to the texts, and covered words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inloom.llm.steps import saved
from inloom.llm.word_hashes import RangeHasher, WordHasher, ngram_hashes, text_buffers

ANCHOR_WORDS = 6
_PLACE_BITS = 24  # a word's place in a slice of text, kept in the low bits of its order


def _paths(width: int):
    span = width - ANCHOR_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, ranges = WordHasher(), RangeHasher()
        for batch in batches:
            ids, tags = batch.column(0), batch.column(2)
            for words in hasher(batch.column(1)):
                rows = np.arange(words.rows.start, words.rows.stop)
                counts = np.diff(words.first)
                windows = np.maximum(counts - width + 1, 0)
                if not windows.any():
                    continue
                row = np.repeat(np.arange(len(rows)), windows)
                at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + words.first[row]
                grams = ngram_hashes(words.hashes, ANCHOR_WORDS)
                anchor = _anchors(grams, span)[at]
                new = np.ones(len(at), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new)
                length = np.diff(np.append(first, len(at)))
                start = at[first]
                yield pa.record_batch([
                    pa.array(grams[anchor[first]].view(np.int64)),
                    pa.array(ranges(words.hashes, start, start + length + width - 1).view(np.int64)),
                    ids.take(pa.array(rows[row[first]])), tags.take(pa.array(rows[row[first]])),
                    pa.array((start - words.first[row[first]]).astype(np.int32)), pa.array(length.astype(np.int32)),
                ], names=["anchor", "path", "id", "tag", "start", "windows"])

    return run


def _anchors(grams: np.ndarray, span: int, place_bits: int = _PLACE_BITS) -> np.ndarray:
    """Place of the smallest of each ``span`` consecutive hashes, found in overlapping slices whose places fit ``place_bits``."""
    bits, most, places = np.uint64(place_bits), 1 << place_bits, []
    for start in range(0, len(grams) - span + 1, most - span + 1):
        part = grams[start : start + most]
        order = (part >> bits << bits) | np.arange(len(part), dtype=np.uint64)
        places.append((_sliding_min(order, span) & np.uint64(most - 1)).astype(np.int64) + start)
    return np.concatenate(places)


def _sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of each ``span`` consecutive values, by doubling."""
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        values = np.minimum(values[: len(values) - step], values[step:])
        covered += step
    return values


def _windows(width: int):
    """The single windows of listed paths: two hashes and the coordinates of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, ranges = WordHasher(), RangeHasher()
        for batch in batches:
            paths = batch.column(3)
            for words in hasher(batch.column(1)):
                part = paths.slice(words.rows.start, words.rows.stop - words.rows.start)
                row = np.repeat(np.arange(len(part)), np.diff(part.offsets.to_numpy()))
                listed = part.flatten()
                start, length = (listed.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                at = np.repeat(start, length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                row = np.repeat(row, length)
                place = at + words.first[row]
                take = pa.array(row + words.rows.start)
                yield pa.record_batch([
                    pa.array(ranges(words.hashes, place, place + width).view(np.int64)),
                    pa.array(ngram_hashes(words.hashes, width)[place].view(np.int64)),
                    batch.column(0).take(take), batch.column(2).take(take), pa.array(at.astype(np.int32)),
                ], names=["window_a", "window_b", "id", "tag", "start"])

    return run


def _without(width: int):
    """Texts less the words that their repeated spans cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            total, removed, kept = [], [], []
            for row, spans in enumerate(batch.column(3)):
                words = data[offsets[row] : offsets[row + 1]].tobytes().split()
                keep = np.ones(len(words), bool)
                for span in spans.as_py() or ():
                    keep[span["start"] : span["start"] + span["windows"] + width - 1] = False
                total.append(len(words))
                removed.append(int(len(words) - keep.sum()))
                kept.append(b" ".join(words[i] for i in np.flatnonzero(keep)) if removed[-1] else b" ".join(words))
            yield pa.record_batch([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept_text"])

    return run


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """Remove every word covered by a ``width``-word window that occurs earlier in ``docs``.

    Earlier means in a document with a smaller id, or further ahead in the same
    one. Windows are judged on the input texts, so the first occurrence of a
    passage always stays whole. Returns ``id_col, n_words, n_removed,
    kept_text``, one row per input row, the kept words joined by one space.

    Null texts have no words; texts below ``width`` words stay whole. A null id
    sorts first. Exact copies of a row under one id count as one document and
    get the same result; different texts under one id are told apart by a hash
    of the text. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.hash(text_col).alias("tag"))
    kind = texts.schema["id"].dataType.simpleString()
    source = f"id {kind}, tag int, start int"
    paths = texts.mapInArrow(_paths(width), f"anchor bigint, path bigint, {source}, windows int")
    repeated = saved(
        paths.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("path") != F.max("path")).alias("branches"))
        .filter("n > 1").drop("n"), "repeated-anchors"
    )  # saved, so that the join alone reads the rows of a common anchor and Spark can split them
    repeats = saved(paths.join(repeated, "anchor"), "repeated-paths")
    here = F.struct("id", "tag", "start")
    origins = repeats.groupBy("anchor", "path").agg(
        F.min(F.struct("id", "tag", "start", "windows")).alias("origin"), F.first("branches").alias("branches"), F.count("*").alias("n"))
    whole = repeats.join(origins.filter("n > 1").select("anchor", "path", "origin"), ["anchor", "path"]).filter(
        ~here.eqNullSafe(F.struct("origin.id", "origin.tag", "origin.start"))).select("id", "tag", "start", "windows")

    opened = _by_text(texts, origins.filter("branches").select("origin.*")).mapInArrow(
        _windows(width), f"window_a bigint, window_b bigint, {source}")
    opened = saved(opened, "opened-windows")
    earliest = opened.groupBy("window_a", "window_b").agg(F.min(here).alias("origin"), F.count("*").alias("n")).filter("n > 1")
    single = opened.join(earliest, ["window_a", "window_b"]).filter(~here.eqNullSafe(F.col("origin"))).select(
        "id", "tag", "start", F.lit(1).alias("windows"))

    cleaned = _by_text(texts, whole.unionByName(single), "left").mapInArrow(
        _without(width), f"id {kind}, n_words bigint, n_removed bigint, kept_text string")
    return cleaned.withColumnRenamed("id", id_col)


def _by_text(texts: DataFrame, spans: DataFrame, how: str = "inner") -> DataFrame:
    """Texts with the list of their spans; a list is never longer than its text."""
    lists = spans.distinct().groupBy("id", "tag").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    lists = lists.select(F.col("id").alias("span_id"), F.col("tag").alias("span_tag"), "spans")
    return texts.join(lists, texts.id.eqNullSafe(lists.span_id) & (texts.tag == lists.span_tag), how).select("id", "text", "tag", "spans")
