"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes in full, so their tokens are two sets of
cuts in one row of bytes. Documents, and stretches of long ones, advance side
by side: each holds a place in both token lists, and one numpy step moves all
of them past the token that ends first. A step notes the pair of tokens that
met, and the places where both ended; stretches that are done drop out.

How often a pair of ids meets is counted over the corpus. Documents refer to
pairs by number in their block's list, so only each block's distinct pairs
travel to the counts and back, not every link.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inloom.llm.steps import saved
from inloom.llm.word_hashes import row_slices, text_buffers

BLOCK_PAIRS = 2_000_000  # pairs of its documents that a block holds
STRETCH = 256  # tokens that one place in the state vector passes
# How byte-level tokenizers cut a text before they merge bytes.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = regex.compile(r"\s{5000}")


class Vocabulary:
    """The bytes of each token id, end to end."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.append(0, np.cumsum(self.lengths))
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a row of tokens."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self._data[np.repeat(self._starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _named_bytes() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible ones for themselves, then from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE tokenizer of the ``tokenizers`` library, run by ``tiktoken``, which is faster.

    Its special tokens are plain text. Texts with very long white space, which
    ``tiktoken`` cannot cut, take the original.
    """

    def __init__(self, settings: str) -> None:
        import tiktoken

        parts, named = json.loads(settings), _named_bytes()
        special = {token["id"] for token in parts["added_tokens"]}
        known = {i: bytes(named[c] for c in token) for token, i in parts["model"]["vocab"].items() if i not in special}
        self.vocabulary = Vocabulary([known.get(i, b"") for i in range(max(known) + 1)])
        self._fast = tiktoken.Encoding("bytes", pat_str=_PIECES, mergeable_ranks={token: i for i, token in known.items()}, special_tokens={})
        self._settings, self._whole = settings, None

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._slowly(t) if len(t) > 5000 and _LONG_SPACE.search(t) else self._fast.encode_ordinary(t) for t in texts]

    def _slowly(self, text: str) -> list[int]:
        if self._whole is None:
            from tokenizers import Tokenizer

            self._whole = Tokenizer.from_str(self._settings)
            self._whole.encode_special_tokens = True
        return self._whole.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A ``sentencepiece`` model; it puts a space before each text itself."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        self.vocabulary = Vocabulary([self._bytes(i) for i in range(self._model.get_piece_size())])

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        if self._model.is_control(i) or self._model.is_unknown(i):
            return b""
        return bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace("\u2581", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([t[1:] for t in texts], num_threads=1)


class Tokens:
    """The tokens of some documents in one row."""

    def __init__(self, tokenizer: ByteTokenizer | PieceTokenizer, texts: list[str]) -> None:
        found = tokenizer.encode(texts)
        self.vocabulary = tokenizer.vocabulary
        self.counts = np.array([len(ids) for ids in found], np.int64)
        self.ids = np.fromiter(chain.from_iterable(found), np.int64, int(self.counts.sum()))

    def bytes_of_documents(self) -> np.ndarray:
        total = np.append(0, np.cumsum(self.vocabulary.lengths[self.ids]))
        return np.diff(total[np.append(0, np.cumsum(self.counts))])

    def clear(self, documents: np.ndarray) -> None:
        """Take the tokens of some documents away."""
        self.ids = self.ids[np.repeat(~documents, self.counts)]
        self.counts = np.where(documents, 0, self.counts)


def tokenized(a: ByteTokenizer, b: PieceTokenizer, texts: list[str | None]) -> tuple[Tokens, Tokens]:
    """The tokens of a space and each text; none where the text is empty or either tokenizer changes its bytes."""
    spaced = [" " + t if t else "" for t in texts]
    sides = Tokens(a, spaced), Tokens(b, spaced)
    encoded = [t.encode() for t in spaced]
    length = np.array([len(t) for t in encoded])
    changed = (sides[0].bytes_of_documents() != length) | (sides[1].bytes_of_documents() != length)
    for side in sides:
        side.clear(changed)
    length[changed] = 0
    data, ends = np.frombuffer(b"".join(t for t, n in zip(encoded, length) if n), np.uint8), np.cumsum(length)
    wrong = np.concatenate([np.flatnonzero(side.vocabulary.spelled(side.ids) != data) for side in sides])
    if len(wrong):
        changed = np.zeros(len(texts), bool)
        changed[np.searchsorted(ends, wrong, "right")] = True
        for side in sides:
            side.clear(changed)
    return sides


def merged(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of tokens whose bytes overlap, pair by pair, and of the last tokens of each group, in order."""
    a_length = a.vocabulary.lengths[a.ids]
    a_end, b_end = np.cumsum(a_length), np.cumsum(b.vocabulary.lengths[b.ids])
    inside = np.arange(len(a.ids)) - np.repeat(np.cumsum(a.counts) - a.counts, a.counts)
    at = np.flatnonzero(inside % STRETCH == 0)
    stop = np.append(at[1:], len(a.ids))[: len(at)]
    beside = np.searchsorted(b_end, a_end[at] - a_length[at], "right")
    links, cuts = [], []
    while len(at):
        links.append((at, beside))
        ahead = a_end[at] - b_end[beside]
        both = ahead == 0
        cuts.append((at[both], beside[both]))
        at, beside = at + (ahead <= 0), beside + (ahead >= 0)
        going = at < stop
        if not going.all():
            at, beside, stop = at[going], beside[going], stop[going]
    empty = [(np.zeros(0, np.int64),) * 2]
    (one, other), (a_cut, b_cut) = (map(np.concatenate, zip(*(pairs or empty))) for pairs in (links, cuts))
    return one, other, np.sort(a_cut), np.sort(b_cut)


class GroupWriter:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, ids: int) -> None:
        self._words = np.array([f"{i}{mark}".encode() for i in range(ids) for mark in ",|;"], object)

    def __call__(self, a: Tokens, b: Tokens, a_cut: np.ndarray, b_cut: np.ndarray) -> Iterator[bytes]:
        row = np.empty(len(a.ids) + len(b.ids), np.int64)
        for tokens, cut, before, mark in ((a, a_cut, np.append(0, b_cut + 1), 1), (b, b_cut, a_cut + 1, 2)):
            last = np.zeros(len(tokens.ids), np.int64)
            last[cut] = 1
            row[np.arange(len(last)) + before[np.cumsum(last) - last]] = tokens.ids * 3 + last * mark
        start = 0
        for end in np.cumsum(a.counts + b.counts):
            yield b"".join(self._words[row[start:end]])[:-1]
            start = end


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values))


def _align(settings: str, model: bytes, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_tokenizer, b_tokenizer = ByteTokenizer(settings), PieceTokenizer(model)
        b_ids = len(b_tokenizer.vocabulary.lengths)
        all_pairs = len(a_tokenizer.vocabulary.lengths) * b_ids
        write = GroupWriter(max(b_ids, all_pairs // b_ids))
        block, waiting, held = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            for rows in row_slices(text_buffers(batch.column(1))[1]):
                part = batch.slice(rows.start, rows.stop - rows.start)
                a, b = tokenized(a_tokenizer, b_tokenizer, part.column(1).to_pylist())
                one, other, a_cut, b_cut = merged(a, b)
                owner = np.repeat(np.arange(part.num_rows), a.counts)
                pairs, times = np.unique(owner[one] * all_pairs + a.ids[one] * b_ids + b.ids[other], return_counts=True)
                groups = np.bincount(owner[a_cut], minlength=part.num_rows)
                texts = [(hashlib.sha256(text).hexdigest() if digest else text.decode()) if text else "" for text in write(a, b, a_cut, b_cut)]
                documents = [part.column(0), pa.array(a.counts), pa.array(b.counts), pa.array(groups), pa.array(a.counts + b.counts - groups), pa.array(texts, pa.string())]
                waiting.append((documents, pairs % all_pairs, times, np.bincount(pairs // all_pairs, minlength=part.num_rows)))
                held += len(pairs)
                if held >= BLOCK_PAIRS:
                    yield from _block(block, waiting)
                    block, waiting, held = block + 1, [], 0
        if waiting:
            yield from _block(block, waiting)

    return run


def _block(block: int, waiting: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The rows of a block's documents, then those of its distinct pairs."""
    pairs, slots = np.unique(np.concatenate([pairs for _, pairs, _, _ in waiting]), return_inverse=True)
    totals = np.bincount(slots, np.concatenate([times for _, _, times, _ in waiting]), len(pairs)).astype(np.int64)
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "slots", "times", "first_slot", "pairs", "totals"]
    lists, start = pa.list_(pa.int64()), 0
    for documents, _, times, counts in waiting:
        n, used = len(counts), slots[start : start + len(times)]
        start += len(times)
        yield pa.record_batch([
            *documents, pa.array(np.full(n, block)), _lists(used.astype(np.int32), counts), _lists(times.astype(np.int32), counts),
            pa.nulls(n, pa.int64()), pa.nulls(n, lists), pa.nulls(n, lists)], names=names)
    nothing, some = [pa.nulls(1, column.type) for column in waiting[0][0]], pa.list_(pa.int32())
    for first in range(0, len(pairs), 10_000):
        part = slice(first, first + 10_000)
        yield pa.record_batch([
            *nothing, pa.array([block]), pa.nulls(1, some), pa.nulls(1, some), pa.array([first]), pa.array([pairs[part]], lists), pa.array([totals[part]], lists)], names=names)


def _scored(documents: pa.Table, values: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of each document's links."""
    count, best = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    slot = values["slot"].to_numpy()
    count[slot], best[slot] = values["count"].to_numpy(), values["best"].to_numpy()
    slots, times = (documents[name].combine_chunks() for name in ("slots", "times"))
    ends = np.cumsum(np.append(0, slots.value_lengths().to_numpy()))
    slots, times = slots.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    n_best, count_sum = (np.diff(np.append(0, np.cumsum(times * value[slots]))[ends]) for value in (best, count))
    return documents.select(["id", "n_a", "n_b", "n_groups", "n_links"]).append_column("n_best", pa.array(n_best)).append_column(
        "count_sum", pa.array(count_sum)).append_column("groups", documents["groups"])


def align_tokenizers(docs: DataFrame, byte_tokenizer_file: str | None = None, piece_model_file: str | None = None, digest: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) with those of a ``sentencepiece`` model (B), text by text.

    By default the files are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names. The driver reads them and sends
    them along. Both tokenizers read a space and the text, without special tokens.

    Places where an A and a B token both end cut a text in groups. Tokens whose
    bytes overlap are linked, and a link's count says how often its pair of ids
    is linked in all ``docs``. Returns ``id_col, n_a, n_b, n_groups, n_links,
    n_best`` (links with the highest count of their B id)``, count_sum`` (over
    links) and ``groups``, written ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the
    SHA-256 of that; one row per input row.

    Null and empty texts, and those whose bytes a tokenizer changes, have no
    tokens: zeros and an empty string. Rows that repeat an id, or have none,
    are aligned like any other. Other columns are not read. A text is held
    whole by its task, which takes about 100 bytes for each of its tokens.
    """
    with open(byte_tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        settings = file.read()
    with open(piece_model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    b_ids = len(PieceTokenizer(model).vocabulary.lengths)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counts = f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    aligned = saved(rows.mapInArrow(
        _align(settings, model, digest),
        f"{counts}, groups string, block bigint, slots array<int>, times array<int>, first_slot bigint, pairs array<bigint>, totals array<bigint>"), "aligned-texts")

    listed = aligned.filter("first_slot is not null").select("block", "first_slot", F.posexplode(F.arrays_zip("pairs", "totals")).alias("place", "met"))
    listed = listed.select("block", (F.col("first_slot") + F.col("place")).alias("slot"), F.col("met.pairs").alias("pair"), F.col("met.totals").alias("total"))
    counted = saved(listed.groupBy("pair").agg(F.sum("total").alias("count")).withColumn("b", F.col("pair") % b_ids), "pair-counts")
    highest = counted.groupBy("b").agg(F.max("count").alias("highest"))
    counted = counted.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    values = listed.join(saved(counted, "pair-values"), "pair").select(F.col("block").alias("values_of"), "slot", "count", "best")
    documents = aligned.filter("first_slot is null").drop("first_slot", "pairs", "totals")
    return documents.groupBy("block").cogroup(values.groupBy("values_of")).applyInArrow(
        _scored, f"{counts}, n_best bigint, count_sum bigint, groups string").withColumnRenamed("id", id_col)
