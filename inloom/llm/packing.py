"""Packing tokenised documents into fixed-length training sequences.

Each task packs the documents it reads: there is no shuffle, and it holds one
block of tokens at a time. A document longer than a sequence first fills whole
sequences; what remains of it joins the block's pieces. The next sequence
starts with the longest piece and takes the pieces whose lengths together come
closest to the room left (minimum bin slack).
"""

from __future__ import annotations

import json
import os
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inloom.llm.steps import giving_back

BLOCK_TOKENS = 4_000_000
CACHED_WORDS = 400_000
_TOKEN_BYTES = 4
_LATIN = regex.compile("[!-;=-~\u00a1-\u017f]*").fullmatch  # no spaces, marks to compose, or "<", which starts special tokens


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``room`` as far as possible.

    ``lengths`` are the keys of ``counts`` in rising order. Bit ``s`` of
    ``sums`` says that pieces seen so far can add up to ``s``; a length with
    many pieces is entered in groups of 1, 2, 4 and so on.
    """
    sums, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in reversed(lengths[: bisect_left(lengths, room + 1)]):
        left, group = min(counts[length], room // length), 1
        while left:
            group = min(group, left)
            steps.append((sums, length, group))
            sums |= (sums << (length * group)) & within
            left -= group
            group *= 2
        if sums >> room & 1:
            break
    total, taken = sums.bit_length() - 1, defaultdict(int)
    for before, length, group in reversed(steps):
        if not before >> total & 1:
            taken[length] += group
            total -= length * group
    return taken


@dataclass(frozen=True)
class Piece:
    id: object
    start: int
    tokens: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.tokens) // _TOKEN_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.id, self.start, self.tokens[: at * _TOKEN_BYTES], self.doc_tokens),
                Piece(self.id, self.start + at, self.tokens[at * _TOKEN_BYTES :], self.doc_tokens))


class Packer:
    """Pieces waiting for a sequence, by length."""

    def __init__(self, capacity: int, max_gap: int) -> None:
        self.capacity, self.max_gap = capacity, max_gap
        self.waiting: dict[int, list[Piece]] = defaultdict(list)
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        if not self.waiting[len(piece)]:
            insort(self.lengths, len(piece))
        self.waiting[len(piece)].append(piece)
        self.tokens += len(piece)

    def _take(self, length: int) -> Piece:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            self.lengths.pop(bisect_left(self.lengths, length))
        self.tokens -= length
        return piece

    def next_sequence(self) -> list[Piece]:
        """The longest piece and its closest fill; a gap over ``max_gap`` is closed by cutting a piece."""
        pieces = [self._take(self.lengths[-1])]
        room = self.capacity - len(pieces[0])
        for length, n in closest_fill({k: len(self.waiting[k]) for k in self.lengths}, self.lengths, room).items():
            pieces += [self._take(length) for _ in range(n)]
            room -= n * length
        if room > self.max_gap and self.lengths:
            head, rest = self._take(self.lengths[bisect_left(self.lengths, room)]).cut(room)
            pieces.append(head)
            self.add(rest)
        return pieces


class WordTokens(dict):
    """Token bytes of space-separated words, worked out when first asked for.

    Most new words are Latin. With a byte-level tokenizer that lower-cases, such a
    word's pieces go straight to the merge model, which gives the same tokens as
    the whole tokenizer at a fraction of the time. All other words, and those
    that could hold a special token, take the whole tokenizer.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__()
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer, self._merge, self._pieces = tokenizer, tokenizer.model.tokenize, {}
        pattern = _piece_pattern(json.loads(tokenizer.to_str()))
        self._split = pattern and regex.compile(pattern).findall
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._byte_names = {code: as_bytes(chr(code))[0][0] for code in range(0xA1, 0x308)}

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
            self._pieces.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        if self._split and _LATIN(word):
            lower = word.lower()
            tokens = b"".join(map(self._piece, [lower] if lower.isalpha() else self._split(lower)))
        else:
            tokens = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = tokens
        return tokens

    def _piece(self, piece: str) -> bytes:
        tokens = self._pieces.get(piece)
        if tokens is None:
            named = piece if piece.isascii() else piece.translate(self._byte_names)
            tokens = self._pieces[piece] = array("I", [token.id for token in self._merge(named)]).tobytes()
        return tokens


def _piece_pattern(settings: dict) -> str | None:
    """The pattern that cuts words into pieces, if a tokenizer lower-cases, cuts by pattern and merges bytes, and does nothing else."""
    def kinds(part: str, steps: str) -> list[str]:
        return [step["type"] for step in (settings[part] or {}).get(steps, [])]

    if kinds("normalizer", "normalizers") != ["NFC", "Replace", "Lowercase"] or kinds("pre_tokenizer", "pretokenizers") != ["Split", "ByteLevel"]:
        return None
    cut = settings["pre_tokenizer"]["pretokenizers"][0]
    return cut["pattern"].get("Regex") if cut["behavior"] == "Removed" and cut["invert"] else None


def _pack(tokenizer_json: str, end_id: int, capacity: int, max_gap: int):
    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        from tokenizers import Tokenizer

        words, packer, end = WordTokens(Tokenizer.from_str(tokenizer_json)), Packer(capacity, max_gap), array("I", [end_id]).tobytes()
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                tokens = words.encode(text.as_py() or "") + end
                n = len(tokens) // _TOKEN_BYTES
                whole = n - n % capacity
                for at in range(0, whole, capacity):
                    yield [Piece(key.as_py(), at, tokens[at * _TOKEN_BYTES : (at + capacity) * _TOKEN_BYTES], n)]
                if whole < n:
                    packer.add(Piece(key.as_py(), whole, tokens[whole * _TOKEN_BYTES :], n))
                if packer.tokens >= BLOCK_TOKENS:
                    while packer.tokens >= BLOCK_TOKENS // 8:
                        yield packer.next_sequence()
        while packer.tokens:
            yield packer.next_sequence()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        kinds = [None, *[pa.int64()] * 5, pa.binary()]

        def typed() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds[0] = batch.schema.field(0).type  # ids that are all null do not tell their type
                yield batch

        columns: list[list] = [[] for _ in range(7)]
        for number, pieces in enumerate(sequences(typed())):
            offset = 0
            for piece in pieces:
                for column, value in zip(columns, (piece.id, piece.start, len(piece), piece.doc_tokens, first + number, offset, piece.tokens)):
                    column.append(value)
                offset += len(piece)
            if number % 500 == 499:
                yield _record(columns, kinds)
                columns = [[] for _ in range(7)]
        if columns[0]:
            yield _record(columns, kinds)

    def _record(columns: list[list], kinds: list[pa.DataType]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2, capacity: int = 4096,
                   max_gap: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise ``docs``, end each with ``end_id`` and pack them in sequences of ``capacity`` tokens.

    ``tokenizer_file`` is a file of the ``tokenizers`` library whose tokens never
    span a space or line feed; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR
    names. The driver reads it and sends it along. Returns one row per piece:
    ``id_col, start`` (tokens of the document before it)``, length, doc_tokens,
    sequence_id, offset`` (place in the sequence) and ``tokens``, its ids as
    little-endian 32-bit integers. Documents within the capacity stay whole
    unless a sequence would otherwise end in a gap of over ``max_gap`` tokens;
    only the last sequence of a task may have a larger one.

    Null and empty texts are the end token alone. Rows that repeat an id, or
    have none, are packed like any other. Other columns are not read.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        giving_back(_pack(tokenizer_json, end_id, capacity, max_gap)),
        f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary",
    ).withColumnRenamed("id", id_col)
