"""Conversations as training text with a loss mask.

Turns are formatted column by column: the lengths of all headers, contents and
footers give their places in the output, one index array says which byte goes
where, and everything is copied into a single buffer allocated for the batch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inloom.llm.word_hashes import row_slices, text_buffers

PART_BYTES = 64 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, its role, a line feed, its text, ``end``.

    Inside texts and roles, each of the ``reserved`` strings gets a backslash
    after its first character, on top of any that stand there already, so
    reading back removes exactly what formatting added.
    """

    start: str = "<s>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    learned_role: str = "assistant"

    def _pattern(self, backslashes: str) -> str:
        strings = sorted({self.start, self.end, *self.reserved}, reverse=True)
        heads = "".join(sorted({re.escape(s[0]) for s in strings}))
        return f"([{heads}])({backslashes})({'|'.join(re.escape(s[1:]) for s in strings)})"

    def escape(self, column: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(column, self._pattern(r"\\*"), r"\1\\\2\3")

    def unescape(self, text: str) -> str:
        return re.sub(self._pattern(r"\\+"), lambda m: m[1] + m[2][1:] + m[3], text)

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn, read back from formatted text."""
        for turn in formatted.split(self.start)[1:]:
            role, _, text = turn.removesuffix(self.end).partition("\n")
            yield self.unescape(role), self.unescape(text)


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Join string columns row by row in one new buffer.

    Also returns where each row's segments start in it, row after row, and its
    length at the end.
    """
    parts = [text_buffers(c) for c in columns]
    places = np.concatenate([[0], np.cumsum(np.stack([np.diff(offsets) for _, offsets in parts], 1).ravel())])
    out = np.empty(places[-1], np.uint8)
    for k, (data, offsets) in enumerate(parts):
        shift = np.repeat(places[k : -1 : len(parts)] - offsets[:-1], np.diff(offsets))
        source = np.arange(offsets[0], offsets[-1])
        out[source + shift] = data[source]
    return out, places


def _changes(ids: pa.Array) -> np.ndarray:
    """Where a value differs from the one before; null equals null."""
    before, after = ids.slice(0, len(ids) - 1), ids.slice(1)
    same = pc.or_(pc.fill_null(pc.equal(before, after), False), pc.and_(pc.is_null(before), pc.is_null(after)))
    return np.concatenate([[True], ~same.to_numpy(zero_copy_only=False)])


def _format(template: ChatTemplate, part_bytes: int):
    def formatted(turns: pa.RecordBatch, part: int) -> pa.RecordBatch:
        """Whole conversations; the first one's text is its part number ``part``."""
        roles = pc.replace_substring(turns.column(1).fill_null(""), "\n", " ")
        header = pc.binary_join_element_wise(template.start, template.escape(roles), "\n", "")
        footer = pa.array([template.end] * len(roles), pa.string())
        out, places = assemble([header, template.escape(turns.column(2).fill_null("")), footer])
        new = _changes(turns.column(0))
        first = np.flatnonzero(new)
        bounds = places[np.append(first, len(roles)) * 3]
        learned = np.flatnonzero(pc.equal(roles, template.learned_role).to_numpy(zero_copy_only=False))
        owner = np.cumsum(new)[learned] - 1
        text_start, text_end = places[learned * 3 + 1], places[learned * 3 + 2]
        spans = pa.StructArray.from_arrays([pa.array(text_start - bounds[owner]), pa.array(text_end - text_start)], names=["start", "length"])
        texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(out))
        span_ends = pa.array(np.searchsorted(owner, np.arange(len(first) + 1)), pa.int32())
        return pa.record_batch([
            turns.column(0).take(pa.array(first)), pa.array([part] + [0] * (len(first) - 1), pa.int32()),
            texts.cast(pa.string()), pa.ListArray.from_arrays(span_ends, spans),
        ], names=["id", "part", "formatted", "loss_spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, part, cut = None, 0, None  # turns of the last conversation; its part number; the id last cut
        for turns in (b.slice(r.start, r.stop - r.start) for b in batches for r in row_slices(text_buffers(b.column(2))[1])):
            if waiting is not None:
                turns = pa.Table.from_batches([waiting, turns]).combine_chunks().to_batches()[0]
            elif part and turns.column(0)[0].as_py() != cut:
                part = 0
            last = int(np.flatnonzero(_changes(turns.column(0)))[-1])
            if last:
                yield formatted(turns.slice(0, last), part)
                part = 0
            waiting = turns.slice(last)
            offsets = text_buffers(waiting.column(2))[1]
            if offsets[-1] - offsets[0] >= part_bytes:
                yield formatted(waiting, part)
                waiting, part, cut = None, part + 1, waiting.column(0)[0].as_py()
        if waiting is not None:
            yield formatted(waiting, part)

    return run


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_bytes: int = PART_BYTES,
                         id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id_col, part, formatted, loss_spans``.

    Turns are put in order of ``turn_col`` (null first; equal numbers by role,
    then text) and repeated rows are kept. ``loss_spans`` lists start and length,
    in bytes, of the texts to learn from. A conversation of more than
    ``part_bytes`` goes on in further rows, numbered by ``part`` and following
    one another, so a task holds no more than one part at a time.

    Null texts and roles count as empty, and a line feed in a role becomes a
    space. Rows without id form one conversation. Other columns are not read.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(role_col).alias("role"), F.col(text_col).alias("text"), F.col(turn_col).alias("turn"))
    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(
        _format(template, part_bytes), f"id {kind}, part int, formatted string, loss_spans array<struct<start:bigint,length:bigint>>"
    ).withColumnRenamed("id", id_col)


def _read_back(template: ChatTemplate):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        key = turns = learned = None
        counts = [0, 0, 0]  # turns, learned characters, formatted characters
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if turns is not None:
                        done.append((key, counts[0], turns.hexdigest(), counts[1], learned.hexdigest(), counts[2]))
                    key, turns, learned, counts = row["id"], hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, text in template.turns(row["formatted"]):
                    turns.update(f"{role}\n{text}\n".encode())
                    counts[0] += 1
                data = row["formatted"].encode()
                for span in row["loss_spans"]:
                    text = template.unescape(data[span["start"] : span["start"] + span["length"]].decode())
                    learned.update(text.encode())
                    counts[1] += len(text)
                counts[2] += len(row["formatted"])
            yield _digests(done, batch)
            done = []
        if turns is not None:
            yield _digests([(key, counts[0], turns.hexdigest(), counts[1], learned.hexdigest(), counts[2])], batch)

    def _digests(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        kinds = [like.schema.field("id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * 6
        return pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                               names=["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return run


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id") -> DataFrame:
    """Read formatted conversations back and digest what they say, to prove that nothing was lost.

    Takes the rows of ``format_conversations`` in the order it returns them.
    Returns ``id_col, n_turns, turns_sha256`` (role, line feed, text, line feed
    of each turn)``, loss_chars, loss_sha256`` (the text under the loss mask,
    unescaped) and ``formatted_chars``, one row per conversation.
    """
    rows = formatted.withColumnRenamed(id_col, "id")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _read_back(template), f"id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    ).withColumnRenamed("id", id_col)
