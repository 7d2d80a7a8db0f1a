"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

1. A turn becomes a 64-bit code of its role and text, a conversation the list
   of its codes. Texts are not moved.
2. Conversations are sorted by their codes across the cluster, in ranges cut
   within groups of equal ones too. Those under one node then follow one another.
3. Each range is a matrix of codes, padded to equal length and sorted. Where a
   row first differs from the one above, its own nodes start; the rows down to
   the next start are a node's members, and one pass sums over all nodes.
4. Nodes that go on in the next range are added up by their paths. Every sum is
   one over rows, so the parts need only be added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inloom.llm.steps import checkpointed, saved
from inloom.llm.word_hashes import RangeHasher

RANGE_TURNS = 2_000_000  # in a task; it holds about 100 bytes for each
WIDTH = 32  # turns compared at once
BATCH_NODES = 50_000
WORD = r"[^\x20\x09-\x0D]+"
_NO_TURN = np.iinfo(np.int64).min
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class Trie(NamedTuple):
    """``nodes``: one row per node, named by its smallest member and its depth.

    ``ends``: the conversations that end at a node, as lists in order of
    ``part``. Ids rise within a list and from one part to the next.
    """

    nodes: DataFrame
    ends: DataFrame


def _sorted_rows(ids: np.ndarray, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Conversations in order of their turns, then ids, and how many turns each shares with the one before it."""
    length = np.diff(first)
    rows = np.lexsort((ids, length > 0))
    node, shared = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    longer, depth = np.flatnonzero(length[rows] > 0), 0
    while len(longer):
        at = rows[longer]
        places = depth + np.arange(WIDTH)
        turns = np.where(places < length[at][:, None], codes[np.minimum(first[at][:, None] + places, len(codes) - 1)], _NO_TURN)
        order = np.lexsort((ids[at], length[at] > depth + WIDTH, *turns.T[::-1], node[longer]))
        rows[longer] = at = at[order]
        starts = np.ones(turns.shape, bool)
        np.not_equal(turns[order][1:], turns[order][:-1], out=starts[1:])
        same_node = np.append(False, np.diff(node[longer]) == 0)
        starts[:, 0] |= ~same_node
        np.logical_or.accumulate(starts, axis=1, out=starts)
        shared[longer[same_node]] = np.minimum(depth + WIDTH - starts.sum(1), length[at])[same_node]
        node[longer] = np.cumsum(starts[:, -1])
        depth += WIDTH
        longer = longer[length[at] > depth]
    return rows, shared


def _nodes(ids: np.ndarray, codes: np.ndarray, words: np.ndarray, first: np.ndarray, before: int, after: int) -> pa.Table:
    """All nodes of one range, whose first and last row share ``before`` and ``after`` turns with its neighbours' rows."""
    rows, shared = _sorted_rows(ids, codes, first)
    ids, first, length = ids[rows], first[:-1][rows], np.diff(first)[rows]
    n, total = len(ids), np.append(0, np.cumsum(words))
    last_of_path = np.append(shared[1:], after) < length  # no further conversation ends here or goes on
    offset = np.append(0, np.cumsum(length + 1))
    row = np.repeat(np.arange(n), length + 1)
    depth = np.arange(len(row)) - offset[row]
    by_depth = np.argsort(depth, kind="stable")
    row, depth = row[by_depth], depth[by_depth]
    shared[0] = -1
    start = np.flatnonzero(shared[row] < depth)
    shared[0] = before
    end = np.append(start[1:], len(row))
    above = np.maximum(depth - 1, 0)
    ends_here = depth == length[row]

    place = np.empty(len(row), np.int64)
    place[by_depth] = np.arange(len(row))
    top, level = row[start], depth[start]
    parent = np.searchsorted(start, place[offset[top] + np.maximum(level - 1, 0)], "right") - 1
    cut = ((top == 0) & (level <= before)) | ((row[end - 1] == n - 1) & (level <= after))
    paths = RangeHasher()(codes.astype(np.uint64), first[top[cut]], first[top[cut]] + level[cut]).view(np.int64)
    path = np.zeros(len(start), np.int64)
    path[cut] = paths
    smallest = np.minimum.reduceat(ids[row], start)
    root = level == 0
    saved_tokens = total[first[row] + np.maximum(shared[row], above)] - total[first[row] + above]
    ends = np.append(0, np.cumsum(np.add.reduceat(ends_here.astype(np.int64), start)))
    return pa.table({
        "depth": level, "conv_id": smallest, "path": pa.array(path, mask=~cut),
        "parent_conv_id": pa.array(smallest[parent], mask=root | cut[parent]), "parent_path": pa.array(path[parent], mask=root | ~cut[parent]),
        "n_convs": end - start, "n_children": np.add.reduceat(((shared[row] <= depth) & (depth < length[row])).astype(np.int64), start),
        "n_leaves": np.add.reduceat(last_of_path[row].astype(np.int64), start), "saved_tokens": np.add.reduceat(saved_tokens, start),
        "ends": pa.LargeListArray.from_arrays(ends, ids[row[ends_here]]).cast(pa.list_(pa.int64())),
    })


def _ranges(neighbours: dict[int, tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held = pa.Table.from_batches([b for b in batches if b.num_rows] or [], schema=None) if part in neighbours else None
        if held is None:
            return
        held = held.combine_chunks()
        codes, words = held["codes"].combine_chunks(), held["words"].combine_chunks()
        first = np.append(0, np.cumsum(np.diff(codes.offsets.to_numpy())))
        found = _nodes(held["id"].to_numpy(), np.maximum(codes.flatten().to_numpy(), _NO_TURN + 1), words.flatten().to_numpy().astype(np.int64), first, *neighbours[part])
        yield from found.append_column("part", pa.array([part] * len(found), pa.int32())).combine_chunks().to_batches(BATCH_NODES)

    return run


def _turns_shared(a: str, b: str) -> Column:
    """How many turns two conversations have in common from the start; -1 where one is missing."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(differs.isNull(), -1).when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def conversation_trie(turns: DataFrame, turnless: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> Trie:
    """The trie of all conversations in ``turns``, and of those in ``turnless``, which may have no turn.

    A node is a distinct opening: the first ``depth`` turns, by role and text,
    of at least one conversation; its members are those that start with it. The
    root, without turns, has all. Nodes have the columns ``conv_id, depth,
    parent_conv_id`` (null for the root)``, n_convs`` (members)``, n_children,
    n_leaves`` (nodes without children at or under it) and ``saved_tokens``:
    over the nodes at or under it, the words of the last turn times the members
    beyond the first.

    Turns are put in order of ``turn_col``, null first; those with the same
    number stand in an order that depends on their contents alone. Null roles
    and texts count as empty. Repeated rows are repeated turns. Rows without id
    belong to no conversation. Ids are whole numbers. An empty table has no nodes.
    """
    spark = turns.sparkSession
    contents = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col)]
    rows = turns.select(F.col(id_col).cast("bigint").alias("id"), F.struct(
        F.col(turn_col).alias("turn"), F.xxhash64(*contents).alias("code"), F.regexp_count(contents[1], F.lit(WORD)).alias("words")).alias("turn"))
    if turnless is not None:
        rows = rows.unionByName(turnless.select(F.col(id_col).cast("bigint").alias("id")), allowMissingColumns=True)
    paths = saved(rows.filter("id is not null").groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "id", F.col("turns.code").alias("codes"), F.col("turns.words").alias("words")), "conversation-paths")

    size = paths.agg(F.sum(F.size("codes") + 1)).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_TURNS)
    ranges = checkpointed(paths.repartitionByRange(tasks, "codes", "id"))
    edges = ranges.groupBy(F.spark_partition_id().alias("part")).agg(F.min("codes").alias("low"), F.max("codes").alias("high"))
    along = Window.orderBy("part")
    edges = edges.withColumns({"previous": F.lag("high").over(along), "following": F.lead("low").over(along)})
    neighbours = {r.part: (r.before, r.after) for r in edges.select(
        "part", _turns_shared("low", "previous").alias("before"), _turns_shared("high", "following").alias("after")).collect()}

    sums = ", ".join(f"{name} bigint" for name in _SUMS)
    found = saved(ranges.mapInArrow(
        _ranges(neighbours), f"depth bigint, conv_id bigint, path bigint, parent_conv_id bigint, parent_path bigint, {sums}, ends array<bigint>, part int"), "trie-parts")
    across = saved(found.filter("path is not null").groupBy("depth", "path").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_path").alias("parent_path"), F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in _SUMS]), "trie-joints")

    columns = ["conv_id", "depth", "parent_conv_id", "parent_path", *_SUMS]
    nodes = found.filter("path is null").select(columns).unionByName(across.select(columns))
    names = across.select((F.col("depth") + 1).alias("depth"), F.col("path").alias("parent_path"), F.col("conv_id").alias("joint"))
    nodes = nodes.join(names, ["depth", "parent_path"], "left").select("conv_id", "depth", F.coalesce("parent_conv_id", "joint").alias("parent_conv_id"), *_SUMS)
    ends = found.filter(F.size("ends") > 0).join(across.select("depth", "path", F.col("conv_id").alias("joint")), ["depth", "path"], "left").select(
        F.coalesce("joint", "conv_id").alias("conv_id"), "depth", "part", F.col("ends").alias("members"))
    return Trie(nodes, ends)


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key = digest = None
    for batch in batches:
        done: list[tuple] = []
        for *node, text in zip(*(column.to_pylist() for column in batch.columns)):
            if node == key:
                digest.update(b"," + text.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = node, hashlib.sha256(text.encode())
        yield _digest_rows(done)
    if key:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["conv_id", "depth", "ends_sha256"])


def with_end_digests(trie: Trie) -> DataFrame:
    """The nodes with ``ends_sha256``: a digest of the ids that end there, in rising order, joined by commas."""
    lists = trie.ends.select("conv_id", "depth", "part", F.array_join(F.col("members").cast("array<string>"), ",").alias("members"))
    digests = lists.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part").drop("part").mapInArrow(
        _hashed_lists, "conv_id bigint, depth bigint, ends_sha256 string")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
