"""Near-duplicate vectors by an epsilon grid order join.

1. Equal vectors of a label become one class, so copies are never compared.
2. Vectors are cut in grid cells as wide as the search distance along their
   leading principal axes, sorted by cell, and numbered in blocks of that order.
3. Intervals of the sequence are joined recursively, first whole blocks, then
   the vectors of two blocks. Intervals that cannot hold a link are skipped;
   in those that hold nothing else, links are counted without comparing.

A task returns link counts and one link per vector that keeps its component
together, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inloom.llm.components import connected_components
from inloom.llm.steps import saved
from inloom.operators.ids import assign_ids

AXES = 8
SAMPLE_VALUES = 1 << 21  # numbers in the sample that the axes are fitted on; they decide the order, not the links
BLOCK_VALUES = 1 << 20  # numbers in a block
LEAF_VECTORS = 512  # of an interval that are compared at once
_SLACK = 1e-9  # on distances, for rounding

Interval = tuple[int, int]


@dataclass
class Bounds:
    """What is known of some vectors: a box along the leading axes, and a ball."""

    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    radius: float

    def apart(self, other: Bounds, reach: float) -> bool:
        gap = np.maximum(0, np.maximum(self.low - other.high, other.low - self.high))
        return float(np.sqrt(gap @ gap)) > reach + _SLACK

    def together(self, other: Bounds, reach: float) -> bool:
        return float(np.linalg.norm(self.centre - other.centre)) + self.radius + other.radius < reach - _SLACK


def joined_intervals(first: Interval, second: Interval, bounds: Callable[[Interval], Bounds], leaf: int, reach: float) -> Iterator[tuple[Interval, Interval, bool]]:
    """Pairs of intervals that can hold links between ``first`` and ``second``, and whether all their vectors are linked."""
    waiting = [(first, second)]
    while waiting:
        a, b = waiting.pop()
        if a != b and bounds(a).apart(bounds(b), reach):
            continue
        everywhere = bounds(a).together(bounds(b), reach)
        if everywhere or max(a[1] - a[0], b[1] - b[0]) <= leaf:
            yield a, b, everywhere
            continue
        halves = [[(s[0], sum(s) // 2), (sum(s) // 2, s[1])] if s[1] - s[0] > leaf else [s] for s in (a, b)]
        waiting += [(x, y) for x in halves[0] for y in halves[1] if a != b or x <= y]


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, initial=0)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _leading_axes(sample: pa.Table) -> dict[int, np.ndarray]:
    """Principal axes of the sampled vectors, for each length among them."""
    axes = {}
    vectors = sample["vector"].combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    for length in np.unique(lengths):
        units = _units(vectors.take(pa.array(np.flatnonzero(lengths == length))))
        axes[int(length)] = np.linalg.eigh(units.T @ units)[1][:, ::-1][:, :AXES]
    return axes


def _projected(units: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    length = units.shape[1]
    return units @ axes[length] if length in axes else units[:, :AXES]


def _cells(axes: dict[int, np.ndarray], reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(batch.schema.get_field_index("vector"))
            lengths, cells = np.diff(vectors.offsets.to_numpy()), np.zeros(len(vectors), object)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                grid = np.floor(_projected(_units(vectors.take(pa.array(at))), axes) / reach).astype(np.int32)
                cells[at] = list(grid)
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    return run


def _summary(axes: dict[int, np.ndarray]):
    def run(block: pa.Table) -> pa.Table:
        units = _units(block["vector"].combine_chunks())
        near, centre = _projected(units, axes), units.mean(0)
        first = int(np.argmin(block["place"].to_numpy()))
        return pa.table({
            "space": block["space"][:1], "block": block["block"][:1], "copies": [int(block["copies"].to_numpy().sum())],
            "first": block["id"].take([first]), "low": [near.min(0)], "high": [near.max(0)], "centre": [centre],
            "radius": [float(np.linalg.norm(units - centre, axis=1).max())],
        })

    return run


def _block_pairs(reach: float):
    """Which blocks to compare (``other``), and what blocks that are linked throughout add to each other (``linked, beside``)."""
    def run(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        low, high, centre = (np.array(blocks[name].to_pylist()) for name in ("low", "high", "centre"))
        number, copies, radius = (blocks[name].to_numpy() for name in ("block", "copies", "radius"))

        @lru_cache(None)
        def bounds(part: Interval) -> Bounds:
            at = slice(*part)
            middle = centre[at].mean(0)
            return Bounds(low[at].min(0), high[at].max(0), middle, float((np.linalg.norm(centre[at] - middle, axis=1) + radius[at]).max()))

        everything, pairs = (0, len(number)), []
        linked, groups = np.zeros(len(number), np.int64), Groups(len(number))
        for a, b, everywhere in joined_intervals(everything, everything, bounds, 1, reach):
            if not everywhere:
                pairs.append((number[a[0]], number[b[0]]))
                continue
            for here, there in {(a, b), (b, a)}:
                linked[slice(*here)] += copies[slice(*there)].sum()
            groups.join(np.r_[slice(*a), slice(*b)], np.array(a[0]))
        one, other = np.array(pairs, np.int64).reshape(-1, 2).T
        whole = np.flatnonzero(linked)
        firsts = blocks["first"].combine_chunks()
        rows = {
            "block": [pa.array(one), pa.array(number[whole])],
            "other": [pa.array(other), pa.nulls(len(whole), pa.int64())],
            "linked": [pa.nulls(len(one), pa.int64()), pa.array(linked[whole])],
            "beside": [pa.nulls(len(one), firsts.type), firsts.take(pa.array(groups.of(whole)))],
        }
        space = pa.array([blocks["space"][0].as_py()] * (len(one) + len(whole)), pa.string())
        return pa.table({"space": space} | {name: pa.concat_arrays(parts) for name, parts in rows.items()})

    return run


class Groups:
    """Vectors joined in groups, each named by one of its members."""

    def __init__(self, n: int) -> None:
        self._above = np.arange(n)

    def of(self, at: np.ndarray) -> np.ndarray:
        top = self._above[at]
        while not np.array_equal(top, higher := self._above[top]):
            top = higher
        self._above[at] = top
        return top

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join each of ``a`` with the one beside it in ``b``."""
        while True:
            one, other = np.broadcast_arrays(self.of(a), self.of(b))
            if np.array_equal(one, other):
                return
            np.minimum.at(self._above, np.maximum(one, other), np.minimum(one, other))


def _links(axes: dict[int, np.ndarray], least_cosine: float, reach: float):
    """Links within a block or between two, for each vector: how many, and one member of its group."""
    def run(members: pa.Table) -> pa.Table:
        members = members.sort_by("place")
        units, copies = _units(members["vector"].combine_chunks()), members["copies"].to_numpy().astype(np.float64)
        near, block = _projected(units, axes), members["block"].to_numpy()
        n, groups = len(units), Groups(len(units))
        linked, cut = np.zeros(n), int(np.searchsorted(block, block[-1]))

        @lru_cache(None)
        def bounds(part: Interval) -> Bounds:
            at = slice(*part)
            centre = units[at].mean(0)
            return Bounds(near[at].min(0), near[at].max(0), centre, float(np.linalg.norm(units[at] - centre, axis=1).max()))

        for a, b, everywhere in joined_intervals((0, cut or n), (cut, n), bounds, LEAF_VECTORS, reach):
            here, there = np.arange(*a), np.arange(*b)
            if everywhere:
                linked[here] += copies[there].sum()
                if a != b:
                    linked[there] += copies[here].sum()
                groups.join(np.append(here, there), here[:1])
                continue
            close = units[slice(*a)] @ units[slice(*b)].T >= least_cosine
            if a == b:
                np.fill_diagonal(close, True)
            elif not close.any():
                continue
            weights = close.astype(np.float64)
            linked[here] += weights @ copies[there]
            if a != b:
                linked[there] += copies[here] @ weights
            apart = np.nonzero(close & (groups.of(here)[:, None] != groups.of(there)))
            groups.join(here[apart[0]], there[apart[1]])
        found = np.flatnonzero(linked)
        ids = members["id"].combine_chunks()
        return pa.table({"id": ids.take(pa.array(found)), "linked": linked[found].astype(np.int64), "beside": ids.take(pa.array(groups.of(found)))})

    return run


def near_vectors(vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``, and group them by links.

    Returns ``id_col, n_links, component_id, kept``, one row per input row: the
    number of other vectors linked with it, the smallest id that links lead to,
    and whether it is the row's own. ``least_cosine`` must be above 0.

    Rows without id, label or vector, vectors of length zero and those that
    hold null, NaN or infinite numbers are linked with nothing, nor are vectors
    of different lengths. Rows that repeat an id count one by one. Other
    columns are not read.
    """
    reach = float(np.sqrt(2 - 2 * least_cosine))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    rows = rows.withColumn("space", F.when(usable, F.concat_ws(" ", F.size("vector").cast("string"), F.col("label").cast("string"))))
    classes = rows.filter("space is not null").groupBy("space", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = saved(classes, "vector-classes")

    size, longest = classes.agg(F.sum(F.size("vector")), F.max(F.size("vector"))).first()
    in_sample = F.pmod(F.xxhash64("id"), F.lit(max(1, (size or 0) // (2 * SAMPLE_VALUES)))) == 0
    sample = classes.filter(in_sample).select("vector").limit(max(1, SAMPLE_VALUES // (longest or 1)))
    axes = _leading_axes(sample.toArrow())

    celled = classes.mapInArrow(_cells(axes, reach), f"{_columns(classes)}, cells array<int>")
    placed = assign_ids(celled, ["space", "cells", "id"], 0, "place", ["space"]).drop("cells")
    placed = saved(placed.withColumn("block", F.floor((F.col("place") - 1) * F.size("vector") / BLOCK_VALUES)), "vector-blocks")

    blocks = placed.groupBy("space", "block").applyInArrow(
        _summary(axes), f"space string, block bigint, copies bigint, first {kind}, low array<double>, high array<double>, centre array<double>, radius double")
    pairs = saved(blocks.groupBy("space").applyInArrow(
        _block_pairs(reach), f"space string, block bigint, other bigint, linked bigint, beside {kind}"), "block-pairs")
    compared = pairs.filter("other is not null").select(
        "space", F.struct("block", "other").alias("pair"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    found = placed.join(compared, ["space", "block"]).groupBy("space", "pair").applyInArrow(
        _links(axes, least_cosine, reach), f"id {kind}, linked bigint, beside {kind}")
    throughout = placed.join(pairs.filter("linked is not null"), ["space", "block"]).select("id", "linked", "beside")
    found = saved(found.unionByName(throughout), "vector-links")

    roots = connected_components(found.select(F.col("id").alias("a"), F.col("beside").alias("b")))
    totals = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    keys = {"key": F.xxhash64("space", "vector"), "check": F.hash("vector", "space")}
    named = classes.withColumns(keys).select("id", *keys).join(totals, "id").join(roots, F.col("id") == F.col("node"), "left")
    named = saved(named.select("key", "check", "linked", F.coalesce("root", "id").alias("component")), "vector-components")
    keyed = rows.select("id", *[F.when(F.col("space").isNotNull(), key).alias(name) for name, key in keys.items()])
    component = F.coalesce("component", "id")
    return keyed.join(named, list(keys), "left").select(
        F.col("id").alias(id_col), F.coalesce(F.col("linked") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
