"""Draining a backlog with repeated capped runs.

Run r takes, per partition, the N rows with the lowest offsets above the
position left by run r - 1 (copies of a message each count as a row), and
leaves the position at the highest offset it took; copies of that offset it
had no room for are skipped. Which run takes a message depends on every run
before it, a sequential scan along the partition.

To keep a hot partition from running in one task, the scan is split in three
steps, as a finite-state machine. The state between two offsets is the number
of rows the open run has taken (0 means no run is open).

1. Offsets are cut into chunks of consecutive offset ranges. For every chunk
   and every entry state, a pandas step computes the exit state and the number
   of runs started (N rows per chunk), all chunks in parallel.
2. Per partition, these small transition tables are composed in chunk order
   to give each chunk's entry state and the number of runs before it.
3. Every chunk is scanned again from its entry state, in parallel, and each
   taken row gets its run number.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inloom.operators import offsets as off

# The functions of this module run in Python workers. Shipping them by value lets a job
# run where the package is importable on the driver only, e.g. not installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_OFFSETS = 1 << 20


def _scan(copies: np.ndarray, cap: int, state: int, label: bool):
    """Greedy runs over one chunk from ``state``; returns exit state, runs started, [taken, run index]."""
    n = len(copies)
    sums = np.concatenate([[0], np.cumsum(copies)])
    taken = np.zeros(n, dtype=np.int64) if label else None
    run_of = np.zeros(n, dtype=np.int64) if label else None
    i, runs = 0, 0
    while i < n:
        if state == 0:
            runs += 1
        need = cap - state
        k = int(np.searchsorted(sums, sums[i] + need, side="left"))
        if k > n:  # the open run takes everything left in the chunk
            if label:
                taken[i:n] = copies[i:n]
                run_of[i:n] = runs
            state += int(sums[n] - sums[i])
            i = n
        else:  # the run fills at offset k - 1; its remaining copies are skipped
            e = k - 1
            if label:
                taken[i:e] = copies[i:e]
                taken[e] = need - (sums[e] - sums[i])
                run_of[i:e + 1] = runs
            state, i = 0, e + 1
    return state, runs, taken, run_of


def _transitions(cap: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("offset")
        copies = pdf["copies"].to_numpy()
        rows = [(c,) + _scan(copies, cap, c, label=False)[:2] for c in range(cap)]
        out = pd.DataFrame(rows, columns=["state_in", "state_out", "runs"])
        for k in ("topic", "partition", "chunk"):
            out[k] = pdf[k].iloc[0]
        return out[["topic", "partition", "chunk", "state_in", "state_out", "runs"]]
    return fn


def _compose(pdf: pd.DataFrame) -> pd.DataFrame:
    table = {(r.chunk, r.state_in): (r.state_out, r.runs) for r in pdf.itertuples()}
    state, before, rows = 0, 0, []
    for chunk in sorted(pdf["chunk"].unique()):
        rows.append((pdf["topic"].iloc[0], pdf["partition"].iloc[0], chunk, state, before))
        state, runs = table[(chunk, state)]
        before += runs
    return pd.DataFrame(rows, columns=["topic", "partition", "chunk", "state_in", "runs_before"])


def _label(cap: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("offset")
        _, _, taken, run_of = _scan(pdf["copies"].to_numpy(), cap, int(pdf["state_in"].iloc[0]), label=True)
        run_no = run_of + int(pdf["runs_before"].iloc[0])
        return pd.DataFrame({
            "topic": np.repeat(pdf["topic"].to_numpy(), taken),
            "partition": np.repeat(pdf["partition"].to_numpy(), taken).astype("int32"),
            "offset": np.repeat(pdf["offset"].to_numpy(), taken),
            "run_no": np.repeat(run_no, taken).astype("int32"),
        })
    return fn


def drain_schedule(messages: DataFrame, progress: DataFrame, group: str = off.DEFAULT_GROUP,
                   cap: int = off.DEFAULT_CAP, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """(topic, partition, offset, run_no) for every row taken while draining the backlog."""
    pending = off.unseen(messages.select("topic", "partition", "offset"), off.group_positions(progress, group))
    distinct = (
        pending.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk_offsets)))
    )
    keys = ["topic", "partition", "chunk"]
    transitions = distinct.groupBy(*keys).applyInPandas(
        _transitions(cap),
        "topic string, partition int, chunk bigint, state_in int, state_out int, runs bigint",
    )
    entries = transitions.groupBy("topic", "partition").applyInPandas(
        _compose, "topic string, partition int, chunk bigint, state_in int, runs_before bigint"
    )
    return distinct.join(entries, keys).groupBy(*keys).applyInPandas(
        _label(cap), "topic string, partition int, offset bigint, run_no int"
    )
