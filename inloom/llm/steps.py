"""Intermediate tables of the text jobs, kept on storage that every executor shares."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from inloom.session import ensure_rdd_checkpoint_dir, run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so a lost executor never costs more than the step it was
    running, and gives the planner the table's true size.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def giving_back(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, after which a task's memory goes back to the system.

    Spark keeps Python workers for later tasks, beside which freed memory that
    a worker still holds would count twice.
    """
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
        if trim:
            trim(0)

    return whole


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint, for small tables of loops; Spark removes it once unreferenced."""
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
