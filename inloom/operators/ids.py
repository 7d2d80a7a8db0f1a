"""Surrogate ids and load times.

Ids continue after the target's largest id, consecutively, in a stated order,
and the same input gets the same ids however it is split into tasks. A global
``row_number()`` would run in a single task, so ids are assigned in two levels:

1. range-partition the rows on the order columns (Spark samples the keys, so
   partitions stay balanced whatever the skew), sort within partitions, and
   checkpoint the result to shared storage so every later read sees the same
   partitions in the same order, even after an executor is lost;
2. count rows per partition (a table with one row per partition and group),
   turn the counts into running offsets, and add each row's position inside
   its partition, read from ``monotonically_increasing_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inloom.session import ensure_rdd_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def max_id(table: DataFrame, column: str = "id") -> int:
    """Largest id of a table, 0 when it is empty (one aggregate value to the driver)."""
    value = table.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, order_cols: list[str], start_after: int | str | Callable[[int], int] = 0, id_col: str = "id",
               group_cols: list[str] | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = base + k for the k-th row in ``order_cols`` order, k from 1.

    With ``group_cols`` the numbering restarts in every group (as offsets do
    per topic partition). ``start_after`` is either one number for all rows or
    the name of a column of ``df`` holding each group's base. A function is called
    with the number of rows and returns the number for all of them.
    """
    spark = df.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    groups = list(group_cols or [])
    keys = groups + [c for c in order_cols if c not in groups]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    if callable(start_after):
        start_after = start_after(ranged.count())
    located = ranged.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)
    )
    # One row per (task partition, group): bounded by partitions x groups per partition.
    blocks = located.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first")
    )
    running = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(running), F.lit(0))).drop("_rows")
    if not groups:
        blocks = F.broadcast(blocks)  # one row per task, so that the rows stay where they are
    base = F.col(start_after) if isinstance(start_after, str) else F.lit(start_after)
    return (
        located.join(blocks, ["_part", *groups])
        .withColumn(id_col, base + F.col("_before") + (F.col("_mid") - F.col("_first")) + F.lit(1))
        .drop("_mid", "_part", "_before", "_first")
    )


def utc_now() -> dt.datetime:
    """The current time as a UTC wall time, taken once on the driver."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def wall_time_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a wall time, independent of any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def instant_literal(value: dt.datetime) -> Column:
    """A ``timestamp`` literal of a UTC instant (naive values are taken as UTC)."""
    aware = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    micros = int(aware.timestamp()) * 1_000_000 + aware.microsecond
    return F.timestamp_micros(F.lit(micros))


def load_time_column(load_time: dt.datetime | None) -> Column:
    """One literal for a whole load, so every task writes the same value."""
    return wall_time_literal(load_time or utc_now())
