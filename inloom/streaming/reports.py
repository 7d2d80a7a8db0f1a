"""Message timing reports computed from a stream, equal to their batch form once input is done.

Messages count once by their position, however late they arrive and however
the input is cut into micro-batches.

Arrival windows: each micro-batch writes its own counts per partition and
five-minute window of producer time, and reading adds them up.

Late messages: whether a message is late depends on all lower offsets, which
may still arrive, so the stream keeps positions and times only, and reading
compares them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inloom.operators import messages as msg
from inloom.streaming.batches import POSITION_SCHEMA, read_batches, write_batch
from inloom.streaming.received import remember, unseen

WINDOW_SCHEMA = (
    "topic string, partition int, window_start timestamp, messages bigint, raw_key bigint, null_key bigint"
)


def _run(messages: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_arrival_windows(messages: DataFrame, folder: str, checkpoint: str, minutes: int = 5) -> None:
    """Stream window counts to ``folder``, one part per micro-batch."""

    def count(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, f"{folder}/received", batch_id)
        write_batch(msg.arrival_windows(fresh, minutes), f"{folder}/counts", batch_id)
        remember(fresh, f"{folder}/received", batch_id)

    _run(messages, count, checkpoint)


def current_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of all windows so far."""
    rows = read_batches(spark, f"{folder}/counts", WINDOW_SCHEMA)
    return rows.groupBy("topic", "partition", "window_start").agg(
        *[F.sum(c).alias(c) for c in ("messages", "raw_key", "null_key")])


def run_message_times(messages: DataFrame, folder: str, checkpoint: str) -> None:
    """Stream the position and producer time of each message to ``folder``."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, f"{folder}/received", batch_id)
        write_batch(fresh.select(*msg.POSITION, "timestamp"), f"{folder}/times", batch_id)
        remember(fresh, f"{folder}/received", batch_id)

    _run(messages, keep, checkpoint)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The late messages among those streamed to ``folder`` so far."""
    return msg.late_messages(read_batches(spark, f"{folder}/times", f"{POSITION_SCHEMA}, timestamp timestamp").drop("batch_id"))
