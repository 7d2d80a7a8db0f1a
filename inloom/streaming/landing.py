"""Streaming accepted contact records into a landing folder of text files.

Each micro-batch writes its lines as one part of the folder and the offsets
received so far, as ranges, to a ledger. A message already there is a redelivered
copy and adds no line; one that arrives days late does. A batch that is
repeated after a failure replaces its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from inloom.operators import messages as msg
from inloom.streaming.batches import BATCH_ID
from inloom.streaming.received import remember, unseen


def land_text(messages: DataFrame, folder: str, ledger: str, checkpoint: str, once: bool = True,
              every: str = "5 minutes") -> StreamingQuery:
    """Start landing one line per distinct accepted message of a message stream."""

    def land(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, ledger, batch_id)
        lines = msg.accepted_records(fresh, flatten=True).select(msg.record_line().alias("line"))
        lines.write.mode("overwrite").text(f"{folder.rstrip('/')}/{BATCH_ID}={batch_id}")
        remember(fresh, ledger, batch_id)

    writer = messages.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)
    return writer.start()
