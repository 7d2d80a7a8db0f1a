"""The current contacts of a keyed topic: a key's latest message replaces or deletes its contact.

Each micro-batch writes one change per key, deletions included, as its own
part. Reading takes the latest change of every key, so neither the order in
which messages arrive nor a batch tried again matters. From time to time a
batch folds all changes so far into one snapshot, which later reads start from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inloom.functions.records import CONTACT_FIELDS, flatten_newlines, reject_reason, split_fields
from inloom.operators.messages import POSITION, dedup_redeliveries
from inloom.streaming.batches import BATCH_ID, newest_batch, read_batch, read_batches, write_batch

CONTACT = "struct<name:string,address:string,phone:string,email:string>"
CHANGE_SCHEMA = f"key binary, timestamp timestamp, topic string, partition int, offset bigint, contact {CONTACT}"
ANONYMOUS_KEY = "raw"  # of producers that do not name the contact
SNAPSHOT_EVERY = 50


def latest_changes(changes: DataFrame) -> DataFrame:
    """Each key's change with the greatest timestamp, then topic, partition and offset."""
    latest = F.max(F.struct("timestamp", "topic", "partition", "offset", "contact")).alias("latest")
    return changes.groupBy("key").agg(latest).select("key", "latest.*")


@dataclass
class CurrentContacts:
    """A ``foreachBatch`` function; ``folder`` holds the changes, snapshots and refused values."""

    folder: str
    snapshot_every: int = SNAPSHOT_EVERY

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        named = batch.filter(F.col("key").isNotNull() & (F.col("key") != F.lit(ANONYMOUS_KEY).cast("binary"))).persist()
        try:
            unusable = F.col("value").isNotNull() & reject_reason("value").isNotNull()
            fields = split_fields(F.col("value").cast("string"))
            contact = F.struct(*[flatten_newlines(F.get(fields, i)).alias(name) for i, name in enumerate(CONTACT_FIELDS)])
            changes = named.filter(~unusable).select("key", "timestamp", *POSITION, F.when(F.col("value").isNotNull(), contact).alias("contact"))
            write_batch(latest_changes(changes), f"{self.folder}/changes", batch_id)
            refused = dedup_redeliveries(named.filter(unusable)).select(*POSITION, "key", "value", reject_reason("value").alias("reason"))
            write_batch(refused, f"{self.folder}/refused", batch_id)
        finally:
            named.unpersist()
        if batch_id % self.snapshot_every == self.snapshot_every - 1:
            write_batch(self._latest(batch.sparkSession, batch_id), f"{self.folder}/snapshots", batch_id)

    def _latest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Each key's latest change; with ``before`` from snapshots of earlier batches only."""
        start = newest_batch(spark, f"{self.folder}/snapshots", before)
        changes = read_batches(spark, f"{self.folder}/changes", CHANGE_SCHEMA)
        if start is not None:
            changes = changes.filter(F.col(BATCH_ID) > start).drop(BATCH_ID).unionByName(read_batch(spark, f"{self.folder}/snapshots", CHANGE_SCHEMA, start))
        return latest_changes(changes)

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per contact that exists now, with the message that set it."""
        return self._latest(spark).filter("contact is not null").select("key", "contact.*", *POSITION, "timestamp")

    def refused(self, spark: SparkSession) -> DataFrame:
        """Values that neither set nor delete a contact, with the reason."""
        return dedup_redeliveries(read_batches(spark, f"{self.folder}/refused", "topic string, partition int, offset bigint, key binary, value binary, reason string"))

    def run(self, messages: DataFrame, checkpoint: str) -> None:
        """Follow a message stream until it has no more; started again on ``checkpoint``, it goes on from there."""
        query = messages.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
