"""Publishing messages to a topic.

With Spark's Kafka connector on the classpath, ``publish_kafka`` writes key and
value columns to a broker, which assigns partitions and offsets. Without a
broker, a topic log is a Parquet folder of message envelopes (key, value,
topic, partition, offset, timestamp), partitioned by topic partition. The log
writer plays the broker's part: it picks a message's partition from its key,
as Kafka's default partitioner does (equal keys share a partition), and gives
offsets that continue after the partition's last one, in the stated order.
One writer per log at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inloom.operators.ids import assign_ids, instant_literal, utc_now
from inloom.sources.tables import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA


def read_log(spark: SparkSession, log_path: str, topic: str | None = None) -> DataFrame:
    """Envelopes of a topic log (empty when the log does not exist yet)."""
    try:
        df = spark.read.schema(ENVELOPE_SCHEMA).option("basePath", log_path).parquet(log_path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        df = spark.createDataFrame([], ENVELOPE_SCHEMA)
    df = df.select(*ENVELOPE_COLUMNS)
    return df.filter(F.col("topic") == F.lit(topic)) if topic is not None else df


def partition_for_key(key: F.Column, partitions: int) -> F.Column:
    """Partition of a message: a hash of its key; keyless messages spread by value."""
    return F.when(key.isNull(), F.pmod(F.hash(F.col("value")), F.lit(partitions))) \
        .otherwise(F.pmod(F.hash(key), F.lit(partitions))).cast("int")


def publish(messages: DataFrame, log_path: str, topic: str, partitions: int = 1,
            order_cols: list[str] | None = None, timestamp=None) -> DataFrame:
    """Append ``messages`` (key, value and ``order_cols``) to the topic log; return what was written.

    Offsets continue per partition after the log's highest one, numbered in
    ``order_cols`` order. A value that cannot be written fails the job.
    """
    spark = messages.sparkSession
    order_cols = list(order_cols or [])
    staged = messages.select(
        "key", "value", *order_cols,
        F.lit(topic).alias("topic"),
        partition_for_key(F.col("key"), partitions).alias("partition"),
    )
    last = (
        read_log(spark, log_path, topic)
        .groupBy("topic", "partition").agg(F.max("offset").alias("_last"))
    )
    staged = staged.join(last, ["topic", "partition"], "left") \
        .withColumn("_last", F.coalesce(F.col("_last"), F.lit(-1)))
    numbered = assign_ids(
        staged, order_cols or ["value"], start_after="_last", id_col="offset",
        group_cols=["topic", "partition"],
    )
    out = numbered.select(
        "key", "value", "topic", "partition", "offset",
        instant_literal(timestamp or utc_now()).alias("timestamp"),
    )
    out.write.mode("append").partitionBy("topic", "partition").parquet(log_path)
    return out


def write_envelopes(envelopes: DataFrame, log_path: str) -> None:
    """Append envelopes that already carry partition and offset (e.g. replicating a topic)."""
    envelopes.select(*ENVELOPE_COLUMNS).write.mode("append").partitionBy("topic", "partition") \
        .parquet(log_path)


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write key and value to a Kafka topic through Spark's connector (fails on send errors)."""
    (
        messages.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
