"""Consumer positions over a message topic.

A consumer group stores one position per (topic, partition): the last offset it
processed, ``-1`` before the first. A run reads the messages above the stored
position, takes at most N per partition (lowest offsets first, without waiting
for more), and afterwards stores the highest offset it took.

The position table has one row per group and partition, so it is a small
dimension: it is broadcast after a size check and the message side never
shuffles for the join. The per-partition cap is a ``row_number() <= N`` filter,
which Spark plans as a partial ``WindowGroupLimit`` before the shuffle; each
map task forwards at most N rows per partition, so a hot partition costs no
more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inloom.functions.records import reject_reason
from inloom.operators.ids import wall_time_literal
from inloom.sources.tables import ENVELOPE_COLUMNS

DEFAULT_GROUP = "kafka_connection"
DEFAULT_CAP = 20
NO_POSITION = -1
PARTITION_KEY = ["topic", "partition"]

RESET_LATEST = "latest"
RESET_EARLIEST = "earliest"


def group_positions(progress: DataFrame, group: str) -> DataFrame:
    """(topic, partition, position) of one group; repeated rows collapse to the highest."""
    return (
        progress.filter(F.col("group_id") == F.lit(group))
        .groupBy(*PARTITION_KEY)
        .agg(F.max("last_offset").alias("position"))
    )


def all_positions(progress: DataFrame) -> DataFrame:
    """(group_id, topic, partition, position) for every group; repeated rows collapse."""
    return progress.groupBy("group_id", *PARTITION_KEY).agg(F.max("last_offset").alias("position"))


def with_position(messages: DataFrame, positions: DataFrame, how: str = "left") -> DataFrame:
    """Messages with their partition's stored position (``-1`` without a row)."""
    joined = messages.join(positions, PARTITION_KEY, how)
    return joined.withColumn("position", F.coalesce(F.col("position"), F.lit(NO_POSITION)))


def unseen(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages with offset above the stored position; copies above it all pass."""
    return with_position(messages, positions).filter(F.col("offset") > F.col("position"))


def read_as_group(messages: DataFrame, positions: DataFrame, reset: str = RESET_LATEST) -> DataFrame:
    """Messages a group reads: above its position; partitions without one follow ``reset``.

    ``latest`` starts after the last message (nothing is read), ``earliest``
    reads the whole partition.
    """
    if reset == RESET_LATEST:
        joined = messages.join(positions, PARTITION_KEY, "inner")
    elif reset == RESET_EARLIEST:
        joined = with_position(messages, positions)
    else:
        raise ValueError(f"reset must be 'latest' or 'earliest', not {reset!r}")
    return joined.filter(F.col("offset") > F.coalesce("position", F.lit(NO_POSITION)))


def take_capped(messages: DataFrame, positions: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per partition, the ``cap`` unseen rows with the lowest offsets (copies count as rows).

    The result keeps the message columns plus ``position`` (the stored one).
    """
    order = Window.partitionBy(*PARTITION_KEY).orderBy("offset")
    return (
        unseen(messages, positions)
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= cap)
        .drop("_rank")
    )


def taken_envelopes(messages: DataFrame, positions: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    return take_capped(messages, positions, cap).select(*ENVELOPE_COLUMNS)


def message_partitions(messages: DataFrame) -> DataFrame:
    """Distinct (topic, partition) of a message set (a partial aggregate per task)."""
    return messages.select(*PARTITION_KEY).distinct()


def new_positions(messages: DataFrame, progress: DataFrame, group: str = DEFAULT_GROUP,
                  cap: int = DEFAULT_CAP) -> DataFrame:
    """Old and new position of every partition known to the group or the topic.

    new_position is the highest offset a capped run takes, or the old one when
    it takes nothing, so it never moves backwards.
    """
    positions = group_positions(progress, group)
    taken_max = (
        take_capped(messages, positions, cap)
        .groupBy(*PARTITION_KEY).agg(F.max("offset").alias("taken_max"))
    )
    keys = message_partitions(messages).unionByName(positions.select(*PARTITION_KEY)).distinct()
    old = F.coalesce(F.col("position"), F.lit(NO_POSITION))
    return (
        keys.join(positions, PARTITION_KEY, "left")
        .join(taken_max, PARTITION_KEY, "left")
        .select(
            F.lit(group).alias("group_id"), "topic", "partition",
            old.alias("old_position"),
            F.greatest(old, F.coalesce(F.col("taken_max"), old)).alias("new_position"),
        )
    )


def merge_positions(progress: DataFrame, positions: DataFrame, updated_at) -> DataFrame:
    """Progress table after a run: the group's rows replaced, other groups' rows kept.

    ``positions`` holds (group_id, topic, partition, new_position) of one group.
    """
    groups = positions.select("group_id").distinct()
    others = progress.join(groups, "group_id", "left_anti")
    fresh = positions.select(
        "group_id", "topic", "partition",
        F.col("new_position").alias("last_offset"),
        wall_time_literal(updated_at).alias("updated_at"),
    )
    return others.select(*fresh.columns).unionByName(fresh)


def audit_counts(messages: DataFrame, progress: DataFrame, group: str = DEFAULT_GROUP,
                 cap: int = DEFAULT_CAP) -> DataFrame:
    """Per partition: rows read, skipped as seen, taken, accepted, rejected, left for later."""
    positions = group_positions(progress, group)
    read = (
        with_position(messages.select("topic", "partition", "offset"), positions)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count(F.lit(1)).alias("read_rows"),
            F.count_if(F.col("offset") <= F.col("position")).alias("skipped"),
        )
    )
    taken = (
        take_capped(messages, positions, cap)
        .withColumn("_reason", reject_reason("value"))
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count(F.lit(1)).alias("taken"),
            F.count_if(F.col("_reason").isNull()).alias("accepted"),
            F.count_if(F.col("_reason").isNotNull()).alias("rejected"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        read.join(taken, PARTITION_KEY, "left")
        .select(
            "topic", "partition", "read_rows", "skipped",
            F.coalesce("taken", zero).alias("taken"),
            F.coalesce("accepted", zero).alias("accepted"),
            F.coalesce("rejected", zero).alias("rejected"),
        )
        .withColumn("left_rows", F.col("read_rows") - F.col("skipped") - F.col("taken"))
    )


def consumer_lag(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Per group and partition: position, high water, pending distinct offsets, oldest pending time.

    Copies of a message share its offset and timestamp, so messages are first
    reduced to distinct (topic, partition, offset). The stored positions of all
    groups cut a partition into spans. Each message is counted once, in its
    span, and what is pending after a position is the sum of the spans above
    it. For partitions a group has no row for, every distinct offset is
    pending, which the per-partition totals already hold.
    """
    distinct = messages.groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("ts"))
    part_stats = distinct.groupBy(*PARTITION_KEY).agg(
        F.max("offset").alias("high_water"),
        F.count(F.lit(1)).alias("all_offsets"),
        F.min("ts").alias("oldest_all"),
    )
    stored = all_positions(progress)
    cuts = stored.groupBy(*PARTITION_KEY).agg(F.collect_set("position").alias("cuts"))
    span_start = F.array_max(F.filter("cuts", lambda position: position < F.col("offset")))
    spans = (
        distinct.join(cuts, PARTITION_KEY)
        .groupBy(*PARTITION_KEY, span_start.alias("position"))
        .agg(F.count(F.lit(1)).alias("messages"), F.min("ts").alias("ts"))
    )
    empty = stored.select(*PARTITION_KEY, "position", F.lit(0).cast("bigint").alias("messages"), F.lit(None).cast("timestamp").alias("ts"))
    upwards = Window.partitionBy(*PARTITION_KEY).orderBy(F.desc("position"))
    pending_stored = spans.unionByName(empty).select(
        *PARTITION_KEY, "position", F.sum("messages").over(upwards).alias("pending"), F.min("ts").over(upwards).alias("oldest_pending")
    ).distinct()
    # Every group paired with every partition holding messages. Both sides are
    # dimensions (groups and topic partitions); the group list is one array.
    group_list = stored.select(F.array_sort(F.collect_set("group_id"))).scalar()
    pairs = part_stats.withColumn("group_id", F.explode(group_list))
    zero = F.lit(0).cast("bigint")
    with_messages = (
        pairs.join(stored, ["group_id", *PARTITION_KEY], "left")
        .join(pending_stored, [*PARTITION_KEY, "position"], "left")
        .select(
            "group_id", "topic", "partition",
            F.coalesce("position", F.lit(NO_POSITION).cast("bigint")).alias("position"),
            "high_water",
            F.when(F.col("position").isNull(), F.col("all_offsets"))
            .otherwise(F.coalesce("pending", zero)).alias("pending"),
            F.when(F.col("position").isNull(), F.col("oldest_all"))
            .otherwise(F.col("oldest_pending")).alias("oldest_pending"),
        )
    )
    without_messages = stored.join(part_stats.select(*PARTITION_KEY), PARTITION_KEY, "left_anti").select(
        "group_id", "topic", "partition", "position",
        F.lit(None).cast("bigint").alias("high_water"),
        zero.alias("pending"),
        F.lit(None).cast("timestamp").alias("oldest_pending"),
    )
    return with_messages.unionByName(without_messages)
