"""The project's raw tables, stored as one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")
ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
