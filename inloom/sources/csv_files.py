"""Comma-separated files read with Spark's CSV reader.

For landed export files that are known to be well formed, Spark's reader is
the fast path: the header names the columns, double quotes quote, doubled
quotes escape, and empty fields read as NULL. Give a schema to skip inference;
otherwise types are inferred from all values, or from a sample with
``sampling_ratio`` (one extra pass over the input either way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             infer: bool = True, sampling_ratio: float | None = None, delimiter: str = ",") -> DataFrame:
    reader = (
        spark.read.option("header", True).option("sep", delimiter)
        .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
        if sampling_ratio is not None:
            reader = reader.option("samplingRatio", sampling_ratio)
    return reader.csv(path)
