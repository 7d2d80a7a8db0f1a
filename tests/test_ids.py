"""Surrogate ids: consecutive, after the start, and independent of how rows are split into tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from inloom.operators.ids import assign_ids


def test_dense_ids_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"), F.lit("x").alias("v"))
    for parts in (1, 3, 16):
        got = assign_ids(df.repartition(parts), ["k"], 100, num_partitions=parts).select("k", "id").collect()
        assert sorted((r.k, r.id) for r in got) == [(k, 101 + k) for k in range(5000)]


def test_ids_restart_per_group_with_column_base(spark):
    rows = [(g, k, base) for g, base in (("a", 10), ("b", -1)) for k in range(50)]
    df = spark.createDataFrame(rows, "g string, k int, base bigint")
    got = assign_ids(df, ["k"], "base", id_col="n", group_cols=["g"], num_partitions=4).collect()
    assert sorted((r.g, r.k, r.n) for r in got) == sorted(
        [("a", k, 11 + k) for k in range(50)] + [("b", k, k) for k in range(50)]
    )


def test_skewed_order_key_spreads(spark):
    df = spark.range(0, 3000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("g"), "id")
    got = assign_ids(df, ["g", "id"], 0, id_col="n", num_partitions=8).select("n").collect()
    assert sorted(r.n for r in got) == list(range(1, 3001))
