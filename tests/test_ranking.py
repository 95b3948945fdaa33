"""The distributed global rank against a plain window rank."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordertide.operators.ranking import global_rank


def test_matches_window_rank_with_ties_and_nulls(spark):
    rows = [(50,), (50,), (20,), (None,)]
    got = sorted(r["rk"] for r in global_rank(spark.createDataFrame(rows, "v int"), "v", "rk").collect())
    assert got == [1, 1, 3, 4]


def test_random_values(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None] + list(range(40)))) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v int")
    ours = {r["id"]: r["rk"] for r in global_rank(df, "v", "rk", partitions=5).collect()}
    sized = {r["id"]: r["rk"] for r in global_rank(df, "v", "rk").collect()}
    ascending = {r["id"]: r["rk"] for r in global_rank(df, "v", "rk", descending=False).collect()}
    plain_up = {
        r["id"]: r["rk"] for r in df.withColumn("rk", F.rank().over(Window.orderBy(F.col("v").asc_nulls_last()))).collect()
    }
    assert ascending == plain_up
    plain = {
        r["id"]: r["rk"]
        for r in df.withColumn("rk", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()
    }
    assert ours == plain and sized == plain
