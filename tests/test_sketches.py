"""Approximate measures against brute-force answers on skewed data the tests build."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from tradelake.operators import sketches


def _skewed(spark, n=30_000):
    # One value holds a third of the rows; the rest follow a long tail.
    values = []
    for i in range(n):
        if i % 3 == 0:
            values.append("hot")
        else:
            values.append(f"v{(i * 7919) % (1 + i % 500)}")
    return values, spark.createDataFrame([(v, i % 17) for i, v in enumerate(values)], "item string, g int")


def test_heavy_hitters_error_bound(spark):
    values, df = _skewed(spark)
    capacity = 50
    exact = Counter(values)
    est = {r["item"]: r["estimate"] for r in sketches.heavy_hitters(df.repartition(6), "item", capacity).collect()}
    bound = len(values) / (capacity + 1)
    for item, count in exact.items():
        assert count - bound <= est.get(item, 0) <= count
    top = sketches.top_heavy_hitters(df, "item", k=3, capacity=capacity).collect()
    assert top[0]["item"] == "hot" and top[0]["rank"] == 1


def test_quantiles_rank_bound(spark):
    rows = [(i % 3, float((i * 37) % 1001)) for i in range(9000)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r for r in sketches.approx_quantiles(df, "g", "x", [0.5, 0.9, 0.99]).collect()}
    for g in range(3):
        xs = sorted(x for k, x in rows if k == g)
        n = len(xs)
        assert got[g]["n"] == n
        for q, v in zip([0.5, 0.9, 0.99], got[g]["q"]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_distinct_estimate(spark):
    df = spark.range(0, 20_000).select((F.col("id") % 4).alias("g"), (F.col("id") % 3001).alias("v"))
    got = {r["g"]: r["estimate"] for r in sketches.approx_distinct_per_group(df, "g", "v").collect()}
    exact = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.count_distinct("v").alias("n")).collect()}
    for g, e in exact.items():
        assert abs(got[g] - e) <= 0.05 * e + 1
