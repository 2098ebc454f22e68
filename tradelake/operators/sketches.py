"""Approximate measures for very large line tables.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna sketch (``percentile_approx``); both merge
per-task partial sketches, so a group holding a third of all rows costs no
more memory than a small one.  The heavy-hitter sketch below is a
Misra-Gries summary kept per task in bounded memory and merged with one
small aggregation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.session import pickle_by_value


def approx_distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` per ``group`` (relative standard deviation ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("estimate"))


def approx_quantiles(
    df: DataFrame, group: str, value: str, quantiles: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per ``group``.

    Each returned quantile is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, quantiles, accuracy).alias("q"),
    )


_SUMMARY_SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("estimate", T.LongType())])


def _misra_gries(column: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, int] = {}
        for batch in batches:
            values = batch.column(column)
            counted = pc.value_counts(values.filter(pc.is_valid(values)))
            for item, n in zip(counted.field("values").to_pylist(), counted.field("counts").to_pylist()):
                counters[item] = counters.get(item, 0) + n
            if len(counters) > capacity:
                # The most frequent stay, even with nothing left of their counts, so there is always a ranking.
                first = sorted(counters.items(), key=lambda kc: (-kc[1], kc[0]))
                cut = first[capacity][1]
                counters = {k: c - cut for k, c in first[:capacity]}
        yield pa.RecordBatch.from_pydict(
            {"item": list(counters), "estimate": list(counters.values())},
            schema=pa.schema([("item", pa.string()), ("estimate", pa.int64())]),
        )

    return run


def heavy_hitters(df: DataFrame, column: str, capacity: int = 2000) -> DataFrame:
    """Misra-Gries estimates of the most frequent values of ``column``.

    Every task keeps at most ``capacity`` counters, folding in one Arrow
    batch at a time; the task summaries are then added up.  Each estimate
    undercounts its value by at most ``rows / (capacity + 1)``, and every
    value more frequent than that is present.
    """
    pickle_by_value(sys.modules[__name__])
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInArrow(
        _misra_gries(column, capacity), _SUMMARY_SCHEMA
    )
    return summaries.groupBy("item").agg(F.sum("estimate").alias("estimate"))


def top_heavy_hitters(df: DataFrame, column: str, k: int = 20, capacity: int = 2000) -> DataFrame:
    """The ``k`` largest Misra-Gries estimates, ranked, ties by value ascending."""
    order = [F.col("estimate").desc(), F.col("item").asc()]
    top = heavy_hitters(df, column, capacity).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "item", "estimate")
