"""Helpers shared by the operators: staged tables, runs of sorted rows and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.session import work_root


#: Whether Spark removes the shuffle files of a finished statement at once, not when its driver next collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Later steps, and tasks that restart after an executor is lost, then read
    the files instead of computing the rows again.  The shuffle files of the
    write are of no more use and go with its end, so the disks hold those of one step at a time.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/staged-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def mentions(text: Column, words: Iterable[str]) -> Column:
    """Whether ``text`` holds one of ``words``: in lower case, in capitals or with a capital first letter.

    Much cheaper than a pattern that ignores case, or than lowering long texts.
    """
    forms = {form for word in words for form in (word.lower(), word.upper(), word.capitalize())}
    return reduce(or_, [F.contains(text, F.lit(form)) for form in sorted(forms)])


def by_runs(work: Callable[[pa.Table], Iterator[pa.RecordBatch]], key: str):
    """A ``mapInArrow`` function that calls ``work`` with the rows of each run of equal ``key``.

    The input must be sorted by ``key``; one run at a time is held in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(key)
            codes = values.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            cuts = [0, *((codes[1:] != codes[:-1]).nonzero()[0] + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                value = values[a].as_py()
                if held and value != current:
                    yield from work(pa.Table.from_batches(held))
                    held = []
                current = value
                held.append(batch.slice(a, b - a))
        if held:
            yield from work(pa.Table.from_batches(held))

    return run


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list with the smallest node it is connected to.

    ``edges`` has long columns ``a`` and ``b``.  The result has one row per
    node, ``node`` and ``component``; nodes without edges are not in it.  Each
    round every node joins its smallest neighbour and the graph is contracted,
    so the nodes that still have edges at least halve.  All rows stay in Spark.
    """
    edges = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("parent"))
        step = staged(step)
        # Follow the parents once more, so chains shorten faster.
        above = step.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        step = staged(step.join(above, "parent", "left").select("node", F.coalesce("above", "parent").alias("component")))
        if labels is None:
            labels = step
        else:
            moved = step.select(F.col("node").alias("component"), F.col("component").alias("moved"))
            labels = staged(labels.join(moved, "component", "left").select("node", F.coalesce("moved", "component").alias("component")))
        to_a = step.select(F.col("node").alias("a"), F.col("component").alias("to_a"))
        to_b = step.select(F.col("node").alias("b"), F.col("component").alias("to_b"))
        edges = staged(
            edges.join(to_a, "a").join(to_b, "b").where("to_a != to_b")
            .select(F.greatest("to_a", "to_b").alias("a"), F.least("to_a", "to_b").alias("b")).distinct()
        )
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
