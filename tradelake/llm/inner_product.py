"""Exact top-k inner products over vectors sorted by length.

Items are cut into blocks by descending length.  Every query first meets the
block of the longest items, which gives it a lower bound for its k-th score.  A later
block is only sent to queries whose bound the product of lengths can reach
(Cauchy-Schwarz).  Inside a block, items and queries are rotated by the right
singular vectors of the items, so that the first components hold most of their
length: a partial sum over those, plus the product of the remaining lengths,
bounds a score from above, and only pairs that can still reach the bound are
computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.common import by_runs, staged
from tradelake.llm.vectors import best, finite, matrix, packed, per_batch, unpacked

BLOCK = 8_192
QUERY_BLOCK = 2_048
#: Items scored between two updates of the queries' bounds.
STEP = 1_024


def _gram(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = unpacked(batch.column("vector"), np.int64).astype(np.float64)
    gram = rows.T @ rows
    return pa.RecordBatch.from_arrays([pa.array(np.arange(gram.size)), pa.array(gram.reshape(-1))], names=["at", "value"])


def _rotation(items: DataFrame) -> np.ndarray:
    """Right singular vectors of all items, most length first, from their summed squares (one value per pair of components)."""
    sums = per_batch(items.select("vector"), _gram, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    values = np.array([r.value for r in sums.orderBy("at").collect()])
    size = int(np.sqrt(len(values)))
    return np.linalg.eigh(values.reshape(size, size))[1][:, ::-1]


def _top(k: int, rotation: np.ndarray):
    head = max(1, rotation.shape[0] // 4)

    def rest(rotated: np.ndarray) -> np.ndarray:
        return np.sqrt((rotated[:, head:] ** 2).sum(axis=1))

    def work(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        asks = rows["is_query"].to_numpy()
        if asks.all() or not asks.any():
            return
        ids, vectors = rows["id"].to_numpy(), unpacked(rows["vector"], np.int64).astype(np.float64)
        bound, last_id = rows["bound"].to_numpy()[asks].astype(np.float64), rows["last_id"].to_numpy()[asks].copy()
        query_ids, queries = ids[asks], vectors[asks]
        items = np.flatnonzero(~asks)
        items = items[np.argsort(-(vectors[items] ** 2).sum(axis=1), kind="stable")]
        turned_queries = queries @ rotation
        left = rest(turned_queries)
        held = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        for start in range(0, len(items), STEP):
            part = items[start : start + STEP]
            turned = vectors[part] @ rotation
            most = turned_queries[:, :head] @ turned[:, :head].T + np.outer(left, rest(turned))
            open_pairs = most >= bound[:, None] - 1e-6 * (1 + np.abs(most))
            who, what = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
            if not len(who):
                continue
            scores = queries[who] @ vectors[part[what]].T  # whole numbers below 2 ** 53 are exact
            # Of equal scores at the bound, only smaller ids than the last one kept can still count.
            known, limit, tied = ids[part[what]], bound[who][:, None], last_id[who][:, None]
            q, i = np.nonzero(((scores > limit) | ((scores == limit) & (known < tied))) & (query_ids[who][:, None] != known))
            new = (who[q], scores[q, i], ids[part[what[i]]])
            q, s, i = (np.concatenate(x) for x in zip(held, new, strict=True))
            keep, rank = best(q, s, i, k)
            held = (q[keep], s[keep], i[keep])
            last = rank == k
            bound[held[0][last]], last_id[held[0][last]] = held[1][last], held[2][last]
        if len(held[0]):
            columns = [query_ids[held[0]], held[2], held[1].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "score"])

    return by_runs(work, "unit")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row, without itself.

    Each component x counts as floor(``scale`` * x), so scores are whole
    numbers: ``query_id, rank, <id_col>, score``, ties to the smaller id.  Rows
    without an id take no part, nor do vectors that are null or empty, or hold null
    or non-finite components; vectors must agree in length.  Of rows with the same id, the longest vector counts.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"), F.col(vector_col).alias("vector"))

    def quantise(batch: pa.RecordBatch) -> pa.RecordBatch:
        whole = np.floor(scale * matrix(batch.column("vector"))).astype(np.int64)
        length = pa.array((whole * whole).sum(axis=1))
        return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("is_query"), packed(whole), length], names=["id", "is_query", "vector", "length"])

    whole = per_batch(rows.where(F.col("id").isNotNull() & finite(F.col("vector"))), quantise, "id long, is_query boolean, vector binary, length long")
    one = F.max(F.struct("length", "vector", "is_query")).alias("row")
    whole = staged(whole.groupBy("id").agg(one).select("id", "row.is_query", "row.vector", "row.length"))
    total = whole.count()
    blocks = max(1, -(-total // BLOCK))
    ranged = whole.repartitionByRange(blocks, F.desc("length"), "id").withColumn("block", F.spark_partition_id())
    items = staged(ranged)
    limits = items.groupBy("block").agg(F.max("length").alias("longest"), F.count(F.lit(1)).alias("size"))
    limits = sorted((r.block, r.longest, r.size) for r in limits.collect())  # one row per block of thousands
    schema = "query_id long, id long, score long"
    if not limits:
        return items.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.col("length").alias("score"))
    work = _top(k, _rotation(items))
    groups = max(1, -(-items.where("is_query").count() // QUERY_BLOCK))
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    queries = items.where("is_query").select("id", "vector", "length", group.alias("group"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    def meet(asking: DataFrame, among: DataFrame) -> DataFrame:
        """Scores of ``asking`` (with their bound, group and block) in the blocks of ``among``."""
        unit = F.xxhash64("group", "block").alias("unit")
        met = among.withColumn("group", everywhere).select(unit, F.lit(False).alias("is_query"), "id", "vector", *[F.lit(0).cast("long").alias(c) for c in ("bound", "last_id")])
        asking = asking.select(unit, F.lit(True).alias("is_query"), "id", "vector", "bound", "last_id")
        return asking.unionByName(met).repartition("unit").sortWithinPartitions("unit").mapInArrow(work, schema)

    lowest = -(1 << 53)
    first = limits[0][0]
    start = staged(meet(queries.withColumns({"bound": F.lit(lowest).cast("long"), "last_id": F.lit(0).cast("long"), "block": F.lit(first)}), items.where(F.col("block") == first)))
    last = F.max(F.struct(-F.col("score"), "id")).alias("last")
    bounds = start.groupBy("query_id").agg(F.min("score").alias("bound"), last, F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
    bounds = bounds.select(F.col("query_id").alias("id"), "bound", F.col("last.id").alias("last_id"))
    queries = queries.join(bounds, "id", "left").withColumns({"bound": F.coalesce("bound", F.lit(lowest)), "last_id": F.coalesce("last_id", F.lit(0))})
    # Blocks come by descending length, so those a query can need are the first ones.
    rest = F.array(*[F.struct(F.lit(b).alias("block"), F.lit(float(n)).alias("longest")) for b, n, _ in limits[1:]]) if len(limits) > 1 else None
    found = start
    if rest is not None:
        reach = F.filter(rest, lambda b: F.sqrt(b["longest"] * F.col("length")) + 1e-6 >= F.col("bound"))
        needed = queries.withColumn("block", F.explode(F.transform(reach, lambda b: b["block"])))
        found = start.unionByName(meet(needed, items.where(F.col("block") != first)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
