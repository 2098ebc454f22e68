"""Approximate nearest neighbours by cosine, with a forest of hash-prefix trees.

Every tree gives each vector a long hash string.  Its letters are the
directions (or their opposites) out of a random set that lie nearest to the
vector, so near vectors share long prefixes.  The first letter is one of many and
deals the work; each further one halves a range.  A tree is the sorted array of
its strings, and the vectors below a prefix are one range of it.

A query goes down all trees to the longest prefix length at which the
matching ranges together hold ``min_candidates`` vectors, rising in all trees
at once while they hold too few, at last to the root, which holds every vector.
By default ``min_candidates`` grows with the table, but more slowly: the more vectors there are, the nearer the
nearest ones lie, and the longer the prefixes that they share.
All candidates in the ranges are scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.common import by_runs, staged
from tradelake.llm.vectors import finite, matrix, packed, per_batch, unpacked

TREES = 40
#: Random directions that each letter is chosen from.
DIRECTIONS = (64, 1, 1, 1, 1, 1, 1)
LETTERS = len(DIRECTIONS)
#: Candidates of a query are at least FACTOR * rows ** GROWTH; one that lies in the ranges of several trees counts for each.
#: With vectors spread evenly over 64 dimensions, this finds over 0.9 of the 5 nearest from 10,000 to 400,000 rows.
FACTOR, GROWTH, LEAST_CANDIDATES = 2.0, 0.8, 2_500
#: Vectors that one task scores at once; ranges with more are cut into chunks.
CHUNK = 8_192
_BITS = 8


def _hash_strings(trees: int, seed: int, kind: type):
    """Per vector and tree: LETTERS letters of _BITS bits each, the first one highest."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = matrix(batch.column("vector"))
        unit = rows / np.abs(rows).max(axis=1, keepdims=True)
        rng = np.random.default_rng(seed)
        strings = np.zeros((len(rows), trees), np.int64)
        for tree in range(trees):
            for directions in DIRECTIONS:
                turned = unit @ rng.standard_normal((rows.shape[1], directions))
                axis = np.abs(turned).argmax(axis=1)
                letter = 2 * axis + (turned[np.arange(len(rows)), axis] < 0)
                strings[:, tree] = (strings[:, tree] << _BITS) | letter
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * trees)
        columns = [batch.column("id"), batch.column("is_query"), packed(rows.astype(kind)), pa.ListArray.from_arrays(offsets, pa.array(strings.reshape(-1)))]
        return pa.RecordBatch.from_arrays(columns, names=["id", "is_query", "vector", "strings"])

    return work


def _prefix(string: Column, length: int) -> Column:
    return F.shiftright(string, _BITS * (LETTERS - length))


def _score(k: int, kind: type):
    """The ``k`` nearest of each query among the vectors of one chunk that share its prefix."""

    def work(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        length = rows["length"].to_numpy()
        if (length < 0).all() or (length >= 0).all():
            return
        ids, strings, vectors = rows["id"].to_numpy(), rows["string"].to_numpy(), unpacked(rows["vector"], kind).astype(np.float64)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        items = np.flatnonzero(length < 0)
        items = items[np.argsort(strings[items], kind="stable")]
        tree = strings[items]
        found = []
        for q in np.flatnonzero(length >= 0):
            shift = _BITS * (LETTERS - int(length[q]))
            low = (int(strings[q]) >> shift) << shift if length[q] else 0
            a, b = np.searchsorted(tree, [low, low + (1 << shift)]) if length[q] else (0, len(tree))
            near = items[a:b]
            near = near[ids[near] != ids[q]]
            if not len(near):
                continue
            cosine = vectors[near] @ vectors[q] / (norms[near] * norms[q])
            if len(near) > k:  # products in blocks may round equal vectors differently
                near = near[cosine >= np.partition(cosine, -k)[-k] - 1e-12]
            cosine = (vectors[near] * vectors[q]).sum(axis=1) / (norms[near] * norms[q])
            top = np.lexsort((ids[near], -cosine))[:k]
            found.append((np.full(len(top), ids[q]), ids[near[top]], cosine[top]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["query_id", "id", "score"])

    return by_runs(work, "unit")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = TREES, min_candidates: int | None = None, seed: int = 11) -> DataFrame:
    """The ``k`` nearest rows found for every query row, without itself: ``query_id, rank, <id_col>, score``.

    ``is_query`` picks the queries among the rows.  Scores are cosines in double
    precision; ties go to the smaller id.  Rows without an id take no part, nor do vectors that are
    null, empty or zero, or that hold null or non-finite components; vectors
    must agree in length.  Rows with the same id are one item, scored by its nearest vector.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"), F.col(vector_col).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & finite(F.col("vector"))).where(F.exists("vector", lambda x: x != 0))
    kind = np.float32 if rows.schema["vector"].dataType.elementType.typeName() == "float" else np.float64
    hashed = staged(per_batch(rows, _hash_strings(trees, seed, kind), "id long, is_query boolean, vector binary, strings array<long>"))
    strings = hashed.select("id", "is_query", F.posexplode("strings").alias("tree", "string"))

    # How many vectors share each prefix.  Equal strings are counted first; a tree has at most 8,192 different ones.
    levels = F.inline(F.array(*[F.struct(F.lit(n).alias("length"), _prefix(F.col("string"), n).alias("prefix")) for n in range(1, LETTERS + 1)]))
    counted = strings.groupBy("tree", "string").agg(F.count(F.lit(1)).alias("size"))
    sizes = staged(counted.select("tree", "size", levels).groupBy("tree", "length", "prefix").agg(F.sum("size").alias("size")))
    if min_candidates is None:
        total = sizes.where("tree = 0 and length = 1").agg(F.sum("size")).first()[0] or 0
        min_candidates = max(LEAST_CANDIDATES, int(FACTOR * total**GROWTH))
    asked = strings.where("is_query").select("id", "tree", levels).join(sizes, ["tree", "length", "prefix"]).groupBy("id", "length").agg(F.sum("size").alias("size"))
    depth = asked.where(F.col("size") >= min_candidates).groupBy("id").agg(F.max("length").alias("length"))

    # One unit of work is a chunk of the vectors below one first letter of a tree.
    chunks = sizes.where("length = 1").select("tree", F.col("prefix").alias("letter"), F.ceil(F.col("size") / CHUNK).cast("int").alias("chunks"))
    chunks = staged(chunks)
    unit = F.xxhash64("tree", "letter", "chunk").alias("unit")
    letters = hashed.select("id", "is_query", "vector", F.posexplode("strings").alias("tree", "string")).withColumn("letter", _prefix(F.col("string"), 1))
    split = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    items = letters.join(chunks, ["tree", "letter"]).withColumn("chunk", split).select(unit, "id", "string", "vector", F.lit(-1).alias("length"))
    every = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    queries = letters.where("is_query").join(depth, "id", "left").withColumn("length", F.coalesce("length", F.lit(0)))
    below = queries.where("length > 0").join(chunks, ["tree", "letter"])
    # The root's ranges are those of the first tree's letters, of which there are at most twice as many as its directions.
    ranges = [F.struct(F.lit(r.letter).alias("letter"), F.lit(r.chunks).alias("chunks")) for r in chunks.where("tree = 0").collect()]
    root = queries.where("length = 0 and tree = 0").drop("letter")
    root = root.withColumn("range", F.explode(F.array(*ranges))).select("*", "range.*") if ranges else below
    asked = below.unionByName(root.select(below.columns)).withColumn("chunk", every).select(unit, "id", "string", "vector", "length")
    found = items.unionByName(asked).repartition("unit").sortWithinPartitions("unit").mapInArrow(_score(k, kind), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
