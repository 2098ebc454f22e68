"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

MinHash tables need many keys per document to miss no similar pair.  Here a
few small collections of MinHash values are computed instead, and every pair
of collections is the key of one table: 12 collections of 2 values give 66
tables from 24 values.  Two documents meet in a table exactly when two of
their collections agree; at a similarity of 0.75 that happens for 99.92 % of
pairs, and more often above.

Documents that meet in a table are gathered into candidate groups, and in
each group every pair with two agreeing collections that is not yet linked
through others is compared on its full shingle sets.

Groups larger than one task are cut into parts.  At first each part is compared
within itself and with one common document, which links a large group of near
copies in work that grows with its size only.  Documents that then still meet
others they are not linked with are compared across parts: the largest linked
component is cut into parts again, and each part meets all documents outside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.common import by_runs, connected_components, staged
from tradelake.llm.shingles import minhashes, mix, shingle_sets

COLLECTIONS = 12
HASHES_PER_COLLECTION = 2
#: Shingles of one part of a candidate group (8 MB of hashes), each document counting as some more.
PART_SHINGLES = 1_000_000
SHINGLES_PER_DOCUMENT = 250


def _sketch(width: int):
    """Per document: the size and digest of its shingle set, and a hash of each collection."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for hashes, ends in shingle_sets(batch.column("text"), width):
                n = len(ends)
                sizes = np.diff(ends, prepend=0)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)))
                more = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
                values = minhashes(hashes, ends, COLLECTIONS * HASHES_PER_COLLECTION)
                keys = np.zeros((n, COLLECTIONS), dtype=np.uint64)
                for k in range(HASHES_PER_COLLECTION):
                    keys = mix(keys + values[:, k::HASHES_PER_COLLECTION])
                digest = np.stack([sums[ends] - sums[ends - sizes], more[ends] - more[ends - sizes]], 1)
                digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), n, [None, pa.py_buffer(digest.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, n),
                        pa.array(sizes.astype(np.int64)),
                        digests.cast(pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(n + 1, dtype=np.int32) * COLLECTIONS), pa.array(keys.reshape(-1).view(np.int64))
                        ),
                    ],
                    names=["id", "n_shingles", "digest", "keys"],
                )
                first += n

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for hashes, ends in shingle_sets(batch.column("text"), width):
                offsets = pa.array(np.concatenate(([0], ends)).astype(np.int32))
                sets = pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))
                rest = [batch.column(c).slice(first, len(ends)) for c in ("unit", "id", "component", "keys")]
                yield pa.RecordBatch.from_arrays([*rest, sets], names=["unit", "id", "component", "keys", "shingles"])
                first += len(ends)

    return run


def _links(percent: int):
    """Links of one unit of a candidate group: enough of them to connect all that belong together."""

    def work(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.combine_chunks()
        ids = rows["id"].to_numpy()
        sets = rows["shingles"].combine_chunks()
        offsets, values = sets.offsets.to_numpy(), sets.values.to_numpy().view(np.uint64)
        keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        sizes, group = np.diff(offsets), rows["component"].to_numpy().copy()
        found = []
        for i in range(len(ids) - 1):
            others = np.flatnonzero((keys[i + 1 :] == keys[i]).sum(axis=1) >= 2) + i + 1
            others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
            others = others[group[others] != group[i]]
            if not len(others):
                continue
            own = values[offsets[i] : offsets[i + 1]]
            theirs = np.concatenate([values[offsets[j] : offsets[j + 1]] for j in others])
            at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            shared = np.add.reduceat((own[at] == theirs).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
            for j in others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    found.append((ids[i], ids[j]))
        if found:
            a, b = np.array(found, dtype=np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return by_runs(work, "unit")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` % of their union.  The result has one row per input row:
    the id, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links) and ``kept`` (whether that is the row itself).

    Null and empty texts have no shingles and link with nothing.  Rows with
    the same id count as one document, linked to whatever any of them is linked to.  A row
    without an id gets a null ``component_id`` and is kept.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = staged(texts.mapInArrow(_sketch(width), "id long, n_shingles long, digest binary, keys array<long>"))
    # Equal sets: the smallest id stands for all of them.
    sets = staged(
        sketches.where("n_shingles > 0 and id is not null").groupBy("digest")
        .agg(F.min("id").alias("set_id"), F.any_value("keys").alias("keys"), F.any_value("n_shingles").alias("n_shingles"))
    )
    keyed = sets.select("set_id", _buckets())
    hubs = staged(keyed.groupBy("bucket").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub != last").drop("last"))
    candidates = connected_components(keyed.join(hubs, "bucket").select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    links = connected_components(_confirmed(texts, sets, candidates, width, percent))
    named = sets.select("digest", "set_id").join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = staged(named.select("digest", F.coalesce("component", "set_id").alias("component_id")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (
        sketches.drop("keys").join(named, "digest", "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each near-duplicate group.

    Rows that repeat both id and text are left once.  Different texts under one id all stay
    or go together, and rows without an id all stay.
    """
    copies = near_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(id_col).distinct()
    same = Window.partitionBy(id_col, F.md5(F.col(text_col).cast("string"))).orderBy(id_col)
    rest = docs.where(F.col(id_col).isNotNull()).join(copies, id_col, "left_anti").select(F.struct("*").alias("doc"), F.row_number().over(same).alias("copy"))
    return rest.where("copy = 1").select("doc.*").select(docs.columns).unionByName(docs.where(F.col(id_col).isNull()))


def _buckets() -> Column:
    """The document's key in each table, one row per table."""
    pairs = [F.xxhash64(F.lit(i * COLLECTIONS + j), F.col("keys")[i], F.col("keys")[j]) for i, j in combinations(range(COLLECTIONS), 2)]
    return F.explode(F.array(*pairs)).alias("bucket")


def _parts(weight: Column) -> Column:
    return F.ceil(weight / PART_SHINGLES).cast("int")


def _confirmed(texts: DataFrame, sets: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the sets of each candidate group whose full shingle sets are similar enough."""
    members = candidates.select(F.col("node").alias("set_id"), F.col("component").alias("group"))
    weight = (F.col("n_shingles") + SHINGLES_PER_DOCUMENT).alias("weight")
    members = staged(sets.select("set_id", "keys", weight).join(members, "set_id"))
    members = members.join(staged(members.groupBy("group").agg(_parts(F.sum("weight")).alias("parts"))), "group")
    # A group is named by its smallest document, which meets every part.
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    part = F.when(F.col("set_id") == F.col("group"), every).otherwise(F.array(F.pmod(F.xxhash64("set_id"), "parts").cast("int")))
    units = F.transform(part, lambda p: F.xxhash64("group", p))
    links = staged(_compared(texts, members.withColumn("component", F.col("set_id")), units, width, percent))
    split = members.where("parts > 1").drop("group", "parts")
    if split.isEmpty():
        return links
    return links.unionByName(_across_parts(texts, split, connected_components(links), width, percent))


def _across_parts(texts: DataFrame, members: DataFrame, linked: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents of large groups that share a table key but are not in one ``linked`` component."""
    members = members.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
    members = staged(members.withColumn("component", F.coalesce("component", "set_id")))
    keyed = members.select("set_id", "component", _buckets())
    mixed = keyed.groupBy("bucket").agg(F.min("set_id").alias("hub"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = staged(mixed.where("low != high").select("bucket", "hub"))
    groups = connected_components(keyed.join(mixed, "bucket").select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    members = staged(members.join(groups.select(F.col("node").alias("set_id"), F.col("component").alias("group")), "set_id"))

    sizes = members.groupBy("group", "component").agg(F.sum("weight").alias("weight"))
    sizes = sizes.groupBy("group").agg(F.max(F.struct("weight", "component")).alias("core"), F.sum("weight").alias("total"))
    sizes = sizes.select(
        "group", F.col("core.component").alias("core"), _parts(F.col("core.weight")).alias("core_parts"),
        _parts(F.col("total") - F.col("core.weight")).alias("other_parts"),
    )
    members = members.join(staged(sizes), "group")
    in_core = F.col("component") == F.col("core")
    part = F.pmod(F.xxhash64("set_id"), F.when(in_core, F.col("core_parts")).otherwise(F.col("other_parts"))).cast("int")
    members = members.withColumn("part", part)
    core, others = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("core_parts", "other_parts"))
    with_others = F.transform(others, lambda o: F.xxhash64("group", F.lit("core"), "part", o))
    with_core = F.transform(core, lambda c: F.xxhash64("group", F.lit("core"), c, "part"))
    among_others = F.transform(
        F.filter(others, lambda o: o != F.col("part")),
        lambda o: F.xxhash64("group", F.lit("others"), F.least(o, "part"), F.greatest(o, "part")),
    )
    return _compared(texts, members, F.when(in_core, with_others).otherwise(F.concat(with_core, among_others)), width, percent)


def _compared(texts: DataFrame, members: DataFrame, units: Column, width: int, percent: int) -> DataFrame:
    """Links found in each unit; ``units`` lists those that a member takes part in."""
    dealt = members.select(F.col("set_id").alias("id"), "component", "keys", F.explode(units).alias("unit"))
    loaded = texts.where("id is not null").join(dealt, "id").select("unit", "id", "component", "keys", "text")
    full = loaded.mapInArrow(_full_sets(width), "unit long, id long, component long, keys array<long>, shingles array<long>")
    spread = full.repartition("unit").sortWithinPartitions("unit")
    return spread.mapInArrow(_links(percent), "a long, b long")
