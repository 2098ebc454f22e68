"""Ranked search of documents by the words of given items, with trees over both.

A document's score for an item is the sum over the item's words of a weight (rarer
words weigh more) times how much the document is about the word (its uses, set against the length of the document).

Documents are first reduced to their uses of the items' words.  Then every task
arranges its documents, and the items, in binary trees whose nodes hold the
greatest value of each word below them.  The product of two nodes bounds all scores between them.  A pair of nodes
is left out when that bound is below the weakest kept score of every item in it, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.common import staged
from tradelake.llm.words import GAP, WORD, slices, split

#: Bytes of items that are searched for in one pass over the documents, about.
BLOCK_BYTES = 256 * 1024
_LEAF = 8
#: Values in the table of documents and words that a task searches at once.
_CELLS = 8 * 1024 * 1024
_NO_ID = 2**63 - 1

_KINDS = np.full(256, GAP, np.uint8)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _KINDS[_first : _last + 1] = WORD


@dataclass
class _Node:
    """Items with the greatest weight of each of their words."""

    items: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    below: list[_Node] = field(default_factory=list)


def _item_tree(nodes: list[_Node]) -> _Node:
    while len(nodes) > 1:
        joined = []
        for pair in (nodes[i : i + 2] for i in range(0, len(nodes), 2)):
            words, at = np.unique(np.concatenate([n.words for n in pair]), return_inverse=True)
            weights = np.zeros(len(words), np.int64)
            np.maximum.at(weights, at, np.concatenate([n.weights for n in pair]))
            joined.append(_Node(np.concatenate([n.items for n in pair]), words, weights, pair))
        nodes = joined
    return nodes[0]


class _Search:
    """The best ``k`` documents seen so far for each item."""

    def __init__(self, items: _Node, n_items: int, k: int):
        self.items, self.k = items, k
        self.scores = np.zeros((n_items, k), np.int64)
        self.ids = np.full((n_items, k), _NO_ID)

    def add(self, ids: np.ndarray, uses: np.ndarray) -> None:
        """Search documents; ``uses`` has a row for each with its value of every word."""
        order = np.argsort(uses.argmax(1), kind="stable")  # documents about the same words, and so of one language, together
        short = -len(order) % _LEAF
        self.found, self.uses = np.pad(ids[order], (0, short), constant_values=_NO_ID), np.pad(uses[order], ((0, short), (0, 0)))
        self.maxima = [self.uses.reshape(-1, _LEAF, uses.shape[1]).max(1)]
        while len(self.maxima[-1]) > 1:
            below = self.maxima[-1]
            self.maxima.append(np.maximum.reduceat(below, np.arange(0, len(below), 2)))
        self._visit(self.items, len(self.maxima) - 1, np.array([0]))

    def _visit(self, node: _Node, level: int, groups: np.ndarray) -> None:
        """Descend both trees from an item node and document nodes of one level, as far as their bounds allow."""
        bounds = self.maxima[level][np.ix_(groups, node.words)] @ node.weights
        reached = bounds >= max(1, self.scores[node.items, -1].min())
        groups, bounds = groups[reached], bounds[reached]
        if not len(groups):
            return
        if level:
            below = np.concatenate([2 * groups, 2 * groups + 1])
            groups, level = np.sort(below[below < len(self.maxima[level - 1])]), level - 1
        elif not node.below:
            self._score(node, groups[np.argsort(-bounds)], -np.sort(-bounds))
            return
        for child in node.below or [node]:
            self._visit(child, level, groups)

    def _score(self, node: _Node, groups: np.ndarray, bounds: np.ndarray) -> None:
        """Score the documents of leaves for one item, most promising leaves first."""
        item = node.items[0]
        step = 4
        while len(groups) and bounds[0] >= max(1, self.scores[item, -1]):
            rows = (groups[:step, None] * _LEAF + np.arange(_LEAF)).ravel()
            scores = np.concatenate([self.scores[item], self.uses[np.ix_(rows, node.words)] @ node.weights])
            ids = np.concatenate([self.ids[item], self.found[rows]])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores[item], self.ids[item] = scores[best], ids[best]
            groups, bounds, step = groups[step:], bounds[step:], 2 * step


def _reduce(vocabulary: pa.Array):
    """Each document's number of words, and its uses of the words in ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split(batch.column("text"), _KINDS)
            known = pc.index_in(words.dictionary, value_set=vocabulary).fill_null(-1).to_numpy().astype(np.int64)[words.codes]
            keys, uses = np.unique((words.text * len(vocabulary) + known)[known >= 0], return_counts=True)
            ends = np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (keys % len(vocabulary), uses)]
            n = pa.array(np.bincount(words.text, minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column("id"), n, *lists], names=["id", "n", "words", "uses"])

    return run


def _find(tree: _Node, n_items: int, width: int, k: int, documents: int, total: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(tree, n_items, k)
        step = max(_LEAF, _CELLS // width)
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            # The product can pass 64 bits, Python's whole numbers can't.
            length = np.array([25 + 75 * n * documents // total for n in batch.column("n").to_pylist()], np.int64)
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("words")).to_numpy())
            word, uses = batch.column("words").flatten().to_numpy(), batch.column("uses").flatten().to_numpy()
            table = np.zeros((batch.num_rows, width), np.int32)
            table[row, word] = 1_000_000_000 * uses // (1_000 * uses + 8 * length[row])
            search.add(batch.column("id").fill_null(_NO_ID).to_numpy(), table)
        item, rank = np.nonzero(search.scores)
        ids = search.ids[item, rank]
        columns = [pa.array(item), pa.array(ids, mask=ids == _NO_ID), pa.array(search.scores[item, rank])]
        yield pa.RecordBatch.from_arrays(columns, names=["item", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents for a block of items, as (position of the item, doc_id, score, rank)."""
    spark = docs.sparkSession
    words = split(pa.array([r.text for r in items], pa.string()), _KINDS)
    width = len(words.dictionary)
    result = "item long, doc_id long, score long"
    if not width:
        return spark.createDataFrame([], result + ", rank int")
    reduced = staged(docs.mapInArrow(_reduce(words.dictionary), "id long, n long, words array<long>, uses array<long>"))
    documents, total = reduced.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each word of the items.
    holders = np.zeros(width, np.int64)
    for r in reduced.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holders[r["word"]] = r["count"]
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)
    leaves = []
    for i in range(len(items)):
        own, n = np.unique(words.codes[words.text == i], return_counts=True)
        leaves.append(_Node(np.array([i]), own, weights[own] * n))
    # Items that share their commonest word, and so mostly their language, lie together.
    leaves.sort(key=lambda leaf: int(leaf.words[holders[leaf.words].argmax()]) if len(leaf.words) else -1)
    found = reduced.mapInArrow(_find(_item_tree(leaves), len(items), width, k, documents, max(1, total)), result)
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Words are runs of letters and digits, and of anything beyond ASCII; A-Z count as lower case.  Columns:
    ``item_id``, ``rank`` from 1, ``doc_id``, ``score`` (a whole number above 0).
    Equal scores go by ascending ``doc_id``, rows without one last.  Null and
    empty texts hold no words and are not found.  Repeated documents are ranked
    each on its own; repeated items count once.

    Items are read in blocks of about ``block_bytes``, each of which is one pass over the documents.
    """
    items = items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        if rows:
            names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
            found = _search_block(docs, rows, k)
            results.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
