"""Quality scores of documents, learned from pairs of which one is the better.

The model is Bradley and Terry's: a document beats another with the
probability that the logistic curve gives for the difference of their strengths, and a strength
is a weighted sum of measured features.  Every pair puts a good labelled document
against a poor one.  The strength at a quantile of the labelled documents, the
share of poor ones, is the threshold.  A score is the
probability that a document beats one at the threshold.

Features measure whole texts: kinds of characters, word lengths, and how much repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.words import BREAK, GAP, WORD, raw, slices, split

#: Labelled documents that the model is fitted on, about; labels beyond are left out by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Pairs of a good and a poor document that are compared in training.
PAIRS = 200_000
THRESHOLD = 0.5
_RIDGE = 1e-3
_SLICE_BYTES = 4 * 1024 * 1024
_FEATURES = 16

_KINDS = np.full(256, WORD, np.uint8)
_KINDS[[9, 32]] = GAP
_KINDS[10:14] = BREAK


def _character_kinds() -> np.ndarray:
    """Lower case, capitals, digits, gaps, line ends, marks of a sentence, exclamations, other signs, letters beyond ASCII."""
    kinds = np.full(256, 7, np.uint8)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 0, 1, 2, 8
    kinds[[9, 32]], kinds[10:14] = 3, 4
    kinds[list(b".,;:'\"()-")] = 5
    kinds[list(b"!?")] = 6
    return kinds


_CHARACTERS = _character_kinds()


def _distinct(text: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """How many different values each text has."""
    with np.errstate(over="ignore"):
        keys = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ value.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.bincount(text[np.unique(keys, return_index=True)[1]], minlength=n)


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; all zero for null and empty texts."""
    data, offsets = raw(texts)
    n, size = len(texts), np.diff(offsets)
    kinds = _CHARACTERS[data]
    shares = []
    for kind in range(9):
        before = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int64)])
        shares.append((before[offsets[1:]] - before[offsets[:-1]]) / np.maximum(size, 1))
    words = split(texts, _KINDS)
    text, codes = words.text, words.codes
    count = np.bincount(text, minlength=n)
    some = np.maximum(count, 1)
    length = np.bincount(text, words.lengths, minlength=n) / some
    spread = np.sqrt(np.maximum(np.bincount(text, words.lengths.astype(float) ** 2, minlength=n) / some - length**2, 0))
    short = np.bincount(text, words.lengths <= 3, minlength=n) / some
    runs = (codes[:-2] * 1_000_003 + codes[1:-1]) * 1_000_003 + codes[2:]
    within = text[:-2] == text[2:]
    repeated = 1 - _distinct(text[:-2][within], runs[within], n) / np.maximum(count - 2, 1)
    pieces = np.bincount(text[np.unique(words.piece, return_index=True)[1]], minlength=n)
    rest = [length, spread, short, _distinct(text, codes, n) / np.sqrt(some), np.where(count > 2, repeated, 0), np.log1p(count), np.log1p(count / np.maximum(pieces, 1))]
    return np.where((size > 0)[:, None], np.stack([*shares, *rest], 1), 0.0)


@dataclass
class Model:
    """Centre and spread of the features, the weight of each and of its square, and the strength at the threshold."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.centre) / self.spread, -6, 6)
        return np.concatenate([x, x**2], 1) @ self.weights


def fit(rows: np.ndarray, good: np.ndarray, pairs: int = PAIRS, seed: int = 11) -> Model:
    """Weights that make the good rows win their pairs, by Newton's method on the logistic loss of differences.

    Every row takes part about equally often.  Without rows of both kinds all
    strengths are 0.
    """
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return Model(np.zeros(_FEATURES), np.ones(_FEATURES), np.zeros(2 * _FEATURES))
    model = Model(rows.mean(0), rows.std(0) + 1e-6, np.zeros(2 * _FEATURES))
    rng = np.random.default_rng(seed)
    n = min(pairs, 20 * len(rows))
    deal = lambda group: rng.permutation(np.resize(rng.permutation(group), n))
    x = np.clip((rows - model.centre) / model.spread, -6, 6)
    x = np.concatenate([x, x**2], 1)
    differences = x[deal(better)] - x[deal(worse)]
    for _ in range(30):
        loses = 1 / (1 + np.exp(np.clip(differences @ model.weights, -30, 30)))
        slope = differences.T @ loses / n - _RIDGE * model.weights
        curve = (differences * (loses * (1 - loses))[:, None]).T @ differences / n + _RIDGE * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    ordered = np.sort(x @ model.weights)
    model.threshold = float(ordered[len(worse) - 1 : len(worse) + 1].mean())
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", _SLICE_BYTES):
        rows = features(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(list(rows), pa.list_(pa.float64()))], names=["good", "features"])


def learn(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> Model:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Labels beyond about ``sample`` are left out by a hash of their id, so what reaches the driver stays
    small at any size.  Null labels and ids are ignored; a document with several labels is good if all say so.
    Without labels of both kinds every text scores 0.5.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    share = min(1.0, sample / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64(F.lit("training"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    # At most about ``sample`` rows of a number and a flag, so a broadcast.
    train = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(labels.where(chosen)), "doc_id")
    # Sorted, so that the fit does not depend on the order in which rows arrive.
    found = sorted(train.select("good", "text").mapInArrow(_measured, "good boolean, features array<double>").collect())
    return fit(np.array([r.features for r in found]).reshape(-1, _FEATURES), np.array([r.good for r in found], bool))


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and ``predicted`` (1 from ``THRESHOLD`` on) added.

    All rows and columns stay; columns with the added names are replaced.
    Null texts score like empty ones.  Only the text counts, so repeated rows score alike.
    """
    docs = docs.drop("score", "predicted")
    names = [*docs.columns, "score", "predicted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, _SLICE_BYTES):
            ahead = np.clip(model.strengths(features(batch.column(text_col))) - model.threshold, -500, 500)
            scores = 1 / (1 + np.exp(-ahead))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))], names=names)

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema)
