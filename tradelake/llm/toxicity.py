"""Toxicity scores from a learned lexicon that is matched with misspellings and read in context.

``learn`` takes the terms from labelled documents: whole words, or word
beginnings that many different endings follow.  The terms form a trie.  Its
intersection with Levenshtein automata is an automaton over words whose states
are sets of (trie node, edits so far); states are worked out when a word
first reaches them.  A term found inside quotation marks or beside a reporting word counts
for less than one that stands in plain speech.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the model is fitted on, about; labels beyond are left out by a hash of their id.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.7
#: Shortest word beginning that can be a term, and shortest term that is matched with one edit.
SHORTEST, SHORTEST_FUZZY = 3, 5
_LONGEST = 16
#: Uses of one term that count in one document.
_MOST_USES = 5
#: A term's uses are at least this share of the toxic documents, and this many times likelier there (natural log).
_SUPPORT, _ODDS = 0.02, 3.0
#: Odds from which on a term has full weight.
_FULL_ODDS = 6.0
#: Words around a term that are read as its context.
WINDOW = 4
QUOTED, REPORTED, MISSPELLED = 0.1, 0.3, 0.5
REPORTING = frozenset(
    "said says called calls wrote writes word words term terms quote quotes quoted insult insults slur means "
    "sagte schrieb wort begriff zitat dit écrit mot terme citation dijo escribió palabra término cita".split()
)
_WORD = re.compile(r"\w+")
_TOKEN = re.compile(r"\w+|[\"“”„«»]")
_REMEMBERED = 1_000_000


class Automaton:
    """Finds the term a word holds, with at most one edit: ``match(word)`` gives its weight, less if misspelled, or 0.

    ``terms`` have weights.  Those that end in ``$`` match whole words, others the beginnings of words.
    """

    def __init__(self, terms: dict[str, float], strict: list[str] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.edits_at: dict[int, int] = {}  # edits allowed for the term that ends at a node
        self.begins: set[int] = set()
        self.weights: dict[int, float] = {}
        for term, weight in terms.items():
            node = 0
            for c in term.removesuffix("$"):
                node = self.children[node].setdefault(c, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            allowed = int(len(term.removesuffix("$")) >= SHORTEST_FUZZY and term not in strict)
            self.edits_at[node] = max(allowed, self.edits_at.get(node, 0))
            self.weights[node] = max(weight, self.weights.get(node, 0.0))
            if not term.endswith("$"):
                self.begins.add(node)
        self.ends = self.weights.keys() - self.begins
        self.start = self._closed({(0, 0)})
        self.steps: dict[tuple[frozenset, str], tuple[frozenset, float]] = {}

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """With the states reached by leaving out a letter of a term."""
        return frozenset(states | {(child, 1) for node, edits in states if not edits for child in self.children[node].values()})

    def _step(self, states: frozenset, c: str) -> frozenset:
        out = set()
        for node, edits in states:
            if c in self.children[node]:
                out.add((self.children[node][c], edits))
            if not edits:
                out.add((node, 1))
                out.update((child, 1) for child in self.children[node].values())
        return self._closed(out)

    def _weight(self, states: frozenset, only: set[int] | None = None) -> float:
        """The highest weight of the terms that end here."""
        return max(
            (self.weights[node] * (MISSPELLED if edits else 1.0) for node, edits in states
             if edits <= self.edits_at.get(node, -1) and (only is None or node in only)),
            default=0.0,
        )

    def matches(self, word: str) -> Iterator[tuple[str, float]]:
        """The spellings of terms in ``word`` with their weights: beginnings of it, and the whole word with ``$``."""
        states = self.start
        for i, c in enumerate(word, 1):
            key = (states, c)
            if key not in self.steps:
                after = self._step(states, c)
                self.steps[key] = after, self._weight(after, self.begins)
            states, found = self.steps[key]
            if found:
                yield word[:i], found
            if not states:
                return
        if found := self._weight(states, self.ends):
            yield word + "$", found

    def match(self, word: str) -> float:
        return max((weight for _, weight in self.matches(word)), default=0.0)


@dataclass
class Model:
    """Terms with their weights, spellings near them that are ordinary words or beginnings of such, and the logistic curve over the weight of what is found."""

    terms: dict[str, float] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()
    slope: float = 4.0
    offset: float = -2.0


def weigh(text: str, matches: dict[str, float]) -> float:
    """The weight of all terms in a text, each counted for less if it is quoted or reported."""
    tokens = _TOKEN.findall(text.lower())
    open_quote, total = False, 0.0
    closes = tokens.count('"') + sum(map(tokens.count, "“”„«»"))
    for i, token in enumerate(tokens):
        if token in '"“”„«»':
            closes -= 1
            open_quote = not open_quote
            continue
        if weight := matches.get(token, 0.0):
            near = tokens[max(0, i - WINDOW) : i + WINDOW + 1]
            context = QUOTED if open_quote and closes else REPORTED if not REPORTING.isdisjoint(near) else 1.0
            total += context * weight
    return total


class _Matches(dict):
    def __init__(self, model: Model):
        self.automaton = Automaton(model.terms)
        self.exact = Automaton(model.terms, list(model.terms))
        self.ordinary = model.ordinary

    def __missing__(self, word: str) -> float:
        if len(self) > _REMEMBERED:
            self.clear()
        near = (weight for spelling, weight in self.automaton.matches(word) if spelling not in self.ordinary)
        self[word] = weight = max(self.exact.match(word), max(near, default=0.0))
        return weight


def _weights(model: Model, keep: list[str], text_col: str = "text", name: str = "weight"):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = _Matches(model)
        for batch in batches:
            out = []
            for text in batch.column(text_col):
                text = text.as_py() or ""
                found = {w: weight for w in set(_WORD.findall(text.lower())) if (weight := matches[w])}
                out.append(weigh(text, found) if found else 0.0)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(out, pa.float64())], names=[*keep, name])

    return run


def _stems(word: str) -> Iterator[str]:
    yield from (word[:n] for n in range(SHORTEST, min(len(word), _LONGEST) + 1))
    yield word + "$"


def _stem_counts(among: frozenset[str] | None):
    """How often the documents of a batch use each stem."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column("text"):
                uses: Counter[str] = Counter()
                for word, n in Counter(_WORD.findall((text.as_py() or "").lower())).items():
                    for stem in _stems(word):
                        if among is None or stem in among:
                            uses[stem] += n
                for stem, n in uses.items():
                    counts[stem] += min(n, _MOST_USES)
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["stem", "n"])

    return run


def _count(docs: DataFrame, least: int, among: frozenset[str] | None = None) -> dict[str, int]:
    counts = docs.select("text").mapInArrow(_stem_counts(among), "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))
    return {r.stem: r.n for r in counts.where(F.col("n") >= least).collect()}


def learn(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> Model:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labels beyond about ``sample`` are left out by a hash of their id, so what
    is learned stays small at any size.  Null labels and ids are ignored; a document
    with several labels counts as toxic if one says so.  Without toxic examples the
    model has no terms and scores every text alike.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64(F.lit("training"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    # At most about ``sample`` rows of two numbers, so a broadcast.
    train = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(labels.where(chosen)), "doc_id")
    sizes = {r.toxic: r.n for r in train.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Model()
    support = max(4, math.ceil(_SUPPORT * toxic))
    inside = _count(train.where("toxic = 1"), support)
    outside = _count(train.where("toxic = 0"), 1, frozenset(inside))
    odds = lambda s: math.log((inside[s] + 0.5) / (toxic + 1)) - math.log((outside.get(s, 0) + 0.5) / (clean + 1))
    longer: dict[str, int] = {}  # uses of the commonest stem with one more letter
    for stem, n in inside.items():
        longer[stem[:-1]] = max(n, longer.get(stem[:-1], 0))
    likely = {s for s, n in inside.items() if odds(s) >= _ODDS and longer.get(s, 0) < 0.9 * n}
    terms = {s: min(1.0, odds(s) / _FULL_ODDS) for s in sorted(likely) if not any(s[:n] in likely for n in range(SHORTEST, len(s.removesuffix("$")) + s.endswith("$")))}
    model = Model(terms, _ordinary(train, terms, toxic, clean))
    found = train.select("toxic", "text").mapInArrow(_weights(model, ["toxic"]), "toxic int, weight double").toPandas()
    model.slope, model.offset = _logistic(np.log1p(found["weight"].to_numpy()), found["toxic"].to_numpy().astype(float))
    return model


def _ordinary(train: DataFrame, terms: dict[str, float], toxic: int, clean: int) -> frozenset[str]:
    """Spellings within one edit of a term that clean documents use, unless they are far likelier in toxic ones.

    Like terms, they are whole words (with ``$``) or beginnings, which also cover endings that no document here has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(dict.fromkeys(terms, 1.0))
        near: dict[str, list[str]] = {}
        for batch in batches:
            uses: Counter[tuple[str, int]] = Counter()
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                found = set()
                for word in set(_WORD.findall((text.as_py() or "").lower())):
                    if word not in near:
                        if len(near) > _REMEMBERED:
                            near.clear()
                        spellings = list(automaton.matches(word))
                        near[word] = [s for s, _ in spellings] if all(weight == MISSPELLED for _, weight in spellings) else []
                    found.update(near[word])
                uses.update((spelling, label) for spelling in found)
            columns = [pa.array([w for w, _ in uses], pa.string()), pa.array([t for _, t in uses], pa.int32()), pa.array(list(uses.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "toxic", "n"])

    uses = train.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(run, "word string, toxic int, n long")
    among = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
    counts = uses.groupBy("word").agg(among(1).alias("bad"), among(0).alias("good")).where("good > 0")
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    return frozenset(r.word for r in counts.where((F.col("bad") == 0) | (odds < _ODDS)).select("word").collect())


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one feature, by Newton's method."""
    features, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    penalty = np.diag([ridge, ridge])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + penalty, features.T @ (y - p) - penalty @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and ``predicted`` (1 from ``THRESHOLD`` on) added.

    All rows and columns stay; columns with the added names are replaced.
    Null and empty texts score like texts without terms.  Only the text counts, so repeated rows score alike.
    """
    docs = docs.drop("score", "predicted")
    fields = docs.schema.fieldNames()
    schema = docs.select("*", F.lit(0.0).alias("score")).schema
    found = docs.mapInArrow(_weights(model, fields, text_col, "score"), schema)
    logit: Column = F.log1p("score") * model.slope + model.offset
    scored = found.withColumn("score", 1 / (1 + F.exp(-logit)))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
