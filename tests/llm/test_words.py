"""Operators on the words of documents against brute force.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tradelake.llm import collocations, lexical_search, quality, words

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
ODD_TEXTS = [None, "", " ", "...", "Über, ÜBER über", "a\x00b a\x00b", "x" * 3000, "tie tie", "tie tie", "日本 語 🎉"]
SCHEMA = "doc_id long, text string, lang string, lexical string, unit string"


def made_up(seed, n=400, vocabulary=60):
    rng = random.Random(seed)
    names = [f"{a}{b}" for a in ("Re", "to", "Ã¶", "zu") for b in range(vocabulary // 4)]
    word = lambda: names[min(int(rng.expovariate(0.08)), len(names) - 1)]
    return [" ".join(word() + rng.choice(["", "", "", ",", ".\n"]) for _ in range(rng.choice([1, 5, 40, 200]))) for _ in range(n)]


def table(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], "kept", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "tie tie", "en", "kept", "kept")], SCHEMA).repartition(5)


def lowered(text):
    return (text or "").encode().translate(LOWER)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_CELLS", 2000)  # several batches in every task
    texts = [*made_up(1), *ODD_TEXTS]
    docs = table(spark, texts)
    asked = [(i, t) for i, t in enumerate([*made_up(2, 30), "tie", "über", None, "", "unheard-of"])]
    items = spark.createDataFrame([*asked, asked[0]], "item_id long, text string")
    term = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bags = [(r.doc_id, Counter(term.findall(lowered(r.text)))) for r in docs.collect()]
    n, total = sum(1 for _, bag in bags if bag), sum(bag.total() for _, bag in bags)
    holders = Counter(t for _, bag in bags for t in bag)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in holders.items()}
    expected = []
    for item, text in asked:
        scores = []
        for doc, bag in bags:
            length = 25 + 75 * bag.total() * n // total if total else 0
            own = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * length)) for t in term.findall(lowered(text)) if t in bag)
            scores.append((-own, doc is None, doc or 0))
        best = sorted(s for s in scores if s[0])[:10]
        expected += [(item, rank, None if missing else doc, -own) for rank, (own, missing, doc) in enumerate(best, 1)]
    for block_bytes in (lexical_search.BLOCK_BYTES, 4000):
        found = [tuple(r) for r in lexical_search.search(docs, items, block_bytes=block_bytes).collect()]
        assert sorted(found, key=lambda r: r[:2]) == expected
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0


def best_phrases(rows, least, top):
    runs, totals = Counter(), Counter()
    for r in rows:
        language = "und" if r.lang is None else r.lang
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", lowered(r.text)):
            found = re.findall(rb"[^\x20\x09]+", piece)
            totals[language] += len(found)
            runs.update((language, *found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1))
    phrases = {run: a for run, a in runs.items() if len(run) > 2 and a >= least}
    inside = {part for run, a in phrases.items() if len(run) == 4 for part in (run[:3], run[:1] + run[2:]) if 2 * a >= runs[part]}
    ranked = {language: [] for language in totals}
    for run, a in phrases.items():
        if run not in inside:
            cuts = [(runs[run[: k + 1]], runs[run[:1] + run[k + 1 :]]) for k in range(1, len(run) - 1)]
            own, _, left, right = min((10**6 * a * a // (left * right), k, left, right) for k, (left, right) in enumerate(cuts))
            ranked[run[0]].append((-own, -a, b" ".join(run[1:]), left, right))
    return [
        (language, rank, phrase.decode(), -a, left, right, totals[language], -own)
        for language in sorted(ranked) for rank, (own, a, phrase, left, right) in enumerate(sorted(ranked[language])[:top], 1)
    ]


@pytest.mark.parametrize("range_bytes, requests", [(collocations.RANGE_BYTES, collocations.REQUESTS), (3000, 100)])
def test_collocations_equal_counting_every_phrase(spark, monkeypatch, range_bytes, requests):
    """Also with phrases parted into many ranges, whose automata are copied for what is asked of them."""
    monkeypatch.setattr(collocations, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(collocations, "REQUESTS", requests)
    docs = table(spark, [*made_up(3), *ODD_TEXTS])
    found = sorted(tuple(r) for r in collocations.collocations(docs, least=4, top=50).collect())
    assert found == best_phrases(docs.collect(), 4, 50)
    assert len(found) == 150
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_an_automaton_keeps_its_weights_when_cut_and_united(spark):
    texts = words.pa.array([*made_up(4, 50), None])
    whole = collocations.Automaton.of_texts(texts, words.pa.array(["en", None, "de"] * 17).fill_null("und"))
    listed = lambda a: Counter({
        run: int(w) for depth, level in enumerate(a.levels)
        for run, w in zip(zip(*[c.to_pylist() for c in a.phrases(depth, words.np.arange(len(level.label)))], strict=True), level.weight, strict=True)
    })
    runs = sorted(listed(whole))
    limits = [(b"de",), *runs[10:900:97], (b"en", b"re"), (b"en", b"re1", b"zz", b"a"), (b"zz",)]
    parts = [part for _, part in whole.cut(sorted(limits))]
    assert len(parts) > 8
    assert sum((listed(part) for part in parts), Counter()) == listed(whole)
    packed = [collocations.Automaton.unpack(part.pack()) for part in parts]
    assert listed(collocations.Automaton.union(packed)) == listed(whole)


def test_quality_is_learned_from_pairs(spark):
    rng = random.Random(8)
    prose = made_up(5, 600)
    texts = [t if i % 4 else " ".join(w.upper() + "$$" for w in t.split()) for i, t in enumerate(prose)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600) if rng.random() < 0.5] + [(None, 1), (3, None)], "doc_id long, quality int")
    scored = quality.score(docs, quality.learn(docs, labels)).where("doc_id is not null").toPandas()
    assert ((scored.predicted == 1) == (scored.doc_id % 4 > 0)).mean() > 0.97
    assert scored.score.between(0, 1).all() and (scored.lexical == "kept").all()
    assert quality.score(table(spark, ODD_TEXTS), quality.learn(docs, labels)).where(F.col("score").isNull() | F.isnan("score")).count() == 0
    unlearned = quality.learn(docs, labels.limit(0))
    assert {r.score for r in quality.score(docs, unlearned).select("score").distinct().collect()} == {0.5}
