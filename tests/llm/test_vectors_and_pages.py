"""Vector searches against brute force, and web captures written and read back.  All rows are made up."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelake.llm import inner_product
from tradelake.llm.ann_forest import nearest
from tradelake.llm.inner_product import top_inner_products
from tradelake.llm.warc import assemble, capture_report, read_archives, write_archives

SCHEMA = "vec_id long, embedding array<float>"
UNUSABLE = [(9001, None), (9002, [1.0, None, 0.0]), (9003, [float("nan"), 1.0, 1.0]), (9004, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0])]


def vectors(spark, rows):
    return spark.createDataFrame([(i if i is None else int(i), v) for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 24))
    rows = (centres[rng.integers(0, 40, 3000)] + 0.4 * rng.standard_normal((3000, 24))).astype(np.float32)
    rows[1000:1200] = rows[0]  # a group of equal vectors
    return rows


def test_forest_recall(spark, clustered):
    found = nearest(vectors(spark, enumerate(clustered.tolist())), F.col("vec_id") % 50 == 0, min_candidates=300).toPandas()
    x = clustered.astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        own = found[found.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert own.score.to_numpy() == pytest.approx(cosine[own.vec_id.to_numpy()])
        hits += len(set(np.lexsort((np.arange(3000), -cosine))[:5]) & set(own.vec_id))
    assert hits >= 0.9 * 5 * 60


def test_forest_searches_a_share_of_the_table_by_default(spark):
    x = np.random.default_rng(7).standard_normal((6000, 24)).astype(np.float32).astype(float)
    found = nearest(vectors(spark, enumerate(x.tolist())), F.col("vec_id") % 300 == 0, k=6000).toPandas()
    assert found.groupby("query_id").size().mean() < 0.8 * 6000
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = sum(len(set(np.argsort(-unit @ unit[q])[1:6]) & set(found.vec_id[found.query_id == q])) for q in range(0, 6000, 300))
    assert hits >= 0.9 * 5 * 20


def test_inner_products_are_exact(spark, clustered):
    x = clustered * np.linspace(0.1, 3, 3000)[:, None].astype(np.float32)
    found = top_inner_products(vectors(spark, enumerate(x.tolist())), F.col("vec_id") % 20 == 0).toPandas()
    whole = np.floor(64 * x.astype(float)).astype(np.int64)
    for q in range(0, 3000, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        own = found[found.query_id == q].sort_values("rank")
        assert own.vec_id.tolist() == order and own.score.tolist() == scores[order].tolist()


def test_copies_and_repeated_ids_in_inner_products(spark, monkeypatch):
    """Equal vectors over many blocks give each query its smallest ids, each once."""
    monkeypatch.setattr(inner_product, "BLOCK", 50)
    rows = [(i, [1.0, 2.0]) for i in range(400)]
    found = top_inner_products(vectors(spark, [*rows, *rows[:30], (5, [0.5, 0.5])]), F.col("vec_id") % 100 == 0, k=7).collect()
    expected = {q: [i for i in range(8) if i != q][:7] for q in range(0, 400, 100)}
    assert {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in expected} == expected


@pytest.mark.parametrize("search", [nearest, top_inner_products])
def test_unusable_vectors_take_no_part(spark, search):
    rows = vectors(spark, [(0, [1.0, 0.0, 0.0]), (1, [1.0, 1.0, 0.0]), (2, [1.0, 1.0, 0.0]), *UNUSABLE])
    found = search(rows, F.lit(True)).where("query_id = 0").orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2]
    assert search(rows.limit(0), F.lit(True)).count() == 0
    assert search(vectors(spark, UNUSABLE), F.lit(True)).count() == 0


def test_captures_round_trip(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n", "<p>a</p>", "x" * 100_000, "\n"]
    pages = [(i, None if i == 3 else f"http://h/{i} b", t, "extra") for i, t in enumerate(html)] + [(None, "u", "<p>a</p>", "extra")]
    path = f"file://{tmp_path}/archives"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"), path)
    captures = assemble(read_archives(spark, path))
    assert captures.where("request is null or metadata is null").count() == 0
    found = {r.page_id: tuple(r)[1:] for r in capture_report(captures).collect()}
    for page, _, text, _ in pages:
        payload = (text or "").encode()
        newest = max(i for i, t in enumerate(html) if (t or "") == (text or ""))
        kind = ("response", None) if page == newest else ("revisit", newest)
        assert found[page] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind)
