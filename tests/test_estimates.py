"""Approximate reports on a real snapshot, checked against exact answers."""

from __future__ import annotations

import math
import os

import pytest

from tests.compare import duckdb_rows
from tradelake.plans import report_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_buyers_within_five_percent(spark, folder):
    got = {r["seller_id"]: r["buyers_estimate"] for r in report_jobs.approx_distinct_buyers_per_seller_job(spark, folder).collect()}
    exact = duckdb_rows(
        """SELECT oi.seller_id, COUNT(DISTINCT c.customer_unique_id) AS e
           FROM order_items oi JOIN order_headers o ON o.order_id = oi.order_id
           JOIN customers c ON c.customer_id = o.customer_id GROUP BY 1""",
        folder,
    )
    assert set(got) == set(exact["seller_id"])
    for seller, e in zip(exact["seller_id"], exact["e"]):
        assert abs(got[seller] - e) <= 0.05 * e + 1


def _rank_ok(values, v, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_delivery_quantiles_rank_bounds(spark, folder):
    days = duckdb_rows(
        """SELECT c.customer_state,
                  (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 1e6 / 86400.0 AS d
           FROM order_headers o LEFT JOIN customers c ON c.customer_id = o.customer_id
           WHERE lower(o.order_status) = 'delivered' AND o.order_delivered_customer_date IS NOT NULL""",
        folder,
    )
    by_state = {}
    for state, d in zip(days["customer_state"], days["d"]):
        by_state.setdefault(state if isinstance(state, str) else None, []).append(d)
    for row in report_jobs.approx_delivery_days_quantiles_job(spark, folder).collect():
        values = sorted(by_state[row["customer_state"]])
        assert row["delivered_orders"] == len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(values, min(values, key=lambda x: abs(x - row[name])), q)
            assert min(abs(x - row[name]) for x in values) < 1e-6


def test_price_percentiles_rank_bounds(spark, folder):
    prices = duckdb_rows(
        "SELECT p.product_category_name AS c, oi.price FROM order_items oi LEFT JOIN products p ON p.product_id = oi.product_id",
        folder,
    )
    by_cat = {}
    for c, price in zip(prices["c"], prices["price"]):
        by_cat.setdefault(c if isinstance(c, str) else None, []).append(float(price))
    for row in report_jobs.approx_price_percentiles_by_category_job(spark, folder).collect():
        values = sorted(by_cat[row["product_category_name"]])
        assert row["item_rows"] == len(values)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            assert _rank_ok(values, float(row[name]), q)


def test_top_products_bounds(spark, folder):
    counts = duckdb_rows("SELECT product_id, COUNT(*) AS n FROM order_items GROUP BY 1 ORDER BY n DESC", folder)
    exact = dict(zip(counts["product_id"], counts["n"]))
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = report_jobs.approx_top_products_job(spark, folder).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r["item_rows_estimate"] - exact[r["product_id"]]) <= 0.001 * total
    present = {r["product_id"] for r in got}
    for product, n in exact.items():
        if n > c20 + 0.002 * total:
            assert product in present


def test_customer_segments_cover_every_buyer(spark, folder):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    from tradelake.plans.segments import FEATURES

    seg = report_jobs.customer_segments_job(spark, folder)
    buyers = duckdb_rows(
        "SELECT COUNT(DISTINCT c.customer_unique_id) AS n FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id",
        folder,
    )["n"][0]
    rows = seg.collect()
    assert len(rows) == buyers == len({r["customer_unique_id"] for r in rows})
    assert {r["segment"] for r in rows} <= set(range(5))
    filled = seg.fillna(0.0, subset=FEATURES)
    vec = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(filled)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    silhouette = ClusteringEvaluator(predictionCol="segment", featuresCol="features").evaluate(scaled)
    assert silhouette > 0.2


def test_saved_segment_model_assigns_the_same_segments(spark, folder, tmp_path):
    from tradelake.plans.segments import assign_segments, customer_segments
    from tradelake.sources.snapshot import read_tables

    customers, orders, items, reviews = read_tables(spark, folder, "customers", "orders", "order_items", "order_reviews")
    path = str(tmp_path / "segments-model")
    trained = customer_segments(customers, orders, items, reviews, model_path=path)
    assigned = assign_segments(path, customers, orders, items, reviews)
    a = {r["customer_unique_id"]: r["segment"] for r in trained.collect()}
    b = {r["customer_unique_id"]: r["segment"] for r in assigned.collect()}
    assert a == b
