"""Properties of the marts on a real snapshot: results do not depend on how the
input is partitioned, and the two scorecard forms agree where they should."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tradelake.plans import marts
from tradelake.sources.snapshot import clean_products, read_tables

TABLES = ("order_items", "orders", "sellers", "customers", "order_payments", "order_reviews", "products")


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    return dict(zip(TABLES, read_tables(spark, folder, *TABLES)))


def _build(t):
    return {
        "paid": marts.paid_orders(t["order_items"], t["orders"], t["sellers"], t["customers"], t["order_payments"]),
        "scorecard": marts.sellers_performance(
            t["sellers"], t["order_items"], t["orders"], t["order_reviews"], t["products"]
        ),
        "experience": marts.customer_experience(t["customers"], t["orders"], t["order_reviews"], t["order_items"]),
        "detailed": marts.order_items_detailed(
            t["order_items"], clean_products(t["products"]), t["sellers"], t["orders"], t["customers"]
        ),
    }


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=9), seed=st.integers(min_value=0, max_value=1000))
def test_results_do_not_depend_on_partitioning(spark, raw, parts, seed):
    shuffled = {name: df.orderBy(F.rand(seed)).repartition(parts) for name, df in raw.items()}
    expected, actual = _build(raw), _build(shuffled)
    for name in expected:
        assert spark_rows(actual[name]) == spark_rows(expected[name]), name


def test_detailed_keeps_every_line(raw):
    assert _build(raw)["detailed"].count() == raw["order_items"].count()


def test_scorecard_forms_agree_on_counts(raw):
    t = raw
    literal = marts.sellers_performance(t["sellers"], t["order_items"], t["orders"], t["order_reviews"], t["products"])
    documented = marts.sellers_performance(
        t["sellers"], t["order_items"], t["orders"], t["order_reviews"], t["products"], documented=True
    )
    counts = ["seller_id", "qty_orders", "delivered_orders", "canceled_orders", "qty_distinct_items_sold", "qty_reviews"]
    assert documented.count() == t["sellers"].count() == documented.select("seller_id").distinct().count()
    assert spark_rows(literal.select(*counts).distinct()) == spark_rows(documented.select(*counts))
