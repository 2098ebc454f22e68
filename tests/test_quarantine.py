"""Splitting the raw tables into trusted and quarantined rows, against rows worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.fixture_rows import ITEMS, ORDERS, PRODUCTS, REVIEWS, frames, ts
from tradelake import schemas
from tradelake.plans.quarantine import quarantine_report, split_tables
from tradelake.session import fresh_folder


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up faults: a carrier time before approval, a score of 6, lines in three copies, and a copied product.
    late = ("o4", "c9", None, ts("2018-03-01 09:00:00"), ts("2018-03-03 09:00:00"), ts("2018-03-02 09:00:00"), None, ts("2018-03-10 00:00:00"))
    score = ("r4", "o3", 6, None, None, ts("2018-02-06 00:00:00"), ts("2018-02-06 12:00:00"))
    return frames(spark) | {
        "orders": spark.createDataFrame([*ORDERS, late], schemas.ORDERS),
        "order_reviews": spark.createDataFrame([*REVIEWS, score], schemas.ORDER_REVIEWS),
        "order_items": spark.createDataFrame([*ITEMS, ITEMS[0], ITEMS[0], ITEMS[-1]], schemas.ORDER_ITEMS),
        "products": spark.createDataFrame([*PRODUCTS, PRODUCTS[0]], schemas.PRODUCTS_RAW),
        "order_payments": spark.createDataFrame([], schemas.ORDER_PAYMENTS),
    }


@pytest.fixture(scope="module")
def split(spark, tables):
    return split_tables(tables, fresh_folder(spark, "checked"))


def test_reasons(split):
    report = quarantine_report({t: bad for t, (_, bad) in split.items()}, {"orders": "order_headers"})
    got = sorted((r.table_name, r.key_1, r.key_2 or "", *r.reasons) for r in report.collect())
    assert got == [
        ("order_headers", "o4", "", "missing_parent", "time_order"),
        ("order_items", "o1", "1", "repeated_row"),
        ("order_items", "o1", "1", "repeated_row"),
        ("order_items", "o9", "1", "missing_parent"),
        ("order_items", "o9", "1", "missing_parent", "repeated_row"),
        ("order_reviews", "r4", "o3", "score_range"),
        ("products", "p1", "", "repeated_row"),
        ("products", "p2", "", "unreadable_number"),
        ("products", "p3", "", "unreadable_number"),
    ]


def test_no_row_is_lost(tables, split):
    for name, rows in tables.items():
        trusted, quarantined = split[name]
        assert trusted.columns == rows.columns
        assert Counter(trusted.union(quarantined.drop("reasons")).collect()) == Counter(rows.collect())
