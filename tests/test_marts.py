"""The four marts on a hand-made marketplace, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixture_rows import frames, money
from tradelake.operators.totals import seller_category_rank, seller_top_category
from tradelake.plans import marts
from tradelake.sources.snapshot import clean_products


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def test_paid_orders_literal(t):
    df = marts.paid_orders(t["order_items"], t["orders"], t["sellers"], t["customers"], t["order_payments"])
    got = list(
        (r["order_id"], r["seller_id"], r["products_on_order"], r["distinct_products_on_order"],
         r["itens_price"], r["order_freight_value"], r["payment_sequential"], r["payment_value"])
        for r in df.collect()
    )
    assert sorted(got, key=str) == sorted(
        [
            ("o1", "s1", 2, 1, money(20), money(2), 1, money(56)),
            ("o1", "s1", 2, 1, money(20), money(2), 2, money(10)),
            ("o1", "s2", 1, 1, money(40), money(4), 1, money(56)),
            ("o1", "s2", 1, 1, money(40), money(4), 2, money(10)),
            ("o2", "s1", 1, 1, money(20), money(2), 1, money(22)),
            (None, "s4", 1, 1, money(5), money(1), 1, money(6)),
        ],
        key=str,
    )
    assert df.columns[:7] == [
        "order_id", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date", "seller_id",
    ]
    assert df.columns[-4:] == ["payment_installments", "payment_sequential", "payment_type", "payment_value"]
    assert dict(df.dtypes)["itens_price"] == "decimal(22,2)"


def test_paid_orders_documented_drops_cancelled_and_unknown(t):
    df = marts.paid_orders(
        t["order_items"], t["orders"], t["sellers"], t["customers"], t["order_payments"], documented=True
    )
    assert sorted((r["order_id"], r["seller_id"], r["payment_sequential"]) for r in df.collect()) == [
        ("o1", "s1", 1), ("o1", "s1", 2), ("o1", "s2", 1), ("o1", "s2", 2),
    ]


def _scorecard(t, documented, extra=None):
    items = extra if extra is not None else t["order_items"]
    return marts.sellers_performance(
        t["sellers"], items, t["orders"], t["order_reviews"], t["products"], documented=documented
    ).collect()


def _row(r):
    return (
        r["seller_id"], r["qty_orders"], r["delivered_orders"], r["canceled_orders"], r["qty_distinct_items_sold"],
        None if r["avg_item_sold_price"] is None else round(r["avg_item_sold_price"], 9),
        r["qty_reviews"],
        None if r["avg_review_score"] is None else round(r["avg_review_score"], 9),
        r["most_sold_category"], r["seller_sold_amount"],
    )


def test_sellers_performance_literal(t):
    rows = sorted((_row(r) for r in _scorecard(t, False)), key=str)
    expected = [
        ("s1", 3, 1, 1, 3, 15.0, 3, 3.4, "toys", money(70)),
        ("s1", 3, 1, 1, 3, 15.0, 3, 3.4, None, money(140)),
        ("s2", 2, 1, 0, 2, round(130 / 3, 9), 2, 4.0, "books", money(130)),
        ("s2", 2, 1, 0, 2, round(130 / 3, 9), 2, 4.0, None, money(130)),
        ("s3", 0, 0, 0, 0, None, 0, None, None, None),
        ("s4", 0, 0, 0, 1, 5.0, 0, None, None, None),
    ]
    assert rows == sorted(expected, key=str)


def test_sellers_performance_documented(t):
    rows = sorted((_row(r) for r in _scorecard(t, True)), key=str)
    expected = [
        ("s1", 3, 1, 1, 3, 17.5, 3, 3.0, "toys", money(50)),
        ("s2", 2, 1, 0, 2, 45.0, 2, 4.0, "books", money(90)),
        ("s3", 0, 0, 0, 0, None, 0, None, None, None),
        ("s4", 0, 0, 0, 1, 5.0, 0, None, None, None),
    ]
    assert rows == sorted(expected, key=str)


def test_sellers_performance_null_top_category(spark):
    t = frames(spark, extra_items=True)
    literal = [r for r in _scorecard(t, False, t["order_items"]) if r["seller_id"] == "s4"]
    assert [(r["most_sold_category"], r["seller_sold_amount"]) for r in literal] == [(None, money(60))]
    documented = [r for r in _scorecard(t, True, t["order_items"]) if r["seller_id"] == "s4"]
    assert [(r["most_sold_category"], r["seller_sold_amount"]) for r in documented] == [(None, money(30))]


def _experience(t, key, documented):
    df = marts.customer_experience(
        t["customers"], t["orders"], t["order_reviews"], t["order_items"], key=key, documented=documented
    )
    return {
        r[key]: (r["qty_reviews"], None if r["avg_review_score"] is None else round(r["avg_review_score"], 9),
                 r["last_order_date"], r["qty_orders"], r["ltv"])
        for r in df.collect()
    }


def test_customer_experience_both_modes(t):
    jan, feb = dt.datetime(2018, 1, 1, 10), dt.datetime(2018, 2, 1, 10)
    literal = _experience(t, "customer_id", False)
    documented = _experience(t, "customer_id", True)
    assert literal["c1"] == (2, 4.0, jan, 1, money(120))
    assert documented["c1"] == (2, 4.0, jan, 1, money(60))
    for mode in (literal, documented):
        assert mode["c2"] == (1, 1.0, feb, 1, money(20))
        assert mode["c3"] == (0, None, None, 1, money(80))
        assert mode["c4"] == (0, None, None, 0, None)
    assert len(literal) == 4


def test_a_buyer_record_that_is_stored_twice_counts_its_orders_twice(t):
    twice = {**t, "customers": t["customers"].unionAll(t["customers"].where("customer_id = 'c1'"))}
    jan = dt.datetime(2018, 1, 1, 10)
    assert _experience(twice, "customer_id", False)["c1"] == (2, 4.0, jan, 1, money(240))
    assert _experience(twice, "customer_id", True)["c1"] == (2, 4.0, jan, 1, money(120))


def test_customer_experience_by_person(t):
    feb = dt.datetime(2018, 2, 1, 10)
    assert _experience(t, "customer_unique_id", False)["u1"] == (3, round(25 / 7, 9), feb, 2, money(140))
    assert _experience(t, "customer_unique_id", True)["u1"] == (3, 3.0, feb, 2, money(80))


def test_order_items_detailed_keeps_every_line(t):
    df = marts.order_items_detailed(
        t["order_items"], clean_products(t["products"]), t["sellers"], t["orders"], t["customers"]
    )
    rows = {(r["order_id"], r["order_item_id"]): r for r in df.collect()}
    assert len(rows) == 7
    orphan = rows[("o9", 1)]
    assert orphan["product_id"] == "p9" and orphan["seller_id"] == "s4" and orphan["seller_state"] == "AA"
    assert orphan["order_status"] is None and orphan["customer_id"] is None
    assert orphan["product_category_name"] is None and orphan["product_weight_g"] is None
    measured = rows[("o1", 3)]
    # p2's raw measures: ' 12 ', '1e3', '2', 'n/a', '1,5', 'NaN', '40.0'
    assert (measured["product_name_lenght"], measured["product_description_lenght"]) == (12.0, 1000.0)
    assert (measured["product_weight_g"], measured["product_length_cm"], measured["product_height_cm"]) == (0, 0, 0)
    assert measured["product_width_cm"] == 40.0
    assert rows[("o3", 1)]["product_category_name"] == ""
    assert rows[("o1", 1)]["customer_unique_id"] == "u1"


def test_customers_by_order_count_is_ordered(t):
    exp = marts.customer_experience(t["customers"], t["orders"], t["order_reviews"], t["order_items"])
    ordered = [r["customer_id"] for r in marts.customers_by_order_count(exp).collect()]
    assert ordered == ["c1", "c2", "c3", "c4"]


def test_category_ranks(t):
    ranks = {(r.seller_id, r.product_category_name): (r.item_rows, r.category_rank) for r in seller_category_rank(t["order_items"], t["products"]).collect()}
    assert ranks == {
        ("s1", "toys"): (2, 1), ("s1", ""): (1, 2), ("s1", "books"): (1, 3),
        ("s2", "books"): (1, 1), ("s2", "toys"): (1, 2), ("s4", None): (1, 1),
    }
    top = {r.seller_id: (r.most_sold_category, r.item_rows, r.categories) for r in seller_top_category(t["order_items"], t["products"]).collect()}
    assert top == {"s1": ("toys", 2, 3), "s2": ("books", 1, 2), "s4": (None, 1, 1)}
