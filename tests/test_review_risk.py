"""The risk of a low review, learned from made-up orders of which the late ones get low scores."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixture_rows import money
from tradelake import schemas
from tradelake.plans.review_risk import low_review_risk

START, CUTOFF = dt.datetime(2020, 1, 1), dt.datetime(2020, 3, 1)


def _order(name: str, day: int, taken: int):
    bought = START + dt.timedelta(days=day)
    return (name, "c1", "delivered", bought, None, None, bought + dt.timedelta(days=taken), bought + dt.timedelta(days=10))


def _review(order: str, score: int, day: int):
    at = START + dt.timedelta(days=day)
    return (f"r-{order}", order, score, None, None, at, at)


PAST = [_order(f"o{i}", i, 20 if i % 3 == 0 else 5) for i in range(30)]
PAST_REVIEWS = [_review(f"o{i}", 1 if i % 3 == 0 else 5, i + 21) for i in range(30)]
NEW = [_order("late", 70, 20), _order("early", 60, 5), ("open", "c1", "shipped", CUTOFF, None, None, None, CUTOFF)]


@pytest.fixture
def risks(spark):
    # The order "late" has a line, "early" has none.
    items = spark.createDataFrame([(o[0], 1, "p1", "s1", None, money(10), money(1)) for o in [*PAST, NEW[0]]], schemas.ORDER_ITEMS)

    def run(reviews):
        orders = spark.createDataFrame(PAST + NEW, schemas.ORDERS)
        found = low_review_risk(orders, items, spark.createDataFrame(reviews, schemas.ORDER_REVIEWS), CUTOFF)
        return {r.order_id: r.low_score_risk for r in found.collect()}

    return run


def test_late_orders_have_the_higher_risk(risks):
    found = risks(PAST_REVIEWS)
    assert found.keys() == {"late", "early"}
    assert found["late"] > 0.8 and found["early"] < 0.2


def test_later_reviews_change_nothing(risks):
    later = [_review("late", 5, 95), _review("early", 1, 70)]
    assert risks(PAST_REVIEWS + later) == pytest.approx(risks(PAST_REVIEWS))


def test_without_examples(risks):
    assert risks([]) == {"late": 0.5, "early": 0.5}
    assert risks([r for r in PAST_REVIEWS if r[2] == 5]) == pytest.approx({"late": 0.0, "early": 0.0}, abs=0.05)
