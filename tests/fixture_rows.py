"""A small hand-made marketplace whose mart results were worked out by hand.

All ids, names and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tradelake import schemas


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


def money(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


SELLERS = [
    ("s1", "01001", "city one", "AA"),
    ("s2", "02002", "city two", "BB"),
    ("s3", "03003", "city three", "CC"),
    ("s4", "04004", "city four", "AA"),
]
CUSTOMERS = [
    ("c1", "u1", "01310", "alpha", "AA"),
    ("c2", "u1", "01310", "alpha", "AA"),
    ("c3", "u2", "22222", "beta", "BB"),
    ("c4", "u3", "33333", "gamma", "CC"),
]
PRODUCTS = [
    ("p1", "toys", "10", "100", "1", "500", "10", "11", "12"),
    ("p2", "books", " 12 ", "1e3", "2", "n/a", "1,5", "NaN", "40.0"),
    ("p3", "", "", "", "", "1d", "7", "8", "9"),
]
ORDERS = [
    ("o1", "c1", "delivered", ts("2018-01-01 09:00:00"), ts("2018-01-01 10:00:00"), ts("2018-01-02 10:00:00"),
     ts("2018-01-05 10:00:00"), ts("2018-01-10 00:00:00")),
    ("o2", "c2", "canceled", ts("2018-02-01 09:00:00"), ts("2018-02-01 10:00:00"), None, None,
     ts("2018-02-10 00:00:00")),
    ("o3", "c3", "shipped", ts("2018-03-01 09:00:00"), None, ts("2018-03-02 09:00:00"), None,
     ts("2018-03-10 00:00:00")),
]
REVIEWS = [
    ("r1", "o1", 5, None, None, ts("2018-01-06 00:00:00"), ts("2018-01-06 12:00:00")),
    ("r2", "o1", 3, None, None, ts("2018-01-07 00:00:00"), ts("2018-01-07 12:00:00")),
    ("r3", "o2", 1, None, None, ts("2018-02-06 00:00:00"), ts("2018-02-06 12:00:00")),
]
PAYMENTS = [
    ("o1", 1, "credit_card", 1, money(56)),
    ("o1", 2, "voucher", 1, money(10)),
    ("o2", 1, "credit_card", 2, money(22)),
    ("o9", 1, "boleto", 1, money(6)),
]
# o9 and p9 exist in no parent table.
ITEMS = [
    ("o1", 1, "p1", "s1", ts("2018-01-02 00:00:00"), money(10), money(1)),
    ("o1", 2, "p1", "s1", ts("2018-01-02 00:00:00"), money(10), money(1)),
    ("o1", 3, "p2", "s2", ts("2018-01-02 00:00:00"), money(40), money(4)),
    ("o2", 1, "p2", "s1", ts("2018-02-02 00:00:00"), money(20), money(2)),
    ("o3", 1, "p3", "s1", ts("2018-03-02 00:00:00"), money(30), money(3)),
    ("o3", 2, "p1", "s2", ts("2018-03-02 00:00:00"), money(50), money(5)),
    ("o9", 1, "p9", "s4", ts("2018-04-02 00:00:00"), money(5), money(1)),
]
# Three more lines of s4 on o3: two of the unknown p9 and one of p1.
EXTRA_S4_ITEMS = [
    ("o3", 3, "p9", "s4", ts("2018-03-02 00:00:00"), money(10), money(1)),
    ("o3", 4, "p9", "s4", ts("2018-03-02 00:00:00"), money(10), money(1)),
    ("o3", 5, "p1", "s4", ts("2018-03-02 00:00:00"), money(10), money(1)),
]


def frames(spark, extra_items: bool = False):
    items = ITEMS + (EXTRA_S4_ITEMS if extra_items else [])
    return {
        "sellers": spark.createDataFrame(SELLERS, schemas.SELLERS),
        "customers": spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS),
        "products": spark.createDataFrame(PRODUCTS, schemas.PRODUCTS_RAW),
        "orders": spark.createDataFrame(ORDERS, schemas.ORDERS),
        "order_reviews": spark.createDataFrame(REVIEWS, schemas.ORDER_REVIEWS),
        "order_payments": spark.createDataFrame(PAYMENTS, schemas.ORDER_PAYMENTS),
        "order_items": spark.createDataFrame(items, schemas.ORDER_ITEMS),
    }
