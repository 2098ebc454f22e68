"""Payments spread over sellers, with amounts worked out by hand.  All rows are made up."""

from decimal import Decimal

from tradelake.plans.allocation import payment_allocation


def test_amounts_add_up_to_the_payment(spark):
    items = spark.sql(
        """SELECT o AS order_id, n AS order_item_id, s AS seller_id, cast(p AS decimal(12, 2)) AS price, cast(f AS decimal(12, 2)) AS freight_value
        FROM VALUES ('a', 1, 'x', 1, 0), ('a', 2, 'y', 0.5, 0.5), ('a', 3, 'z', 1, 0), ('a', 3, 'z', 1, 0),
                    ('b', 1, 'x', 0, 0), ('b', 2, 'x', 0, 0), ('b', 3, 'y', 0, 0), ('c', 1, 'x', 2, 0), ('c', 2, 'y', 1, 0) AS t(o, n, s, p, f)"""
    )
    payments = spark.sql(
        """SELECT o AS order_id, n AS payment_sequential, 'voucher' AS payment_type, cast(v AS decimal(12, 2)) AS payment_value
        FROM VALUES ('a', 1, 10), ('a', 1, 10), ('a', 2, 0.02), ('b', 1, 5.01), ('c', 1, 1), ('d', 1, 7.77), ('c', 2, 0) AS t(o, n, v)"""
    )
    found = {(r.order_id, r.payment_sequential, r.seller_id): r.amount for r in payment_allocation(payments, items).collect()}
    expected = {
        ("a", 1, "x"): "3.34", ("a", 1, "y"): "3.33", ("a", 1, "z"): "3.33",
        ("a", 2, "x"): "0.01", ("a", 2, "y"): "0.01", ("a", 2, "z"): "0.00",
        ("b", 1, "x"): "2.51", ("b", 1, "y"): "2.50", ("c", 1, "x"): "0.67", ("c", 1, "y"): "0.33",
        ("c", 2, "x"): "0.00", ("c", 2, "y"): "0.00", ("d", 1, None): "7.77",
    }
    assert found == {key: Decimal(amount) for key, amount in expected.items()}
