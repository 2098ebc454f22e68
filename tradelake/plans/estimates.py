"""Approximate reports: cheap at any scale, within stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.status import is_delivered
from tradelake.functions.time import days_between
from tradelake.operators.sketches import approx_distinct_per_group, approx_quantiles, top_heavy_hitters


def approx_distinct_buyers_per_seller(
    items: DataFrame, orders: DataFrame, customers: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct people (``customer_unique_id``) buying from each seller.

    Lines without an order or a buyer record are left out.  With
    ``rsd=0.01`` the estimate is well inside 5% of the exact count; small
    counts are close to exact.
    """
    people = orders.select(F.col("order_id").alias("_order"), "customer_id").join(
        customers.select(F.col("customer_id").alias("_cust_key"), "customer_unique_id"),
        F.col("customer_id") == F.col("_cust_key"),
    )
    lines = items.select("seller_id", "order_id").join(people, F.col("order_id") == F.col("_order"))
    return approx_distinct_per_group(lines, "seller_id", "customer_unique_id", rsd).select(
        "seller_id", F.col("estimate").cast("bigint").alias("buyers_estimate")
    )


def approx_delivery_days_quantiles(orders: DataFrame, customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delivered orders and approximate median, 90th and 99th percentile of delivery days per buyer state."""
    delivered = orders.where(
        is_delivered("order_status") & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "customer_id",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
    )
    with_state = delivered.join(
        customers.select(F.col("customer_id").alias("_cust_key"), "customer_state"),
        F.col("customer_id") == F.col("_cust_key"),
        "left",
    )
    q = approx_quantiles(with_state, "customer_state", "delivery_days", [0.5, 0.9, 0.99], accuracy)
    return q.select(
        "customer_state",
        F.col("n").alias("delivered_orders"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_price_percentiles_by_category(items: DataFrame, products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Lines and approximate price quartiles and 95th percentile per product category."""
    categories = products.select(F.col("product_id").alias("_product_key"), "product_category_name")
    lines = items.select("product_id", "price").join(
        categories, F.col("product_id") == F.col("_product_key"), "left"
    )
    q = approx_quantiles(lines, "product_category_name", "price", [0.25, 0.5, 0.75, 0.95], accuracy)
    return q.select(
        "product_category_name",
        F.col("n").alias("item_rows"),
        *[F.col("q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def approx_top_products(items: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """The ``k`` most sold products by order lines, estimated in one pass with bounded memory.

    Estimates undercount by at most ``lines / (capacity + 1)``.
    """
    return top_heavy_hitters(items, "product_id", k, capacity).select(
        "rank", F.col("item").alias("product_id"), F.col("estimate").cast("bigint").alias("item_rows_estimate")
    )
