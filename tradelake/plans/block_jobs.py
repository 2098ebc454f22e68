"""The building blocks of the marts, each run on its own over a snapshot folder.

These are the single steps the marts are made of (lookups, child joins,
conditional counts, the category join), exposed so they can be inspected
and checked one at a time.  Each returns a lazy DataFrame over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.status import is_canceled, is_delivered, is_kept
from tradelake.operators.totals import order_seller_totals, seller_category_rank
from tradelake.sources.snapshot import clean_products, read_table, read_tables


def fill_zero_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products with unreadable measures set to 0, a blank category kept as ''."""
    return clean_products(read_table(spark, folder, "products"))


def line_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line with its product's category (null when the product is unknown): a many-to-one lookup."""
    items, products = read_tables(spark, folder, "order_items", "products")
    categories = products.select(F.col("product_id").alias("_product_key"), "product_category_name")
    return items.join(categories, F.col("product_id") == F.col("_product_key"), "left").select(
        "order_id", "order_item_id", "product_id", "seller_id", "product_category_name"
    )


def orders_with_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with each of its reviews; orders without reviews kept once with nulls."""
    orders, reviews = read_tables(spark, folder, "orders", "order_reviews")
    child = reviews.select(F.col("order_id").alias("_rev_order"), "review_id", "review_score")
    return orders.select("order_id", "customer_id", "order_status").join(
        child, F.col("order_id") == F.col("_rev_order"), "left"
    ).select("order_id", "customer_id", "order_status", "review_id", "review_score")


def order_seller_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order-and-seller line totals repeated for every payment row of the order; totals without one dropped."""
    items, payments = read_tables(spark, folder, "order_items", "order_payments")
    pay = payments.select(F.col("order_id").alias("_pay_order"), "payment_sequential", "payment_value")
    return order_seller_totals(items).join(pay, F.col("order_id") == F.col("_pay_order")).drop("_pay_order")


def seller_category_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every seller with every ranked category of its lines (no rank filter); sellers without lines kept once."""
    sellers, items, products = read_tables(spark, folder, "sellers", "order_items", "products")
    ranked = seller_category_rank(items, products).withColumnRenamed("seller_id", "_ranked_seller")
    return sellers.select("seller_id").join(ranked, F.col("seller_id") == F.col("_ranked_seller"), "left").select(
        "seller_id", "product_category_name", "item_rows", "category_rank"
    )


def seller_order_status_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller with lines: distinct matched orders, and those delivered or cancelled (case ignored)."""
    items, orders = read_tables(spark, folder, "order_items", "orders")
    headers = orders.select(
        F.col("order_id").alias("_order"),
        is_delivered("order_status").alias("_delivered"),
        is_canceled("order_status").alias("_canceled"),
    )
    pairs = items.select("seller_id", "order_id").distinct().join(
        headers, F.col("order_id") == F.col("_order"), "left"
    )
    return pairs.groupBy("seller_id").agg(
        F.count("_order").alias("orders"),
        F.count_if(F.col("_delivered")).alias("delivered_orders"),
        F.count_if(F.col("_canceled")).alias("canceled_orders"),
    )


def last_approval_per_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer record with orders: the latest approval time of its orders (null if none approved)."""
    orders = read_table(spark, folder, "orders")
    return orders.groupBy("customer_id").agg(F.max("order_approved_at").alias("last_order_date"))


def order_times_job(spark: SparkSession, folder: str) -> DataFrame:
    """The order columns the marts carry: id, buyer record and the five times, renamed for reading."""
    orders = read_table(spark, folder, "orders")
    return orders.select(
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_approved_at").alias("approved_at"),
        F.col("order_delivered_carrier_date").alias("handed_to_carrier_at"),
        F.col("order_delivered_customer_date").alias("delivered_at"),
        F.col("order_estimated_delivery_date").alias("promised_for"),
    )


def approved_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payment was approved (approval time present); the filter reaches the scan."""
    orders = read_table(spark, folder, "orders")
    return orders.where(F.col("order_approved_at").isNotNull()).select("order_id", "customer_id", "order_approved_at")


def delivered_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose status equals 'delivered' in any case (a trailing space makes it another status)."""
    orders = read_table(spark, folder, "orders")
    return orders.where(is_delivered("order_status")).select("order_id", "order_status")


def canceled_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose status contains 'cancel' in any case ('canceled', 'Cancelled'); null status never matches."""
    orders = read_table(spark, folder, "orders")
    return orders.where(is_canceled("order_status")).select("order_id", "order_status")


def order_status_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the value each status test yields: delivered order ids, cancelled order ids, kept status."""
    orders = read_table(spark, folder, "orders")
    return orders.select(
        "order_id",
        "order_status",
        F.when(is_delivered("order_status"), F.col("order_id")).alias("delivered_order"),
        F.when(is_canceled("order_status"), F.col("order_id")).alias("canceled_order"),
        F.when(is_kept("order_status"), F.lit("kept")).otherwise(F.lit("left_out")).alias("sales_status"),
    )


def order_totals_with_times_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order-and-seller totals with their order's purchase time; the header's own id stays visible (null when absent)."""
    items, orders = read_tables(spark, folder, "order_items", "orders")
    headers = orders.select(F.col("order_id").alias("header_order_id"), "order_purchase_timestamp")
    totals = order_seller_totals(items)
    return totals.join(headers, F.col("order_id") == F.col("header_order_id"), "left")


def customer_lifetime_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer record of customers: the price sum of its orders' lines, null when it has none."""
    customers, orders, items = read_tables(spark, folder, "customers", "orders", "order_items")
    per_order = items.groupBy(F.col("order_id").alias("_line_order")).agg(F.sum("price").alias("_price"))
    per_customer = (
        orders.select(F.col("order_id").alias("_order"), F.col("customer_id").alias("_order_customer"))
        .join(per_order, F.col("_order") == F.col("_line_order"))
        .groupBy("_order_customer")
        .agg(F.sum("_price").cast("decimal(22,2)").alias("ltv"))
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(per_customer, F.col("customer_id") == F.col("_order_customer"), "left")
        .select("customer_id", "ltv")
    )


def seller_kept_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller with lines: the price sum over lines of known, non-cancelled orders, null when there are none."""
    items, orders = read_tables(spark, folder, "order_items", "orders")
    kept = orders.select(F.col("order_id").alias("_order"), is_kept("order_status").alias("_kept"))
    lines = items.select("seller_id", "order_id", "price").join(kept, F.col("order_id") == F.col("_order"), "left")
    return lines.groupBy("seller_id").agg(
        F.sum(F.when(F.col("_kept"), F.col("price"))).cast("decimal(22,2)").alias("seller_sold_amount")
    )


def seller_mean_price_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller with lines: mean line price and mean review score of its matched orders' reviews."""
    items, orders, reviews = read_tables(spark, folder, "order_items", "orders", "order_reviews")
    prices = items.groupBy("seller_id").agg(
        (F.sum("price").cast("double") / F.count("price")).alias("avg_item_sold_price")
    )
    pairs = (
        items.select(F.col("seller_id").alias("_seller"), "order_id")
        .distinct()
        .join(orders.select(F.col("order_id").alias("_order")), F.col("order_id") == F.col("_order"))
    )
    scores = (
        pairs.join(reviews.select(F.col("order_id").alias("_rev_order"), "review_score"),
                   F.col("_order") == F.col("_rev_order"))
        .groupBy("_seller")
        .agg(F.avg("review_score").alias("avg_review_score"))
    )
    return prices.join(scores, F.col("seller_id") == F.col("_seller"), "left").select(
        "seller_id", "avg_item_sold_price", "avg_review_score"
    )
