"""Build the marts from a snapshot folder of raw Parquet tables.

Each ``*_job(spark, folder)`` reads the raw tables it needs, builds one mart
and, for the four published marts, saves it in the lake database (``lake``
unless told otherwise) before returning the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.plans import marts
from tradelake.sources import catalog
from tradelake.sources.snapshot import clean_products, read_table, read_tables

DEFAULT_LAKE = "lake"


def paid_orders_job(spark: SparkSession, folder: str, lake: str = DEFAULT_LAKE) -> DataFrame:
    """Paid-orders mart in its literal definition, saved as ``lake.paid_orders``."""
    items, orders, sellers, customers, payments = read_tables(
        spark, folder, "order_items", "orders", "sellers", "customers", "order_payments"
    )
    mart = marts.paid_orders(items, orders, sellers, customers, payments)
    return catalog.replace_table(mart, lake, "paid_orders")


def paid_orders_documented_job(spark: SparkSession, folder: str) -> DataFrame:
    """Paid-orders mart restricted to orders with a known, non-cancelled status."""
    items, orders, sellers, customers, payments = read_tables(
        spark, folder, "order_items", "orders", "sellers", "customers", "order_payments"
    )
    return marts.paid_orders(items, orders, sellers, customers, payments, documented=True)


def sellers_performance_job(spark: SparkSession, folder: str, lake: str = DEFAULT_LAKE) -> DataFrame:
    """Seller scorecard in its literal definition, saved as ``lake.sellers_performance``."""
    sellers, items, orders, reviews, products = read_tables(
        spark, folder, "sellers", "order_items", "orders", "order_reviews", "products"
    )
    mart = marts.sellers_performance(sellers, items, orders, reviews, products)
    return catalog.replace_table(mart, lake, "sellers_performance")


def sellers_performance_documented_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seller scorecard with one row per seller and each line and review counted once."""
    sellers, items, orders, reviews, products = read_tables(
        spark, folder, "sellers", "order_items", "orders", "order_reviews", "products"
    )
    return marts.sellers_performance(sellers, items, orders, reviews, products, documented=True)


def _experience(spark: SparkSession, folder: str, key: str, documented: bool) -> DataFrame:
    customers, orders, reviews, items = read_tables(
        spark, folder, "customers", "orders", "order_reviews", "order_items"
    )
    return marts.customer_experience(customers, orders, reviews, items, key=key, documented=documented)


def customer_experience_job(spark: SparkSession, folder: str, lake: str = DEFAULT_LAKE) -> DataFrame:
    """Experience per buyer record in its literal definition, saved as ``lake.customer_experience``."""
    mart = _experience(spark, folder, "customer_id", documented=False)
    return catalog.replace_table(mart, lake, "customer_experience")


def customer_experience_documented_job(spark: SparkSession, folder: str) -> DataFrame:
    """Experience per buyer record with each line and review counted once."""
    return _experience(spark, folder, "customer_id", documented=True)


def customer_experience_by_unique_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Literal experience mart keyed by the person (``customer_unique_id``)."""
    return _experience(spark, folder, "customer_unique_id", documented=False)


def customer_experience_by_unique_id_documented_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documented experience mart keyed by the person (``customer_unique_id``)."""
    return _experience(spark, folder, "customer_unique_id", documented=True)


def customers_by_order_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer records with most orders first, ties by id: the experience mart as it is read."""
    return marts.customers_by_order_count(_experience(spark, folder, "customer_id", documented=False))


def order_items_detailed_job(spark: SparkSession, folder: str, lake: str = DEFAULT_LAKE) -> DataFrame:
    """Every order line with its details, saved as ``lake.order_items_detailed``."""
    items, sellers, orders, customers = read_tables(
        spark, folder, "order_items", "sellers", "orders", "customers"
    )
    products = clean_products(read_table(spark, folder, "products"))
    mart = marts.order_items_detailed(items, products, sellers, orders, customers)
    return catalog.replace_table(mart, lake, "order_items_detailed")
