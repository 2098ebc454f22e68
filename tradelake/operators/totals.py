"""Per-order and per-seller building blocks of the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_seller_totals(items: DataFrame) -> DataFrame:
    """Item count, distinct products, price and freight per (order, seller).

    Repeated lines count each time and a null key forms its own group.  The
    lines are aggregated partially on each task before the shuffle, so even
    an order or seller holding a large share of the lines reaches the final
    aggregation as a few partial rows.
    """
    return (
        items.select("order_id", "seller_id", "product_id", "price", "freight_value")
        .groupBy("order_id", "seller_id")
        .agg(
            F.count("product_id").alias("products_on_order"),
            F.count_distinct("product_id").alias("distinct_products_on_order"),
            F.sum("price").alias("itens_price"),
            F.sum("freight_value").alias("order_freight_value"),
        )
    )


def seller_category_counts(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines and distinct products per (seller, product category).

    A line takes the category of its product, null when the product is
    unknown; ``''`` is a category of its own and case matters.  Lines are
    first reduced to (seller, product) counts, which also collapses a large
    seller's catalogue before the product lookup is shuffled.  Columns:
    ``seller_id``, ``product_category_name``, ``item_rows``, ``_products``.
    """
    per_product = items.groupBy("seller_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    categories = products.select(
        F.col("product_id").alias("_product_key"), "product_category_name"
    )
    return (
        per_product.join(categories, per_product["product_id"] == categories["_product_key"], "left")
        .groupBy("seller_id", "product_category_name")
        .agg(F.sum("n").alias("item_rows"), F.count("product_id").alias("_products"))
    )


def category_order():
    """Most lines first, then category ascending in binary order, null last."""
    return [F.col("item_rows").desc(), F.col("product_category_name").asc_nulls_last()]


def seller_category_rank(items: DataFrame, products: DataFrame) -> DataFrame:
    """Rank each seller's categories 1..K by order lines, ties by category, null last.

    The window runs over one row per (seller, category), so even a seller
    with a large share of all lines has at most one row per category.
    """
    w = Window.partitionBy("seller_id").orderBy(*category_order())
    return (
        seller_category_counts(items, products)
        .drop("_products")
        .withColumn("category_rank", F.row_number().over(w))
    )


def top_category_per_seller(counts: DataFrame) -> DataFrame:
    """Reduce (seller, category, item_rows) counts to each seller's winner.

    One grouped ``min`` over an ordering struct replaces a window: the struct
    compares fewer negated lines first (so more lines win), then non-null
    before null, then the category in binary order.  Returns ``seller_id``,
    ``most_sold_category`` (null when the null category wins), ``item_rows``
    of the winner and ``categories``, the number of distinct categories with
    null counted as one, and ``products``, the seller's distinct products.
    """
    best = F.min(
        F.struct(
            (-F.col("item_rows")).alias("neg_rows"),
            F.col("product_category_name").isNull().alias("is_null"),
            F.col("product_category_name").alias("category"),
        )
    )
    return (
        counts.groupBy("seller_id")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("categories"), F.sum("_products").alias("products"))
        .select(
            "seller_id",
            F.col("_best.category").alias("most_sold_category"),
            (-F.col("_best.neg_rows")).alias("item_rows"),
            "categories",
            "products",
        )
    )


def seller_top_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each seller's most sold category by order lines, ties by category, null last."""
    return top_category_per_seller(seller_category_counts(items, products)).drop("products")
