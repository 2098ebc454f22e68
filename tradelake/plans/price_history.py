"""What a product cost when it was last sold before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_sale_price(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order line with time and price of the latest earlier sale of its product, by any seller.

    A line is sold when its order was bought; lines of unknown orders are left
    out, and repeated lines count once.  Lines of the same instant don't see each other; of several
    at the latest earlier instant, the one with the greatest order id and line number counts.

    The latest earlier sale is looked for among the product's sales of the same day, then in the last one of each earlier day.
    So a product with very many sales is worked on in as many parts as there are days.
    """
    headers = orders.select(F.col("order_id").alias("_order"), F.col("order_purchase_timestamp").alias("sold_at"))
    lines = (
        items.dropDuplicates(["order_id", "order_item_id"]).join(headers, F.col("order_id") == F.col("_order"))
        .select("order_id", "order_item_id", "product_id", "sold_at", "price", F.to_date("sold_at").alias("_day"))
    )
    sale = F.struct("sold_at", "order_id", "order_item_id", "price")
    instants = lines.groupBy("product_id", "_day", "sold_at").agg(F.max(sale).alias("_sale"))
    same_day = Window.partitionBy("product_id", "_day").orderBy("sold_at")
    earlier_days = Window.partitionBy("product_id").orderBy("_day")
    last = instants.groupBy("product_id", "_day").agg(F.max("_sale").alias("_last"))
    carried = last.select("product_id", "_day", F.lag("_last").over(earlier_days).alias("_carried"))
    before = (
        instants.select("product_id", "_day", "sold_at", F.lag("_sale").over(same_day).alias("_before"))
        .join(carried, ["product_id", "_day"]).select("product_id", "sold_at", F.coalesce("_before", "_carried").alias("_before"))
    )
    return lines.join(before, ["product_id", "sold_at"]).select(
        "order_id", "order_item_id", "product_id", "sold_at", "price",
        F.col("_before.sold_at").alias("previous_sold_at"), F.col("_before.price").alias("previous_price"),
        (F.col("price") - F.col("_before.price")).alias("price_change"),
    )
