"""Payments spread over the sellers of their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def payment_allocation(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Each payment's amount per seller of its order, in proportion to price plus freight of the seller's lines.

    The amounts of a payment add up to it exactly: they are rounded down to cents, and the missing cents
    go to the sellers that lost most, ties to the smaller seller id.  If all lines of an order are free, its sellers
    share equally.  A payment of an order without lines stays whole, without a seller.  Repeated rows count once.
    """
    cents = lambda amount: (amount * 100).cast("decimal(19, 0)")
    lines = items.dropDuplicates(["order_id", "order_item_id"])
    sellers = lines.groupBy("order_id", "seller_id").agg(F.sum(cents(F.col("price") + F.col("freight_value"))).cast("decimal(18, 0)").alias("_weight"))
    order = Window.partitionBy("order_id")
    free = F.sum("_weight").over(order) == 0
    sellers = sellers.withColumn("_weight", F.when(free, F.lit(1)).otherwise(F.col("_weight")).cast("decimal(18, 0)"))
    sellers = sellers.withColumn("_total", F.sum("_weight").over(order).cast("decimal(18, 0)"))

    paid = payments.dropDuplicates(["order_id", "payment_sequential"]).withColumn("_paid", cents(F.col("payment_value")))
    shares = paid.join(sellers, "order_id", "left").withColumn("_product", F.col("_paid") * F.col("_weight"))
    shares = shares.withColumn("_lost", F.col("_product") % F.col("_total")).withColumn("_share", F.expr("_product div _total"))
    payment = Window.partitionBy("order_id", "payment_sequential")
    missing = F.col("_paid") - F.sum("_share").over(payment)
    turn = F.row_number().over(payment.orderBy(F.desc("_lost"), "seller_id"))
    share = F.coalesce(F.col("_share") + F.when(turn <= missing, 1).otherwise(0), F.col("_paid"))
    return shares.select("order_id", "payment_sequential", "seller_id", "payment_type", (share / 100).cast("decimal(12, 2)").alias("amount"))
