"""Analytical reports over the raw marketplace tables.

Each report is a pure function of DataFrames.  The plans share a few habits
that keep them cheap at scale:

* order lines are reduced per order (or per order and seller) before they
  are joined to order headers, so the fact table is shuffled once and the
  joins move small pre-aggregated rows;
* a report grouped by seller aggregates partially before its shuffle, so a
  seller holding a large share of all lines is collapsed on the map side;
* no dimension is broadcast by hand; adaptive execution broadcasts a side
  only when its measured size is below the configured threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.status import is_canceled, is_delivered, is_kept
from tradelake.functions.time import days_between, hours_between, month_start
from tradelake.operators.joins import hot_keys, lookup_join

SUM_TYPE = "decimal(22,2)"


def _ratio(num, den):
    return num.cast("double") / F.nullif(den, F.lit(0)).cast("double")


def _delivered_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders (status ``delivered`` in any case, delivery time known)."""
    return orders.where(is_delivered("order_status") & F.col("order_delivered_customer_date").isNotNull())


def _customer_lookup(customers: DataFrame, *cols: str) -> DataFrame:
    return customers.select(F.col("customer_id").alias("_cust_key"), *cols)


# ---------------------------------------------------------------------------
# Delivery
# ---------------------------------------------------------------------------

def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, mean days to deliver and share delivered late, per buyer state.

    Orders whose buyer record is missing form the null-state group.
    """
    delivered = _delivered_orders(orders).select(
        "customer_id",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("_days"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"),
    )
    return (
        delivered.join(
            _customer_lookup(customers, "customer_state"), F.col("customer_id") == F.col("_cust_key"), "left"
        )
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg("_days").alias("avg_delivery_days"),
            F.count_if(F.col("_late")).alias("late_orders"),
        )
        .withColumn("late_share", _ratio(F.col("late_orders"), F.col("delivered_orders")))
    )


def seller_late_delivery_rate(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: delivered orders, how many arrived after the promised date, and by how much."""
    delivered = _delivered_orders(orders).select(
        F.col("order_id").alias("_order"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"),
        days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("_days_late"),
    )
    # Lines are reduced to distinct (seller, order) pairs on each task before
    # any shuffle, so a seller or order with very many lines stays cheap.
    return (
        items.select("seller_id", "order_id")
        .distinct()
        .join(delivered, F.col("order_id") == F.col("_order"))
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(F.col("_late")).alias("late_orders"),
            F.avg(F.when(F.col("_late"), F.col("_days_late"))).alias("avg_days_late"),
        )
        .select(
            "seller_id",
            "delivered_orders",
            "late_orders",
            _ratio(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"),
            "avg_days_late",
        )
    )


def order_fulfillment_times(orders: DataFrame) -> DataFrame:
    """Per order: hours to approve, days to carrier, days to customer, days against the promise."""
    return orders.select(
        "order_id",
        hours_between("order_purchase_timestamp", "order_approved_at").alias("hours_to_approve"),
        days_between("order_approved_at", "order_delivered_carrier_date").alias("days_to_carrier"),
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days_to_customer"),
        days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("days_vs_estimate"),
    )


def review_score_by_delivery(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review count, mean score and share of low scores for on-time, late and undelivered orders."""
    delivered = is_delivered("order_status") & F.col("order_delivered_customer_date").isNotNull()
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    headers = orders.select(
        F.col("order_id").alias("_order"),
        F.when(delivered & ~late, "on_time").when(delivered & late, "late").otherwise("not_delivered").alias(
            "delivery"
        ),
    )
    return (
        reviews.select("order_id", "review_score")
        .join(headers, F.col("order_id") == F.col("_order"))
        .groupBy("delivery")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("review_score").alias("avg_score"),
            _ratio(F.count_if(F.col("review_score") <= 2), F.count(F.lit(1))).alias("low_share"),
        )
    )


# ---------------------------------------------------------------------------
# Buyers
# ---------------------------------------------------------------------------

def _person_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with the person (``customer_unique_id``) of their buyer record; orphans left out."""
    return orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        _customer_lookup(customers, "customer_unique_id"), F.col("customer_id") == F.col("_cust_key")
    )


def repeat_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person: buyer records, orders, first and last purchase, and repeat-buyer flag."""
    records = customers.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("records"))
    bought = (
        _person_orders(customers, orders)
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )
    return records.join(bought, "customer_unique_id", "left").select(
        "customer_unique_id",
        "records",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "first_purchase",
        "last_purchase",
        (F.coalesce(F.col("orders"), F.lit(0)) >= 2).alias("repeat_buyer"),
    )


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """People of each first-purchase month still buying 0, 1, 2, ... months later.

    Orders are first reduced to distinct (person, month) pairs, with partial
    deduplication on each task, so a person with very many orders reaches
    the first-month window as at most one row per calendar month.
    """
    activity = (
        _person_orders(customers, orders)
        .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
    )
    months_since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (
        activity.groupBy("cohort_month", months_since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per lower-cased status; spaces and spelling still separate values."""
    return orders.groupBy(F.lower("order_status").alias("order_status")).agg(F.count(F.lit(1)).alias("orders"))


# ---------------------------------------------------------------------------
# Revenue
# ---------------------------------------------------------------------------

def _order_seller_lines(items: DataFrame) -> DataFrame:
    """Lines, revenue and freight per (order, seller), partially aggregated before the shuffle."""
    return (
        items.select("order_id", "seller_id", "price", "freight_value")
        .groupBy("order_id", "seller_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("price").alias("_revenue"),
            F.sum("freight_value").alias("_freight"),
        )
    )


def _order_lines(items: DataFrame) -> DataFrame:
    """Lines, revenue and freight per order."""
    return items.groupBy(F.col("order_id").alias("_line_order")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
    )


def freight_by_customer_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, revenue, freight and freight share of revenue per buyer state."""
    per_order = _order_lines(items).join(
        orders.select(F.col("order_id").alias("_order"), "customer_id"), F.col("_line_order") == F.col("_order")
    )
    return (
        per_order.join(_customer_lookup(customers, "customer_state"), F.col("customer_id") == F.col("_cust_key"))
        .groupBy("customer_state")
        .agg(
            F.sum("_lines").alias("item_rows"),
            F.sum("_revenue").cast(SUM_TYPE).alias("revenue"),
            F.sum("_freight").cast(SUM_TYPE).alias("freight"),
        )
        .withColumn("freight_ratio", _ratio(F.col("freight"), F.col("revenue")))
    )


def seller_monthly_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, lines, revenue and freight per seller and purchase month, cancelled and unknown left out."""
    kept = orders.where(is_kept("order_status")).select(
        F.col("order_id").alias("_order"), month_start("order_purchase_timestamp").alias("month")
    )
    return (
        _order_seller_lines(items)
        .join(kept, F.col("order_id") == F.col("_order"))
        .groupBy("seller_id", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_lines").alias("item_rows"),
            F.sum("_revenue").cast(SUM_TYPE).alias("revenue"),
            F.sum("_freight").cast(SUM_TYPE).alias("freight"),
        )
    )


def monthly_gmv(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Marketplace totals per purchase month, each measure summed over its own table's rows."""
    headers = orders.select(
        F.col("order_id").alias("_order"),
        month_start("order_purchase_timestamp").alias("month"),
        is_canceled("order_status").alias("_canceled"),
        is_kept("order_status").alias("_kept"),
    )
    paid = payments.groupBy(F.col("order_id").alias("_pay_order")).agg(F.sum("payment_value").alias("_paid"))
    joined = headers.join(_order_lines(items), F.col("_order") == F.col("_line_order"), "left").join(
        paid, F.col("_order") == F.col("_pay_order"), "left"
    )
    kept = F.col("_kept")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_canceled")).alias("canceled_orders"),
        F.sum(F.when(kept, F.col("_revenue"))).cast(SUM_TYPE).alias("item_revenue"),
        F.sum(F.when(kept, F.col("_freight"))).cast(SUM_TYPE).alias("freight"),
        F.sum(F.when(kept, F.col("_paid"))).cast(SUM_TYPE).alias("payments"),
    )


def category_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders, sellers, revenue, freight and mean price per product category."""
    categories = products.select(F.col("product_id").alias("_product_key"), "product_category_name")
    lines = items.select("order_id", "seller_id", "product_id", "price", "freight_value")
    return (
        lookup_join(lines, categories, "product_id", "_product_key", "left", hot=hot_keys(items, "product_id"))
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("seller_id").alias("sellers"),
            F.sum("price").cast(SUM_TYPE).alias("revenue"),
            F.sum("freight_value").cast(SUM_TYPE).alias("freight"),
        )
        .withColumn("avg_price", _ratio(F.col("revenue"), F.col("item_rows")))
    )


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Rows, orders, amount, mean installments and longest sequence per payment type."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast(SUM_TYPE).alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
        F.max("payment_sequential").alias("max_sequential"),
    )


def order_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: price plus freight of its lines against what was paid.

    Exact repeated rows of either table count once.  Orders present in only
    one of the two tables are listed with the other total null.
    """
    # Copies are removed by grouping on whole rows and the per-order sums are
    # partially aggregated, so neither step concentrates a large order.
    line_totals = (
        items.distinct()
        .groupBy("order_id")
        .agg(F.sum(F.col("price") + F.col("freight_value")).cast(SUM_TYPE).alias("items_total"))
    )
    paid_totals = (
        payments.distinct().groupBy("order_id").agg(F.sum("payment_value").cast(SUM_TYPE).alias("paid_total"))
    )
    both = line_totals.join(paid_totals, "order_id", "full_outer")
    difference = (F.col("paid_total") - F.col("items_total")).cast("decimal(23,2)")
    return both.select(
        "order_id",
        "items_total",
        "paid_total",
        difference.alias("difference"),
        F.coalesce(F.col("paid_total") == F.col("items_total"), F.lit(False)).alias("matched"),
    )


def top_sellers_by_revenue(items: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the most revenue from orders that are not cancelled.

    Ties go to the smaller seller id.  Spark keeps the best ``n`` per task
    before merging, so only ``n`` rows per task travel to the final ranking.
    """
    kept = orders.where(is_kept("order_status")).select(F.col("order_id").alias("_order"))
    revenue = (
        _order_seller_lines(items)
        .join(kept, F.col("order_id") == F.col("_order"))
        .groupBy("seller_id")
        .agg(F.sum("_revenue").cast(SUM_TYPE).alias("revenue"))
    )
    order = [F.col("revenue").desc(), F.col("seller_id").asc()]
    top = revenue.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "seller_id", "revenue")


def top_products_per_category(items: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Each category's ``n`` products with the most lines, ties by product id.

    Lines are counted per product before the category lookup, and the rank
    filter lets Spark keep only the best ``n`` per category in each task
    before the window's shuffle, so a very large category stays cheap.
    """
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("item_rows"))
    categories = products.select(F.col("product_id").alias("_product_key"), "product_category_name")
    ranked = per_product.join(categories, F.col("product_id") == F.col("_product_key")).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("product_category_name").orderBy(F.col("item_rows").desc(), F.col("product_id").asc())
        ),
    )
    return ranked.where(F.col("rank") <= n).select("product_category_name", "rank", "product_id", "item_rows")


def seller_customer_state_flows(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Lines, orders, revenue and freight for each (seller state, buyer state) pair."""
    per_pair = _order_seller_lines(items).join(
        orders.select(F.col("order_id").alias("_order"), "customer_id"), F.col("order_id") == F.col("_order")
    )
    with_states = per_pair.join(
        _customer_lookup(customers, "customer_state"), F.col("customer_id") == F.col("_cust_key")
    )
    with_states = lookup_join(
        with_states,
        sellers.select(F.col("seller_id").alias("_seller_key"), "seller_state"),
        "seller_id",
        "_seller_key",
        "inner",
        hot=hot_keys(items, "seller_id"),
    )
    return with_states.groupBy("seller_state", "customer_state").agg(
        F.sum("_lines").alias("item_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("_revenue").cast(SUM_TYPE).alias("revenue"),
        F.sum("_freight").cast(SUM_TYPE).alias("freight"),
    )


def daily_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase day: orders, cancellations, distinct buyers and revenue of kept orders."""
    headers = orders.select(
        F.col("order_id").alias("_order"),
        "customer_id",
        F.to_date("order_purchase_timestamp").alias("day"),
        is_canceled("order_status").alias("_canceled"),
        is_kept("order_status").alias("_kept"),
    ).join(_customer_lookup(customers, "customer_unique_id"), F.col("customer_id") == F.col("_cust_key"), "left")
    joined = headers.join(_order_lines(items), F.col("_order") == F.col("_line_order"), "left")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_canceled")).alias("canceled_orders"),
        F.count_distinct("customer_unique_id").alias("buyers"),
        F.sum(F.when(F.col("_kept"), F.col("_revenue"))).cast(SUM_TYPE).alias("item_revenue"),
    )


def seller_activity_by_state(sellers: DataFrame, items: DataFrame) -> DataFrame:
    """Sellers per state, how many sold anything, and their lines and revenue."""
    per_seller = items.groupBy(F.col("seller_id").alias("_line_seller")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("price").alias("_revenue")
    )
    return (
        sellers.select("seller_id", "seller_state")
        .join(per_seller, F.col("seller_id") == F.col("_line_seller"), "left")
        .groupBy("seller_state")
        .agg(
            F.count(F.lit(1)).alias("sellers"),
            F.count("_lines").alias("active_sellers"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("item_rows"),
            F.sum("_revenue").cast(SUM_TYPE).alias("revenue"),
        )
    )


def canceled_orders_histogram(sellers: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """How many sellers have each number of distinct cancelled orders (0 included)."""
    canceled = orders.where(is_canceled("order_status")).select(F.col("order_id").alias("_order"))
    per_seller = (
        items.select("seller_id", "order_id")
        .distinct()
        .join(canceled, F.col("order_id") == F.col("_order"))
        .groupBy(F.col("seller_id").alias("_canceled_seller"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        sellers.select("seller_id")
        .join(per_seller, F.col("seller_id") == F.col("_canceled_seller"), "left")
        .groupBy(F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("canceled_orders"))
        .agg(F.count(F.lit(1)).alias("sellers"))
    )


# ---------------------------------------------------------------------------
# Trends
# ---------------------------------------------------------------------------

def seller_review_score_trend(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews, mean score and low-score share per seller and month the review was sent.

    A review counts for every seller with a line in its order (each review
    row once per seller); reviews of missing orders are left out.
    """
    pairs = (
        items.select("seller_id", "order_id")
        .join(orders.select(F.col("order_id").alias("_order")), F.col("order_id") == F.col("_order"))
        .distinct()
    )
    scored = reviews.select(
        F.col("order_id").alias("_rev_order"),
        month_start("review_creation_date").alias("month"),
        "review_score",
    )
    return (
        pairs.join(scored, F.col("order_id") == F.col("_rev_order"))
        .groupBy("seller_id", "month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("review_score").alias("avg_score"),
            _ratio(F.count_if(F.col("review_score") <= 2), F.count(F.lit(1))).alias("low_share"),
        )
    )


def category_monthly_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders and revenue per product category and purchase month, kept orders only.

    Lines of unknown products form the null category.
    """
    kept = orders.where(is_kept("order_status")).select(
        F.col("order_id").alias("_order"), month_start("order_purchase_timestamp").alias("month")
    )
    lines = items.select("order_id", "product_id", "price").join(kept, F.col("order_id") == F.col("_order"))
    categories = products.select(F.col("product_id").alias("_product_key"), "product_category_name")
    with_category = lookup_join(
        lines, categories, "product_id", "_product_key", "left", hot=hot_keys(items, "product_id")
    )
    return with_category.groupBy("product_category_name", "month").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast(SUM_TYPE).alias("revenue"),
    )


def payment_installment_profile(payments: DataFrame) -> DataFrame:
    """Payment rows, orders, amount and mean payment per payment type and installment count."""
    return payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast(SUM_TYPE).alias("total_value"),
        _ratio(F.sum("payment_value"), F.count("payment_value")).alias("avg_value"),
    )


def top_seller_per_state(items: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each seller state's seller with the most revenue from kept orders, ties by seller id.

    Revenue is summed per seller first (partial aggregation collapses a
    dominant seller), so the per-state ranking runs over one row per seller.
    """
    kept = orders.where(is_kept("order_status")).select(F.col("order_id").alias("_order"))
    revenue = (
        items.select("seller_id", "order_id", "price")
        .join(kept, F.col("order_id") == F.col("_order"))
        .groupBy("seller_id")
        .agg(F.sum("price").cast(SUM_TYPE).alias("revenue"))
    )
    ranked = (
        sellers.select("seller_id", "seller_state")
        .join(revenue, "seller_id")
        .withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy("seller_state").orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
            ),
        )
    )
    return ranked.where(F.col("_rank") == 1).select("seller_state", "seller_id", "revenue")
