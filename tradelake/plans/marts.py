"""The four marts: paid orders, seller performance, customer experience and
detailed order lines.

Each mart is a pure function of DataFrames.  Three of them come in two
flavours:

* ``documented=False`` (the default, "literal") computes the marts exactly as
  their defining join-then-group SQL does (``plans/*.sql``), quirks included: reviews and
  lines joined before aggregating inflate sums and weight means, a seller
  with several categories gets a second row, and cancelled orders stay in
  the paid-orders mart.
* ``documented=True`` computes what the marts are described to hold: each
  line and each review counted once, cancelled orders left out of paid
  orders, one row per seller.

The literal results are reproduced without materialising the row
multiplication.  Review rows are first reduced to per-order totals, lines to
per-order or per-seller totals, and the multiplicities are applied as
weights; no join emits all (line, review) pairs of an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.status import is_canceled, is_delivered, is_kept
from tradelake.operators.joins import hot_keys, lookup_join
from tradelake.operators.totals import (
    order_seller_totals,
    seller_category_counts,
    top_category_per_seller,
)
from tradelake.schemas import PRODUCT_MEASURES

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

CUSTOMER_DETAILS = (
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)

SUM_TYPE = "decimal(22,2)"


def _review_totals(reviews: DataFrame) -> DataFrame:
    """Per order: review rows, score sum and non-null score count."""
    return reviews.groupBy(F.col("order_id").alias("_rev_order")).agg(
        F.count(F.lit(1)).alias("_n_reviews"),
        F.sum("review_score").alias("_score_sum"),
        F.count("review_score").alias("_score_cnt"),
    )


def _review_ids(reviews: DataFrame) -> DataFrame:
    """Distinct (order, review id) pairs, deduplicated partially on each task first."""
    return reviews.select(F.col("order_id").alias("_rid_order"), "review_id").distinct()


def _ratio(num, den):
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return num.cast("double") / F.nullif(den, F.lit(0)).cast("double")


# ---------------------------------------------------------------------------
# paid_orders
# ---------------------------------------------------------------------------

def paid_orders(
    items: DataFrame,
    orders: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    documented: bool = False,
    line_order: str | None = None,
) -> DataFrame:
    """Order-and-seller item totals with order, seller, buyer and payment details.

    One row per (order, seller) group of lines and payment row of that
    order; groups without a payment are dropped.  ``order_id`` and the order
    times come from the order header (null when absent), the seller columns
    from ``sellers`` (all of them, null when absent), the buyer details from
    the header's customer.  Item totals repeat per payment row and
    ``payment_value`` per seller, so neither may be summed.

    ``documented=True`` keeps only rows whose order exists and has a known
    status that is not a cancellation.  ``line_order`` names one more column
    for the order id of the lines, which is known even without a header.
    """
    totals = order_seller_totals(items).withColumnRenamed("order_id", "_item_order").withColumnRenamed(
        "seller_id", "_item_seller"
    )
    pay = payments.select(
        F.col("order_id").alias("_item_order"),
        "payment_installments",
        "payment_sequential",
        "payment_type",
        "payment_value",
    )
    headers = orders
    if documented:
        headers = headers.where(is_kept("order_status"))
    headers = headers.select(
        F.col("order_id").alias("_hdr_order"),
        "order_id",
        F.col("customer_id").alias("_hdr_customer"),
        *ORDER_TIMES,
    )
    buyers = customers.select(F.col("customer_id").alias("_cust_key"), *CUSTOMER_DETAILS)
    # Buyer details are attached to the headers first (order-sized rows), so
    # the totals never move to the buyer key.
    headers = headers.join(buyers, F.col("_hdr_customer") == F.col("_cust_key"), "left")
    seller_cols = sellers.columns
    seller_side = sellers.select(F.col("seller_id").alias("_seller_key"), *seller_cols)

    # Payments and headers both join on the line's own order id, so the three
    # inputs meet in one co-partitioned stage; the documented form turns the
    # header lookup into an inner join with the kept orders.
    joined = totals.join(pay, "_item_order", "inner").join(
        headers,
        F.col("_item_order") == F.col("_hdr_order"),
        "inner" if documented else "left",
    )
    joined = lookup_join(
        joined, seller_side, "_item_seller", "_seller_key", "left", hot=hot_keys(items, "seller_id")
    )
    return joined.select(
        "order_id",
        *ORDER_TIMES,
        *seller_cols,
        *CUSTOMER_DETAILS,
        "products_on_order",
        "distinct_products_on_order",
        "itens_price",
        "order_freight_value",
        "payment_installments",
        "payment_sequential",
        "payment_type",
        "payment_value",
        *([F.col("_item_order").alias(line_order)] if line_order else []),
    )


# ---------------------------------------------------------------------------
# sellers_performance
# ---------------------------------------------------------------------------

def _order_facts(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order one row with its status flags and review totals, and one more row for each of its review ids.

    Joined to the sellers of the order, the first kind adds up to measures and
    the second gives distinct review ids (one id may cover several orders), so
    both come from one join and one grouping.
    """
    flags = orders.select(
        F.col("order_id").alias("_order"),
        is_delivered("order_status").alias("_delivered"),
        is_canceled("order_status").alias("_canceled"),
        is_kept("order_status").alias("_kept"),
    )
    facts = flags.join(_review_totals(reviews), F.col("_order") == F.col("_rev_order"), "left").drop("_rev_order")
    ids = _review_ids(reviews.where("review_id is not null"))
    ids = orders.select(F.col("order_id").alias("_order")).join(ids, F.col("_order") == F.col("_rid_order")).drop("_rid_order")
    return facts.unionByName(ids, allowMissingColumns=True)


def _seller_measures(items: DataFrame, orders: DataFrame, reviews: DataFrame, documented: bool) -> DataFrame:
    """Per seller: orders, prices, scores and distinct reviews.

    Reviews attach through the order header, so lines of a missing order have
    none.  The literal form repeats each line once per review row of its order
    (at least once) and each review once per line; both are weights here.
    """
    pairs = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("price").alias("_price"), F.count("price").alias("_priced")
    )
    rows = pairs.join(_order_facts(orders, reviews), F.col("order_id") == F.col("_order"), "left")
    line_weight = F.lit(1) if documented else F.coalesce("_n_reviews", F.lit(1))
    review_weight = F.lit(1) if documented else F.col("_lines")
    # Rows of review ids carry no measures.
    measured = F.col("review_id").isNull()

    def total(value):
        return F.sum(F.when(measured, value))

    return rows.groupBy("seller_id").agg(
        F.count(F.when(measured, F.col("_order"))).alias("qty_orders"),
        F.count_if(measured & F.col("_delivered")).alias("delivered_orders"),
        F.count_if(measured & F.col("_canceled")).alias("canceled_orders"),
        _ratio(total(F.col("_price") * line_weight), total(F.col("_priced") * line_weight)).alias("avg_item_sold_price"),
        total(F.when(F.col("_kept"), F.col("_price") * line_weight)).alias("_amount"),
        total(F.col("_score_sum") * review_weight).alias("_score_sum"),
        total(F.col("_score_cnt") * review_weight).alias("_score_cnt"),
        F.count_distinct("review_id").alias("qty_reviews"),
    )


def sellers_performance(
    sellers: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    documented: bool = False,
) -> DataFrame:
    """Seller scorecard.

    Literal form: one row per seller, plus a second row with a null category
    for a seller whose lines span several categories (the literal definition
    joins every ranked category without filtering on the rank).  With K
    categories (null counting as one) and A the non-cancelled price sum over
    lines repeated once per review of their order, the rows are
    ``(top, A)`` and ``(null, (K-1)*A)``, or ``(null, K*A)`` when the top
    category is null, or ``(null, null)`` for a seller without lines.  Means
    weight each line by its order's reviews and each review by the seller's
    lines in the order.

    Documented form: one row per seller, each line and each review row
    counted once, and the category reported only when it is not null.

    Lines are reduced to (seller, order) pairs, joined once with what is known
    of the orders, and then reduced to sellers.  Only the amount is multiplied
    by the category count, instead of repeating every line K times.
    """
    measures = _seller_measures(items, orders, reviews, documented)
    top = top_category_per_seller(seller_category_counts(items, products)).select(
        F.col("seller_id").alias("_top_seller"),
        F.col("most_sold_category").alias("_top"),
        F.col("categories").alias("_k"),
        F.col("products").alias("qty_distinct_items_sold"),
    )

    seller_cols = ["seller_id", "seller_state", "seller_city"]
    card = (
        sellers.select(*seller_cols)
        .join(measures, "seller_id", "left")
        .join(top, F.col("seller_id") == F.col("_top_seller"), "left")
    )
    count_cols = ["qty_orders", "delivered_orders", "canceled_orders", "qty_distinct_items_sold", "qty_reviews"]
    card = card.select(
        *seller_cols,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in count_cols],
        "avg_item_sold_price",
        _ratio(F.col("_score_sum"), F.col("_score_cnt")).alias("avg_review_score"),
        "_top",
        "_k",
        "_amount",
    )

    if documented:
        out = card.withColumn("most_sold_category", F.col("_top")).withColumn(
            "seller_sold_amount", F.col("_amount").cast(SUM_TYPE)
        )
    else:
        amount = F.col("_amount")
        k = F.col("_k")

        def row(category, value):
            return F.struct(
                category.cast("string").alias("most_sold_category"),
                value.cast(SUM_TYPE).alias("seller_sold_amount"),
            )

        rows = (
            F.when(k.isNull(), F.array(row(F.lit(None), F.lit(None))))
            .when(F.col("_top").isNull(), F.array(row(F.lit(None), amount * k)))
            .when(k > 1, F.array(row(F.col("_top"), amount), row(F.lit(None), amount * (k - 1))))
            .otherwise(F.array(row(F.col("_top"), amount)))
        )
        out = card.withColumn("_row", F.explode(rows)).select(
            "*", "_row.most_sold_category", "_row.seller_sold_amount"
        )

    return out.select(
        *seller_cols,
        "qty_orders",
        "delivered_orders",
        "canceled_orders",
        "qty_distinct_items_sold",
        "avg_item_sold_price",
        "qty_reviews",
        "avg_review_score",
        "most_sold_category",
        "seller_sold_amount",
    )


# ---------------------------------------------------------------------------
# customer_experience
# ---------------------------------------------------------------------------

def customer_experience(
    customers: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    items: DataFrame,
    key: str = "customer_id",
    documented: bool = False,
) -> DataFrame:
    """Reviews, last approval time, order count and lifetime value per buyer.

    One row per distinct ``key`` of ``customers`` (``customer_id``, the
    per-purchase buyer record, or ``customer_unique_id``, the person),
    including buyers without orders.  ``last_order_date`` is the latest
    approval time; ``ltv`` sums item prices, freight excluded and cancelled
    orders included.

    Literal form: an order with r review rows and i lines counts each line r
    times in ``ltv`` and each review i times in the mean score, as the
    literal join-then-group definition does.  Documented form: each line and review row once.
    Either way the multiplication is applied per order as a weight.
    """
    # Per-order totals meet the order headers on order_id in one co-partitioned
    # stage; only then are the per-order rows moved to their buyer.  The
    # grouping that follows has its own shuffle (after partial aggregation),
    # so adaptive execution stays free to split a buyer with very many orders.
    headers = orders.select(
        F.col("order_id").alias("_order"), F.col("customer_id").alias("_order_customer"), "order_approved_at"
    )
    keys = customers.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).cast("int").alias("_records"))

    def by_buyer(rows: DataFrame) -> DataFrame:
        """Rows of orders with the ``_key`` of their buyer."""
        if key == "customer_id":  # the headers hold it
            return rows.withColumnRenamed("_order_customer", "_key")
        buyers = customers.select(F.col("customer_id").alias("_cust_key"), F.col(key).alias("_key"))
        return rows.join(buyers, F.col("_order_customer") == F.col("_cust_key"))

    # Orders count once for each record of their buyer; the join above has seen to that for persons.
    record_w = F.col("_records") if key == "customer_id" else F.lit(1)
    line_totals = items.groupBy(F.col("order_id").alias("_line_order")).agg(
        F.count(F.lit(1)).alias("_n_lines"),
        F.sum("price").alias("_price_sum"),
    )
    per_order = by_buyer(
        headers.join(_review_totals(reviews), F.col("_order") == F.col("_rev_order"), "left").join(
            line_totals, F.col("_order") == F.col("_line_order"), "left"
        )
    )
    if documented:
        line_w = F.lit(1)
        review_w = F.lit(1)
    else:
        line_w = F.greatest(F.coalesce(F.col("_n_reviews"), F.lit(0)), F.lit(1))
        review_w = F.greatest(F.coalesce(F.col("_n_lines"), F.lit(0)), F.lit(1))

    measures = per_order.groupBy("_key").agg(
        F.sum(F.col("_score_sum") * review_w).alias("_score_sum"),
        F.sum(F.col("_score_cnt") * review_w).alias("_score_cnt"),
        F.max("order_approved_at").alias("last_order_date"),
        F.count_distinct("_order").alias("qty_orders"),
        F.sum(F.col("_price_sum") * line_w).cast(SUM_TYPE).alias("ltv"),
    )

    review_counts = (
        by_buyer(headers.join(_review_ids(reviews), F.col("_order") == F.col("_rid_order")))
        .groupBy("_key")
        .agg(F.count_distinct("review_id").alias("qty_reviews"))
    )

    return (
        keys.join(measures, "_key", "left")
        .join(review_counts, "_key", "left")
        .select(
            F.col("_key").alias(key),
            F.coalesce(F.col("qty_reviews"), F.lit(0)).cast("bigint").alias("qty_reviews"),
            _ratio(F.col("_score_sum"), F.col("_score_cnt")).alias("avg_review_score"),
            "last_order_date",
            F.coalesce(F.col("qty_orders"), F.lit(0)).cast("bigint").alias("qty_orders"),
            (F.col("ltv") * record_w).cast(SUM_TYPE).alias("ltv"),
        )
    )


def customers_by_order_count(experience: DataFrame) -> DataFrame:
    """The experience mart as it is meant to be read: most orders first, then by id."""
    key = experience.columns[0]
    return experience.orderBy(F.col("qty_orders").desc(), F.col(key).asc())


# ---------------------------------------------------------------------------
# order_items_detailed
# ---------------------------------------------------------------------------

def order_items_detailed(
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Every order line with its product, seller, order and buyer details.

    ``products`` must already carry cleaned measures (see
    ``sources.snapshot.clean_products``).  Nothing is filtered and lookup
    keys are unique, so the row count equals that of ``items``.
    ``order_id`` and ``product_id`` come from the line; ``seller_id`` and
    ``customer_id`` come from the lookups and are null when the row is
    missing, as are the product measures of an unknown product.

    Buyer details are attached to the order headers first, so the lines
    are shuffled three times (by order, product and seller) rather than
    four.  Lines of a seller or product holding a large share of all lines
    are joined map-side against just that key's row (``lookup_join``), so
    no task receives a dominant seller's lines alone.
    """
    headers = orders.select(
        F.col("order_id").alias("_hdr_order"),
        F.col("customer_id").alias("_hdr_customer"),
        "order_status",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    customer_cols = customers.columns
    buyers = customers.select(F.col("customer_id").alias("_cust_key"), *customer_cols)
    headers = headers.join(buyers, F.col("_hdr_customer") == F.col("_cust_key"), "left")
    product_side = products.select(
        F.col("product_id").alias("_product_key"), "product_category_name", *PRODUCT_MEASURES
    )
    seller_cols = sellers.columns
    seller_side = sellers.select(F.col("seller_id").alias("_seller_key"), *seller_cols)
    lines = items.select(
        "order_id",
        "order_item_id",
        "shipping_limit_date",
        "product_id",
        F.col("seller_id").alias("_line_seller"),
        "price",
        "freight_value",
    )
    joined = lines.join(headers, F.col("order_id") == F.col("_hdr_order"), "left")
    joined = lookup_join(
        joined, product_side, "product_id", "_product_key", "left", hot=hot_keys(items, "product_id")
    )
    joined = lookup_join(
        joined, seller_side, "_line_seller", "_seller_key", "left", hot=hot_keys(items, "seller_id")
    )
    return joined.select(
        "order_id",
        "order_item_id",
        "order_status",
        "order_approved_at",
        "shipping_limit_date",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_height_cm",
        "product_width_cm",
        "product_length_cm",
        "product_weight_g",
        *seller_cols,
        *customer_cols,
        "price",
        "freight_value",
    )
