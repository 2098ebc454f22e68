"""Schemas of the raw marketplace tables and the column lists of the marts.

Nothing is declared by the source system; these types are the ones the jobs
rely on.  Identifiers, postal prefixes and raw product measures stay text so
that leading zeros and odd spellings survive; money is ``decimal(12,2)`` so
sums do not depend on how the data is partitioned; times are local times
without zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDERS = _struct(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_ITEMS = _struct(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _struct(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", MONEY),
)

ORDER_REVIEWS = _struct(
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

CUSTOMERS = _struct(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", S),
    ("customer_city", S),
    ("customer_state", S),
)

SELLERS = _struct(
    ("seller_id", S),
    ("seller_zip_code_prefix", S),
    ("seller_city", S),
    ("seller_state", S),
)

# The seven product measures, in the order the products export lists them.
# The misspelling "lenght" is part of the published column names.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

PRODUCTS_RAW = _struct(
    ("product_id", S),
    ("product_category_name", S),
    *[(m, S) for m in PRODUCT_MEASURES],
)

PRODUCTS_CLEAN = _struct(
    ("product_id", S),
    ("product_category_name", S),
    *[(m, D) for m in PRODUCT_MEASURES],
)

# Raw table name -> schema as exported.  ``orders`` is the purchase header
# table; some copies of the data name it ``order_headers``.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS_RAW,
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Tables copied from the lake to the warehouse, in publishing order.
WAREHOUSE_TABLES = (
    "order_items_detailed",
    "sellers_performance",
    "customers",
    "customer_experience",
    "order_reviews",
)

MART_TABLES = (
    "paid_orders",
    "sellers_performance",
    "customer_experience",
    "order_items_detailed",
)

# Tables keyed by the purchase; the lake stores them bucketed on order_id so
# the marts' joins on the order need no shuffle.
ORDER_KEYED_TABLES = ("orders", "order_items", "order_payments", "order_reviews")

# Exports whose text fields may hold line breaks.  Their files must be read
# whole by one task each (``multiLine``); every other export is read in
# byte-range splits, so one large file still spreads over many tasks.
MULTILINE_TABLES = ("order_reviews",)
