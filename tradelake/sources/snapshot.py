"""Reading a folder of raw tables stored as Parquet.

A snapshot folder holds one ``<table>.parquet`` per raw table.  The purchase
header table is stored as ``order_headers.parquet``; the jobs call it
``orders``, the name its CSV export and lake table carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.functions.measures import measure_or_zero, parse_measure
from tradelake.schemas import PRODUCT_MEASURES

# Job-side table name -> file stem in a snapshot folder.
SNAPSHOT_FILES = {
    "orders": "order_headers",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "customers": "customers",
    "sellers": "sellers",
    "products": "products",
}


def snapshot_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{SNAPSHOT_FILES.get(table, table)}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table of a snapshot folder, read lazily (columns and filters are pushed to the scan)."""
    return spark.read.parquet(snapshot_path(folder, table))


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, folder, t) for t in tables]


def clean_products(products: DataFrame) -> DataFrame:
    """Products as the lake keeps them: the seven measures as doubles, 0 when unreadable.

    A blank category stays ``''``; it is a category of its own.
    """
    measures = set(PRODUCT_MEASURES)
    cols = [
        measure_or_zero(c).alias(c) if c in measures else c
        for c in products.columns
    ]
    return products.select(*cols)


def lake_rows(rows: DataFrame, table: str) -> DataFrame:
    """The rows of a raw table as the lake keeps them: products with clean measures, all others unchanged."""
    return clean_products(rows) if table == "products" else rows


def coerce_numeric(products: DataFrame) -> DataFrame:
    """``product_id`` and the seven measures as doubles, null where the text is not a plain number."""
    return products.select("product_id", *[parse_measure(c).alias(c) for c in PRODUCT_MEASURES])
