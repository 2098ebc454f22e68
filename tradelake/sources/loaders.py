"""Loading landed CSV exports into lake tables.

Three loaders share a landing folder and pick files by name (see
``functions.files``): the order family (``orders``, ``order_items``,
``order_payments``, ``order_reviews``), the other tables (``customers``,
``sellers``) and the products export, whose seven measures are turned into
numbers on the way in.  Each table named by its files replaces the lake
table of that name.  Only file names cross to the driver; rows go from the
executors' CSV readers straight to the lake's Parquet files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.files import (
    route_order_files,
    route_other_files,
    table_name_from_file,
)
from tradelake.schemas import MULTILINE_TABLES, ORDER_KEYED_TABLES, PRODUCTS_RAW, RAW_SCHEMAS
from tradelake.sources import catalog
from tradelake.sources.csv import csv_scan
from tradelake.sources.landing import landing_files
from tradelake.sources.snapshot import clean_products

LOAD_REPORT = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def routed_files(spark: SparkSession, landing: str, route: Column, prefix: str) -> dict[str, list[str]]:
    """Table name -> paths of the landed files the route takes for it.

    Zero-byte files are skipped: without even a header there is nothing to load.
    """
    rows = (
        landing_files(spark, landing)
        .where(route & (F.col("size_bytes") > 0))
        .select(table_name_from_file("file_name", prefix).alias("table_name"), "path")
        .collect()
    )
    tables: dict[str, list[str]] = {}
    for r in rows:
        tables.setdefault(r["table_name"], []).append(r["path"])
    return tables


def load_files(
    spark: SparkSession,
    files: Mapping[str, list[str]],
    lake: str,
    schemas: Mapping[str, T.StructType] = RAW_SCHEMAS,
    multi_line_tables=MULTILINE_TABLES,
    order_buckets: int | None = None,
) -> DataFrame:
    """Replace one lake table per entry of ``files`` and report the rows written.

    Known tables get their schema's types; unknown ones stay all text.
    Files are split into byte ranges across tasks; those of tables whose text
    may span lines (and of unknown tables) only where they are large.  With
    ``order_buckets`` the tables keyed by the purchase are stored bucketed
    on ``order_id``.
    """
    report = []
    for table, paths in sorted(files.items()):
        multi_line = table in multi_line_tables or table not in schemas
        rows = csv_scan(spark, paths, schemas.get(table), multi_line=multi_line)
        buckets = ("order_id", order_buckets) if order_buckets and table in ORDER_KEYED_TABLES else None
        report.append((table, catalog.replace_table_counted(rows, lake, table, buckets)))
    return spark.createDataFrame(report, LOAD_REPORT)


def load_order_tables(
    spark: SparkSession, landing: str, lake: str, prefix: str, order_buckets: int | None = None
) -> DataFrame:
    """Load every landed ``.csv`` whose name contains ``order`` (orders included).

    ``order_buckets`` stores the tables bucketed on ``order_id`` (see
    ``catalog.bucket_count`` for a size-based choice).
    """
    files = routed_files(spark, landing, route_order_files("file_name"), prefix)
    return load_files(spark, files, lake, order_buckets=order_buckets)


def load_other_tables(spark: SparkSession, landing: str, lake: str, prefix: str) -> DataFrame:
    """Load every landed ``.csv`` naming none of ``order``, ``product``, ``geolocation``."""
    return load_files(spark, routed_files(spark, landing, route_other_files("file_name"), prefix), lake)


def products_file_name(prefix: str) -> str:
    return f"{prefix}_products_dataset.csv" if prefix else "products_dataset.csv"


def load_products(spark: SparkSession, landing: str, lake: str, prefix: str) -> DataFrame:
    """Load the products export as lake table ``products`` with numeric measures.

    Each measure that is not a plain number (blank, ``n/a``, ``1,5``,
    ``NaN``) becomes 0; a blank category stays ``''``.
    """
    path = f"{landing.rstrip('/')}/{products_file_name(prefix)}"
    products = clean_products(csv_scan(spark, path, PRODUCTS_RAW, multi_line=False))
    return spark.createDataFrame([("products", catalog.replace_table_counted(products, lake, "products"))], LOAD_REPORT)

