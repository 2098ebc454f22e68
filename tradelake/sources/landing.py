"""Landing folders: what has arrived, and which loader takes which file.

A landing folder receives one CSV export per raw table, named
``<prefix>_<table>_dataset.csv``.  Listing uses the cluster's Hadoop
filesystem, so the folder may live on HDFS, S3 or a local disk alike; only
file names and sizes (never contents) reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.files import is_csv_name, route_order_files, route_other_files, table_name_from_file

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int, str]]:
    """``(name, size, path)`` of the regular files directly in ``folder``.

    Subfolders are not entered.  A missing folder lists nothing.  Unlike a
    ``binaryFile`` scan, the listing keeps zero-byte files.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        return []
    out = []
    for status in fs.listStatus(path):
        if status.isFile():
            p = status.getPath()
            out.append((p.getName(), int(status.getLen()), p.toString()))
    return sorted(out)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every regular file directly in the folder, with its size and full path."""
    return spark.createDataFrame(list_files(spark, folder), MANIFEST_SCHEMA)


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV exports (names ending in ``.csv``, case mattering) directly in the folder."""
    return landing_files(spark, folder).where(is_csv_name("file_name")).select("file_name", "size_bytes")


def expect_files_landed(
    spark: SparkSession, folder: str, tables: Iterable[str], prefix: str
) -> DataFrame:
    """For each expected table: has a non-empty CSV export for it landed?

    A file counts when it ends in ``.csv`` and its table name (extension
    dropped, every ``<prefix>_`` and ``_dataset`` removed) equals the
    table's.  A missing or empty folder gives false for every table.
    """
    expected = spark.createDataFrame([(t,) for t in tables], "table_name string")
    landed = (
        landing_files(spark, folder)
        .where(is_csv_name("file_name") & (F.col("size_bytes") > 0))
        .select(table_name_from_file("file_name", prefix).alias("_landed_table"))
        .distinct()
    )
    return expected.join(landed, F.col("table_name") == F.col("_landed_table"), "left").select(
        "table_name", F.col("_landed_table").isNotNull().alias("landed")
    )


def route_landing_files(spark: SparkSession, folder: str, prefix: str, products_file: str) -> DataFrame:
    """Every file directly in the folder with the loader that takes it and the table it feeds.

    ``route`` is ``order`` or ``other`` for the two name-routed loaders,
    ``products`` for the fixed products export, and null for files no loader
    takes; ``table_name`` is the file's table name (null for non-CSV files).
    """
    name = F.col("file_name")
    return landing_files(spark, folder).select(
        "file_name",
        "size_bytes",
        F.when(is_csv_name(name), table_name_from_file(name, prefix)).alias("table_name"),
        F.when(name == F.lit(products_file), "products")
        .when(route_order_files(name), "order")
        .when(route_other_files(name), "other")
        .alias("route"),
    )
