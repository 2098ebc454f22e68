"""The end-to-end job: landed CSV exports to a validated warehouse.

Steps, each a set of Spark jobs:

1. check that every expected export has landed (names and sizes only);
2. load the seven raw tables into the lake, replacing old ones, with the
   product measures cleaned on the way in;
3. rebuild the four marts from the lake tables and save them in the lake;
4. validate the seller scorecard; a failed check stops the job before
   anything is published, so the warehouse keeps its previous state;
5. publish five tables to the warehouse one by one, each replaced,
   continuing after a failure.

Every write replaces a whole table, so running the job again after a stop
at any point, or on changed files, ends in the same state as one clean run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.quality import validate_sellers_performance
from tradelake.operators.reconcile import differing_keys
from tradelake.plans import marts
from tradelake.schemas import RAW_TABLES, WAREHOUSE_TABLES
from tradelake.sources import catalog
from tradelake.sources.catalog import JdbcTarget
from tradelake.functions.files import route_order_files
from tradelake.sources.landing import expect_files_landed, landing_files
from tradelake.sources.loaders import load_order_tables, load_other_tables, load_products


class JobFailed(RuntimeError):
    """Raised at the end of a run whose checks or publishing failed; carries the report."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def _mart_builders(spark: SparkSession, lake: str):
    t = {name: catalog.read_table(spark, lake, name) for name in RAW_TABLES}
    return {
        "paid_orders": lambda: marts.paid_orders(
            t["order_items"], t["orders"], t["sellers"], t["customers"], t["order_payments"]
        ),
        "sellers_performance": lambda: marts.sellers_performance(
            t["sellers"], t["order_items"], t["orders"], t["order_reviews"], t["products"]
        ),
        "customer_experience": lambda: marts.customer_experience(
            t["customers"], t["orders"], t["order_reviews"], t["order_items"]
        ),
        "order_items_detailed": lambda: marts.order_items_detailed(
            t["order_items"], t["products"], t["sellers"], t["orders"], t["customers"]
        ),
    }


def build_analytical_tables(spark: SparkSession, lake: str, keep_existing: bool = False) -> DataFrame:
    """Build the four marts from the lake's raw tables and save them in the lake.

    By default every mart is rebuilt.  With ``keep_existing`` a mart that
    already exists is left untouched.  Returns ``(table_name, row_count)``
    of the stored marts.
    """
    counts = []
    for name, build in _mart_builders(spark, lake).items():
        if keep_existing and catalog.table_exists(spark, lake, name):
            counts.append((name, catalog.read_table(spark, lake, name).count()))
        else:
            counts.append((name, catalog.replace_table_counted(build(), lake, name)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_landed_tables(
    spark: SparkSession, landing: str, lake: str, prefix: str, order_buckets: int | None = None
) -> DataFrame:
    """Run the three loaders; ``(table_name, row_count)`` of every table loaded.

    The order-family tables are stored bucketed on ``order_id``, with
    ``order_buckets`` buckets or, by default, a count sized from the landed
    exports (about 32 MB of CSV per bucket), so the marts join them on the
    order without shuffling.
    """
    if order_buckets is None:
        landed = landing_files(spark, landing).where(route_order_files("file_name"))
        total = landed.agg(F.sum("size_bytes")).first()[0] or 0
        order_buckets = catalog.bucket_count(int(total))
    return (
        load_order_tables(spark, landing, lake, prefix, order_buckets)
        .unionByName(load_other_tables(spark, landing, lake, prefix))
        .unionByName(load_products(spark, landing, lake, prefix))
    )


def run_etl(
    spark: SparkSession,
    landing: str,
    lake: str,
    prefix: str,
    warehouse: str | None = None,
    jdbc: JdbcTarget | None = None,
) -> DataFrame:
    """Load, model, validate and publish; returns ``(table_name, status, row_count)``.

    Raises ``JobFailed`` when an export is missing, when a check on the
    seller scorecard fails (nothing is published then), or at the end when
    a table failed to publish (the others are published).
    """
    landed = expect_files_landed(spark, landing, RAW_TABLES, prefix).collect()
    missing = sorted(r["table_name"] for r in landed if not r["landed"])
    if missing:
        raise JobFailed(f"exports not landed: {missing}")

    load_landed_tables(spark, landing, lake, prefix).collect()
    build_analytical_tables(spark, lake)

    checks = validate_sellers_performance(catalog.read_table(spark, lake, "sellers_performance"))
    failed = [r["check"] for r in checks.collect() if not r["success"]]
    if failed:
        raise JobFailed(f"sellers_performance failed checks {failed}; nothing published", checks)

    published = publish(spark, lake, warehouse=warehouse, jdbc=jdbc)
    rows = published.collect()
    report = spark.createDataFrame(
        [(r["table_name"], r["status"], r["row_count"]) for r in rows],
        "table_name string, status string, row_count bigint",
    )
    bad = [r["table_name"] for r in rows if r["status"] != "ok"]
    if bad:
        raise JobFailed(f"tables failed to publish: {bad}", published)
    return report


def reconcile(spark: SparkSession, lake: str, warehouse: str) -> DataFrame:
    """Every key of the published tables whose rows differ between lake and warehouse.

    ``lake_only`` and ``warehouse_only`` count the rows left over when equal
    ones are paired.  No row means that the warehouse holds what the lake holds.
    """
    found = [
        differing_keys(catalog.read_table(spark, lake, name), catalog.read_table(spark, warehouse, name)).select(
            F.lit(name).alias("table_name"), "key_value", F.col("left_only").alias("lake_only"), F.col("right_only").alias("warehouse_only")
        )
        for name in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, found)


def publish(
    spark: SparkSession, lake: str, warehouse: str | None = None, jdbc: JdbcTarget | None = None
) -> DataFrame:
    """Copy the five published tables from the lake to the warehouse."""
    return catalog.publish_tables(spark, lake, WAREHOUSE_TABLES, warehouse=warehouse, jdbc=jdbc)
