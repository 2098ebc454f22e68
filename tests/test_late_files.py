"""Files that land late or in other forms, tables that are replaced, and heavy hitters of flat data.  All rows are made up."""

import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradelake.operators.sketches import top_heavy_hitters
from tradelake.schemas import ORDER_ITEMS
from tradelake.sources.catalog import replace_table

HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\r\n"


def test_bucketed_table_has_one_file_per_bucket(spark):
    rows = spark.range(1000).repartition(8).select(F.col("id").cast("string").alias("order_id"))
    stored = replace_table(rows, "bucket_lake", "orders", ("order_id", 4))
    assert stored.count() == 1000
    assert len(stored.inputFiles()) == 4


def test_flat_values_still_give_a_ranking(spark):
    flat = spark.range(100_000).select((F.col("id") % 10_000).cast("string").alias("product_id"))
    top = top_heavy_hitters(flat, "product_id", 20, 2000).collect()
    assert len(top) == 20
    assert all(abs(r.estimate - 10) <= 100 for r in top)


def test_a_failed_write_leaves_the_old_rows(spark):
    old = replace_table(spark.range(5), "steady_lake", "numbers")
    broken = spark.range(1000).select(F.when(F.col("id") < 990, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).alias("id"))
    with pytest.raises(Exception, match="broken"):
        replace_table(broken, "steady_lake", "numbers")
    assert spark.table("steady_lake.numbers").count() == 5
    assert replace_table(old.where("id > 2"), "steady_lake", "numbers").count() == 2  # from its own rows
    assert replace_table(spark.createDataFrame([("a",)], "name string"), "steady_lake", "numbers").columns == ["name"]
    assert [t.name for t in spark.catalog.listTables("steady_lake")] == ["numbers"]
