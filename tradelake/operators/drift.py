"""Drift of numeric columns between loads, told from a stored summary of each load.

A summary is a quantile sketch of a few kilobytes, whatever the size of the load.  Tasks sketch their own
rows and the sketches are merged, so a very large load is no special case.
Two loads are compared by their sketches alone; the older rows are not read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Size of a sketch.  The share of values up to a number is then known to about 0.002.
SKETCH_SIZE = 2_000
#: Quantiles taken from each sketch for a comparison, which add 0.002 to its error.
STEPS = 500
#: A distance that never counts as drift, and the factor of chance differences between samples (1 % level).
TOLERANCE, CHANCE = 0.05, 1.63

SUMMARY_SCHEMA = "column_name string, row_count bigint, summary binary, table_name string, load date"


def summarise_loads(rows: DataFrame, table_name: str, load: str, columns: Sequence[str]) -> DataFrame:
    """A summary of each numeric column for every value of the date column ``load``.

    Missing values are left out, and a column without values in a load has no summary for it.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    values = rows.select(F.col(load).alias("load"), values.alias("v")).select("load", "v.*").where("value is not null and load is not null")
    return values.groupBy("column_name", "load").agg(
        F.count(F.lit(1)).alias("row_count"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("summary")
    ).select("column_name", "row_count", "summary", F.lit(table_name).alias("table_name"), "load")


def store_summaries(summaries: DataFrame, folder: str) -> None:
    """Add summaries to those in ``folder``.  A load that comes again replaces its earlier summary."""
    by_load = summaries.repartition("table_name", "load").write.partitionBy("table_name", "load")
    by_load.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(folder)


def _steps(summary: Column, height: int) -> Column:
    """The numbers at which the share of values up to them grows by one step, each with ``height``."""
    shares = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])
    return F.transform(F.kll_sketch_get_quantile_double(summary, shares), lambda x: F.struct(x.alias("number"), F.lit(height).alias("height")))


def drift(summaries: DataFrame) -> DataFrame:
    """Each load's numeric columns compared with the load before that has values.

    ``distance`` is the largest difference, over all numbers, between the two loads' shares of values up to
    it.  ``drifted`` tells whether it is larger than the tolerance and what chance explains for loads of their sizes.
    A column's first load has nothing to be compared with and has not drifted.
    """
    order = Window.partitionBy("table_name", "column_name").orderBy("load")
    loads = summaries.withColumn("previous_rows", F.lag("row_count").over(order)).withColumn("_before", F.lag("summary").over(order))
    load = ["table_name", "column_name", "load", "row_count", "previous_rows"]
    # Up a step for each number of this load and down for each of the one before: the sum so far is the difference in shares.
    earlier = F.coalesce(_steps(F.col("_before"), -1), F.array())
    steps = loads.select(*load, F.inline(F.concat(_steps(F.col("summary"), 1), earlier))).groupBy(*load, "number").agg(F.sum("height").alias("height"))
    so_far = F.sum("height").over(Window.partitionBy(*load).orderBy("number"))
    largest = steps.withColumn("difference", F.abs(so_far)).groupBy(*load).agg((F.max("difference") / STEPS).alias("distance"))
    distance = F.when(F.col("previous_rows").isNotNull(), F.col("distance")).alias("distance")
    bound = TOLERANCE + CHANCE * F.sqrt(1 / F.col("row_count") + 1 / F.col("previous_rows"))
    return largest.select(*load, distance, F.coalesce(F.col("distance") > bound, F.lit(False)).alias("drifted"))
