"""Customer segments: k-means clusters of people by purchase behaviour.

Features per person (``customer_unique_id``) who bought at least once:
orders, money spent on lines, mean line price, lines per order, mean review
score of their orders (missing scores imputed with the mean) and days since
their last purchase, measured from the latest purchase in the data.  The
features are standardised and clustered with Spark ML's k-means, which
trains over the distributed feature table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.time import days_between
from tradelake.session import ensure_checkpoint_dir

FEATURES = ["orders", "spent", "avg_price", "lines_per_order", "avg_review_score", "recency_days"]


def person_features(
    customers: DataFrame, orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per buying person with the behaviour features."""
    people = orders.select(F.col("order_id").alias("_order"), "customer_id", "order_purchase_timestamp").join(
        customers.select(F.col("customer_id").alias("_cust_key"), "customer_unique_id"),
        F.col("customer_id") == F.col("_cust_key"),
    )
    lines = items.groupBy(F.col("order_id").alias("_line_order")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("price").alias("_spent")
    )
    scores = reviews.groupBy(F.col("order_id").alias("_rev_order")).agg(
        F.sum("review_score").alias("_score_sum"), F.count("review_score").alias("_score_cnt")
    )
    per_order = people.join(lines, F.col("_order") == F.col("_line_order"), "left").join(
        scores, F.col("_order") == F.col("_rev_order"), "left"
    )
    # The latest purchase is a single value; it comes back to the driver as a literal.
    latest = orders.agg(F.max("order_purchase_timestamp")).first()[0]
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.count_distinct("_order").alias("orders"),
        F.coalesce(F.sum("_spent"), F.lit(0)).cast("double").alias("spent"),
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("_lines"),
        F.sum("_score_sum").alias("_score_sum"),
        F.sum("_score_cnt").alias("_score_cnt"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return per_person.select(
        "customer_unique_id",
        F.col("orders").cast("double").alias("orders"),
        "spent",
        (F.col("spent") / F.nullif(F.col("_lines"), F.lit(0))).alias("avg_price"),
        (F.col("_lines") / F.col("orders")).cast("double").alias("lines_per_order"),
        (F.col("_score_sum").cast("double") / F.nullif(F.col("_score_cnt"), F.lit(0))).alias("avg_review_score"),
        days_between("last_purchase", F.lit(latest).cast("timestamp_ntz")).alias("recency_days"),
    )


def customer_segments(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    k: int = 5,
    seed: int = 42,
    model_path: str | None = None,
) -> DataFrame:
    """Each buying person's segment (0..k-1) with the features it was assigned from.

    With ``model_path`` the fitted pipeline (imputer, scaler, k-means) is
    saved there, so later data can be assigned with ``assign_segments``
    without retraining.
    """
    # Training passes over the features many times; a reliable checkpoint in
    # the shared work folder cuts their lineage, so a lost executor costs a
    # re-read of the checkpoint rather than a rerun of the joins.
    ensure_checkpoint_dir(customers.sparkSession)
    features = person_features(customers, orders, items, reviews).checkpoint()
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=FEATURES, outputCols=[f"_{c}" for c in FEATURES], strategy="mean"),
            VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_scaled", predictionCol="segment", maxIter=30),
        ]
    )
    model = pipeline.fit(features)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(features).select("customer_unique_id", F.col("segment").cast("int"), *FEATURES)


def assign_segments(
    model_path: str, customers: DataFrame, orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Segments of the current buyers from a pipeline saved by ``customer_segments``."""
    model = PipelineModel.load(model_path)
    features = person_features(customers, orders, items, reviews)
    return model.transform(features).select("customer_unique_id", F.col("segment").cast("int"), *FEATURES)
