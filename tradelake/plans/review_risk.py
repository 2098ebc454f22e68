"""Risk of a low review score for newly delivered orders, so that service can step in before the survey.

A logistic regression learns from delivered orders and their reviews before
a cutoff time.  It reads what is known on delivery: how long it took, how late
it came, and the size, cost and number of sellers of the order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.time import days_between
from tradelake.session import ensure_checkpoint_dir

#: Highest review score that counts as low.
LOW_SCORE = 2
#: Delays beyond this many days count as this many, so that a few extreme orders don't steer the model.
LONGEST_DAYS = 60.0
FEATURES = ["days_taken", "days_late", "late", "lines", "sellers", "price", "freight", "no_lines"]


def delivery_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per delivered order: its id, purchase time and ``FEATURES``, none of them null."""
    lines = items.groupBy(F.col("order_id").alias("_order")).agg(
        F.count(F.lit(1)).alias("_lines"), F.count_distinct("seller_id").alias("_sellers"),
        F.sum("price").cast("double").alias("_price"), F.sum("freight_value").cast("double").alias("_freight"),
    )
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull()).join(lines, F.col("order_id") == F.col("_order"), "left")
    taken = days_between("order_purchase_timestamp", "order_delivered_customer_date")
    late = days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    known = {
        "days_taken": F.least(taken, F.lit(LONGEST_DAYS)), "days_late": F.greatest(F.least(late, F.lit(LONGEST_DAYS)), F.lit(-LONGEST_DAYS)),
        "late": (late > 0).cast("double"), "lines": F.log1p("_lines"), "sellers": F.log1p("_sellers"),
        "price": F.log1p("_price"), "freight": F.log1p("_freight"), "no_lines": F.col("_order").isNull().cast("double"),
    }
    return delivered.select("order_id", "order_purchase_timestamp", *[F.coalesce(c, F.lit(0.0)).alias(name) for name, c in known.items()])


def low_review_risk(orders: DataFrame, items: DataFrame, reviews: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per delivered order bought at or after ``cutoff``: the probability that it gets a low review score.

    Only orders bought and reviews answered before ``cutoff`` are learned from;
    an order is low if one of its reviews is.  Without any such order every risk is 0.5.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    features = delivery_features(orders, items)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    scores = (
        reviews.where((F.col("review_answer_timestamp") < cut) & F.col("review_score").isNotNull())
        .groupBy(F.col("order_id").alias("_reviewed")).agg((F.min("review_score") <= LOW_SCORE).cast("double").alias("low"))
    )
    # Training passes over its rows many times.
    known = features.where(F.col("order_purchase_timestamp") < cut).join(scores, F.col("order_id") == F.col("_reviewed")).checkpoint()
    new = features.where(F.col("order_purchase_timestamp") >= cut)
    if known.isEmpty():
        return new.select("order_id", F.lit(0.5).alias("low_score_risk"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="low", regParam=0.001),
    ]).fit(known)
    # A plain expression: scoring with the model itself would put it into the plan.
    fitted = model.stages[-1]
    logit = F.lit(float(fitted.intercept))
    for name, weight in zip(FEATURES, fitted.coefficients.toArray()):
        logit = logit + F.col(name) * float(weight)
    return new.select("order_id", (1 / (1 + F.exp(-logit))).alias("low_score_risk"))
