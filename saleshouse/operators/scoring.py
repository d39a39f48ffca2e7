"""A model of poor review scores from delivery, freight, price and category."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.operators.sales import delivered_orders

POOR_SCORES = (1, 2)
NUMERIC = ["delivery_days", "days_over_limit", "late", "items", "price_total", "freight_total"]


def order_examples(tables: dict[str, DataFrame]) -> DataFrame:
    """One example per delivered order with both its times: features and, if it was scored, the label.

    Features: days from purchase to delivery, days from the latest shipping limit
    to delivery and whether they are over a week, items, price and freight totals, and the
    category of the dearest item.  Label: 1 if the order's lowest score is poor
    (1 or 2), else 0, NULL without a score.  Items and reviews are aggregated
    per order first, so each join has one row per order.
    """
    times = ("purchase_time", "delivery_time")
    orders = delivered_orders(tables["orders"]).dropna(subset=["order_id", *times])
    orders = orders.groupBy("order_id").agg(F.min(F.struct(*times)).alias("t")).select("order_id", "t.*")
    categories = tables["products"].groupBy("product_id").agg(F.min("category").alias("category"))
    dearest = F.max(F.struct(F.coalesce("price", F.lit(0)).alias("price"), F.coalesce("category", F.lit("")).alias("category")))
    items = tables["order_items"].join(categories, "product_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("items"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("price_total"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("freight_total"),
        F.max("shipping_limit_date").alias("limit"),
        dearest.alias("dearest"),
    )
    scores = tables["order_reviews"].groupBy("order_id").agg(F.min("score").alias("score"))
    days = lambda since: F.timestamp_diff("SECOND", F.col(since), F.col("delivery_time")) / F.lit(86400.0)
    over = F.coalesce(days("limit"), F.lit(0.0))
    return orders.join(items, "order_id").join(scores, "order_id", "left").select(
        "order_id",
        days("purchase_time").alias("delivery_days"),
        over.alias("days_over_limit"),
        (over > 7).cast("double").alias("late"),
        "items",
        "price_total",
        "freight_total",
        F.col("dearest.category").alias("category"),
        F.col("score").isin(*POOR_SCORES).cast("double").alias("label"),
    )


def predict_poor_scores(examples: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """The probability of a poor score for every order of :func:`order_examples`.

    A logistic regression learns from the scored orders that a hash of the order
    id doesn't hold out.  Returns order_id, held_out, poor_probability, predicted_poor
    (probability of one half or more) and was_poor (NULL without a score), so
    the held-out orders show how good the predictions are.  Categories are
    hashed, so no list of them is kept.  ``examples`` is read many times and
    should be a stored table.  With no or only one kind of score to learn from,
    the probability is their share.
    """
    examples = examples.withColumn("held_out", F.pmod(F.xxhash64("order_id"), F.lit(100)) < holdout_percent)
    known = examples.where(~F.col("held_out") & F.col("label").isNotNull())
    seen = known.agg(F.countDistinct("label").alias("kinds"), F.coalesce(F.avg("label"), F.lit(0.0)).alias("share")).first()
    if seen["kinds"] == 2:
        stages = [
            FeatureHasher(inputCols=["category"], outputCol="hashed_category", numFeatures=256),
            VectorAssembler(inputCols=[*NUMERIC, "hashed_category"], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.001, probabilityCol="probability"),
        ]
        scored = Pipeline(stages=stages).fit(known).transform(examples)
        chance = vector_to_array("probability")[1]
    else:
        scored, chance = examples, F.lit(seen["share"])
    return scored.select(
        "order_id",
        "held_out",
        chance.alias("poor_probability"),
        (chance >= 0.5).alias("predicted_poor"),
        F.col("label").cast("boolean").alias("was_poor"),
    )
