"""Buyer segments by recency, frequency and spend (RFM), refined by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.operators.analytics import account_owners


def rfm_table(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: days since their last purchase (relative to the newest
    purchase in the data), distinct orders and total spend."""
    owners = account_owners(customers).filter(F.col("unique_id").isNotNull())
    per_person = (
        sales.select("customer_id", "order_id", "purchase_time", "price")
        .join(owners, "customer_id")
        .groupBy("unique_id")
        .agg(
            F.max("purchase_time").alias("last_purchase"),
            F.count_distinct("order_id").alias("frequency"),
            F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("monetary"),
        )
    )
    newest = sales.agg(F.max("purchase_time")).scalar()
    return per_person.select(
        "unique_id",
        F.datediff(newest.cast("date"), F.col("last_purchase").cast("date")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_segments(sales: DataFrame, customers: DataFrame, k: int = 4, seed: int = 11,
                      max_iterations: int = 30) -> DataFrame:
    """Assign every buyer to one of ``k`` RFM segments.

    Features are recency in days, log orders and log spend, standardised;
    Spark ML's k-means (k-means|| initialisation, then Lloyd iterations, each
    a distributed pass over the feature table) refines the centres.  Output:
    unique_id, recency_days, frequency, monetary, segment, where segments are
    numbered by mean spend, highest first.
    """
    rfm = rfm_table(sales, customers).withColumn("_f", F.log1p("frequency")).withColumn("_m", F.log1p("monetary"))
    assembled = VectorAssembler(inputCols=["recency_days", "_f", "_m"], outputCol="_raw").transform(rfm)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iterations, featuresCol="_features", predictionCol="_cluster").fit(scaled)
    clustered = model.transform(scaled)
    # One row per cluster (at most k), so ranking them in one partition is free.
    spend = clustered.groupBy("_cluster").agg(F.avg("monetary").alias("_spend"))
    order = spend.select("_cluster", F.row_number().over(Window.orderBy(F.col("_spend").desc(), "_cluster")).alias("_rank"))
    return clustered.join(F.broadcast(order), "_cluster").select(
        "unique_id", "recency_days", "frequency", "monetary", (F.col("_rank") - 1).alias("segment")
    )
