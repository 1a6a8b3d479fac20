"""Learned alternatives to the fixed rules: a churn propensity model and
RFM clustering, both trained with Spark MLlib on distributed features."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

FEATURES = ["log_recency", "log_orders", "log_spent", "log_orders_90", "log_orders_180", "log_spent_180",
            "log_tenure", "log_gap"]


def _log1p_pos(c) -> F.Column:
    return F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))


def churn_features(dim: DataFrame, tx: DataFrame, cutoff: date) -> DataFrame:
    """Per person with a purchase on or before ``cutoff``: features from that history only."""
    d = F.col("transaction_date")
    c = F.lit(cutoff).cast("date")
    history = tx.filter(F.col("customer_key").isNotNull() & d.isNotNull() & (d <= c))

    def recent(days: int) -> F.Column:
        return d > F.date_sub(c, days)

    per_person = history.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("spent"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.count_if(recent(90)).alias("orders_90"), F.count_if(recent(180)).alias("orders_180"),
        F.sum(F.when(recent(180), F.col("amount"))).alias("spent_180"))
    people = dim.select("customer_key").join(per_person, "customer_key")
    tenure = F.datediff(c, F.col("first_date"))
    gap = F.datediff(F.col("last_date"), F.col("first_date")) / F.greatest(F.col("orders") - 1, F.lit(1))
    return people.select(
        "customer_key",
        _log1p_pos(F.datediff(c, F.col("last_date"))).alias("log_recency"),
        _log1p_pos(F.col("orders")).alias("log_orders"),
        _log1p_pos(F.col("spent")).alias("log_spent"),
        _log1p_pos(F.col("orders_90")).alias("log_orders_90"),
        _log1p_pos(F.col("orders_180")).alias("log_orders_180"),
        _log1p_pos(F.coalesce(F.col("spent_180"), F.lit(0))).alias("log_spent_180"),
        _log1p_pos(tenure).alias("log_tenure"),
        _log1p_pos(gap).alias("log_gap"),
    )


def train_churn_model(labelled: DataFrame):
    """Standardised logistic regression on the churn features; ``labelled`` has ``churned``."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(labelled.withColumn("label", F.col("churned").cast("double")))


def score_churn(model, people: DataFrame) -> DataFrame:
    scored = model.transform(people)
    return scored.select("customer_key", "churned",
                         vector_to_array("probability")[1].alias("churn_probability"))


def rfm_clusters(rfm_mart: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """K-means segments on standardised log recency, frequency and spend.

    Clusters are numbered 1..k by ascending mean spend so labels are stable
    and readable; the per-cluster table has k rows.
    """
    feats = rfm_mart.select(
        "customer_key", "recency_days", "total_orders", "total_spent",
        _log1p_pos(F.coalesce(F.col("recency_days"), F.lit(0))).alias("r"),
        _log1p_pos(F.col("total_orders")).alias("f"),
        _log1p_pos(F.col("total_spent")).alias("m"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster_id", k=k, seed=seed),
    ])
    assigned = pipeline.fit(feats).transform(feats)
    profile = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_customers"),
        F.avg(F.col("recency_days").cast("double")).alias("cluster_avg_recency_days"),
        F.avg(F.col("total_orders").cast("double")).alias("cluster_avg_orders"),
        F.avg(F.col("total_spent").cast("double")).alias("cluster_avg_spent"))
    # One row per cluster (k rows): a whole-table window here is over k rows only.
    profile = profile.withColumn("cluster", F.row_number().over(
        Window.orderBy(F.col("cluster_avg_spent").asc(), F.col("cluster_id").asc())).cast("int"))
    return assigned.join(F.broadcast(profile), "cluster_id").select(
        "customer_key", "recency_days", "total_orders", "total_spent", "cluster", "cluster_customers",
        "cluster_avg_recency_days", "cluster_avg_orders", "cluster_avg_spent")
