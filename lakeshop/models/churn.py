"""Churn propensity: the chance that a client makes no purchase in the next 90 days.

Training uses the history itself: features are computed as of ``as_of - horizon`` from
the purchases before that date, and the label says whether the client then bought in
the following ``horizon`` days. The fitted logistic regression scores every client with
features computed as of ``as_of``. A held-out share of the training clients measures
the model (area under the ROC curve).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.functions.dates import as_of_literal
from lakeshop.functions.numeric import floor_days
from lakeshop.session import shared_dir

FEATURES = ("recency_days", "frequency", "log_monetary", "tenure_days", "distinct_products", "active_months")


def features_at(clients: DataFrame, purchases: DataFrame, cutoff) -> DataFrame:
    """Per client with a purchase before ``cutoff`` (a timestamp column): behaviour
    features computed from those purchases only."""
    before = purchases.filter(F.col("date_achat").isNotNull() & (F.col("date_achat") < cutoff))
    per_client = before.groupBy("id_client").agg(
        F.max("date_achat").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("montant").alias("_spend"),
        F.count_distinct("produit").alias("distinct_products"),
        F.count_distinct(F.date_trunc("month", "date_achat")).alias("active_months"),
    )
    regs = clients.select("id_client", "date_inscription")
    return per_client.join(regs, "id_client").select(
        "id_client",
        floor_days(F.col("_last"), cutoff).cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.log1p(F.greatest(F.col("_spend"), F.lit(0.0))).alias("log_monetary"),
        F.coalesce(floor_days(F.col("date_inscription"), cutoff), F.lit(0)).cast("double").alias("tenure_days"),
        F.col("distinct_products").cast("double").alias("distinct_products"),
        F.col("active_months").cast("double").alias("active_months"),
    )


def churn_scores(clients: DataFrame, purchases: DataFrame, as_of=None, horizon_days: int = 90,
                 test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Score every buying client with the probability of no purchase in the next
    ``horizon_days``; also returns the held-out AUC of the model on every row."""
    now = as_of_literal(as_of)
    cutoff = now - F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    train_x = features_at(clients, purchases, cutoff)
    bought_after = purchases.filter(
        F.col("date_achat").isNotNull() & (F.col("date_achat") >= cutoff) & (F.col("date_achat") < now)
    ).select("id_client").distinct().withColumn("_bought", F.lit(1))
    labelled = train_x.join(bought_after, "id_client", "left").withColumn(
        "label", F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0)
    ).drop("_bought")
    shared_dir(clients.sparkSession)
    # Training iterates over the labelled set many times: materialise it once.
    labelled = labelled.checkpoint(eager=True)
    split = F.xxhash64(F.col("id_client"), F.lit(seed)).bitwiseAND(F.lit(1023)) < F.lit(int(1024 * test_fraction))
    train, test = labelled.filter(~split), labelled.filter(split)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test)
    )
    scored = model.transform(features_at(clients, purchases, now).checkpoint(eager=True))
    return scored.select(
        "id_client", *FEATURES,
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
        F.lit(float(auc)).alias("holdout_auc"),
    )
