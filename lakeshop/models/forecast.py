"""Monthly revenue forecast: a linear trend with a month-of-year effect fitted on the
monthly series with Spark ML, evaluated on the last months held out.

The monthly series has one row per calendar month, so the fit runs on a tiny table; the
expensive part, building the series from the purchases, is the distributed monthly
aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.functions.numeric import round2


def _indexed(monthly: DataFrame) -> DataFrame:
    first = F.to_date(F.concat(F.col("annee_mois"), F.lit("-01")))
    return monthly.select(
        "annee_mois", F.col("revenu_total").cast("double").alias("label"),
        (F.year(first) * 12 + F.month(first) - 1).alias("_t"),
        (F.month(first) - 1).cast("double").alias("_moy"),
    )


def _pipeline(seasonal: bool) -> Pipeline:
    stages = []
    inputs = ["_t"]
    if seasonal:
        stages.append(OneHotEncoder(inputCols=["_moy"], outputCols=["_moy_vec"], dropLast=True, handleInvalid="keep"))
        inputs.append("_moy_vec")
    stages += [VectorAssembler(inputCols=inputs, outputCol="features"),
               LinearRegression(featuresCol="features", labelCol="label", regParam=0.1)]
    return Pipeline(stages=stages)


def forecast_revenue(monthly: DataFrame, horizon: int = 3, holdout: int = 3) -> DataFrame:
    """Forecast ``horizon`` months after the last observed month.

    The month-of-year effect is used only when the series covers two full years. The
    model is first fitted without the last ``holdout`` months to report its mean
    absolute percentage error on them, then refitted on the whole series.
    """
    series = _indexed(monthly).cache()
    n_months = series.count()
    seasonal = n_months >= 24
    last_t = series.agg(F.max("_t")).first()[0]
    mape = None
    if n_months > holdout + 2:
        train = series.filter(F.col("_t") <= last_t - holdout)
        test = series.filter(F.col("_t") > last_t - holdout)
        fitted = _pipeline(seasonal).fit(train).transform(test)
        mape = fitted.agg(F.avg(F.abs(F.col("prediction") - F.col("label")) / F.col("label"))).first()[0]
    model = _pipeline(seasonal).fit(series)
    future = series.sparkSession.range(1, horizon + 1).select(
        (F.lit(last_t) + F.col("id")).alias("_t")
    ).select(
        "_t", F.pmod(F.col("_t"), F.lit(12)).cast("double").alias("_moy"),
        F.format_string("%04d-%02d", (F.col("_t") / 12).cast("int"), F.pmod(F.col("_t"), F.lit(12)) + 1)
        .alias("annee_mois"),
    )
    predicted = model.transform(future)
    series.unpersist()
    return predicted.select(
        "annee_mois",
        round2(F.greatest(F.col("prediction"), F.lit(0.0))).alias("revenu_prevu"),
        F.lit(None if mape is None else float(mape)).cast("double").alias("holdout_mape"),
    )
