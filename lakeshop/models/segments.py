"""Client segmentation with k-means on recency, frequency and spend (Spark ML)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.functions.dates import as_of_literal
from lakeshop.functions.numeric import floor_days
from lakeshop.session import shared_dir

FEATURES = ("recency_days", "frequency", "monetary")


def rfm_features(summary: DataFrame, as_of=None) -> DataFrame:
    """Per buying client: days since the last purchase, purchase count and total spend,
    plus their log-scaled versions (spend and counts are heavily skewed)."""
    base = summary.filter((F.col("nb_achats") > 0) & F.col("dernier_achat").isNotNull()).select(
        "id_client",
        floor_days(F.col("dernier_achat"), as_of_literal(as_of)).alias("recency_days"),
        F.col("nb_achats").cast("bigint").alias("frequency"),
        F.col("montant_total").alias("monetary"),
    )
    return base.select(
        "*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_log_{c}") for c in FEATURES]
    )


def segment_clients(summary: DataFrame, k: int = 4, seed: int = 42, as_of=None) -> DataFrame:
    """Assign every buying client to one of ``k`` k-means segments.

    Features are log-scaled and standardised so no single one dominates the distance.
    Segments are numbered by the mean spend of their members (0 = lowest), so the
    numbering is stable across runs. Returns the client's features, ``segment`` and the
    distance to its centre.
    """
    shared_dir(summary.sparkSession)
    # Training iterates over the features many times: materialise them once.
    data = rfm_features(summary, as_of).checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=[f"_log_{c}" for c in FEATURES], outputCol="_raw").transform(data)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster", maxIter=50).fit(scaled)
    assigned = model.transform(scaled)
    centres = model.clusterCenters()
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    vec = F.col("features")
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(vec)
    own = F.element_at(centre_col, F.col("_cluster") + 1)
    dist = F.sqrt(sum(((F.element_at(arr, i + 1) - F.element_at(own, i + 1)) ** 2 for i in range(len(FEATURES))),
                      F.lit(0.0)))
    with_dist = assigned.withColumn("distance", dist)
    order = with_dist.groupBy("_cluster").agg(F.avg("monetary").alias("_spend"))
    from pyspark.sql import Window

    order = order.withColumn("segment", (F.row_number().over(Window.orderBy("_spend", "_cluster")) - 1).cast("int"))
    return with_dist.join(order.select("_cluster", "segment"), "_cluster").select(
        "id_client", *FEATURES, "segment", "distance"
    )
