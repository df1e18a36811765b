"""K-means clustering of products by price behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.operators.series import get_daily_closes, with_ratios
from pricehouse.session import run_concurrently
from pricehouse.sources.storage import materialize
from pricehouse.sources.tables import read_table

_FEATURES = ("log_level", "typical_move", "change_share")
# k-means can converge to a poor local optimum, so fit several seeds and keep the best model.
_SEEDS = (1, 2, 3)
# A standard deviation below this is floating-point noise on a constant feature.
_MIN_SPREAD = 1e-12


def compute_price_features(products: DataFrame, min_closes: int) -> DataFrame:
    """Compute mean log price, median absolute log return and price change frequency per product.

    Products with fewer than ``min_closes`` closes are excluded.
    """
    abs_log_return = F.abs(F.ln("ratio"))
    return (
        with_ratios(get_daily_closes(products))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("closes"),
            F.avg(F.ln("price_usd")).alias("log_level"),
            F.median(abs_log_return).alias("typical_move"),
            F.avg(F.signum(abs_log_return)).alias("change_share"),
        )
        .filter(F.col("closes") >= min_closes)
    )


def segment_products(
    spark: SparkSession, data_dir: str, *, segments: int = 6, min_closes: int = 10
) -> DataFrame:
    """Cluster products by price level, median absolute log return and price change frequency.

    The three features are standardised so that they have equal weight in k-means.
    """
    moments = {name: F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURES}
    features = compute_price_features(
        read_table(spark, data_dir, "products"), min_closes
    )
    features, metrics = materialize(features, "behaviour", **moments)

    # Skip constant features, which do not affect distances.
    standardised = [
        (F.col(name) - metrics[name][0]) / metrics[name][1]
        for name in _FEATURES
        if metrics["rows"] and metrics[name][1] > _MIN_SPREAD
    ]
    if standardised:
        feature_vector = array_to_vector(F.array(*standardised))
        dataset = features.withColumn("features", feature_vector)
        kmeans = KMeans(k=segments, predictionCol="segment", maxIter=30, tol=0.03)
        estimators = (kmeans.copy({kmeans.seed: seed}) for seed in _SEEDS)
        models = run_concurrently(
            spark, *(partial(estimator.fit, dataset) for estimator in estimators)
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            dataset
        )
    else:
        clustered = features.withColumn("segment", F.lit(0))
    return clustered.selectExpr(
        "product_id",
        "exp(log_level) AS price_level",
        "typical_move",
        "change_share",
        "segment",
    )
