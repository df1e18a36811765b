"""Trading volume predictions for imputing missing values instead of filling them with zero."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.functions.money import is_positive
from pricehouse.operators.quantiles import with_narrowed
from pricehouse.sources.storage import materialize
from pricehouse.sources.tables import read_table
from pricehouse.sources.warehouse import Batch, Warehouse

PREDICTED_VOLUMES = "predicted_volumes"

# Prior weight of the global median, in days of a product's own observations.
_PRIOR_DAYS = 0.25


def predict_trading_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_start: date,
    target: str | None = None,
) -> DataFrame:
    """Predict the volume for each product-day that has no volume or is in the holdout set.

    Each estimate uses the product's median log volume before ``holdout_start``, which is robust
    to outliers. It is shrunk toward the global median for products with few observations, and
    falls back to that median for unseen products. Reports the holdout mean absolute log error
    for both the model and a constant baseline.
    """
    keys = ["product_id", "price_date"]
    valid_volume = F.when(is_positive("volume"), F.struct("loaded_at", "volume"))
    daily_volumes = (
        read_table(spark, data_dir, "extras")
        .dropna(subset=keys)
        .groupBy(keys)
        .agg(F.max(valid_volume)["volume"].alias("actual_volume"))
    )
    daily_volumes, _ = materialize(daily_volumes, "volumes")
    is_training = F.isnotnull("actual_volume") & (F.col("price_date") < holdout_start)
    training = daily_volumes.filter(is_training)

    median_df = with_narrowed(training, [], "actual_volume", "middle").agg(
        F.median("middle")
    )
    global_log_median = math.log(median_df.first()[0] or 1.0)
    weight = F.count("*") / (F.count("*") + _PRIOR_DAYS)
    log_estimate = (
        weight * F.median(F.ln("actual_volume")) + (1 - weight) * global_log_median
    )
    product_estimates = training.groupBy("product_id").agg(log_estimate.alias("level"))
    predictions = (
        daily_volumes.filter(~is_training)
        .join(product_estimates, "product_id", "left")
        .select(
            *keys,
            F.expr("if(actual_volume IS NULL, 'missing', 'holdout')").alias("kind"),
            "actual_volume",
            F.exp(F.coalesce("level", F.lit(global_log_median))).alias(
                "predicted_volume"
            ),
        )
    )

    def log_mae(log_prediction: Column | float) -> Column:
        return F.avg(F.abs(F.ln("actual_volume") - log_prediction))

    error_exprs = {
        "holdout_error": log_mae(F.ln("predicted_volume")),
        "constant_error": log_mae(global_log_median),
    }

    def write_predictions(batch: Batch) -> None:
        scores = batch.replace(PREDICTED_VOLUMES, predictions, **error_exprs)
        batch.report(**{name: scores[name] for name in error_exprs})

    return Warehouse(spark, target).apply(write_predictions).table(PREDICTED_VOLUMES)
