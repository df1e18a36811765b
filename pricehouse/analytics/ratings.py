"""Rating transition statistics and rating prediction for unrated products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricehouse.defaults import RATINGS
from pricehouse.functions.money import is_positive
from pricehouse.operators.cleaning import fill_missing_text
from pricehouse.operators.discriminant import predict_out_of_fold
from pricehouse.operators.grouping import greatest_per
from pricehouse.operators.joins import lookup_join
from pricehouse.operators.series import (
    date_ordered_window,
    get_daily_closes,
    with_ratios,
)
from pricehouse.sources.storage import materialize
from pricehouse.sources.tables import read_table
from pricehouse.sources.warehouse import Batch, Warehouse

PREDICTED_RATINGS = "predicted_ratings"

# Cap on the absolute log return; anything larger indicates a bad quote rather than volatility.
_MAX_MOVE = 0.3
# Epsilon that avoids log(0) for products whose price never changes.
_MIN_MOVE = 1e-4
_NUMERIC_FEATURES = ("typical_move", "mean_move", "change_share", "log_volume")


def _encode_rating() -> Column:
    """Encode the rating as an ordinal from 0 (best) to 3, or null if it is not recognised."""
    position = F.array_position(F.lit(list(RATINGS)), F.col("rating"))
    return F.when(position > 0, position.cast("int") - 1)


def _decode_rating(grade_col: str) -> Column:
    return F.get(F.lit(list(RATINGS)), grade_col)


def _deterministic_mean(value: Column) -> Column:
    """Compute the mean in decimal arithmetic so the result is independent of row order."""
    return F.avg(value.try_cast("decimal(18,9)")).cast("double")


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating transitions between each product's consecutive rated days."""
    keys = ["product_id", "price_date"]
    ratings = read_table(spark, data_dir, "extras").withColumn(
        "grade", _encode_rating()
    )
    daily_ratings = greatest_per(
        ratings.dropna(subset=[*keys, "grade"]), keys, ["loaded_at", "grade"]
    )
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_rating"))
    return (
        daily_ratings.withColumn(
            "next_grade", F.lead("grade").over(date_ordered_window())
        )
        .filter("next_grade IS NOT NULL")
        .groupBy("product_id", "grade", "next_grade")
        .count()
        .groupBy(
            _decode_rating("grade").alias("from_rating"),
            _decode_rating("next_grade").alias("to_rating"),
        )
        .agg(
            F.sum("count").alias("transition_count"),
            F.count("*").alias("product_count"),
        )
        .withColumn("share", F.col("transition_count") / outgoing_total)
    )


def _build_rating_features(products: DataFrame, extras: DataFrame) -> DataFrame:
    """Build volatility and volume features for each product present in both feeds.

    Each row also includes the product's latest grade and category.
    """
    scaled_return = F.least(F.abs(F.ln("ratio")), F.lit(_MAX_MOVE)) / F.sqrt(
        "days_apart"
    )
    price_features = (
        with_ratios(get_daily_closes(products))
        .select("product_id", scaled_return.alias("move"))
        .groupBy("product_id")
        .agg(
            F.ln(F.median("move") + _MIN_MOVE).alias("typical_move"),
            F.ln(_deterministic_mean(F.col("move")) + _MIN_MOVE).alias("mean_move"),
            F.avg(F.signum("move")).alias("change_share"),
        )
    )
    has_label = F.isnotnull("price_date") & F.isnotnull("grade")
    trading_stats = (
        extras.withColumn("grade", _encode_rating())
        .groupBy("product_id")
        .agg(
            F.max(
                F.when(has_label, F.struct("price_date", "loaded_at", "grade"))
            ).alias("latest"),
            _deterministic_mean(F.when(is_positive("volume"), F.ln("volume"))).alias(
                "log_volume"
            ),
        )
    )
    categories = greatest_per(products, ["product_id"], ["loaded_at", "category"])
    joined = fill_missing_text(trading_stats.join(categories, "product_id")).join(
        price_features, "product_id", "left"
    )
    return joined.select("product_id", "category", "latest.grade", *_NUMERIC_FEATURES)


def predict_missing_ratings(
    spark: SparkSession, data_dir: str, *, folds: int = 10, target: str | None = None
) -> DataFrame:
    """Predict a rating for every product from its volatility, volume and category.

    Products are split into folds by id, and each fold is predicted by a model trained on the
    others to prevent label leakage. Reports the held-out accuracy.
    """
    products, extras = (
        read_table(spark, data_dir, name) for name in ("products", "extras")
    )
    mean_exprs = {name: _deterministic_mean(F.col(name)) for name in _NUMERIC_FEATURES}
    features, metrics = materialize(
        _build_rating_features(products, extras), "rating-inputs", **mean_exprs
    )
    features = features.fillna(
        {name: metrics[name] or 0.0 for name in _NUMERIC_FEATURES}
    )

    # Encode each category by its products' mean volatility, which cannot leak the label.
    category_stats = features.groupBy("category").agg(
        mean_exprs["mean_move"].alias("category_move")
    )
    dataset = lookup_join(features, category_stats, ["category"]).withColumn(
        "fold", F.pmod(F.xxhash64("product_id"), F.lit(folds)).cast("int")
    )
    feature_cols = [*_NUMERIC_FEATURES, "category_move"]
    predictions = predict_out_of_fold(
        dataset, feature_cols, "grade", len(RATINGS), "fold", folds
    ).select(
        "product_id",
        _decode_rating("grade").alias("known_rating"),
        _decode_rating("predicted").alias("predicted_rating"),
        "confidence",
    )

    def write_predictions(batch: Batch) -> None:
        accuracy = F.expr("avg(int(known_rating = predicted_rating))")
        scores = batch.replace(PREDICTED_RATINGS, predictions, accuracy=accuracy)
        batch.report(held_out_accuracy=scores["accuracy"])

    return Warehouse(spark, target).apply(write_predictions).table(PREDICTED_RATINGS)
