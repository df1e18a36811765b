"""Cross-fitted linear discriminant analysis (LDA) from a single aggregation.

The sufficient statistics are per-class counts, sums and sums of products. They are additive
across folds, so one pass over the data trains each fold's model on all the other folds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Round features to six decimal places and sum them as exact decimals, so that the fit is
# independent of row order and partitioning.
_FEATURE_TYPE = "decimal(13,6)"
_RIDGE = 0.01


def predict_out_of_fold(
    df: DataFrame,
    features: Sequence[str],
    label_column: str,
    num_classes: int,
    fold_column: str,
    num_folds: int,
) -> DataFrame:
    """Add each row's ``predicted`` class, and the probability of that class as ``confidence``.

    Labels and folds are zero-based, and unknown labels are null. Each fold is predicted by a
    model trained only on the other folds. Features must not be null.
    """
    terms = ["1", *(f"cast({name} AS {_FEATURE_TYPE})" for name in features)]
    product_sums_sql = ", ".join(
        f"sum({a} * {b})" for i, a in enumerate(terms) for b in terms[i:]
    )
    sums = F.expr(f"cast(array({product_sums_sql}) AS array<double>)")
    moments = np.zeros((num_folds, num_classes, len(terms), len(terms)))
    upper_triangle = np.triu_indices(len(terms))
    for fold, label, values in (
        df.dropna(subset=label_column)
        .groupBy(fold_column, label_column)
        .agg(sums)
        .collect()
    ):
        moments[fold, label][upper_triangle] = moments[fold, label].T[
            upper_triangle
        ] = values

    models = [
        _fit(np.delete(moments, held_out, axis=0).sum(axis=0))
        for held_out in range(num_folds)
    ]
    inputs = ["1", *features]
    scores_sql = ", ".join(
        " + ".join(f"_model[{label}][{i}] * {name}" for i, name in enumerate(inputs))
        for label in range(num_classes)
    )
    softmax_denominator = " + ".join(
        f"exp(_scores[{label}] - array_max(_scores))" for label in range(num_classes)
    )
    return (
        df.withColumn(
            "_model", F.get(F.expr(_array_literal(np.array(models))), fold_column)
        )
        .withColumn("_scores", F.expr(f"array({scores_sql})"))
        .withColumn(
            "predicted", F.expr("int(array_position(_scores, array_max(_scores)) - 1)")
        )
        .withColumn("confidence", F.expr(f"1 / ({softmax_denominator})"))
        .drop("_model", "_scores")
    )


def _fit(moments: np.ndarray) -> np.ndarray:
    """Fit an LDA model and return one row per class: the intercept, then the feature weights."""
    counts, sums = moments[:, 0, 0], moments[:, 0, 1:]
    total = max(counts.sum(), 1)
    means = np.where(
        counts[:, None] > 0, sums / counts.clip(min=1)[:, None], sums.sum(0) / total
    )
    covariance = (moments[:, 1:, 1:].sum(axis=0) - means.T @ sums) / total
    covariance += np.diag(_RIDGE * covariance.diagonal() + 1e-6)
    weights = np.linalg.solve(covariance, means.T).T
    intercepts = np.log(counts + 1) - (means * weights).sum(axis=1) / 2
    return np.column_stack([intercepts, weights])


def _array_literal(values: np.ndarray) -> str:
    if values.ndim == 0:
        return f"{float(values)!r}D"
    return "array(" + ", ".join(map(_array_literal, values)) + ")"
