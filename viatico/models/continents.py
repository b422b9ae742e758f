"""Continent classification for countries whose source documents have a missing or malformed continent."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
)

from viatico.models.features import (
    N_FOLDS,
    RIDGE_PENALTY,
    assign_fold,
    linear_score,
    centred_log_features,
    pool_moments,
)
from viatico.operators.moments import Moments, group_moments
from viatico.schemas import COST_COLUMNS, PRICE_COLUMN, AGEING_RATE_COLUMN

# Canonical spellings of the continents in the cost documents.
CONTINENTS = ("Europa", "África", "América", "Asia")


def classify_continent(warehouse: DataFrame) -> DataFrame:
    """Return each country's continent, whether it is a valid label (``labelled``), and the ``predicted`` continent.

    Uses linear discriminant analysis on the log-transformed costs, price and ageing rate.
    Predictions are out-of-fold, so no country is scored by a model trained on its label.
    """
    features = centred_log_features(
        warehouse, [*COST_COLUMNS, PRICE_COLUMN, AGEING_RATE_COLUMN]
    )
    labels = lit(list(CONTINENTS))
    label_idx = array_position(labels, col("continente")) - 1
    is_labelled = coalesce(label_idx >= 0, lit(False))
    moments = group_moments(
        warehouse.filter(is_labelled), label_idx * N_FOLDS + assign_fold(), features
    )
    train_moments = [_training_moments(moments, fold) for fold in range(N_FOLDS)]
    if all(any(class_moments) for class_moments in train_moments):
        weights = zip(
            *(
                _fit_discriminants(class_moments, len(features))
                for class_moments in train_moments
            )
        )
        scores = array(
            *(linear_score(features, weights_by_fold) for weights_by_fold in weights)
        )
        prediction = labels[array_position(scores, array_max(scores)) - 1]
    else:
        prediction = lit(None).cast("string")
    return warehouse.select(
        "pais",
        "continente",
        is_labelled.alias("labelled"),
        prediction.alias("predicted"),
    )


def held_out_accuracy(classified: DataFrame) -> dict[str, float | None]:
    """Compute the accuracy of ``classify_continent`` on the labelled countries."""
    is_correct = (col("predicted") == col("continente")).cast("int")
    metrics = [
        count(is_correct).alias("n_countries"),
        avg(is_correct).alias("accuracy"),
    ]
    return classified.filter("labelled").agg(*metrics).first().asDict()


def _training_moments(
    moments: dict[int, Moments], held_out_fold: int
) -> list[Moments | None]:
    """Pool each continent's moments over all folds except ``held_out_fold``."""
    return [
        pool_moments(
            stats
            for group, stats in moments.items()
            if group // N_FOLDS == label_idx and group % N_FOLDS != held_out_fold
        )
        for label_idx in range(len(CONTINENTS))
    ]


def _fit_discriminants(
    class_moments: list[Moments | None], n_features: int
) -> list[np.ndarray]:
    """Fit each class's intercept and coefficients. A class with no training examples is never predicted."""
    observed = [moments for moments in class_moments if moments]
    covariance = (
        sum(moments.scatter for moments in observed)
        + RIDGE_PENALTY * np.eye(n_features)
    ) / pool_moments(observed).count

    def compute_weights(moments: Moments | None) -> np.ndarray:
        if moments is None:
            return np.append(-np.inf, np.zeros(n_features))
        coefs = np.linalg.solve(covariance, moments.mean)
        return np.append(np.log(moments.count) - coefs @ moments.mean / 2, coefs)

    return [compute_weights(moments) for moments in class_moments]
