"""Burger price prediction from costs and ageing rate, used to impute missing prices and validate known ones."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from viatico.models.features import (
    N_FOLDS,
    RIDGE_PENALTY,
    inverse_log_transform,
    assign_fold,
    linear_score,
    log_transform,
    centred_log_features,
    pool_moments,
)
from viatico.operators.moments import Moments, group_moments
from viatico.schemas import COST_COLUMNS, PRICE_COLUMN, AGEING_RATE_COLUMN


def impute_prices(warehouse: DataFrame) -> DataFrame:
    """Return each country's price, ``predicted_usd``, ``filled_usd`` and an ``imputed`` flag.

    ``filled_usd`` is the known price, falling back to the prediction. The model is a ridge regression in log space.
    Predictions are out-of-fold, so no country is scored by a model trained on its price.
    """
    features = centred_log_features(warehouse, [*COST_COLUMNS, AGEING_RATE_COLUMN])
    price = col(PRICE_COLUMN)
    target = log_transform(PRICE_COLUMN)
    moments = group_moments(
        warehouse.filter(target.isNotNull()), assign_fold(), [*features, target]
    )
    train_moments = [
        pool_moments(stats for fold, stats in moments.items() if fold != held_out_fold)
        for held_out_fold in range(N_FOLDS)
    ]
    if all(train_moments):
        prediction = inverse_log_transform(
            linear_score(features, [_fit_ridge(stats) for stats in train_moments])
        )
    else:
        prediction = lit(None).cast("double")
    return warehouse.select(
        "pais", PRICE_COLUMN, prediction.alias("predicted_usd")
    ).withColumns(
        {"filled_usd": coalesce(price, "predicted_usd"), "imputed": price.isNull()}
    )


def held_out_error(imputed: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute error of ``impute_prices`` over the countries with a known price."""
    error = F.abs(col("predicted_usd") - col(PRICE_COLUMN))
    return (
        imputed.agg(
            count(error).alias("n_countries"), avg(error).alias("mean_error_usd")
        )
        .first()
        .asDict()
    )


def _fit_ridge(moments: Moments) -> np.ndarray:
    """Return the ridge regression intercept and coefficients, treating the last variable as the target."""
    scatter, mean = moments.scatter, moments.mean
    coefs = np.linalg.solve(
        scatter[:-1, :-1] + RIDGE_PENALTY * np.eye(len(mean) - 1), scatter[:-1, -1]
    )
    return np.append(mean[-1] - coefs @ mean[:-1], coefs)
