"""Feature engineering, fold assignment and scoring helpers shared by the cross-validated models."""

import sys
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    expm1,
    least,
    lit,
    log1p,
    pmod,
    signum,
    when,
    xxhash64,
)

from viatico.operators.moments import Moments

N_FOLDS = 5

# Added to the diagonal of a scatter matrix to keep it invertible when features are constant or collinear.
RIDGE_PENALTY = 0.1

# Fitted values are rounded so that results do not depend on floating-point summation order across tasks.
_DECIMAL_PLACES = 7


def assign_fold() -> Column:
    """Assign each country a fold by hashing its name. It is scored by the model trained on the other folds."""
    return pmod(xxhash64("pais"), lit(N_FOLDS)).cast("int")


def log_transform(name: str) -> Column:
    """Apply a signed ``log1p`` transform, since costs vary multiplicatively. Defined for all finite values."""
    return when(F.abs(name) < float("inf"), signum(name) * log1p(F.abs(name)))


def inverse_log_transform(log_value: Column) -> Column:
    """Invert ``log_transform``, clamping the magnitude to the largest finite double on overflow."""
    return signum(log_value) * least(expm1(F.abs(log_value)), lit(sys.float_info.max))


def centred_log_features(warehouse: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Log-transform and mean-centre the columns. Missing values are imputed with the mean."""
    log_cols = [log_transform(name) for name in columns]
    means = warehouse.agg(*map(avg, log_cols)).first()
    return [
        coalesce(log_col - round(mean or 0.0, _DECIMAL_PLACES), lit(0.0))
        for log_col, mean in zip(log_cols, means)
    ]


def pool_moments(moments: Iterable[Moments]) -> Moments | None:
    """Combine the moments of several groups, or return ``None`` if there are no groups."""
    groups = list(moments)
    return reduce(add, groups) if groups else None


def linear_score(
    features: Sequence[Column], weights_by_fold: Sequence[np.ndarray]
) -> Column:
    """Compute the intercept plus the weighted sum of the features, using the weights for each country's fold."""
    weights_by_term = np.round(np.transpose(weights_by_fold), _DECIMAL_PLACES).tolist()
    fold = assign_fold()
    return reduce(
        add,
        (
            lit(weights)[fold] * term
            for weights, term in zip(weights_by_term, [lit(1.0), *features])
        ),
    )
