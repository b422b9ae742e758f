"""Regression of lodging cost on burger price and ageing rate, to test burger price as a cost-of-living proxy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, try_divide, when

from viatico.functions.statistics import has_multiple_values
from viatico.operators.columns import filter_not_null
from viatico.schemas import PRICE_COLUMN, AGEING_RATE_COLUMN

LODGING_COLUMN = "costo_promedio_hospedaje"

# Relative tolerances below which the determinant and the residual variance, respectively, count as rounding error.
_COLLINEARITY_TOLERANCE = 1e-11
_PERFECT_FIT_TOLERANCE = 1e-13


def lodging_regression(warehouse: DataFrame, min_countries: int = 10) -> DataFrame:
    """Fit a least-squares regression of average lodging cost on price and ageing rate for each continent.

    A single aggregation computes the covariances for all continents, and the two normal equations are solved in
    closed form. Coefficients and fit metrics are null where the predictors are constant or collinear.
    """
    covariances = {
        "pp": (PRICE_COLUMN, PRICE_COLUMN),
        "pr": (PRICE_COLUMN, AGEING_RATE_COLUMN),
        "rr": (AGEING_RATE_COLUMN, AGEING_RATE_COLUMN),
        "pl": (PRICE_COLUMN, LODGING_COLUMN),
        "rl": (AGEING_RATE_COLUMN, LODGING_COLUMN),
        "ll": (LODGING_COLUMN, LODGING_COLUMN),
    }
    moments = (
        filter_not_null(
            warehouse, ["continente", LODGING_COLUMN, PRICE_COLUMN, AGEING_RATE_COLUMN]
        )
        .groupBy("continente")
        .agg(
            count("*").alias("n_countries"),
            (
                has_multiple_values(PRICE_COLUMN)
                & has_multiple_values(AGEING_RATE_COLUMN)
            ).alias("inputs_vary"),
            has_multiple_values(LODGING_COLUMN).alias("lodging_varies"),
            *(
                avg(name).alias(name)
                for name in (PRICE_COLUMN, AGEING_RATE_COLUMN, LODGING_COLUMN)
            ),
            *(covar_pop(*pair).alias(name) for name, pair in covariances.items()),
        )
        .filter(col("n_countries") >= min_countries)
    )
    pp, pr, rr, pl, rl, ll = map(col, covariances)
    determinant = pp * rr - pr * pr
    determinant = when(
        col("inputs_vary") & (determinant > _COLLINEARITY_TOLERANCE * pp * rr),
        determinant,
    )
    fitted = moments.withColumns(
        {
            "price_coef": (pl * rr - rl * pr) / determinant,
            "ageing_coef": (rl * pp - pl * pr) / determinant,
        }
    )
    price_coef = col("price_coef")
    ageing_coef = col("ageing_coef")
    residual_var = ll - price_coef * pl - ageing_coef * rl
    residual_var = when(residual_var <= _PERFECT_FIT_TOLERANCE * ll, 0.0).otherwise(
        residual_var
    )
    return fitted.select(
        "continente",
        "n_countries",
        (
            col(LODGING_COLUMN)
            - price_coef * col(PRICE_COLUMN)
            - ageing_coef * col(AGEING_RATE_COLUMN)
        ).alias("intercept"),
        price_coef,
        ageing_coef,
        sqrt(residual_var).alias("rmse"),
        when(col("lodging_varies"), 1 - try_divide(residual_var, ll)).alias("r2"),
    )
