"""Regress seat occupancy on new cases in the origin and destination states and on vaccinations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.eras import ERAS
from skymart.functions.measures import all_of
from skymart.operators.least_squares import LeastSquares
from skymart.operators.mart import MartInputs, distinct_mart

# Maps each coefficient name to the mart column that is log-transformed to form its regressor.
REGRESSORS = {
    "origin_cases": "originstatenewcases",
    "dest_cases": "deststatenewcases",
    "vaccines": "originstatevaccadmin",
}
MIN_OBSERVATIONS = 20

_TARGET = "occupancy_ratio"
_REGRESSION = LeastSquares(list(REGRESSORS), _TARGET)


def occupancy_case_regression(mart: DataFrame) -> DataFrame:
    """Fit an OLS regression per carrier on the deduplicated ``mart``, plus a pooled fit with a null carrier.

    Each regressor is ln(1 + value), with null or negative values treated as 0. Fitting on covariances eliminates
    the intercept term and keeps the system well conditioned. Results are null when the solution is not unique or
    occupancy is constant.
    """
    variables = [*REGRESSORS, _TARGET]
    moments = (
        mart.where(F.col("year").isin(*ERAS.affected))
        .withColumns(
            {
                name: F.log1p(F.greatest(source_col, F.lit(0)))
                for name, source_col in REGRESSORS.items()
            }
        )
        .rollup("op_unique_carrier")
        .agg(
            F.count("*").alias("observations"),
            all_of(F.min(name) < F.max(name) for name in variables).alias("all_vary"),
            F.var_pop(_TARGET).alias("variance"),
            *[F.avg(name).alias(name) for name in variables],
            *_REGRESSION.cross_products(F.covar_pop),
        )
        .where(F.col("observations") >= MIN_OBSERVATIONS)
    )
    results = {
        "intercept": F.col(_TARGET) - _REGRESSION.prediction(),
        **{name: _REGRESSION.coefficient(name) for name in REGRESSORS},
        "r_squared": 1 - F.try_divide(_REGRESSION.residual_product(), "variance"),
    }
    is_valid_fit = F.col("all_vary") & _REGRESSION.is_unique()
    return _REGRESSION.solve(moments).select(
        "op_unique_carrier",
        "observations",
        *[F.when(is_valid_fit, value).alias(name) for name, value in results.items()],
    )


def occupancy_case_regression_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-carrier regressions of the mart's seat occupancy on new cases and vaccinations."""
    return occupancy_case_regression(distinct_mart(MartInputs.read(spark, data_dir)))
