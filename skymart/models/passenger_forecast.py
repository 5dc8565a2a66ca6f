"""One-month-ahead passenger forecasts per carrier and origin state, backtested over one year."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from skymart.eras import ERAS
from skymart.functions.dates import month_index, month_of, year_of
from skymart.functions.measures import null_to_zero, safe_divide, total
from skymart.models.quality import EvaluationResult, sum_absolute_errors, report_quality
from skymart.operators.calendar import fill_gaps
from skymart.operators.epidemic import deduplicate_state_days
from skymart.operators.least_squares import LeastSquares
from skymart.operators.traffic import aggregate_monthly_passengers
from skymart.sources.tables import read_tables, write_table
from skymart.workspace import checkpoint, checkpoint_and_measure, new_temp_path

SERIES_KEY = ("unique_carrier", "origin_state_abr")
TEST_YEAR = 2021
# Exponential decay factor: each training month's weight relative to the following month.
FIT_DECAY = 0.7
SHARE_MONTHS = (1, 3, 12)

_REGRESSION = LeastSquares(
    [*[f"guess_{months}" for months in SHARE_MONTHS], "epidemic_drag"], "actual"
)


def forecast_passengers(
    segments: DataFrame,
    epidemic: DataFrame,
    year: int = TEST_YEAR,
    decay: float = FIT_DECAY,
) -> DataFrame:
    """Return a ``forecast`` for each month of ``year`` and each series with passengers in the prior 12 months.

    Individual series are noisy, while the overall market changes quickly during a recovery. Each base estimate
    therefore multiplies the series' market share over the last 1, 3 or 12 months by last month's market total
    and a seasonal factor. A pooled regression combines these estimates with a state-level case trend feature.
    It is refitted for each month on all earlier months, weighted by ``decay``, so the target month never leaks.

    ``last_month`` and ``year_mean`` are naive baselines for comparison.
    """
    first_month = year * 12
    last_month = year * 12 + 11
    month = F.col("month_index")
    monthly, history_start = checkpoint_and_measure(
        aggregate_monthly_passengers(segments, *SERIES_KEY),
        F.least(F.min(month), F.lit(first_month)),
    )
    examples = checkpoint(_build_examples(monthly, epidemic, history_start, last_month))
    # Errors scale with series size, so downweight large series to keep them from dominating the fit.
    weight = 1 / (
        1 + F.greatest(*[F.abs(f"guess_{months}") for months in SHARE_MONTHS])
    )
    by_month = examples.groupBy(month.alias("source_month"))
    cross_products = by_month.agg(
        *_REGRESSION.cross_products(lambda a, b: F.sum(weight * a * b))
    )
    decayed_sums = [
        F.sum(F.pow(F.lit(decay), "months_ago") * cross_products[column]).alias(column)
        for column in cross_products.columns[1:]
    ]
    coefficients = _REGRESSION.solve(
        _group_history_by_month(cross_products, first_month, last_month).agg(
            *decayed_sums
        )
    )
    forecast = F.greatest(
        F.coalesce(_REGRESSION.prediction(), "last_month"), F.lit(0.0)
    )
    return (
        examples.where(month >= first_month)
        .join(coefficients, "month_index", "left")
        .withColumns(
            {"year": year_of(month), "month": month_of(month), "forecast": forecast}
        )
        .select(
            *SERIES_KEY,
            "year",
            "month",
            "actual",
            "forecast",
            "last_month",
            "year_mean",
        )
    )


def run_passenger_forecast(
    segments: DataFrame, epidemic: DataFrame, path: str, year: int = TEST_YEAR
) -> EvaluationResult:
    """Write the forecasts and report the total absolute error of the model and both baselines."""
    forecasts = write_table(
        forecast_passengers(segments, epidemic, year), f"{path}/forecasts"
    )
    errors = sum_absolute_errors("forecast", "last_month", "year_mean")
    metrics = forecasts.agg(F.count("*").alias("forecasts"), *errors).first().asDict()
    return EvaluationResult(
        forecasts.drop("last_month", "year_mean"),
        report_quality(segments.sparkSession, path, metrics),
    )


def passenger_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-month-ahead passenger forecasts for each carrier and origin state in 2021."""
    inputs = read_tables(spark, data_dir, "segments", "epidemic_daily")
    return run_passenger_forecast(
        *inputs, new_temp_path(spark, "passenger_forecast")
    ).rows


def _build_examples(
    monthly: DataFrame, epidemic: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Build the features and ``actual`` label for each active series from ``first_month`` to ``last_month``."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_index")
    trailing_sums = {
        f"own_{months}": F.sum("actual").over(series_window.rowsBetween(-months, -1))
        for months in SHARE_MONTHS
    }
    base_estimates = {
        f"guess_{months}": F.col(f"own_{months}") * F.col(f"scale_{months}")
        for months in SHARE_MONTHS
    }
    return (
        fill_gaps(monthly, SERIES_KEY, "month_index", span=(first_month, last_month))
        .withColumn("actual", null_to_zero("passengers"))
        .withColumns(
            {
                **trailing_sums,
                "peak": F.max("actual").over(series_window.rowsBetween(-12, -1)),
            }
        )
        .where(F.col("peak") > 0)
        .join(_compute_market_scales(monthly, first_month, last_month), "month_index")
        .join(
            _compute_case_trends(epidemic), ["origin_state_abr", "month_index"], "left"
        )
        .withColumns(
            {
                **base_estimates,
                "last_month": F.col("own_1"),
                "year_mean": F.col("own_12") / 12,
            }
        )
        .withColumn("epidemic_drag", F.col("last_month") * null_to_zero("case_trend"))
        .select(
            *SERIES_KEY,
            "month_index",
            "actual",
            "last_month",
            "year_mean",
            *_REGRESSION.regressors,
        )
    )


def _compute_market_scales(
    monthly: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Compute the ratio of each month's expected market total to the market total in each lookback window."""
    months_ago = F.col("months_ago")
    market = F.col("market")
    is_pre_epidemic = F.col("source_month") < ERAS.affected[0] * 12
    # Average the month-over-month ratio across pre-epidemic years that have data for both months.
    seasonal_factor = F.coalesce(
        F.avg(
            F.when(
                is_pre_epidemic & (months_ago % 12 == 0),
                safe_divide(market, F.col("market_before")),
            )
        ),
        F.lit(1.0),
    )
    expected_market = total(market, where=months_ago == 1) * seasonal_factor
    scales = {
        months: null_to_zero(
            safe_divide(expected_market, total(market, where=months_ago <= months))
        )
        for months in SHARE_MONTHS
    }
    market_totals = monthly.groupBy(F.col("month_index").alias("source_month")).agg(
        F.sum("passengers").alias("market")
    )
    lagged_totals = market_totals.select(F.col("source_month") + 1, market).toDF(
        "source_month", "market_before"
    )
    history = _group_history_by_month(
        market_totals.join(lagged_totals, "source_month", "left"),
        first_month,
        last_month,
    )
    return history.agg(
        *[scale.alias(f"scale_{months}") for months, scale in scales.items()]
    )


def _group_history_by_month(
    totals: DataFrame, first_month: int, last_month: int
) -> GroupedData:
    """For each month in the inclusive range, group one row per earlier ``source_month``, adding ``months_ago``."""
    source_month = F.col("source_month")
    return (
        totals.where(source_month < last_month)
        .withColumn(
            "month_index",
            F.explode(
                F.sequence(
                    F.greatest(source_month + 1, F.lit(first_month)), F.lit(last_month)
                )
            ),
        )
        .withColumn("months_ago", F.col("month_index") - source_month)
        .groupBy("month_index")
    )


def _compute_case_trends(epidemic: DataFrame) -> DataFrame:
    """Compute the log1p difference between the prior month's last and mean case density, per state and month."""
    density = F.col("case_density")
    return (
        deduplicate_state_days(epidemic, ["case_density"])
        .where(density >= 0)
        .withColumns({"year": F.year("date"), "month": F.month("date")})
        .groupBy(
            F.col("state").alias("origin_state_abr"),
            (month_index() + 1).alias("month_index"),
        )
        .agg(
            (F.log1p(F.max_by(density, "date")) - F.log1p(F.avg(density))).alias(
                "case_trend"
            )
        )
    )
