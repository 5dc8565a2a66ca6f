"""Estimate each state's counterfactual passenger volume without the epidemic."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.functions.dates import month_index, month_of, year_of
from skymart.functions.measures import null_to_zero, safe_divide
from skymart.models.quality import EvaluationResult, sum_absolute_errors, report_quality
from skymart.operators.calendar import fill_gaps
from skymart.operators.traffic import aggregate_monthly_passengers
from skymart.sources.tables import read_table, write_table
from skymart.workspace import checkpoint, new_temp_path

# Month indexes for September 2019 and December 2021. The first six months are a pre-epidemic holdout set.
FIRST_ESTIMATED_MONTH = 2019 * 12 + 8
LAST_ESTIMATED_MONTH = 2021 * 12 + 11
HELD_OUT_MONTHS = 6

# Monthly exponential decay factor that downweights older data when estimating seasonality and state levels.
LEVEL_DECAY = 0.95


def estimate_expected_passengers(segments: DataFrame) -> DataFrame:
    """Return ``actual``, ``expected`` and ``lost`` passengers per state and month, September 2019 to December 2021.

    The estimate is the state's level times a seasonality and growth curve. Each state has only one or two noisy
    observations per calendar month, so the curve is fitted on all states pooled. Training uses all months through
    August 2019 and none after. ``year_before`` is the seasonal naive benchmark.
    """
    month = F.col("month_index")
    actual = F.col("actual")
    is_train = month < FIRST_ESTIMATED_MONTH
    monthly = checkpoint(aggregate_monthly_passengers(segments, "origin_state_abr"))
    national_totals = dict(
        monthly.where(is_train).groupBy(month).agg(F.sum("passengers")).collect()
    )
    curve = F.create_map(
        *[
            F.lit(value)
            for point in _fit_baseline_curve(national_totals).items()
            for value in point
        ]
    )
    baseline = F.try_element_at(curve, month)

    state_window = Window.partitionBy("origin_state_abr")
    weight = F.when(
        is_train & baseline.isNotNull(),
        F.pow(F.lit(LEVEL_DECAY), FIRST_ESTIMATED_MONTH - month),
    )
    level = safe_divide(
        F.sum(weight * actual).over(state_window),
        F.sum(weight * baseline).over(state_window),
    )
    states_with_history = monthly.withColumn(
        "known", F.bool_or(is_train).over(state_window)
    ).where("known")
    month_range = (
        min([*national_totals, FIRST_ESTIMATED_MONTH - 12]),
        LAST_ESTIMATED_MONTH,
    )
    return (
        fill_gaps(states_with_history, ["origin_state_abr"], "month_index", month_range)
        .withColumn("actual", null_to_zero("passengers"))
        .withColumn("expected", F.greatest(level * baseline, F.lit(0.0)))
        .withColumn("year_before", F.lag(actual, 12).over(state_window.orderBy(month)))
        .where(~is_train)
        .withColumns(
            {
                "year": year_of(month),
                "month": month_of(month),
                "lost": F.col("expected") - actual,
            }
        )
        .select(
            "origin_state_abr",
            "year",
            "month",
            "actual",
            "expected",
            "lost",
            "year_before",
        )
    )


def run_counterfactual(segments: DataFrame, path: str) -> EvaluationResult:
    """Write the estimates and report their total absolute error on the six-month pre-epidemic holdout."""
    estimates = write_table(estimate_expected_passengers(segments), f"{path}/estimates")
    held_out = estimates.where(month_index() < FIRST_ESTIMATED_MONTH + HELD_OUT_MONTHS)
    errors = sum_absolute_errors("expected", "year_before")
    metrics = (
        held_out.agg(F.sum("actual").alias("held_out_passengers"), *errors)
        .first()
        .asDict()
    )
    return EvaluationResult(
        estimates.drop("year_before"),
        report_quality(segments.sparkSession, path, metrics),
    )


def lost_passengers_counterfactual_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare each state's actual passengers with those expected under normal seasonality and growth."""
    return run_counterfactual(
        read_table(spark, data_dir, "segments"), new_temp_path(spark, "counterfactual")
    ).rows


def _fit_baseline_curve(national_totals: Mapping[int, float]) -> dict[int, float]:
    """Return seasonality times growth for each month in ``national_totals`` and in the forecast period.

    Months without data inform neither component, so growth uses only pairs of reported months one year apart.
    """
    yoy_months = [month for month in national_totals if month - 12 in national_totals]
    current_total, prior_total = (
        sum(national_totals[month - lag] for month in yoy_months) for lag in (0, 12)
    )
    growth = current_total / prior_total if min(current_total, prior_total) > 0 else 1.0

    def trend(month: int) -> float:
        return growth ** ((month - FIRST_ESTIMATED_MONTH) / 12)

    def estimate_level(months: Collection[int]) -> float:
        weights = {month: LEVEL_DECAY ** (max(months) - month) for month in months}
        weighted_trend = sum(weight * trend(month) for month, weight in weights.items())
        return (
            sum(weight * national_totals[month] for month, weight in weights.items())
            / weighted_trend
            if weighted_trend
            else 0.0
        )

    seasonal_levels = [
        estimate_level(
            [month for month in national_totals if month % 12 == calendar_month]
            or national_totals
        )
        for calendar_month in range(12)
    ]
    forecast_months = range(FIRST_ESTIMATED_MONTH, LAST_ESTIMATED_MONTH + 1)
    return {
        month: seasonal_levels[month % 12] * trend(month)
        for month in (*national_totals, *forecast_months)
    }
