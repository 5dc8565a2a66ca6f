"""Predict flight cancellations one day ahead from recent operations and epidemic data."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.measures import null_to_zero
from skymart.models.classifier import FIRST_SCORED_DAY, FlightClassifier
from skymart.models.quality import EvaluationResult
from skymart.operators.calendar import days_window
from skymart.operators.epidemic import forward_fill_metric
from skymart.operators.flights import is_cancelled
from skymart.operators.joins import broadcast_if_small, skew_aware_join
from skymart.operators.mart import ROUTE_ENDS
from skymart.sources.tables import read_tables
from skymart.workspace import checkpoint, new_temp_path

# Maps each cancellation rate scope to its grouping keys and lookback windows in days.
LOOKBACK_SCOPES = {
    "nation": ((), (1, 7)),
    "carrier": (("op_unique_carrier",), (28,)),
    "airport": (("origin",), (7,)),
}
# Recent rates are smoothed with this many pseudo-observations at the baseline cancellation rate.
PRIOR_FLIGHTS = 50
BASELINE_CANCELLATION_RATE = 0.02
DENSITY_MAX_AGE_DAYS = 14

CLASSIFIER = FlightClassifier(
    label="was_cancelled",
    categories=("op_unique_carrier", "origin_state_abr"),
    numbers=(
        *[
            f"{scope}_{days}d"
            for scope, (_, lookbacks) in LOOKBACK_SCOPES.items()
            for days in lookbacks
        ],
        *[f"{endpoint}_density" for endpoint in ROUTE_ENDS],
        "thousand_miles",
    ),
)


def build_cancellation_examples(flights: DataFrame, epidemic: DataFrame) -> DataFrame:
    """Return flights with a known outcome, adding the ``was_cancelled`` label and features as of the previous day.

    Every lookback window ends the day before the flight to prevent data leakage. Each scope's table is sized
    separately, so the large airport-day table doesn't stop the smaller ones from being broadcast.
    """
    labeled_flights = flights.where(F.col("cancelled").isin(0, 1))
    examples = labeled_flights.withColumns(
        {
            "was_cancelled": is_cancelled(),
            "thousand_miles": F.round(F.col("distance") / 1000, 1),
        }
    )
    risks = checkpoint(_compute_recent_risks(labeled_flights))
    for scope, (keys, lookbacks) in LOOKBACK_SCOPES.items():
        scope_risks = risks.where(F.col("scope") == scope).select(
            *[F.col("name").alias(key) for key in keys],
            "fl_date",
            "scheduled",
            *[F.col(f"risk_{days}d").alias(f"{scope}_{days}d") for days in lookbacks],
        )
        joined = skew_aware_join(
            examples,
            scope_risks,
            [*keys, "fl_date"],
            "scheduled",
            F.xxhash64("record_id"),
            "left",
        )
        examples = joined.drop("scheduled")

    densities = broadcast_if_small(_get_lagged_case_densities(epidemic))
    for endpoint in ROUTE_ENDS:
        keys = [f"{endpoint}_state_abr", "fl_date"]
        examples = examples.join(
            densities.toDF(*keys, f"{endpoint}_density"), keys, "left"
        )
    return examples


def run_cancellation_risk_model(
    flights: DataFrame,
    epidemic: DataFrame,
    path: str,
    first_scored_day: datetime.date = FIRST_SCORED_DAY,
) -> EvaluationResult:
    """Train on flights before ``first_scored_day`` and predict the cancellation ``probability`` of the rest."""
    return CLASSIFIER.train_and_score(
        build_cancellation_examples(flights, epidemic), path, first_scored_day
    )


def cancellation_risk_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead cancellation probabilities for flights from 2021 onward."""
    inputs = read_tables(spark, data_dir, "flights", "epidemic_daily")
    return run_cancellation_risk_model(
        *inputs, new_temp_path(spark, "cancellation_risk")
    ).rows


def _compute_recent_risks(flights: DataFrame) -> DataFrame:
    """Compute the log ratio of each smoothed trailing cancellation rate to the baseline, per scope, name and date."""

    def log_relative_risk(days: int) -> Column:
        window = days_window(["scope", "name"], "fl_date", -days, -1)
        cancelled, scheduled = (
            null_to_zero(F.sum(column).over(window))
            for column in ("cancelled", "scheduled")
        )
        return F.log(
            (cancelled / BASELINE_CANCELLATION_RATE + PRIOR_FLIGHTS)
            / (scheduled + PRIOR_FLIGHTS)
        ).alias(f"risk_{days}d")

    scope_structs = [
        F.struct(F.lit(scope).alias("scope"), F.concat_ws("", *keys).alias("name"))
        for scope, (keys, _) in LOOKBACK_SCOPES.items()
    ]
    all_lookbacks = sorted(
        {days for _, lookbacks in LOOKBACK_SCOPES.values() for days in lookbacks}
    )
    return (
        flights.select(F.inline(F.array(*scope_structs)), "fl_date", "cancelled")
        .groupBy("scope", "name", "fl_date")
        .agg(
            F.count("*").alias("scheduled"),
            F.count_if(is_cancelled()).alias("cancelled"),
        )
        .select(
            "scope",
            "name",
            "fl_date",
            "scheduled",
            *map(log_relative_risk, all_lookbacks),
        )
    )


def _get_lagged_case_densities(epidemic: DataFrame) -> DataFrame:
    """Return the latest case density reported before each date, per state and log-scaled."""
    density = F.log1p(F.greatest("case_density", F.lit(0)) / 100)
    forward_filled = forward_fill_metric(epidemic, "case_density", DENSITY_MAX_AGE_DAYS)
    return forward_filled.select(
        "state", F.date_add("date", 1).alias("date"), density.alias("density")
    )
