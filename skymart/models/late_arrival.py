"""Predict late arrivals using only flight schedule features."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.clocks import minute_of_day
from skymart.models.classifier import FIRST_SCORED_DAY, FlightClassifier
from skymart.models.quality import EvaluationResult
from skymart.operators.flights import LATE_MINUTES, get_operated_flights
from skymart.sources.tables import read_table
from skymart.workspace import new_temp_path

CLASSIFIER = FlightClassifier(
    label="late",
    categories=(
        "op_unique_carrier",
        "origin",
        "dest",
        "departure_hour",
        "calendar_month",
        "weekday",
    ),
    numbers=("thousand_miles",),
)


def build_late_arrival_examples(flights: DataFrame) -> DataFrame:
    """Return flights with a known arrival delay, adding the ``late`` label and schedule features."""
    return (
        get_operated_flights(flights)
        .dropna(subset="arr_minutes")
        .withColumns(
            {
                "late": F.col("arr_minutes") >= LATE_MINUTES,
                "departure_hour": F.floor(minute_of_day(F.col("crs_dep_time")) / 60),
                "calendar_month": F.month("fl_date"),
                "weekday": F.weekday("fl_date"),
                "thousand_miles": F.round(F.col("distance") / 1000, 1),
            }
        )
    )


def run_late_arrival_model(
    flights: DataFrame, path: str, first_scored_day: datetime.date = FIRST_SCORED_DAY
) -> EvaluationResult:
    """Train on earlier flights and predict each later flight's ``probability`` of arriving at least 15 minutes late."""
    return CLASSIFIER.train_and_score(
        build_late_arrival_examples(flights), path, first_scored_day
    )


def late_arrival_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted late arrival probabilities for flights from 2021 onward."""
    return run_late_arrival_model(
        read_table(spark, data_dir, "flights"), new_temp_path(spark, "late_arrival")
    ).rows
