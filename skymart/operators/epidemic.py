"""Cleaning, gap filling and monthly aggregation of the daily epidemic series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.functions.dates import parse_day
from skymart.operators.calendar import fill_gaps
from skymart.sources.tables import read_table

# Maps each daily metric to its monthly column name in the mart.
MONTHLY_COLUMN_NAMES = {
    "cases": "cases",
    "deaths": "deaths",
    "new_cases": "newcases",
    "new_deaths": "newdeaths",
    "vaccines_administered": "vaccadmin",
}
METRICS = tuple(MONTHLY_COLUMN_NAMES)
CUMULATIVE_METRICS = ("cases", "deaths", "vaccines_administered")


def deduplicate_state_days(
    epidemic: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return one row per state and valid ``date``, taking each metric's maximum across duplicates."""
    return (
        epidemic.withColumn("date", parse_day(F.col("date")))
        .dropna(subset=["state", "date"])
        .groupBy("state", "date")
        .agg(*[F.max(metric).alias(metric) for metric in metrics])
    )


def forward_fill_metric(
    epidemic: DataFrame, metric: str, max_fill_days: int
) -> DataFrame:
    """Return the metric per ``state`` and ``date``, forward-filled for up to ``max_fill_days`` after each report.

    Exploding each report into the dates it covers lets flights do an as-of lookup with a plain equi-join.
    """
    next_report_date = F.lead("date").over(Window.partitionBy("state").orderBy("date"))
    return (
        deduplicate_state_days(epidemic, [metric])
        .dropna()
        .withColumn(
            "until",
            F.least(F.date_add("date", max_fill_days), F.date_sub(next_report_date, 1)),
        )
        .select("state", F.explode(F.sequence("date", "until")).alias("date"), metric)
    )


def compute_monthly_means(epidemic: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Average each metric's daily values per ``state``, ``year`` and ``month``."""
    return (
        deduplicate_state_days(epidemic, metrics)
        .groupBy("state", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(*[F.avg(metric).alias(metric) for metric in metrics])
    )


def monthly_epidemic(epidemic: DataFrame) -> DataFrame:
    """Sum each metric per state and month, as published in the mart.

    Rows are not deduplicated, and cumulative metrics are summed like daily counts; use `monthly_epidemic_closing`
    for their month-end values. Rows with an invalid date are grouped under a null year and month.
    """
    return (
        epidemic.withColumn("date", parse_day(F.col("date")))
        .groupBy(
            F.year("date").alias("covidyear"),
            F.month("date").alias("covidmonth"),
            "state",
        )
        .agg(
            *[
                F.sum(metric).alias(name)
                for metric, name in MONTHLY_COLUMN_NAMES.items()
            ]
        )
    )


def monthly_epidemic_closing(epidemic: DataFrame) -> DataFrame:
    """Aggregate by state and month, taking each cumulative metric's last non-null value and summing daily counts."""
    aggregations = [
        (
            F.max_by(metric, F.when(F.isnotnull(metric), F.col("date")))
            if metric in CUMULATIVE_METRICS
            else F.sum(metric)
        )
        for metric in METRICS
    ]
    return (
        deduplicate_state_days(epidemic)
        .groupBy("state", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count("*").cast("int").alias("days_reported"),
            *[
                aggregation.cast("long").alias(metric)
                for metric, aggregation in zip(METRICS, aggregations)
            ],
        )
    )


def epidemic_daily_filled(epidemic: DataFrame) -> DataFrame:
    """Add missing dates between each state's first and last report, and forward-fill the cumulative metrics."""
    state_window = Window.partitionBy("state").orderBy("date")
    return (
        fill_gaps(
            deduplicate_state_days(epidemic, CUMULATIVE_METRICS), ["state"], "date"
        )
        .withColumns(
            {
                metric: F.last(metric, ignorenulls=True).over(state_window)
                for metric in CUMULATIVE_METRICS
            }
        )
        .withColumn(
            "case_increase",
            F.col("cases").cast("long") - F.lag("cases").over(state_window),
        )
    )


def monthly_epidemic_closing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly epidemic metrics, using month-end values for the cumulative ones."""
    return monthly_epidemic_closing(read_table(spark, data_dir, "epidemic_daily"))


def epidemic_daily_filled_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled daily epidemic series with the daily increase in cases."""
    return epidemic_daily_filled(read_table(spark, data_dir, "epidemic_daily"))
