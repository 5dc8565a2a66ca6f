"""Carrier reporting checks: reporting lag and reconciliation of on-time and traffic data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators.flights import current_flights
from skymart.operators.quantiles import compute_histogram_percentiles
from skymart.operators.traffic import is_domestic
from skymart.sources.tables import read_tables


def reporting_lag(flights: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the p50, p90, p99 and p100 lag in days from month end to ingestion, per source and month.

    This shows how long a month keeps receiving late-arriving data, and therefore how long it needs refreshing.
    """
    group_keys = ["source", "year", "month"]
    ontime, traffic = (
        df.select(F.lit(source).alias("source"), "year", "month", "landed_at")
        for source, df in (("ontime", flights), ("traffic", segments))
    )
    lag_days = F.datediff(
        F.to_date("landed_at"), F.last_day(F.make_date("year", "month", F.lit(1)))
    )
    histogram = (
        ontime.union(traffic)
        .groupBy(*group_keys, lag_days.alias("days"))
        .agg(F.count("*").alias("reports"))
    )
    return compute_histogram_percentiles(
        histogram, group_keys, "days", "reports", {"p100": F.max("days")}
    )


def departure_count_reconciliation(
    flights: DataFrame, segments: DataFrame
) -> DataFrame:
    """Reconcile on-time (``flown``) and traffic (``reported``) departure counts per carrier and month.

    Only airport pairs with a count in both sources are compared, and resubmitted flights are deduplicated.
    ``absolute_gap`` sums the absolute differences per route, so that errors can't cancel out.
    """
    route_keys = ["carrier", "year", "month", "origin", "dest"]
    ontime_counts = (
        current_flights(flights, ("year", "month", "cancelled"))
        .where(F.col("cancelled") == 0)
        .withColumnRenamed("op_unique_carrier", "carrier")
        .groupBy(*route_keys)
        .agg(F.count("*").alias("flown"))
    )
    traffic_counts = (
        segments.where(is_domestic() & F.isnotnull("departures_performed"))
        .withColumnRenamed("unique_carrier", "carrier")
        .groupBy(*route_keys)
        .agg(F.sum("departures_performed").alias("reported"))
    )
    abs_diff = F.abs(F.col("reported") - F.col("flown"))
    return (
        ontime_counts.join(traffic_counts, route_keys)
        .groupBy("carrier", "year", "month")
        .agg(
            F.count("*").alias("routes"),
            F.count_if(abs_diff == 0).alias("agreeing_routes"),
            F.sum("flown").alias("flown"),
            F.sum("reported").alias("reported"),
            F.sum(abs_diff).alias("absolute_gap"),
        )
    )


def reporting_lag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag in days from each month's end to the ingestion of its on-time and traffic records."""
    return reporting_lag(*read_tables(spark, data_dir, "flights", "segments"))


def departure_count_reconciliation_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Discrepancies in departure counts between on-time and traffic records."""
    return departure_count_reconciliation(
        *read_tables(spark, data_dir, "flights", "segments")
    )
