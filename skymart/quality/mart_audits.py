"""Audits of row loss from the mart's joins and fan-out from its carrier lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.measures import any_null, total
from skymart.operators.flights import ROUTE_MONTH, is_operated
from skymart.operators.mart import (
    MartInputs,
    is_kept,
    mart_copy_count,
    with_copy_count,
    with_outcome,
)
from skymart.operators.traffic import is_domestic
from skymart.sources.tables import read_tables


def fact_join_coverage(flights: DataFrame, segments: DataFrame) -> DataFrame:
    """Count matched and unmatched state pairs, flights and passengers per carrier and month.

    Both sides are unioned and aggregated together, which emulates a full outer join in one shuffle.
    """
    ontime = flights.where(is_operated()).select(
        *ROUTE_MONTH, F.lit(True).alias("is_flight")
    )
    traffic = (
        segments.where(is_domestic())
        .withColumnRenamed("unique_carrier", "op_unique_carrier")
        .select(*ROUTE_MONTH, F.lit(False).alias("is_flight"), "passengers")
    )
    route_totals = (
        ontime.unionByName(traffic, allowMissingColumns=True)
        .groupBy(*ROUTE_MONTH)
        .agg(
            F.count_if("is_flight").alias("flights"),
            F.bool_or(~F.col("is_flight")).alias("has_traffic"),
            F.sum("passengers").alias("passengers"),
        )
    )
    has_flights = F.col("flights") > 0
    has_traffic = F.col("has_traffic")
    is_matched = has_flights & has_traffic & ~any_null(ROUTE_MONTH)
    return route_totals.groupBy(
        F.col("op_unique_carrier").alias("carrier"), "year", "month"
    ).agg(
        F.count_if(is_matched).alias("matched_pairs"),
        F.count_if(has_flights & ~is_matched).alias("ontime_only_pairs"),
        F.count_if(has_traffic & ~is_matched).alias("traffic_only_pairs"),
        total(F.col("flights"), where=is_matched).alias("matched_flights"),
        total(F.col("flights"), where=~is_matched).alias("lost_flights"),
        total(F.col("passengers"), where=is_matched).alias("matched_passengers"),
        total(F.col("passengers"), where=~is_matched).alias("lost_passengers"),
    )


def mart_row_loss_audit(inputs: MartInputs) -> DataFrame:
    """Compare row and passenger counts between the fact table and the mart, per month and outcome."""
    fact_copies = F.col("copies")
    mart_copies = F.when(is_kept(), mart_copy_count()).otherwise(0)
    return (
        with_copy_count(with_outcome(inputs.fact(), inputs.series()), inputs.carriers)
        .groupBy("year", "month", "outcome")
        .agg(
            F.sum(fact_copies).alias("fact_rows"),
            F.sum(mart_copies).alias("mart_rows"),
            total(fact_copies * F.col("passengers")).alias("fact_passengers"),
            total(mart_copies * F.col("passengers")).alias("mart_passengers"),
        )
    )


def fact_join_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes, flights and passengers dropped from each side of the join between on-time and traffic data."""
    return fact_join_coverage(*read_tables(spark, data_dir, "flights", "segments"))


def mart_row_loss_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows dropped or duplicated in the mart each month, and the effect on passenger totals."""
    return mart_row_loss_audit(MartInputs.read(spark, data_dir))
