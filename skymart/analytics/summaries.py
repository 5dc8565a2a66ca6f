"""Compact summaries of flight data: sketches, delay histograms, late-route hotspots and a weighted sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators.flights import LATE_MINUTES, get_operated_flights
from skymart.operators.quantiles import compute_histogram_percentiles
from skymart.operators.sampling import stratified_sample
from skymart.sources.csv_files import read_by_position, write_csv
from skymart.sources.tables import read_table, write_table
from skymart.workspace import new_temp_path

# 2^14 HyperLogLog registers give a standard error of about 0.8% and use at most 8 KB per sketch.
SKETCH_PRECISION = 14
HOTSPOT_SUPPORT_DENOMINATOR = 200
SAMPLE_RATE_DENOMINATOR = 100


def fleet_sketches(flights: DataFrame) -> DataFrame:
    """Count non-cancelled flights and build a HyperLogLog sketch of their tail numbers per origin state and month."""
    return (
        flights.where(F.col("cancelled") == 0)
        .dropna(subset=["tail_num", "origin_state_abr"])
        .groupBy("origin_state_abr", "year", "month")
        .agg(
            F.count("*").alias("flights"),
            F.hll_sketch_agg(F.xxhash64("tail_num"), SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_active_fleet(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per state and month, with rollup rows where state, month or both are null.

    Sketches merge without double counting aircraft, so the rollups don't need to rescan the flights.
    """
    group_keys = ["origin_state_abr", "year", "month"]
    grouping_sets = [
        group_keys,
        ["origin_state_abr", "year"],
        ["year", "month"],
        ["year"],
    ]
    return sketches.groupingSets(grouping_sets, *group_keys).agg(
        F.sum("flights").alias("flights"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"),
    )


def departure_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Compute departure delay percentiles per airport and month, plus yearly rollups with a null month.

    Delays are whole minutes, at most a day early or late, so a histogram is as compact and mergeable as a
    quantile sketch while giving exact results.
    """
    group_keys = ["origin", "year", "month"]
    histogram = (
        get_operated_flights(flights)
        .dropna(subset="dep_minutes")
        .groupBy(*group_keys, "dep_minutes")
        .count()
        .repartition("origin", "year")
        .withColumn("month", F.explode(F.array("month", F.lit(None))))
        .groupBy(*group_keys, "dep_minutes")
        .agg(F.sum("count").alias("flights"))
    )
    return compute_histogram_percentiles(
        histogram, group_keys, "dep_minutes", "flights"
    )


def late_route_hotspots(flights: DataFrame) -> DataFrame:
    """Return routes that account for at least 0.5% of a year's late arrivals.

    Uses exact counts, since each task's partial counts per route need no more memory than a frequency sketch.
    """
    route_counts = (
        get_operated_flights(flights)
        .where(F.col("arr_minutes") >= LATE_MINUTES)
        .groupBy("year", "origin", "dest")
        .agg(F.count("*").alias("late_flights"))
    )
    yearly_totals = route_counts.groupBy("year").agg(
        F.sum("late_flights").alias("year_total")
    )
    return route_counts.join(F.broadcast(yearly_totals), "year").where(
        F.col("late_flights") * HOTSPOT_SUPPORT_DENOMINATOR >= F.col("year_total")
    )


def write_flight_extract(
    flights: DataFrame, path: str, rate_denominator: int = SAMPLE_RATE_DENOMINATOR
) -> DataFrame:
    """Write a weighted sample, stratified to cover every carrier and year, to CSV and read it back."""
    columns = [
        "record_id",
        "op_unique_carrier",
        "year",
        "fl_date",
        "origin",
        "dest",
        "cancelled",
    ]
    sample = stratified_sample(
        flights.select(*columns),
        ["op_unique_carrier", "year"],
        "record_id",
        rate_denominator,
    )
    dialect = write_csv(sample, path)
    return read_by_position(flights.sparkSession, path, sample.schema, dialect)


def approx_active_fleet_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report estimated distinct aircraft per origin state and month, with yearly and nationwide rollups."""
    sketches = fleet_sketches(read_table(spark, data_dir, "flights"))
    return estimate_active_fleet(
        write_table(sketches, new_temp_path(spark, "fleet_sketches"))
    )


def approx_delay_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median and upper percentiles of departure delay per airport and month."""
    return departure_delay_quantiles(read_table(spark, data_dir, "flights"))


def approx_late_route_hotspots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report routes that account for at least 0.5 percent of each year's late arrivals."""
    return late_route_hotspots(read_table(spark, data_dir, "flights"))


def stratified_flight_sample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a weighted one-percent sample of flights, stratified to cover every carrier and year."""
    return write_flight_extract(
        read_table(spark, data_dir, "flights"), new_temp_path(spark, "flight_extract")
    )
