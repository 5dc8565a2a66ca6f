"""Changes in block times during the epidemic relative to the baseline years."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.eras import ERAS, Eras
from skymart.sources.tables import read_table

# Maps each duration in minutes (scheduled block time, taxi-out time, air time) to its output column.
TIME_CHANGE_COLUMNS = {
    "crs_elapsed_time": "scheduled_change",
    "taxi_out": "taxi_out_change",
    "air_time": "air_time_change",
}


def block_time_change(flights: DataFrame, eras: Eras = ERAS) -> DataFrame:
    """Compute the mean change in flight times from the route baseline, in minutes, per carrier and affected month.

    Arrival delays fell during the epidemic; this shows whether flights got faster or schedules were padded.
    The baseline is the carrier's mean on the same route in the baseline years, which controls for changes in
    route mix. Only completed flights with all three durations are included, and new routes are excluded.
    """
    route_keys = ["op_unique_carrier", "origin", "dest"]
    is_baseline = F.col("year").isin(*eras.baseline)
    baseline_totals = {
        f"baseline_{name}": F.sum(F.when(is_baseline, F.col(name))).over(
            Window.partitionBy(*route_keys)
        )
        for name in ("flights", *TIME_CHANGE_COLUMNS)
    }
    flight_count_ratio = F.col("flights") / F.col("baseline_flights")
    mean_changes = [
        (
            F.sum(F.col(time_col) - F.col(f"baseline_{time_col}") * flight_count_ratio)
            / F.sum("flights")
        ).alias(change_col)
        for time_col, change_col in TIME_CHANGE_COLUMNS.items()
    ]
    return (
        flights.where(
            (F.col("cancelled") == 0)
            & (F.col("diverted") == 0)
            & F.col("year").isin(*eras.years)
        )
        .dropna(subset=list(TIME_CHANGE_COLUMNS))
        .groupBy(*route_keys, "year", "month")
        .agg(
            F.count("*").alias("flights"),
            *[F.sum(time_col).alias(time_col) for time_col in TIME_CHANGE_COLUMNS],
        )
        .withColumns(baseline_totals)
        .where(~is_baseline & F.isnotnull("baseline_flights"))
        .groupBy("op_unique_carrier", "year", "month")
        .agg(F.sum("flights").alias("flights"), *mean_changes)
    )


def block_time_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's scheduled, taxi and air times during the epidemic with its baseline on the same routes."""
    return block_time_change(read_table(spark, data_dir, "flights"))
