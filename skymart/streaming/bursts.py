"""Sessionize cancellations into bursts per airport. Late-arriving records can extend or merge existing bursts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.clocks import is_valid_clock, local_time
from skymart.functions.dates import year_month
from skymart.operators.flights import is_cancelled
from skymart.sources.versioned import VersionedTable
from skymart.streaming.runner import stream_to_table
from skymart.workspace import checkpoint_and_measure

BURST_GAP_MINUTES = 180
WEATHER_CODE = "B"

_COUNT_COLUMNS = ("cancellations", "weather_cancellations")


def build_single_flight_bursts(flights: DataFrame) -> DataFrame:
    """Create one burst for each cancelled flight with a valid scheduled departure time."""
    scheduled_departure = local_time(F.col("fl_date"), F.col("crs_dep_time"))
    return flights.where(is_cancelled() & is_valid_clock(F.col("crs_dep_time"))).select(
        "origin",
        scheduled_departure.alias("first_time"),
        scheduled_departure.alias("last_time"),
        F.lit(1).cast("long").alias("cancellations"),
        F.col("cancellation_code")
        .eqNullSafe(WEATHER_CODE)
        .cast("long")
        .alias("weather_cancellations"),
    )


def merge_bursts(bursts_df: DataFrame) -> DataFrame:
    """Merge bursts at the same airport that overlap or are at most three hours apart.

    Bursts with the same start and end times are pre-aggregated, which limits the window's input to roughly one
    row per airport and minute, regardless of the number of cancellations.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    airport_window = Window.partitionBy("origin").orderBy("first_time", "last_time")
    merge_cutoff = _add_minutes(
        F.max("last_time").over(
            airport_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        BURST_GAP_MINUTES,
    )
    return (
        bursts_df.groupBy("origin", "first_time", "last_time")
        .agg(*sum_exprs)
        .withColumn("opens", F.col("first_time") > merge_cutoff)
        .withColumn("burst", F.count_if("opens").over(airport_window))
        .groupBy("origin", "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *sum_exprs,
        )
        .drop("burst")
    )


def maintain_cancellation_bursts(
    flights: DataFrame, path: str, interval: str | None = None
) -> DataFrame:
    """Update the bursts table as on-time records arrive. A merged burst replaces the bursts it was built from.

    Spark's session windows require a watermark and would drop late records. Instead, the table is partitioned
    by burst start and end month, and each batch is merged with only the partitions it could affect.
    """
    partition_exprs = {
        f"{boundary}_month": year_month(F.col(f"{boundary}_time"))
        for boundary in ("first", "last")
    }
    table = VersionedTable(flights.sparkSession, f"{path}/table", partition_exprs)
    affected_month_range = F.struct(
        year_month(_add_minutes(F.col("first_time"), -BURST_GAP_MINUTES)).alias(
            "earliest"
        ),
        year_month(_add_minutes(F.col("last_time"), BURST_GAP_MINUTES)).alias("latest"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, month_ranges = checkpoint_and_measure(
            batch_df, F.collect_set(affected_month_range)
        )
        affected_partitions = {
            (first_month, last_month)
            for first_month, last_month in table.partitions()
            if any(
                first_month <= range_end and range_start <= last_month
                for range_start, range_end in month_ranges
            )
        }
        table.replace(
            merge_bursts(table.read(affected_partitions).unionByName(batch_df)),
            affected_partitions,
            batch_id=batch_id,
        )

    new_bursts_df = build_single_flight_bursts(flights)
    table.create_if_missing(new_bursts_df.schema)
    return stream_to_table(new_bursts_df, table, process_batch, path, interval)


def _add_minutes(timestamp: Column, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), timestamp)
