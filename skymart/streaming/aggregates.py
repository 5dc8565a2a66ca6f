"""Incremental aggregates, partitioned by month so that each batch rewrites only the affected months.

Each batch is pre-aggregated before the shuffle. The monthly aggregates keep one state store row per route and
month. The delay windows have much higher cardinality, so their output table is their only state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.clocks import local_time
from skymart.functions.dates import year_month
from skymart.operators.flights import (
    CLOCK_COLUMNS,
    LATE_MINUTES,
    ROUTE_MONTH,
    get_operated_flights,
    aggregate_route_punctuality,
)
from skymart.operators.traffic import is_domestic
from skymart.sources.versioned import VersionedTable
from skymart.streaming.runner import upsert_stream, stream_to_table

ALERT_WINDOW = "3 hours"
ALERT_SLIDE = "1 hour"
ALERT_MIN_LATE_FLIGHTS = 3

_WINDOW_KEY = ("origin", "window_start")
_WINDOW_SUMS = ("flights", "late_flights", "delay_minutes")


def route_month_join(flights: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate punctuality and domestic traffic for each carrier, month and state pair present in both inputs.

    Spark can't join two aggregated streams in update mode. Aggregating their union is equivalent to an inner
    join and needs one state row per group. Unmatched groups stay in state indefinitely, so they can match later.
    """
    ontime_df = get_operated_flights(flights).select(
        *ROUTE_MONTH, F.lit(True).alias("is_flight"), "arr_minutes"
    )
    traffic_df = (
        segments.where(is_domestic())
        .withColumnRenamed("unique_carrier", "op_unique_carrier")
        .select(*ROUTE_MONTH, F.lit(False).alias("is_flight"), "passengers", "seats")
    )
    return (
        ontime_df.unionByName(traffic_df, allowMissingColumns=True)
        .dropna(subset=list(ROUTE_MONTH))
        .groupBy(*ROUTE_MONTH)
        .agg(
            F.count_if("is_flight").alias("flights"),
            F.avg("arr_minutes").alias("arr_delay"),
            F.count_if(~F.col("is_flight")).alias("segment_rows"),
            F.sum("passengers").alias("passengers"),
            F.sum("seats").alias("seats"),
        )
        .where((F.col("flights") > 0) & (F.col("segment_rows") > 0))
        .withColumnRenamed("op_unique_carrier", "carrier")
    )


def aggregate_delay_windows(flights: DataFrame) -> DataFrame:
    """Aggregate departures, late departures and delay minutes per airport and sliding three-hour window.

    Windows are based on scheduled departure time.
    """
    window = F.window(
        local_time(F.col("fl_date"), F.col("crs_dep_time")), ALERT_WINDOW, ALERT_SLIDE
    )
    return (
        get_operated_flights(flights)
        .dropna(subset="dep_minutes")
        .groupBy("origin", window["start"].alias("window_start"))
        .agg(
            F.count("*"),
            F.count_if(F.col("dep_minutes") >= LATE_MINUTES),
            F.sum("dep_minutes"),
        )
        .toDF(*_WINDOW_KEY, *_WINDOW_SUMS)
    )


def with_alerts(window_totals_df: DataFrame) -> DataFrame:
    """Add ``mean_delay`` and ``alert``, which is true if at least three and at least half of the flights left late."""
    late_count = F.col("late_flights")
    flight_count = F.col("flights")
    should_alert = (late_count >= ALERT_MIN_LATE_FLIGHTS) & (
        late_count * 2 >= flight_count
    )
    return window_totals_df.withColumns(
        {"mean_delay": F.col("delay_minutes") / flight_count, "alert": should_alert}
    )


def maintain_monthly_ontime(
    flights: DataFrame, path: str, interval: str | None = None
) -> DataFrame:
    """Update the monthly mean delays per carrier and state pair as on-time records arrive."""
    table = VersionedTable(flights.sparkSession, f"{path}/table", ["year", "month"])
    return upsert_stream(
        aggregate_route_punctuality(flights).drop("invalid_clocks"),
        ROUTE_MONTH,
        table,
        path,
        interval,
    )


def maintain_route_month_join(
    flights: DataFrame, segments: DataFrame, path: str, interval: str | None = None
) -> DataFrame:
    """Upsert the results of `route_month_join` as on-time and traffic reports arrive independently."""
    table = VersionedTable(flights.sparkSession, f"{path}/table", ["year", "month"])
    keys = ["carrier", "year", "month", "origin_state_nm", "dest_state_nm"]
    return upsert_stream(
        route_month_join(flights, segments), keys, table, path, interval
    )


def maintain_delay_alerts(
    flights: DataFrame, path: str, interval: str | None = None
) -> DataFrame:
    """Update airport delay windows and alerts by aggregating each batch and adding it to the stored totals."""
    table = VersionedTable(
        flights.sparkSession,
        f"{path}/table",
        {"window_month": year_month(F.col("window_start"))},
    )

    def merge_window_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        grouped_by_window = existing_df.unionByName(updates_df).groupBy(*_WINDOW_KEY)
        return with_alerts(
            grouped_by_window.agg(*[F.sum(name).alias(name) for name in _WINDOW_SUMS])
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            with_alerts(aggregate_delay_windows(batch_df)),
            merge_window_totals,
            batch_id=batch_id,
        )

    table.create_if_missing(with_alerts(aggregate_delay_windows(flights)).schema)
    departures_df = flights.select("origin", "fl_date", "cancelled", *CLOCK_COLUMNS)
    return stream_to_table(departures_df, table, process_batch, path, interval).drop(
        "delay_minutes"
    )
