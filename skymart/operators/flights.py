"""Filtering, deduplication, delay calculation and monthly aggregation of on-time records."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.clocks import (
    WrapMode,
    clock_delay,
    is_valid_clock,
    minute_of_day,
)
from skymart.functions.measures import any_null, any_of, total
from skymart.functions.names import trade_name
from skymart.operators.rows import get_latest_per_key, get_latest_per_key_partitioned
from skymart.sources.tables import read_table
from skymart.workspace import checkpoint_and_measure

log = logging.getLogger(__name__)

FLIGHT_KEY = ("fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin", "dest")
INGESTION_ORDER = ("landed_at", "record_id")
ROUTE_MONTH = ("op_unique_carrier", "year", "month", "origin_state_nm", "dest_state_nm")
CLOCK_COLUMNS = ("crs_dep_time", "dep_time", "crs_arr_time", "arr_time")
DELAY_CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
LATE_MINUTES = 15


def is_cancelled() -> Column:
    return F.col("cancelled") == 1


def is_operated() -> Column:
    """Check that the flight is explicitly not cancelled and all four scheduled and actual times are non-null."""
    return ~is_cancelled() & ~any_null(CLOCK_COLUMNS)


def departure_delay(wrap: WrapMode = "edge_hours") -> Column:
    return clock_delay(F.col("dep_time"), F.col("crs_dep_time"), wrap)


def arrival_delay(wrap: WrapMode = "edge_hours") -> Column:
    return clock_delay(F.col("arr_time"), F.col("crs_arr_time"), wrap)


def get_operated_flights(
    flights: DataFrame, wrap: WrapMode = "edge_hours"
) -> DataFrame:
    """Return operated flights with delays ``dep_minutes`` and ``arr_minutes`` from scheduled and actual times.

    The reported delay columns are ignored. If either time is invalid, the delay is null and the row is kept.
    """
    delays = {"dep_minutes": departure_delay(wrap), "arr_minutes": arrival_delay(wrap)}
    return flights.where(is_operated()).withColumns(delays)


def has_invalid_clock() -> Column:
    """Check whether any of the four time columns holds an invalid time of day."""
    return any_of(~is_valid_clock(F.col(time_col)) for time_col in CLOCK_COLUMNS)


def current_flights(
    flights: DataFrame, columns: Sequence[str] | None = None, part: Column | None = None
) -> DataFrame:
    """Return the latest ingested record for each flight, projected to its key and ``columns`` if given.

    If ``part``, a partition number derived from the flight key, is given, the result is partitioned by it for writing.
    """
    if columns is not None:
        flights = flights.select(*FLIGHT_KEY, *INGESTION_ORDER, *columns)
    if part is not None:
        return get_latest_per_key_partitioned(
            flights, FLIGHT_KEY, INGESTION_ORDER, part
        )
    return get_latest_per_key(flights, FLIGHT_KEY, INGESTION_ORDER)


def get_flights_with_valid_times(
    flights: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest records of operated flights whose times are all valid, including ``extra_columns``.

    Adds both delays, plus the scheduled times ``planned_dep`` and ``planned_arr`` in minutes since midnight.
    """
    latest_flights = current_flights(
        flights, ("cancelled", *CLOCK_COLUMNS, *extra_columns)
    )
    scheduled_times = {
        f"planned_{event}": minute_of_day(F.col(f"crs_{event}_time"))
        for event in ("dep", "arr")
    }
    return (
        get_operated_flights(latest_flights)
        .where(~has_invalid_clock())
        .withColumns(scheduled_times)
    )


def aggregate_route_punctuality(
    flights: DataFrame, wrap: WrapMode = "edge_hours"
) -> DataFrame:
    """Average the delays and delay causes of operated flights per carrier, month and state pair.

    ``flights`` counts each group's rows and ``invalid_clocks`` those with an invalid time. Supports streaming input.
    """
    return (
        get_operated_flights(flights, wrap)
        .groupBy(*ROUTE_MONTH)
        .agg(
            F.count("*").alias("flights"),
            F.count_if(has_invalid_clock()).alias("invalid_clocks"),
            F.avg("dep_minutes").alias("dep_delay"),
            F.avg("arr_minutes").alias("arr_delay"),
            *[F.avg(cause).alias(cause) for cause in DELAY_CAUSES],
        )
    )


def aggregate_punctuality_with_invalid_count(
    flights: DataFrame, wrap: WrapMode = "edge_hours"
) -> tuple[DataFrame, int]:
    """Compute `aggregate_route_punctuality` and the number of flights with an invalid time in a single scan."""
    punctuality, invalid_count = checkpoint_and_measure(
        aggregate_route_punctuality(flights, wrap), total(F.col("invalid_clocks"))
    )
    _log_invalid_clocks(invalid_count)
    return punctuality, invalid_count


def monthly_ontime(punctuality: DataFrame, carriers: DataFrame) -> DataFrame:
    """Join carrier trade names to `aggregate_route_punctuality` output, with one row per carrier description.

    The join runs after aggregation, so a code with multiple descriptions duplicates a few monthly rows
    instead of all its flights. Codes missing from the lookup get a null name.
    """
    carrier_names = carriers.select(
        F.col("code").alias("op_unique_carrier"), "description"
    ).distinct()
    return punctuality.join(carrier_names, "op_unique_carrier", "left").select(
        "op_unique_carrier",
        trade_name(F.col("description")).alias("unique_carrier_name"),
        "month",
        "year",
        *DELAY_CAUSES,
        "arr_delay",
        "dep_delay",
        "dest_state_nm",
        "origin_state_nm",
    )


def flight_clock_delays_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operated flight's departure and arrival delays, computed from scheduled and actual times."""
    operated_flights = get_operated_flights(read_table(spark, data_dir, "flights"))
    _log_invalid_clocks(operated_flights.where(has_invalid_clock()).count())
    return operated_flights.select("record_id", "dep_minutes", "arr_minutes")


def _log_invalid_clocks(count: int) -> None:
    log.log(
        logging.WARNING if count else logging.INFO,
        "%d operated flights have an invalid clock.",
        count,
    )
