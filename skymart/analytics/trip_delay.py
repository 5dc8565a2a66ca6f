"""Passenger trip delay: flight delay weighted by passenger count, including rebooking waits after cancellations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.clocks import MINUTES_PER_DAY, is_valid_clock, minute_of_day
from skymart.functions.measures import total
from skymart.operators.flights import (
    CLOCK_COLUMNS,
    arrival_delay,
    current_flights,
    is_cancelled,
    is_operated,
)
from skymart.operators.ordered import OrderedGroups
from skymart.operators.partitioning import has_skewed_key
from skymart.operators.traffic import carries_domestic_passengers
from skymart.sources.tables import read_tables

MAX_WAIT_MINUTES = MINUTES_PER_DAY

_ROUTE = ("op_unique_carrier", "origin", "dest")
_ROUTE_MONTH = (*_ROUTE, "year", "month")


def compute_flight_loads(segments: DataFrame) -> DataFrame:
    """Compute ``load`` (passengers per departure) per carrier, domestic route and month."""
    return (
        segments.where(
            carries_domestic_passengers() & (F.col("departures_performed") > 0)
        )
        .withColumnRenamed("unique_carrier", "op_unique_carrier")
        .groupBy(*_ROUTE_MONTH)
        .agg((F.sum("passengers") / F.sum("departures_performed")).alias("load"))
    )


def compute_flight_outcomes(
    flights: DataFrame, max_wait: int = MAX_WAIT_MINUTES
) -> DataFrame:
    """Return the passenger outcome of each current flight with a valid scheduled departure.

    Completed flights have ``arr_minutes``. A cancelled flight is rebooked onto the next completed flight on the same
    carrier and route scheduled to depart 1 to ``max_wait`` minutes later, with ties broken by lowest ``record_id``.
    ``rebooking_minutes`` is the wait plus that flight's arrival delay. Without a match, the flight is ``stranded``.

    Avoids a self-join by scanning each route once in reverse time order. Skewed routes are split across tasks.
    """
    departure = F.col("leaves")
    delay = F.col("arr_minutes")
    scheduled = (
        current_flights(flights, ("year", "month", "cancelled", *CLOCK_COLUMNS))
        .where(is_valid_clock(F.col("crs_dep_time")))
        .select(
            *_ROUTE_MONTH,
            "record_id",
            is_cancelled().alias("is_cancelled"),
            _scheduled_departure().alias("leaves"),
            F.when(is_operated(), arrival_delay()).alias("arr_minutes"),
        )
    )
    # Sort completed flights last within each minute so that a cancelled flight only matches later departures.
    sort_keys = {
        "minutes_back": -departure,
        "is_arrival": delay.isNotNull(),
        "records_back": F.bitwise_not("record_id"),
    }
    routes = OrderedGroups.of(
        scheduled.withColumns(sort_keys),
        _ROUTE,
        list(sort_keys),
        has_skewed_key(flights, _ROUTE),
    )
    with_next_flight = routes.with_latest(
        "next", F.when(F.col("is_arrival"), F.struct(departure, delay))
    ).rows()
    wait_minutes = F.col("next.leaves") - departure
    rebooking_delay = F.when(
        F.col("is_cancelled") & (wait_minutes <= max_wait),
        wait_minutes + F.col("next.arr_minutes"),
    )
    is_stranded = F.col("is_cancelled").eqNullSafe(True) & rebooking_delay.isNull()
    return with_next_flight.select(
        "record_id",
        *_ROUTE_MONTH,
        delay,
        rebooking_delay.alias("rebooking_minutes"),
        is_stranded.alias("stranded"),
    )


def passenger_trip_delay(
    flights: DataFrame, segments: DataFrame, max_wait: int = MAX_WAIT_MINUTES
) -> DataFrame:
    """Estimate rebooked passengers, stranded passengers and passenger delay hours per carrier and month.

    Assumes each flight carries its route's mean monthly load and the next flight has enough free seats. Flights
    without a load count as ``unmatched_flights`` and add no passengers. Early arrivals don't offset delays.
    """
    monthly_route_stats = (
        compute_flight_outcomes(flights, max_wait)
        .groupBy(*_ROUTE_MONTH)
        .agg(
            F.count("*").alias("flights"),
            F.count("rebooking_minutes").alias("rebooked"),
            F.count_if("stranded").alias("stranded"),
            _sum_delay_hours("arr_minutes").alias("late_hours"),
            _sum_delay_hours("rebooking_minutes").alias("rebooking_hours"),
        )
    )
    weighted_measures = {
        "passengers": "flights",
        "rebooked_passengers": "rebooked",
        "stranded_passengers": "stranded",
        "late_hours": "late_hours",
        "rebooking_hours": "rebooking_hours",
    }
    return (
        monthly_route_stats.join(
            compute_flight_loads(segments), list(_ROUTE_MONTH), "left"
        )
        .groupBy("op_unique_carrier", "year", "month")
        .agg(
            F.sum("flights").alias("flights"),
            total(F.col("flights"), where=F.isnull("load")).alias("unmatched_flights"),
            *[
                total(F.col("load") * F.col(measure)).alias(name)
                for name, measure in weighted_measures.items()
            ],
        )
    )


def passenger_trip_delay_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's stranded passengers and passenger hours lost to late and cancelled flights."""
    return passenger_trip_delay(*read_tables(spark, data_dir, "flights", "segments"))


def _scheduled_departure() -> Column:
    """Return the scheduled departure as minutes since 1970-01-01 in the origin's local time."""
    return F.unix_date("fl_date").cast("long") * MINUTES_PER_DAY + minute_of_day(
        F.col("crs_dep_time")
    )


def _sum_delay_hours(minutes_col: str) -> Column:
    return F.sum(F.greatest(minutes_col, F.lit(0.0))) / 60
