"""Count offered and missed connections per airport without a self-join on flights.

At a hub, the number of inbound/outbound flight pairs grows quadratically with traffic, so the pairs are never
materialized. Instead, for each airport, carrier and day:

1. Explode each flight into two movements, a departure and an arrival. If a day is too large for one task,
   pre-aggregate by planned and actual minute, so the number of distinct minutes bounds the row count.
2. Count each arrival's connecting departures with a sliding window sum over planned minutes.
3. Count those that departed too early with a running sum over actual minutes. The sum is partitioned by
   planned minute and by block of minutes, so a few partial sums cover an arrival's whole layover window.
4. Exclude return flights to the arrival's origin: repeat the steps above per neighbouring airport and
   subtract those counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.functions.measures import total
from skymart.operators.flights import get_flights_with_valid_times
from skymart.operators.partitioning import (
    repartition_by_row_count,
    count_rows_and_detect_skew,
)
from skymart.sources.tables import read_table

MIN_PLANNED_LAYOVER_MINUTES = 45
MAX_PLANNED_LAYOVER_MINUTES = 180
MIN_ACTUAL_LAYOVER_MINUTES = 30

_CARRIER_DAY = ("op_unique_carrier", "fl_date")
# ``neighbour`` is the airport at the other end of the flight, or null for the scope covering all neighbours.
_SCOPE_KEY = ("airport", *_CARRIER_DAY, "neighbour")
# Both windows sort by the scope key, which is much faster with its hash as the leading column.
_HASHED_SCOPE_KEY = ("scope_hash", *_SCOPE_KEY)
_BLOCK_MINUTES = 8


def missed_connections(flights: DataFrame) -> DataFrame:
    """Count offered and missed same-day connections per airport, carrier and month.

    A connection has a planned layover of 45 to 180 minutes and is missed if the actual layover is under 30.
    Each flight expands into many rows to sort after the shuffle, so partitions are sized by flight count rather
    than by shuffle bytes.
    """
    flight_count, is_skewed = count_rows_and_detect_skew(flights, _CARRIER_DAY)
    if is_skewed:
        grouped_by_minute = _build_movements(flights).groupBy(
            *_SCOPE_KEY, "departs", "planned", "actual"
        )
        pre_aggregated = grouped_by_minute.agg(
            *[F.sum(name).alias(name) for name in ("departures", "arrivals")]
        )
        movements = repartition_by_row_count(pre_aggregated, _SCOPE_KEY, flight_count)
    else:
        # Every step operates within one carrier and day, so this is the only large shuffle on this path.
        movements = _build_movements(
            repartition_by_row_count(flights, _CARRIER_DAY, flight_count)
        )
    sign = F.when(F.isnull("neighbour"), 1).otherwise(-1)
    return (
        _count_missed_connections(
            _count_offered_connections(
                movements.withColumn("scope_hash", F.xxhash64(*_SCOPE_KEY))
            )
        )
        .groupBy(
            "airport",
            "op_unique_carrier",
            F.year("fl_date").alias("year"),
            F.month("fl_date").alias("month"),
        )
        .agg(
            total(sign * F.col("arrivals") * F.col("offered")).alias("connections"),
            total(sign * F.col("arrivals") * F.col("missed")).alias("missed"),
        )
        .where(F.col("connections") > 0)
        .withColumn("missed_share", F.col("missed") / F.col("connections"))
    )


def missed_connections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report same-carrier connections per airport and month, and how many were missed due to delays."""
    return missed_connections(read_table(spark, data_dir, "flights"))


def _build_movements(flights: DataFrame) -> DataFrame:
    """Explode flights into arrival and departure rows with their ``planned`` and ``actual`` minutes.

    Each movement appears in both the per-neighbour and the all-neighbours scope. An arrival's ``actual``
    includes the minimum layover, so it is the earliest minute at which its passengers can depart.
    """

    def build_movement(
        airport_col: str, neighbour_col: str, direction: str, transfer_minutes: int
    ) -> Column:
        planned = F.col(f"planned_{direction}")
        return F.struct(
            F.col(airport_col).alias("airport"),
            F.col(neighbour_col).alias("neighbour"),
            F.lit(direction == "dep").alias("departs"),
            planned.alias("planned"),
            (
                planned + F.col(f"{direction}_minutes").cast("int") + transfer_minutes
            ).alias("actual"),
        )

    movement_pair = F.array(
        build_movement("origin", "dest", "dep", 0),
        build_movement("dest", "origin", "arr", MIN_ACTUAL_LAYOVER_MINUTES),
    )
    is_departure = F.col("departs")
    return (
        get_flights_with_valid_times(flights)
        .select(*_CARRIER_DAY, "planned_dep", F.inline(movement_pair))
        .where(F.col("planned") >= F.col("planned_dep"))
        .withColumn("neighbour", F.explode(F.array("neighbour", F.lit(None))))
        .withColumns(
            {
                "departures": F.when(is_departure, 1),
                "arrivals": F.when(~is_departure, 1),
            }
        )
    )


def _count_offered_connections(movements: DataFrame) -> DataFrame:
    """Add ``offered`` (departures in an arrival's layover window) and ``broken`` (part of a missed connection).

    Keep only arrivals that have a connection and departures flagged as ``broken``.
    """
    planned_window = Window.partitionBy(*_HASHED_SCOPE_KEY).orderBy("planned")
    outbound_window = planned_window.rangeBetween(
        MIN_PLANNED_LAYOVER_MINUTES, MAX_PLANNED_LAYOVER_MINUTES
    )
    inbound_window = planned_window.rangeBetween(
        -MAX_PLANNED_LAYOVER_MINUTES, -MIN_PLANNED_LAYOVER_MINUTES
    )
    is_departure = F.col("departs")
    actual = F.col("actual")
    has_missed_connection = F.when(
        is_departure, actual < F.max(F.when(~is_departure, actual)).over(inbound_window)
    ).otherwise(actual > F.min(F.when(is_departure, actual)).over(outbound_window))
    with_counts = movements.withColumns(
        {
            "offered": F.sum("departures").over(outbound_window),
            "broken": has_missed_connection,
        }
    )
    return with_counts.where(
        F.when(is_departure, F.col("broken")).otherwise(F.col("offered") > 0)
    )


def _count_missed_connections(movements: DataFrame) -> DataFrame:
    """Return arrival rows with partial ``offered`` and ``missed`` counts that sum to each arrival's totals."""
    planned = F.col("planned")
    is_departure = F.col("departs")
    slots = F.when(is_departure, _slots_for_minute(planned)).otherwise(
        _slots_for_range(
            planned + MIN_PLANNED_LAYOVER_MINUTES, planned + MAX_PLANNED_LAYOVER_MINUTES
        )
    )
    # Arrivals sort first on ties, so a departure in the same minute does not count as missed.
    actual_window = Window.partitionBy(*_HASHED_SCOPE_KEY, "slot").orderBy(
        "actual", "departs"
    )
    cumulative_window = actual_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        movements.select(
            "*",
            F.posexplode_outer(F.when(F.col("broken"), slots)).alias(
                "nth_slot", "slot"
            ),
        )
        .withColumn("missed", F.sum("departures").over(cumulative_window))
        .where(~is_departure)
        .withColumn(
            "offered", F.when(F.col("nth_slot") > 0, 0).otherwise(F.col("offered"))
        )
    )


def _slots_for_minute(minute: Column) -> Column:
    """Return the slot IDs for a minute and its block. Minute IDs count up from 0 and block IDs down from -1."""
    return F.array(minute, -1 - _block_index(minute))


def _slots_for_range(first_minute: Column, last_minute: Column) -> Column:
    """Return the slot IDs covering an inclusive minute range: whole blocks, plus single minutes at the edges."""
    first_block = _block_index(first_minute + _BLOCK_MINUTES - 1)
    end_block = _block_index(last_minute + 1)
    return F.concat(
        _range_array(first_minute, first_block * _BLOCK_MINUTES),
        _range_array(-end_block, -first_block),
        _range_array(end_block * _BLOCK_MINUTES, last_minute + 1),
    )


def _block_index(minute: Column) -> Column:
    return F.floor(minute / _BLOCK_MINUTES).cast("int")


def _range_array(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())
