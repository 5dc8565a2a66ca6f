"""Aircraft-level reports: turnarounds, delay propagation and groundings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.operators.flights import LATE_MINUTES, get_flights_with_valid_times
from skymart.operators.ordered import OrderedGroups
from skymart.operators.partitioning import has_skewed_key
from skymart.operators.rows import get_latest_per_key
from skymart.sources.tables import read_table

AIRCRAFT_DAY = ("tail_num", "fl_date")
LEG_ORDER = ("planned_dep", "record_id")

MIN_GROUNDED_DAYS = 60


def group_aircraft_rotations(flights: DataFrame, *extra_columns: str) -> OrderedGroups:
    """Group `get_flights_with_valid_times` rows by aircraft and day in schedule order, keeping ``extra_columns``.

    If each day fits in one task, a single shuffle by date covers both deduplicating records and sorting the legs.
    Otherwise, check for skew by aircraft and day: a real aircraft flies only a few legs, but a placeholder tail
    number can have arbitrarily many.
    """
    if has_skewed_key(flights, ["fl_date"]):
        needs_slicing = has_skewed_key(flights.dropna(subset="tail_num"), AIRCRAFT_DAY)
    else:
        flights = flights.repartition("fl_date")
        needs_slicing = False
    legs = get_flights_with_valid_times(flights, ("tail_num", *extra_columns)).dropna(
        subset="tail_num"
    )
    return OrderedGroups.of(legs, AIRCRAFT_DAY, LEG_ORDER, needs_slicing)


def aircraft_turnarounds(flights: DataFrame) -> DataFrame:
    """Compute mean planned and actual ground time between consecutive same-day legs, per airport and month.

    ``recovered`` counts late arrivals after which the aircraft still departed on time.
    """
    legs = (
        group_aircraft_rotations(flights)
        .with_previous("inbound", ["dest", "planned_dep", "planned_arr", "arr_minutes"])
        .rows()
    )
    inbound = F.col("inbound")
    planned_turnaround = F.col("planned_dep") - inbound["planned_arr"]
    arrives_same_day = inbound["planned_arr"] >= inbound["planned_dep"]
    arrived_late = inbound["arr_minutes"] >= LATE_MINUTES
    return (
        legs.where(
            (inbound["dest"] == F.col("origin"))
            & arrives_same_day
            & (planned_turnaround > 0)
        )
        .groupBy(
            F.col("origin").alias("airport"),
            F.year("fl_date").alias("year"),
            F.month("fl_date").alias("month"),
        )
        .agg(
            F.count("*").alias("turnarounds"),
            F.avg(planned_turnaround).alias("planned_minutes"),
            F.avg(
                planned_turnaround + F.col("dep_minutes") - inbound["arr_minutes"]
            ).alias("actual_minutes"),
            F.count_if(arrived_late).alias("late_inbound"),
            F.count_if(arrived_late & (F.col("dep_minutes") < LATE_MINUTES)).alias(
                "recovered"
            ),
        )
    )


def delay_propagation_chains(flights: DataFrame) -> DataFrame:
    """Trace each chain of propagated delays back to its root leg.

    A leg inherits a delay if it reports a late-aircraft delay and the previous leg arrived late at its origin.
    """
    inbound_arrived_late = (F.col("inbound.dest") == F.col("origin")) & (
        F.col("inbound.arr_minutes") > 0
    )
    inherits_delay = (
        (F.col("late_aircraft_delay") > 0) & inbound_arrived_late
    ).eqNullSafe(True)
    root_fields = {
        "root_record_id": "record_id",
        "root_origin": "origin",
        "root_delay": "arr_minutes",
    }
    root_struct = F.struct(
        *[F.col(column).alias(name) for name, column in root_fields.items()]
    )
    return (
        group_aircraft_rotations(flights, "late_aircraft_delay")
        .with_previous("inbound", ["dest", "arr_minutes"])
        .with_latest("root", F.when(~inherits_delay, root_struct))
        .where(inherits_delay)
        .rows()
        .select("*", "root.*")
        .groupBy("root_record_id", *AIRCRAFT_DAY, "root_origin", "root_delay")
        .agg(
            F.count("*").cast("int").alias("legs_affected"),
            F.sum("late_aircraft_delay").alias("inherited_minutes"),
            F.max_by("dest", F.struct(*LEG_ORDER)).alias("last_dest"),
        )
    )


def fleet_groundings(
    flights: DataFrame, min_idle_days: int = MIN_GROUNDED_DAYS
) -> DataFrame:
    """Find groundings of at least ``min_idle_days``, with the aircraft's last destination and return date.

    An ongoing grounding extends to the latest date in ``flights`` and has a null ``returned_on``.
    """
    operated_flights = flights.where(
        (F.col("cancelled") == 0) & F.isnotnull("tail_num")
    )
    last_legs = get_latest_per_key(
        operated_flights.select(
            *AIRCRAFT_DAY, "crs_dep_time", "record_id", "dest", "op_unique_carrier"
        ),
        AIRCRAFT_DAY,
        order=("crs_dep_time", "record_id"),
    )
    end_date_exclusive = flights.agg(F.date_add(F.max("fl_date"), 1)).scalar()
    return (
        last_legs.withColumn(
            "returned_on",
            F.lead("fl_date").over(Window.partitionBy("tail_num").orderBy("fl_date")),
        )
        .select(
            "tail_num",
            F.col("fl_date").alias("last_flown"),
            (
                F.datediff(F.coalesce("returned_on", end_date_exclusive), "fl_date") - 1
            ).alias("idle_days"),
            "returned_on",
            F.col("dest").alias("parked_at"),
            "op_unique_carrier",
        )
        .where(F.col("idle_days") >= min_idle_days)
    )


def aircraft_turnarounds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report planned and actual aircraft turnaround times per airport and month."""
    return aircraft_turnarounds(read_table(spark, data_dir, "flights"))


def delay_propagation_chains_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays propagated through an aircraft's daily rotation, traced back to the root flight."""
    return delay_propagation_chains(read_table(spark, data_dir, "flights"))


def fleet_groundings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aircraft grounded for at least 60 days, where they were parked and whether they returned to service."""
    return fleet_groundings(read_table(spark, data_dir, "flights"))
