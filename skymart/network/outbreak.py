"""Earliest possible arrival of each state's first cases at each airport via operated flights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators.epidemic import deduplicate_state_days
from skymart.operators.iteration import iterate_until_converged
from skymart.operators.joins import broadcast_if_small
from skymart.sources.tables import read_tables
from skymart.workspace import checkpoint

_FLOWN, _IDLE = "x", "."
_LEGS_PER_CHECK = 4


def outbreak_earliest_arrival(flights: DataFrame, epidemic: DataFrame) -> DataFrame:
    """Compute the earliest arrival date and days since the first cases, per source state and reachable airport.

    Airports in the source state are reached on the date of its first cases. From there, a path takes at most
    one leg per day, with no limit on layover time or number of legs.

    Flights are aggregated once into a timetable with one row per route. Each iteration then relaxes the outgoing
    edges of airports whose arrival date just improved, using each route's next departure, until no date improves.
    """
    routes = checkpoint(_build_timetable(flights))
    # Self-loops preserve each airport's arrival date for the next iteration.
    self_loops = routes.select(
        F.explode(F.array("airport", "dest")).alias("airport")
    ).distinct()
    self_loops = self_loops.withColumn("dest", F.col("airport"))
    edges = broadcast_if_small(
        routes.drop("states").unionByName(self_loops, allowMissingColumns=True)
    )

    first_cases = (
        deduplicate_state_days(epidemic, ["cases"])
        .where(F.col("cases") > 0)
        .groupBy(F.col("state").alias("source_state"))
        .agg(F.min("date").alias("start"))
    )
    initial_arrivals = (
        routes.select(F.explode("states").alias("source_state"), "airport")
        .distinct()
        .join(first_cases, "source_state")
        .withColumns({"reached_on": F.col("start"), "improved": F.lit(True)})
    )

    is_self_loop = F.isnull("calendar")
    previous_arrival = F.min(F.when(is_self_loop, F.col("reached_on")))
    earliest_arrival = F.least(
        previous_arrival, F.min(_next_departure(after="reached_on"))
    )

    def relax_edges(arrivals: DataFrame) -> DataFrame:
        return (
            arrivals.join(edges, "airport")
            .where(is_self_loop | F.col("improved"))
            .groupBy("source_state", "start", F.col("dest").alias("airport"))
            .agg(
                earliest_arrival.alias("reached_on"),
                (~earliest_arrival.eqNullSafe(previous_arrival)).alias("improved"),
            )
            .dropna(subset="reached_on")
        )

    return iterate_until_converged(
        initial_arrivals, relax_edges, F.col("improved"), _LEGS_PER_CHECK
    ).select(
        "source_state",
        "airport",
        "reached_on",
        F.datediff("reached_on", "start").alias("days_after"),
    )


def outbreak_earliest_arrival_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest date on which each state's first cases could have reached each airport."""
    return outbreak_earliest_arrival(
        *read_tables(spark, data_dir, "flights", "epidemic_daily")
    )


def _build_timetable(flights: DataFrame) -> DataFrame:
    """Build one row per ``airport``-``dest`` route with its origin ``states`` and operating dates.

    ``calendar`` encodes each day after the base date ``eve`` as one character, e.g. "x..xx", so finding the
    next departure is a string search instead of a scan over an array of dates.
    """
    base_date = F.date_sub(F.get("days", 0), 1)

    def encode_departure(day: Column, index: Column) -> Column:
        return F.lpad(
            F.lit(_FLOWN),
            F.datediff(day, F.coalesce(F.get("days", index - 1), base_date)),
            _IDLE,
        )

    calendar = F.array_join(F.transform("days", encode_departure), "")
    return (
        flights.where(F.col("cancelled") == 0)
        .select("origin", "dest", "origin_state_abr", "fl_date")
        .distinct()
        .groupBy(F.col("origin").alias("airport"), "dest")
        .agg(
            F.sort_array(F.collect_set("fl_date")).alias("days"),
            F.collect_set("origin_state_abr").alias("states"),
        )
        .select(
            "airport",
            "dest",
            "states",
            base_date.alias("eve"),
            calendar.alias("calendar"),
        )
    )


def _next_departure(after: str) -> Column:
    """Return a `_build_timetable` row's first departure date later than column ``after``, or null if none."""
    position = F.position(
        F.lit(_FLOWN), "calendar", F.greatest(F.datediff(after, "eve"), F.lit(0)) + 1
    )
    return F.date_add("eve", F.nullifzero(position))
