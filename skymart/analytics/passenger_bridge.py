"""Decompose each carrier's change in passengers from the baseline, using Spark SQL over temporary views.

The views stay registered in the session so that analysts can drill down from a carrier to its routes.
"""

from pyspark.sql import DataFrame, SparkSession

from skymart.eras import ERAS, Eras
from skymart.sources.tables import read_table

PASSENGER_REPORTS_SQL = """
SELECT unique_carrier, origin, dest, year, month, departures_performed AS departures, seats, passengers
FROM traffic_reports
WHERE data_source IN ('DU', 'DF') AND unique_carrier IS NOT NULL AND passengers IS NOT NULL
  AND departures_performed > 0 AND seats > 0
"""

BASELINE_ROUTE_TOTALS_SQL = """
SELECT unique_carrier, origin, dest, month, sum(departures) / {baseline_length} AS departures,
       sum(seats) / {baseline_length} AS seats, sum(passengers) / {baseline_length} AS passengers
FROM passenger_reports
WHERE year IN ({baseline_years})
GROUP BY unique_carrier, origin, dest, month
"""

AFFECTED_ROUTE_TOTALS_SQL = """
SELECT unique_carrier, origin, dest, year, month, sum(departures) AS departures, sum(seats) AS seats,
       sum(passengers) AS passengers
FROM passenger_reports
WHERE year IN ({affected_years})
GROUP BY unique_carrier, origin, dest, year, month
"""

# For a route on only one side of the full join, the last three terms are null, so their sums exclude it.
PASSENGER_BRIDGE_SQL = """
SELECT unique_carrier, year, month,
       coalesce(sum(usual.passengers), 0) AS baseline_passengers,
       coalesce(sum(flown.passengers), 0) AS passengers,
       sum(if(flown.departures IS NULL, -usual.passengers, 0)) AS dropped_effect,
       sum(if(usual.departures IS NULL, flown.passengers, 0)) AS opened_effect,
       coalesce(sum((flown.departures - usual.departures) * usual.passengers / usual.departures), 0)
           AS frequency_effect,
       coalesce(sum((flown.seats - flown.departures * usual.seats / usual.departures)
                    * usual.passengers / usual.seats), 0) AS size_effect,
       coalesce(sum(flown.passengers - flown.seats * usual.passengers / usual.seats), 0) AS occupancy_effect
FROM affected_route_totals flown
FULL JOIN (SELECT *, explode(array({affected_years})) AS year FROM baseline_route_totals) usual
    USING (unique_carrier, origin, dest, year, month)
GROUP BY unique_carrier, year, month
"""

_DERIVED_VIEWS = {
    "passenger_reports": PASSENGER_REPORTS_SQL,
    "baseline_route_totals": BASELINE_ROUTE_TOTALS_SQL,
    "affected_route_totals": AFFECTED_ROUTE_TOTALS_SQL,
}


def register_route_views(segments: DataFrame, eras: Eras = ERAS) -> None:
    """Create or replace four lazily evaluated temporary views.

    ``traffic_reports`` exposes the segments; ``passenger_reports`` keeps domestic ones with departures and seats.
    ``baseline_route_totals`` has totals per carrier, route and calendar month, averaged over the baseline years.
    ``affected_route_totals`` has totals per carrier, route and month of the affected years.
    """
    segments.createOrReplaceTempView("traffic_reports")
    for view_name, sql_template in _DERIVED_VIEWS.items():
        _run_sql(segments.sparkSession, sql_template, eras).createOrReplaceTempView(
            view_name
        )


def passenger_bridge(segments: DataFrame, eras: Eras = ERAS) -> DataFrame:
    """Split ``passengers - baseline_passengers`` into five additive effects per carrier and affected month.

    Two effects cover dropped and opened routes. Continuing routes are decomposed into frequency, seats per flight
    and load factor, in that order. Each effect is computed with the later factors held at their baseline.
    """
    register_route_views(segments, eras)
    return _run_sql(segments.sparkSession, PASSENGER_BRIDGE_SQL, eras)


def sql_passenger_bridge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's change in passengers, split into routes, frequency, aircraft size and occupancy."""
    return passenger_bridge(read_table(spark, data_dir, "segments"))


def _run_sql(spark: SparkSession, sql_template: str, eras: Eras) -> DataFrame:
    """Run a SQL template with the years inlined as literals, so that year filters are pushed down to the scan."""
    baseline, affected = (
        ", ".join(f"{year:d}" for year in years)
        for years in (eras.baseline, eras.affected)
    )
    return spark.sql(
        sql_template.format(
            baseline_years=baseline,
            baseline_length=len(eras.baseline),
            affected_years=affected,
        )
    )
