"""Market reports: load factors, cargo, routes and competition.

Each report aggregates segments by route or carrier first. Window functions run only over those aggregates, so
partition sizes are bounded by the date range or the number of airports.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.functions.dates import first_day_of, month_index
from skymart.functions.measures import leader, mean_of_ratios, safe_divide, total
from skymart.functions.names import DATA_SOURCE_LABELS, lookup_label
from skymart.operators.calendar import with_run_number, year_before
from skymart.operators.traffic import (
    carries_domestic_passengers,
    is_domestic,
    filter_passenger_legs,
)
from skymart.sources.tables import read_table, read_tables

CARRIER_ROUTE = ("unique_carrier", "origin", "dest")

TOP_ROUTES = 5
ESTABLISHED_MONTHS = 3
SUSPENDED_MONTHS = 2
HHI_SCALE = 10_000


def traffic_by_source_and_class(
    segments: DataFrame, service_classes: DataFrame
) -> DataFrame:
    """Compute monthly traffic totals, including international, per labelled data source and service class."""
    group_keys = ["year", "month", "data_source", "class"]
    measures = ["passengers", "seats", "payload", "freight", "mail"]
    class_lookup = service_classes.select(
        F.col("code").alias("class"), F.col("description").alias("class_description")
    )
    return (
        segments.groupBy(*group_keys)
        .agg(
            F.count("*").alias("segment_rows"),
            *[F.sum(measure).alias(measure) for measure in measures],
        )
        .join(class_lookup, "class", "left")
        .withColumn(
            "carrier_origin", lookup_label(F.col("data_source"), DATA_SOURCE_LABELS)
        )
        .select(
            *group_keys,
            "carrier_origin",
            "class_description",
            "segment_rows",
            *measures,
        )
    )


def load_factor_measures(segments: DataFrame) -> DataFrame:
    """Compute the mart's mean of row ratios and the seat- and mile-weighted load factors, per carrier and month."""
    miles = F.when(F.col("distance") > 0, F.col("distance"))
    return (
        segments.where(is_domestic() & (F.col("seats") > 0) & F.isnotnull("passengers"))
        .groupBy("unique_carrier", "year", "month")
        .agg(
            F.count("*").alias("segment_rows"),
            mean_of_ratios("passengers", "seats").alias("mean_of_ratios"),
            (F.sum("passengers") / F.sum("seats")).alias("seat_load_factor"),
            F.sum(F.col("passengers") * miles).alias("passenger_miles"),
            F.sum(F.col("seats") * miles).alias("seat_miles"),
        )
        .withColumn(
            "mile_load_factor",
            safe_divide(F.col("passenger_miles"), F.col("seat_miles")),
        )
    )


def cargo_shift(segments: DataFrame) -> DataFrame:
    """Sum belly and freighter cargo and count converted routes, per carrier and quarter.

    A route is converted if it now carries cargo on flights without seats and had only flights with seats a year earlier.
    """
    cargo = F.greatest("freight", F.lit(0)) + F.greatest("mail", F.lit(0))
    has_seats = F.col("seats") > 0
    route_totals = (
        segments.where(F.isnotnull("unique_carrier") & (F.col("seats") >= 0))
        .groupBy(
            *CARRIER_ROUTE,
            "year",
            F.ceil(F.col("month") / 3).cast("int").alias("quarter"),
        )
        .agg(
            total(cargo, where=has_seats).alias("belly_pounds"),
            total(cargo, where=~has_seats).alias("freighter_pounds"),
            F.bool_and(has_seats).alias("seats_only"),
        )
        .withColumn(
            "had_seats_only", F.bool_and("seats_only").over(year_before(CARRIER_ROUTE))
        )
    )
    belly_pounds = F.sum("belly_pounds")
    freighter_pounds = F.sum("freighter_pounds")
    return route_totals.groupBy("unique_carrier", "year", "quarter").agg(
        belly_pounds.alias("belly_pounds"),
        freighter_pounds.alias("freighter_pounds"),
        safe_divide(freighter_pounds, belly_pounds + freighter_pounds).alias(
            "freighter_share"
        ),
        F.count_if(F.col("had_seats_only") & (F.col("freighter_pounds") > 0)).alias(
            "converted_routes"
        ),
    )


def top_routes_per_state(segments: DataFrame, top_n: int = TOP_ROUTES) -> DataFrame:
    """Return each state's ``top_n`` busiest departing routes per year, with prior-year rank and passengers."""
    route_keys = ["origin_state_abr", "origin", "dest"]
    rank_window = Window.partitionBy("origin_state_abr", "year").orderBy(
        F.desc("passengers"), "origin", "dest"
    )
    state_year_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        segments.where(carries_domestic_passengers() & F.isnotnull("origin_state_abr"))
        .groupBy(*route_keys, "year")
        .agg(F.sum("passengers").alias("passengers"))
        .select(
            "origin_state_abr",
            "year",
            F.row_number().over(rank_window).alias("place"),
            "origin",
            "dest",
            "passengers",
            (F.col("passengers") / F.sum("passengers").over(state_year_window)).alias(
                "share"
            ),
        )
        .withColumns(
            {
                f"previous_{name}": F.max(name).over(year_before(route_keys))
                for name in ("place", "passengers")
            }
        )
        .where(F.col("place") <= top_n)
    )


def route_suspensions(segments: DataFrame) -> DataFrame:
    """Find service gaps of at least two months on passenger routes served for at least the three preceding months.

    An ongoing suspension extends to the latest month in ``segments`` and has a null ``resumed_in``.
    """
    served_months = (
        segments.where(carries_domestic_passengers() & F.isnotnull("unique_carrier"))
        .select(*CARRIER_ROUTE, month_index().alias("served"))
        .distinct()
    )
    end_month_exclusive = segments.agg(F.max(month_index()) + 1).scalar()
    return (
        with_run_number(served_months, CARRIER_ROUTE, F.col("served"))
        .groupBy(*CARRIER_ROUTE, "run")
        .agg(F.min("served").alias("started"), (F.max("served") + 1).alias("stopped"))
        .withColumn(
            "resumed",
            F.lead("started").over(Window.partitionBy(*CARRIER_ROUTE).orderBy("run")),
        )
        .select(
            *CARRIER_ROUTE,
            first_day_of(F.col("stopped")).alias("suspended_from"),
            (F.coalesce("resumed", end_month_exclusive) - F.col("stopped")).alias(
                "months_out"
            ),
            first_day_of(F.col("resumed")).alias("resumed_in"),
            (F.col("stopped") - F.col("started")).alias("months_served_before"),
        )
        .where(
            (F.col("months_out") >= SUSPENDED_MONTHS)
            & (F.col("months_served_before") >= ESTABLISHED_MONTHS)
        )
    )


def market_concentration(segments: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and the leading carrier per undirected airport pair and year."""
    market_keys = {
        "airport_a": F.least("origin", "dest"),
        "airport_b": F.greatest("origin", "dest"),
    }
    carrier_total = F.col("carried")
    market_total = F.sum("carried")
    return (
        filter_passenger_legs(segments)
        .dropna(subset="unique_carrier")
        .withColumns(market_keys)
        .groupBy(*market_keys, "year", "unique_carrier")
        .agg(F.sum("passengers").alias("carried"))
        .repartition(*market_keys)
        .groupBy(*market_keys, "year")
        .agg(
            market_total.alias("passengers"),
            F.count("*").alias("carriers"),
            (
                HHI_SCALE
                * F.sum(carrier_total * carrier_total)
                / (market_total * market_total)
            ).alias("hhi"),
            leader(F.col("unique_carrier"), carrier_total).alias("leader"),
            (F.max(carrier_total) / market_total).alias("leader_share"),
        )
        .withColumn("previous_hhi", F.max("hhi").over(year_before(list(market_keys))))
    )


def traffic_by_source_and_class_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly traffic by data source and service class, including international traffic the mart excludes."""
    return traffic_by_source_and_class(
        *read_tables(spark, data_dir, "segments", "service_classes")
    )


def load_factor_measures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report three load factor measures per carrier and month."""
    return load_factor_measures(read_table(spark, data_dir, "segments"))


def cargo_shift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shift of cargo from passenger aircraft to cargo-only flights."""
    return cargo_shift(read_table(spark, data_dir, "segments"))


def top_routes_per_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's five busiest departing routes per year."""
    return top_routes_per_state(read_table(spark, data_dir, "segments"))


def route_suspensions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when carriers suspended established routes, for how long, and whether service resumed."""
    return route_suspensions(read_table(spark, data_dir, "segments"))


def market_concentration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report market concentration per airport pair and year."""
    return market_concentration(read_table(spark, data_dir, "segments"))
