"""Precomputed aggregates for the dashboard: the map layer, the era comparison and the traffic cube."""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.eras import ERAS
from skymart.functions.cells import parse_cell
from skymart.functions.measures import added, total
from skymart.operators.mart import ROUTE_ENDS, MartInputs, distinct_mart
from skymart.operators.traffic import is_domestic
from skymart.sources.schemas import DOUBLE
from skymart.sources.tables import read_table, write_table
from skymart.workspace import new_temp_path

# The cube dimensions (dashboard filters) and the bit each sets in ``rolled_up`` when it is rolled up.
CUBE_DIMENSION_BITS = {
    "year": 8,
    "month": 4,
    "unique_carrier": 2,
    "origin_state_abr": 1,
}
CUBE_MEASURES = ("passengers", "seats", "freight", "mail")


def state_month_map(
    mart: DataFrame, epidemic_series: DataFrame, origin_states: DataFrame
) -> DataFrame:
    """Aggregate the deduplicated ``mart`` by state and month: passenger flows, delay, new cases and coordinates.

    Intrastate travel counts as both outbound and inbound. The delay is the passenger-weighted mean departure
    delay. Missing or duplicate coordinates never drop or duplicate a row.
    """
    endpoints = [
        F.struct(
            F.col(f"{end}_state_abr").alias("state"),
            F.lit(end == "origin").alias("outbound"),
        )
        for end in ROUTE_ENDS
    ]
    passengers = F.col("passengers")
    is_outbound = F.col("outbound")
    weight = F.when(
        is_outbound & (passengers > 0) & F.isnotnull("dep_delay"), passengers
    )
    flows = (
        mart.select(
            F.inline(F.array(*endpoints)), "year", "month", "passengers", "dep_delay"
        )
        .dropna(subset="state")
        .groupBy("state", "year", "month")
        .agg(
            total(passengers, where=is_outbound).alias("outbound_passengers"),
            total(passengers, where=~is_outbound).alias("inbound_passengers"),
            (F.sum(weight * F.col("dep_delay")) / F.sum(weight)).alias("dep_delay"),
        )
    )
    cases = epidemic_series.select("state", "covidyear", "covidmonth", "newcases").toDF(
        "state", "year", "month", "new_cases"
    )
    coordinates = origin_states.groupBy(F.col("origin_state").alias("state")).agg(
        *[
            F.min(parse_cell(F.col(axis), DOUBLE)).alias(axis)
            for axis in ("latitude", "longitude")
        ]
    )
    return flows.join(cases, ["state", "year", "month"], "left").join(
        coordinates, "state", "left"
    )


def carrier_era_comparison(mart: DataFrame) -> DataFrame:
    """Compare routes, traffic and delay before and during the epidemic, per carrier in the deduplicated ``mart``."""
    era_conditions = {
        "baseline": F.col("year").isin(*ERAS.baseline),
        "affected": F.col("year").isin(*ERAS.affected),
    }
    sum_measures = {"passengers": "passengers", "freight": "freight"}
    mean_measures = {"occupancy": "occupancy_ratio", "arr_delay": "arr_delay"}

    def split_by_era(measures: dict[str, str]) -> dict[str, Column]:
        return {
            f"{era}_{name}": F.when(in_era, F.col(column))
            for name, column in measures.items()
            for era, in_era in era_conditions.items()
        }

    state_pairs = mart.groupBy(
        "op_unique_carrier", "origin_state_nm", "dest_state_nm"
    ).agg(
        *[F.bool_or(in_era).alias(era) for era, in_era in era_conditions.items()],
        *[
            F.sum(value).alias(name)
            for name, value in split_by_era(sum_measures | mean_measures).items()
        ],
        *[
            F.count(value).alias(f"{name}_rows")
            for name, value in split_by_era(mean_measures).items()
        ],
    )
    in_baseline = F.col("baseline")
    in_affected = F.col("affected")
    return state_pairs.groupBy("op_unique_carrier").agg(
        F.count_if(in_baseline).alias("baseline_pairs"),
        F.count_if(in_affected).alias("affected_pairs"),
        F.count_if(in_baseline & ~in_affected).alias("pairs_dropped"),
        F.count_if(in_affected & ~in_baseline).alias("pairs_added"),
        *[F.sum(name).alias(name) for name in split_by_era(sum_measures)],
        *[
            F.try_divide(F.sum(name), F.sum(f"{name}_rows")).alias(name)
            for name in split_by_era(mean_measures)
        ],
    )


def traffic_cube(segments: DataFrame) -> DataFrame:
    """Compute domestic totals for all 16 grouping sets of the dashboard's four dimensions.

    ``rolled_up`` has a bit set for each rolled-up dimension, which distinguishes a subtotal from a real null.
    Segments are pre-aggregated at the finest grain, so only those aggregates are expanded 16 times.
    """
    domestic_segments = segments.where(is_domestic())
    occupancy = F.try_divide("passengers", "seats")
    sum_exprs = [F.sum(measure).alias(measure) for measure in CUBE_MEASURES]
    mean_occupancy = F.try_divide(F.sum("occupancy_sum"), F.sum("occupancy_rows"))
    totals = (
        domestic_segments.groupBy(*CUBE_DIMENSION_BITS)
        .agg(
            *sum_exprs,
            F.sum(occupancy).alias("occupancy_sum"),
            F.count(occupancy).alias("occupancy_rows"),
        )
        .cube(*CUBE_DIMENSION_BITS)
        .agg(
            _grouping_mask(CUBE_DIMENSION_BITS),
            *sum_exprs,
            mean_occupancy.alias("occupancy_ratio"),
        )
    )
    return (
        totals.unionByName(
            _count_routes_per_cell(domestic_segments), allowMissingColumns=True
        )
        .groupBy("rolled_up", *CUBE_DIMENSION_BITS)
        .agg(
            *[
                F.max(measure).alias(measure)
                for measure in (*CUBE_MEASURES, "routes", "occupancy_ratio")
            ]
        )
    )


def state_month_map_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map layer: inbound and outbound passengers, departure delay and new cases per state and month."""
    inputs = MartInputs.read(spark, data_dir)
    return state_month_map(
        distinct_mart(inputs),
        inputs.series(),
        read_table(spark, data_dir, "origin_states"),
    )


def carrier_era_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's traffic, occupancy and delay before and during the epidemic."""
    return carrier_era_comparison(distinct_mart(MartInputs.read(spark, data_dir)))


def traffic_cube_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the domestic traffic cube over year, month, carrier and origin state, and return the stored table."""
    return write_table(
        traffic_cube(read_table(spark, data_dir, "segments")),
        new_temp_path(spark, "traffic_cube"),
    )


def _count_routes_per_cell(segments: DataFrame) -> DataFrame:
    """Compute the exact distinct count of ``routes`` in each cube cell.

    Distinct counts are not additive, so each route must be shuffled once per grouping set. Its months are
    encoded as a bitmask so that one row is shuffled instead of twelve.
    """
    dimensions = [name for name in CUBE_DIMENSION_BITS if name != "month"]
    route_keys = ["origin", "dest"]
    grouping_sets = [
        [*subset, *route_keys]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    month = F.col("month")
    is_month_rolled_up = F.isnull("month")
    return (
        segments.groupBy(*dimensions, *route_keys)
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), month)).alias("months"))
        .groupingSets(grouping_sets, *dimensions, *route_keys)
        .agg(_grouping_mask(dimensions), F.bit_or("months").alias("months"))
        .withColumn("month", F.explode(F.lit([None, *range(1, 13)])))
        .where(is_month_rolled_up | (F.bit_get("months", month) == 1))
        .withColumn(
            "rolled_up",
            F.col("rolled_up")
            + is_month_rolled_up.cast("int") * CUBE_DIMENSION_BITS["month"],
        )
        .groupBy("rolled_up", *CUBE_DIMENSION_BITS)
        .agg(F.count("*").alias("routes"))
    )


def _grouping_mask(dimensions: Iterable[str]) -> Column:
    return added(
        F.grouping(name) * CUBE_DIMENSION_BITS[name] for name in dimensions
    ).alias("rolled_up")
