"""The mart: monthly punctuality joined to traffic, with epidemic metrics for each route's origin and destination.

Both large inputs are aggregated to one row per carrier, month and state pair before any join, and each is
scanned once. The published mart has two quirks that consumers rely on, and both are preserved intentionally:

* A row in the affected era is dropped unless it is complete and both states have epidemic data for that month.
* A carrier code with k distinct lookup descriptions yields k identical rows, or k * k in the affected era.

`distinct_mart` disables the second quirk and `corrected_mart` disables both.
"""

from __future__ import annotations

import datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.eras import ERAS, Eras
from skymart.functions.measures import any_null
from skymart.operators.epidemic import (
    MONTHLY_COLUMN_NAMES,
    monthly_epidemic,
    monthly_epidemic_closing,
)
from skymart.operators.flights import (
    DELAY_CAUSES,
    ROUTE_MONTH,
    aggregate_route_punctuality,
)
from skymart.operators.rows import repeat_rows
from skymart.operators.traffic import monthly_traffic
from skymart.sources.schemas import FACT, MART
from skymart.sources.tables import read_tables

RouteEnd = Literal["origin", "dest"]
ROUTE_ENDS: tuple[RouteEnd, RouteEnd] = ("origin", "dest")

# Delay causes are null when no flight was late, so they are excluded from the completeness check.
REQUIRED_COLUMNS = tuple(name for name in FACT.names if name not in DELAY_CAUSES)


class MartInputs(NamedTuple):
    """The mart's four source tables."""

    flights: DataFrame
    carriers: DataFrame
    segments: DataFrame
    epidemic_daily: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> MartInputs:
        return cls(*read_tables(spark, data_dir, *cls._fields))

    def where(self, condition: Column) -> MartInputs:
        """Filter flights and segments by ``condition``."""
        return self._replace(
            flights=self.flights.where(condition),
            segments=self.segments.where(condition),
        )

    def landed_before(self, cutoff: datetime.datetime) -> MartInputs:
        """Keep flights and segments ingested before ``cutoff``, which is timezone-naive like ``landed_at``."""
        return self.where(
            F.col("landed_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
        )

    def fact(self) -> DataFrame:
        """Build the fact table from these inputs with `join_fact`, without duplicates."""
        return join_fact(
            aggregate_route_punctuality(self.flights), monthly_traffic(self.segments)
        )

    def series(self) -> DataFrame:
        return monthly_epidemic(self.epidemic_daily)


def get_epidemic_columns(route_end: RouteEnd) -> list[str]:
    """Return the mart's five epidemic column names for the origin or destination."""
    return [f"{route_end}state{name}" for name in MONTHLY_COLUMN_NAMES.values()]


def join_fact(punctuality: DataFrame, traffic: DataFrame) -> DataFrame:
    """Join punctuality to monthly traffic on carrier, month and state pair, returning the 23 fact columns.

    State names must match exactly, and unmatched rows are dropped.
    """
    traffic = traffic.withColumnRenamed("unique_carrier", "op_unique_carrier")
    return (
        punctuality.drop("unique_carrier_name")
        .join(traffic, list(ROUTE_MONTH))
        .select(*FACT.names)
    )


def with_copy_count(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``copies``: the number of distinct lookup descriptions, including null, for the row's carrier.

    Carrying this count and replicating rows only in the final step avoids having to identify duplicates
    by comparing floating-point means.
    """
    description_counts = (
        carriers.select(F.col("code").alias("op_unique_carrier"), "description")
        .distinct()
        .groupBy("op_unique_carrier")
        .agg(F.count("*").alias("copies"))
    )
    return df.join(description_counts, "op_unique_carrier", "left").withColumn(
        "copies", F.coalesce("copies", F.lit(1))
    )


def mart_copy_count(eras: Eras = ERAS) -> Column:
    """Return how many times a retained row appears in the mart: ``copies``, squared in the affected era."""
    copies = F.col("copies")
    return F.when(F.col("year").isin(*eras.affected), copies * copies).otherwise(copies)


def route_month_fact(
    flights: DataFrame, carriers: DataFrame, segments: DataFrame
) -> DataFrame:
    """Build the fact table for all years, with one copy of each row per distinct carrier description."""
    fact = join_fact(aggregate_route_punctuality(flights), monthly_traffic(segments))
    return repeat_rows(with_copy_count(fact, carriers), F.col("copies")).select(
        *FACT.names
    )


def attach_series(
    fact: DataFrame, series: DataFrame, route_end: RouteEnd, eras: Eras = ERAS
) -> DataFrame:
    """Left-join the affected era's monthly ``series`` metrics for the origin or destination state.

    All rows are kept. ``has_<route_end>_series`` distinguishes a missing month from one with all-null metrics.
    """
    match_flag = f"has_{route_end}_series"
    state_series = series.where(F.col("covidyear").isin(*eras.affected)).select(
        F.col("covidyear").alias("year"),
        F.col("covidmonth").alias("month"),
        F.col("state").alias(f"{route_end}_state_abr"),
        *[
            F.col(name).alias(alias)
            for name, alias in zip(
                MONTHLY_COLUMN_NAMES.values(), get_epidemic_columns(route_end)
            )
        ],
        F.lit(True).alias(match_flag),
    )
    joined = fact.join(
        state_series, ["year", "month", f"{route_end}_state_abr"], "left"
    )
    return joined.select(
        *fact.columns,
        *get_epidemic_columns(route_end),
        F.isnotnull(match_flag).alias(match_flag),
    )


def with_outcome(fact: DataFrame, series: DataFrame, eras: Eras = ERAS) -> DataFrame:
    """Join the origin and destination series and add ``outcome``, the reason each row is kept or dropped."""
    has_origin = F.col("has_origin_series")
    has_dest = F.col("has_dest_series")
    outcome = (
        F.when(~F.col("year").isin(*eras.years), "outside_years")
        .when(F.col("year").isin(*eras.baseline), "baseline")
        .when(~has_origin & ~has_dest, "no_series_both")
        .when(~has_origin, "no_series_origin")
        .when(~has_dest, "no_series_dest")
        .when(any_null(REQUIRED_COLUMNS), "null_fact")
        .otherwise("enriched")
    )
    return _attach_both_ends(fact, series, eras).withColumn("outcome", outcome)


def is_kept() -> Column:
    """Check whether a row's ``outcome`` qualifies it for the mart."""
    return F.col("outcome").isin("baseline", "enriched")


def enrich_fact(fact: DataFrame, series: DataFrame, eras: Eras = ERAS) -> DataFrame:
    """Return the retained fact rows in the mart's 36-column schema. The series key comes from the origin."""
    series_key = {
        "covidyear": "year",
        "covidmonth": "month",
        "state": "origin_state_abr",
    }
    return (
        with_outcome(fact.where(F.col("year").isin(*eras.years)), series, eras)
        .where(is_kept())
        .withColumns(
            {
                name: F.when(F.col("has_origin_series"), F.col(source))
                for name, source in series_key.items()
            }
        )
        .select(*MART.names)
    )


def replicate_mart_rows(
    mart: DataFrame, carriers: DataFrame, eras: Eras = ERAS
) -> DataFrame:
    """Replicate distinct mart rows to match the duplicate counts of the published mart."""
    return repeat_rows(with_copy_count(mart, carriers), mart_copy_count(eras)).select(
        *MART.names
    )


def distinct_mart(inputs: MartInputs, eras: Eras = ERAS) -> DataFrame:
    """Build the mart without duplicates. Reports should aggregate this version."""
    return enrich_fact(inputs.fact(), inputs.series(), eras)


def build_mart(inputs: MartInputs, eras: Eras = ERAS) -> DataFrame:
    """Build the mart as published, including duplicates."""
    return replicate_mart_rows(distinct_mart(inputs, eras), inputs.carriers, eras)


def corrected_mart(
    flights: DataFrame, segments: DataFrame, epidemic: DataFrame, eras: Eras = ERAS
) -> DataFrame:
    """Build the mart with its known data quality issues corrected.

    Delays wrap around midnight at any hour, running totals use month-end values, the carrier lookup
    causes no fan-out, and a missing series or measure leaves nulls instead of dropping the row.
    """
    fact = join_fact(
        aggregate_route_punctuality(flights, wrap="nearest"), monthly_traffic(segments)
    )
    series = monthly_epidemic_closing(epidemic).withColumnsRenamed(
        {"year": "covidyear", "month": "covidmonth", **MONTHLY_COLUMN_NAMES}
    )
    enriched = _attach_both_ends(
        fact.where(F.col("year").isin(*eras.years)), series, eras
    )
    return enriched.select(
        *FACT.names, *get_epidemic_columns("origin"), *get_epidemic_columns("dest")
    )


def route_month_fact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly punctuality joined to monthly traffic, for all years."""
    return route_month_fact(
        *read_tables(spark, data_dir, "flights", "carriers", "segments")
    )


def _attach_both_ends(fact: DataFrame, series: DataFrame, eras: Eras) -> DataFrame:
    return attach_series(
        attach_series(fact, series, "origin", eras), series, "dest", eras
    )
