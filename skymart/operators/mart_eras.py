"""Mart extracts by era or route end (origin or destination), for consumers that need only a subset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.eras import ERAS, Eras
from skymart.operators.flights import DELAY_CAUSES
from skymart.operators.joins import null_as_zero_join
from skymart.operators.mart import (
    ROUTE_ENDS,
    REQUIRED_COLUMNS,
    RouteEnd,
    MartInputs,
    attach_series,
    build_mart,
    route_month_fact,
)
from skymart.sources.schemas import FACT, MART
from skymart.workspace import checkpoint


def build_baseline_era(fact: DataFrame, eras: Eras = ERAS) -> DataFrame:
    """Return the baseline-era fact rows in the mart schema, with null epidemic columns."""
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in MART
        if field.name not in FACT.names
    }
    return fact.where(F.col("year").isin(*eras.baseline)).withColumns(null_columns)


def build_affected_era_extract(
    fact: DataFrame, series: DataFrame, route_end: RouteEnd, eras: Eras = ERAS
) -> DataFrame:
    """Return all affected-era fact rows with the epidemic metrics for ``route_end``, null where unmatched."""
    return attach_series(
        fact.where(F.col("year").isin(*eras.affected)), series, route_end, eras
    )


def join_end_extracts(origin_extract: DataFrame, dest_extract: DataFrame) -> DataFrame:
    """Join two `build_affected_era_extract` results on all fact columns to produce mart rows.

    The join keys include floating-point means, so both extracts must come from the same materialized fact
    table. Prefer `build_mart` when the inputs are available: it produces the same rows without this join.
    """
    joined = null_as_zero_join(
        origin_extract.where("has_origin_series"),
        dest_extract.where("has_dest_series"),
        REQUIRED_COLUMNS,
        DELAY_CAUSES,
    )
    series_key = {
        "covidyear": F.col("year"),
        "covidmonth": F.col("month"),
        "state": F.col("origin_state_abr"),
    }
    return joined.withColumns(series_key).select(*MART.names)


def mart_from_extracts(
    fact: DataFrame, series: DataFrame, eras: Eras = ERAS
) -> DataFrame:
    """Assemble the mart from the three extracts of a materialized fact table that includes duplicates."""
    affected = join_end_extracts(
        *[
            build_affected_era_extract(fact, series, route_end, eras)
            for route_end in ROUTE_ENDS
        ]
    )
    return build_baseline_era(fact, eras).unionByName(affected)


def mart_baseline_era_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows for the pre-epidemic years."""
    return build_baseline_era(
        _build_fact_with_duplicates(MartInputs.read(spark, data_dir))
    )


def mart_affected_era_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows for the epidemic years."""
    return build_mart(
        MartInputs.read(spark, data_dir).where(F.col("year").isin(*ERAS.affected))
    )


def fact_with_origin_epidemic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fact rows for the epidemic years, with origin state metrics where available."""
    inputs = MartInputs.read(spark, data_dir)
    return build_affected_era_extract(
        _build_fact_with_duplicates(inputs), inputs.series(), "origin"
    )


def fact_with_dest_epidemic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fact rows for the epidemic years, with destination state metrics where available."""
    inputs = MartInputs.read(spark, data_dir)
    return build_affected_era_extract(
        _build_fact_with_duplicates(inputs), inputs.series(), "dest"
    )


def mart_from_extracts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart from its baseline, origin and destination extracts, as a cross-check."""
    inputs = MartInputs.read(spark, data_dir)
    return mart_from_extracts(
        checkpoint(_build_fact_with_duplicates(inputs)), inputs.series()
    )


def _build_fact_with_duplicates(inputs: MartInputs) -> DataFrame:
    return route_month_fact(inputs.flights, inputs.carriers, inputs.segments)
