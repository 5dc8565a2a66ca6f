"""Batch job that builds the published mart and its three monthly rollups from CSV downloads."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skymart.eras import ERAS, Eras
from skymart.functions.clocks import WrapMode
from skymart.operators.epidemic import monthly_epidemic
from skymart.operators.flights import (
    aggregate_punctuality_with_invalid_count,
    monthly_ontime,
)
from skymart.operators.mart import enrich_fact, join_fact, replicate_mart_rows
from skymart.operators.traffic import monthly_traffic
from skymart.sources import csv_files
from skymart.sources.csv_files import DOWNLOAD_DIALECT, Dialect
from skymart.sources.files import Folder
from skymart.sources.schemas import CODE_LOOKUP, MART, ONTIME_REPORT, TRAFFIC_REPORT


class BuildResult(NamedTuple):
    """A job's output rows and the number of operated flights with an invalid clock time."""

    rows: DataFrame
    invalid_clocks: int


def monthly_epidemic_from_csv(
    spark: SparkSession, series: str, dialect: Dialect = DOWNLOAD_DIALECT
) -> DataFrame:
    """Compute monthly sums per state from the epidemic CSV, whose columns are mapped by position."""
    return monthly_epidemic(csv_files.read_epidemic_csv(spark, series, dialect))


def monthly_traffic_from_csv(
    spark: SparkSession,
    traffic: str,
    dialect: Dialect = DOWNLOAD_DIALECT,
    infer: bool = False,
) -> DataFrame:
    """Compute monthly domestic totals from the traffic files that match a path pattern."""
    return monthly_traffic(
        csv_files.read_by_name(spark, traffic, TRAFFIC_REPORT, dialect, infer)
    )


def monthly_ontime_from_csv(
    spark: SparkSession,
    ontime: str,
    carriers: str,
    dialect: Dialect = DOWNLOAD_DIALECT,
    infer: bool = False,
) -> BuildResult:
    """Compute monthly mean delays from on-time files matching a path pattern, with carrier names from the lookup."""
    flights = csv_files.read_by_name(spark, ontime, ONTIME_REPORT, dialect, infer)
    punctuality, invalid_time_count = aggregate_punctuality_with_invalid_count(flights)
    carrier_lookup = csv_files.read_by_name(
        spark, carriers, CODE_LOOKUP, dialect, infer
    )
    return BuildResult(monthly_ontime(punctuality, carrier_lookup), invalid_time_count)


def run_mart_job(
    spark: SparkSession,
    ontime: str,
    carriers: str,
    traffic: str,
    series: str,
    output: str,
    *,
    single_file: bool = True,
    wrap: WrapMode = "edge_hours",
    eras: Eras = ERAS,
    dialect: Dialect = DOWNLOAD_DIALECT,
    infer: bool = False,
) -> BuildResult:
    """Build the mart from four CSV inputs, write it to ``output`` and return it as written.

    The mart's grain is carrier, month and state pair rather than flight, and dashboard tools expect a single
    file; pass ``single_file=False`` to write in parallel. If ``output`` exists, the job fails before reading
    any input. ``infer`` enables schema inference for all inputs except ``series``; see `csv_files.read_by_name`.
    """
    if Folder(spark, output).exists():
        raise FileExistsError(f"The output folder {output} exists.")
    flights = csv_files.read_by_name(spark, ontime, ONTIME_REPORT, dialect, infer)
    carrier_lookup = csv_files.read_by_name(
        spark, carriers, CODE_LOOKUP, dialect, infer
    )
    traffic_by_month = monthly_traffic_from_csv(spark, traffic, dialect, infer)
    series_by_month = monthly_epidemic_from_csv(spark, series, dialect)

    punctuality, invalid_time_count = aggregate_punctuality_with_invalid_count(
        flights, wrap
    )
    mart = replicate_mart_rows(
        enrich_fact(join_fact(punctuality, traffic_by_month), series_by_month, eras),
        carrier_lookup,
        eras,
    )
    output_dialect = csv_files.write_csv(mart, output, single_file)
    return BuildResult(
        csv_files.read_by_position(spark, output, MART, output_dialect),
        invalid_time_count,
    )
