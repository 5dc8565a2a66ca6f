"""Publishing for downstream consumers: catalog tables, the map feed and the corrected mart."""

from pyspark.sql import DataFrame, SparkSession

from skymart.operators.joins import broadcast_if_small
from skymart.operators.mart import ROUTE_ENDS, MartInputs, build_mart, corrected_mart
from skymart.sources.catalog import declare_csv_table, read_files_like
from skymart.sources.csv_files import (
    LOSSLESS_DIALECT,
    Dialect,
    add_csv_files,
    common_dialect,
    write_csv,
)
from skymart.sources.schemas import DASHBOARD_MART, DEST_STATES, ORIGIN_STATES
from skymart.sources.tables import publish_table, read_tables
from skymart.workspace import new_temp_path

# Schemas of the tables in a dashboard folder. Each table's file names are prefixed with the table name.
_DASHBOARD_TABLES = {
    "mart": DASHBOARD_MART,
    "origin_states": ORIGIN_STATES,
    "dest_states": DEST_STATES,
}


def declare_mart_table(
    spark: SparkSession, path: str, table: str, dialect: Dialect = LOSSLESS_DIALECT
) -> DataFrame:
    """Register the mart's CSV folder in the catalog as ``table``, with 32-bit measures, and return its rows."""
    declare_csv_table(spark, table, DASHBOARD_MART, path, dialect)
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": table})


def add_coordinates(
    mart: DataFrame, origin_states: DataFrame, dest_states: DataFrame
) -> DataFrame:
    """Append the latitude and longitude of the origin and destination states, as strings.

    Rows with no match in either lookup are dropped, and a duplicate state in a lookup duplicates its rows.
    """
    for route_end, states in zip(ROUTE_ENDS, (origin_states, dest_states)):
        coordinate_columns = {
            axis: f"{route_end}_state_{axis}" for axis in ("latitude", "longitude")
        }
        state_lookup = states.withColumnsRenamed(
            {f"{route_end}_state": f"{route_end}_state_abr", **coordinate_columns}
        )
        mart = mart.join(
            broadcast_if_small(state_lookup), f"{route_end}_state_abr"
        ).select(*mart.columns, *coordinate_columns.values())
    return mart


def write_dashboard_folder(
    mart: DataFrame, origin_states: DataFrame, dest_states: DataFrame, path: str
) -> Dialect:
    """Write the mart and both coordinate lookups to one folder as CSV, and return the dialect for reading them."""
    tables = zip(_DASHBOARD_TABLES, (mart, origin_states, dest_states))
    return common_dialect([add_csv_files(df, path, prefix=name) for name, df in tables])


def load_dashboard_feed(
    spark: SparkSession,
    path: str,
    table_prefix: str,
    dialect: Dialect = LOSSLESS_DIALECT,
) -> DataFrame:
    """Load the mart from a dashboard folder and add state coordinates.

    Registers ``<table_prefix>_mart``, ``_origin_states`` and ``_dest_states`` if they don't exist. All three
    share the same location, so each read is filtered to that table's files.
    """
    tables = []
    for name, schema in _DASHBOARD_TABLES.items():
        declare_csv_table(spark, f"{table_prefix}_{name}", schema, path, dialect)
        tables.append(
            read_files_like(spark.table(f"{table_prefix}_{name}"), f"{name}-%")
        )
    return add_coordinates(*tables)


def publish_corrected_mart(
    flights: DataFrame,
    segments: DataFrame,
    epidemic: DataFrame,
    path: str,
    overwrite: bool = False,
) -> DataFrame:
    """Write `corrected_mart` as a plain Parquet table partitioned by year and return it as stored."""
    return publish_table(
        corrected_mart(flights, segments, epidemic), path, ["year"], overwrite
    )


def mart_external_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart as CSV and query it through an external table, as dashboards do."""
    path = new_temp_path(spark, "mart")
    dialect = write_csv(build_mart(MartInputs.read(spark, data_dir)), path)
    return declare_mart_table(spark, path, _folder_name(path), dialect)


def geo_presentation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart and read it back with origin and destination coordinates."""
    path = new_temp_path(spark, "dashboard")
    state_lookups = read_tables(spark, data_dir, "origin_states", "dest_states")
    dialect = write_dashboard_folder(
        build_mart(MartInputs.read(spark, data_dir)), *state_lookups, path
    )
    return load_dashboard_feed(spark, path, _folder_name(path), dialect)


def mart_corrected_publish_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart with its known data quality issues corrected and return it as stored."""
    inputs = read_tables(spark, data_dir, "flights", "segments", "epidemic_daily")
    return publish_corrected_mart(*inputs, new_temp_path(spark, "corrected_mart"))


def _folder_name(path: str) -> str:
    return path.rpartition("/")[2]
