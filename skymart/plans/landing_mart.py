"""End-to-end job that builds the mart from a landing folder of raw, partly malformed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.ingest.reports import ingest_ontime, ingest_traffic
from skymart.ingest.series import store_current_series
from skymart.operators.mart import MartInputs, build_mart
from skymart.sources.tables import read_tables, write_table
from skymart.sources.versioned import VersionedTable
from skymart.workspace import new_temp_path


def run_landing_job(
    landed_lines: DataFrame, carriers: DataFrame, path: str
) -> DataFrame:
    """Ingest the three source feeds into typed tables, build the mart from them and return it as stored.

    Unlike `run_mart_job`, this handles schema drift, malformed lines, duplicate uploads and revised
    epidemic data. Writes ``ontime``, ``traffic``, ``series`` and ``mart`` under ``path``.
    """
    flights = ingest_ontime(landed_lines, f"{path}/ontime", skip_copies=True).clean
    segments = ingest_traffic(landed_lines, f"{path}/traffic").clean
    series_table = VersionedTable(landed_lines.sparkSession, f"{path}/series")
    store_current_series(landed_lines, series_table)
    epidemic = series_table.read().withColumn("date", F.col("date").cast("string"))
    return write_table(
        build_mart(MartInputs(flights, carriers, segments, epidemic)), f"{path}/mart"
    )


def mart_from_landing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the raw files in the landing folder, quarantining malformed lines."""
    inputs = read_tables(spark, data_dir, "landed_lines", "carriers")
    return run_landing_job(*inputs, new_temp_path(spark, "landing_mart"))
