"""Load raw on-time and traffic downloads into typed tables, quarantining malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.ingest.lines import (
    LINE_KEY,
    QUARANTINE_COLUMNS,
    extract_headers,
    read_records,
)
from skymart.ingest.manifest import CONTENT_KEY, summarize_files, find_original_uploads
from skymart.sources.landing import in_family
from skymart.sources.quarantine import QuarantineResult, write_with_quarantine
from skymart.sources.schemas import ONTIME_REPORT, TRAFFIC_REPORT
from skymart.sources.tables import read_table
from skymart.sources.versioned import VersionedTable
from skymart.workspace import checkpoint_and_measure, new_temp_path


def ingest_ontime(
    landed_lines: DataFrame, path: str, skip_copies: bool = False
) -> QuarantineResult:
    """Write the on-time downloads to a typed table partitioned by year and month.

    Malformed lines are quarantined with their file path, line number, raw text and the reason in ``status``.
    With ``skip_copies``, files that duplicate the content of an earlier upload are skipped.
    """
    lines = landed_lines.where(in_family("delay"))
    headers = extract_headers(lines)
    if skip_copies:
        headers = headers.join(_deduplicate_uploads(lines), "file_path", "left_semi")
    records = read_records(lines, headers, ONTIME_REPORT)
    result = write_with_quarantine(
        records, F.col("status") == "ok", path, partition_by=["year", "month"]
    )
    return QuarantineResult(
        result.clean.drop("line"), result.quarantined.select(*QUARANTINE_COLUMNS)
    )


def ingest_traffic(landed_lines: DataFrame, path: str) -> QuarantineResult:
    """Incrementally load new traffic downloads into ``path`` and return the full clean and quarantine tables.

    Files are deduplicated by content, regardless of name, both within and across runs. The ledger of loaded
    files is committed last to make retries idempotent: if a run fails before that commit, the retry reuses
    its load number and overwrites its rows.
    """
    spark = landed_lines.sparkSession
    ledger = VersionedTable(spark, f"{path}/loaded_files")
    load_no = ledger.notes().get("loads", 0) + 1
    is_quarantined = (F.col("status") != "ok").cast("int")
    table = VersionedTable(
        spark,
        f"{path}/records",
        {"quarantined": is_quarantined, "load_no": F.lit(load_no)},
    )

    lines = landed_lines.where(in_family("passengers"))
    new_files = _deduplicate_uploads(lines)
    if ledger.exists():
        new_files = new_files.join(
            ledger.read(), list(CONTENT_KEY), "left_anti"
        ).select(*new_files.columns)
    new_files, file_count = checkpoint_and_measure(new_files, F.count("*"))
    if file_count or not table.exists():
        records = read_records(
            lines,
            extract_headers(lines).join(new_files, "file_path", "left_semi"),
            TRAFFIC_REPORT,
        )
        table.replace(records, [(0, load_no), (1, load_no)])
        ledger.append(new_files, loads=load_no)

    partitions = table.partitions()
    quarantine_partitions = {partition for partition in partitions if partition[0]}
    return QuarantineResult(
        table.read(partitions - quarantine_partitions).select(
            *LINE_KEY, *TRAFFIC_REPORT.names
        ),
        table.read(quarantine_partitions).select(*QUARANTINE_COLUMNS),
    )


def ontime_csv_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed on-time record with its load status and, if valid, its typed values."""
    result = ingest_ontime(
        read_table(spark, data_dir, "landed_lines"), new_temp_path(spark, "ontime")
    )
    return result.clean.unionByName(
        result.quarantined.drop("line"), allowMissingColumns=True
    )


def traffic_csv_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid landed traffic records, excluding duplicate uploads."""
    return ingest_traffic(
        read_table(spark, data_dir, "landed_lines"), new_temp_path(spark, "traffic")
    ).clean


def _deduplicate_uploads(lines: DataFrame) -> DataFrame:
    return find_original_uploads(summarize_files(lines)).select(
        F.col("original").alias("file_path"), *CONTENT_KEY
    )
