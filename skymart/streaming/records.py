"""Record-level streaming jobs that deduplicate on-time records or enrich them with epidemic metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.eras import ERAS
from skymart.functions.dates import year_month
from skymart.operators.epidemic import deduplicate_state_days
from skymart.operators.joins import broadcast_if_small
from skymart.operators.mart import ROUTE_ENDS
from skymart.operators.partitioning import small_splits
from skymart.operators.rows import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    get_latest_per_key_partitioned,
)
from skymart.sources.schemas import LONG, ONTIME_REPORT, layout, get_field_types
from skymart.sources.versioned import VersionedTable
from skymart.streaming.runner import run, stream_to_table

# Maps each epidemic metric added to a flight to its output column suffix.
EPIDEMIC_COLUMN_ALIASES = {
    "new_cases": "new_cases",
    "case_density": "density",
    "cdc_transmission_level": "level",
}

_STORED_REPORT = layout(
    get_field_types(ONTIME_REPORT) | dict.fromkeys(FINGERPRINT_COLUMNS, LONG)
)


def deduplicate_new_reports(reports_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct reports with their fingerprints, excluding fingerprints already in ``existing_df``.

    Both inputs share a single shuffle, where an existing fingerprint takes precedence over matching reports, so
    only the fingerprint and date of existing rows are read. Each output task holds one month, ready to be written.
    """
    seen_df = existing_df.select(
        *FINGERPRINT_COLUMNS, "fl_date", F.lit(True).alias("seen")
    )
    combined_df = reports_df.withColumns(fingerprint(reports_df.columns)).unionByName(
        seen_df, allowMissingColumns=True
    )
    return (
        get_latest_per_key_partitioned(
            combined_df, FINGERPRINT_COLUMNS, ["seen"], _flight_month()
        )
        .where(F.isnull("seen"))
        .drop("seen")
    )


def maintain_distinct_reports(
    flights: DataFrame, path: str, interval: str | None = None
) -> DataFrame:
    """Append incoming reports, dropping exact duplicates. Corrections are kept as separate reports.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would need unbounded state. The output table
    already holds every report, so each batch is deduplicated against the stored partitions for its flight months.
    """
    table = VersionedTable(
        flights.sparkSession,
        f"{path}/table",
        {"flight_month": _flight_month()},
        rebalance=False,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            deduplicate_new_reports(
                batch_df, table.read(table.partitions_of(batch_df))
            ),
            batch_id=batch_id,
        )

    table.create_if_missing(_STORED_REPORT)
    with small_splits(flights.sparkSession):
        stored_df = stream_to_table(
            flights.select(*ONTIME_REPORT.names), table, process_batch, path, interval
        )
    return stored_df.drop(*FINGERPRINT_COLUMNS)


def enrich_with_epidemic(flights: DataFrame, epidemic: DataFrame) -> DataFrame:
    """Filter flights to the epidemic years and add the daily metrics for their origin and destination states."""
    metrics_df = broadcast_if_small(
        deduplicate_state_days(epidemic, list(EPIDEMIC_COLUMN_ALIASES))
    )
    enriched_df = flights.where(F.col("fl_date").between(*ERAS.affected_days)).select(
        "record_id", "fl_date", "origin_state_abr", "dest_state_abr"
    )
    for route_end in ROUTE_ENDS:
        join_keys = [f"{route_end}_state_abr", "fl_date"]
        metric_columns = [
            f"{route_end}_{suffix}" for suffix in EPIDEMIC_COLUMN_ALIASES.values()
        ]
        enriched_df = enriched_df.join(
            metrics_df.toDF(*join_keys, *metric_columns), join_keys, "left"
        ).select(*enriched_df.columns, *metric_columns)
    return enriched_df


def maintain_tagged_flights(
    flights: DataFrame, epidemic: DataFrame, path: str, interval: str | None = None
) -> DataFrame:
    """Append the output of `enrich_with_epidemic` to a table. Spark's file sink guarantees exactly-once writes."""
    enriched_df = enrich_with_epidemic(flights, epidemic)
    table_path = f"{path}/table"
    run(
        enriched_df.writeStream.format("parquet").option("path", table_path),
        path,
        interval,
    )
    return flights.sparkSession.read.schema(enriched_df.schema).parquet(table_path)


def _flight_month() -> Column:
    return year_month(F.col("fl_date"))
