"""Incrementally update monthly epidemic sums as new extracts of the time series land."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.dates import year_month
from skymart.functions.measures import total
from skymart.ingest.series import get_accepted_lines, get_latest_metrics
from skymart.operators.epidemic import MONTHLY_COLUMN_NAMES
from skymart.sources.landing import in_family
from skymart.sources.schemas import INT, LONG, TEXT, layout
from skymart.sources.versioned import VersionedTable
from skymart.streaming.runner import stream_to_table

log = logging.getLogger(__name__)

_MONTHLY_SUMS = layout(
    {
        "state": TEXT,
        "year": INT,
        "month": INT,
        "days_reported": INT,
        **dict.fromkeys(MONTHLY_COLUMN_NAMES.values(), LONG),
    }
)


def aggregate_monthly_sums(daily_df: DataFrame) -> DataFrame:
    """Count the reported days and sum the five metrics per state and month."""
    return daily_df.groupBy(
        "state", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.count("*").cast("int").alias("days_reported"),
        *[F.sum(metric).alias(name) for metric, name in MONTHLY_COLUMN_NAMES.items()],
    )


def maintain_monthly_epidemic(
    landed_lines: DataFrame, path: str, interval: str | None = None
) -> DataFrame:
    """Maintain `aggregate_monthly_sums` over the latest metrics. Each extract must arrive within a single batch.

    A revision must replace a day's previous values, which a running sum can't do. The latest record per state
    and day is therefore stored in ``<path>/days``, and each batch recomputes the affected months. A late-arriving
    older extract never overwrites newer records, so replaying a partially applied batch is idempotent.

    Lines that arrive without their file's header can't be parsed. They are logged and counted in the
    ``headerless_lines`` commit note of ``<path>/table``. Redeliver the complete file to ingest them.
    """
    spark = landed_lines.sparkSession
    daily_table = VersionedTable(
        spark, f"{path}/days", {"report_month": year_month(F.col("date"))}
    )
    monthly_table = VersionedTable(
        spark, f"{path}/table", {"report_month": F.col("year") * 100 + F.col("month")}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_metrics(get_accepted_lines(batch_df))
        affected_partitions = daily_table.merge(
            latest_df,
            lambda existing_df, updates_df: get_latest_metrics(
                existing_df.unionByName(updates_df)
            ),
        )
        headerless_count = monthly_table.notes().get(
            "headerless_lines", 0
        ) + _report_headerless(batch_df)
        monthly_table.replace(
            aggregate_monthly_sums(daily_table.read(affected_partitions)),
            affected_partitions,
            batch_id=batch_id,
            headerless_lines=headerless_count,
        )

    monthly_table.create_if_missing(_MONTHLY_SUMS)
    return stream_to_table(landed_lines, monthly_table, process_batch, path, interval)


def _report_headerless(lines_df: DataFrame) -> int:
    grouped_by_file = lines_df.where(in_family("series")).groupBy("file_path")
    file_stats_df = grouped_by_file.agg(
        F.count("*").alias("lines"),
        F.bool_or(F.col("line_no") == 1).alias("has_header"),
    )
    count, example_path = (
        file_stats_df.where(~F.col("has_header"))
        .agg(total(F.col("lines")), F.min("file_path"))
        .first()
    )
    if count:
        log.warning(
            "Left out %d epidemic lines that came without their header, such as those of %s.",
            count,
            example_path,
        )
    return count
