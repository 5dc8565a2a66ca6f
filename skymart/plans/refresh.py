"""Incremental refresh of the stored mart, rebuilding only the monthly partitions affected by new records."""

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.eras import ERAS
from skymart.functions.measures import any_of
from skymart.operators.mart import MartInputs, build_mart
from skymart.sources.versioned import Partition, VersionedTable
from skymart.workspace import new_temp_path

log = logging.getLogger(__name__)

INITIAL_BUILD_CUTOFF = datetime.datetime(2021, 7, 1)


class MonthlyMart:
    """The mart partitioned by year and month, with a 37th column, ``refreshed``, that flags rebuilt partitions.

    The table metadata tracks the row count and latest ingestion timestamp per input table and month. A refresh
    therefore needs no date range and detects new records regardless of their timestamps.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, ["year", "month"])

    def read(self) -> DataFrame:
        return self._table.read()

    def build(self, inputs: MartInputs, landed_before: datetime.datetime) -> None:
        """Build and overwrite the full mart from records ingested before ``landed_before``."""
        filtered_inputs = inputs.landed_before(landed_before)
        self._table.overwrite(
            build_mart(filtered_inputs).withColumn("refreshed", F.lit(False)),
            tallies=_collect_monthly_input_stats(filtered_inputs),
        )

    def refresh(self, inputs: MartInputs) -> list[Partition]:
        """Rebuild and return the (year, month) partitions whose inputs have changed since the last run.

        ``inputs`` must contain the full tables, because each partition is rebuilt from all of its rows. Changes to
        the carrier lookup or the epidemic series are not detected and require a full `build`.
        """
        if not self._table.exists():
            raise FileNotFoundError(
                "The mart must be built before it can be refreshed."
            )
        current_stats = _collect_monthly_input_stats(inputs)
        stored_stats = map(tuple, self._table.notes().get("tallies", []))
        changed_months = sorted(
            {
                (year, month)
                for year, month, *_ in set(current_stats).symmetric_difference(
                    stored_stats
                )
            }
        )
        if changed_months:
            mart = build_mart(inputs.where(_in_months(changed_months))).withColumn(
                "refreshed", F.lit(True)
            )
            self._table.replace(mart, changed_months, tallies=current_stats)
        log.info("Refreshed %d months of the mart.", len(changed_months))
        return changed_months


def mart_incremental_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart built as of mid-2021 and then incrementally refreshed, with rebuilt months flagged."""
    inputs = MartInputs.read(spark, data_dir)
    mart = MonthlyMart(spark, new_temp_path(spark, "monthly_mart"))
    mart.build(inputs, INITIAL_BUILD_CUTOFF)
    mart.refresh(inputs)
    return mart.read()


def _collect_monthly_input_stats(inputs: MartInputs) -> list[tuple]:
    """Collect (year, month, table, row count, latest ingestion time), at most two per month of the mart's years."""
    filtered_inputs = inputs.where(F.col("year").isin(*ERAS.years))
    flights, segments = (
        df.select("year", "month", F.lit(name).alias("table"), "landed_at")
        for name, df in (
            ("flights", filtered_inputs.flights),
            ("segments", filtered_inputs.segments),
        )
    )
    grouped = flights.union(segments).groupBy("year", "month", "table")
    return list(
        map(
            tuple,
            grouped.agg(F.count("*"), F.max("landed_at").cast("string")).collect(),
        )
    )


def _in_months(months: list[Partition]) -> Column:
    """Build a filter for ``months``, comparing the columns directly so that predicate pushdown can skip files."""
    return any_of(
        (F.col("year") == year)
        & F.col("month").isin(
            [month for partition_year, month in months if partition_year == year]
        )
        for year in sorted({year for year, _ in months})
    )
