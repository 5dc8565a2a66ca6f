"""Resumable year-by-year backfill of the mart. An interrupted run loses at most one year's work."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.eras import ERAS
from skymart.operators.mart import MartInputs, build_mart
from skymart.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class Backfill:
    """Backfill of a mart partitioned by year. Each year's rows and completion marker are committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ["year"])

    def finished_years(self) -> dict[int, int]:
        """Map each completed year to the number of the run that completed it."""
        return dict(self.table.notes().get("finished_years", []))

    def run(self, inputs: MartInputs, years: Sequence[int] = ERAS.years) -> list[int]:
        """Build any ``years`` not yet completed, and return the years built.

        Each year reads only its own reports. Partial output from an interrupted run was never committed, so
        the new output replaces it.
        """
        completed = self.finished_years()
        run_no = max(completed.values(), default=0) + 1
        pending = [year for year in years if year not in completed]
        mart = build_mart(inputs)
        for year in pending:
            completed[year] = run_no
            self.table.replace(
                mart.where(F.col("year") == year),
                [(year,)],
                finished_years=list(completed.items()),
            )
            log.info("Run %d finished the mart for %d.", run_no, year)
        return pending

    def control_totals(self) -> DataFrame:
        """Return the stored mart's monthly row, carrier and passenger counts, with each year's run number."""
        run_by_year = F.create_map(
            *[F.lit(value) for pair in self.finished_years().items() for value in pair]
        )
        return (
            self.table.read()
            .groupBy("year", "month")
            .agg(
                F.count("*").alias("mart_rows"),
                F.count_distinct("op_unique_carrier").alias("carriers"),
                F.sum("passengers").alias("passengers"),
            )
            .withColumn("run_no", run_by_year[F.col("year")])
        )
