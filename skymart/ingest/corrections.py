"""Upsert resent and corrected carrier records into a table with one current row per flight."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.dates import year_month
from skymart.operators.flights import current_flights
from skymart.operators.partitioning import small_splits
from skymart.sources.tables import read_table
from skymart.sources.versioned import Partition, VersionedTable
from skymart.workspace import new_temp_path

# Records that landed in or before this year form the initial batch.
FIRST_DELIVERY_YEAR = 2019


class CurrentFlights:
    """Flight table partitioned by the month of ``fl_date``, which is part of the key and so never changes."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, {"flight_month": _flight_month()}, rebalance=False
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of flights, rewriting only the affected month partitions.

        The most recently landed record is kept, so merges are idempotent and order-independent. An interrupted
        merge leaves the table unchanged.
        """
        self._merge(batch, self._table.partitions_of(batch))

    def merge_history(
        self, flights: DataFrame, first_year: int = FIRST_DELIVERY_YEAR
    ) -> None:
        """Backfill records one landing year at a time, to limit the work lost if the job is interrupted."""
        for batch, months in split_deliveries_by_year(flights, first_year):
            self._merge(batch, months)

    def _merge(self, batch: DataFrame, months: Collection[Partition]) -> None:
        records = (
            batch.unionByName(self._table.read(months))
            if self._table.exists()
            else batch
        )
        with small_splits(batch.sparkSession):
            self._table.replace(current_flights(records, part=_flight_month()), months)


def split_deliveries_by_year(
    flights: DataFrame, first_year: int
) -> list[tuple[DataFrame, set[Partition]]]:
    """Split records into batches by landing year, each paired with its flight-month partitions.

    The first batch covers all years through ``first_year``. A single two-column scan finds all partitions.
    Batches filter directly on a ``landed_at`` range to allow predicate pushdown.
    """
    landed_at = F.col("landed_at")
    by_year = flights.groupBy(F.greatest(F.year(landed_at), F.lit(first_year))).agg(
        F.collect_set(_flight_month())
    )

    def landed_in(year: int) -> Column:
        start, end = (
            F.lit(f"{year}-{bound}").cast("timestamp_ntz")
            for bound in ("01-01", "12-31 23:59:59.999999")
        )
        return (
            (landed_at <= end) | landed_at.isNull()
            if year == first_year
            else landed_at.between(start, end)
        )

    months = {first_year: []} | dict(by_year.collect())
    return [
        (flights.where(landed_in(year)), {(month,) for month in months[year]})
        for year in sorted(months)
    ]


def flight_corrections_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all resends and corrections into a stored table and return the current row for each flight."""
    table = CurrentFlights(spark, new_temp_path(spark, "current_flights"))
    table.merge_history(read_table(spark, data_dir, "flights"))
    return table.read()


def _flight_month() -> Column:
    return year_month(F.col("fl_date"))
