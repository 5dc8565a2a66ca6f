"""Passenger traffic decline and recovery, relative to the same calendar months in the baseline years."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.eras import ERAS, Eras
from skymart.functions.dates import first_day_of, month_index
from skymart.functions.measures import null_to_zero, safe_divide, total
from skymart.operators.calendar import fill_gaps
from skymart.operators.traffic import is_domestic
from skymart.sources.tables import read_table

# Maps each aggregation level to the column that identifies its entities.
LEVEL_COLUMNS = {
    "carrier": "unique_carrier",
    "state": "origin_state_abr",
    "airport": "origin",
}

RECOVERED_SHARE = 0.75
RECOVERED_MONTHS = 3


def recovery_index(
    segments: DataFrame,
    levels: tuple[str, ...] = tuple(LEVEL_COLUMNS),
    eras: Eras = ERAS,
) -> DataFrame:
    """Compare domestic passengers with ``baseline`` per entity and affected month, including months with no flights.

    The baseline is the mean of the same calendar month over the baseline years, which removes seasonality
    from ``recovery``. All levels are computed in a single scan.
    """
    entities = [
        F.struct(F.lit(level).alias("level"), F.col(LEVEL_COLUMNS[level]).alias("name"))
        for level in levels
    ]
    passengers = F.col("passengers")
    year = F.col("year")
    monthly_totals = (
        segments.where(is_domestic() & year.isin(*eras.years))
        .select(F.inline(F.array(*entities)), "year", "month", "passengers")
        .dropna(subset="name")
        .groupBy("level", "name", "month")
        .agg(
            (
                total(passengers, where=year.isin(*eras.baseline)) / len(eras.baseline)
            ).alias("baseline"),
            F.array(
                *[
                    total(passengers, where=year == affected)
                    for affected in eras.affected
                ]
            ).alias("by_year"),
        )
    )
    return (
        fill_gaps(monthly_totals, ["level", "name"], "month", span=(1, 12))
        .select("*", F.posexplode(F.lit(list(eras.affected))).alias("nth_year", "year"))
        .withColumns(
            {
                "passengers": null_to_zero(F.get("by_year", "nth_year")),
                "baseline": null_to_zero("baseline"),
            }
        )
        .withColumn("recovery", safe_divide(passengers, F.col("baseline")))
        .select("level", "name", "year", "month", "passengers", "baseline", "recovery")
    )


def trough_and_recovery(recovery_df: DataFrame) -> DataFrame:
    """Return the trough month, first sustained recovery and lost passengers for each entity in a `recovery_index`.

    A recovery is sustained when three consecutive months after the trough reach 75% of their baseline.
    """
    window = Window.partitionBy("level", "name").orderBy("month_index")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trough_sort_key = F.when(
        F.isnotnull("recovery"), F.struct("recovery", "month_index")
    )
    recovered_count = F.count_if(F.col("recovery") >= RECOVERED_SHARE).over(
        window.rowsBetween(0, RECOVERED_MONTHS - 1)
    )
    is_recovered = (F.col("month_index") > F.col("trough.month_index")) & (
        F.col("good_months_ahead") == RECOVERED_MONTHS
    )
    return (
        recovery_df.withColumn("month_index", month_index())
        .withColumns(
            {
                "trough": F.min(trough_sort_key).over(full_window),
                "good_months_ahead": recovered_count,
            }
        )
        .dropna(subset="trough")
        .groupBy("level", "name", "trough")
        .agg(
            F.min(F.when(is_recovered, F.col("month_index"))).alias("recovered"),
            (F.sum("baseline") - F.sum("passengers")).alias("lost_passengers"),
        )
        .select(
            "level",
            "name",
            first_day_of(F.col("trough.month_index")).alias("trough_month"),
            F.col("trough.recovery").alias("trough_recovery"),
            first_day_of(F.col("recovered")).alias("recovered_month"),
            (F.col("recovered") - F.col("trough.month_index")).alias(
                "months_to_recover"
            ),
            "lost_passengers",
        )
    )


def recovery_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly passengers during the epidemic against the baseline for each carrier, state and airport."""
    return recovery_index(read_table(spark, data_dir, "segments"))


def trough_and_recovery_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trough month, recovery month and lost passengers for each carrier, state and airport."""
    return trough_and_recovery(recovery_index(read_table(spark, data_dir, "segments")))
