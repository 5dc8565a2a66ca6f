"""Audits of the inputs for data quality issues that would distort or break the mart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.functions.clocks import MINUTES_PER_DAY
from skymart.functions.dates import parse_day
from skymart.functions.measures import null_to_zero, total
from skymart.functions.names import trade_name
from skymart.operators.flights import get_operated_flights
from skymart.operators.mart import ROUTE_ENDS
from skymart.sources.tables import read_table, read_tables


def epidemic_series_audit(epidemic: DataFrame) -> DataFrame:
    """Count invalid dates, duplicate and missing days, decreasing totals and negative case counts per state.

    Rows with a null state form their own group.
    """
    daily_df = epidemic.groupBy("state", parse_day(F.col("date")).alias("day")).agg(
        F.count("*").alias("rows"),
        F.max("cases").alias("cases"),
        F.max("new_cases").alias("new_cases"),
    )
    has_valid_date = F.isnotnull("day")
    state_window = Window.partitionBy("state").orderBy("day")
    preceding_window = state_window.rowsBetween(Window.unboundedPreceding, -1)
    lagged_df = daily_df.withColumns(
        {
            "gap": F.datediff("day", F.lag("day").over(state_window)).cast("long") - 1,
            "earlier_cases": F.last(
                F.when(has_valid_date, F.col("cases")), ignorenulls=True
            ).over(preceding_window),
        }
    )
    return lagged_df.groupBy("state").agg(
        F.sum("rows").alias("series_rows"),
        total(F.col("rows"), where=~has_valid_date).alias("bad_dates"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_if(has_valid_date & (F.col("rows") > 1)).alias("repeated_days"),
        total(F.col("gap")).alias("missing_days"),
        null_to_zero(F.max("gap")).alias("longest_gap"),
        F.count_if(F.col("cases") < F.col("earlier_cases")).alias("falling_days"),
        F.count_if(has_valid_date & (F.col("new_cases") < 0)).alias("negative_days"),
    )


def extract_carrier_trade_names(carriers: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each legal name in the carrier lookup and traffic records, with its trade name and row count."""
    lookup_names = carriers.select(
        F.lit("lookup").alias("source"),
        "code",
        F.col("description").alias("legal_name"),
    )
    traffic_names = segments.select(
        F.lit("traffic"), "unique_carrier", "unique_carrier_name"
    )
    return (
        lookup_names.union(traffic_names)
        .groupBy("source", "code", "legal_name")
        .agg(
            trade_name(F.col("legal_name")).alias("trade_name"),
            F.count("*").alias("uses"),
        )
    )


def carrier_lookup_audit(
    flights: DataFrame, segments: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return the lookup status of each carrier code in use. ``ambiguous`` codes cause join fan-out in the mart."""
    flight_counts = flights.groupBy(F.col("op_unique_carrier").alias("code")).agg(
        F.lit("flights").alias("source"), F.count("*").alias("uses")
    )
    row_count, source = F.col("uses"), F.col("source")
    status = (
        F.when(F.col("lookup_rows") == 0, "missing")
        .when(F.col("descriptions") > 1, "ambiguous")
        .when(F.col("lookup_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        extract_carrier_trade_names(carriers, segments)
        .unionByName(flight_counts, allowMissingColumns=True)
        .dropna(subset="code")
        .groupBy("code")
        .agg(
            total(row_count, where=source == "flights").alias("flight_rows"),
            total(row_count, where=source == "traffic").alias("segment_rows"),
            total(row_count, where=source == "lookup").alias("lookup_rows"),
            F.count_if(source == "lookup").alias("descriptions"),
            F.count_distinct(F.when(source == "traffic", F.col("trade_name"))).alias(
                "traffic_names"
            ),
        )
        .where(F.col("flight_rows") + F.col("segment_rows") > 0)
        .withColumn("status", status)
    )


def clock_delay_reconciliation(flights: DataFrame) -> DataFrame:
    """Reconcile delays computed from clock times with reported delays, per carrier, month and side (dep or arr).

    ``off_by_days`` counts the flights for which the limited midnight rollover handling gives the wrong result.
    """
    delay_structs = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_minutes").alias("clock"),
            F.col(f"{side}_delay").alias("reported"),
        )
        for side in ("dep", "arr")
    ]
    difference = F.col("clock") - F.col("reported")
    is_whole_day_offset = difference % MINUTES_PER_DAY == 0
    return (
        get_operated_flights(flights)
        .select("op_unique_carrier", "year", "month", F.inline(F.array(*delay_structs)))
        .dropna(subset=["clock", "reported"])
        .groupBy("op_unique_carrier", "year", "month", "side")
        .agg(
            F.count("*").alias("compared"),
            F.count_if(difference == 0).alias("agreeing"),
            F.count_if(is_whole_day_offset & (difference != 0)).alias("off_by_days"),
            F.count_if(~is_whole_day_offset).alias("off_otherwise"),
            F.avg("clock").alias("mean_clock"),
            F.avg("reported").alias("mean_reported"),
        )
    )


def state_name_conflicts(flights: DataFrame, segments: DataFrame) -> DataFrame:
    """List each spelling of a state's name alongside the most frequent one. Variants break the join on state name."""
    mentions = _extract_state_mentions(flights, "flights").union(
        _extract_state_mentions(segments, "segments")
    )
    variant_counts = mentions.groupBy("state_abr", "state_nm").agg(
        F.count_if(F.col("source") == "flights").alias("flight_mentions"),
        F.count_if(F.col("source") == "segments").alias("segment_mentions"),
    )
    frequency_window = Window.partitionBy("state_abr").orderBy(
        F.isnull("state_nm"),
        (F.col("flight_mentions") + F.col("segment_mentions")).desc(),
        "state_nm",
    )
    return variant_counts.withColumn(
        "usual_name", F.first("state_nm").over(frequency_window)
    ).withColumn(
        "is_variant", F.isnull("state_nm") | (F.col("state_nm") != F.col("usual_name"))
    )


def epidemic_series_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, duplicates, invalid dates and decreasing totals in each state's epidemic series."""
    return epidemic_series_audit(read_table(spark, data_dir, "epidemic_daily"))


def carrier_trade_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal carrier names and their trade names."""
    return extract_carrier_trade_names(
        *read_tables(spark, data_dir, "carriers", "segments")
    )


def carrier_lookup_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes in use, flagged if missing from or duplicated in the lookup table."""
    return carrier_lookup_audit(
        *read_tables(spark, data_dir, "flights", "segments", "carriers")
    )


def clock_delay_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrepancies between delays computed from clock times and reported delays."""
    return clock_delay_reconciliation(read_table(spark, data_dir, "flights"))


def state_name_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of state names that differ between or within the two sources."""
    return state_name_conflicts(*read_tables(spark, data_dir, "flights", "segments"))


def _extract_state_mentions(df: DataFrame, source: str) -> DataFrame:
    state_structs = [
        F.struct(
            F.col(f"{endpoint}_state_abr").alias("state_abr"),
            F.col(f"{endpoint}_state_nm").alias("state_nm"),
        )
        for endpoint in ROUTE_ENDS
    ]
    return df.select(
        F.lit(source).alias("source"), F.inline(F.array(*state_structs))
    ).dropna(subset="state_abr")
