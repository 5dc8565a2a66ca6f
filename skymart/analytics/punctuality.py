"""Delay and cancellation reports that give more detail than the mart's monthly averages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.functions.dates import week_start
from skymart.functions.measures import added, safe_divide, total
from skymart.functions.names import city_of
from skymart.operators.calendar import days_window
from skymart.operators.flights import (
    DELAY_CAUSES,
    LATE_MINUTES,
    departure_delay,
    is_cancelled,
    is_operated,
    get_operated_flights,
)
from skymart.operators.quantiles import compute_histogram_percentiles
from skymart.sources.tables import read_table

# Maps each cancellation code to its output count column.
CANCELLATION_REASONS = {
    "A": "by_carrier",
    "B": "by_weather",
    "C": "by_air_system",
    "D": "by_security",
}

DAYS_IN_52_WEEKS = 364
DISRUPTION_HISTORY_DAYS = 28
MIN_DISRUPTED_FLIGHTS = 2
MIN_PRIOR_FLIGHTS = 10
DISRUPTION_FACTOR = 2


def city_pair_delays(flights: DataFrame) -> DataFrame:
    """Compute yearly mean delays per city pair, grouping airports by both city name and state."""
    return (
        get_operated_flights(flights)
        .groupBy(
            "year",
            city_of(F.col("origin_city_name")).alias("origin_city"),
            "origin_state_abr",
            city_of(F.col("dest_city_name")).alias("dest_city"),
            "dest_state_abr",
        )
        .agg(
            F.count("*").alias("flights"),
            F.count_distinct("origin", "dest").alias("airport_pairs"),
            F.avg("dep_minutes").alias("dep_delay"),
            F.avg("arr_minutes").alias("arr_delay"),
        )
    )


def delay_cause_shares(flights: DataFrame) -> DataFrame:
    """Return affected flights, delay minutes and share of minutes for each of five causes per carrier and month."""
    group_keys = ["op_unique_carrier", "year", "month"]
    minutes_by_cause = {
        cause: total(F.col(cause), where=F.col(cause) > 0) for cause in DELAY_CAUSES
    }
    cause_structs = [
        F.struct(
            F.lit(cause.removesuffix("_delay")).alias("cause"),
            F.count_if(F.col(cause) > 0).alias("flights_affected"),
            minutes_by_cause[cause].alias("minutes"),
        )
        for cause in DELAY_CAUSES
    ]
    return (
        flights.where(is_operated())
        .groupBy(*group_keys)
        .agg(
            F.array(*cause_structs).alias("causes"),
            added(minutes_by_cause.values()).alias("all_minutes"),
        )
        .select(*group_keys, F.inline("causes"), "all_minutes")
        .withColumn("share", safe_divide(F.col("minutes"), F.col("all_minutes")))
        .withColumn(
            "mean_minutes", safe_divide(F.col("minutes"), F.col("flights_affected"))
        )
        .drop("all_minutes")
    )


def weekly_cancellations(flights: DataFrame) -> DataFrame:
    """Count cancellations per carrier, week and reason, and add the cancellation rate from 52 weeks earlier."""
    reason_counts = [
        F.count_if(is_cancelled() & (F.col("cancellation_code") == code)).alias(column)
        for code, column in CANCELLATION_REASONS.items()
    ]
    prior_year_window = days_window(
        ["op_unique_carrier"], "week_start", -DAYS_IN_52_WEEKS, -DAYS_IN_52_WEEKS
    )
    return (
        flights.groupBy(
            "op_unique_carrier", week_start(F.col("fl_date")).alias("week_start")
        )
        .agg(
            F.count("*").alias("scheduled"),
            F.count_if(is_cancelled()).alias("cancelled"),
            *reason_counts,
        )
        .withColumn(
            "by_unknown",
            F.col("cancelled") - added(map(F.col, CANCELLATION_REASONS.values())),
        )
        .withColumn("cancel_rate", F.col("cancelled") / F.col("scheduled"))
        .withColumn("rate_year_before", F.max("cancel_rate").over(prior_year_window))
    )


def delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute exact arrival delay percentiles per carrier and year, and rank carriers by on-time share."""
    keys = ["op_unique_carrier", "year"]
    arrivals = get_operated_flights(flights).dropna(subset="arr_minutes")
    histogram = arrivals.groupBy(*keys, "arr_minutes").agg(
        F.count("*").alias("flights")
    )
    on_time_share = total(
        F.col("flights"), where=F.col("arr_minutes") < LATE_MINUTES
    ) / F.sum("flights")
    stats = compute_histogram_percentiles(
        histogram, keys, "arr_minutes", "flights", {"on_time_share": on_time_share}
    )
    return stats.withColumn(
        "place",
        F.rank().over(Window.partitionBy("year").orderBy(F.desc("on_time_share"))),
    )


def airport_disruption_days(flights: DataFrame) -> DataFrame:
    """Return days when an airport's rate of cancelled or late departures was over twice its prior 28-day rate."""
    is_disrupted = is_cancelled() | (
        is_operated() & (departure_delay() >= LATE_MINUTES)
    )
    lookback_window = days_window(["origin"], "fl_date", -DISRUPTION_HISTORY_DAYS, -1)
    # Compare the two rates by cross-multiplying the counts, cast to decimal to avoid overflow.
    daily_flights, disrupted, prior_flights, prior_disrupted = (
        F.col(column).cast("decimal(18,0)")
        for column in ("flights", "disrupted", "prior_flights", "prior_disrupted")
    )
    return (
        flights.groupBy("origin", "fl_date")
        .agg(F.count("*").alias("flights"), F.count_if(is_disrupted).alias("disrupted"))
        .withColumns(
            {
                f"prior_{column}": F.sum(column).over(lookback_window)
                for column in ("flights", "disrupted")
            }
        )
        .where(
            (disrupted >= MIN_DISRUPTED_FLIGHTS) & (prior_flights >= MIN_PRIOR_FLIGHTS)
        )
        .where(
            disrupted * prior_flights
            > DISRUPTION_FACTOR * prior_disrupted * daily_flights
        )
        .withColumn("rate", F.col("disrupted") / F.col("flights"))
    )


def city_pair_delays_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly mean delays per city pair."""
    return city_pair_delays(read_table(spark, data_dir, "flights"))


def delay_cause_shares_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's monthly delay minutes by cause."""
    return delay_cause_shares(read_table(spark, data_dir, "flights"))


def weekly_cancellations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly cancellations per carrier and reason, with a year-over-year comparison."""
    return weekly_cancellations(read_table(spark, data_dir, "flights"))


def delay_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delay percentiles and on-time performance per carrier and year."""
    return delay_percentiles(read_table(spark, data_dir, "flights"))


def airport_disruption_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when an airport's disruption rate was over twice that of the previous four weeks."""
    return airport_disruption_days(read_table(spark, data_dir, "flights"))
