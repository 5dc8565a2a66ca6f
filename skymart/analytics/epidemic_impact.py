"""Reports relating flights and passengers to epidemic metrics in each state.

Flights and segments are always aggregated by state and day or month before being joined to the epidemic series,
so join sizes are bounded by the date range rather than by traffic volume.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.analytics.recovery import recovery_index
from skymart.eras import ERAS
from skymart.functions.dates import month_index
from skymart.functions.measures import leader, safe_divide, total
from skymart.operators.calendar import days_window, fill_gaps, with_run_number
from skymart.operators.epidemic import (
    forward_fill_metric,
    monthly_epidemic,
    compute_monthly_means,
    deduplicate_state_days,
)
from skymart.operators.flights import arrival_delay, is_cancelled, is_operated
from skymart.operators.mart import ROUTE_ENDS
from skymart.operators.traffic import (
    carries_domestic_passengers,
    aggregate_monthly_passengers,
)
from skymart.sources.tables import read_tables

FIRST_DAY, LAST_DAY = ERAS.affected_days

SMOOTHING_DAYS = 7
MAX_LAG_MONTHS = 3
MIN_CORRELATED_PAIRS = 3
MILESTONE_PERCENTS = (10, 25, 50)
MILESTONE_MONTHS = 3
BASELINE_OFFSET_MONTHS = 24
LEVEL_VALIDITY_DAYS = 7
DENSITY_POPULATION = 100_000
WAVE_DENSITY_THRESHOLD = 25
WAVE_MAX_GAP_DAYS = 7
WAVE_MIN_HIGH_DAYS = 14


def count_daily_departures(flights: DataFrame) -> DataFrame:
    """Count ``scheduled`` and ``cancelled`` flights per origin ``state`` and ``date``."""
    return (
        flights.dropna(subset="origin_state_abr")
        .groupBy(
            F.col("origin_state_abr").alias("state"), F.col("fl_date").alias("date")
        )
        .agg(
            F.count("*").alias("scheduled"),
            F.count_if(is_cancelled()).alias("cancelled"),
        )
    )


def daily_flights_and_cases(flights: DataFrame, epidemic: DataFrame) -> DataFrame:
    """Build a gap-filled daily series of the epidemic years per state with flights, with trailing seven-day means."""
    lookback_start = FIRST_DAY - datetime.timedelta(days=SMOOTHING_DAYS - 1)
    trailing_window = days_window(["state"], "date", 1 - SMOOTHING_DAYS, 0)
    scheduled_in_week = F.sum("scheduled").over(trailing_window)
    return (
        fill_gaps(
            count_daily_departures(flights),
            ["state"],
            "date",
            span=(lookback_start, LAST_DAY),
        )
        .drop("reported")
        .fillna(0, subset=["scheduled", "cancelled"])
        .join(
            deduplicate_state_days(epidemic, ["new_cases"]), ["state", "date"], "left"
        )
        .withColumns(
            {
                "scheduled_7d": scheduled_in_week / SMOOTHING_DAYS,
                "cancel_rate_7d": safe_divide(
                    F.sum("cancelled").over(trailing_window), scheduled_in_week
                ),
                "new_cases_7d": F.avg("new_cases").over(trailing_window),
            }
        )
        .where(F.col("date") >= FIRST_DAY)
    )


def cases_traffic_lag_correlation(
    segments: DataFrame, epidemic: DataFrame
) -> DataFrame:
    """Correlate monthly new cases with passenger recovery ``lag_months`` later, per state and lag.

    The correlation is null if there are fewer than three pairs or either series is constant.
    """
    cases = (
        monthly_epidemic(epidemic)
        .where(F.col("covidyear").isin(*ERAS.affected))
        .select(
            "state",
            month_index("covidyear", "covidmonth").alias("case_month"),
            "newcases",
        )
    )
    lagged_recovery = (
        recovery_index(segments, levels=("state",))
        .withColumn(
            "lag_months",
            F.explode(F.sequence(F.lit(-MAX_LAG_MONTHS), F.lit(MAX_LAG_MONTHS))),
        )
        .withColumns(
            {"state": F.col("name"), "case_month": month_index() - F.col("lag_months")}
        )
    )
    is_complete_pair = F.isnotnull("newcases") & F.isnotnull("recovery")
    x = F.when(is_complete_pair, F.col("newcases"))
    y = F.when(is_complete_pair, F.col("recovery"))
    is_defined = (
        (F.count(x) >= MIN_CORRELATED_PAIRS)
        & (F.min(x) < F.max(x))
        & (F.min(y) < F.max(y))
    )
    # Spark's corr raises on a constant series in ANSI mode, so compute the correlation explicitly.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        lagged_recovery.join(cases, ["state", "case_month"], "left")
        .groupBy("state", "lag_months")
        .agg(
            F.count(x).alias("pairs"),
            F.when(is_defined, correlation).alias("correlation"),
        )
    )


def vaccination_milestone_traffic(
    epidemic: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compare a state's departing passengers in the three months before and after each vaccination milestone.

    ``usual_growth`` is the same comparison two years earlier and serves as a seasonal baseline.
    """
    ratio_col = "vaccinations_completed_ratio"
    milestones = (
        deduplicate_state_days(epidemic, [ratio_col])
        .withColumn("milestone_pct", F.explode(F.lit(list(MILESTONE_PERCENTS))))
        .where(F.col(ratio_col) >= F.col("milestone_pct") / 100)
        .groupBy("state", "milestone_pct")
        .agg(F.min("date").alias("reached_on"))
        .withColumns({"year": F.year("reached_on"), "month": F.month("reached_on")})
    )
    traffic = aggregate_monthly_passengers(
        segments, "origin_state_abr"
    ).withColumnRenamed("origin_state_abr", "state")
    offsets = F.sequence(
        F.lit(-BASELINE_OFFSET_MONTHS - MILESTONE_MONTHS), F.lit(MILESTONE_MONTHS)
    )

    def sum_before_and_after(centre_offset: int) -> tuple[Column, Column]:
        offset_ranges = (
            (centre_offset - MILESTONE_MONTHS, centre_offset - 1),
            (centre_offset + 1, centre_offset + MILESTONE_MONTHS),
        )
        return tuple(
            total(F.col("passengers"), where=F.col("offset").between(*bounds))
            for bounds in offset_ranges
        )

    (before, after), (baseline_before, baseline_after) = sum_before_and_after(
        0
    ), sum_before_and_after(-BASELINE_OFFSET_MONTHS)
    return (
        milestones.withColumn("offset", F.explode(offsets))
        .withColumn("month_index", month_index() + F.col("offset"))
        .join(traffic, ["state", "month_index"], "left")
        .groupBy("state", "milestone_pct", "reached_on")
        .agg(
            before.alias("passengers_before"),
            after.alias("passengers_after"),
            safe_divide(after, before).alias("growth"),
            safe_divide(baseline_after, baseline_before).alias("usual_growth"),
        )
    )


def transmission_level_matrix(flights: DataFrame, epidemic: DataFrame) -> DataFrame:
    """Aggregate flights, cancellations and arrival delay by year and origin and destination transmission level."""
    delay = F.when(is_operated(), arrival_delay())
    daily_totals = (
        flights.where(F.col("fl_date").between(FIRST_DAY, LAST_DAY))
        .withColumn("delay", delay)
        .groupBy("fl_date", "origin_state_abr", "dest_state_abr")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_cancelled()).alias("cancelled"),
            F.sum("delay").alias("delay_minutes"),
            F.count("delay").alias("delays"),
        )
    )
    levels = forward_fill_metric(
        epidemic, "cdc_transmission_level", LEVEL_VALIDITY_DAYS
    )
    for end in ROUTE_ENDS:
        join_keys = [f"{end}_state_abr", "fl_date"]
        daily_totals = daily_totals.join(
            levels.toDF(*join_keys, f"{end}_level"), join_keys, "left"
        )
    return daily_totals.groupBy(
        F.year("fl_date").alias("year"), "origin_level", "dest_level"
    ).agg(
        F.sum("flights").alias("flights"),
        F.sum("cancelled").alias("cancelled"),
        safe_divide(F.sum("delay_minutes"), F.sum("delays")).alias("arr_delay"),
    )


def imported_case_exposure(segments: DataFrame, epidemic: DataFrame) -> DataFrame:
    """Sum interstate passengers weighted by their origin state's case density, per destination state and month.

    ``uncovered_passengers`` come from states with no case density that month and do not contribute to ``exposure``.
    """
    flows = (
        segments.where(
            carries_domestic_passengers() & F.col("year").isin(*ERAS.affected)
        )
        .where(F.col("origin_state_abr") != F.col("dest_state_abr"))
        .groupBy("origin_state_abr", "dest_state_abr", "year", "month")
        .agg(F.sum("passengers").alias("passengers"))
    )
    densities = compute_monthly_means(epidemic, ["case_density"]).withColumnRenamed(
        "state", "origin_state_abr"
    )
    exposure = F.col("passengers") * F.col("case_density") / DENSITY_POPULATION
    return (
        flows.join(densities, ["origin_state_abr", "year", "month"], "left")
        .groupBy("dest_state_abr", "year", "month")
        .agg(
            F.sum("passengers").alias("passengers"),
            total(F.col("passengers"), where=F.isnull("case_density")).alias(
                "uncovered_passengers"
            ),
            F.sum(exposure).alias("exposure"),
            leader(F.col("origin_state_abr"), exposure).alias("top_source"),
        )
    )


def detect_epidemic_waves(epidemic: DataFrame) -> DataFrame:
    """Detect waves per state: runs of at least 14 days of high case density, each at most a week from the next."""
    high_density_days = deduplicate_state_days(epidemic, ["case_density"]).where(
        F.col("case_density") >= WAVE_DENSITY_THRESHOLD
    )
    return (
        with_run_number(
            high_density_days, ["state"], F.unix_date("date"), WAVE_MAX_GAP_DAYS
        )
        .groupBy("state", "run")
        .agg(
            F.min("date").alias("start_day"),
            F.max("date").alias("end_day"),
            F.count("*").cast("int").alias("high_days"),
            leader(F.col("date"), F.col("case_density")).alias("peak_day"),
            F.max("case_density").alias("peak_density"),
        )
        .where(F.col("high_days") >= WAVE_MIN_HIGH_DAYS)
        .drop("run")
    )


def epidemic_wave_flights(epidemic: DataFrame, flights: DataFrame) -> DataFrame:
    """Add the state's departure and cancellation counts to each wave from `detect_epidemic_waves`."""
    waves = detect_epidemic_waves(epidemic)
    return (
        waves.withColumn("date", F.explode(F.sequence("start_day", "end_day")))
        .join(count_daily_departures(flights), ["state", "date"], "left")
        .groupBy(*waves.columns)
        .agg(
            total(F.col("scheduled")).alias("flights"),
            total(F.col("cancelled")).alias("cancelled"),
        )
    )


def daily_flights_and_cases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily departures, cancellations and new cases per state, smoothed over seven days."""
    return daily_flights_and_cases(
        *read_tables(spark, data_dir, "flights", "epidemic_daily")
    )


def cases_traffic_lag_correlation_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report whether a state's new cases lead or lag its passenger recovery."""
    return cases_traffic_lag_correlation(
        *read_tables(spark, data_dir, "segments", "epidemic_daily")
    )


def vaccination_milestone_traffic_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report departing passengers before and after each state reached a vaccination milestone."""
    return vaccination_milestone_traffic(
        *read_tables(spark, data_dir, "epidemic_daily", "segments")
    )


def transmission_level_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellations and delays by origin and destination transmission level on the flight date."""
    return transmission_level_matrix(
        *read_tables(spark, data_dir, "flights", "epidemic_daily")
    )


def imported_case_exposure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's monthly exposure to cases imported by air, and the top source state."""
    return imported_case_exposure(
        *read_tables(spark, data_dir, "segments", "epidemic_daily")
    )


def epidemic_wave_flights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departures and cancellations during each state's epidemic waves."""
    return epidemic_wave_flights(
        *read_tables(spark, data_dir, "epidemic_daily", "flights")
    )
