"""Row-level validation that passes valid records through and quarantines the rest with all their failure reasons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.measures import (
    added,
    any_null,
    any_of,
    true_condition_names,
    null_to_zero,
    total,
)
from skymart.functions.names import DATA_SOURCE_LABELS
from skymart.operators.flights import (
    INGESTION_ORDER,
    CLOCK_COLUMNS,
    DELAY_CAUSES,
    FLIGHT_KEY,
    has_invalid_clock,
)
from skymart.operators.joins import skew_aware_join
from skymart.operators.traffic import STATE_COLUMNS, is_domestic
from skymart.sources.quarantine import QuarantineResult, write_with_quarantine
from skymart.sources.schemas import TRAFFIC_REPORT
from skymart.sources.tables import read_table
from skymart.workspace import new_temp_path

CAUSE_TOLERANCE_MINUTES = 0.5
TRAFFIC_MEASURES = ("passengers", "seats", "freight", "mail", "distance")


def flight_faults() -> dict[str, Column]:
    """Return the row-level failure conditions for on-time records, keyed by rule name."""
    has_delay_cause = F.coalesce(*DELAY_CAUSES).isNotNull()
    unexplained_delay = F.abs(
        added(null_to_zero(cause) for cause in DELAY_CAUSES) - F.col("arr_delay")
    )
    return {
        "cancel_flag": F.isnull("cancelled") | ~F.col("cancelled").isin(0, 1),
        "missing_clock": (F.col("cancelled") == 0) & any_null(CLOCK_COLUMNS),
        "invalid_clock": has_invalid_clock(),
        "month_mismatch": (F.col("year") != F.year("fl_date"))
        | (F.col("month") != F.month("fl_date")),
        "missing_state": any_null(STATE_COLUMNS),
        "cause_sum": has_delay_cause & (unexplained_delay > CAUSE_TOLERANCE_MINUTES),
    }


def traffic_faults() -> dict[str, Column]:
    """Return the failure conditions for traffic records, keyed by rule name. Duplicates are not failures."""
    return {
        "missing_measure": any_null(TRAFFIC_MEASURES),
        "negative_measure": F.least(*TRAFFIC_MEASURES) < 0,
        "over_capacity": F.col("passengers") > F.col("seats"),
        "unknown_source": F.isnull("data_source")
        | ~F.col("data_source").isin(*DATA_SOURCE_LABELS),
        "missing_key": is_domestic()
        & any_null(("unique_carrier", "unique_carrier_name", *STATE_COLUMNS)),
    }


def with_flight_quarantine_reasons(flights: DataFrame) -> DataFrame:
    """Add a ``reasons`` array listing the validation rules that each on-time record fails.

    In addition to `flight_faults`, a record is ``superseded`` once a later one is ingested for the same flight.
    The lookup for that check only needs to contain the few flights with multiple records.
    """
    joined_df = skew_aware_join(
        flights,
        _find_duplicate_flights(flights),
        FLIGHT_KEY,
        "records",
        F.xxhash64("record_id"),
        "left",
    )
    rules = flight_faults() | {"superseded": F.col("record_id") != F.col("current_id")}
    return joined_df.select(
        *flights.columns, true_condition_names(rules).alias("reasons")
    )


def validate_flights(flights: DataFrame, path: str) -> QuarantineResult:
    """Write the valid on-time records and quarantine the rest with a ``reasons`` array."""
    return _write_validated_rows(with_flight_quarantine_reasons(flights), path)


def validate_traffic(segments: DataFrame, path: str) -> QuarantineResult:
    """Write the valid traffic records and quarantine the rest with a ``reasons`` array."""
    return _write_validated_rows(
        segments.withColumn("reasons", true_condition_names(traffic_faults())), path
    )


def traffic_scorecard(segments: DataFrame) -> DataFrame:
    """Count the traffic records that fail each rule, fail any rule or are duplicates, per carrier and month."""
    rules = traffic_faults()
    row_count = F.col("count")
    return (
        segments.groupBy(*TRAFFIC_REPORT.names)
        .count()
        .groupBy("unique_carrier", "year", "month")
        .agg(
            F.sum(row_count).alias("segment_rows"),
            *[
                total(row_count, where=condition).alias(rule_name)
                for rule_name, condition in rules.items()
            ],
            total(row_count, where=any_of(rules.values())).alias("faulty_rows"),
            F.sum(row_count - 1).alias("repeated_rows"),
        )
    )


def flight_validation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarantined on-time record with every validation rule that it fails."""
    result = validate_flights(
        read_table(spark, data_dir, "flights"),
        new_temp_path(spark, "validated_flights"),
    )
    return result.quarantined.select("record_id", F.explode("reasons").alias("rule"))


def traffic_validation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation failure counts per carrier and month, with invalid traffic records written to quarantine."""
    segments = read_table(spark, data_dir, "segments")
    validate_traffic(segments, new_temp_path(spark, "validated_traffic"))
    return traffic_scorecard(segments)


def _find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Return each duplicated flight key with its row count (``records``) and latest record ID (``current_id``)."""
    return (
        flights.groupBy(F.xxhash64(*FLIGHT_KEY), *FLIGHT_KEY)
        .agg(
            F.max_by("record_id", F.struct(*INGESTION_ORDER)).alias("current_id"),
            F.count("*").alias("records"),
        )
        .where(F.col("records") > 1)
        .select(*FLIGHT_KEY, "current_id", "records")
    )


def _write_validated_rows(df: DataFrame, path: str) -> QuarantineResult:
    result = write_with_quarantine(df, F.size("reasons") == 0, path)
    return result._replace(clean=result.clean.drop("reasons"))
