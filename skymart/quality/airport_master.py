"""Build one master record per airport and use it to repair state fields in flights and segments.

The mart joins on-time data to traffic data on state name, so a missing or misspelled state drops rows. Master values
are chosen by majority vote over the origin and destination of every record. Counts are pre-aggregated per spelling
before the shuffle, so hub airports do not cause skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.measures import all_of, leader, total
from skymart.operators.joins import skew_aware_join
from skymart.operators.mart import ROUTE_ENDS, RouteEnd
from skymart.sources.tables import read_tables, write_table
from skymart.workspace import checkpoint, new_temp_path

_STATE = ("state_abr", "state_nm")
_MAJORITY_VOTE_FIELDS = ("code", "city_name", "state_abr")


def airport_master(flights: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the most frequent code, city and state per ``airport_id``, with ``mentions`` and repair counts.

    ``state_nm`` is resolved across all airports with the chosen ``state_abr``, so each state has one spelling. Nulls
    are ignored, ties go to the lexicographically smallest value, and duplicate rows are counted.
    """
    variant_counts = checkpoint(
        _extract_airport_mentions(flights, "flight")
        .unionByName(
            _extract_airport_mentions(segments, "segment"), allowMissingColumns=True
        )
        .groupBy("airport_id", *_MAJORITY_VOTE_FIELDS, "state_nm", "report")
        .count()
    )
    airports = _resolve_by_majority_vote(variant_counts)
    state_names = (
        variant_counts.drop("state_abr")
        .join(airports.select("airport_id", "state_abr"), "airport_id")
        .groupBy(*_STATE)
        .agg(F.sum("count").alias("votes"))
        .groupBy("state_abr")
        .agg(leader(F.col("state_nm"), F.col("votes")).alias("state_nm"))
    )
    reported_states = variant_counts.select(
        "airport_id", "report", "count", F.struct(*_STATE).alias("written")
    )
    matches_master = all_of(
        F.col(name).eqNullSafe(F.col("written")[name]) for name in _STATE
    )
    repair_counts = [
        total(
            F.col("count"), where=(F.col("report") == source) & ~matches_master
        ).alias(f"{source}_repairs")
        for source in ("flight", "segment")
    ]
    return (
        airports.join(state_names, "state_abr", "left")
        .join(reported_states, "airport_id")
        .groupBy("airport_id", *_MAJORITY_VOTE_FIELDS, "state_nm")
        .agg(F.sum("count").alias("mentions"), *repair_counts)
    )


def repair_states(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Replace the origin and destination states of flights or segments with their `airport_master` values.

    All rows and other columns are preserved. Airports without a master record keep their original state, so an
    older master table can be applied to a new batch.
    """
    repaired_df, salt = df, F.xxhash64(*df.columns)
    for endpoint in ROUTE_ENDS:
        join_key = f"{endpoint}_airport_id"
        master_states = airports.select(
            F.col("airport_id").alias(join_key), *_STATE, "mentions"
        )
        state_columns = {
            f"{endpoint}_{name}": F.when(
                F.isnull("mentions"), F.col(f"{endpoint}_{name}")
            ).otherwise(F.col(name))
            for name in _STATE
        }
        joined_df = skew_aware_join(
            repaired_df, master_states, [join_key], "mentions", salt, "left"
        )
        repaired_df = joined_df.withColumns(state_columns).select(*df.columns)
    return repaired_df


def run_airport_repair(
    flights: DataFrame, segments: DataFrame, output_dir: str
) -> DataFrame:
    """Write new ``airports``, ``flights`` and ``segments`` tables to ``output_dir`` and return ``airports``."""
    airports = write_table(
        airport_master(flights, segments), f"{output_dir}/airports.parquet"
    )
    for name, df in {"flights": flights, "segments": segments}.items():
        write_table(repair_states(df, airports), f"{output_dir}/{name}.parquet")
    return airports


def airport_master_repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master record for each airport, with counts of the references whose state was repaired."""
    return run_airport_repair(
        *read_tables(spark, data_dir, "flights", "segments"),
        new_temp_path(spark, "repaired"),
    )


def _extract_airport_mentions(df: DataFrame, source: str) -> DataFrame:
    """Explode each record into origin and destination rows in one scan. Only on-time records have city names."""

    def build_airport_struct(endpoint: RouteEnd) -> Column:
        fields = [
            name
            for name in ("airport_id", "city_name", *_STATE)
            if f"{endpoint}_{name}" in df.columns
        ]
        return F.struct(
            F.col(endpoint).alias("code"),
            *[F.col(f"{endpoint}_{name}").alias(name) for name in fields],
        )

    return df.select(
        F.inline(F.array(*map(build_airport_struct, ROUTE_ENDS))),
        F.lit(source).alias("report"),
    )


def _resolve_by_majority_vote(variant_counts: DataFrame) -> DataFrame:
    def get_most_frequent_value(field: str) -> Column:
        return leader(
            F.when(F.col("field") == field, F.col("value")), F.col("votes")
        ).alias(field)

    return (
        variant_counts.unpivot(
            ["airport_id", "count"], list(_MAJORITY_VOTE_FIELDS), "field", "value"
        )
        .groupBy("airport_id", "field", "value")
        .agg(F.sum("count").alias("votes"))
        .groupBy("airport_id")
        .agg(*map(get_most_frequent_value, _MAJORITY_VOTE_FIELDS))
    )
