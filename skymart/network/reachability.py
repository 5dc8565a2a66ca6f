"""Monthly reachability and shortest-path metrics for each airport."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.functions.measures import null_to_zero
from skymart.operators.iteration import iterate_until_converged
from skymart.operators.joins import broadcast_if_small
from skymart.operators.partitioning import repartition_by_cores
from skymart.operators.traffic import filter_passenger_legs
from skymart.sources.tables import read_table
from skymart.workspace import checkpoint

_MONTH_KEY = ("year", "month")
_BITS = 64
_LEGS_PER_CHECK = 3
_METRIC_COLUMNS = ("reachable", "nonstop", "within_two", "total_legs", "max_legs")


def airport_reachability(segments: DataFrame) -> DataFrame:
    """Compute reachable airport counts and shortest-path metrics per month and origin, across all carriers.

    Runs a multi-source breadth-first search backwards from all airports (Then et al., "The More the Merrier", 2014).
    Each row holds one airport and bitmasks for a block of 64 destinations: ``seen`` is the visited set and
    ``fresh`` is the frontier. Only frontier bits are propagated, and they are merged with bitwise OR, which avoids
    materialising a row per airport pair. Each month and block is an independent search with at most one row
    per airport. Iteration stops when every frontier is empty.
    """
    edges = broadcast_if_small(_build_edges(segments))
    is_self_loop = F.col("origin") == F.col("airport")
    airport_index = (
        F.row_number().over(Window.partitionBy(*_MONTH_KEY).orderBy("airport")) - 1
    )
    airport_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), airport_index % _BITS
    )
    initial_state = checkpoint(
        edges.where(is_self_loop)
        .drop("origin")
        .withColumns(
            {
                "block": F.floor(airport_index / _BITS),
                "seen": airport_bit,
                "fresh": airport_bit,
            }
        )
        .withColumns({metric: F.lit(0).cast("long") for metric in _METRIC_COLUMNS})
    )

    has_frontier = F.col("fresh") != 0
    frontier_size = F.bit_count("fresh")
    distance = F.col("distance")
    metric_updates = {
        "reachable": F.col("reachable") + frontier_size,
        "nonstop": F.col("nonstop") + F.when(distance == 1, frontier_size).otherwise(0),
        "within_two": F.col("within_two")
        + F.when(distance <= 2, frontier_size).otherwise(0),
        "total_legs": F.col("total_legs") + null_to_zero(distance * frontier_size),
        "max_legs": F.when(frontier_size > 0, distance).otherwise(F.col("max_legs")),
    }
    aggregations = [
        F.bit_or("fresh").alias("offered"),
        (F.max("max_legs") + 1).alias("distance"),
        *[
            null_to_zero(F.max(F.when(is_self_loop, F.col(column)))).alias(column)
            for column in ("seen", *_METRIC_COLUMNS)
        ],
    ]
    candidate_bits = F.col("offered")
    bitmask_updates = {
        "fresh": candidate_bits.bitwiseAND(F.bitwise_not("seen")),
        "seen": candidate_bits.bitwiseOR(F.col("seen")),
    }

    def expand_frontier(state: DataFrame) -> DataFrame:
        return (
            repartition_by_cores(state, [*_MONTH_KEY, "block"])
            .join(edges, [*_MONTH_KEY, "airport"])
            .where(is_self_loop | has_frontier)
            .groupBy(*_MONTH_KEY, "origin", "block")
            .agg(*aggregations)
            .withColumnRenamed("origin", "airport")
            .withColumns(bitmask_updates)
            .withColumns(metric_updates)
            .drop("offered", "distance")
        )

    return (
        iterate_until_converged(
            initial_state, expand_frontier, has_frontier, _LEGS_PER_CHECK
        )
        .where(F.col("reachable") > 0)
        .groupBy(*_MONTH_KEY, "airport")
        .agg(
            *[
                F.sum(metric).alias(metric)
                for metric in ("reachable", "nonstop", "within_two")
            ],
            (F.sum("total_legs") / F.sum("reachable")).alias("mean_legs"),
            F.max("max_legs").cast("int").alias("max_legs"),
        )
    )


def airport_reachability_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly reachable airport counts and shortest-path metrics for each airport."""
    return airport_reachability(read_table(spark, data_dir, "segments"))


def _build_edges(segments: DataFrame) -> DataFrame:
    """Build monthly ``origin``-to-``airport`` edges, plus self-loops that preserve state between iterations."""
    endpoint_cols = (("origin", "dest"), ("origin", "origin"), ("dest", "dest"))
    edges = [
        F.struct(F.col(src).alias("origin"), F.col(dst).alias("airport"))
        for src, dst in endpoint_cols
    ]
    return (
        filter_passenger_legs(segments)
        .select(*_MONTH_KEY, F.inline(F.array(*edges)))
        .distinct()
    )
