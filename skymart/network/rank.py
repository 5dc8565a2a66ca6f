"""Weighted PageRank of airports in each year's passenger network."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.functions.measures import total
from skymart.operators.iteration import iterate_until_converged
from skymart.operators.joins import broadcast_if_small
from skymart.operators.traffic import filter_passenger_legs
from skymart.sources.tables import read_table
from skymart.workspace import checkpoint

DAMPING = 0.85
TOLERANCE = 1e-4

# Teleporting through a virtual node needs two transitions per airport instead of one per airport pair.
_TELEPORT_NODE = ""
_STEPS_PER_CHECK = 8


def airport_rank(
    segments: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the PageRank ``score``, out-degree and in-degree per year and airport.

    Scores are the stationary distribution of a random walk that follows a passenger-weighted edge with
    probability ``damping``. Otherwise, or at a dangling node, it teleports to any airport in that year's network.

    An airport's limiting mass is its teleport inflow plus the mass propagated from other airports' teleport
    inflows. So once no airport changes by more than a fraction e of its teleport inflow in one iteration, each
    has a relative error of at most e; normalising the scores to sum to 1 at most doubles that. Iteration
    continues until ``tolerance`` is met.
    """
    legs = filter_passenger_legs(segments)
    edges = checkpoint(
        legs.groupBy("year", "origin", "dest").agg(F.sum("passengers").alias("weight"))
    )
    airports = checkpoint(_aggregate_airports(edges))
    transitions = broadcast_if_small(_build_transitions(edges, airports, damping))

    contribution = F.col("mass") * F.col("chance")
    aggregations = [
        F.sum(contribution).alias("mass"),
        F.sum(F.when(F.col("node") == F.col("target"), F.col("mass"))).alias(
            "mass_before"
        ),
        F.sum(F.when(F.col("node") == _TELEPORT_NODE, contribution)).alias("jumped_in"),
    ]

    def update_ranks(ranks: DataFrame) -> DataFrame:
        updated_ranks = (
            ranks.join(transitions, ["year", "node"])
            .groupBy("year", "target")
            .agg(*aggregations)
        )
        return updated_ranks.withColumnRenamed("target", "node")

    initial_ranks = airports.select(
        "year", _node_id("airport").alias("node"), F.col("traffic_share").alias("mass")
    ).union(
        airports.select("year", F.lit(_TELEPORT_NODE), F.lit(1 - damping)).distinct()
    )
    exceeds_tolerance = F.abs(F.col("mass") - F.col("mass_before")) > F.col(
        "jumped_in"
    ) * tolerance / (2 + tolerance)
    converged_ranks = iterate_until_converged(
        initial_ranks, update_ranks, exceeds_tolerance, _STEPS_PER_CHECK
    )
    score = F.col("mass") / F.sum("mass").over(Window.partitionBy("year"))
    return (
        airports.withColumn("node", _node_id("airport"))
        .join(converged_ranks, ["year", "node"])
        .select("year", "airport", score.alias("score"), "out_links", "in_links")
    )


def airport_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport PageRank scores for each year's passenger network."""
    return airport_rank(read_table(spark, data_dir, "segments"))


def _aggregate_airports(edges: DataFrame) -> DataFrame:
    is_outgoing = F.col("end") == 0
    year_window = Window.partitionBy("year")
    return (
        edges.select(
            "year",
            "weight",
            F.posexplode(F.array("origin", "dest")).alias("end", "airport"),
        )
        .groupBy("year", "airport")
        .agg(
            F.count_if(is_outgoing).alias("out_links"),
            F.count_if(~is_outgoing).alias("in_links"),
            total(F.col("weight")).alias("traffic"),
        )
        .withColumns(
            {
                "traffic_share": F.col("traffic") / F.sum("traffic").over(year_window),
                "airports": F.count("*").over(year_window),
            }
        )
    )


def _build_transitions(
    edges: DataFrame, airports: DataFrame, damping: float
) -> DataFrame:
    """Build ``node``-to-``target`` probabilities (``chance``). Zero-probability self-loops expose the previous mass."""

    def make_transition(node: Column, target: Column, probability: Column) -> Column:
        return F.struct(
            node.alias("node"), target.alias("target"), probability.alias("chance")
        )

    weight_share = F.col("weight") / F.sum("weight").over(
        Window.partitionBy("year", "origin")
    )
    route_transitions = F.array(
        make_transition(_node_id("origin"), _node_id("dest"), damping * weight_share)
    )
    airport_node = _node_id("airport")
    teleport_node = F.lit(_TELEPORT_NODE)
    teleport_transitions = F.array(
        make_transition(
            airport_node,
            teleport_node,
            F.when(F.col("out_links") > 0, 1 - damping).otherwise(1.0),
        ),
        make_transition(teleport_node, airport_node, 1 / F.col("airports")),
        make_transition(airport_node, airport_node, F.lit(0.0)),
    )
    transitions = edges.select("year", route_transitions.alias("moves")).union(
        airports.select("year", teleport_transitions)
    )
    return transitions.select("year", F.inline("moves"))


def _node_id(airport_col: str) -> Column:
    """Return an airport's node ID, prefixed so it cannot collide with `_TELEPORT_NODE`."""
    return F.concat(F.lit("@"), airport_col)
