"""Connected components of each carrier's monthly route network."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.operators.iteration import iterate_until_converged
from skymart.operators.partitioning import repartition_by_cores, has_skewed_key
from skymart.operators.traffic import filter_passenger_legs
from skymart.sources.tables import read_table
from skymart.workspace import checkpoint

CARRIER_MONTH = ("unique_carrier", "year", "month")


def connected_components(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Label each ``airport`` in the ``origin``-``dest`` edges with the smallest airport code in its ``component``.

    Alternates large-star and small-star steps until each component is a star around its smallest code (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and a long path
    converges in a logarithmic number of iterations. All graphs, identified by ``graph_keys``, are processed
    together. Each iteration shuffles three times by airport, or just once by graph if no graph key is skewed.
    """
    endpoints = F.greatest("origin", "dest").alias("airport"), F.least(
        "origin", "dest"
    ).alias("neighbour")
    distinct_edges = checkpoint(edges.select(*graph_keys, *endpoints).distinct())
    can_partition_by_graph = not has_skewed_key(distinct_edges, graph_keys)
    airport_window = Window.partitionBy(*graph_keys, "airport")
    airport = F.col("airport")
    neighbour = F.col("neighbour")
    smallest = F.col("smallest")

    def make_edge(src: Column, dst: Column) -> Column:
        return F.struct(src.alias("airport"), dst.alias("neighbour"))

    def rewire_edges(current_edges: DataFrame) -> DataFrame:
        if can_partition_by_graph:
            current_edges = repartition_by_cores(current_edges, graph_keys)
        large_star_edges = (
            current_edges.select(
                *graph_keys,
                F.inline(
                    F.array(
                        make_edge(airport, neighbour), make_edge(neighbour, airport)
                    )
                )
            )
            .withColumn(
                "smallest", F.least(airport, F.min(neighbour).over(airport_window))
            )
            .where(neighbour > airport)
            .select(*graph_keys, neighbour, smallest, smallest != airport)
            .toDF(*graph_keys, "airport", "neighbour", "moved")
        )
        return (
            large_star_edges.withColumn(
                "smallest", F.min(neighbour).over(airport_window)
            )
            .groupBy(
                *graph_keys,
                F.when(neighbour == smallest, airport)
                .otherwise(neighbour)
                .alias("start"),
                smallest
            )
            .agg(F.bool_or(F.col("moved") | (neighbour != smallest)).alias("moved"))
            .toDF(*graph_keys, "airport", "neighbour", "moved")
        )

    star_edges = iterate_until_converged(
        distinct_edges, rewire_edges, unsettled=F.col("moved")
    )
    members = F.explode(F.array(airport, neighbour)).alias("airport")
    return star_edges.select(
        *graph_keys, members, neighbour.alias("component")
    ).distinct()


def carrier_network_components(segments: DataFrame) -> DataFrame:
    """Return each airport's component and its size per carrier and month, flagging the largest component."""
    network_window = Window.partitionBy(*CARRIER_MONTH)
    largest_component = F.first("component").over(
        network_window.orderBy(F.desc("component_size"), "component")
    )
    return (
        connected_components(
            filter_passenger_legs(segments).dropna(subset="unique_carrier"),
            CARRIER_MONTH,
        )
        .repartition(*CARRIER_MONTH)
        .withColumn(
            "component_size",
            F.count("*").over(Window.partitionBy(*CARRIER_MONTH, "component")),
        )
        .withColumn("is_main", F.col("component") == largest_component)
    )


def carrier_network_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of each carrier's monthly passenger network."""
    return carrier_network_components(read_table(spark, data_dir, "segments"))
