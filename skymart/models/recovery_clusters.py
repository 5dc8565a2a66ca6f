"""Cluster airports by their pattern of traffic decline and recovery."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.analytics.recovery import recovery_index
from skymart.eras import ERAS
from skymart.functions.measures import added, safe_divide, total
from skymart.sources.tables import read_table, write_table
from skymart.workspace import checkpoint, checkpoint_and_measure, new_temp_path

CLUSTERS = 4
RECOVERY_CAP = 2.0
QUARTERS = {
    f"q{quarter}_{year}": (year, quarter)
    for year in ERAS.affected
    for quarter in (1, 2, 3, 4)
}

_SEEDS = range(20)


def build_recovery_profiles(segments: DataFrame) -> DataFrame:
    """Compute each airport's passenger-to-baseline ratio for every quarter of the epidemic, capped at 2.

    Airports missing a baseline in any quarter are dropped.
    """
    ratios = []
    for name, (year, quarter) in QUARTERS.items():
        in_quarter = (F.col("year") == year) & (F.ceil(F.col("month") / 3) == quarter)
        ratios.append(
            safe_divide(
                total(F.col("passengers"), in_quarter),
                total(F.col("baseline"), in_quarter),
            ).alias(name)
        )
    return (
        recovery_index(segments, levels=("airport",))
        .groupBy(F.col("name").alias("airport"))
        .agg(*ratios)
        .dropna()
        .withColumns({name: F.least(name, F.lit(RECOVERY_CAP)) for name in QUARTERS})
    )


def cluster_airports(
    profiles: DataFrame, centroids_path: str, num_clusters: int = CLUSTERS
) -> DataFrame:
    """Write the k-means centroids and return each airport's ``cluster`` and ``distance`` to its centroid."""
    assignments = _assign_clusters(checkpoint(profiles), num_clusters)
    means = [F.avg(name).alias(name) for name in QUARTERS]
    centroids = write_table(
        assignments.groupBy("cluster").agg(F.count("*").alias("airports"), *means),
        centroids_path,
    )
    distance = F.sqrt(
        added(
            (F.col(f"own.{name}") - F.col(f"centre.{name}")) ** 2 for name in QUARTERS
        )
    )
    # Safe to broadcast: there is only one centroid per cluster.
    with_centroids = assignments.alias("own").join(
        F.broadcast(centroids.alias("centre")), "cluster"
    )
    return with_centroids.select("airport", "cluster", distance.alias("distance"))


def airport_recovery_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their pattern of traffic decline and recovery."""
    profiles = build_recovery_profiles(read_table(spark, data_dir, "segments"))
    return cluster_airports(profiles, new_temp_path(spark, "cluster_centres"))


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with another seed if any cluster is empty."""
    k = min(num_clusters, profiles.select(*QUARTERS).distinct().count())
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.array(*QUARTERS)))
    for seed in _SEEDS:
        kmeans = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=300, tol=1e-9, predictionCol="cluster"
        )
        assignments = kmeans.fit(features).transform(features).drop("features")
        assignments, cluster_ids = checkpoint_and_measure(
            assignments, F.collect_set("cluster")
        )
        if len(cluster_ids) == k:
            return assignments
    raise RuntimeError(f"k-means left one of {k} clusters empty with every seed.")
