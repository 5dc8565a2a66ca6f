"""Stratified sampling with exact sample sizes, without sorting a whole stratum in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.operators.joins import lookup_join

_BUCKET_BITS = 20
_OVERSAMPLING_FACTOR = 2


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly k = ceil(n / ``one_in``) rows from each stratum of n rows, adding ``weight`` = n / k.

    The rows with the lowest hashes of the unique ``id_col`` are selected, so the sample depends only on the
    data and the seed. A first pass counts rows per narrow hash bucket and finds the cutoff bucket in which
    each stratum reaches its sample size. All rows below it are selected, so only that bucket's order matters.
    ``strata`` must not be null.
    """
    row_hash = F.xxhash64(F.lit(seed), id_col)
    # The cutoff is near 1 / one_in of the hash range. Only tiny strata go far beyond it, so the tail is one bucket.
    last_bucket = _OVERSAMPLING_FACTOR * 2**_BUCKET_BITS // one_in
    bucketed = df.withColumn(
        "_bucket",
        F.least(F.shiftrightunsigned(row_hash, 64 - _BUCKET_BITS), F.lit(last_bucket)),
    )

    cumulative_window = Window.partitionBy(*strata).orderBy("_bucket")
    stratum_size = F.sum("count").over(
        cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    sample_size = F.ceil(stratum_size / one_in)
    preceding_count = F.sum("count").over(cumulative_window) - F.col("count")
    cutoffs = (
        bucketed.groupBy(*strata, "_bucket")
        .count()
        .withColumns(
            {
                "_wanted": sample_size - preceding_count,
                "weight": stratum_size / sample_size,
            }
        )
        .where(F.col("_wanted").between(1, F.col("count")))
        .select(*strata, F.col("_bucket").alias("_cut"), "_wanted", "weight")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy(row_hash, id_col)
    )
    return (
        lookup_join(bucketed, cutoffs, strata, piece=F.pmod(row_hash, F.lit(2**12)))
        .where(F.col("_bucket") <= F.col("_cut"))
        .withColumn("_place", row_number)
        .where(
            (F.col("_bucket") < F.col("_cut")) | (F.col("_place") <= F.col("_wanted"))
        )
        .select(*df.columns, "weight")
    )
