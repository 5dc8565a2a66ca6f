"""Row fingerprinting, deduplication and replication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart import settings
from skymart.functions.measures import null_to_zero
from skymart.operators.partitioning import (
    TASK_COLUMN,
    repartition_within_parts,
    high_cardinality_window,
)

FINGERPRINT_COLUMNS = ("hash_a", "hash_b")

# Number of hash buckets used to detect skewed keys.
_NUM_BUCKETS = 1024


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of ``columns``, split across the two `FINGERPRINT_COLUMNS`.

    Spark's hash skips nulls, so each column's null flag is hashed as well.
    """
    null_flags = [F.isnull(column) for column in columns]
    return {
        name: F.xxhash64(F.lit(name), *null_flags, *columns)
        for name in FINGERPRINT_COLUMNS
    }


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ranked by ``order`` descending with nulls last.

    Spark applies the one-row limit in each task before the shuffle, so a heavily duplicated key costs no
    more than any other. All columns are shuffled, so select only the required ones first.
    """
    row_number = F.row_number().over(
        high_cardinality_window(keys).orderBy(*map(F.desc, order))
    )
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def get_latest_per_key_partitioned(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], partition_col: Column
) -> DataFrame:
    """Deduplicate wide rows like `get_latest_per_key`, for output that will be partitioned by ``partition_col``.

    ``partition_col`` must be a low-cardinality integer, such as a month, that is constant within a key. Each
    output task holds only one of its values. Rows are counted first, then shuffled once and sorted in tasks
    of bounded size. Only buckets that may contain a key too large for one task are also sorted and
    deduplicated before the shuffle.
    """
    partition_col = null_to_zero(partition_col)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_counts = df.groupBy(
        partition_col.alias("part"), bucket.alias("bucket")
    ).count()
    bucket_if_skewed = F.when(
        F.col("count") > settings.limit(df.sparkSession, settings.GROUP_ROWS),
        F.col("bucket"),
    )
    partition_stats = (
        bucket_counts.groupBy("part")
        .agg(F.sum("count"), F.collect_set(bucket_if_skewed))
        .collect()
    )
    if not partition_stats:
        return get_latest_per_key(df, keys, order)
    if skewed_buckets := sorted(
        {bucket_id for _, _, bucket_ids in partition_stats for bucket_id in bucket_ids}
    ):
        is_skewed = bucket.isin(skewed_buckets)
        df = df.where(~is_skewed).unionByName(
            get_latest_per_key(df.where(is_skewed), keys, order)
        )
    repartitioned = repartition_within_parts(
        df, keys, partition_col, {value: count for value, count, _ in partition_stats}
    )
    return get_latest_per_key(repartitioned, [*keys, TASK_COLUMN], order).drop(
        TASK_COLUMN
    )


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Return ``num_copies`` copies of each row; 0 drops the row."""
    return df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), num_copies.cast("int")))
    ).drop("_copy")
