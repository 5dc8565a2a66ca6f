"""Partitioning and skew detection helpers. These affect performance only, never results."""

import contextlib
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skymart import settings
from skymart.functions.measures import null_to_zero

TASK_COLUMN = "_task"

# A group of this size is too small to cause a straggler task, regardless of its share of the table.
_MIN_SKEW_ROWS = 10_000
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT = "16m"


def high_cardinality_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by a high-cardinality composite key.

    Spark sorts the rows by the key columns to find the groups. Prepending a hash leaves the groups
    unchanged, but resolves nearly every comparison on the first column.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def has_skewed_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any key has too many rows for one task: above the configured limit or the per-core share."""
    return count_rows_and_detect_skew(df, keys)[1]


def count_rows_and_detect_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, bool]:
    """Return the row count and the result of `has_skewed_key` in a single pass.

    Only counts per hash are shuffled, and a hash collision can only overestimate a group's size.
    """
    group_sizes = df.groupBy(F.xxhash64(*keys)).count()
    max_group_size, total_rows = group_sizes.agg(
        null_to_zero(F.max("count")), null_to_zero(F.sum("count"))
    ).first()
    per_core_limit = max(total_rows / _get_default_parallelism(df), _MIN_SKEW_ROWS)
    return total_rows, max_group_size > min(
        per_core_limit, settings.limit(df.sparkSession, settings.GROUP_ROWS)
    )


def repartition_by_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into one partition per core.

    Spark sizes tasks by bytes, which underestimates the work when rows are expensive to process.
    """
    return df.repartition(_get_default_parallelism(df), *keys)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition like `repartition_by_cores`, but add partitions as ``row_count`` grows to limit their size."""
    return df.repartition(
        max(
            _get_default_parallelism(df), math.ceil(row_count / _get_rows_per_task(df))
        ),
        *keys,
    )


def repartition_within_parts(
    df: DataFrame,
    keys: Sequence[str],
    partition_col: Column,
    row_counts: Mapping[int, int],
) -> DataFrame:
    """Allocate dedicated tasks to each ``partition_col`` value by row count, and hash its keys across them.

    Adds the task ID as `TASK_COLUMN`. A window whose partition keys include it needs no further shuffle.
    """

    def lookup_by_partition(values: Iterable[int]) -> Column:
        return F.map_from_arrays(F.lit(list(row_counts)), F.lit(list(values)))[
            partition_col
        ]

    rows_per_task = _get_rows_per_task(df)
    task_counts = [math.ceil(count / rows_per_task) for count in row_counts.values()]
    task_id = lookup_by_partition(
        itertools.accumulate(task_counts[:-1], initial=0)
    ) + F.pmod(F.xxhash64(*keys), lookup_by_partition(task_counts))
    return df.withColumn(TASK_COLUMN, task_id.cast("int")).repartitionById(
        sum(task_counts), TASK_COLUMN
    )


@contextlib.contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Use small input splits for jobs started in this context, unless the session already sets a split size.

    A task may buffer its entire shuffle output, and wide rows expand to about 20 times their Parquet size.
    """
    with contextlib.ExitStack() as stack:
        if spark.conf.get(_SPLIT_SETTING, None) is None:
            spark.conf.set(_SPLIT_SETTING, _SMALL_SPLIT)
            stack.callback(spark.conf.unset, _SPLIT_SETTING)
        yield


def ensure_parallelism(df: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Apply `repartition_by_cores` to a scan, skipping the shuffle if it already has more partitions than cores."""
    return (
        repartition_by_cores(df, row_key)
        if df.rdd.getNumPartitions() <= _get_default_parallelism(df)
        else df
    )


def _get_rows_per_task(df: DataFrame) -> int:
    return max(settings.limit(df.sparkSession, settings.TASK_ROWS), 1)


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
