"""Shared DataFrame and Column helpers."""

import json
import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skymart.sources.files import Folder

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning if the scan is too small to use all cores."""
    df = read_corpus_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(df.inputFiles()) < cores
        and Folder(spark, f"{data_dir}/{name}.parquet").size() <= _ROW_GROUP_BYTES
    )
    return df.repartition(cores) if is_small else df


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element when it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def compute_shard_count(
    spark: SparkSession, row_count: int, rows_per_shard: int
) -> int:
    """Return the shard count needed to use every core and keep shards near or below ``rows_per_shard``."""
    return max(
        math.ceil(row_count / rows_per_shard), spark.sparkContext.defaultParallelism
    )
