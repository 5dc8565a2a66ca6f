"""Write valid and invalid rows to separate tables in a single pass over the input."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QuarantineResult(NamedTuple):
    """The clean and quarantined tables. Each input row appears in exactly one of them."""

    clean: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, is_clean: Column, path: str, partition_by: Sequence[str] = ()
) -> QuarantineResult:
    """Write the tables ``<path>/verdict=clean`` and ``<path>/verdict=quarantined`` and read them back.

    A single write produces both, so they always reconcile with the input. Fails if ``path`` exists.
    """
    labeled_df = df.withColumn(
        "verdict", F.when(is_clean, "clean").otherwise("quarantined")
    )
    if partition_by:
        labeled_df = labeled_df.hint("rebalance", "verdict", *partition_by)
    labeled_df.write.partitionBy("verdict", *partition_by).parquet(
        path, mode="errorifexists"
    )
    stored_df = df.sparkSession.read.schema(labeled_df.schema).parquet(path)
    return QuarantineResult(
        *[
            stored_df.where(F.col("verdict") == verdict).select(*df.columns)
            for verdict in QuarantineResult._fields
        ]
    )
