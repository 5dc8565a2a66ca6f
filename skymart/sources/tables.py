"""Read and write typed Parquet tables, each stored as a ``<name>.parquet`` file or folder in a data directory."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skymart.sources.files import Folder
from skymart.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back. Fails if ``path`` exists."""
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_table(
    rows: DataFrame, path: str, partition_by: Sequence[str], overwrite: bool = False
) -> DataFrame:
    """Write ``rows`` as a plain partitioned Parquet table for external tools, and read it back.

    An existing table is replaced only if ``overwrite`` is set. The new table is staged in a sibling folder and then
    swapped in, so a failed write leaves the old one intact. The old table is kept as ``<path>.replaced-<id>``.
    """
    folder = Folder(rows.sparkSession, path)
    write_id = uuid.uuid4().hex
    writer = rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    if not folder.glob("*"):
        writer.parquet(path, mode="append")
    elif overwrite:
        parent, name = folder.parent_and_name()
        writer.parquet(f"{parent.path}/{name}.new-{write_id}")
        parent.rename(name, f"{name}.replaced-{write_id}")
        parent.rename(f"{name}.new-{write_id}", name)
    else:
        raise FileExistsError(
            f"{path} holds a table, and overwriting it was not asked for."
        )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
