"""Read and write CSV files with headers using Spark's built-in CSV data source."""

import uuid
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skymart.sources.files import Folder
from skymart.sources.inference import infer_column_types, cast_columns
from skymart.sources.schemas import (
    EPIDEMIC_DAILY,
    EPIDEMIC_HEADER_NAMES,
    TEXT,
    get_field_types,
)

Dialect = Mapping[str, str]

# Options for raw downloaded files. Each record is one line, so large files can be split across tasks. Empty
# values are read as null, whether quoted or not.
DOWNLOAD_DIALECT: Dialect = {"header": "true", "escape": '"'}

# Options for round-tripping `write_csv` output: strings may contain line breaks, and "" is an empty string. Spark
# reads values equal to nullValue as null, so it is set to a sentinel that never occurs in the data.
LOSSLESS_DIALECT: Dialect = {
    **DOWNLOAD_DIALECT,
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\0",
}


def read_by_position(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = DOWNLOAD_DIALECT,
) -> DataFrame:
    """Read CSV columns into ``schema`` by position, ignoring header names. Unparseable values become null."""
    return spark.read.options(**dialect).schema(schema).csv(path)


def read_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = DOWNLOAD_DIALECT,
    infer: bool = False,
) -> DataFrame:
    """Read CSV columns into ``schema`` by case-insensitive header name; ``path`` may be a glob pattern.

    Columns not in the schema, such as the unnamed one after a trailing comma, are dropped. Missing columns are null.
    All files must share one column order: a mismatch fails the job instead of being misread. Use the jobs in
    `skymart.ingest` to load files with mixed layouts.

    With ``infer``, values are parsed as their inferred types and then cast to the schema's types. This costs an
    extra pass, but accepts files that format integers as 5.0.
    """
    declared_types = {
        name.lower(): data_type for name, data_type in get_field_types(schema).items()
    }
    if infer:
        df = read_with_inferred_schema(spark, path, dialect)
    else:
        header = [
            name.lower() for name in spark.read.options(**dialect).csv(path).columns
        ]
        file_schema = StructType(
            [StructField(name, declared_types.get(name, TEXT)) for name in header]
        )
        df = read_by_position(
            spark, path, file_schema, {**dialect, "enforceSchema": "false"}
        )
    columns = {name.lower(): F.col(f"`{name}`") for name in df.columns}
    return df.select(
        *[
            columns.get(f.name.lower(), F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def read_with_inferred_schema(
    spark: SparkSession, path: str, dialect: Dialect = DOWNLOAD_DIALECT
) -> DataFrame:
    """Read CSV files with no declared schema, inferring column types in an extra pass over all values.

    That pass fails if the files' headers differ. Unnamed columns remain strings and are named ``_c<index>``.
    """
    raw_df = spark.read.options(**dialect).csv(path)
    unnamed_columns = [
        name for index, name in enumerate(raw_df.columns) if name == f"_c{index}"
    ]
    header_checked_df = read_by_position(
        spark, path, raw_df.schema, {**dialect, "enforceSchema": "false"}
    )
    return cast_columns(
        raw_df, infer_column_types(header_checked_df.drop(*unnamed_columns))
    )


def read_epidemic_csv(
    spark: SparkSession,
    path: str,
    dialect: Dialect = DOWNLOAD_DIALECT,
    by: Literal["position", "name"] = "position",
) -> DataFrame:
    """Read the epidemic CSV into its 41-column schema, using column names without dots.

    Matching by name is the safe choice if the publisher has added or reordered columns.
    """
    reader = {"position": read_by_position, "name": read_by_name}[by]
    source_schema = StructType(
        [StructField(EPIDEMIC_HEADER_NAMES[f.name], f.dataType) for f in EPIDEMIC_DAILY]
    )
    return reader(spark, path, source_schema, dialect).toDF(*EPIDEMIC_DAILY.names)


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> Dialect:
    """Write CSV files with headers, preserving leading and trailing whitespace. Fails if ``path`` exists.

    ``single_file`` is intended for aggregates. It shuffles the final rows into one partition, so upstream
    stages still run in parallel.

    Returns the dialect that reads the files back losslessly. It lets large files be split across tasks unless
    a value contains a line break.
    """
    concatenated_text = F.concat_ws(
        "", *[F.col(f"`{name}`") for name, dtype in rows.dtypes if dtype == "string"]
    )
    observation = Observation()
    has_line_break = concatenated_text.contains("\n") | concatenated_text.contains("\r")
    observed_df = (rows.repartition(1) if single_file else rows).observe(
        observation, F.count_if(has_line_break).alias("breaks")
    )
    observed_df.write.options(**DOWNLOAD_DIALECT).csv(
        path,
        mode="errorifexists",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return (
        LOSSLESS_DIALECT
        if observation.get["breaks"]
        else {**LOSSLESS_DIALECT, "multiLine": "false"}
    )


def common_dialect(dialects: Sequence[Dialect]) -> Dialect:
    """Return a single dialect that can read the output of multiple `write_csv` calls."""
    return LOSSLESS_DIALECT if LOSSLESS_DIALECT in dialects else dialects[0]


def add_csv_files(rows: DataFrame, path: str, prefix: str) -> Dialect:
    """Like `write_csv`, but write ``<prefix>-<number>.csv`` files to a directory shared with other tables."""
    folder = Folder(rows.sparkSession, path)
    if folder.glob(f"{prefix}-*.csv"):
        raise FileExistsError(f"{path} already holds {prefix} files.")
    staging_dir = f"_staging-{uuid.uuid4().hex}"
    dialect = write_csv(rows, f"{folder.path}/{staging_dir}")
    for index, part_file in enumerate(folder.glob(f"{staging_dir}/part-*")):
        folder.rename(part_file, f"{prefix}-{index:05d}.csv")
    return dialect
