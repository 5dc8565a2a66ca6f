"""Parse landed lines into CSV records using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skymart.functions.cells import parse_cell, split_fields
from skymart.operators.joins import lookup_join
from skymart.operators.partitioning import ensure_parallelism

LINE_KEY = ("file_path", "line_no")
QUARANTINE_COLUMNS = (*LINE_KEY, "line", "status")

_LINES_PER_CHUNK = 5_000


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``file_path``, ``modified_at``, the raw ``header`` and its field ``names``."""
    return lines.where(F.col("line_no") == 1).select(
        "file_path",
        "modified_at",
        F.col("line").alias("header"),
        split_fields(F.col("line")).alias("names"),
    )


def join_headers(lines: DataFrame, headers: DataFrame, how: str = "inner") -> DataFrame:
    """Join each line to its file's ``headers`` row without shuffling a large file into a single partition."""
    salt = F.floor(F.col("line_no") / _LINES_PER_CHUNK)
    return lookup_join(
        ensure_parallelism(lines, LINE_KEY), headers, ["file_path"], salt, how
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array column.

    Uses a generator because Spark would inline a plain expression into every downstream filter that
    references it, splitting the line again each time.
    """
    return lines.withColumn("fields", F.explode(F.array(split_fields(F.col("line")))))


def is_record() -> Column:
    """Check that a line is neither empty nor its file's ``header``, which downloads sometimes repeat."""
    return (F.col("line") != "") & ~F.col("line").eqNullSafe(F.col("header"))


def resolve_column_positions(
    headers: DataFrame, names: Sequence[str], ignore_case: bool = False
) -> DataFrame:
    """Return each file's ``header``, ``width`` and the 0-based ``positions`` of the given names (-1 if missing)."""
    if ignore_case:
        headers, names = headers.withColumn("names", F.transform("names", F.lower)), [
            name.lower() for name in names
        ]
    positions = F.transform(
        F.lit(list(names)),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    return headers.select(
        "file_path",
        "header",
        F.size("names").alias("width"),
        positions.alias("positions"),
    )


def read_records(lines: DataFrame, headers: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record of the files in ``headers`` into the ``schema`` columns plus a ``status``.

    Column names are matched case-insensitively, and missing columns are null. The status is ``field_count`` if
    the field count differs from the header's, ``bad_value`` if a cell can't be parsed as its type, else ``ok``.
    Invalid rows have null data columns and keep their raw text in ``line``, which is null for valid rows.
    """
    joined = join_headers(
        lines, resolve_column_positions(headers, schema.names, ignore_case=True)
    )
    cells = F.transform("positions", lambda position: F.get("fields", position))
    values = {
        field.name: parse_cell(F.get("cells", index), field.dataType)
        for index, field in enumerate(schema)
    }
    # Sharing a projection with this lambda also excludes the values from whole-stage code generation, where
    # they would produce a method too large for the JVM to JIT-compile and run several times slower.
    non_empty_count = F.size(F.filter("cells", lambda cell: cell != ""))
    parsed_count = F.size(
        F.array_remove(F.array(*map(F.isnotnull, schema.names)), False)
    )
    status = (
        F.when(F.col("field_count") != F.col("width"), "field_count")
        .when(parsed_count < F.col("filled_cells"), "bad_value")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return (
        with_fields(joined.where(is_record()))
        .withColumns({"cells": cells, "field_count": F.size("fields")})
        .withColumns({**values, "filled_cells": non_empty_count})
        .withColumn("status", status)
        .select(
            *LINE_KEY,
            "status",
            *[F.when(is_valid, F.col(column)).alias(column) for column in schema.names],
            F.when(~is_valid, F.col("line")).alias("line"),
        )
    )
