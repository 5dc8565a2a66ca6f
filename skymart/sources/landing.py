"""Read the landing folder as a table of raw lines: ``file_path``, ``line_no``, ``modified_at`` and ``line``."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.functions.measures import null_to_zero
from skymart.operators.joins import lookup_join
from skymart.sources.files import Folder
from skymart.workspace import checkpoint

# Glob pattern for each input family. A * matches anything except a slash.
FAMILY_PATTERNS = {
    "delay": "landing/delay/*.csv",
    "passengers": "landing/passengers/*.csv",
    "series": "landing/series/*.csv",
}


def in_family(family: str) -> Column:
    """Check whether ``file_path`` matches the family's pattern. The prefix check enables predicate pushdown."""
    parts = FAMILY_PATTERNS[family].split("*")
    regex = "[^/]*".join(re.escape(part) for part in parts)
    return F.col("file_path").startswith(parts[0]) & F.col("file_path").rlike(
        rf"\A{regex}\z"
    )


def family_of_file() -> Column:
    """Return the input family of ``file_path``, or null if no pattern matches."""
    return F.coalesce(
        *[F.when(in_family(family), family) for family in FAMILY_PATTERNS]
    )


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` recursively, returning one row per line.

    In ``file_path``, the root ``path`` is replaced with ``landing``. Timestamps are in UTC.

    Large files are read in parallel blocks. Each line number is the line's position in its block plus the line
    counts of the preceding blocks, so no file has to be processed by a single task.
    """
    depth = Folder(spark, path).depth()
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}", ""
    )
    raw_df = spark.read.text(path, recursiveFileLookup=True).select(
        # A plus is literal in a URI path, so escape it to stop url_decode from turning it into a space.
        F.concat(
            F.lit("landing"),
            F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))),
        ).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.convert_timezone(
            None, F.lit("UTC"), "_metadata.file_modification_time"
        ).alias("modified_at"),
        F.col("value").alias("line"),
    )
    raw_df = checkpoint(raw_df)
    preceding_blocks = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        raw_df.groupBy("file_path", "block")
        .agg(F.min("serial").alias("first"), F.count("*").alias("lines"))
        .select(
            "file_path",
            "block",
            (
                null_to_zero(F.sum("lines").over(preceding_blocks)) - F.col("first")
            ).alias("offset"),
        )
    )
    joined_df = lookup_join(
        raw_df, offsets_df, ["file_path", "block"], piece=F.col("block")
    )
    return joined_df.select(
        "file_path",
        (F.col("serial") + F.col("offset") + 1).alias("line_no"),
        "modified_at",
        "line",
    )
