"""Build a manifest of the landing folder and detect duplicate uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators.joins import lookup_join
from skymart.operators.rows import FINGERPRINT_COLUMNS, fingerprint
from skymart.sources.landing import family_of_file
from skymart.sources.tables import read_table
from skymart.workspace import checkpoint

# File deduplication key: line count, byte count and a 128-bit hash of the numbered lines.
CONTENT_KEY = ("line_count", "byte_count", *FINGERPRINT_COLUMNS)

_SALT_BUCKETS = 1024


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its line and byte counts, earliest ``modified_at`` and `CONTENT_KEY`.

    Each line is hashed with its line number and the hashes are combined with XOR, which is order-independent.
    This avoids shuffling the text and lets a large file be aggregated in parallel by the tasks that read it.
    """
    hashes = [
        F.bit_xor(line_hash).alias(name)
        for name, line_hash in fingerprint(["line_no", "line"]).items()
    ]
    return lines.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
        F.sum(F.octet_length("line") + 1).alias("byte_count"),
        F.min("modified_at").alias("modified_at"),
        *hashes,
    )


def find_original_uploads(summaries: DataFrame) -> DataFrame:
    """Return each content key's ``uploads`` count and ``original`` (earliest upload, then smallest path)."""
    return summaries.groupBy(*CONTENT_KEY).agg(
        F.min(F.struct("modified_at", "file_path"))["file_path"].alias("original"),
        F.count("*").alias("uploads"),
    )


def file_manifest(lines: DataFrame) -> DataFrame:
    """Return each file's input family and size. For duplicates, ``copy_of`` holds the original upload's path."""
    summaries = checkpoint(summarize_files(lines))
    duplicates = find_original_uploads(summaries).where(F.col("uploads") > 1)
    salt = F.pmod(F.xxhash64("file_path"), F.lit(_SALT_BUCKETS))
    return lookup_join(summaries, duplicates, CONTENT_KEY, salt, how="left").select(
        "file_path",
        family_of_file().alias("family"),
        "line_count",
        "empty_lines",
        "byte_count",
        F.nullif("original", "file_path").alias("copy_of"),
    )


def landing_file_manifest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in the landing folder with its family, size and the upload it duplicates, if any."""
    return file_manifest(read_table(spark, data_dir, "landed_lines"))
