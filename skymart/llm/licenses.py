"""Detect licenses by matching digests of normalized text, using only built-in Spark SQL functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.frames import literal_table, evaluate_once
from skymart.llm.license_texts import CATEGORIES, iter_license_texts
from skymart.operators.joins import broadcast_if_small

# Maps each spelling variant to the canonical form used for license matching.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Match a copyright notice or list marker at the start of a line, after any comment characters. The match stops
# before "all rights reserved", because that phrase is reported as a license.
_COPYRIGHT = r"(?:copyright[ :]*+(?:\(c\)|©|[\d<\[{])|©|\(c\) *+\d{4})[^\n]*?(?=all rights reserved|$)"
_LIST_MARKER = r"(?:\d{1,2}|[a-z])[.)](?= )"
_IGNORED_PATTERN = rf"(?md)^[ \t/*#;>%!<-]*+(?:{_COPYRIGHT}|\(?{_LIST_MARKER})"
_PUNCTUATION = r"[^a-z\n\p{L}\p{N}]+"


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in table of ``license``, ``category`` and ``text``. Append rows to detect more licenses."""
    return literal_table(
        spark, iter_license_texts(), "license string, category string, text string"
    )


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the normalized text.

    Case, whitespace, punctuation, list markers, copyright lines and known spelling variants are ignored.
    """
    return _digest(_normalize_lines(text))


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, canonical ``digest``, sorted ``licenses`` and strictest ``category``.

    The full text is matched against ``known_licenses``, and ``is_license_text`` indicates whether it matched. If not,
    matches on complete paragraphs and lines are used, since that is how notices appear in documents. A license that
    is only mentioned within a sentence is not reported. Only digests and matches are shuffled, not the text.

    Null and empty texts get the digest of the empty string, no licenses and a null category. Rows are deduplicated
    on ``doc_id`` (including null) and digest. Other columns are ignored, and empty input produces empty output.
    """
    known_licenses = (
        load_known_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    license_digests = (
        known_licenses.select(
            canonical_digest(F.col("text")).alias("unit"), "license", "category"
        )
        .distinct()
        .where(F.col("unit") != _digest(F.lit("")))
    )
    doc_digests = (
        docs.select("doc_id", _normalize_lines(F.col("text")).alias("lines"))
        .select(
            "doc_id",
            _digest(F.col("lines")).alias("digest"),
            _part_digests(F.col("lines")).alias("parts"),
        )
        .select(
            "doc_id",
            "digest",
            F.explode_outer(F.array_prepend("parts", F.col("digest"))).alias("unit"),
        )
    )
    is_full_text = F.col("unit") == F.col("digest")
    match = F.when(
        F.col("license").isNotNull(),
        F.struct(_strictness(F.col("category")), "category", "license"),
    )
    matches = F.when(F.size("whole") > 0, F.col("whole")).otherwise(F.col("any"))
    return (
        doc_digests.join(broadcast_if_small(license_digests), "unit", "left")
        .where(is_full_text | F.col("license").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.collect_set(F.when(is_full_text, match)).alias("whole"),
            F.collect_set(match).alias("any"),
        )
        .select(
            "doc_id",
            "digest",
            F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
            F.array_max(matches)["category"].alias("category"),
            (F.size("whole") > 0).alias("is_license_text"),
        )
    )


def _normalize_lines(text: Column) -> Column:
    """Normalize text to the lowercase letters, digits and newlines used for matching."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _IGNORED_PATTERN, "")
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, _PUNCTUATION, "")


def _digest(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n")), 256)


def _part_digests(lines: Column) -> Column:
    paragraphs = evaluate_once(
        F.split(lines, "\n\n"),
        lambda parts: F.filter(parts, lambda _: F.size(parts) > 1),
    )
    return F.transform(
        F.array_remove(F.array_union(F.split(lines, "\n"), paragraphs), ""), _digest
    )


def _strictness(category: Column) -> Column:
    """Rank a category by strictness. Custom categories rank above all built-in ones."""
    rank = F.nullif(F.array_position(F.lit(list(CATEGORIES)), category), F.lit(0))
    return F.coalesce(rank, F.lit(len(CATEGORIES) + 1)).alias("strictness")
