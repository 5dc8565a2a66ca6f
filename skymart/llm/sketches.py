"""Document fingerprints: bottom-k sketches of word shingles, using only Spark SQL functions.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes (Broder, "On the resemblance and
containment of documents", 1997). It is a uniform sample of the shingles that is consistent across texts, so
sketches can be merged and compared. Estimates are exact when the texts have fewer than ``k`` shingles. Sketches
passed to a function must have been built with the same ``k`` that the function is given.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.frames import evaluate_once, unique_column_name
from skymart.llm.text import words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of the full lowercased text. A short text is one shingle; a null or blank text has none."""

    def hash_shingles(word_hashes: Column) -> Column:
        num_words = F.size(word_hashes)
        starts = F.slice(
            word_hashes, 1, F.greatest(num_words - shingle_words + 1, F.lit(1))
        )
        offsets = range(1, shingle_words)
        return F.transform(
            starts,
            lambda first, pos: F.xxhash64(
                first, *(F.get(word_hashes, pos + i) for i in offsets)
            ),
        )

    return _bottom_k(
        evaluate_once(
            F.transform(words(F.lower(text)), lambda word: F.xxhash64(word)),
            hash_shingles,
        ),
        k,
    )


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the ``sketch`` and ``distinct_shingles`` columns, computed from ``text``.

    Null and empty texts get an empty sketch, and sketch size is bounded regardless of text length. Identical texts
    get identical sketches. Rows are processed independently, so duplicates are kept and empty input stays empty.
    """
    with_sketches = docs.withColumn("sketch", sketch(F.col("text"), k, shingle_words))
    return with_sketches.withColumn(
        "distinct_shingles", distinct_count(F.col("sketch"), k)
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches. Chunks that overlap by ``shingle_words - 1`` words merge into the full text's sketch."""
    return _bottom_k(F.concat(left, right), k)


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys``, including null keys, and return the merged ``sketch`` of each group.

    Hashes are deduplicated first, distributed over all tasks. Spark then keeps each group's ``k`` smallest per task
    before shuffling by group, provided ``k`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    hash_col = unique_column_name(sketches, "hash")
    rank_col = unique_column_name(sketches, "place")
    return (
        sketches.select(*keys, F.explode_outer("sketch").alias(hash_col))
        .distinct()
        .withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(*keys).orderBy(F.asc_nulls_last(hash_col))
            ),
        )
        .where(F.col(rank_col) <= k)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(hash_col)).alias("sketch"))
    )


def jaccard_similarity(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches. Return 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    total_size = _count_comparable_hashes(left, right, k) + _count_comparable_hashes(
        right, left, k
    )
    return evaluate_once(
        intersection_size,
        lambda overlap: F.coalesce(
            F.try_divide(overlap, total_size - overlap), F.lit(1.0)
        ),
    )


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in ``query`` that are also in ``reference``; 1 if ``query`` is empty.

    Return null if the reference text is so much larger that none of the query's hashes fall in its sketch's range.
    """
    fraction = F.try_divide(
        F.size(F.array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, k),
    )
    return F.when(F.size(query) == 0, 1.0).otherwise(fraction)


def distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the position of the k-th smallest hash in the hash range."""
    range_fraction = F.get(hashes, k - 1) / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), range_fraction), F.size(hashes).cast("double")
    )


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _count_comparable_hashes(hashes: Column, other: Column, k: int) -> Column:
    """Count the ``hashes`` that do not exceed the k-th hash of ``other``, or all of them if it has fewer than ``k``."""
    return evaluate_once(
        F.get(other, k - 1),
        lambda limit: F.size(
            F.filter(hashes, lambda value: limit.isNull() | (value <= limit))
        ),
    )
