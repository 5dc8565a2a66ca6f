"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

Labelled documents are partitioned into shards, a model is trained on each with FTRL-proximal, and Spark averages the
sparse L1-regularized weights (Zinkevich et al., "Parallelized Stochastic Gradient Descent", 2010).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.ftrl import FtrlLearner, FtrlSettings, sigmoid
from skymart.llm.text import set_default_arrow_batch_size
from skymart.llm.word_features import (
    NUM_BUCKETS,
    FIRST_PAIR_BUCKET,
    Features,
    extract_passage_features,
    extract_word_features,
)
from skymart.operators.rows import get_latest_per_key
from skymart.workspace import checkpoint

MAX_TRAINING_DOCS = 200_000
SHARD_DOCS = 8_000
THRESHOLD = 0.5

_INTERCEPT_INDEX = NUM_BUCKETS
# Feature scaling for the intercept and for word pairs, relative to a unigram.
_INTERCEPT_VALUE = 4.0
_PAIR_VALUE = 0.3
# Number of class-neutral pseudo-documents used to smooth each bucket's counts.
_PRIOR_DOCS = 12
_TYPICAL_WORDS = 256
_FEATURES_IN_MEMORY = 1 << 23
_MIN_ABS_WEIGHT = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of feature ``buckets`` and their non-zero ``weights``. At most 25 MiB even if fully dense."""

    buckets: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic, or a constant 0 if the model has no weights.

        A text of many thousands of words gets the maximum score of its passages, so that length neither dilutes
        toxic content nor accumulates spurious matches.
        """
        if not len(self.buckets):
            return F.lit(0.0)
        broadcast_weights = SparkSession.active().sparkContext.broadcast(
            (self.buckets, self.weights)
        )

        @F.arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
            np.put(weights, *broadcast_weights.value)
            for texts in batches:
                yield pa.array(sigmoid(_compute_margins(texts, weights)))

        set_default_arrow_batch_size()
        return score_batches(text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    max_docs: int = MAX_TRAINING_DOCS,
    shard_docs: int = SHARD_DOCS,
) -> ToxicityModel:
    """Train on the full ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_docs`` labelled ids are sampled by hash, which also bounds the broadcast size. Examples are
    hash-partitioned into shards of about ``shard_docs`` and sorted by hash, so training is deterministic. Null ids
    and labels are ignored, and conflicting labels resolve to toxic. Only one text is used per id, and identical
    examples within a shard are deduplicated.
    """
    examples, num_examples = _sample_labelled_docs(docs, labels, max_docs)
    num_shards = max(math.ceil(num_examples / shard_docs), 1)
    set_default_arrow_batch_size()
    bucket_totals = (
        examples.repartitionById(
            num_shards, F.pmod("draw", F.lit(num_shards)).cast("int")
        )
        .sortWithinPartitions("draw")
        .mapInArrow(
            lambda batches: _train_shard(batches, settings),
            "bucket long, weight double, docs long",
        )
        .groupBy("bucket")
        .agg(F.sum(F.col("weight") * F.col("docs")), F.sum("docs"))
        .toArrow()
        .sort_by("bucket")
    )
    buckets, weighted_sums, doc_counts = (
        column.to_numpy() for column in bucket_totals.columns
    )
    weights = weighted_sums / doc_counts.max(initial=1)
    keep_mask = np.abs(weights) > _MIN_ABS_WEIGHT
    return ToxicityModel(buckets[keep_mask], weights[keep_mask].astype(np.float32))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the toxicity ``score`` of the full ``text``, and ``predicted``: 1 at or above ``threshold``, otherwise 0.

    Existing columns with those names are replaced. Null and empty texts get the intercept-only score. Rows are
    scored independently, so identical texts get the same score, duplicates are kept and empty input stays empty.
    """
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.where(model.score(F.col("text")) < threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> tuple[DataFrame, int]:
    """Return one row per sampled id, and the row count. An id-only scan checks whether deduplication is needed."""
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sample = checkpoint(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_docs))
    examples = docs.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("draw")
    ).join(F.broadcast(sample), "doc_id")
    row_count, id_count = examples.agg(F.count("*"), F.count_distinct("doc_id")).first()
    return (
        examples
        if row_count == id_count
        else get_latest_per_key(examples, ["doc_id"], ["draw"])
    ), id_count


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    max_margins = [
        max(_scale(passage) * weights[passage.buckets].sum() for passage in passages)
        for passages in extract_passage_features(texts, weights != 0)
    ]
    return np.array(max_margins, float) + weights[_INTERCEPT_INDEX]


def _scale(features: Features) -> float:
    """Return the length normalization factor. It decays slowly so that long texts don't dilute toxic terms."""
    return (_TYPICAL_WORDS / (features.words + _TYPICAL_WORDS / 8)) ** 0.25


def _iter_example_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[Features, bool]]]:
    """Yield a shard's examples in deduplicated chunks that each fit in memory."""
    examples, chunk_size = {}, 0
    for batch in batches:
        for features, is_toxic in zip(
            extract_word_features(batch["text"]), batch["toxic"].to_pylist()
        ):
            # Deduplicate, because many copies of one toxic text would inflate the weights of its benign words.
            examples[hash(features.buckets.tobytes()), is_toxic] = (features, is_toxic)
            chunk_size += len(features.buckets) + _TYPICAL_WORDS
            if chunk_size >= _FEATURES_IN_MEMORY:
                yield list(examples.values())
                examples, chunk_size = {}, 0
    if examples:
        yield list(examples.values())


def _train_shard(
    batches: Iterator[pa.RecordBatch], settings: FtrlSettings
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield the non-zero weights and the intercept.

    Toxic examples are rare, so they are upweighted to offset the class imbalance.
    """
    learner = FtrlLearner(_INTERCEPT_INDEX + 1, settings)
    rng = np.random.default_rng(0)
    bucket_counts = np.zeros((2, _INTERCEPT_INDEX + 1), np.float32)
    class_counts = Counter()
    for examples in _iter_example_chunks(batches):
        for features, is_toxic in examples:
            bucket_counts[int(is_toxic)][features.buckets] += 1
            class_counts[is_toxic] += 1
        values = _compute_feature_values(bucket_counts)
        toxic_weight = math.sqrt((class_counts[False] + 1) / (class_counts[True] + 1))
        for example_index in np.concatenate(
            [rng.permutation(len(examples)) for _ in range(settings.epochs)]
        ):
            features, is_toxic = examples[example_index]
            feature_indices = np.append(features.buckets, _INTERCEPT_INDEX)
            inputs = values.take(feature_indices)
            inputs[:-1] *= _scale(features)
            learner.learn(
                feature_indices, inputs, is_toxic, toxic_weight if is_toxic else 1.0
            )
        examples.clear()
    if class_counts:
        active_buckets = np.union1d(np.flatnonzero(learner.weights), [_INTERCEPT_INDEX])
        weights = (learner.weights[active_buckets] * values[active_buckets]).astype(
            float
        )
        yield pa.record_batch(
            [
                active_buckets,
                weights,
                np.full(len(active_buckets), class_counts.total()),
            ],
            ["bucket", "weight", "docs"],
        )


def _compute_feature_values(bucket_counts: np.ndarray) -> np.ndarray:
    """Compute each bucket's feature value from its smoothed log-count ratio between toxic and clean texts.

    The L1 penalty then suppresses most common words, while a few examples are enough to learn a toxic term (Wang and
    Manning, "Baselines and Bigrams", 2012). Negative log ratios are clipped to 0, so padding with benign words can't
    mask toxic content. The values are folded into the trained weights, so they aren't needed for scoring.
    """
    totals = bucket_counts.sum(axis=1, keepdims=True) + 1
    rates = bucket_counts * (totals.sum() / totals / _PRIOR_DOCS)
    clean_log_rates, toxic_log_rates = np.log1p(rates, out=rates)
    values = toxic_log_rates - clean_log_rates
    values[values < 0] = 0
    values[FIRST_PAIR_BUCKET:] *= _PAIR_VALUE
    values[_INTERCEPT_INDEX] = _INTERCEPT_VALUE
    return values
