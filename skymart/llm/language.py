"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.frames import unique_column_name
from skymart.llm.text import (
    CharacterBatch,
    iter_character_batches,
    set_default_arrow_batch_size,
)

UNDETERMINED = "und"
# Keeps the broadcast matrix below 65 MiB, at four bytes per bucket per language.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_LONGEST_NGRAM = 4
_UNKNOWN_PRIOR = 0.01
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding each language's log prior and n-gram bucket log probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language (``lang_pred``) and its posterior probability (``score``).

        The posterior includes an unknown-language class with a uniform distribution over buckets. Text in a script
        not seen during training is still assigned the closest language, but with a score near 0.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        languages = self.languages
        log_priors = np.append(self.log_priors, np.log(_UNKNOWN_PRIOR))
        uniform = np.full(_BUCKETS, -np.log(_BUCKETS), np.float32)
        log_probs_bc = SparkSession.active().sparkContext.broadcast(
            np.vstack([self.log_probabilities, uniform])
        )

        @F.arrow_udf("lang_pred string, score double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            log_joint = log_priors + _log_likelihoods(texts, log_probs_bc.value)
            best = log_joint[:, :-1].argmax(axis=1)
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            labels = pa.array(languages).take(best)
            posterior = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
            return pa.StructArray.from_arrays(
                [labels, pa.array(posterior)], ["lang_pred", "score"]
            )

        set_default_arrow_batch_size()
        return F.when(_has_letter(text), predict_udf(text)).otherwise(undetermined)


def fit_language_model(docs: DataFrame, smoothing: float = 0.05) -> LanguageModel:
    """Fit a model on the full ``text`` of all rows with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. Each task emits at most one count per language and bucket, and only the aggregated
    counts are collected to the driver. ``smoothing`` is the fraction of each language's probability mass spread
    uniformly over all buckets, so unseen n-grams get the same probability regardless of a language's training size.
    Raises ``ValueError`` if ``lang`` has more than `MAX_LANGUAGES` distinct values.
    """
    labelled = docs.select("lang", "text").where(F.col("lang").isNotNull())
    labels = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    set_default_arrow_batch_size()
    count_table = (
        labelled.where(_has_letter(F.col("text")))
        .mapInArrow(
            lambda batches: _count_ngrams(batches, labels),
            "language long, cell long, count long",
        )
        .groupBy("language", "cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    lang_idx, cell_idx, cell_counts = (
        column.to_numpy() for column in count_table.columns
    )
    counts = np.zeros((len(labels), _BUCKETS + 1))
    counts[lang_idx, cell_idx] = cell_counts
    observed_idx = np.flatnonzero(counts[:, _BUCKETS])
    ngram_counts = counts[observed_idx, :_BUCKETS]
    doc_counts = counts[observed_idx, _BUCKETS]
    probabilities = (1 - smoothing) * ngram_counts / ngram_counts.sum(
        axis=1, keepdims=True
    ) + smoothing / _BUCKETS
    return LanguageModel(
        tuple(labels[index] for index in observed_idx),
        np.log(doc_counts / doc_counts.sum()),
        np.log(probabilities).astype(np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` for each row's full ``text``, overwriting existing columns with those names.

    Text that is null or has no letters gets `UNDETERMINED` and a score of 0, as does all text if the model is
    empty. Ties go to the first language in code point order. Rows are scored independently, so duplicates are
    preserved and empty input produces empty output.
    """
    pred_col = unique_column_name(docs, "guess")
    scored = docs.withColumn(pred_col, model.predict(F.col("text")))
    return scored.withColumns(
        {field: F.col(pred_col)[field] for field in ("lang_pred", "score")}
    ).drop(pred_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all languages in the model. An empty model cannot
    classify text, so it only filters out rows with no letters.
    """
    if not model.languages:
        return docs.where(_has_letter(F.col("text")))
    prediction = model.predict(F.col("text"))
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


class _SparseBatch(NamedTuple):
    """Hash buckets indexed by n-gram length and position.

    Positions from ``starts[i]`` up to the next start belong to text ``rows[i]``.
    """

    rows: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], labels: list[str]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. The cell after the last bucket holds the document count."""
    by_lang = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))
    for batch in batches:
        for label in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], label))
            counts = by_lang[labels.index(label.as_py())]
            counts[_BUCKETS] += len(texts)
            for ngrams in map(_hash_ngrams, iter_character_batches(texts)):
                counts += np.bincount(ngrams.buckets.ravel(), minlength=len(counts))
    for lang_idx, counts in by_lang.items():
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            [np.full(len(cells), lang_idx), cells, counts[cells]],
            ["language", "cell", "count"],
        )


def _log_likelihoods(texts: pa.Array, log_probabilities: np.ndarray) -> np.ndarray:
    """Multiply the sparse text-by-bucket counts by the bucket-by-language log probability matrix."""
    totals = np.zeros((len(log_probabilities), len(texts)))
    for ngrams in map(_hash_ngrams, iter_character_batches(texts)):
        for lang_totals, lang_log_probs in zip(totals, log_probabilities):
            terms = lang_log_probs.take(ngrams.buckets).sum(axis=0)
            np.add.at(
                lang_totals,
                ngrams.rows,
                np.add.reduceat(terms, ngrams.starts, dtype=np.float64),
            )
    return totals.T


def _hash_ngrams(batch: CharacterBatch) -> _SparseBatch:
    """Hash a batch's character n-grams into buckets.

    ASCII digits and punctuation carry little language signal, so they are treated as blanks. N-grams starting with
    two blanks are skipped, which also keeps the n-grams of adjacent text chunks separate.
    """
    is_blank = (batch.codes < ord("a")) | (
        (batch.codes > ord("z")) & (batch.codes < 128)
    )
    codes = batch.codes * ~is_blank
    positions = np.flatnonzero(~(is_blank[:-1] & is_blank[1:]))
    hashes = np.ones(len(positions), np.uint32)
    buckets = np.empty((_LONGEST_NGRAM, len(positions)), np.intp)
    for offset in range(_LONGEST_NGRAM):
        hashes = (
            (hashes ^ (hashes >> 15)) + codes[offset:].take(positions)
        ) * _GOLDEN_RATIO
        buckets[offset] = hashes >> (32 - _BUCKET_BITS)
    bounds = np.searchsorted(positions, batch.bounds)
    non_empty = np.diff(bounds) > 0
    return _SparseBatch(batch.rows[non_empty], bounds[:-1][non_empty], buckets)
