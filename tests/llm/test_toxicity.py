"""Tests for the toxicity classifier on held-out texts. All insults and threats are synthetic nonsense."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from skymart.llm import queries, toxicity
from skymart.llm.ftrl import FtrlLearner, FtrlSettings
from skymart.llm.word_features import extract_word_features
from tests.comparison import values
from tests.llm.corpus import documents, generate_text
from tests.made_up import frame

LABEL_COLUMNS = "doc_id long, toxic int"


def example(seed: int) -> tuple[str, int]:
    """Return a (text, label) pair. Toxic texts contain either a toxic unigram or an order-sensitive skip-gram."""
    gap_word = generate_text(-seed, 1)
    phrases = [
        ("zorgle", 1),
        (f"grab {gap_word} blix", 1),
        (f"blix {gap_word} grab", 0),
        ("grab", 0),
        ("blix", 0),
    ]
    phrase, label = phrases[seed % 5]
    return (
        f"{generate_text(seed, 20)} {phrase} {generate_text(seed + 10_000, 20)}",
        label,
    )


def make_labelled_documents(spark, seeds: range) -> tuple[DataFrame, DataFrame]:
    texts, labels = zip(*map(example, seeds))
    return documents(spark, list(zip(seeds, texts))), frame(
        spark, LABEL_COLUMNS, list(zip(seeds, labels))
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity_model(
        *make_labelled_documents(spark, range(1500)), shard_docs=500
    )


def test_learner_matches_published_per_coordinate_ftrl_update():
    settings = FtrlSettings(alpha=0.3, beta=1.0, l1=1.5, l2=0.2)
    rng = random.Random(1)
    learner = FtrlLearner(30, settings)
    z = [0.0] * 30
    n = [0.0] * 30

    def get_weight(i: int) -> float:
        denominator = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return (
            0.0
            if abs(z[i]) <= settings.l1
            else -(z[i] - math.copysign(settings.l1, z[i])) / denominator
        )

    for _ in range(200):
        feature_indices = rng.sample(range(30), 4)
        label = min(feature_indices) < 5
        gradient = 1 / (1 + math.exp(-sum(map(get_weight, feature_indices)))) - label
        for i in feature_indices:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / settings.alpha * get_weight(i)
            n[i] += gradient**2
        learner.learn(np.array(feature_indices), np.ones(4), label)
    assert learner.weights == pytest.approx(
        [get_weight(i) for i in range(30)], abs=1e-4
    )
    assert 0 < np.count_nonzero(learner.weights) < 30


def test_long_text_features_equal_union_of_trigram_features():
    words = [f"w{number}é" for number in range(12_000)]
    full_text, *trigrams = extract_word_features(
        pa.array([" ".join(words), *map(" ".join, zip(words, words[1:], words[2:]))])
    )
    assert full_text.buckets.tolist() == sorted(
        {bucket for trigram in trigrams for bucket in trigram.buckets.tolist()}
    )


def test_sparse_model_learns_unigrams_and_skip_grams(spark, model):
    docs, labels = make_labelled_documents(spark, range(2000, 2100))
    assert values(
        toxicity.score_toxicity(docs, model), "doc_id", "predicted"
    ) == values(labels)
    assert len(model.buckets) < 200


def test_model_is_independent_of_input_partitioning(spark, configure, model):
    configure("spark.sql.shuffle.partitions", 31)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs, labels = make_labelled_documents(spark, range(1500))
    retrained = toxicity.fit_toxicity_model(
        docs.repartition(17), labels.repartition(5), shard_docs=500
    )
    assert np.array_equal(retrained.buckets, model.buckets) and np.allclose(
        retrained.weights, model.weights
    )


def test_trains_in_batches_when_shard_exceeds_memory_limit(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_FEATURES_IN_MEMORY", 20_000)
    model = toxicity.fit_toxicity_model(*make_labelled_documents(spark, range(500)))
    docs, labels = make_labelled_documents(spark, range(2000, 2100))
    assert values(
        toxicity.score_toxicity(docs, model), "doc_id", "predicted"
    ) == values(labels)


def test_inflected_insult_at_end_of_long_text_increases_score(spark, model):
    text = generate_text(1, 200_000)
    docs = documents(spark, [(1, text), (2, f"{text} ZORGLES!")])
    (_, clean_score), (_, toxic_score) = values(
        toxicity.score_toxicity(docs, model), "doc_id", "score"
    )
    assert toxic_score > 2 * clean_score


def test_held_out_recall_and_false_positive_rate(spark, large_sample_dir):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    held_out = (
        queries.toxicity_scores(spark, large_sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[1] >= 0.85 and positive_rate[0] <= 0.01


def test_edge_case_documents_are_scored_and_retained(odd_docs, model):
    scored = toxicity.score_toxicity(odd_docs, model).collect()
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in scored)
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1
    assert len({row.score for row in scored if row.doc_id in (6, 7)}) == 1
    assert values(toxicity.drop_toxic(odd_docs, model)) == values(odd_docs)


def test_training_respects_max_docs(spark):
    docs = documents(spark, [(doc_id, f"w{doc_id}") for doc_id in range(200)])
    labels = frame(
        spark, LABEL_COLUMNS, [(doc_id, doc_id % 2) for doc_id in range(200)]
    )
    capped_model = toxicity.fit_toxicity_model(
        docs, labels, FtrlSettings(l1=0), max_docs=20
    )
    scores = [
        score
        for (score,) in values(toxicity.score_toxicity(docs, capped_model), "score")
    ]
    assert 0 < sum(score > scores[0] for score in scores) <= 20


def test_handles_null_duplicate_and_unmatched_labels(spark, odd_docs):
    labels = [(1, 0), (5, 0), (6, 1)]
    edge_cases = [(None, 1), (2, None), (5, 0), (6, 0), (99, 1)]
    expected, actual = (
        toxicity.fit_toxicity_model(odd_docs, frame(spark, LABEL_COLUMNS, rows))
        for rows in (labels, labels + edge_cases)
    )
    assert np.array_equal(actual.buckets, expected.buckets) and np.array_equal(
        actual.weights, expected.weights
    )


def test_empty_training_set_flags_no_documents(spark, odd_docs, no_docs, model):
    empty_model = toxicity.fit_toxicity_model(no_docs, frame(spark, LABEL_COLUMNS, []))
    assert set(
        values(toxicity.score_toxicity(odd_docs, empty_model), "score", "predicted")
    ) == {(0, 0)}
    assert toxicity.score_toxicity(no_docs, model).collect() == []


def test_small_negative_only_training_set_flags_no_documents(spark, odd_docs):
    negative_only_model = toxicity.fit_toxicity_model(
        odd_docs, frame(spark, LABEL_COLUMNS, [(7, 0)])
    )
    assert (
        toxicity.drop_toxic(odd_docs, negative_only_model).count() == odd_docs.count()
    )
