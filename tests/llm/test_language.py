"""Test language identification on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skymart.llm import language, queries
from skymart.llm.text import CHUNK_CHARACTERS, iter_character_batches
from tests.comparison import values
from tests.llm.corpus import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        (seed, generate_text(seed, language=lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return language.fit_language_model(
        documents(spark, [*rows, (0, "123", "digits"), (0, generate_text(1), None)])
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = (
        queries.document_languages(spark, sample_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
        .toPandas()
    )
    assert len(held_out) == pytest.approx(ground_truth_df.count() / 3, rel=0.15)
    assert (held_out.lang_pred == held_out.lang).groupby(
        held_out.lang
    ).mean().min() >= 0.97
    assert held_out.score.between(0, 1).all()


def test_long_texts_are_scored_without_truncation(spark, model):
    mixed_language_text = (
        f"{generate_text(1, 10_000, 'ka')} {generate_text(2, 40_000, 'ru')}"
    )
    text_without_spaces = generate_text(3, 50_000, "zh").replace(" ", "")
    result_df = language.identify_languages(
        documents(spark, [(1, mixed_language_text), (2, text_without_spaces)]), model
    )
    assert values(result_df, "doc_id", "lang_pred") == [(1, "ru"), (2, "zh")]


def test_batches_have_bounded_size_and_preserve_all_words():
    texts = [
        generate_text(1, 30_000),
        None,
        generate_text(2).upper(),
        generate_text(3, 9_000),
    ]
    words_by_row = [[] for _ in texts]
    for batch in iter_character_batches(pa.array(texts)):
        assert len(batch.codes) < 3 * CHUNK_CHARACTERS
        for row_index, chunk in zip(
            batch.rows, np.split(batch.codes, batch.bounds[1:])
        ):
            words_by_row[row_index] += chunk.tobytes().decode("utf-32-le").split()
    assert words_by_row == [(text or "").lower().split() for text in texts]


def test_identification_handles_edge_case_documents(odd_docs, model):
    result_df = language.identify_languages(odd_docs, model)
    assert result_df.columns == odd_docs.columns
    rows = values(result_df, "lang_pred", "doc_id", "score")
    assert [row[1:] for row in rows if row[0] == "und"] == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert [doc_id for lang, doc_id, _ in rows if lang == "ka"] == [
        None,
        5,
        6,
        6,
        7,
        8,
        8,
        10,
    ]


def test_language_ties_are_broken_alphabetically(spark):
    same_text_docs = documents(
        spark, [(1, generate_text(1), "b"), (2, generate_text(1), "a")]
    )
    result_df = language.identify_languages(
        same_text_docs, language.fit_language_model(same_text_docs)
    )
    assert values(result_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_filter_rejects_script_unseen_in_training(spark, model):
    greek_text = generate_text(1).translate(str.maketrans("kaiutnmo", "καιυτνμο"))
    docs = documents(spark, [(1, greek_text), (2, generate_text(50, 3))])
    assert values(language.filter_by_language(docs, model), "doc_id") == [(2,)]


def test_filter_keeps_only_requested_languages(spark, model):
    docs = documents(
        spark,
        [(1, generate_text(50)), (2, generate_text(51, language="ru")), (3, "?!")],
    )
    assert values(
        language.filter_by_language(docs, model, languages=["ru"]), "doc_id"
    ) == [(2,)]


def test_empty_training_set_leaves_languages_undetermined(odd_docs, no_docs, model):
    empty_model = language.fit_language_model(no_docs)
    assert set(
        values(language.identify_languages(odd_docs, empty_model), "lang_pred", "score")
    ) == {("und", 0)}
    assert language.filter_by_language(odd_docs, empty_model).count() == 8
    assert language.identify_languages(no_docs, model).collect() == []


def test_fit_raises_when_too_many_languages_to_broadcast(spark):
    docs = spark.range(language.MAX_LANGUAGES + 1).select(
        F.col("id").cast("string").alias("lang")
    )
    with pytest.raises(ValueError, match="more than"):
        language.fit_language_model(docs.withColumn("text", F.lit("a")))
