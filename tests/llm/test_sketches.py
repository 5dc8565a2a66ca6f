"""Tests for bottom-k sketches against exact metrics computed from full shingle sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skymart.llm import sketches
from skymart.llm.__main__ import main
from tests.comparison import get_query_plan, values
from tests.llm.corpus import documents, generate_text, split_words
from tests.made_up import frame


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text and text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def compute_exact_metrics(text_a: str | None, text_b: str | None) -> list[float]:
    a, b = get_shingles(text_a), get_shingles(text_b)
    return [
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    ]


def compute_estimated_metrics(spark, pairs: list[tuple]) -> np.ndarray:
    a, b = F.col("a"), F.col("b")
    sketch_df = (
        frame(spark, "a string, b string", pairs)
        .select(sketches.sketch(a), sketches.sketch(b))
        .toDF("a", "b")
    )
    estimates = sketch_df.select(
        sketches.jaccard_similarity(a, b),
        sketches.containment(a, b),
        sketches.distinct_count(a),
    )
    return np.array(estimates.collect(), float)


def test_metrics_are_exact_for_short_texts(spark):
    text = generate_text(1, 50)
    pairs = [
        (text, text.upper()),
        (text, f"{text}\n{generate_text(2, 40)}"),
        (text * 2, text),
    ]
    pairs += [
        ("a b", "a b c"),
        ("a b", "a  b"),
        (None, ""),
        ("", text),
        (text, None),
        ("a b c d e", "e d c b a"),
    ]
    assert compute_estimated_metrics(spark, pairs) == pytest.approx(
        np.array([compute_exact_metrics(*pair) for pair in pairs])
    )


def test_estimates_are_unbiased_for_long_texts(spark):
    pairs = [
        (
            f"{generate_text(seed, 50 * seed)} {generate_text(100 + seed, 1000)}",
            f"{generate_text(200 + seed, 1500)} {generate_text(seed, 50 * seed)}",
        )
        for seed in range(1, 61)
    ]
    actual = compute_estimated_metrics(spark, pairs)
    expected = np.array([compute_exact_metrics(*pair) for pair in pairs])
    errors = np.column_stack(
        [actual[:, :2] - expected[:, :2], actual[:, 2] / expected[:, 2] - 1]
    )
    assert (np.abs(errors.mean(axis=0)) < [0.015, 0.02, 0.03]).all()
    assert (errors.std(axis=0) < [0.05, 0.06, 0.12]).all()


def test_merged_sketches_of_overlapping_chunks_match_full_sketch(spark):
    words = generate_text(1, 2000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2000, 100)
    ]
    halves = [
        sketches.sketch(F.lit(" ".join(half))) for half in (words[:1004], words[1000:])
    ]
    full_sketch, merged = (
        spark.range(1)
        .select(sketches.sketch(F.lit(" ".join(words))), sketches.merge(*halves))
        .first()
    )
    assert merged == full_sketch and len(full_sketch) == sketches.SKETCH_SIZE
    sketch_df = sketches.fingerprint_documents(
        documents(spark, [*chunks, *chunks[:3], (1, None), (None, "")])
    )
    assert values(sketches.merge_sketches_by_key(sketch_df, ["doc_id"])) == [
        (None, []),
        (1, full_sketch),
    ]


def test_sketches_edge_case_documents(odd_docs, no_docs):
    sketch_df = sketches.fingerprint_documents(odd_docs).withColumn(
        "hex", sketches.to_hex(F.col("sketch"))
    )
    assert "Python" not in get_query_plan(
        sketch_df
    ) and "Exchange" not in get_query_plan(sketch_df)
    rows = sketch_df.collect()
    for row in rows:
        assert (
            len(row.hex)
            == 16 * len(row.sketch)
            == 16 * min(len(get_shingles(row.text)), sketches.SKETCH_SIZE)
        )
        assert row.distinct_shingles == pytest.approx(
            len(get_shingles(row.text)), rel=0.25
        )
    first, *duplicates = [row.hex for row in rows if row.doc_id in (6, 7)]
    assert duplicates == [first] * 2
    assert sketches.fingerprint_documents(no_docs).collect() == []


def test_cli_writes_sketch_for_every_document(spark, small_sample_dir, tmp_path):
    main(["document_sketches", small_sample_dir, str(tmp_path / "sketches")])
    output_df, docs = map(
        spark.read.parquet,
        (str(tmp_path / "sketches"), f"{small_sample_dir}/documents.parquet"),
    )
    assert values(output_df.where("size(sketch) > 0"), "doc_id") == values(
        docs, "doc_id"
    )
