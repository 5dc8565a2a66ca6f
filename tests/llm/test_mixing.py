"""Test source mixing against a reference implementation that sorts each source by its random draws."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skymart.llm.mixing import SourceMixer, fixed_weights, cyclic_weights
from skymart.llm.queries import source_mix, plan_training_mix
from tests.comparison import assert_same_rows, get_query_plan, values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    run_reference_query,
    split_words,
)

WEIGHTS = fixed_weights({"hot": 1, "s1": 3, "s2": 0.5, None: 0.25})


@pytest.fixture(scope="module")
def mixer(spark) -> SourceMixer:
    """Build a mixer over a corpus large enough that boundary buckets contain multiple documents."""
    source_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 > 0 THEN concat('s', id % 5) END AS source"
    docs = spark.range(60_000).selectExpr("id AS doc_id", "'' AS text", source_expr)
    return SourceMixer.of(docs, size=F.col("doc_id") * 7 % 101)


def test_thresholds_select_sorted_prefix_closest_to_each_target(mixer):
    decisions = mixer.decisions(mixer.plan(WEIGHTS, 0.6, 3))
    assert "Python" not in get_query_plan(decisions) and "Sort" not in get_query_plan(
        decisions
    )
    pdf = (
        decisions.toPandas()
        .merge(mixer.measured.select("doc_id", "draw").toPandas())
        .sort_values("draw")
    )
    for _, group in pdf[pdf["size"] > 0].groupby("source", dropna=False):
        epochs, remainder = divmod(group.target.iloc[0], group["size"].sum())
        assert (
            group.copies.tolist()
            == (
                epochs + (group["size"].cumsum() - group["size"] / 2 <= remainder)
            ).tolist()
        )
    assert (pdf["size"] * pdf.copies).sum() == pytest.approx(
        0.6 * pdf["size"].sum(), rel=1e-4
    )
    assert set(pdf[pdf.source == "s1"].copies) == {3} and set(
        pdf[pdf.source == "s3"].copies
    ) == {0}


def test_smaller_budget_samples_subset_of_larger_budget(mixer):
    small_ids, large_ids = (
        mixer.mix(mixer.plan(WEIGHTS, budget, 3)).toPandas().doc_id
        for budget in (0.1, 0.3)
    )
    assert Counter(small_ids) < Counter(large_ids)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 60, "é": 130, None: 800}
    mixer = SourceMixer.of(
        documents(
            spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
        )
    )
    # With weights 5, 2, 1 and 5, "B" is capped immediately and "a" only after redistribution, leaving 600 for the rest.
    plan = mixer.plan(cyclic_weights([5, 2, 1]), budget=0.74, max_repeats=2)
    assert dict(values(plan, "source", "target")) == pytest.approx(
        {"B": 20, "a": 120, "é": 100, None: 500}
    )


def test_default_mix_matches_and_meets_reference_targets(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    expected = run_reference_query("mix_targets", sample_dir, "documents")
    assert_same_rows(mix_df.select(*expected.column_names), expected)
    by_source = mix_df.toPandas().groupby("source")
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_mixing_handles_edge_case_documents(odd_docs, large_data_plans):
    mixer = SourceMixer.of(odd_docs)
    plan = plan_training_mix(mixer)
    decisions = mixer.decisions(plan).collect()
    mixed_df = mixer.mix(plan)
    assert sorted(row.size for row in decisions) == sorted(
        len(split_words(row[1])) for row in EDGE_CASE_DOCUMENTS
    )
    assert {row.copies for row in decisions if row.source != "b"} == {2}
    assert [row.copies for row in decisions if row.doc_id == 5] == [1]
    assert mixed_df.columns == odd_docs.columns
    expected_counts = Counter(
        row.doc_id for row in decisions for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


@pytest.mark.parametrize("rows", [[], [(1, "", None, "a")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mixer = SourceMixer.of(documents(spark, rows))
    assert values(mixer.decisions(plan_training_mix(mixer)), "target", "copies") == [
        (0, 0)
    ] * len(rows)
