"""Test each corpus pipeline stage against the output of the previous stage."""

import pandas as pd

import corpus_pipeline
from tests.comparison import values
from tests.llm.corpus import split_words
from tests.made_up import frame


def read_stage_tables(output_dir) -> list[pd.DataFrame]:
    return [pd.read_parquet(output_dir / name) for name, _ in corpus_pipeline.STAGES]


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    identified, non_toxic, deduped, mixed, packed = read_stage_tables(tmp_path)
    for before, after in zip(
        [docs, identified, non_toxic, deduped], [identified, non_toxic, deduped, mixed]
    ):
        assert list(after.columns) == list(docs.columns) and len(
            after.merge(before)
        ) == len(after)

    assert len(identified) >= 0.99 * len(docs)
    retention_by_label = (
        labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    )
    assert retention_by_label[0] >= 0.99 and retention_by_label[1] <= 0.2
    assert deduped.text.is_unique and len(deduped) >= 0.98 * non_toxic.text.nunique()

    def count_words(pdf: pd.DataFrame) -> pd.Series:
        return pdf.text.map(split_words).map(len).groupby(pdf.doc_id).sum()

    assert (
        1.45 < count_words(mixed).sum() / count_words(deduped).sum() < 1.55
        and mixed.doc_id.value_counts().max() == 2
    )
    assert (
        packed.groupby("doc_id")["size"].sum().to_dict() == count_words(mixed).to_dict()
    )
    assert (
        packed.groupby("bin_id")["size"].sum().max() <= 2048
        and not packed.duplicated(["bin_id", "doc_id"]).any()
    )


def test_pipeline_handles_edge_case_documents(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = frame(spark, "doc_id long, toxic int", [(6, 0), (8, None), (None, 1)])
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    identified, non_toxic, deduped, mixed, packed = (
        [row[0] for row in values(df, "doc_id")] for df in stage_dfs
    )
    assert all(df.columns == odd_docs.columns for df in stage_dfs[:-1])
    assert identified == non_toxic == [None, 5, 6, 6, 7, 8, 8, 10]
    assert deduped == [None, 5, 6, 8, 8, 10]
    assert set(packed) == set(mixed) == set(deduped)


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    frame(spark, "doc_id long, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
