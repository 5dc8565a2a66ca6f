"""Transform raw documents into packed training sequences in five sequential stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and ``sf_dir`` is the
input table directory. Every stage except the last returns rows of ``docs`` with the schema unchanged. All stages
accept an empty table, and texts are never truncated.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skymart.llm.frames import read_corpus_table, read_text_table
from skymart.llm.language import fit_language_model, filter_by_language
from skymart.llm.mixing import SourceMixer
from skymart.llm.packing import pack_documents
from skymart.llm.queries import plan_training_mix
from skymart.llm.simhash import drop_near_duplicates
from skymart.llm.toxicity import drop_toxic, fit_toxicity_model
from skymart.session import build_session
from skymart.sources.tables import write_table
from skymart.workspace import new_temp_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more than 50% likely to be in a corpus language, regardless of their ``lang`` label.

    Texts that are null, empty or contain no letters are dropped. A null ``lang``, id or source is allowed.
    """
    return filter_by_language(docs, fit_language_model(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a text-only model fitted on the labelled ones. Without labels, keep all rows."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping the smallest id per group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Null is treated as a separate source."""
    mixer = SourceMixer.of(docs)
    return mixer.mix(plan_training_mix(mixer))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into sequences, skipping empty documents. Copies of a document never share a sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage is written to ``<output_dir>/<name>`` as Parquet and read back by the next. These paths must not
    exist yet. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder that receives one table per stage")
    args = parser.parse_args(argv)
    run(build_session("corpus-pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
