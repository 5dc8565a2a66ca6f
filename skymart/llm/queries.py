"""Queries that run each operator with production settings on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.frames import read_corpus_table, read_text_table
from skymart.llm.html_extraction import extract_main_text
from skymart.llm.language import fit_language_model, identify_languages
from skymart.llm.licenses import scan_licenses
from skymart.llm.mixing import SourceMixer, cyclic_weights
from skymart.llm.neighbours import nearest_neighbours
from skymart.llm.packing import pack_documents
from skymart.llm.simhash import find_near_duplicate_groups
from skymart.llm.sketches import fingerprint_documents
from skymart.llm.toxicity import fit_toxicity_model, score_toxicity
from skymart.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def plan_training_mix(mixer: SourceMixer) -> DataFrame:
    """Plan the standard mix: 150 percent of the corpus at weights 5, 2 and 1, using each document at most twice."""
    return mixer.plan(cyclic_weights([5, 2, 1]), budget=1.5, max_repeats=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's words to training sequences, with no duplicate texts in the same sequence."""
    return pack_documents(read_text_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = find_near_duplicate_groups(read_text_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are ``held_out`` from training to measure accuracy."""
    docs = read_text_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_text_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    mixer = SourceMixer.of(read_text_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    decisions = mixer.decisions(plan_training_mix(mixer))
    return decisions.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth are ``held_out`` from training to measure accuracy."""
    docs = read_text_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document consists of or contains."""
    return scan_licenses(read_text_table(spark, data_dir, "documents"))


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch and estimated number of distinct shingles."""
    sketches = fingerprint_documents(read_text_table(spark, data_dir, "documents"))
    return sketches.select("doc_id", "sketch", "distinct_shingles")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the standard URL rules allow or block each page, directly or through an alias."""
    return apply_url_rules(
        read_text_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
