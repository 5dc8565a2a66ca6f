"""Tests for best-fit sequence packing against a brute-force reference implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from skymart.llm.packing import PackingRules, assemble_sequences, pack_documents
from tests.comparison import values
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, split_words
from tests.made_up import frame

RULES = PackingRules(capacity=100, max_sources=2, apart=[("a", "b"), ("c", "c")])


def satisfies_rules(bin_chunks: list[Row], rules: PackingRules) -> bool:
    sources = [chunk.source for chunk in bin_chunks]
    clusters = [chunk.cluster for chunk in bin_chunks if chunk.cluster is not None]
    return (
        sum(chunk.size for chunk in bin_chunks) <= rules.capacity
        and len(set(sources)) <= rules.max_sources
        and len(set(clusters)) == len(clusters)
        and not any(
            a in sources and sources.count(b) > (a == b) for a, b in rules.apart
        )
    )


def pack_and_validate(chunks: list[Row], rules: PackingRules) -> list[list[Row]]:
    """Group chunks by bin, asserting that each bin satisfies the rules and has contiguous offsets."""
    bins = defaultdict(list)
    for chunk in sorted(
        (chunk for chunk in chunks if chunk.size),
        key=lambda chunk: (chunk.bin_id, chunk.offset),
    ):
        assert chunk.offset == sum(previous.size for previous in bins[chunk.bin_id])
        bins[chunk.bin_id].append(chunk)
    assert all(satisfies_rules(bin_chunks, rules) for bin_chunks in bins.values())
    return list(bins.values())


def test_assigns_each_chunk_to_best_fit_bin(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice("abcd"), rng.randint(1, 130), rng.choice([None, *range(6)]))
        for doc_id in range(400)
    ]
    docs = frame(spark, "doc_id int, source string, tokens int, group int", rows)
    chunks = pack_documents(docs, RULES, F.col("tokens"), F.col("group")).collect()

    def packing_priority(chunk: Row) -> float:
        conflicts = (
            sum(other.cluster == chunk.cluster for other in chunks) - 1
            if chunk.cluster is not None
            else 0
        )
        return chunk.size / 100 + conflicts / (sum(row[2] for row in rows) / 100)

    expected = []
    for chunk in sorted(
        chunks, key=lambda chunk: (-packing_priority(chunk), -chunk.size, chunk.doc_id)
    ):
        if candidate_bins := [
            bin_chunks
            for bin_chunks in expected
            if satisfies_rules([*bin_chunks, chunk], RULES)
        ]:
            max(
                candidate_bins,
                key=lambda bin_chunks: sum(other.size for other in bin_chunks),
            ).append(chunk)
        else:
            expected.append([chunk])
    assert pack_and_validate(chunks, RULES) == expected
    assert sum(chunk.size for chunk in chunks) == sum(row[2] for row in rows)


def test_hot_key_is_balanced_across_shards_and_packed_deterministically(spark):
    docs = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'hot' AS source"
    )
    size = F.col("doc_id") % 53 + 10
    cluster = F.col("doc_id")
    first, second = (
        pack_documents(df, RULES, size, cluster, 300).collect()
        for df in (docs, docs.repartition(3))
    )
    assert sorted(first) == sorted(second)
    assert sorted(chunk.copy for chunk in first if chunk.doc_id == 0) == list(
        range(1000)
    )
    shard_ids = [chunk.bin_id >> 32 for chunk in first]
    assert max(map(shard_ids.count, set(shard_ids))) < 400
    # Each duplicate needs a separate bin; the other documents fit in the remaining capacity.
    assert len(pack_and_validate(first, RULES)) < 1020


def test_packs_edge_case_documents_without_losing_tokens(odd_docs):
    packed_df = pack_documents(odd_docs)
    chunks = packed_df.collect()
    pack_and_validate(chunks, PackingRules())
    assert sum(chunk.size for chunk in chunks) == sum(
        len(split_words(row[1])) for row in EDGE_CASE_DOCUMENTS
    )
    spans = sorted((chunk.start, chunk.size) for chunk in chunks if chunk.doc_id == 5)
    assert spans == [
        (start, min(2048, 70_000 - start)) for start in range(0, 70_000, 2048)
    ]
    assert len({chunk.bin_id for chunk in chunks if chunk.doc_id in (6, 7)}) == 3
    assert values(packed_df.where("bin_id IS NULL"), "doc_id", "size") == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_sequences_round_trip_to_original_tokens(odd_docs):
    unpacked = Counter()
    for sequence in assemble_sequences(odd_docs, pack_documents(odd_docs)).collect():
        spans = zip(sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], None])
        unpacked.update(
            (doc_id, *sequence.tokens[start:stop]) for doc_id, start, stop in spans
        )
    tokenized = [
        (doc_id, split_words(text)) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (doc_id, *words[i : i + 2048])
        for doc_id, words in tokenized
        for i in range(0, len(words), 2048)
    ]
    assert unpacked == Counter(expected)


def test_empty_input_returns_no_bins(no_docs):
    assert pack_documents(no_docs).collect() == []


def test_rejects_zero_capacity():
    with pytest.raises(ValueError, match="room"):
        PackingRules(capacity=0)
