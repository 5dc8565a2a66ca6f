"""Tests for SimHash fingerprints and near-duplicate groups against bitwise and all-pairs reference implementations."""

import itertools
import random
import string

import numpy as np
import pytest
import xxhash

from skymart.llm import simhash
from skymart.llm.vantage_tree import (
    build_tree,
    build_covering_bands,
    hamming_distance,
    find_candidate_leaves,
)
from tests.comparison import values
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words
from tests.llm.test_components import compute_expected_components
from tests.made_up import frame


def plain_fingerprint(text: str | None) -> int:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_bits: int = 4) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in itertools.product(fingerprints, repeat=2)
        if (a ^ b).bit_count() <= max_bits
    ]


def generate_clustered_points(seed: int) -> np.ndarray:
    """Generate uniform random points, chains with steps of Hamming distance 4 or 5, and one dense cluster."""
    rng = random.Random(seed)

    def flip_random_bits(point: int, num_bits: int) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    points = [rng.getrandbits(64) for _ in range(400)]
    for _ in range(500):
        points.append(flip_random_bits(rng.choice(points[-50:]), rng.choice([4, 4, 5])))
    points += [flip_random_bits(points[0], rng.randint(1, 3)) for _ in range(450)]
    return np.unique(np.array(points, np.uint64))


def test_tree_prunes_branches_without_missing_neighbors():
    points = generate_clustered_points(1)
    compared = np.zeros((len(points), len(points)), bool)
    for leaf, queries in find_candidate_leaves(build_tree(points, 128), points, 4):
        compared[np.ix_(queries, leaf.members)] = True
    assert compared[hamming_distance(points[:, None], points) <= 4].all()
    assert compared.mean() < 0.3


def test_shards_stay_balanced_with_dense_cluster():
    points = generate_clustered_points(2)
    shard_members = [
        queries
        for _, queries in find_candidate_leaves(build_tree(points[::2], 12), points, 0)
    ]
    assert sorted(np.concatenate(shard_members)) == list(range(len(points)))
    assert max(map(len, shard_members)) < 2 * len(points) / 12


@pytest.mark.parametrize("max_bits", range(9))
def test_combined_band_trees_find_all_neighbors(max_bits):
    points = generate_clustered_points(4)
    compared = np.zeros((len(points), len(points)), bool)
    bands = build_covering_bands(max_bits)
    for band in bands:
        for leaf, queries in find_candidate_leaves(
            build_tree(points, 256, band), points, max_bits
        ):
            compared[np.ix_(queries, leaf.members)] = True
    assert compared[hamming_distance(points[:, None], points) <= max_bits].all()
    assert sum(int(band.mask) for band in bands) == 2**64 - 1


def test_bands_cover_every_four_bit_difference():
    flips = np.array(
        list(map(sum, itertools.combinations([1 << bit for bit in range(64)], 4))),
        np.uint64,
    )
    assert np.any(
        [
            band.distances(flips, np.uint64(0)) <= band.reach
            for band in build_covering_bands(4)
        ],
        axis=0,
    ).all()


def test_random_points_have_low_shard_fan_out():
    points = np.random.default_rng(0).integers(0, 2**64, 65_536, np.uint64)
    trees = [build_tree(points, 1024, band) for band in build_covering_bands(4)]
    queries = points[:1000]
    visits = sum(
        len(indices)
        for tree in trees
        for _, indices in find_candidate_leaves(tree, queries, 4)
    )
    assert visits / len(queries) < 40


def test_shards_stay_balanced_when_points_share_band_value():
    band = build_covering_bands(4)[0]
    points = np.random.default_rng(0).integers(0, 2**64, 6_000, np.uint64)
    points[::3] &= ~band.mask
    shard_members = [
        queries
        for _, queries in find_candidate_leaves(build_tree(points, 30, band), points, 0)
    ]
    assert max(map(len, shard_members)) < 2 * len(points) / 30


@pytest.mark.parametrize("shards", [1, 13])
def test_spanning_edges_preserve_connected_components(spark, configure, shards):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    points = generate_clustered_points(3)
    df = frame(
        spark,
        "fingerprint long",
        [(point,) for point in points.view(np.int64).tolist()],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.find_spanning_edges(df, len(points), shards, 4).collect()
    ]
    pairs = find_close_pairs(points.tolist())
    self_loops = [(point, point) for point in points.tolist()]
    assert compute_expected_components(
        edges + self_loops
    ) == compute_expected_components(pairs)
    assert len(edges) < len(pairs) / 10


def test_groups_match_all_pairs_reference(spark, large_data_plans):
    texts = [generate_text(seed, 300) for seed in range(20)]
    texts += [
        f"{texts[seed % 5]} {generate_text(seed, seed % 7)}".upper()
        for seed in range(40)
    ] + [texts[9]] * 30
    fingerprints = list(map(plain_fingerprint, texts))
    roots = compute_expected_components(find_close_pairs(set(fingerprints)))
    members = [
        [doc_id for doc_id, b in enumerate(fingerprints) if roots[a] == roots[b]]
        for a in fingerprints
    ]
    assert len(set(roots.values())) < len(roots) - 10

    groups = simhash.find_near_duplicate_groups(
        documents(spark, list(enumerate(texts)))
    )
    actual = [
        (doc_id, fingerprint % 2**64, *rest)
        for doc_id, fingerprint, *rest in values(groups)
    ]
    assert actual == [
        (doc_id, fingerprints[doc_id], group[0], len(group))
        for doc_id, group in enumerate(members)
    ]


def test_groups_edge_case_documents(odd_docs):
    groups = simhash.find_near_duplicate_groups(odd_docs).collect()
    expected = {
        (doc_id, plain_fingerprint(text)) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    }
    assert {(row.doc_id, row.fingerprint % 2**64) for row in groups} == expected
    assert len(groups) == len(EDGE_CASE_DOCUMENTS)
    assert {row.component_id for row in groups if row.fingerprint == 0} == {1}
    assert [
        (row.component_id, row.component_size) for row in groups if row.doc_id in (6, 7)
    ] == [(6, 3)] * 3
    assert {row.component_id for row in groups if row.doc_id is None} == {None, 1}


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert values(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (5,),
        (6,),
        (8,),
        (8,),
        (10,),
    ]


def test_empty_input_returns_no_groups(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []
