"""Near-duplicate detection using SimHash fingerprints and exact range search over vantage-point trees.

Fingerprints are deduplicated first, and one tree is built per band of bits. The top levels of each tree partition
the fingerprints into shards. A fingerprint is indexed in its primary shard and, if it is near a boundary, also sent
to the neighbouring shards as a query (flagged ``visiting``). Each shard builds its own subtree, searches it with
both local and remote fingerprints, and emits a spanning forest of the matches, so that a task never outputs all
pairs of a dense group.
"""

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.components import connected_components
from skymart.llm.frames import compute_shard_count, unique_column_name
from skymart.llm.text import iter_utf8_bytes, set_default_arrow_batch_size
from skymart.llm.vantage_tree import (
    Band,
    Tree,
    build_tree,
    build_covering_bands,
    hamming_distance,
    find_candidate_leaves,
)
from skymart.operators.joins import broadcast_if_small, skew_aware_join
from skymart.workspace import checkpoint, checkpoint_and_measure

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SHARD_ROWS = 250_000

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
# The sample only determines shard boundaries; every fingerprint is searched regardless of where they fall.
_SAMPLE_PER_SHARD = 64
_MAX_SHARDS = 16_384
_LEAF_SIZE = 128
_PAIR_BATCH_SIZE = 1 << 16


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and a text with no words gives 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in iter_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    set_default_arrow_batch_size()
    return compute_fingerprints(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    rows_per_shard: int = SHARD_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` of each row.

    Documents are connected if their fingerprints differ in at most ``max_bits`` bits, and ``component_id`` is the
    smallest id in the connected component. ``rows_per_shard`` controls task size and doesn't affect the result.

    Null and empty texts have fingerprint 0 and are matched normally; long texts are not truncated. Duplicate rows
    are all kept, in the same component. ``component_id`` is null only if all ids in the component are null. Columns
    other than ``doc_id`` and ``text`` are ignored, and empty input gives an empty result.
    """
    hashed_docs = checkpoint(
        docs.select(
            "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints, count = checkpoint_and_measure(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        ),
        F.count("*"),
    )
    num_shards = min(
        compute_shard_count(docs.sparkSession, count, rows_per_shard), _MAX_SHARDS
    )
    edges = find_spanning_edges(
        distinct_fingerprints.select("fingerprint"), count, num_shards, max_bits
    )
    components = _with_components(distinct_fingerprints, connected_components(edges))
    return skew_aware_join(
        hashed_docs, components, ["fingerprint"], "copies", F.xxhash64("doc_id"), "left"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by the hash of the text, and
    arbitrarily among rows with the same id and text.
    """
    join_key = unique_column_name(docs, "identity")
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    groups = find_near_duplicate_groups(
        docs.select(row_key.alias("doc_id"), "text"), shingle_words, max_bits
    )
    members, num_tied_keys = checkpoint_and_measure(
        groups.where(F.col("component_size") > 1)
        .groupBy(
            F.col("doc_id").alias(join_key),
            (F.col("doc_id") == F.col("component_id")).alias("stays"),
        )
        .count(),
        F.count_if(F.col("stays") & (F.col("count") > 1)),
    )
    keys_to_drop = broadcast_if_small(members.where(~F.col("stays")).select(join_key))
    retained_docs = docs.withColumn(join_key, row_key).join(
        keys_to_drop, join_key, "left_anti"
    )
    return (
        retained_docs.dropDuplicates([join_key]) if num_tied_keys else retained_docs
    ).drop(join_key)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _with_components(fingerprints: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the fingerprints in multi-document components, with their component id and size."""
    with_roots = fingerprints.join(
        broadcast_if_small(roots.toDF("fingerprint", "root")), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
        F.count("*").alias("fingerprints"),
    )
    duplicate_groups = components.where(F.col("component_size") > 1)
    return skew_aware_join(
        with_roots,
        duplicate_groups,
        ["root"],
        "fingerprints",
        F.xxhash64("fingerprint"),
    ).select("fingerprint", "copies", "component_id", "component_size")


def find_spanning_edges(
    fingerprints: DataFrame, count: int, num_shards: int, max_bits: int
) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within ``max_bits``.

    ``fingerprints`` holds ``count`` distinct values. Every tree has ``num_shards`` shards, and each task searches
    one shard per tree in sequence.
    """
    in_sample = (
        F.pmod(F.xxhash64("fingerprint"), F.lit(max(count, 1)))
        < num_shards * _SAMPLE_PER_SHARD
    )
    sample = np.sort(_fingerprints_as_uint64(fingerprints.where(in_sample).toArrow()))
    bands = build_covering_bands(max_bits)
    routing_trees = [build_tree(sample, num_shards, band) for band in bands]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band_index, routing_tree in enumerate(routing_trees):
                yield from _route(
                    routing_tree,
                    band_index * num_shards,
                    _fingerprints_as_uint64(batch),
                    max_bits,
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, runs in itertools.groupby(
            _split_sorted_batches(batches), key=lambda run: run["shard"][0].as_py()
        ):
            for endpoints in _search_shard(
                runs, bands[shard_id // num_shards], max_bits
            ):
                yield pa.record_batch(
                    [endpoint.view(np.int64) for endpoint in endpoints], ["a", "b"]
                )

    return (
        fingerprints.mapInArrow(route, "shard long, visiting boolean, fingerprint long")
        .repartitionById(num_shards, (F.col("shard") % num_shards).cast("int"))
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(search, "a long, b long")
    )


def _route(
    routing_tree: Tree, first_shard_id: int, points: np.ndarray, max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Emit each point once for its primary shard and once for every other shard it must query for matches."""
    primary_shards = np.empty(len(points), np.int64)
    for leaf, indices in find_candidate_leaves(routing_tree, points, 0):
        primary_shards[indices] = leaf.number
    for leaf, indices in find_candidate_leaves(routing_tree, points, max_bits):
        primary = primary_shards[indices]
        # Either shard could find a cross-shard pair. Choose one by parity to balance the query load.
        is_routed = (primary == leaf.number) | (
            (primary < leaf.number) == ((primary + leaf.number) % 2 == 1)
        )
        shard_ids = np.full(is_routed.sum(), first_shard_id + leaf.number)
        columns = [
            shard_ids,
            primary[is_routed] != leaf.number,
            points[indices[is_routed]].view(np.int64),
        ]
        yield pa.record_batch(columns, ["shard", "visiting", "fingerprint"])


def _split_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches into runs of rows with the same ``shard`` and ``visiting`` values."""
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy() + batch["visiting"].to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(np.diff(group_keys, prepend=-1))
        yield from (
            batch[start:stop]
            for start, stop in itertools.pairwise([*starts, len(batch)])
        )


def _search_shard(
    runs: Iterable[pa.RecordBatch], band: Band, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield at most one edge per fingerprint. Local fingerprints are indexed in memory; remote ones are streamed."""
    shard = None
    for is_remote, batches in itertools.groupby(
        runs, key=lambda run: run["visiting"][0].as_py()
    ):
        if not is_remote:
            shard = _Shard(
                np.concatenate([_fingerprints_as_uint64(batch) for batch in batches]),
                band,
                max_bits,
            )
        elif shard:
            yield from (
                shard.receive(_fingerprints_as_uint64(batch)) for batch in batches
            )
    if shard:
        yield shard.forest()


class _Shard:
    """A shard's local fingerprints, their vantage-point tree, and a union-find of the components found so far."""

    def __init__(self, fingerprints: np.ndarray, band: Band, max_bits: int):
        self._residents = fingerprints
        self._max_bits = max_bits
        self._tree = build_tree(
            fingerprints, math.ceil(len(fingerprints) / _LEAF_SIZE), band
        )
        self._parents = np.arange(len(fingerprints))
        self.receive(fingerprints)

    def receive(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Union the local fingerprints that match the same query, and return an edge from the query to one of them."""
        matches = np.full(len(queries), -1)
        for query_indices, local_indices in self._close_pairs(queries):
            is_unmatched = matches[query_indices] < 0
            matches[query_indices[is_unmatched]] = local_indices[is_unmatched]
            self._unite(matches[query_indices], local_indices)
        return queries[matches >= 0], self._residents[matches[matches >= 0]]

    def forest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an edge from each local fingerprint to its set's representative, excluding self-loops."""
        representatives = self._residents[self._roots(np.arange(len(self._residents)))]
        is_non_root = representatives != self._residents
        return self._residents[is_non_root], representatives[is_non_root]

    def _close_pairs(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for leaf, query_indices in find_candidate_leaves(
            self._tree, queries, self._max_bits
        ):
            points = self._residents[leaf.members, None]
            block_size = math.ceil(_PAIR_BATCH_SIZE / len(points))
            for start in range(0, len(query_indices), block_size):
                block = query_indices[start : start + block_size]
                matches = np.flatnonzero(
                    hamming_distance(points, queries[block]) <= self._max_bits
                )
                if len(matches):
                    yield block[matches % len(block)], leaf.members[
                        matches // len(block)
                    ]

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            disjoint = left != right
            left, right = np.maximum(left[disjoint], right[disjoint]), np.minimum(
                left[disjoint], right[disjoint]
            )
            np.minimum.at(self._parents, left, right)

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        roots = self._parents[indices]
        while ((parents := self._parents[roots]) != roots).any():
            roots = self._parents[indices] = parents
        return roots


def _fingerprints_as_uint64(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
