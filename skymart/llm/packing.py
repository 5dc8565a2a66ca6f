"""Best-fit bin packing of documents into training sequences, subject to source and duplicate constraints."""

import bisect
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skymart.functions.measures import total
from skymart.llm.text import word_count, words
from skymart.operators.rows import get_latest_per_key
from skymart.workspace import checkpoint_and_measure

CHUNKS_PER_SHARD = 4096

_DOCUMENT_COLUMNS = ("doc_id", "source", "cluster", "doc_size")
_CHUNK_COLUMNS = (*_DOCUMENT_COLUMNS, "copy", "start")


@dataclass(frozen=True)
class PackingRules:
    """Constraints on a bin's contents. Two chunks from the same duplicate cluster never share a bin.

    A bin has at most ``capacity`` tokens from at most ``max_sources`` sources, and never both sources of a pair in
    ``apart``. A source paired with itself is limited to one chunk per bin.
    """

    capacity: int = 2048
    max_sources: int = 3
    apart: Collection[tuple[str | None, str | None]] = ()

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError("A bin needs room for at least one token and one source.")


def pack_documents(
    docs: DataFrame,
    rules: PackingRules = PackingRules(),
    size: Column | None = None,
    cluster: Column | None = None,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Pack documents and return one row per chunk: ``size`` tokens from ``start``, at ``offset`` in ``bin_id``.

    Each row also has ``doc_id``, ``source``, ``cluster``, ``doc_size`` and ``copy``. By default, tokens are words
    and a cluster is a set of identical texts; pass a tokenizer's count as ``size`` or near-duplicate components as
    ``cluster``. Chunks are hash-partitioned into shards of about ``chunks_per_shard``, without grouping by source or
    cluster, and each shard packs its hardest-to-place chunks first. Ties are broken by id for deterministic results.

    Only documents that exceed the bin capacity are split, into full chunks and a remainder. An empty document gets
    one row with size 0 and a null bin. Duplicate rows are all packed, as ``copy`` 0, 1 and so on. Null ids and
    sources are treated as ordinary values, while a null cluster never conflicts. Other columns are ignored, and
    empty input gives an empty result.
    """
    size = word_count(F.col("text")) if size is None else size
    chunks, count = _split_into_chunks(
        docs.select(*_document_columns(size, cluster)), rules.capacity, chunks_per_shard
    )
    shard_id = F.pmod(
        F.xxhash64(*_CHUNK_COLUMNS), F.lit(max(math.ceil(count / chunks_per_shard), 1))
    )
    schema = StructType(
        [
            *chunks.schema,
            StructField("bin_id", LongType()),
            StructField("offset", LongType()),
        ]
    )

    def pack(shard_chunks: pa.Table) -> pa.Table:
        return _pack_shard(shard_chunks, rules)

    return (
        chunks.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack, schema.toNullable())
    )


def assemble_sequences(
    docs: DataFrame,
    placements: DataFrame,
    rules: PackingRules = PackingRules(),
    tokens: Column | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """Return one row per ``bin_id`` with its ordered ``tokens`` and the ``doc_ids`` and ``offsets`` of its chunks.

    ``placements`` must come from `pack_documents` with the same rules and cluster, and with sizes that match
    ``tokens`` (words by default). This is the only step that shuffles tokens. Documents are chunked before the
    shuffle, and duplicate chunks are removed before the join.
    """
    tokens = words(F.col("text")) if tokens is None else tokens
    start = F.col("start")
    join_key = F.struct(*_DOCUMENT_COLUMNS, start).alias("key")
    chunks = (
        docs.select(*_document_columns(F.size(tokens), cluster), tokens.alias("tokens"))
        .withColumn("start", F.explode(_chunk_starts(rules.capacity)))
        .select(
            join_key,
            F.slice("tokens", start.cast("int") + 1, rules.capacity).alias("tokens"),
        )
    )
    return (
        placements.where(F.col("size") > 0)
        .select(join_key, "bin_id", "offset")
        .join(get_latest_per_key(chunks, ["key"], ["tokens"]), "key")
        .groupBy("bin_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "key.doc_id", "tokens"))
            ).alias("pieces")
        )
        .select("bin_id", F.flatten("pieces.tokens"), "pieces.doc_id", "pieces.offset")
        .toDF("bin_id", "tokens", "doc_ids", "offsets")
    )


def _document_columns(size: Column, cluster: Column | None) -> list[Column | str]:
    cluster = F.xxhash64("text") if cluster is None else cluster
    return [
        "doc_id",
        "source",
        cluster.alias("cluster"),
        F.greatest(size.cast("long"), F.lit(0)).alias("doc_size"),
    ]


def _chunk_starts(capacity: int) -> Column:
    return F.sequence(
        F.lit(0), F.greatest(F.col("doc_size") - 1, F.lit(0)), F.lit(capacity)
    )


def _split_into_chunks(
    doc_sizes: DataFrame, capacity: int, copies_per_batch: int
) -> tuple[DataFrame, int]:
    """Return the chunks and their count. Duplicate rows are counted, then numbered in batches spread across tasks."""
    first_copy = F.col("first_copy")
    doc_size = F.col("doc_size")
    last_copy = F.least(first_copy + copies_per_batch, "count") - 1
    starts = _chunk_starts(capacity)
    batches, count = checkpoint_and_measure(
        doc_sizes.groupBy(*_DOCUMENT_COLUMNS)
        .count()
        .withColumn(
            "first_copy",
            F.explode(
                F.sequence(F.lit(0), F.col("count") - 1, F.lit(copies_per_batch))
            ),
        )
        .repartition(*_DOCUMENT_COLUMNS, "first_copy"),
        total((last_copy - first_copy + 1) * F.size(starts)),
    )
    chunks = batches.withColumn(
        "copy", F.explode(F.sequence(first_copy, last_copy))
    ).withColumn("start", F.explode(starts))
    return (
        chunks.select(
            *_CHUNK_COLUMNS,
            F.least(doc_size - F.col("start"), F.lit(capacity)).alias("size")
        ),
        count,
    )


@dataclass
class _Bin:
    """Bitmasks of the sources and duplicate clusters in a bin."""

    sources: int = 0
    clusters: int = 0


class _BestFitPacker:
    """Best-fit packer for one shard. Keeps non-full bins sorted by residual capacity."""

    def __init__(self, rules: PackingRules):
        self._rules = rules
        self._bins: list[_Bin] = []
        self._by_residual: list[tuple[int, int]] = []

    def place(
        self, size: int, source_mask: int, conflict_mask: int, cluster_mask: int
    ) -> tuple[int, int]:
        """Place a chunk in the best-fitting compatible bin and return the bin index and offset."""
        residual, bin_index = self._take_tightest(
            size, source_mask, conflict_mask, cluster_mask
        )
        self._bins[bin_index].sources |= source_mask
        self._bins[bin_index].clusters |= cluster_mask
        if residual > size:
            bisect.insort(self._by_residual, (residual - size, bin_index))
        return bin_index, self._rules.capacity - residual

    def _take_tightest(
        self, size: int, source_mask: int, conflict_mask: int, cluster_mask: int
    ) -> tuple[int, int]:
        for position in range(
            bisect.bisect_left(self._by_residual, (size, 0)), len(self._by_residual)
        ):
            candidate = self._bins[self._by_residual[position][1]]
            has_conflict = (
                candidate.clusters & cluster_mask or candidate.sources & conflict_mask
            )
            if (
                not has_conflict
                and (candidate.sources | source_mask).bit_count()
                <= self._rules.max_sources
            ):
                return self._by_residual.pop(position)
        self._bins.append(_Bin())
        return self._rules.capacity, len(self._bins) - 1


def _pack_shard(chunks: pa.Table, rules: PackingRules) -> pa.Table:
    chunks = chunks.sort_by(
        [("size", "descending"), *((column, "ascending") for column in _CHUNK_COLUMNS)]
    )
    sizes, sources, clusters = (
        chunks[column].to_pylist() for column in ("size", "source", "cluster")
    )
    source_masks = _assign_bitmasks(sources)
    cluster_masks = _assign_bitmasks(clusters) | {None: 0}
    conflict_masks = defaultdict(int)
    for pair in rules.apart:
        for source, conflicting_source in itertools.permutations(pair):
            conflict_masks[source] |= source_masks.get(conflicting_source, 0)

    packer = _BestFitPacker(rules)
    first_bin_id = chunks["shard"][0].as_py() << 32
    bin_ids = [None] * len(chunks)
    offsets = [None] * len(chunks)
    for row in _sort_by_packing_difficulty(sizes, clusters, rules.capacity):
        source, cluster = sources[row], clusters[row]
        bin_index, offsets[row] = packer.place(
            sizes[row],
            source_masks[source],
            conflict_masks[source],
            cluster_masks[cluster],
        )
        bin_ids[row] = first_bin_id + bin_index
    placements = chunks.drop_columns("shard").append_column(
        "bin_id", pa.array(bin_ids, pa.int64())
    )
    return placements.append_column("offset", pa.array(offsets, pa.int64()))


def _sort_by_packing_difficulty(
    sizes: list[int], clusters: list, capacity: int
) -> list[int]:
    """Return the row indices of non-empty chunks in descending order of packing difficulty.

    Difficulty is the fraction of a bin that a chunk fills plus the fraction of bins that its cluster rules out.
    A large cluster of short chunks therefore opens its many bins early, while other chunks can still fill them.
    """
    cluster_sizes = {**Counter(clusters), None: 1}
    min_bins = sum(sizes) / capacity
    rows = [row for row, size in enumerate(sizes) if size]
    return sorted(
        rows,
        key=lambda row: -(
            sizes[row] / capacity + (cluster_sizes[clusters[row]] - 1) / min_bins
        ),
    )


def _assign_bitmasks(values: list) -> dict:
    """Map each distinct value to a bit. Bits are per shard, so masks are exact and bounded by the shard size."""
    return {value: 1 << index for index, value in enumerate(dict.fromkeys(values))}
