"""Approximate nearest neighbour search by inner product, using one collision-counting index per shard."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skymart.llm.collision_index import CollisionIndex, CollisionSettings
from skymart.llm.frames import compute_shard_count
from skymart.workspace import checkpoint_and_measure

SHARD_ROWS = 16_384
BLOCK_ROWS = 16_384

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: CollisionSettings = CollisionSettings(),
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The corpus is hash-partitioned
    by id into shards of about ``shard_rows`` rows, and the queries into blocks of about ``block_rows``. Each task
    searches one tile (a shard-block pair), so memory is bounded even with many duplicate vectors, and nothing is
    broadcast.

    A query never matches its own id, and matches all other vectors if there are fewer than ``k``. Ties are broken by
    the smaller id. Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or
    non-finite component. Duplicate ids keep their lexicographically largest vector. Only vectors with the same
    number of dimensions are compared.
    """
    corpus, corpus_count = _prepare_vectors(corpus)
    queries, query_count = _prepare_vectors(queries)
    num_shards = compute_shard_count(corpus.sparkSession, corpus_count, shard_rows)
    num_blocks = max(math.ceil(query_count / block_rows), 1)

    def group_by_tile(df: DataFrame, shard_id: Column, block_id: Column) -> GroupedData:
        tile_id = (F.col("shard") * num_blocks + F.col("block")).cast("int")
        return (
            df.select("*", shard_id.alias("shard"), block_id.alias("block"))
            .select(
                "vec_id",
                "embedding",
                tile_id.alias("tile"),
                F.size("embedding").alias("dimensions"),
            )
            .repartitionById(num_shards * num_blocks, "tile")
            .groupBy("tile", "dimensions")
        )

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_tile(shard, query_block, k, settings)

    candidates = (
        group_by_tile(
            corpus, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
        )
        .cogroup(
            group_by_tile(
                queries,
                _explode_partition_ids(num_shards),
                _hash_partition_id(num_blocks),
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = df.where(
        F.col("vec_id").isNotNull()
        & squared_norm.between(math.ulp(0), np.finfo(float).max)
    )
    deduped = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    return checkpoint_and_measure(deduped, F.count("*"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _search_tile(
    shard: pa.Table, query_block: pa.Table, k: int, settings: CollisionSettings
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return _RESULT_SCHEMA.empty_table()
    query_ids, queries = _extract_ids_and_vectors(query_block)
    ids, scores, _ = zip(
        *CollisionIndex(*_extract_ids_and_vectors(shard), settings).search(
            query_ids, queries, k
        )
    )
    return pa.table(
        [
            query_ids.repeat(list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ],
        schema=_RESULT_SCHEMA,
    )


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors sorted by id, so that results are deterministic across task retries."""
    table = table.sort_by("vec_id")
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)
