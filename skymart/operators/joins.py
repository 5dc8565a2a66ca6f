"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart import settings
from skymart.functions.measures import all_of, null_to_zero, total
from skymart.workspace import checkpoint_and_measure

_PIECE, _PIECES = "_piece", "_pieces"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a reused join input and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    df, is_small = _checkpoint_and_check_size(df)
    return F.broadcast(df) if is_small else df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    piece: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a large ``df`` to a ``lookup`` that has one row per key but grows with the data.

    The lookup is measured first and broadcast if it is small, which avoids shuffling ``df``.
    Otherwise ``piece``, a salt expression over ``df``, splits skewed keys into smaller buckets, and the
    lookup row is replicated for each bucket so that they can be joined independently.
    """
    lookup, is_small = _checkpoint_and_check_size(lookup)
    if is_small:
        return df.join(F.broadcast(lookup), list(keys), how)
    df = df.withColumn(_PIECE, piece)
    replicated_lookup = (
        df.select(*keys, _PIECE).distinct().join(lookup.hint("merge"), list(keys))
    )
    return df.join(replicated_lookup.hint("merge"), [*keys, _PIECE], how).drop(_PIECE)


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join like `lookup_join`, for a lookup whose ``count_col`` holds each key's row count in ``df``.

    If the lookup is too large to broadcast, ``df`` is shuffled once, and only keys with too many rows for
    one task are split into buckets, using the hash expression ``salt``.
    """
    lookup, is_small = _checkpoint_and_check_size(lookup)
    if is_small:
        return df.join(F.broadcast(lookup), list(keys), how)
    num_buckets = F.ceil(
        F.greatest(count_col, F.lit(1))
        / max(settings.limit(df.sparkSession, settings.GROUP_ROWS), 1)
    )
    skewed_keys = broadcast_if_small(
        lookup.where(num_buckets > 1).select(*keys, num_buckets.alias(_PIECES))
    )
    salted_df = df.join(skewed_keys, list(keys), "left").withColumn(
        _PIECE, null_to_zero(F.pmod(salt, F.col(_PIECES)))
    )
    replicated_lookup = lookup.withColumn(
        _PIECE, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted_df.drop(_PIECES)
        .join(replicated_lookup.hint("merge"), [*keys, _PIECE], how)
        .drop(_PIECE)
    )


def null_as_zero_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    null_as_zero_keys: Sequence[str],
) -> DataFrame:
    """Inner-join on ``keys``, where nulls never match, and ``null_as_zero_keys``, where nulls are treated as 0.

    The result has the columns of ``left`` followed by those unique to ``right``.
    """
    conditions = [F.col(f"l.{key}") == F.col(f"r.{key}") for key in keys]
    conditions += [
        null_to_zero(f"l.{key}") == null_to_zero(f"r.{key}")
        for key in null_as_zero_keys
    ]
    right_only_cols = [
        f"r.{column}" for column in right.columns if column not in left.columns
    ]
    return (
        left.alias("l")
        .join(right.alias("r"), all_of(conditions))
        .select("l.*", *right_only_cols)
    )


def upsert(existing: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``changes`` plus the existing rows they don't replace, matching keys with null-safe equality."""
    keys_match = all_of(
        F.col(f"stored.{key}").eqNullSafe(F.col(f"changes.{key}")) for key in keys
    )
    return (
        existing.alias("stored")
        .join(changes.alias("changes"), keys_match, "left_anti")
        .unionByName(changes)
    )


def _checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed DataFrame and whether its size as JSON is within the broadcast threshold."""
    df, size_bytes = checkpoint_and_measure(
        df, total(F.octet_length(F.to_json(F.struct(*df.columns))))
    )
    return df, size_bytes <= settings.limit(df.sparkSession, settings.BROADCAST_BYTES)
