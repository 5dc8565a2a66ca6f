"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

Each document gets a deterministic sampling hash (``draw``). A source is repeated in full as many times as fits in
its token target, and the remainder is filled with documents whose hash is below a threshold. The threshold is found
from a histogram of tokens per hash bucket by refining only the boundary bucket. Documents are never sorted. Since
hashes don't depend on the budget, the mix for a smaller budget is a subset of the mix for any larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.measures import null_to_zero, total
from skymart.llm.frames import literal_table, unique_column_name
from skymart.llm.text import word_count
from skymart.operators.joins import lookup_join
from skymart.operators.ordered import OrderedGroups
from skymart.workspace import checkpoint, checkpoint_and_measure

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 60
_BUCKET_BITS = 12
_JOIN_SALT_BUCKETS = 1024


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Sources missing from ``weights`` are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = literal_table(
            sources.sparkSession, weights.items(), "named string, weight double"
        )
        return sources.join(
            F.broadcast(lookup), F.col("source").eqNullSafe(F.col("named")), "left"
        ).drop("named")

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns({"corpus": F.lit(0), "unnamed": F.isnull("source")})
        ranked = OrderedGroups.of(
            keyed, ["corpus"], ["unnamed", "source"], sliced=True
        ).with_position("place")
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("place") - 1) % len(weights)
        ]
        return ranked.rows().select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class SourceMixer:
    """Builds corpus mixes for any weights and budget from token counts computed once.

    Each source's sampled token count is within half a document of its target. Rows with the same ``doc_id`` and
    ``text`` share a hash and count as one document for this bound. Null is a valid id and source, null text has
    zero tokens, and empty input produces an empty mix.
    """

    docs: DataFrame
    draw: Column
    measured: DataFrame
    histogram: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, size: Column | None = None, seed: int = 0
    ) -> SourceMixer:
        """Build a mixer in one pass over ``docs``. ``size`` is the token count (default: word count of ``text``)."""
        size = (
            word_count(F.col("text"))
            if size is None
            else F.greatest(size.cast("long"), F.lit(0))
        )
        sample_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
        ).alias("draw")
        doc_stats = checkpoint(
            docs.select("doc_id", _source_key(), size.alias("size"), sample_hash)
        )
        return cls(
            docs,
            sample_hash,
            doc_stats,
            checkpoint(_build_histogram(doc_stats, _DRAW_BITS - _BUCKET_BITS)),
        )

    def plan(self, weighting: Weighting, budget: float, max_repeats: int) -> DataFrame:
        """Return each source's ``source_size`` and ``target`` in tokens, full ``passes`` and hash ``threshold``.

        A total of ``budget`` times the corpus token count is allocated by weight. Each source is capped at
        ``max_repeats`` times its size, and any excess is redistributed to the other sources.
        """
        sources = self.histogram.groupBy("key").agg(
            F.sum("tokens").alias("source_size")
        )
        weighted = weighting(sources.withColumn("source", F.col("key.source")))
        size = F.col("source_size")
        target = F.col("target")
        passes = null_to_zero(F.floor(F.try_divide(target, size)))
        remainder = F.nullif(target - passes * size, F.lit(0.0))
        targets = _with_targets(weighted, budget, max_repeats).withColumns(
            {"passes": passes, "missing": remainder, "threshold": F.lit(0).cast("long")}
        )
        return self._with_thresholds(targets).select(
            "source", "source_size", "target", "passes", "threshold"
        )

    def decisions(self, plan: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` in the mix."""
        columns = "doc_id", "key.source", "size", "source_size", "target", "copies"
        return _with_copies(self.measured, plan).select(*columns)

    def mix(self, plan: DataFrame) -> DataFrame:
        """Repeat each document as many times as the plan specifies, preserving all columns regardless of name."""
        struct_col = unique_column_name(self.docs, "document")
        packed = self.docs.select(
            F.struct("*").alias(struct_col), _source_key(), self.draw
        )
        return _with_copies(packed, plan).select(
            F.inline(F.array_repeat(struct_col, F.col("copies").cast("int")))
        )

    def _with_thresholds(self, plan: DataFrame) -> DataFrame:
        """Find each source's threshold by refining its boundary bucket until it contains a single hash value."""
        df = self.measured
        histogram = self.histogram
        shift = _DRAW_BITS - _BUCKET_BITS
        while True:
            plan, unresolved_count = checkpoint_and_measure(
                _advance_to_boundary(plan, histogram), F.count("bucket")
            )
            if not unresolved_count:
                return plan
            bucketed = df.withColumn("bucket", F.shiftright("draw", shift))
            boundaries = plan.select("key", "bucket").where(F.col("bucket").isNotNull())
            df = checkpoint(
                lookup_join(
                    bucketed,
                    boundaries,
                    ["key", "bucket"],
                    F.col("draw") % _JOIN_SALT_BUCKETS,
                )
            )
            shift -= _BUCKET_BITS
            histogram = _build_histogram(df, shift)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _build_histogram(df: DataFrame, shift: int) -> DataFrame:
    return df.groupBy("key", F.shiftright("draw", shift).alias("bucket")).agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )


def _with_targets(weighted: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target``, increasing the tokens per unit weight until the excess from capped sources is redistributed."""
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_repeats
    sources, corpus_size = checkpoint_and_measure(weighted, total(F.col("source_size")))
    rate = 0.0
    while True:
        capped = weight * rate >= cap
        capped_tokens, uncapped_weight = sources.agg(
            total(F.when(capped, cap)), total(F.when(~capped, weight))
        ).first()
        next_rate = (
            (budget * corpus_size - capped_tokens) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn("target", F.least(weight * rate, cap))
        rate = next_rate


def _advance_to_boundary(plan: DataFrame, histogram: DataFrame) -> DataFrame:
    """Advance each source's threshold to the first bucket where the cumulative token count exceeds ``missing``.

    If that ``bucket`` contains multiple hash values, it stays in the plan for further refinement. A single hash value
    is included if that gets closer to the target. Each window partition is bounded by the fixed number of buckets.
    """
    tokens = F.col("tokens")
    offset = F.col("before")
    remainder = F.col("missing")
    running_total = F.sum(tokens).over(Window.partitionBy("key").orderBy("bucket"))
    cumulative = histogram.withColumn("before", running_total - tokens)
    is_boundary = (
        (F.col("key") == F.col("bucket_key"))
        & (offset <= remainder)
        & (remainder < offset + tokens)
    )
    has_single_hash = F.col("lowest") == F.col("highest")
    bucket_remainder = remainder - offset
    threshold = F.col("lowest") + (
        has_single_hash & (2 * bucket_remainder >= tokens)
    ).cast("long")
    return (
        plan.drop("bucket")
        .join(cumulative.withColumnRenamed("key", "bucket_key"), is_boundary, "left")
        .select(
            *("key", "source", "source_size", "target", "passes"),
            F.coalesce(threshold, "threshold").alias("threshold"),
            F.when(~has_single_hash, bucket_remainder).alias("missing"),
            F.when(~has_single_hash, F.col("bucket")).alias("bucket"),
        )
    )


def _with_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    keyed_plan = plan.select(
        _source_key(), "source_size", "target", "passes", "threshold"
    )
    joined = lookup_join(df, keyed_plan, ["key"], F.col("draw") % _JOIN_SALT_BUCKETS)
    return joined.withColumn(
        "copies", F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")
    )
