"""Exact quantiles of low-cardinality values, such as delays in whole minutes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = (50, 90, 99)


def compute_histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the total weight, ``p50``, ``p90``, ``p99`` and any ``extra_aggs`` per key from a histogram.

    ``histogram`` has one row per key and value, so the rows per key are bounded by the value range regardless
    of the number of observations. Percentiles use the nearest-rank method: the rank is rounded up, with no
    interpolation.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "_rank": F.sum(weight_col).over(cumulative_window),
            "_size": F.sum(weight_col).over(full_window),
        }
    )
    percentiles = [
        F.min(
            F.when(F.col("_rank") * 100 >= F.col("_size") * percent, F.col(value_col))
        ).alias(f"p{percent}")
        for percent in PERCENTILES
    ]
    extra_columns = [
        aggregate.alias(name) for name, aggregate in (extra_aggs or {}).items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum(weight_col).alias(weight_col), *percentiles, *extra_columns
    )
