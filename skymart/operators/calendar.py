"""Operators for time series with at most one row per key and day or month.

The date range bounds the row count per key, so window functions are safe regardless of skew in the source data.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def days_window(
    keys: Sequence[str], date_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a per-key range window between two calendar-day offsets; negative offsets precede the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )


def year_before(keys: Sequence[str]) -> WindowSpec:
    """Return a per-key window over the ``year`` before the current row's."""
    return Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    span: tuple[int, int] | tuple[datetime.date, datetime.date] | None = None,
) -> DataFrame:
    """Add rows for missing ``period_col`` values (dates or month indexes) between each key's first and last row.

    Added rows have false in the new ``reported`` column and null in the value columns. If ``span`` is given,
    every key covers exactly that range instead, even if all its input rows fall outside it.
    """
    series_window = Window.partitionBy(*keys).orderBy(period_col)
    period = F.col(period_col)
    gap_end = F.lead(period_col).over(series_window) - 1
    if span is None:
        start, stop = period, F.coalesce(gap_end, period)
    else:
        span_start, span_end = map(F.lit, span)
        start = F.when(
            F.lag(period_col).over(series_window).isNull(), span_start
        ).otherwise(F.greatest(period, span_start))
        stop = F.least(gap_end, span_end)
    is_reported = F.col("_step") == period
    value_cols = [
        F.when(is_reported, F.col(name)).alias(name)
        for name in series.columns
        if name not in (*keys, period_col)
    ]
    return (
        series.withColumns({"_start": start, "_stop": stop})
        .where(F.col("_start") <= F.col("_stop"))
        .withColumn("_step", F.explode(F.sequence("_start", "_stop")))
        .select(
            *keys,
            F.col("_step").alias(period_col),
            is_reported.alias("reported"),
            *value_cols
        )
    )


def with_run_number(
    series: DataFrame, keys: Sequence[str], position: Column, max_gap: int = 1
) -> DataFrame:
    """Add a per-key ``run`` number that increments when consecutive positions differ by more than ``max_gap``."""
    series_window = Window.partitionBy(*keys).orderBy("_position")
    starts_run = F.col("_position") - F.lag("_position").over(series_window) > max_gap
    return (
        series.withColumn("_position", position)
        .withColumn("_starts_run", starts_run)
        .withColumn("run", F.count_if("_starts_run").over(series_window))
        .drop("_position", "_starts_run")
    )
