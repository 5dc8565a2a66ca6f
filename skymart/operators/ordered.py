"""Skew-tolerant window functions over ordered groups that may be too large for one task.

A plain window sends a whole group to one task. That is the cheapest plan, and is used when all groups are
small. Otherwise the rows are range-partitioned into slices, the window is evaluated per slice, and one
summary row per slice boundary carries over the state that the adjacent slice needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skymart.functions.measures import null_to_zero
from skymart.operators.partitioning import high_cardinality_window
from skymart.workspace import checkpoint

_SLICE = "_slice"
_SUMMARY = "_summary"
_CARRIED = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which must have no ties within a group."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], sliced: bool
    ) -> OrderedGroups:
        """Create ordered groups. Set ``sliced`` unless all groups are known to be small; see `has_skewed_key`."""
        if sliced:
            df = df.repartitionByRange(*keys, *order).withColumn(
                _SLICE, F.spark_partition_id()
            )
        return cls(df, keys, order, sliced)

    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, frame=self.frame.where(condition))

    def with_previous(self, name: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct of the previous row's ``columns``; null in a group's first row."""
        return self._with_neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def with_next(self, name: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct of the next row's ``columns``; null in a group's last row."""
        return self._with_neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def with_latest(self, name: str, value: Column) -> OrderedGroups:
        """Forward-fill ``value``: add its last non-null value up to and including each row."""
        return self._walk(
            name,
            within=lambda window: F.last(value, True).over(
                _cumulative_frame(window, Window.currentRow)
            ),
            summary=F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order))),
            across=lambda window: F.last(_SUMMARY, True).over(
                _cumulative_frame(window, -1)
            ),
            combine=F.coalesce,
        )

    def with_position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        return self._walk(
            name,
            within=lambda window: F.row_number().over(window).cast("long"),
            summary=F.count("*"),
            across=lambda window: F.sum(_SUMMARY).over(_cumulative_frame(window, -1)),
            combine=lambda row_number, offset: row_number + null_to_zero(offset),
        )

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> OrderedGroups:
        return self._walk(
            name,
            within=offset_fn(value).over,
            summary=boundary_agg(value, F.struct(*self.order)),
            across=offset_fn(_SUMMARY).over,
            combine=F.coalesce,
        )

    def _walk(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add a column combining ``within``, evaluated per slice, with ``across`` over other slices' ``summary``."""
        if not self.sliced:
            group_window = high_cardinality_window(self.keys).orderBy(*self.order)
            return replace(
                self, frame=self.frame.withColumn(name, within(group_window))
            )
        # Range bounds are sampled, so checkpoint to keep the slices consistent across both reads.
        df = checkpoint(self.frame)
        slice_keys = [*self.keys, _SLICE]
        carryover = (
            df.groupBy(*slice_keys)
            .agg(summary.alias(_SUMMARY))
            .select(
                *slice_keys,
                across(Window.partitionBy(*self.keys).orderBy(_SLICE)).alias(_CARRIED),
            )
            .where(F.col(_CARRIED).isNotNull())
        )
        local_value = within(Window.partitionBy(*slice_keys).orderBy(*self.order))
        # Safe to broadcast: only groups spanning a slice boundary have carryover, so it has fewer rows than slices.
        joined = df.join(F.broadcast(carryover), slice_keys, "left")
        return replace(
            self,
            frame=joined.withColumn(name, combine(local_value, F.col(_CARRIED))).drop(
                _CARRIED
            ),
        )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
