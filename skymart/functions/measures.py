"""Shared predicates, ratios and aggregates that keep null handling consistent across reports."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def added(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.isnull(column) for column in columns)


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column, where: Column | None = None) -> Column:
    """Sum ``value`` over the group's rows that match ``where``, returning 0 if there are no non-null values."""
    return null_to_zero(F.sum(value if where is None else F.when(where, value)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def mean_of_ratios(numerator: str, denominator: str) -> Column:
    """Return the unweighted mean of the group's per-row ratios, skipping rows with a zero denominator."""
    return F.avg(F.try_divide(numerator, denominator))


def leader(name: Column, value: Column) -> Column:
    """Return the name with the group's highest value, breaking ties by smallest name and ignoring nulls."""
    is_non_null = name.isNotNull() & value.isNotNull()
    return F.min(
        F.when(is_non_null, F.struct((-value).alias("shortfall"), name.alias("name")))
    )["name"]


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the name of each condition that is true for the row."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
