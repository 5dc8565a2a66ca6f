"""Domestic filters and monthly aggregations for traffic reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions.dates import month_index
from skymart.functions.measures import mean_of_ratios, total
from skymart.functions.names import DATA_SOURCE_LABELS, lookup_label, trade_name

DOMESTIC_SOURCES = ("DU", "DF")
STATE_COLUMNS = (
    "origin_state_abr",
    "origin_state_nm",
    "dest_state_abr",
    "dest_state_nm",
)


def is_domestic() -> Column:
    return F.col("data_source").isin(*DOMESTIC_SOURCES)


def carries_domestic_passengers() -> Column:
    return is_domestic() & (F.col("passengers") > 0)


def filter_passenger_legs(segments: DataFrame) -> DataFrame:
    """Return the domestic segments that carried passengers between two different airports."""
    return segments.where(
        carries_domestic_passengers() & (F.col("origin") != F.col("dest"))
    )


def monthly_traffic(segments: DataFrame) -> DataFrame:
    """Aggregate domestic traffic by carrier, trade name, state pair, month and data source.

    Legal names that share a trade name are grouped together. ``occupancy_ratio`` and ``distance`` are simple
    means over rows, not weighted by seats. Rows without seats are excluded from ``occupancy_ratio``.
    """
    keys = [
        "unique_carrier",
        "unique_carrier_name",
        *STATE_COLUMNS,
        "year",
        "month",
        "data_source",
    ]
    measures = {
        "passengers": F.sum("passengers"),
        "seats": F.sum("seats"),
        "occupancy_ratio": mean_of_ratios("passengers", "seats"),
        "freight": F.sum("freight"),
        "mail": F.sum("mail"),
        "distance": F.avg("distance"),
    }
    return (
        segments.where(is_domestic())
        .withColumn("unique_carrier_name", trade_name(F.col("unique_carrier_name")))
        .groupBy(*keys)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(
            *measures,
            *keys,
            lookup_label(F.col("data_source"), DATA_SOURCE_LABELS).alias(
                "carrier_origin"
            )
        )
    )


def aggregate_monthly_passengers(segments: DataFrame, *keys: str) -> DataFrame:
    """Sum domestic ``passengers`` by non-null ``keys`` and ``month_index``, treating null passengers as 0."""
    return (
        segments.where(is_domestic())
        .dropna(subset=list(keys))
        .groupBy(*keys, month_index().alias("month_index"))
        .agg(total(F.col("passengers")).alias("passengers"))
    )
