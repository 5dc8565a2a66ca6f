"""Temporary views over the mart, its inputs and its intermediate stages for ad-hoc SQL."""

import re
from collections.abc import Callable, Iterable
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from skymart.operators.flights import monthly_ontime, aggregate_route_punctuality
from skymart.operators.mart import (
    MartInputs,
    build_mart,
    corrected_mart,
    distinct_mart,
    route_month_fact,
)
from skymart.operators.traffic import monthly_traffic

VIEWS: dict[str, Callable[[MartInputs], DataFrame]] = {
    **{table: attrgetter(table) for table in MartInputs._fields},
    "monthly_epidemic": MartInputs.series,
    "monthly_ontime": lambda inputs: monthly_ontime(
        aggregate_route_punctuality(inputs.flights), inputs.carriers
    ),
    "monthly_traffic": lambda inputs: monthly_traffic(inputs.segments),
    "route_month_fact": lambda inputs: route_month_fact(
        inputs.flights, inputs.carriers, inputs.segments
    ),
    "mart": build_mart,
    "distinct_mart": distinct_mart,
    "corrected_mart": lambda inputs: corrected_mart(
        inputs.flights, inputs.segments, inputs.epidemic_daily
    ),
}


def register_views(
    spark: SparkSession, data_dir: str, view_names: Iterable[str] = VIEWS
) -> None:
    """Create or replace the session's temporary views. Views are evaluated lazily, when queried."""
    inputs = MartInputs.read(spark, data_dir)
    for name in view_names:
        VIEWS[name](inputs).createOrReplaceTempView(name)


def select_from_views(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register the `VIEWS` referenced by a SQL statement, then run it."""
    register_views(
        spark, data_dir, VIEWS.keys() & re.findall(r"\w+", statement.lower())
    )
    return spark.sql(statement)


def mart_from_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 36-column mart, built from the typed tables and queried through its SQL view."""
    return select_from_views(spark, data_dir, "SELECT * FROM mart")
