"""Factories for synthetic input rows with realistic defaults, so tests specify only the columns they need."""

import datetime
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skymart.sources.schemas import TABLES

_ROUTE = {
    "origin_airport_id": 1,
    "origin": "AAX",
    "origin_state_abr": "AA",
    "origin_state_nm": "Alpha",
    "dest_airport_id": 2,
    "dest": "BBX",
    "dest_state_abr": "BB",
    "dest_state_nm": "Bravo",
}


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def flight(record_id: int, day: str = "2020-03-02", **columns) -> dict:
    """Build a flight row that uses ``record_id`` as its flight number.

    By default the flight departs 5 minutes late, arrives 10 minutes late and is reported 40 days later.
    """
    flight_date = parse_timestamp(day)
    return {
        **_ROUTE,
        "record_id": record_id,
        "year": flight_date.year,
        "month": flight_date.month,
        "fl_date": flight_date.date(),
        "op_unique_carrier": "C1",
        "op_carrier_fl_num": record_id,
        "tail_num": "N1",
        "crs_dep_time": 900,
        "dep_time": 905,
        "crs_arr_time": 1100,
        "arr_time": 1110,
        "cancelled": 0.0,
        "landed_at": flight_date + datetime.timedelta(days=40),
        **columns,
    }


def segment(year: int = 2020, month: int = 3, **columns) -> dict:
    """Build a monthly segment row, defaulting to domestic traffic at a 50% load factor on the `flight` route."""
    return {
        **_ROUTE,
        "year": year,
        "month": month,
        "unique_carrier": "C1",
        "unique_carrier_name": "Legal Co d/b/a Brand",
        "passengers": 50.0,
        "seats": 100.0,
        "freight": 0.0,
        "mail": 0.0,
        "distance": 300.0,
        "data_source": "DU",
        "landed_at": datetime.datetime(year, month, 1) + datetime.timedelta(days=50),
        **columns,
    }


def make_series_row(state: str | None, date: str | None, **metrics) -> dict:
    return {"state": state, "date": date, **metrics}


def make_landed_file_rows(path: str, modified_at: str, *lines: str) -> list[dict]:
    file_metadata = {
        "file_path": f"landing/{path}",
        "modified_at": parse_timestamp(modified_at),
    }
    return [
        file_metadata | {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table. Columns missing from a row are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def frame(spark: SparkSession, columns: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``, where ``columns`` is a DDL schema such as "key string, value int"."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
