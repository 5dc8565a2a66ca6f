"""Tests for CSV loading with schema inference, using synthetic files with ambiguous values."""

import pytest

from skymart.ingest.inferred import load_with_inferred_schema
from skymart.sources.inference import infer_column_types
from tests.comparison import values
from tests.made_up import frame


def test_infers_narrowest_lossless_type(spark):
    cases = {
        ("0005", "-2147483648"): "int",
        ("1", "2147483648"): "bigint",
        ("1", "9223372036854775808"): "decimal(38,0)",
        ("1", "1.0E7"): "double",
        ("2020-02-29", ""): "date",
        ("2020-02-29", "2021-02-29"): "string",
        ("2020-02-29", "2020-03"): "string",
        ("2020-02-29", "2020"): "string",
        ("1", "9F"): "string",
        ("1", " 7"): "string",
        ("1", "NaN"): "string",
        ("1", "1e999"): "string",
        ("true", "false"): "string",
        (None, ""): "string",
    }
    raw_df = frame(
        spark,
        ", ".join(f"c{index} string" for index in range(len(cases))),
        list(zip(*cases)),
    )
    assert list(infer_column_types(raw_df).values()) == list(cases.values())


def test_profile_matches_table_loaded_from_all_files(spark, tmp_path):
    header = "Seats.Sold,DAY,CODE,SERIAL,NOTE\n"
    (tmp_path / "a.csv").write_text(
        f'{header}1,2020-03-02,7,9007199254740992,""\n1,,07,9007199254740993,\n'
    )
    (tmp_path / "b.csv").write_text(
        f'{header}1.0,2019-12-31," a,b",,\n-0.0,2019-12-31,Z,,\n0,,é,,\n', "utf-8"
    )
    (tmp_path / "c.csv").write_text(header)
    profile = load_with_inferred_schema(
        spark, {"sales": f"{tmp_path}/*.csv"}, f"{tmp_path}/loaded"
    ).drop("source")
    assert values(profile) == [
        ("code", "text", "string", 5, 0, 5, None, None, None, " a,b", "é"),
        ("day", "date", "date", 5, 2, 2, None, None, None, "2019-12-31", "2020-03-02"),
        ("note", "empty", "string", 5, 5, 0, None, None, None, None, None),
        ("seats.sold", "number", "double", 5, 0, 2, 0, 1, 0.6, None, None),
        ("serial", "number", "bigint", 5, 3, 2, 2**53, 2**53, 2**53, None, None),
    ]
    loaded_df = spark.read.parquet(f"{tmp_path}/loaded/sales.parquet")
    assert sorted(loaded_df.dtypes) == values(profile, "column_name", "inferred_type")


def test_trailing_comma_creates_empty_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"DEP_TIME",\n"0005",\n')
    profile = load_with_inferred_schema(
        spark, {"flights": f"{tmp_path}/*.csv"}, f"{tmp_path}/loaded"
    )
    assert values(profile, "column_name", "kind", "min_number") == [
        ("_c1", "empty", None),
        ("dep_time", "number", 5),
    ]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("YEAR,MONTH\n2020,3\n")
    (tmp_path / "b.csv").write_text("MONTH,YEAR\n3,2020\n")
    with pytest.raises(Exception, match="header does not conform"):
        load_with_inferred_schema(
            spark, {"mixed": f"{tmp_path}/*.csv"}, f"{tmp_path}/loaded"
        )
