"""Test diffs between mart releases using synthetic rows."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skymart.cli import main
from skymart.plans.releases import release_changes
from skymart.sources.csv_files import write_csv
from skymart.sources.schemas import MART
from skymart.sources.tables import write_table
from tests.comparison import values


def make_release(spark, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(MART)), MART
    )


def test_metrics_are_restated_only_beyond_tolerance(spark):
    cases = {
        "noise near 0": ({"arr_delay": 0.0}, {"arr_delay": 1e-9}),
        "change near 0": ({"arr_delay": 0.0}, {"arr_delay": 2e-9}),
        "noise in a total": (
            {"deststatecases": 10**12},
            {"deststatecases": 10**12 + 900},
        ),
        "change in a total": (
            {"deststatecases": 10**12},
            {"deststatecases": 10**12 + 1100},
        ),
        "several": ({"state": "AA", "mail": 0.0}, {"state": "AA ", "nas_delay": 0.0}),
    }
    old_df, new_df = (
        make_release(
            spark,
            *[pair[side] | {"op_unique_carrier": name} for name, pair in cases.items()]
        )
        for side in (0, 1)
    )
    assert values(
        release_changes(old_df, new_df),
        "op_unique_carrier",
        "change",
        "changed_columns",
    ) == [
        ("change in a total", "restated", "deststatecases"),
        ("change near 0", "restated", "arr_delay"),
        ("several", "restated", "nas_delay,mail,state"),
    ]


def test_diff_deduplicates_and_includes_rows_with_null_metrics(spark):
    unchanged = {"year": 2019, "passengers": 1.0}
    removed = {"year": 2020, "passengers": 2.0}
    added = {"year": 2021}
    changes_df = release_changes(
        make_release(spark, unchanged, removed, removed),
        make_release(spark, unchanged, unchanged, added),
    )
    assert values(
        changes_df,
        "year",
        "change",
        "changed_columns",
        "old_passengers",
        "new_passengers",
    ) == [
        (2020, "removed", None, 2.0, None),
        (2021, "added", None, None, None),
    ]


def test_diff_compares_csv_and_parquet_without_modifying_inputs(spark, tmp_path):
    unchanged = {
        "unique_carrier_name": ' A "b",\nc ',
        "data_source": "",
        "arr_delay": 1 / 3,
    }
    old_path, new_path, output_path = (
        str(tmp_path / name) for name in ("old", "new", "changes")
    )
    write_csv(
        make_release(spark, unchanged, {"year": 2020, "arr_delay": 1.0}),
        old_path,
        single_file=True,
    )
    write_table(
        make_release(spark, unchanged, {"year": 2020, "arr_delay": 2.0}), new_path
    )
    original_contents = {path: path.read_bytes() for path in tmp_path.glob("*/*")}
    main(["diff", old_path, new_path, output_path])
    assert values(
        spark.read.parquet(output_path), "year", "old_arr_delay", "new_arr_delay"
    ) == [(2020, 1.0, 2.0)]
    assert {
        path: path.read_bytes() for path in tmp_path.glob("[on]*/*")
    } == original_contents
