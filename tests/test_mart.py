"""End-to-end mart tests, from CSV downloads to the dashboard, using synthetic files and hand-computed results."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skymart.definitions import build_definition_sql
from skymart.eras import Eras
from skymart.operators.mart import MartInputs, build_mart, corrected_mart
from skymart.plans import csv_mart, publish
from skymart.plans.views import register_views
from skymart.sources import csv_files
from skymart.sources.schemas import (
    CODE_LOOKUP,
    EPIDEMIC_DAILY,
    EPIDEMIC_HEADER_NAMES,
    MART,
    TABLES,
)
from skymart.sources.tables import publish_table, read_tables
from tests.comparison import assert_same_rows, get_query_plan, run_sql, values
from tests.made_up import flight, frame, segment, make_series_row, table


def write_source_csv(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write a CSV in the source format: quoted uppercase headers, HHMM times like "0005" and trailing commas."""

    def format_field(column: str, value: object) -> str:
        if value is None:
            return ""
        if isinstance(value, int) and column.endswith("_time"):
            value = f"{value:04d}"
        return (
            '"{}"'.format(value.replace('"', '""'))
            if isinstance(value, str)
            else str(value)
        )

    columns = [
        column
        for column in TABLES[table_name].names
        if column not in ("record_id", "landed_at")
    ]
    header = {column: column.upper() for column in columns}
    lines = [
        "".join(format_field(column, row.get(column)) + "," for column in columns)
        for row in (header, *rows)
    ]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


@pytest.fixture(scope="module")
def downloads(tmp_path_factory) -> list[str]:
    """The four input paths. Carrier C2 has two descriptions, C3 has none, and state CC has no valid series rows."""
    download_dir = tmp_path_factory.mktemp("downloads")
    unmatched_dest = {"dest_state_abr": "CC", "dest_state_nm": "Charlie"}
    baseline_rows = [
        flight(1, "2017-12-01"),
        flight(2, "2019-03-02"),
        flight(3, "2019-03-02", op_unique_carrier="C2"),
    ]
    affected_rows = [
        flight(4, weather_delay=30.0),
        flight(5, crs_dep_time=2350, dep_time=5, crs_arr_time=2400, arr_time=40),
        flight(6, dep_time=1260, arr_time=1125),
        flight(7, cancelled=1.0, dep_time=1500),
        flight(8, cancelled=None, dep_time=1500),
        flight(9, arr_time=None, dep_time=1500),
        flight(10, op_unique_carrier="C2"),
        flight(11, op_unique_carrier="C3"),
        flight(12, **unmatched_dest),
    ]
    write_source_csv(download_dir / "ontime-1.csv", "flights", baseline_rows)
    write_source_csv(download_dir / "ontime-2.csv", "flights", affected_rows)
    second_carrier = {
        "unique_carrier": "C2",
        "unique_carrier_name": 'Côte, "Two" fka Old',
    }
    traffic = [
        segment(2017, 12),
        segment(2019, seats=0.0),
        segment(2019, **second_carrier),
        segment(passengers=4.0, seats=2.0),
        segment(passengers=1.0, seats=4.0, unique_carrier_name="Other dba Brand"),
        segment(passengers=5.0, seats=0.0),
        segment(data_source="IU"),
        segment(**second_carrier),
        segment(unique_carrier="C3", seats=0.0, unique_carrier_name=None),
        segment(**unmatched_dest),
    ]
    write_source_csv(download_dir / "traffic-1.csv", "segments", traffic)
    (download_dir / "carriers.csv").write_text(
        "Code,Description\nC1,One dba Uno\nC2,Two\nC2,Two\nC2,Second\n"
    )
    series_rows = [
        make_series_row("AA", "2020-03-30", cases=100, new_cases=10),
        make_series_row("AA", "2020-03-31", cases=112, new_cases=12, deaths="N/A"),
        make_series_row("BB", "2020-03-31", cases=300),
        make_series_row("CC", "n/a", cases=1),
    ]
    lines = [
        [str(row.get(name, "")) for name in EPIDEMIC_DAILY.names]
        for row in (EPIDEMIC_HEADER_NAMES, *series_rows)
    ]
    (download_dir / "series.csv").write_text("\n".join(map(",".join, lines)))
    return [
        str(download_dir / name)
        for name in ("ontime-*.csv", "carriers.csv", "traffic-*.csv", "series.csv")
    ]


@pytest.fixture(scope="module")
def published(spark, downloads, tmp_path_factory) -> tuple[Path, csv_mart.BuildResult]:
    output_dir = tmp_path_factory.mktemp("published") / "mart"
    return output_dir, csv_mart.run_mart_job(spark, *downloads, str(output_dir))


def test_mart_contains_expected_rows(published):
    _, (mart, invalid_time_count) = published
    columns = "year unique_carrier_name dep_delay arr_delay weather_delay passengers occupancy_ratio".split()
    assert values(
        mart,
        *columns,
        "state",
        "originstatecases",
        "originstatedeaths",
        "deststatecases",
    ) == [
        (2019, "Brand", 5, 10, None, 50, None, None, None, None, None),
        *[(2019, 'Côte, "Two"', 5, 10, None, 50, 0.5, None, None, None, None)] * 2,
        (2020, "Brand", 10, 25, 30, 10, 1.125, "AA", 212, None, 300),
        *[(2020, 'Côte, "Two"', 5, 10, None, 50, 0.5, "AA", 212, None, 300)] * 4,
    ]
    assert invalid_time_count == 1


def test_mart_is_single_file_and_rerun_does_not_overwrite(spark, downloads, published):
    output_dir, _ = published
    (csv_path,) = output_dir.glob("*.csv")
    contents = csv_path.read_text(encoding="utf-8")
    assert contents.splitlines()[0] == ",".join(MART.names)
    with pytest.raises(FileExistsError):
        csv_mart.run_mart_job(spark, *downloads, str(output_dir))
    assert [path.read_text(encoding="utf-8") for path in output_dir.glob("*.csv")] == [
        contents
    ]


def test_monthly_rollups_retain_rows_excluded_from_mart(spark, downloads):
    ontime_path, carriers_path, traffic_path, series_path = downloads
    ontime_df = csv_mart.monthly_ontime_from_csv(
        spark, ontime_path, carriers_path
    ).rows.where("year = 2020")
    expected = [
        ("C1", "Uno"),
        ("C1", "Uno"),
        ("C2", "Second"),
        ("C2", "Two"),
        ("C3", None),
    ]
    assert values(ontime_df, "op_unique_carrier", "unique_carrier_name") == expected
    null_name_df = csv_mart.monthly_traffic_from_csv(spark, traffic_path).where(
        "unique_carrier_name IS NULL"
    )
    assert values(null_name_df, "unique_carrier", "occupancy_ratio") == [("C3", None)]
    case_totals = values(
        csv_mart.monthly_epidemic_from_csv(spark, series_path),
        "covidmonth",
        "state",
        "cases",
    )
    assert case_totals == [(None, "CC", 1), (3, "AA", 212), (3, "BB", 300)]


def test_external_table_is_created_once_and_drop_preserves_files(
    spark, published, tmp_path
):
    output_dir, (mart, _) = published
    publish.declare_mart_table(spark, str(output_dir), "declared_mart")
    redeclared_df = publish.declare_mart_table(spark, str(tmp_path), "declared_mart")
    assert values(redeclared_df) == values(mart)
    spark.sql("DROP TABLE declared_mart")
    assert mart.count() == 8


def test_dashboard_tables_share_directory_regardless_of_its_name(
    spark, published, tmp_path
):
    output_dir = str(tmp_path / "mart-origin_states-dest_states")
    origins = table(
        spark,
        "origin_states",
        [{"origin_state": "AA", "latitude": "", "longitude": "-1.50"}],
    )
    dests = table(
        spark,
        "dest_states",
        [{"dest_state": "BB", "latitude": latitude} for latitude in ("7", "8")],
    )
    publish.write_dashboard_folder(published[1].rows, origins, dests, output_dir)
    feed = publish.load_dashboard_feed(spark, output_dir, "shared")
    coordinates = values(
        feed, "origin_state_latitude", "origin_state_longitude", "dest_state_latitude"
    )
    assert coordinates == [(None, "-1.50", "7")] * 8 + [(None, "-1.50", "8")] * 8
    with pytest.raises(FileExistsError):
        publish.write_dashboard_folder(published[1].rows, origins, dests, output_dir)


def test_corrected_mart_is_overwritten_only_on_request(
    spark, small_sample_dir, tmp_path
):
    flights, *other_inputs = read_tables(
        spark, small_sample_dir, "flights", "segments", "epidemic_daily"
    )
    path = tmp_path / "corrected"
    publish.publish_corrected_mart(flights, *other_inputs, str(path))
    with pytest.raises(FileExistsError):
        publish.publish_corrected_mart(flights, *other_inputs, str(path))
    failing_df = spark.range(1).selectExpr(
        "id", "int(raise_error('stopped by the test')) AS n"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        publish_table(failing_df, str(path), ["id"], overwrite=True)
    assert sorted(partition.name for partition in path.rglob("year=*")) == [
        f"year={year}" for year in range(2018, 2022)
    ]

    recent_flights = flights.where("year >= 2021")
    publish.publish_corrected_mart(
        recent_flights, *other_inputs, str(path), overwrite=True
    )
    assert list(path.rglob("year=*")) == [path / "year=2021"]
    expected = corrected_mart(recent_flights, *other_inputs)
    assert_same_rows(spark.read.parquet(str(path)).select(*expected.columns), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_monthly_views_match_sql_definitions(spark, request, tables):
    session = spark.newSession()
    data_dir = request.getfixturevalue(tables)
    register_views(session, data_dir)
    for view in ("monthly_epidemic", "monthly_ontime", "monthly_traffic"):
        assert_same_rows(
            session.table(view), run_sql(build_definition_sql(view), data_dir)
        )


def test_mart_supports_custom_eras(spark, small_sample_dir):
    mart = build_mart(
        MartInputs.read(spark, small_sample_dir),
        Eras(baseline=(2020,), affected=(2021,)),
    )
    assert set(values(mart, "year", "covidyear")) == {(2020, None), (2021, 2021)}


@pytest.mark.parametrize(
    ("wanted", "scanned"),
    [
        ("true", "In(year, [2018,2019,2020,2021])"),
        ("year = 2020", "EqualTo(year,2020)"),
    ],
)
def test_mart_scans_large_tables_once_with_pushdown_and_column_pruning(
    spark, sample_dir, wanted, scanned
):
    plan = get_query_plan(
        build_mart(MartInputs.read(spark, sample_dir)).where(wanted), "formatted"
    )
    for name, unused_column in (("flights", "tail_num"), ("segments", "payload")):
        ((pushed_filters, read_schema),) = re.findall(
            rf"{name}\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
        )
        assert scanned in pushed_filters
        assert unused_column not in read_schema


@pytest.mark.parametrize("breaks", [[], ["a\nb", "a\r\nb"], ["end\r"]])
def test_csv_round_trips_special_characters_and_is_splittable_unless_multiline(
    spark, configure, tmp_path, breaks
):
    configure("spark.sql.files.maxPartitionBytes", 64)
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "back\\slash\\",
        "Côte",
        "#hash",
        "code",
        *breaks,
    ]
    pairs = [pair for text in texts for pair in (("code", text), (text, "description"))]
    df = frame(spark, "code string, description string", pairs)
    path = str(tmp_path / "lookup")
    reloaded_df = csv_files.read_by_name(
        spark, path, CODE_LOOKUP, csv_files.write_csv(df, path, single_file=True)
    )
    assert (reloaded_df.rdd.getNumPartitions() == 1) == bool(breaks)
    assert_same_rows(reloaded_df, df)
    assert_same_rows(
        csv_files.read_by_name(spark, path, CODE_LOOKUP, csv_files.LOSSLESS_DIALECT), df
    )


def test_rejects_files_with_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Code,Description\nC1,One\n")
    (tmp_path / "b.csv").write_text("Description,Code\nTwo,C2\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        csv_files.read_by_name(spark, str(tmp_path), CODE_LOOKUP).collect()


def test_reordered_epidemic_columns_require_mapping_by_name(spark, tmp_path):
    (tmp_path / "moved.csv").write_text(
        "date,state,country,actuals.cases\n2020-03-01,AA,XU,7\n"
    )
    by_position, by_name = (
        csv_files.read_epidemic_csv(spark, str(tmp_path), by=by)
        for by in ("position", "name")
    )
    assert values(by_position, "state", "cases") == [("XU", None)]
    assert values(by_name, "state", "cases") == [("AA", 7)]


def test_schema_inference_handles_trailing_comma_and_zero_padded_times(
    spark, downloads
):
    inferred = csv_files.read_with_inferred_schema(spark, downloads[0])
    assert inferred.columns[-1] == "_c38"
    assert inferred.agg(F.min("dep_time")).first()[0] == 5


def test_schema_inference_builds_same_mart_and_accepts_float_formatted_integers(
    spark, downloads, published, tmp_path
):
    inferred = csv_mart.run_mart_job(
        spark, *downloads, str(tmp_path / "mart"), infer=True
    )
    assert_same_rows(inferred.rows, published[1].rows)
    (tmp_path / "traffic.csv").write_text("YEAR,DATA_SOURCE\n2020.0,DU\n")
    for infer, year in ((False, None), (True, 2020)):
        traffic = csv_mart.monthly_traffic_from_csv(
            spark, str(tmp_path / "traffic.csv"), infer=infer
        )
        assert values(traffic, "year") == [(year,)]
