"""Tests for the output of the ingestion and validation jobs, using synthetic valid and malformed files."""

import os
import re

import pyarrow.parquet as pq
import pytest

from skymart import settings
from skymart.definitions import build_definition_sql
from skymart.ingest import reports, series
from skymart.operators.epidemic import deduplicate_state_days
from skymart.plans.landing_mart import mart_from_landing_query, run_landing_job
from skymart.quality.validation import (
    validate_flights,
    validate_traffic,
    with_flight_quarantine_reasons,
)
from skymart.sources.landing import read_landing_folder
from skymart.sources.versioned import VersionedTable
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows, get_query_plan, run_sql, values
from tests.made_up import (
    flight,
    make_landed_file_rows,
    parse_timestamp,
    segment,
    make_series_row,
    table,
)


@pytest.mark.parametrize("block_bytes", [100, 10**6])
def test_landing_reader_preserves_line_numbers_across_blocks(
    spark, configure, tmp_path, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    files = {
        "delay/a+b (1)%.csv": [f"line {n}" if n % 7 else "" for n in range(1, 100)],
        "notes.txt": ["Côte"],
    }
    (tmp_path / "delay").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
        os.utime(tmp_path / name, (0, parse_timestamp("2021-05-06 07:08Z").timestamp()))
    expected = [
        row
        for name, lines in files.items()
        for row in make_landed_file_rows(name, "2021-05-06 07:08", *lines)
    ]
    assert_same_rows(
        read_landing_folder(spark, str(tmp_path)),
        table(spark, "landed_lines", expected),
    )


def test_ontime_ingest_partitions_by_month_and_quarantines_malformed_lines(
    spark, tmp_path
):
    header = '"MONTH","year","DEP_TIME","Extra",'
    lines = [
        header,
        '3,2020,"0005",x,',
        "",
        header,
        "3,2020",
        "3,2020,12.5,x,",
        '4,2020,"",x,',
    ]
    landed = make_landed_file_rows(
        "delay/a.csv", "2020-05-01", *lines
    ) + make_landed_file_rows("delay/a.tmp", "2020-05-01", *lines)
    clean, quarantined = reports.ingest_ontime(
        table(spark, "landed_lines", landed), str(tmp_path / "ontime")
    )
    assert values(clean, "line_no", "month", "dep_time", "tail_num") == [
        (2, 3, 5, None),
        (7, 4, None, None),
    ]
    assert values(quarantined) == [
        ("landing/delay/a.csv", 5, "3,2020", "field_count"),
        ("landing/delay/a.csv", 6, "3,2020,12.5,x,", "bad_value"),
    ]
    assert (tmp_path / "ontime/verdict=clean/year=2020/month=4").is_dir()


def test_traffic_files_are_ingested_exactly_once(
    spark, tmp_path, stopped_before_commit
):
    def ingest(*files: list[dict]):
        return reports.ingest_traffic(
            table(spark, "landed_lines", sum(files, [])), str(tmp_path)
        )

    lines = ["YEAR,SEATS", "2020,1.00", "2020,1.00", "2020,N/A"]
    original = make_landed_file_rows("passengers/b.csv", "2020-05-01", *lines)
    duplicate = make_landed_file_rows("passengers/a.csv", "2020-06-01", *lines)
    new_file = make_landed_file_rows("passengers/c.csv", "2020-07-01", *lines[:2])
    ingest(original)
    with stopped_before_commit(after=1):
        ingest(duplicate, new_file)
    ingest(duplicate, new_file)
    clean, quarantined = ingest(original, duplicate, new_file)
    stored = [
        (path.rpartition("/")[2], line_no)
        for path, line_no in values(clean, "file_path", "line_no")
    ]
    assert stored == [("b.csv", 2), ("b.csv", 3), ("c.csv", 2)]
    assert values(quarantined, "line", "status") == [("2020,N/A", "bad_value")]


@pytest.fixture
def fetches(spark):
    """Two series fetches. The later one reorders the columns, nulls one value and has two invalid lines."""
    earlier = [
        "date,state,actuals.cases",
        "2020-03-01,AA,1",
        "2020-03-02,AA,2",
        "2020-03-03,AA,3",
    ]
    later = [
        "actuals.cases,state,date",
        "N/A,AA,2020-03-02",
        "9,AA,2020-02-30",
        "9,,2020-03-01",
    ]
    rows = make_landed_file_rows(
        "series/z.csv", "2020-03-04", *earlier
    ) + make_landed_file_rows("series/a.csv", "2020-03-05", *later)
    return table(spark, "landed_lines", rows)


def test_current_series_overwrites_stored_table(spark, fetches, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    assert (
        series.store_current_series(fetches.where("file_path LIKE '%z.csv'"), target)
        == 0
    )
    assert series.store_current_series(fetches, target) == 2
    assert [
        (date.day, cases) for date, cases in values(target.read(), "date", "cases")
    ] == [(1, 1), (2, None), (3, 3)]


def test_merge_fetches_is_idempotent(spark, fetches, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    existing_rows = [
        make_series_row("AA", f"2020-03-0{day}", cases=day) for day in (1, 2, 4)
    ]
    target.overwrite(
        deduplicate_state_days(table(spark, "epidemic_daily", existing_rows))
    )
    series.merge_fetches(fetches, target)
    first_merge_df = target.read()
    assert values(first_merge_df, "action", "cases") == [
        ("inserted", 3),
        ("kept", 4),
        ("unchanged", 1),
        ("updated", None),
    ]
    series.merge_fetches(fetches, target)
    assert_same_rows(target.read().drop("action"), first_merge_df.drop("action"))


def test_landing_mart_matches_mart_from_loaded_tables(spark, sample_dir, tmp_path):
    ontime, traffic, series_rows, manifest = (
        run_sql(build_definition_sql(name), sample_dir).to_pylist()
        for name in (
            "ontime_records",
            "traffic_records",
            "current_series",
            "file_manifest",
        )
    )
    duplicate_paths = {file["file_path"] for file in manifest if file["copy_of"]}
    loaded_tables = {
        "flights": [
            row
            for row in ontime
            if row["status"] == "ok" and row["file_path"] not in duplicate_paths
        ],
        "segments": traffic,
        "epidemic_daily": [
            row | {"date": row["date"].isoformat()} for row in series_rows
        ],
        "carriers": pq.read_table(f"{sample_dir}/carriers.parquet").to_pylist(),
    }
    expected = run_sql(
        build_definition_sql("published_mart"), write_tables(tmp_path, loaded_tables)
    )
    assert expected.num_rows
    assert_same_rows(mart_from_landing_query(spark, sample_dir), expected)


def test_landing_mart_deduplicates_ontime_files(spark, tmp_path):
    def make_upload(path: str, row: dict) -> list[dict]:
        return make_landed_file_rows(
            path, "2019-05-01", ",".join(row), ",".join(map(str, row.values()))
        )

    on_time = flight(1, "2019-03-02", arr_time=1100)
    late = flight(2, "2019-03-03", arr_time=1130)
    lines = [
        *make_upload("delay/a.csv", on_time),
        *make_upload("delay/b.csv", late),
        *make_upload("delay/again.csv", late),
    ]
    landed_df = table(
        spark, "landed_lines", lines + make_upload("passengers/a.csv", segment(2019))
    )
    assert values(
        run_landing_job(landed_df, table(spark, "carriers", []), str(tmp_path)),
        "arr_delay",
    ) == [(15,)]


def test_validation_shuffles_flights_once_and_splits_only_skewed_keys(spark, configure):
    configure(settings.BROADCAST_BYTES, 500)
    configure(settings.GROUP_ROWS, 10)
    duplicates = [
        flight(record_id, op_carrier_fl_num=min(record_id // 2, 20))
        for record_id in range(100)
    ]
    flagged_df = with_flight_quarantine_reasons(table(spark, "flights", duplicates))
    plan = get_query_plan(flagged_df)
    assert (
        "Aggregate" not in plan
        and len(re.findall(r"Exchange hashpartitioning\(.*_piece", plan)) == 2
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert values(flagged_df.where("size(reasons) = 0"), "record_id") == [
        (n,) for n in (*range(1, 40, 2), 99)
    ]


def test_invalid_flights_are_quarantined_once_with_all_reasons(spark, tmp_path):
    duplicates = [
        flight(2, dep_time=1260, dest_state_nm=None),
        flight(3, op_carrier_fl_num=2),
    ]
    flights = table(
        spark, "flights", [flight(1), *duplicates, flight(4, cancelled=None, month=4)]
    )
    clean, quarantined = validate_flights(flights, str(tmp_path / "flights"))
    reasons = [
        (2, ["invalid_clock", "missing_state", "superseded"]),
        (4, ["cancel_flag", "month_mismatch"]),
    ]
    assert values(quarantined, "record_id", "reasons") == reasons
    assert_same_rows(clean.union(quarantined.drop("reasons")), flights)


def test_duplicate_traffic_rows_are_not_quarantined(spark, tmp_path):
    segments = table(
        spark,
        "segments",
        [segment(), segment(), segment(passengers=101.0, data_source="du")],
    )
    clean, quarantined = validate_traffic(segments, str(tmp_path / "segments"))
    assert clean.count() == 2
    assert values(quarantined, "reasons") == [(["over_capacity", "unknown_source"],)]
