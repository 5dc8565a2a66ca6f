"""Test incremental updates, failure recovery and idempotency of tables persisted between runs."""

import json
import re

import pytest
from pyspark.sql import functions as F

from skymart.ingest.corrections import CurrentFlights, split_deliveries_by_year
from skymart.operators.mart import MartInputs, build_mart
from skymart.plans.backfill import Backfill
from skymart.plans.refresh import MonthlyMart
from skymart.sources.files import Folder
from skymart.sources.tables import read_table
from skymart.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows, get_query_plan, values
from tests.made_up import (
    flight,
    frame,
    parse_timestamp,
    segment,
    make_series_row,
    table,
)


def make_mart_inputs(spark, flights: list[dict], segments: list[dict]) -> MartInputs:
    month_starts = {f"{row['year']}-{row['month']:02d}-01" for row in segments}
    series = [
        make_series_row(state, day, cases=1)
        for state in ("AA", "BB")
        for day in month_starts
    ]
    table_rows = (flights, [], segments, series)
    return MartInputs(
        *[
            table(spark, name, rows)
            for name, rows in zip(MartInputs._fields, table_rows)
        ]
    )


def test_partition_replacement_is_atomic(spark, tmp_path, stopped_before_commit):
    versioned_table = VersionedTable(spark, str(tmp_path), ["year"])
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.append(
        frame(spark, "year int, n int", [(2018, 1), (2019, 1), (2020, 1)]), step=1
    )
    snapshot_df = versioned_table.read()
    updates_df = frame(spark, "year int, n int", [(2019, 2)])

    with stopped_before_commit():
        versioned_table.replace(updates_df, [(2019,), (2020,)], step=2)
    assert (values(versioned_table.read()), versioned_table.notes()) == (
        values(snapshot_df),
        {"step": 1},
    )

    versioned_table.replace(updates_df, [(2019,), (2020,)], step=2)
    assert values(VersionedTable(spark, str(tmp_path)).read()) == [(2018, 1), (2019, 2)]
    assert values(snapshot_df) == [(2018, 1), (2019, 1), (2020, 1)]


def test_read_excludes_unreferenced_directories(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), {"parity": F.col("id") % 2})
    versioned_table.append(spark.range(4))
    versioned_table.replace(spark.range(1), [(0,)])
    for instance in (versioned_table, VersionedTable(spark, str(tmp_path))):
        (unused_dir,) = instance.unused_folders()
        assert unused_dir.endswith("parity=0")
        assert not any(
            unused_dir in file for file in versioned_table.read().inputFiles()
        )


def test_refresh_rebuilds_only_changed_months(spark, tmp_path):
    cutoff = parse_timestamp("2021-07-01")
    flights = [
        flight(1, "2020-03-02"),
        flight(2, "2020-04-02"),
        flight(3, "2020-05-02"),
        flight(4, "2020-06-02"),
    ]
    segments = [
        segment(month=3),
        segment(month=4),
        segment(month=5),
        segment(month=6, landed_at=cutoff),
    ]
    mart = MonthlyMart(spark, str(tmp_path))
    mart.build(make_mart_inputs(spark, flights, segments), cutoff)
    initial_files = set(mart.read().inputFiles())
    assert values(mart.read(), "month") == [(3,), (4,), (5,)]

    # Add a late-arriving record for April and correct May's only flight to cancelled.
    flights[2] |= {"cancelled": 1.0, "landed_at": cutoff}
    inputs = make_mart_inputs(
        spark,
        [*flights, flight(5, "2020-04-09", arr_time=1130, landed_at=cutoff)],
        segments,
    )
    assert mart.refresh(inputs) == [(2020, 4), (2020, 5), (2020, 6)]
    assert mart.refresh(inputs) == []
    assert values(mart.read(), "month", "arr_delay", "refreshed") == [
        (3, 10, False),
        (4, 20, True),
        (6, 10, True),
    ]
    (unchanged_file,) = initial_files & set(mart.read().inputFiles())
    assert "month=3" in unchanged_file


def test_refresh_includes_late_records_at_or_before_latest_timestamp(spark, tmp_path):
    flights = [flight(1), flight(2, landed_at=parse_timestamp("2021-08-02"))]
    segments = [segment()]
    mart = MonthlyMart(spark, str(tmp_path))
    mart.build(
        make_mart_inputs(spark, flights, segments), parse_timestamp("2021-08-03")
    )
    for timestamp in ("2021-08-01", "2021-08-02", "2021-08-02"):
        segments.append(segment(landed_at=parse_timestamp(timestamp)))
        inputs = make_mart_inputs(spark, flights, segments)
        assert mart.refresh(inputs) == [(2020, 3)]
        assert_same_rows(mart.read().drop("refreshed"), build_mart(inputs))


def test_finds_latest_commit_with_few_existence_checks(spark, tmp_path, monkeypatch):
    (tmp_path / "commits").mkdir()
    for version in range(1, 2001):
        commit = {"version": version, "notes": {"n": version}}
        (tmp_path / "commits" / f"{version:010d}.json").write_text(json.dumps(commit))
    probes, original_holds = [], Folder.holds
    monkeypatch.setattr(
        Folder,
        "holds",
        lambda folder, name: probes.append(name) or original_holds(folder, name),
    )
    monkeypatch.delattr(Folder, "glob")
    versioned_table = VersionedTable(spark, str(tmp_path))
    assert versioned_table.notes() == {"n": 2000} and len(probes) < 60
    probes.clear()
    assert versioned_table.exists() and len(probes) == 1


def test_yearly_deliveries_push_down_filters_and_list_month_partitions(
    spark, small_sample_dir
):
    flights_df = read_table(spark, small_sample_dir, "flights")
    deliveries = split_deliveries_by_year(flights_df, 2019)
    dates_per_delivery = [
        values(delivery_df, "fl_date") for delivery_df, _ in deliveries
    ]
    assert (
        len(deliveries) > 2 and sum(map(len, dates_per_delivery)) == flights_df.count()
    )
    for (delivery_df, months), flight_dates in zip(deliveries, dates_per_delivery):
        assert re.search(
            r"PushedFilters: .*LessThanOrEqual\(landed_at",
            get_query_plan(delivery_df, "formatted"),
        )
        assert months == {(day.year * 100 + day.month,) for (day,) in flight_dates}


def test_backfill_resumes_after_interruption(spark, tmp_path, stopped_before_commit):
    years = (2018, 2020, 2021)
    inputs = make_mart_inputs(
        spark,
        [flight(year, f"{year}-03-02") for year in years],
        [segment(year) for year in years],
    )
    with stopped_before_commit(after=2):
        Backfill(spark, str(tmp_path)).run(inputs)
    assert list(tmp_path.rglob("year=2020/*.parquet"))

    resumed = Backfill(spark, str(tmp_path))
    assert resumed.run(inputs) == [2020, 2021]
    assert resumed.run(inputs) == []
    assert values(resumed.control_totals(), "year", "mart_rows", "run_no") == [
        (2018, 1, 1),
        (2020, 1, 2),
        (2021, 1, 2),
    ]
    assert_same_rows(resumed.table.read(), build_mart(inputs))


def test_merge_is_order_independent_and_idempotent(
    spark, tmp_path, stopped_before_commit
):
    corrected_at = parse_timestamp("2021-01-01")
    first_df = table(spark, "flights", [flight(1), flight(2), flight(3, "2020-04-01")])
    corrections = [
        flight(record_id, op_carrier_fl_num=1, tail_num=None, landed_at=corrected_at)
        for record_id in (4, 5)
    ]
    second_df = table(
        spark,
        "flights",
        [*corrections, flight(0, op_carrier_fl_num=2), flight(6, "2020-05-01")],
    )
    expected = [(2, "N1"), (3, "N1"), (5, None), (6, "N1")]

    in_order = CurrentFlights(spark, str(tmp_path / "in_order"))
    in_order.merge(first_df)
    with stopped_before_commit():
        in_order.merge(second_df)
    assert_same_rows(in_order.read(), first_df)
    in_order.merge(second_df)
    assert values(in_order.read(), "record_id", "tail_num") == expected

    out_of_order = CurrentFlights(spark, str(tmp_path / "shuffled"))
    for delivery_df in (second_df, first_df, second_df):
        out_of_order.merge(delivery_df)
    assert_same_rows(out_of_order.read(), in_order.read())
