"""Tests that jobs sorting wide or fanned-out rows scale task count with row count without changing results."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skymart import settings
from skymart.analytics.connections import missed_connections
from skymart.ingest.corrections import CurrentFlights
from skymart.operators.partitioning import small_splits
from skymart.operators.rows import get_latest_per_key_partitioned
from skymart.streaming.records import maintain_distinct_reports
from skymart.streaming.runner import read_parquet_stream
from tests.comparison import get_query_plan, values
from tests.made_up import make_arrow_table, flight, frame, table


def count_rows_per_file(base_dir: Path, month: int) -> list[int]:
    return [
        pq.read_metadata(file).num_rows
        for file in base_dir.rglob(f"flight_month={month}/*.parquet")
    ]


def shuffles_once_before_any_sort(plan: str) -> bool:
    return plan.count("Exchange") == 1 and "Sort" not in plan.partition("Exchange")[2]


@pytest.mark.parametrize("group_rows", [1000, 1])
def test_missed_connections_scales_partitions_with_flight_count(
    spark, configure, group_rows
):
    configure(settings.GROUP_ROWS, group_rows)
    configure(settings.TASK_ROWS, 2)
    num_carriers = spark.sparkContext.defaultParallelism + 9
    onward_leg = {
        "origin": "BBX",
        "dest": "CCX",
        "crs_dep_time": 1200,
        "dep_time": 1130,
        "crs_arr_time": 1300,
    }
    flights = [
        flight(1, op_unique_carrier=f"C{i}", **leg)
        for i in range(num_carriers)
        for leg in ({}, onward_leg)
    ]
    result_df = missed_connections(table(spark, "flights", flights))
    assert re.search(
        rf"Exchange hashpartitioning\(.*, {num_carriers}\), REPARTITION_BY_NUM",
        get_query_plan(result_df),
    )
    assert (
        values(result_df, "airport", "connections", "missed")
        == [("BBX", 1, 1)] * num_carriers
    )


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or get_writer(df)),
    )
    return plans


def test_merge_shuffles_once_into_bounded_partitions(
    spark, configure, tmp_path, written_plans
):
    configure(settings.TASK_ROWS, 50)
    current_flights = CurrentFlights(spark, str(tmp_path))
    current_flights.merge(
        table(spark, "flights", [*map(flight, range(200)), flight(200, "2020-04-01")])
    )
    march_row_counts = count_rows_per_file(tmp_path, 202003)
    assert (
        len(march_row_counts) == 4
        and max(march_row_counts) < 75
        and count_rows_per_file(tmp_path, 202004) == [1]
    )

    current_flights.merge(
        table(
            spark, "flights", [flight(201 + i, op_carrier_fl_num=i) for i in range(100)]
        )
    )
    assert values(current_flights.read(), "record_id") == [
        (record_id,) for record_id in range(100, 301)
    ]
    assert len(written_plans) == 2 and all(
        map(shuffles_once_before_any_sort, written_plans)
    )


@pytest.mark.parametrize(("group_rows", "shuffles"), [(1000, 1), (20, 2), (-1, 2)])
def test_deduplicates_before_repartitioning_only_when_keys_are_skewed(
    spark, configure, group_rows, shuffles
):
    configure(settings.GROUP_ROWS, group_rows)
    configure(settings.TASK_ROWS, 20)
    rows_per_key = {None: 3, 0: 60} | dict.fromkeys(range(1, 30), 2)
    df = frame(
        spark,
        "key int, n int",
        [(key, n + 1) for key, count in rows_per_key.items() for n in range(count)],
    )
    latest_df = get_latest_per_key_partitioned(df, ["key"], ["n"], F.col("key") % 3)
    assert get_query_plan(latest_df).count("Exchange") == shuffles
    assert values(latest_df) == list(rows_per_key.items())


def test_small_splits_restores_session_config(spark, configure):
    config_key = "spark.sql.files.maxPartitionBytes"
    with pytest.raises(OSError), small_splits(spark):
        assert spark.conf.get(config_key) == "16m"
        raise OSError("stopped by the test")
    assert spark.conf.get(config_key, None) is None
    configure(config_key, "1m")
    with small_splits(spark):
        assert spark.conf.get(config_key) == "1m"
    assert spark.conf.get(config_key) == "1m"


def test_distinct_reports_shuffles_once_into_bounded_partitions(
    spark, configure, tmp_path, written_plans
):
    configure(settings.TASK_ROWS, 50)
    flights_stream = read_parquet_stream(spark, f"{tmp_path}/*.parquet", "flights")
    for name, record_ids in {
        "first": range(200),
        "resent": [*range(150, 300), *range(280, 300)],
    }.items():
        pq.write_table(
            make_arrow_table("flights", [flight(i) for i in record_ids]),
            tmp_path / f"{name}.parquet",
        )
        deduplicated_df = maintain_distinct_reports(
            flights_stream, str(tmp_path / "job")
        )
    assert values(deduplicated_df, "op_carrier_fl_num") == [
        (flight_number,) for flight_number in range(300)
    ]
    assert max(count_rows_per_file(tmp_path, 202003)) < 75
    assert len(written_plans) == 2 and all(
        map(shuffles_once_before_any_sort, written_plans)
    )
