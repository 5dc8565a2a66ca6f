"""Tests for the streaming jobs with late-arriving records and failures before and after a batch commit."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skymart import settings
from skymart.sources.versioned import VersionedTable
from skymart.streaming import aggregates, bursts, records, series
from skymart.streaming.runner import read_parquet_stream
from tests.comparison import values
from tests.made_up import (
    make_arrow_table,
    flight,
    make_landed_file_rows,
    parse_timestamp,
    segment,
    make_series_row,
    table,
)


class LandingDirectory:
    """A Parquet landing directory for one input table, streamed one file per micro-batch."""

    def __init__(self, spark, base_dir: Path, name: str):
        self._name, self._folder = name, base_dir / name
        self._folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self._folder), name, files_per_batch=1
        )

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(self._name, rows),
            self._folder / f"{uuid.uuid4().hex}.parquet",
        )


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def flights(spark, tmp_path) -> LandingDirectory:
    return LandingDirectory(spark, tmp_path, "flights")


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "job")


def run_and_stop_after_commit(monkeypatch, job, *job_args) -> None:
    """Fail the job after the table commit but before the checkpoint commit, so the next run replays the batch."""
    original_replace = VersionedTable.replace

    def replace_and_fail(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(VersionedTable, "replace", replace_and_fail)
        job(*job_args)


def get_state_store_thread_ids(spark) -> set[int]:
    """Return the IDs of the CheckpointFileManager threads held by loaded state stores."""
    threads = spark.sparkContext._jvm.Thread.getAllStackTraces().keySet().toArray()
    return {
        thread.getId()
        for thread in threads
        if "CheckpointFileManager" in thread.getName()
    }


def test_monthly_ontime_counts_records_exactly_once_across_restarts(
    flights, store, monkeypatch, stopped_before_commit
):
    flights.deliver(flight(1), flight(2, origin_state_nm=None))
    with stopped_before_commit(after=1):
        aggregates.maintain_monthly_ontime(flights.stream, store)
    run_and_stop_after_commit(
        monkeypatch, aggregates.maintain_monthly_ontime, flights.stream, store
    )
    flights.deliver(flight(3, "2021-12-01"))
    flights.deliver(flight(4, arr_time=1130), flight(5, origin_state_nm=None))
    monthly_df = aggregates.maintain_monthly_ontime(flights.stream, store)
    expected = [(2020, None, 2, 10), (2020, "Alpha", 2, 20), (2021, "Alpha", 1, 10)]
    assert (
        values(monthly_df, "year", "origin_state_nm", "flights", "arr_delay")
        == expected
    )


def test_join_matches_late_records_from_either_side(spark, flights, store, tmp_path):
    segments = LandingDirectory(spark, tmp_path, "segments")
    flights.deliver(flight(1), flight(2), flight(3, dest_state_nm=None))
    segments.deliver(segment(2018), segment(dest_state_nm=None))
    assert (
        values(
            aggregates.maintain_route_month_join(flights.stream, segments.stream, store)
        )
        == []
    )
    flights.deliver(flight(4, "2018-03-01"))
    segments.deliver(segment(), segment(), segment(data_source="IU"))
    joined_df = aggregates.maintain_route_month_join(
        flights.stream, segments.stream, store
    )
    assert values(joined_df, "year", "flights", "segment_rows", "passengers") == [
        (2018, 1, 1, 50),
        (2020, 2, 2, 100),
    ]


def test_join_unloads_state_stores_after_completion(spark, flights, store, tmp_path):
    segments = LandingDirectory(spark, tmp_path, "segments")
    threads_before = get_state_store_thread_ids(spark)
    flights.deliver(flight(1), flight(2))
    aggregates.maintain_route_month_join(flights.stream, segments.stream, store)
    segments.deliver(segment())
    joined_df = aggregates.maintain_route_month_join(
        flights.stream, segments.stream, store
    )
    assert values(joined_df, "flights", "segment_rows") == [(2, 1)]
    assert get_state_store_thread_ids(spark) <= threads_before


@pytest.mark.parametrize("chosen", [None, "false"])
def test_monthly_ontime_keeps_state_stores_loaded_only_when_configured(
    spark, configure, flights, store, chosen
):
    config_key = "spark.sql.streaming.stateStore.unloadOnCommit"
    threads_before = get_state_store_thread_ids(spark)
    if chosen:
        configure(config_key, chosen)
    flights.deliver(flight(1))
    flights.deliver(flight(2, arr_time=1130))
    assert values(
        aggregates.maintain_monthly_ontime(flights.stream, store),
        "flights",
        "arr_delay",
    ) == [(2, 20)]
    assert bool(get_state_store_thread_ids(spark) - threads_before) == bool(chosen)
    assert spark.conf.get(config_key, None) == chosen


@pytest.mark.parametrize(
    "job",
    ["maintain_monthly_ontime", "maintain_route_month_join", "maintain_delay_alerts"],
)
def test_late_record_rewrites_only_its_month_partition(
    spark, flights, store, tmp_path, job
):
    segments = LandingDirectory(spark, tmp_path, "segments")
    segments.deliver(*[segment(month=month) for month in (3, 4, 5)])
    streams = [flights.stream, segments.stream] if "join" in job else [flights.stream]
    flights.deliver(*[flight(month, f"2020-0{month}-02") for month in (3, 4, 5)])
    files_before = set(getattr(aggregates, job)(*streams, store).inputFiles())
    flights.deliver(flight(9, "2020-04-09"))
    files_after = set(getattr(aggregates, job)(*streams, store).inputFiles())
    assert (len(files_after & files_before), len(files_after - files_before)) == (2, 1)


def test_late_records_of_on_time_flights_clear_delay_alert(flights, store, monkeypatch):
    flights.deliver(*[flight(record_id, dep_time=915) for record_id in range(3)])
    alerts_df = aggregates.maintain_delay_alerts(flights.stream, store).where("alert")
    assert [start.hour for (start,) in values(alerts_df, "window_start")] == [7, 8, 9]
    flights.deliver(
        *[
            flight(record_id, crs_dep_time=1000, dep_time=1000)
            for record_id in range(3, 7)
        ]
    )
    run_and_stop_after_commit(
        monkeypatch, aggregates.maintain_delay_alerts, flights.stream, store
    )
    windows = values(
        aggregates.maintain_delay_alerts(flights.stream, store),
        "window_start",
        "mean_delay",
        "alert",
    )
    expected = [(7, 15, True), (8, 45 / 7, False), (9, 45 / 7, False), (10, 0, False)]
    assert [(start.hour, *metrics) for start, *metrics in windows] == expected
    assert not Path(store, "progress", "state").exists()


def test_late_cancellation_merges_bursts_across_month_boundary(
    flights, store, monkeypatch
):
    def make_cancellation(day: str, hhmm: int, **overrides) -> dict:
        return flight(hhmm, day, crs_dep_time=hhmm, cancelled=1.0, **overrides)

    flights.deliver(
        make_cancellation("2020-03-31", 2200),
        make_cancellation("2020-04-01", 400),
        make_cancellation("2020-04-01", 701),
    )
    assert bursts.maintain_cancellation_bursts(flights.stream, store).count() == 3
    flights.deliver(
        make_cancellation("2020-04-01", 100, cancellation_code="B"),
        make_cancellation("2020-04-01", 560),
    )
    run_and_stop_after_commit(
        monkeypatch, bursts.maintain_cancellation_bursts, flights.stream, store
    )
    assert values(bursts.maintain_cancellation_bursts(flights.stream, store)) == [
        (
            "AAX",
            parse_timestamp("2020-03-31 22:00"),
            parse_timestamp("2020-04-01 04:00"),
            3,
            1,
        ),
        (
            "AAX",
            parse_timestamp("2020-04-01 07:01"),
            parse_timestamp("2020-04-01 07:01"),
            1,
            0,
        ),
    ]


def test_distinct_reports_drops_duplicates_and_keeps_corrections(
    flights, store, stopped_before_commit
):
    def make_report(record_id: int, **overrides) -> dict:
        return flight(record_id, op_carrier_fl_num=1, **overrides)

    flights.deliver(make_report(1, nas_delay=5.0), make_report(2, nas_delay=5.0))
    records.maintain_distinct_reports(flights.stream, store)
    flights.deliver(
        make_report(3, nas_delay=5.0, landed_at=parse_timestamp("2030-01-01")),
        make_report(4, weather_delay=5.0),
    )
    with stopped_before_commit():
        records.maintain_distinct_reports(flights.stream, store)
    deduplicated_df = records.maintain_distinct_reports(flights.stream, store)
    assert values(deduplicated_df, "weather_delay", "nas_delay") == [
        (None, 5),
        (5, None),
    ]


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1])
def test_flights_are_tagged_with_same_day_case_counts_only(
    spark, configure, flights, store, broadcast_bytes
):
    configure(settings.BROADCAST_BYTES, broadcast_bytes)
    daily_rows = [
        make_series_row("AA", "2020-03-02", new_cases=count) for count in (3, 4)
    ]
    epidemic_df = table(
        spark,
        "epidemic_daily",
        [*daily_rows, make_series_row("BB", "2020-03-03", new_cases=9)],
    )
    flights.deliver(flight(1), flight(2, "2019-12-31"))
    records.maintain_tagged_flights(flights.stream, epidemic_df, store)
    flights.deliver(flight(3, "2020-03-03"))
    tagged_df = records.maintain_tagged_flights(flights.stream, epidemic_df, store)
    assert values(tagged_df, "record_id", "origin_new_cases", "dest_new_cases") == [
        (1, 4, None),
        (3, None, 9),
    ]


def test_monthly_epidemic_applies_revisions_and_ignores_stale_fetches(
    spark, store, tmp_path, stopped_before_commit
):
    def make_fetch_rows(day: int, *lines: str) -> list[dict]:
        return make_landed_file_rows(
            f"series/{day}.csv",
            f"2020-04-0{day}",
            "date,state,actuals.newCases",
            *lines,
        )

    landing_dir = LandingDirectory(spark, tmp_path, "landed_lines")
    landing_dir.deliver(*make_fetch_rows(2, "2020-03-01,AA,1", "2020-03-02,AA,10"))
    series.maintain_monthly_epidemic(landing_dir.stream, store)
    landing_dir.deliver(
        *make_fetch_rows(3, "2020-03-02,AA,20"),
        *make_fetch_rows(1, "2020-03-01,AA,500"),
    )
    with stopped_before_commit(after=1):
        series.maintain_monthly_epidemic(landing_dir.stream, store)
    assert values(
        series.maintain_monthly_epidemic(landing_dir.stream, store),
        "days_reported",
        "newcases",
    ) == [(2, 21)]


def test_headerless_lines_are_counted_and_logged(spark, store, tmp_path, caplog):
    data_lines = ["2020-03-01,AA,1", "2020-03-02,AA,2", "2020-03-03,AA,3"]
    landed_rows = make_landed_file_rows(
        "series/a.csv", "2020-04-01", "date,state,actuals.newCases", *data_lines
    )
    landing_dir = LandingDirectory(spark, tmp_path, "landed_lines")
    landing_dir.deliver(*landed_rows[:2])
    landing_dir.deliver(*landed_rows[2:])
    assert values(
        series.maintain_monthly_epidemic(landing_dir.stream, store), "days_reported"
    ) == [(1,)]
    assert VersionedTable(spark, f"{store}/table").notes()["headerless_lines"] == 2
    assert "landing/series/a.csv" in caplog.text


def test_raises_when_table_is_ahead_of_checkpoint(spark, flights, store):
    VersionedTable(spark, f"{store}/table").append(spark.range(1), batch_id=7)
    flights.deliver(flight(1))
    with pytest.raises(Exception, match="holds batch 7"):
        records.maintain_distinct_reports(flights.stream, store)
