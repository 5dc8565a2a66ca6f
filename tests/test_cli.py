"""Tests that each subcommand runs its job and writes to the requested path. The landing files are synthetic."""

import inspect
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from skymart.cli import MODELS, STREAMS, main
from skymart.reports import discover_reports
from skymart.sources.versioned import VersionedTable
from tests.awkward_tables import write_tables
from tests.comparison import values
from tests.made_up import make_arrow_table, flight, segment

_FILES = {
    "delay/a.csv": "YEAR,MONTH,OP_UNIQUE_CARRIER,ORIGIN_STATE_NM,DEST_STATE_NM,CANCELLED,"
    "CRS_DEP_TIME,DEP_TIME,CRS_ARR_TIME,ARR_TIME\n2019,3,C1,Alpha,Bravo,0.00,2200,2200,2350,0130\n",
    "passengers/a.csv": "YEAR,MONTH,UNIQUE_CARRIER,ORIGIN_STATE_NM,DEST_STATE_NM,DATA_SOURCE\n"
    "2019,3,C1,Alpha,Bravo,DU\n",
    "series/a.csv": "date,country,state\n2020-03-01,XU,AA\n",
    "carriers.csv": "Code,Description\nC1,One\n",
}

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    tables = {
        "flights": [flight(1, "2019-03-02")],
        "segments": [segment(2019)],
        "origin_states": [{"origin_state": "AA", "latitude": "1.5"}],
        "dest_states": [{"dest_state": "BB"}],
    }
    return write_tables(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> Path:
    landing_dir = tmp_path_factory.mktemp("landing")
    for name, text in _FILES.items():
        (landing_dir / name).parent.mkdir(exist_ok=True)
        (landing_dir / name).write_text(text)
    return landing_dir


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


def run(*args: object) -> None:
    main([str(arg) for arg in args])


def read_csv(directory: Path) -> pd.DataFrame:
    (df,) = [
        part_df for part_df in map(pd.read_csv, directory.glob("*.csv")) if len(part_df)
    ]
    return df


def test_mart(landing, output):
    inputs = [
        landing / name
        for name in ("delay/*.csv", "carriers.csv", "passengers/*.csv", "series/a.csv")
    ]
    run("mart", *inputs, output, "--wrap", "nearest")
    assert list(read_csv(output).arr_delay) == [100]


def test_ingest(landing, output):
    run("ingest", landing, landing / "carriers.csv", output)
    assert list(pd.read_parquet(output / "mart").arr_delay) == [-1340]


@pytest.mark.parametrize(
    "command", [["backfill"], ["refresh", "--build-before", "2021-07-01"]]
)
def test_versioned_marts(spark, data, output, command):
    run(*command, data, output)
    assert values(VersionedTable(spark, str(output)).read(), "year", "passengers") == [
        (2019, 50)
    ]


def test_corrected_mart_is_unversioned_parquet(spark, data, output):
    run("corrected", data, output)
    assert values(spark.read.parquet(str(output)), "year", "passengers") == [(2019, 50)]


def test_validate_upsert_twice_and_export(data, output, capsys):
    run("validate", data, output)
    for _ in range(2):
        run("upsert", output / "flights/verdict=clean", output / "current")
    run("export", output / "current", output / "plain")
    assert list(pd.read_parquet(output / "plain").record_id) == [1]
    run("unused", output / "current")
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_dashboard(data, output):
    run("dashboard", data, output)
    assert list(read_csv(output).origin_state_latitude) == [1.5]


def test_stream(spark, tmp_path, output):
    (tmp_path / "flights.parquet").mkdir()
    pq.write_table(
        make_arrow_table("flights", [flight(1, cancelled=1.0)]),
        tmp_path / "flights.parquet/first.parquet",
    )
    run("stream", "cancellation_bursts", tmp_path, output)
    assert values(
        VersionedTable(spark, str(output / "table")).read(), "cancellations"
    ) == [(1,)]


def test_model(data, output):
    run("model", "counterfactual", data, output)
    assert (output / "quality.json").exists()


def test_stream_and_model_signatures_have_path_after_input_tables():
    for job, *tables in (*STREAMS.values(), *MODELS.values()):
        assert list(inspect.signature(job).parameters).index("path") == sum(
            map(len, tables)
        )


def test_reports_are_listed_and_run_by_name(data, output, capsys):
    run("reports")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_reports()
    )
    run("report", "load_factor_measures", data, output)
    assert list(pd.read_parquet(output).seat_load_factor) == [0.5]


def test_sql(data, output):
    run(
        "sql",
        data,
        output,
        "SELECT YEAR, sum(Passengers) AS total FROM mart GROUP BY year",
        "--csv",
    )
    assert read_csv(output).values.tolist() == [[2019, 50]]


def test_load(landing, output):
    run(
        "load",
        landing / "delay/*.csv",
        landing / "carriers.csv",
        landing / "passengers/*.csv",
        output,
    )
    assert pq.read_table(output / "flights.parquet")["arr_time"].to_pylist() == [130]
    assert set(pq.read_table(output / "profile.parquet")["source"].to_pylist()) == {
        "flights",
        "segments",
        "carriers",
    }


def test_repair(data, output):
    run("repair", data, output)
    assert sorted(pq.read_table(output / "airports.parquet")["code"].to_pylist()) == [
        "AAX",
        "BBX",
    ]
    assert pq.read_table(output / "segments.parquet")["dest_state_nm"].to_pylist() == [
        "Bravo"
    ]
