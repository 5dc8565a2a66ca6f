"""Command-line interface with one subcommand per job. Paths may be on any file system that Spark can access."""

import argparse
import datetime
import logging
import sys
from collections.abc import Callable, Collection, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from skymart.functions.clocks import WrapMode
from skymart.ingest.corrections import CurrentFlights
from skymart.ingest.inferred import load_with_inferred_schema
from skymart.models import (
    cancellation_risk,
    counterfactual,
    late_arrival,
    passenger_forecast,
)
from skymart.operators.mart import MartInputs, build_mart
from skymart.plans import publish
from skymart.plans.backfill import Backfill
from skymart.plans.csv_mart import run_mart_job
from skymart.plans.landing_mart import run_landing_job
from skymart.plans.refresh import MonthlyMart
from skymart.plans.releases import compare_releases
from skymart.plans.views import select_from_views
from skymart.quality.airport_master import run_airport_repair
from skymart.quality.validation import validate_flights, validate_traffic
from skymart.reports import discover_reports
from skymart.session import build_session
from skymart.sources.csv_files import read_by_name, write_csv
from skymart.sources.landing import read_landing_folder
from skymart.sources.schemas import CODE_LOOKUP, FLIGHTS
from skymart.sources.tables import read_tables, write_table
from skymart.sources.versioned import VersionedTable
from skymart.streaming import aggregates, bursts, records, series
from skymart.streaming.runner import read_parquet_stream

# Job name -> (job function, streaming input tables, static input tables).
STREAMS = {
    "monthly_ontime": (aggregates.maintain_monthly_ontime, ["flights"], []),
    "route_month_join": (
        aggregates.maintain_route_month_join,
        ["flights", "segments"],
        [],
    ),
    "delay_alerts": (aggregates.maintain_delay_alerts, ["flights"], []),
    "cancellation_bursts": (bursts.maintain_cancellation_bursts, ["flights"], []),
    "distinct_reports": (records.maintain_distinct_reports, ["flights"], []),
    "tagged_flights": (
        records.maintain_tagged_flights,
        ["flights"],
        ["epidemic_daily"],
    ),
    "monthly_epidemic": (series.maintain_monthly_epidemic, ["landed_lines"], []),
}

# Model name -> (job function, input tables).
MODELS = {
    "late_arrival": (late_arrival.run_late_arrival_model, ["flights"]),
    "cancellation_risk": (
        cancellation_risk.run_cancellation_risk_model,
        ["flights", "epidemic_daily"],
    ),
    "passenger_forecast": (
        passenger_forecast.run_passenger_forecast,
        ["segments", "epidemic_daily"],
    ),
    "counterfactual": (counterfactual.run_counterfactual, ["segments"]),
}

_PATH_ARG_HELP = {
    "ontime": "pattern of the on-time CSV files",
    "carriers": "the carrier lookup CSV file",
    "traffic": "pattern of the traffic CSV files",
    "epidemic": "the epidemic CSV file",
    "landing": "folder with the subfolders delay, passengers and series",
    "data": "folder with a <table>.parquet file or folder for each input table",
    "delivery": "Parquet file or folder of on-time records",
    "old": "folder of the earlier release of the mart, as CSV or Parquet",
    "new": "folder of the later release",
    "output": "folder to create",
    "store": "folder that the job keeps between runs",
    "table": "folder of a stored table: the one that holds 'commits'",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", stream=sys.stderr
    )
    logging.getLogger("skymart").setLevel(logging.INFO)
    options.pop("run")(**options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skymart", description="Air traffic and epidemic jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, *paths: str, choices: Collection[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(sorted(choices))
            )
        for path in paths:
            subparser.add_argument(path, help=_PATH_ARG_HELP[path])
        return subparser

    mart = add_command(
        "mart", _mart, "ontime", "carriers", "traffic", "epidemic", "output"
    )
    mart.add_argument(
        "--parallel", action="store_true", help="write many files instead of one"
    )
    mart.add_argument(
        "--wrap",
        choices=get_args(WrapMode),
        default="edge_hours",
        help="when a delay spans midnight",
    )
    mart.add_argument(
        "--infer",
        action="store_true",
        help="infer the files' types first, to accept 5.0 for 5",
    )
    add_command("ingest", _ingest, "landing", "carriers", "output")
    add_command("load", _load, "ontime", "carriers", "traffic", "output")
    add_command("validate", _validate, "data", "output")
    add_command("repair", _repair, "data", "output")
    add_command("upsert", _upsert, "delivery", "store")
    add_command("refresh", _refresh, "data", "store").add_argument(
        "--build-before",
        type=datetime.datetime.fromisoformat,
        metavar="MOMENT",
        help="build all months anew from the reports that landed before this moment",
    )
    add_command("backfill", _backfill, "data", "store")
    corrected = add_command("corrected", _corrected, "data", "output")
    corrected.add_argument(
        "--overwrite",
        action="store_true",
        help="replace a table, keeping the old one beside it",
    )
    add_command("diff", _diff, "old", "new", "output")
    add_command("dashboard", _dashboard, "data", "output")
    stream = add_command("stream", _stream, "data", "store", choices=STREAMS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every, say, '5 minutes'",
    )
    add_command("model", _model, "data", "output", choices=MODELS)
    add_command("reports", _reports)
    report = add_command(
        "report", _report, "data", "output", choices=discover_reports()
    )
    sql = add_command("sql", _sql, "data", "output")
    sql.add_argument(
        "statement",
        help="for example: SELECT year, sum(passengers) AS total FROM mart GROUP BY year",
    )
    export = add_command("export", _export, "table", "output")
    add_command("unused", _unused, "table")
    for subparser in (report, sql, export):
        subparser.add_argument(
            "--csv", action="store_true", help="write CSV instead of Parquet"
        )
    return parser


def _mart(
    parallel: bool, wrap: WrapMode, infer: bool, epidemic: str, **paths: str
) -> None:
    """Build the mart from CSV downloads and write it as CSV."""
    run_mart_job(
        build_session(),
        series=epidemic,
        **paths,
        single_file=not parallel,
        wrap=wrap,
        infer=infer,
    )


def _ingest(landing: str, carriers: str, output: str) -> None:
    """Load a landing folder into typed tables, quarantine malformed records, and build the mart from valid ones."""
    spark = build_session()
    carrier_lookup = read_by_name(spark, carriers, CODE_LOOKUP)
    landed_lines = write_table(
        read_landing_folder(spark, landing), f"{output}/landed_lines.parquet"
    )
    run_landing_job(landed_lines, carrier_lookup, output)


def _load(ontime: str, carriers: str, traffic: str, output: str) -> None:
    """Load CSV downloads into tables with inferred schemas, and profile every column."""
    profile = load_with_inferred_schema(
        build_session(),
        {"flights": ontime, "segments": traffic, "carriers": carriers},
        output,
    )
    write_table(profile, f"{output}/profile.parquet")


def _validate(data: str, output: str) -> None:
    """Split the flights and the segments into clean and quarantined tables."""
    flights, segments = read_tables(build_session(), data, "flights", "segments")
    validate_flights(flights, f"{output}/flights")
    validate_traffic(segments, f"{output}/segments")


def _repair(data: str, output: str) -> None:
    """Build one master record per airport, and write flights and segments with the state from that record."""
    run_airport_repair(
        *read_tables(build_session(), data, "flights", "segments"), output
    )


def _upsert(delivery: str, store: str) -> None:
    """Upsert a batch of on-time records into the current flights table."""
    spark = build_session()
    CurrentFlights(spark, store).merge(spark.read.schema(FLIGHTS).parquet(delivery))


def _refresh(data: str, store: str, build_before: datetime.datetime | None) -> None:
    """Incrementally refresh a stored mart, rebuilding months with new records since the last run."""
    spark = build_session()
    mart = MonthlyMart(spark, store)
    inputs = MartInputs.read(spark, data)
    if build_before is None:
        mart.refresh(inputs)
    else:
        mart.build(inputs, build_before)


def _backfill(data: str, store: str) -> None:
    """Backfill the mart year by year, resuming where the previous run stopped."""
    spark = build_session()
    Backfill(spark, store).run(MartInputs.read(spark, data))


def _corrected(data: str, output: str, overwrite: bool) -> None:
    """Publish the mart with its known distortions corrected, partitioned by year."""
    inputs = read_tables(build_session(), data, "flights", "segments", "epidemic_daily")
    publish.publish_corrected_mart(*inputs, output, overwrite)


def _diff(old: str, new: str, output: str) -> None:
    """Write the rows that were added, removed or restated between two releases of the mart."""
    compare_releases(build_session(), old, new, output)


def _dashboard(data: str, output: str) -> None:
    """Write the mart as CSV with origin and destination coordinates."""
    spark = build_session()
    coordinates = read_tables(spark, data, "origin_states", "dest_states")
    write_csv(
        publish.add_coordinates(build_mart(MartInputs.read(spark, data)), *coordinates),
        output,
    )


def _stream(data: str, store: str, name: str, every: str | None) -> None:
    """Run a streaming job that updates a table from new files in the input tables' folders."""
    spark = build_session()
    job, streaming_tables, static_tables = STREAMS[name]
    input_streams = [
        read_parquet_stream(spark, f"{data}/{table}.parquet", table)
        for table in streaming_tables
    ]
    job(*input_streams, *read_tables(spark, data, *static_tables), store, every)


def _model(data: str, output: str, name: str) -> None:
    """Fit a model, and save its predictions and evaluation metrics on held-out data."""
    job, tables = MODELS[name]
    job(*read_tables(build_session(), data, *tables), output)


def _reports() -> None:
    """List the available reports."""
    for name, report in sorted(discover_reports().items()):
        print(f"{name:34}{report.__doc__.splitlines()[0]}")


def _report(data: str, output: str, name: str, csv: bool) -> None:
    """Run a report and write its result."""
    _write_output(discover_reports()[name](build_session(), data), output, csv)


def _sql(data: str, output: str, statement: str, csv: bool) -> None:
    """Write the result of a SQL query over the mart, its stages and its inputs."""
    _write_output(select_from_views(build_session(), data, statement), output, csv)


def _export(table: str, output: str, csv: bool) -> None:
    """Export the current snapshot of a versioned table to Parquet or CSV."""
    _write_output(VersionedTable(build_session(), table).read(), output, csv)


def _unused(table: str) -> None:
    """List a versioned table's unused folders. They are safe to delete while no job is using the table."""
    for folder in VersionedTable(build_session(), table).unused_folders():
        print(folder)


def _write_output(df: DataFrame, output: str, csv: bool) -> None:
    (write_csv if csv else write_table)(df, output)
