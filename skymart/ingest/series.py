"""Ingest repeated fetches of the epidemic file, where later fetches revise earlier metrics."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.cells import parse_cell
from skymart.functions.measures import total
from skymart.ingest.lines import (
    LINE_KEY,
    resolve_column_positions,
    extract_headers,
    is_record,
    join_headers,
    with_fields,
)
from skymart.operators.epidemic import METRICS, deduplicate_state_days
from skymart.operators.ordered import OrderedGroups
from skymart.operators.partitioning import has_skewed_key
from skymart.operators.rows import get_latest_per_key
from skymart.sources.landing import in_family
from skymart.sources.schemas import (
    DATE,
    EPIDEMIC_DAILY,
    EPIDEMIC_HEADER_NAMES,
    get_field_types,
)
from skymart.sources.tables import read_table, read_tables, write_table
from skymart.sources.versioned import VersionedTable
from skymart.workspace import checkpoint, checkpoint_and_measure, new_temp_path

log = logging.getLogger(__name__)

STATE_DAY = ("date", "state")
FETCH_ORDER = ("modified_at", "file_path", "line_no")

# The 12 of the 41 schema fields selected by a positional read.
SELECTED_COLUMNS = (
    "date",
    "country",
    "state",
    "fips",
    "cases",
    "deaths",
    "contact_tracers",
    "new_cases",
    "new_deaths",
    "vaccinations_completed_ratio",
    "vaccines_administered",
    "cdc_transmission_level",
)


def read_series_by_position(landed_lines: DataFrame) -> DataFrame:
    """Parse the series files by position against the declared schema, ignoring header names.

    A file with shifted columns yields shifted values. Cells that can't be parsed as their type become null,
    and the rest of the record is kept.
    """
    lines = landed_lines.where(in_family("series"))
    records = join_headers(
        lines, extract_headers(lines).select("file_path", "header"), "left"
    ).where(is_record())
    values = [
        parse_cell(
            F.get("fields", EPIDEMIC_DAILY.names.index(column)),
            EPIDEMIC_DAILY[column].dataType,
        ).alias(column)
        for column in SELECTED_COLUMNS
    ]
    return with_fields(records).select(
        *LINE_KEY, F.size("fields").alias("field_count"), *values
    )


def parse_series_lines(landed_lines: DataFrame) -> DataFrame:
    """Parse the date, state and five metrics from the series files' data lines, matching columns by exact name.

    A line is ``accepted`` if its field count matches the header's and it has a state and a valid date.
    """
    lines = landed_lines.where(in_family("series"))
    columns = (*STATE_DAY, *METRICS)
    types = get_field_types(EPIDEMIC_DAILY) | {"date": DATE}
    positions = resolve_column_positions(
        extract_headers(lines), [EPIDEMIC_HEADER_NAMES[column] for column in columns]
    )
    values = {
        column: parse_cell(F.get("fields", F.get("positions", index)), types[column])
        for index, column in enumerate(columns)
    }
    is_accepted = (
        (F.size("fields") == F.col("width"))
        & F.isnotnull("date")
        & F.isnotnull("state")
    )
    return (
        with_fields(join_headers(lines.where(F.col("line_no") != 1), positions))
        .withColumns(values)
        .select(*columns, *FETCH_ORDER, is_accepted.alias("accepted"))
    )


def get_accepted_lines(landed_lines: DataFrame) -> DataFrame:
    return parse_series_lines(landed_lines).where("accepted").drop("accepted")


def get_latest_metrics(lines: DataFrame) -> DataFrame:
    """Return the latest `get_accepted_lines` row for each state and day. Its nulls overwrite older values."""
    return get_latest_per_key(lines, STATE_DAY, FETCH_ORDER)


def store_current_series(landed_lines: DataFrame, table: VersionedTable) -> int:
    """Overwrite ``table`` with the latest metrics per state and day, and return the number of rejected lines.

    Rejected lines form a separate group in the same aggregation, so the text is parsed only once.
    """
    is_accepted = F.col("accepted")
    latest = F.max_by(F.struct(*METRICS, "file_path"), F.struct(*FETCH_ORDER))
    groups = (
        parse_series_lines(landed_lines)
        .groupBy(
            is_accepted,
            *[F.when(is_accepted, F.col(key)).alias(key) for key in STATE_DAY],
        )
        .agg(latest.alias("newest"), F.count("*").alias("lines"))
    )
    groups, rejected = checkpoint_and_measure(
        groups, total(F.col("lines"), where=~is_accepted)
    )
    table.overwrite(
        groups.where(is_accepted).select(*STATE_DAY, "newest.*"),
        rejected_lines=rejected,
    )
    log.log(
        logging.WARNING if rejected else logging.INFO,
        "%d fetched epidemic lines were not accepted.",
        rejected,
    )
    return rejected


def merge_series(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` by state and day, replacing matched rows in full. ``action`` records each row's outcome."""
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select(*STATE_DAY, _metrics_struct().alias("old"))
        .join(
            updates.select(*STATE_DAY, _metrics_struct().alias("new")),
            list(STATE_DAY),
            "full",
        )
        .withColumn("figures", F.coalesce(new, old))
        .select(*STATE_DAY, "figures.*", action.alias("action"))
    )


def merge_fetches(landed_lines: DataFrame, table: VersionedTable) -> None:
    """Upsert the latest fetched metrics into the stored daily series. Rerunning leaves the metrics unchanged."""
    table.overwrite(
        merge_series(table.read(), get_latest_metrics(get_accepted_lines(landed_lines)))
    )


def revision_history(landed_lines: DataFrame) -> DataFrame:
    """Return every version of each state's daily metrics with its validity interval (SCD Type 2)."""
    lines = checkpoint(get_accepted_lines(landed_lines))
    versions = (
        OrderedGroups.of(
            lines, STATE_DAY, FETCH_ORDER, sliced=has_skewed_key(lines, STATE_DAY)
        )
        .with_previous("before", METRICS)
        .where(~F.col("before").eqNullSafe(_metrics_struct()))
        .with_position("version")
        .with_next("successor", ["modified_at"])
        .rows()
    )
    return versions.select(
        *STATE_DAY,
        F.col("version").cast("int"),
        *METRICS,
        F.col("modified_at").alias("valid_from"),
        F.col("successor.modified_at").alias("valid_to"),
    )


def revision_impact(history: DataFrame) -> DataFrame:
    """Sum the first-published and current new cases and deaths in a `revision_history` by state and month."""
    version_filters = {"first": F.col("version") == 1, "current": F.isnull("valid_to")}
    sums = [
        F.sum(F.when(condition, F.col(metric))).alias(f"{prefix}_{metric}")
        for metric in ("new_cases", "new_deaths")
        for prefix, condition in version_filters.items()
    ]
    return history.groupBy(
        "state", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.count_if(version_filters["first"]).alias("days_reported"),
        F.count_if(F.col("version") == 2).alias("days_revised"),
        *sums,
    )


def epidemic_csv_positional_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed epidemic files by position against the 41-field schema and select 12 columns."""
    return read_series_by_position(read_table(spark, data_dir, "landed_lines"))


def epidemic_landing_latest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics for each state and day across all fetches."""
    table = VersionedTable(spark, new_temp_path(spark, "current_series"))
    store_current_series(read_table(spark, data_dir, "landed_lines"), table)
    return table.read()


def epidemic_series_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched metrics into the daily series and return it with each row's merge action."""
    epidemic, landed_lines = read_tables(
        spark, data_dir, "epidemic_daily", "landed_lines"
    )
    table = VersionedTable(spark, new_temp_path(spark, "daily_series"))
    table.overwrite(deduplicate_state_days(epidemic))
    merge_fetches(landed_lines, table)
    return table.read()


def epidemic_revision_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every published version of each state's daily metrics."""
    history = revision_history(read_table(spark, data_dir, "landed_lines"))
    return write_table(history, new_temp_path(spark, "revision_history"))


def epidemic_revision_impact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly new cases and deaths as first published and after revisions."""
    return revision_impact(
        revision_history(read_table(spark, data_dir, "landed_lines"))
    )


def _metrics_struct() -> Column:
    return F.struct(*METRICS)
