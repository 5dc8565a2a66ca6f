"""Diff two mart releases, for consumers who have already cited figures from the older one."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.measures import true_condition_names
from skymart.operators.mart import MartInputs, build_mart
from skymart.operators.traffic import STATE_COLUMNS
from skymart.sources.csv_files import LOSSLESS_DIALECT, read_by_position
from skymart.sources.files import Folder
from skymart.sources.schemas import MART, TEXT
from skymart.sources.tables import write_table
from skymart.workspace import new_temp_path

MART_KEY = (
    "op_unique_carrier",
    "unique_carrier_name",
    *STATE_COLUMNS,
    "year",
    "month",
    "data_source",
)
OLD_RELEASE_CUTOFF = datetime.datetime(2021, 7, 1)
# Floating-point averages vary slightly with summation order, which should not count as a restatement.
TOLERANCE = 1e-9

_METRIC_COLUMNS = tuple(name for name in MART.names if name not in MART_KEY)
_RELEASES = ("old", "new")


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """Read a mart release from the mart job's CSV output directory or from Parquet."""
    if Folder(spark, path).glob("*.csv"):
        return read_by_position(
            spark, path, MART, {**LOSSLESS_DIALECT, "enforceSchema": "false"}
        )
    return spark.read.parquet(path).select(*MART.names)


def release_changes(
    old_df: DataFrame, new_df: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per 'added', 'removed' or 'restated' `MART_KEY`, with ``changed_columns`` for restated rows.

    Key and metric comparisons are null-safe. The numeric ``tolerance`` is absolute up to a magnitude of 1 and
    relative above that. Mart rows that share a key are duplicates, so a single aggregation both deduplicates them
    and pairs the releases.
    """
    old_metrics, new_metrics = (
        df.select(*MART_KEY, F.struct(*_METRIC_COLUMNS).alias(release))
        for release, df in zip(_RELEASES, (old_df, new_df))
    )
    paired_df = (
        old_metrics.unionByName(new_metrics, allowMissingColumns=True)
        .groupBy(*MART_KEY)
        .agg(*[F.max(release).alias(release) for release in _RELEASES])
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("restated")
    )
    changed_columns = F.array_join(
        true_condition_names(
            {name: _metric_differs(name, tolerance) for name in _METRIC_COLUMNS}
        ),
        ",",
    )
    return paired_df.select(
        *MART_KEY,
        change_type.alias("change"),
        F.when(change_type == "restated", changed_columns).alias("changed_columns"),
        *[
            F.col(release)[name].alias(f"{release}_{name}")
            for name in ("passengers", "arr_delay")
            for release in _RELEASES
        ],
    ).where(~F.col("changed_columns").eqNullSafe(""))


def compare_releases(
    spark: SparkSession, old_path: str, new_path: str, output_path: str
) -> DataFrame:
    """Write the `release_changes` between two releases to a new table and return it. Neither release is modified."""
    return write_table(
        release_changes(read_release(spark, old_path), read_release(spark, new_path)),
        output_path,
    )


def mart_release_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows added, removed or restated since the release built from records ingested by mid-2021."""
    inputs = MartInputs.read(spark, data_dir)
    temp_dir = new_temp_path(spark, "releases")
    write_table(build_mart(inputs.landed_before(OLD_RELEASE_CUTOFF)), f"{temp_dir}/old")
    write_table(build_mart(inputs), f"{temp_dir}/new")
    return compare_releases(
        spark, f"{temp_dir}/old", f"{temp_dir}/new", f"{temp_dir}/changes"
    )


def _metric_differs(metric: str, tolerance: float) -> Column:
    old, new = (F.col(release)[metric] for release in _RELEASES)
    if MART[metric].dataType == TEXT:
        return ~old.eqNullSafe(new)
    old, new = old.cast("double"), new.cast("double")
    exceeds_tolerance = F.abs(old - new) > tolerance * F.greatest(
        F.lit(1.0), F.abs(old), F.abs(new)
    )
    return F.coalesce(exceeds_tolerance, old.isNull() != new.isNull())
