"""Column type inference and schema drift detection for landed files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.cells import DECIMAL_NUMBER
from skymart.ingest.lines import extract_headers, join_headers, with_fields
from skymart.operators.epidemic import METRICS
from skymart.operators.ordered import OrderedGroups
from skymart.operators.partitioning import has_skewed_key
from skymart.sources.landing import family_of_file, in_family
from skymart.sources.schemas import EPIDEMIC_DAILY
from skymart.sources.tables import read_table
from skymart.workspace import checkpoint

# 1-based positions of the epidemic file columns that the monthly rollup reads.
ROLLUP_POSITIONS = tuple(
    EPIDEMIC_DAILY.names.index(column) + 1 for column in ("date", "state", *METRICS)
)


def infer_column_types(landed_lines: DataFrame) -> DataFrame:
    """Infer the column types of the on-time and traffic files per input family, with cell counts by type.

    The counts expose the few invalid values that would turn a numeric column into a string. Lines with the wrong
    field count are skipped, and unnamed fields are called ``_c<position>`` as in Spark's CSV reader.
    """
    lines = landed_lines.where(in_family("delay") | in_family("passengers"))
    names = F.transform(
        "names",
        lambda name, index: F.when(
            name == "", F.format_string("_c%d", index)
        ).otherwise(name),
    )
    headers = extract_headers(lines).select(
        "file_path", "header", family_of_file().alias("family"), names.alias("names")
    )

    cell = F.col("cell")
    # Keep header cells with a null kind so that columns without data still appear in the output.
    kind = (
        F.when(F.col("is_header"), None)
        .when(cell == "", "empty")
        .when(~cell.rlike(DECIMAL_NUMBER), "text")
        .when(cell.contains("."), "decimal")
        .when(cell.try_cast("int").isNull(), "bigint")
        .otherwise("int")
    )
    cells = (
        with_fields(join_headers(lines, headers))
        .where(F.size("fields") == F.size("names"))
        .withColumn("is_header", F.col("line") == F.col("header"))
        .select(
            "family",
            "names",
            "is_header",
            F.posexplode("fields").alias("index", "cell"),
        )
        .select(
            "family",
            F.get("names", F.col("index")).alias("column_name"),
            kind.alias("kind"),
        )
    )

    def count_cells(*kinds: str) -> Column:
        return F.count_if(F.col("kind").isin(*kinds))

    inferred_type = (
        F.when(count_cells("text") > 0, "string")
        .when(count_cells("decimal") > 0, "double")
        .when(count_cells("bigint") > 0, "bigint")
        .when(count_cells("int") > 0, "int")
        .otherwise("string")
    )
    return cells.groupBy("family", "column_name").agg(
        count_cells("empty").alias("empty_cells"),
        count_cells("int", "bigint").alias("whole_cells"),
        count_cells("decimal").alias("decimal_cells"),
        count_cells("text").alias("text_cells"),
        inferred_type.alias("inferred_type"),
    )


def header_drift(landed_lines: DataFrame) -> DataFrame:
    """Detect fields added, removed or moved between consecutive fetches of the epidemic file.

    ``affects_rollup`` flags changes where a positional read would feed different values into the monthly sums.
    """
    headers = extract_headers(landed_lines.where(in_family("series"))).withColumn(
        "family", family_of_file()
    )
    headers = checkpoint(headers.drop("header"))
    changed = (
        OrderedGroups.of(
            headers,
            ["family"],
            ["modified_at", "file_path"],
            sliced=has_skewed_key(headers, ["family"]),
        )
        .with_previous("before", ["names"])
        .rows()
        .where(F.col("before.names") != F.col("names"))
        .withColumn("field_name", F.explode(F.array_union("before.names", "names")))
    )
    positions = [
        F.nullifzero(
            F.array_position(names_col, F.col("field_name")).cast("int")
        ).alias(position_col)
        for position_col, names_col in (
            ("old_position", "before.names"),
            ("new_position", "names"),
        )
    ]
    old = F.col("old_position")
    new = F.col("new_position")
    affects_rollup = F.coalesce(
        old.isin(*ROLLUP_POSITIONS) | new.isin(*ROLLUP_POSITIONS), F.lit(False)
    )
    return (
        changed.select("file_path", "field_name", *positions)
        .where(~old.eqNullSafe(new))
        .withColumn(
            "change",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("moved"),
        )
        .withColumn("affects_rollup", affects_rollup)
    )


def csv_type_inference_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types across all landed on-time and traffic files, with supporting cell counts."""
    return infer_column_types(read_table(spark, data_dir, "landed_lines"))


def epidemic_header_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that the epidemic source added, dropped or moved between fetches."""
    return header_drift(read_table(spark, data_dir, "landed_lines"))
