"""External catalog tables over CSV directories, which dashboards query by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skymart.sources.csv_files import Dialect


def declare_csv_table(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    path: str,
    dialect: Dialect,
) -> None:
    """Create an external table over the CSV files in ``path`` if ``table_name`` does not already exist.

    Columns are mapped by position, headers are skipped, quoting is respected and empty strings are read as null.
    Dropping the table does not delete the files.
    """
    if not spark.catalog.tableExists(table_name):
        spark.catalog.createTable(
            table_name, path, "csv", schema, **{**dialect, "nullValue": ""}
        )


def read_files_like(df: DataFrame, pattern: str) -> DataFrame:
    """Filter a file-backed table to rows whose file name is LIKE ``pattern``. Other files are never opened.

    Only the file name is matched, so the directory path can't cause an accidental match.
    """
    return df.where(F.col("_metadata.file_name").like(pattern))
