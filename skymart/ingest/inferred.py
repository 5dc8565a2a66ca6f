"""Load CSV downloads with schema inference and profile the resulting columns."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from skymart.functions.measures import total
from skymart.sources.csv_files import (
    DOWNLOAD_DIALECT,
    Dialect,
    read_with_inferred_schema,
)
from skymart.sources.inference import rename_by_position
from skymart.sources.schemas import DATE, DOUBLE, INT
from skymart.sources.tables import write_table


def load_with_inferred_schema(
    spark: SparkSession,
    inputs: Mapping[str, str],
    output_dir: str,
    dialect: Dialect = DOWNLOAD_DIALECT,
) -> DataFrame:
    """Load each named path pattern into ``<output_dir>/<name>.parquet`` and profile the written tables.

    Column names are the lowercased headers, and types are inferred from all of an input's values. Empty strings
    become null and whitespace is not trimmed. The job fails if headers differ between files of the same input.
    Returns the `profile_columns` result for every table, with the table name in ``source``.
    """
    profiles = []
    for source, pattern in inputs.items():
        df = read_with_inferred_schema(spark, pattern, {**dialect, "nullValue": ""})
        loaded = write_table(
            df.toDF(*map(str.lower, df.columns)), f"{output_dir}/{source}.parquet"
        )
        profiles.append(
            profile_columns(loaded).select(F.lit(source).alias("source"), "*")
        )
    return reduce(DataFrame.union, profiles)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``kind``, data type, value range and exact row, null and distinct counts.

    The kind is 'number', 'date', 'text' or 'empty' (no non-null values). Numbers get a min, max and mean; dates
    and text get a min and max in code point order. All columns are profiled in a single scan, and equal values
    are pre-aggregated before the shuffle.
    """
    renamed = rename_by_position(df)
    types = [field.dataType for field in df.schema]
    cells = [
        _cell(index, F.col(name), types[index])
        for index, name in enumerate(renamed.columns)
    ]
    value_counts = (
        renamed.select(F.inline(F.array(*cells)))
        .groupBy("place", "number", "text")
        .count()
    )
    # Zero counts ensure that every column gets a profile row even if the table is empty.
    zero_counts = df.sparkSession.range(len(types), numPartitions=1).select(
        F.col("id").cast("int").alias("place"), F.lit(0).alias("count")
    )
    index, number, text, count = (F.col(name) for name in value_counts.columns)
    has_value = number.isNotNull() | text.isNotNull()
    non_numeric_text = F.when(number.isNull(), text)
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(index)
        .agg(
            F.lit(df.columns)[index].alias("column_name"),
            F.when(F.bool_or(has_value), F.lit(list(map(_classify_type, types)))[index])
            .otherwise("empty")
            .alias("kind"),
            F.lit([data_type.simpleString() for data_type in types])[index].alias(
                "inferred_type"
            ),
            F.sum(count).alias("row_count"),
            total(count, where=~has_value).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.try_divide(F.sum(number * count), total(count, where=has_value)).alias(
                "mean_number"
            ),
            F.min(non_numeric_text).alias("min_text"),
            F.max(non_numeric_text).alias("max_text"),
        )
        .drop("place")
    )


def _classify_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return "date" if data_type == DATE else "text"


def _cell(index: int, value: Column, data_type: DataType) -> Column:
    """Build a cell struct. Numbers that may lose precision as doubles also keep their text to stay distinct."""
    number = value if _classify_type(data_type) == "number" else F.lit(None)
    text = F.lit(None) if data_type in (INT, DOUBLE) else value
    return F.struct(
        F.lit(index).alias("place"),
        number.cast("double").alias("number"),
        text.cast("string").alias("text"),
    )
