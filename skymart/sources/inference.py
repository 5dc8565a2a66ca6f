"""Finding the types of text cells from all of them.

The CSV reader's own guess alters data: it takes the carrier code 9F for the number 9, 2020-03 for a day and " 7" for
7. Here a column leaves text only if every cell is plainly a number, or every cell a real day.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions.dates import parse_day

_NUMBER_TYPES = ("int", "bigint", "decimal(38,0)", "double")
_TYPES = (*_NUMBER_TYPES, "date", "string")
_INTEGER_PATTERN = r"\A[+-]?+[0-9]{1,38}+\z"
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def rename_by_position(rows: DataFrame) -> DataFrame:
    """The columns renamed after their places, since the names in a header may hold dots or backticks."""
    return rows.toDF(*[f"column_{place}" for place in range(len(rows.columns))])


def infer_column_types(cells: DataFrame) -> dict[str, str]:
    """For each text column, the narrowest type that holds all its values; 'string' if all are null or empty.

    This costs one pass, from which only the few types seen in each column are collected.
    """
    listed = rename_by_position(cells).select(
        F.posexplode(F.array("*")).alias("place", "cell")
    )
    seen = defaultdict(set)
    found = (
        listed.where(F.col("cell") != "")
        .select("place", _narrowest_type_index(F.col("cell")))
        .distinct()
    )
    for place, number in found.collect():
        seen[place].add(_TYPES[number])
    return {name: _common_type(seen[place]) for place, name in enumerate(cells.columns)}


def cast_columns(cells: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """The text columns converted to their ``types``. One that has none stays text."""
    placed = rename_by_position(cells)
    typed = [
        placed[place].try_cast(types.get(name, "string"))
        for place, name in enumerate(cells.columns)
    ]
    return placed.select(*typed).toDF(*cells.columns)


def _narrowest_type_index(cell: Column) -> Column:
    """The place in `_TYPES` of the first one that holds the cell."""
    as_int, as_bigint, as_decimal, as_double, as_date, as_text = range(len(_TYPES))
    width = F.when(cell.try_cast("int").isNotNull(), as_int).when(
        cell.try_cast("bigint").isNotNull(), as_bigint
    )
    return (
        F.when(cell.rlike(_INTEGER_PATTERN), width.otherwise(as_decimal))
        .when(
            cell.rlike(_NUMBER_PATTERN)
            & (F.abs(cell.try_cast("double")) < float("inf")),
            as_double,
        )
        .when(parse_day(cell).isNotNull(), as_date)
        .otherwise(as_text)
    )


def _common_type(seen: set[str]) -> str:
    if seen and seen.issubset(_NUMBER_TYPES):
        return max(seen, key=_NUMBER_TYPES.index)
    return "date" if seen == {"date"} else "string"
