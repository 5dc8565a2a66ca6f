"""Column expressions for splitting raw CSV lines and strictly parsing their fields.

Spark's CSV reader can't report the field count of a malformed line or map columns using each file's own header.
The ingest jobs need both, so they read lines as text and parse them with these expressions.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from skymart.functions.dates import parse_day

# Possessive quantifiers keep matching linear and prevent stack overflows on long malformed lines.
WHOLE_NUMBER = r"\A-?[0-9]++\z"
DECIMAL_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# Fast path: most quotes enclose a whole field with no embedded quotes, and are stripped during the split.
_PLAIN_OPENING_QUOTE = r'"(?=[^"]*+"(?![^,]))'
_PLAIN_QUOTED_VALUE = r'(?<=")[^"]*+'
_RAW_FIELD = r'[^,"]*+(?:"[^"]*+"?+[^,"]*+)*+'
_COMMA_AND_FIELD = f",(?:{_PLAIN_OPENING_QUOTE})?+({_PLAIN_QUOTED_VALUE}|{_RAW_FIELD})"
_QUOTED_TEXT = r'"((?:[^"]++|"")*+)"?+'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields on commas outside double quotes.

    Enclosing quotes are removed and doubled quotes inside them are unescaped. An unclosed quote extends to the
    end of the line.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``, returning null if it is empty, out of range or malformed.

    Stricter than a cast, which would also accept " 7", "+7", "1e3" or "NaN".
    """
    match data_type:
        case StringType():
            return F.when(cell != "", cell)
        case IntegerType() | LongType():
            return F.when(
                cell.rlike(WHOLE_NUMBER), cell.try_cast(data_type.simpleString())
            )
        case DoubleType():
            number = cell.try_cast("double")
            in_range = (F.octet_length(cell) <= sys.float_info.max_10_exp) | (
                F.abs(number) <= sys.float_info.max
            )
            return F.when(cell.rlike(DECIMAL_NUMBER) & in_range, number)
        case DateType():
            return parse_day(cell)
    raise TypeError(f"Cells can't be read as {data_type.simpleString()}.")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_TEXT, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
