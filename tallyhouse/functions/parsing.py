"""CSV record splitting and strict type conversion.

Spark's casts accept malformed values such as ``NaN``, ``1d``, ``0x1p3`` or the date ``2020``,
so each conversion validates the format first and returns null if it does not match.
"""

import math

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

# Field values treated as null.
NULL_TOKENS = ("", "N/A", "None")

# Captures a quoted field's contents (plus the opening quote if it has escaped quotes), or else everything up to the
# comma. Atomic groups and possessive quantifiers keep matching linear and avoid stack overflows on long quoted fields.
_FIELD_AND_COMMA = r'(?:"(?=(?>[^"]*)",))?+((?<=")(?>[^"]*)|"(?>[^"]*)(?:""(?>[^"]*))++(?=",)|(?>[^,]*))"?,'
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_TYPE_PATTERNS = {
    IntegerType(): _INTEGER,
    LongType(): _INTEGER,
    DoubleType(): r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z",
    DateType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_fields(record: Column) -> Column:
    """Split a CSV record with any number of columns into an array of unquoted fields.

    Escaped quotes stay doubled, and such a field keeps its opening quote as a marker for :func:`unescape`.
    ``from_csv`` requires the same column order for all rows, but the order varies between source files.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a quoted field. Quotes in unquoted fields are treated as literals."""
    return F.when(
        field.startswith('"'),
        F.replace(F.substr(field, F.lit(2)), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def is_missing(field: Column) -> Column:
    """Check whether a field is one of the ``NULL_TOKENS``."""
    return field.isin(*NULL_TOKENS)


def field_text(field: Column) -> Column:
    """Return a field's unescaped text, or null if it is missing."""
    return F.when(~is_missing(field), unescape(field))


def convert(text: Column, data_type: DataType) -> Column:
    """Convert a field to a string, integer, finite double or yyyy-MM-dd date; null if it is missing or invalid."""
    if data_type == StringType():
        return field_text(text)
    value = text.try_cast(data_type)
    if data_type == DoubleType():
        # Modulo infinity preserves finite values and maps overflows such as 1e999 to NaN, without a second parse.
        value = F.nanvl(value % math.inf, F.lit(None))
    return F.when(text.rlike(_TYPE_PATTERNS[data_type]), value)
