"""Strict parsing of numbers and timestamps from strings.

Spark's casts are more permissive than the file format: they accept ``1d``, ``0x1p3`` and ``inf``
as numbers and a bare date as a timestamp. Here such values are invalid and parse to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalsieve.functions.numbers import is_finite

NUMBER_PATTERN = (
    r"\A *+([+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?|NaN|-?Infinity) *+\z"
)

# For lines containing only these characters, Spark's cast accepts exactly what NUMBER_PATTERN does.
# Java matches an enumerated character class faster than one containing a range.
NUMERIC_LINE_PATTERN = r"\A[0123456789eE+., -]*\z"

LOCAL_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def number(text: Column) -> Column:
    """Parse an ASCII decimal, ``NaN``, ``Infinity`` or ``-Infinity`` as a double; null if invalid."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_finite_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double; null if invalid."""
    return F.when(is_finite(text.try_cast("double")), number(text))


def field_count(line: Column) -> Column:
    """Count the comma-separated fields, including empty ones."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def split_fields(line: Column, width: int) -> Column:
    """Split off the first ``width`` fields, leaving any remainder in one extra element."""
    return F.split(line, ",", width + 1)


def parse_numeric_fields(line: Column, width: int) -> Column:
    """Parse each field from ``split_fields`` using the rules of ``number``.

    Lines containing only numeric characters need a single regex match instead of one per field.
    """
    fields = split_fields(line, width)
    return F.when(
        line.rlike(NUMERIC_LINE_PATTERN), fields.try_cast("array<double>")
    ).otherwise(F.transform(fields, number))


def is_local_time(text: Column) -> Column:
    """Check whether the text is a valid timestamp in ``yyyy-MM-ddTHH:mm:ss`` format."""
    return (
        text.rlike(LOCAL_TIME_PATTERN)
        & F.substring(text, 1, 10).try_cast("date").isNotNull()
    )
