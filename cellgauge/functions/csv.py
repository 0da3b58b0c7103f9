"""Strict parsing of CSV lines.

Spark's CSV reader accepts malformed input that a load must reject: it closes unterminated quotes,
parses ``"1,2"`` as 12 and accepts ``2026`` as a date. These expressions return null instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DecimalType

# Field values treated as null, whether or not they are quoted.
NULL_TOKENS = ("", "NULL")

# Matches one field and its comma, anchored at the end of the previous match. A field is either
# quoted, with inner quotes doubled, or does not start with a quote. Possessive quantifiers keep
# matching time linear on any input.
FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; null if a quoted field is unclosed or followed by text."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        array_join(fields, ",") == line, transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def get_field(fields: Column, position: int) -> Column:
    """Return the field at a zero-based position, or null if it is missing or a null token."""
    field = get(fields, position)
    return when(~field.isin(*NULL_TOKENS), field)


def parse_strict_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_strict_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse plain decimal notation, rounding half away from zero; null on bad input or overflow."""
    return when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast(data_type))
