"""Strict parsing of single-line CSV records.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files, so exports that have
different layouts or need validation are read as text and parsed with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_byte_order_mark(first_line: Column) -> Column:
    """Remove the byte order mark (BOM) from a file's first line, as Spark does when it reads the file directly."""
    return regexp_replace(first_line, r"\A\uFEFF", "")


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes. Return null for unclosed quotes or partially quoted fields."""
    quoted_split = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), quoted_split
    )


def field_value(raw: Column) -> Column:
    """Unquote and unescape a raw field. Return null if it is empty, whether quoted or not."""
    unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
    return (
        when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``; return null otherwise."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
