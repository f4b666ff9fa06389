"""Strict parsing of JSON strings."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    repeat,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_json_digits(text: Column | str, key: str) -> Column:
    """Extract a top-level number or string field if it is all ASCII digits and ``text`` is exactly one JSON object."""
    # Spark's parser ignores trailing content after the first value. To detect it, parse the text as the first of
    # exactly two array elements. The second holds a sentinel as long as the whole input, so the input cannot forge it.
    sentinel = repeat(lit("x"), octet_length(text))
    # The parser would normalize -0 to 0.
    sanitized = regexp_replace(text, r"-0(?![0-9])", "-1")
    wrapped = concat(
        lit("["), sanitized, lit(f',{{{json.dumps(key)}:"'), sentinel, lit('"}]')
    )
    field_values = from_json(
        wrapped, ArrayType(StructType().add(key, StringType())), _STRICT_JSON_OPTIONS
    )[key]

    def extract_if_valid(values: Column) -> Column:
        value = get(values, 0)
        return when((get(values, 1) == sentinel) & value.rlike(r"\A[0-9]+\z"), value)

    # Wrap the parsed value in a single-element array so it is evaluated once but can be referenced twice.
    return transform(array(field_values), extract_if_valid)[0]
