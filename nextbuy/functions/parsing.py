"""Strict parsers for raw text. Malformed input yields null or false instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, from_json, get, lit, trim, when, xxhash64

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER = r"^-?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_json_object(line: Column) -> Column:
    """Return true if the line is exactly one complete JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is wrapped in an array and
    followed by a sentinel derived from its hash. The line is valid only if the sentinel parses as the second element.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(lit("["), line, lit(',{"seal":"'), sentinel, lit('"}]'))
    second_element = get(
        from_json(wrapped, "array<struct<seal: string>>", _STANDARD_JSON), 1
    )
    return line.rlike(r"^\s*\{") & second_element["seal"].eqNullSafe(sentinel)


def parse_json_object(line: Column, schema: str) -> Column:
    """Parse a JSON object with ``schema``, or return null for any other text. Missing or mistyped fields are null."""
    return when(is_json_object(line), from_json(line, schema, _STANDARD_JSON))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer consisting of digits and an optional minus sign."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a finite number with ``.`` as the decimal separator. Values like ``1.299,90`` or ``NaN`` yield null."""
    number = text.try_cast("double")
    return when(trim(text).rlike(_NUMBER) & (F.abs(number) < float("inf")), number)
