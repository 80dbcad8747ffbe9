"""Parse raw strings into typed values. Malformed input returns null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import collection_literal
from tillworks.schema import TIMESTAMP_TYPE

# Strings that represent null in a CSV export when they match the entire field.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Validate the format first: Spark's casts trim whitespace and accept partial dates and words such as "Infinity".
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def null_if_missing(text: Column, marks: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values that exactly match one of ``marks`` with null. Values are not trimmed first."""
    return F.when(
        ~F.array_contains(collection_literal(marks, "array<string>"), text), text
    )


def parse_time(text: Column, fractions: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) as a timezone-naive timestamp.

    Set ``fractions`` to accept fractional seconds, which may appear in exports of typed tables but never in feeds.
    """
    fraction = r"(?:\.[0-9]{1,6})?" if fractions else ""
    return _null_unless_matches(
        text, f"{_DATE_PATTERN}(?: {_TIME_PATTERN}{fraction})?"
    ).try_cast(TIMESTAMP_TYPE)


def parse_count(text: Column) -> Column:
    """Parse a decimal number as a 32-bit integer, rounding half to even and ignoring surrounding whitespace."""
    numeric_text = F.regexp_extract(text, rf"\A\s*+({_NUMBER_PATTERN})\s*+\z", 1)
    number = numeric_text.try_cast("double")
    # A double cannot distinguish 2.5 from 2.5000000000000001, so round apparent ties as decimals.
    decimal_rounded = F.bround(numeric_text.try_cast("decimal(38,28)")).cast("double")
    return (
        F.when(F.abs(number % 1) == 0.5, decimal_rounded)
        .otherwise(F.rint(number))
        .try_cast("int")
    )


def parse_as(text: Column, data_type: str, fractions: bool = False) -> Column:
    """Parse ``text`` as the given Spark string, timestamp, integer or fractional type."""
    if data_type == "string":
        return text
    if data_type == TIMESTAMP_TYPE:
        return parse_time(text, fractions)
    return _null_unless_matches(
        text, _INTEGER_PATTERN if data_type.endswith("int") else _NUMBER_PATTERN
    ).try_cast(data_type)
