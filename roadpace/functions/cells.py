"""Strict parsers for string columns. Malformed values become null instead of failing the job.

Spark's casts are too permissive for enforcement evidence: they accept ``2024`` as a timestamp and
``98d`` or ``NaN`` as a number. Each parser therefore validates the format before casting.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, current_timezone, lit, trim, when

from roadpace.functions.evaluation import built_once

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_UNSIGNED_INT_PATTERN = r"\d{1,18}"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


@built_once
def readable_time(cell: str) -> Column:
    """Parse an ISO date or datetime as a timestamp, defaulting to UTC in any session time zone."""
    text = trim(cell)
    # Parsing a time zone triples the cost of the cast, so only append one when needed.
    utc_suffix = when(current_timezone().isin("UTC", "Etc/UTC"), "").otherwise("Z")
    normalized = (
        when(
            _matches_fully(text, _DATE_PATTERN + _TIME_PATTERN),
            concat(text, utc_suffix),
        )
        .when(
            _matches_fully(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            text,
        )
        .when(_matches_fully(text, _DATE_PATTERN), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


@built_once
def readable_number(cell: str) -> Column:
    """Parse a finite decimal, with optional sign and exponent, as a double."""
    text = trim(cell)
    return when(
        _matches_fully(text, _DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


@built_once
def readable_counter(cell: str) -> Column:
    """Parse an unsigned integer of up to 18 digits, such as a batch id, as a long."""
    text = trim(cell)
    return when(_matches_fully(text, _UNSIGNED_INT_PATTERN), text.try_cast("long"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above every other number."""
    return when(F.abs(number) <= sys.float_info.max, number)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace is preserved."""
    return when(text != "", text)
