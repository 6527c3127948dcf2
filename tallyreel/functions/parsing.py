"""Strict parsing of strings to numbers. Malformed input becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, \s matches only ASCII whitespace and \z allows no trailing line separator.
BLANK_PATTERN = r"\A\s*\z"
INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
DECIMAL_PATTERN = r"\A\s*[+-]?[0-9]+(?:\.[0-9]+)?\s*\z"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return text.rlike(BLANK_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, ignoring surrounding whitespace."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional sign and fraction; reject exponents, ``NaN`` and infinities."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def strip_carriage_return(text: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
