"""Strict parsers for raw string columns. Invalid values become null.

Spark's casts are too lenient for financial data: they accept ``2021`` as a date and ``1e3`` or ``NaN``
as an amount. Each parser therefore validates the format first and uses the cast only to check the value.
Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fxtally.schemas import BIGINT, NUMBER

DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches the regex, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def is_blank(text: Column) -> Column:
    return F.trim(text) == ""


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring any suffix that starts with a space or ``T``."""
    starts_with_date = text.rlike(rf"\A *+{DAY_PATTERN}(?:[ T]|\z)")
    return F.when(starts_with_date, F.substring(F.ltrim(text), 1, 10).try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a plain decimal with up to twelve integer and six fractional digits, without precision loss."""
    return F.when(
        matches_pattern(text, r"[+-]?[0-9]{1,12}(?:\.[0-9]{1,6})?"),
        text.try_cast(NUMBER),
    )


def parse_integer(text: Column, data_type: DataType = BIGINT) -> Column:
    """Parse an optionally signed integer of ASCII digits that fits in ``data_type``."""
    return F.when(matches_pattern(text, r"[+-]?[0-9]++"), text.try_cast(data_type))


def normalise_name(name: Column) -> Column:
    """Lowercase and trim a name, collapsing repeated spaces."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))
