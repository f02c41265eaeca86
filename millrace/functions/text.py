"""Column expressions for parsing settings and metrics stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_yes(flag: Column) -> Column:
    """Return whether the flag is exactly 'Y'. The result is never null."""
    return flag.eqNullSafe("Y")


def is_one_of(value: Column, *allowed: str) -> Column:
    """Return whether the value is in ``allowed``. Null input gives false."""
    return F.coalesce(value.isin(*allowed), F.lit(False))


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression. Null input gives false."""
    return F.coalesce(text.rlike(rf"\A(?:{pattern})\z"), F.lit(False))


def comma_items(text: Column) -> Column:
    """Split a comma-separated string into an array, trimming spaces and dropping empty items."""
    return F.array_remove(F.split(F.trim(text), " *, *"), "")


def substring_after_last(text: Column, separator: str) -> Column:
    """Return the substring after the last separator, or the whole string if there is no separator."""
    return F.substring_index(text, separator, -1)


def substring_before_last(text: Column, separator: str) -> Column:
    """Return the substring before the last separator, or an empty string if there is no separator."""
    return F.left(
        text,
        F.length(text)
        - F.length(substring_after_last(text, separator))
        - len(separator),
    )


def as_count(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint. Return null for any other input."""
    return F.when(matches_fully(text, "[0-9]{1,18}"), text.try_cast("bigint"))
