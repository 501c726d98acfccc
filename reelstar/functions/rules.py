"""Validity rules of the title attributes."""

from __future__ import annotations

from pyspark.sql import Column

VALID_TYPES = ["Movie", "TV Show"]

# The twelve valid rating codes, exact and case-sensitive.
VALID_RATINGS = ["TV-Y", "TV-Y7", "TV-G", "TV-PG", "TV-14", "TV-MA",
                 "G", "PG", "PG-13", "R", "NC-17", "UR"]

# A valid duration: ASCII digits, optionally ' min', ' Season' or ' Seasons'.
# `\z` (not `$`) so a trailing line break does not pass.
DURATION_PATTERN = r"^[0-9]+( min| Seasons?)?\z"


def valid_duration(col: Column) -> Column:
    """True for a well-formed duration, null for a null one."""
    return col.rlike(DURATION_PATTERN)


def valid_rating(col: Column) -> Column:
    """True for one of the twelve codes, null for a null one."""
    return col.isin(VALID_RATINGS)
