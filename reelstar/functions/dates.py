"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, written in full, as accepted in 'Month D, YYYY'.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LONG_DATE_PATTERN = r"^(" + "|".join(MONTH_NAMES) + r") [0-9]{1,2}, [0-9]{4}\z"


def parse_date(text: Column) -> Column:
    """Text to date, accepting only 'YYYY-MM-DD' and 'Month D, YYYY'.

    Surrounding spaces are removed first. Anything else, including impossible
    days such as 'February 30, 2021', gives null; nothing raises.
    """
    t = F.trim(text)
    iso = F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    long = F.when(t.rlike(LONG_DATE_PATTERN), F.try_to_date(t, "MMMM d, yyyy"))
    return F.coalesce(iso, long)


def year_gap(date_col: Column, year_col: Column) -> Column:
    """Calendar year of a date minus a year column; null if either is null."""
    return (F.year(date_col) - year_col).cast("int")


def month_of(date_col: Column) -> Column:
    """Month of the year, 1 to 12, or null."""
    return F.month(date_col).cast("int")
