"""Calendar features that affect water demand: seasons, monsoon and festivals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc, year

from headworks.functions.encoding import first_match, map_values
from headworks.functions.numeric import as_column, flag

# Season names and months by season code, followed by the monsoon and major festival months.
SEASON_NAMES = {1: "Winter", 2: "Summer", 3: "Monsoon", 4: "Post-Monsoon"}
SEASON_MONTHS = {1: (12, 1, 2), 2: (3, 4, 5), 3: (6, 7, 8), 4: (9, 10, 11)}
SUMMER = 2
MONSOON_MONTHS = (6, 7, 8, 9)
FESTIVAL_MONTHS = (1, 3, 6, 7, 10, 11)


def season(month: Column | str) -> Column:
    """Return the season code for a month."""
    value = as_column(month)
    return first_match(
        (value.isin(*months), code) for code, months in SEASON_MONTHS.items()
    )


def season_name(code: Column | str) -> Column:
    return map_values(code, SEASON_NAMES)


def is_monsoon_month(month: Column | str) -> Column:
    return flag(as_column(month).isin(*MONSOON_MONTHS))


def is_festival_month(month: Column | str) -> Column:
    return flag(as_column(month).isin(*FESTIVAL_MONTHS))


def year_and_month(date: Column | str) -> dict[str, Column]:
    return {"year": year(date), "month": F.month(date)}


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def format_date(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``, regardless of the session time zone."""
    return as_column(date).cast("string")
