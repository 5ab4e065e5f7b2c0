"""Growing-season arithmetic. A season runs September to August and is
labelled by the last two digits of both years, e.g. '99/00'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cropcast.config import DOMAIN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_start_of_date(c, start_month: int = DOMAIN.season_start_month) -> Column:
    """Start year of the season holding a date."""
    d = _col(c)
    return (F.year(d) - F.when(F.month(d) < start_month, 1).otherwise(0)).cast("int")


def season_label(start_year) -> Column:
    """'YY/YY' label of the season starting in a year."""
    y = _col(start_year)
    # Padding is several times cheaper than a format string, and tables are labelled row by row.
    first, last = (F.lpad(F.pmod(x, F.lit(100)).cast("string"), 2, "0") for x in (y, y + 1))
    return F.concat(first, F.lit("/"), last)


def season_of_year(c) -> Column:
    """Label of the season that starts in calendar year c."""
    return season_label(c)


def season_start_of_label(c, pivot: int = DOMAIN.century_pivot) -> Column:
    """Start year of a 'YY/YY' label; two-digit years >= pivot are 19xx."""
    yy = F.substring(_col(c), 1, 2).try_cast("int")
    return F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000).cast("int")
