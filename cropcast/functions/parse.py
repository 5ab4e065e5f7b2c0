"""Parsing of text measures and dates; NaN handling; rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number once ',' is read as the decimal point.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An ISO calendar date as text.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Decimal-comma text to double; anything not a plain number is null."""
    text = F.replace(_col(c), F.lit(","), F.lit("."))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def parse_date(c) -> Column:
    """yyyy-MM-dd text naming a real calendar day, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def nan_to_null(c) -> Column:
    """NaN becomes null; other values pass."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_half_even(c, decimals: int) -> Column:
    """Scale, round half to even, unscale (the NumPy form)."""
    scale = float(10 ** decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
