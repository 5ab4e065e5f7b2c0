"""Column expressions shared by the jobs."""

from cropcast.functions.agronomy import (
    crop_et, dry_flag, gdd, hot_flag, vpd, water_reserve, yield_per_area,
    yield_per_area_unrounded, yield_to_tonnes,
)
from cropcast.functions.parse import (
    nan_to_null, parse_date, parse_decimal, round_half_even,
)
from cropcast.functions.seasons import (
    season_label, season_of_year, season_start_of_date, season_start_of_label,
)
from cropcast.functions.text import (
    WHITESPACE_CLASS, recover_site_name, site_key, strip_ws,
)

__all__ = [
    "WHITESPACE_CLASS", "crop_et", "dry_flag", "gdd", "hot_flag", "nan_to_null",
    "parse_date", "parse_decimal", "recover_site_name", "round_half_even",
    "season_label", "season_of_year", "season_start_of_date",
    "season_start_of_label", "site_key", "strip_ws", "vpd", "water_reserve",
    "yield_per_area", "yield_per_area_unrounded", "yield_to_tonnes",
]
