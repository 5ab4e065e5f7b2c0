"""Agronomic indices as Column expressions. Clipping keeps nulls null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cropcast.config import DOMAIN
from cropcast.functions.parse import round_half_even


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor0(x: Column) -> Column:
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def gdd(tmax="tmax", tmin="tmin", base: float = DOMAIN.gdd_base) -> Column:
    """Growing degree days: mean temperature above base, floored at 0."""
    return _floor0((_col(tmax) + _col(tmin)) / 2 - base)


def vpd(temp="tmean", rh="rh", clip: bool = True) -> Column:
    """Vapour pressure deficit (kPa) from Tetens' saturation pressure."""
    t = _col(temp)
    es = F.lit(0.6108) * F.exp(F.lit(17.27) * t / (t + F.lit(237.3)))
    v = es * (F.lit(1.0) - _col(rh) / 100)
    return _floor0(v) if clip else v


def hot_flag(tmax="tmax", limit: float = DOMAIN.hot_tmax) -> Column:
    """1 on a heat-stress day, 0 otherwise (null counts as 0)."""
    return F.when(_col(tmax) > limit, 1).otherwise(0)


def dry_flag(rain="rain", limit: float = DOMAIN.dry_rain, null_is_dry: bool = True) -> Column:
    """1 on a dry day. A null rain is dry only when null_is_dry."""
    r = _col(rain)
    cond = (r < limit) | r.isNull() if null_is_dry else (r < limit)
    return F.when(cond, 1).otherwise(0)


def crop_et(eto="eto", kc: float = DOMAIN.kc) -> Column:
    """Crop evapotranspiration; a missing reference ET counts as 0."""
    return F.coalesce(_col(eto), F.lit(0.0)) * F.lit(kc)


def water_reserve(surplus="surplus", cap: float = DOMAIN.reserve_cap) -> Column:
    """Surplus clipped to the soil capacity [0, cap]."""
    s = _col(surplus)
    return F.when(s < 0, F.lit(0.0)).when(s > cap, F.lit(float(cap))).otherwise(s)


def yield_per_area(production="production_t", area="area_ha", decimals: int = 2) -> Column:
    """Bags per hectare, production * (1000/60) / area, rounded half-even."""
    y = F.try_divide(_col(production) * F.lit(1000.0 / DOMAIN.bag_kg), _col(area))
    return round_half_even(y, decimals)


def yield_per_area_unrounded(production="production_t", area="area_ha") -> Column:
    """Bags per hectare, production * 1000 / 60 / area, unrounded."""
    return F.try_divide(_col(production) * F.lit(1000.0) / F.lit(DOMAIN.bag_kg), _col(area))


def yield_to_tonnes(y, area="area_ha") -> Column:
    """Bags per hectare back to tonnes of production."""
    return _col(y) * _col(area) * F.lit(DOMAIN.bag_kg) / F.lit(1000.0)
