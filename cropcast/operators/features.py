"""Agronomic feature sets of the panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.config import DOMAIN
from cropcast.functions import dry_flag, gdd, hot_flag, site_key, vpd
from cropcast.operators.windows import previous_season, rolling_sums

DAILY_ORDER = ("obs_date", "rain", "tmax")
MONTHLY_ORDER = ("year", "month", "region", "soil")
SEASON_ORDER = ("region", "soil")
# Extra sort keys that make the order total when panel rows tie.
TIE_BREAK = ("tmin", "tmean", "rh", "wind", "radiation", "ndvi", "soil", "altitude",
             "region", "area_ha", "production_t", "yield_sc_ha")


def daily_order(df: DataFrame, lead: Sequence[str] = DAILY_ORDER) -> list[str]:
    return list(lead) + [c for c in TIE_BREAK if c in df.columns and c not in lead]


def panel_order(df: DataFrame, grain: str) -> list[str]:
    """Order of a site's panel rows over all seasons."""
    lead = {"daily": DAILY_ORDER, "monthly": MONTHLY_ORDER, "season": SEASON_ORDER}[grain]
    return ["season_start", *daily_order(df, lead)]


def add_indices(df: DataFrame) -> DataFrame:
    """Degree days and vapour pressure deficit from tmax, tmin, tmean, rh."""
    return df.withColumns({"gdd": gdd("tmax", "tmin"), "vpd": vpd("tmean", "rh")})


def add_products(df: DataFrame, opt: float = DOMAIN.optimum_tmean, rolling: bool = False,
                 rain_gdd: bool = False) -> DataFrame:
    cols = {"ndvi_x_radiation": F.col("ndvi") * F.col("radiation")}
    if rolling:
        cols["ndvi_x_rain_90"] = F.col("ndvi") * F.col("rain_90")
        cols["ndvi_x_gdd_90"] = F.col("ndvi") * F.col("gdd_90")
    if rain_gdd:
        cols["rain_x_gdd_90"] = F.col("rain_90") * F.col("gdd_90")
    cols["ndvi_sq"] = F.col("ndvi") * F.col("ndvi")
    cols["tmean_sq"] = F.col("tmean") * F.col("tmean")
    cols["temp_deviation_sq"] = (F.col("tmean") - opt) * (F.col("tmean") - opt)
    return df.withColumns(cols)


def attach_previous(df: DataFrame, rain: str = "sum", rain_name: str = "prev_rain_sum") -> DataFrame:
    """Join the previous available season's rain (total or mean) and mean NDVI."""
    rain_agg = F.sum("rain") if rain == "sum" else F.avg("rain")
    prev = previous_season(df, aggs={"r": rain_agg, "n": F.avg("ndvi")})
    prev = prev.select("entity", "season_start", F.col("prev_r").cast("double").alias(rain_name),
                       F.col("prev_n").cast("double").alias("prev_ndvi"))
    return df.join(prev, ["entity", "season_start"], "left")


def features_daily(daily: DataFrame) -> DataFrame:
    """Season-bounded daily features, filling nulls as the model expects."""
    df = add_indices(daily)
    df = df.withColumns({
        "rain": F.coalesce("rain", F.lit(0.0)),
        "gdd": F.coalesce("gdd", F.lit(0.0)),
        "tmax": F.coalesce("tmax", "tmean"),
    })
    sums = {}
    for n in DOMAIN.window_sizes:
        sums[f"rain_{n}"] = (F.col("rain"), n, n // 2)
    for n in DOMAIN.window_sizes:
        sums[f"gdd_{n}"] = (F.col("gdd"), n, n // 2)
    s = DOMAIN.stress_window
    sums["hot_30"] = (hot_flag("tmax"), s, s // 2)
    sums["dry_30"] = (dry_flag("rain"), s, s // 2)
    df = rolling_sums(df, ["entity", "season"], daily_order(df), sums)
    df = add_products(df, rolling=True)
    return attach_previous(df)


def features_aggregated(panel: DataFrame) -> DataFrame:
    """Monthly or season features: indices, products and previous season."""
    return attach_previous(add_products(add_indices(panel)))


def attach_water(df: DataFrame, balance: DataFrame) -> DataFrame:
    """Last year's reserve and rain, matched on the lower-cased site name and season."""
    w = balance.select(F.col("site_key").alias("_key"), F.col("season").alias("_season"),
                       "prev_year_reserve", "prev_year_rain")
    keyed = df.withColumn("_key", site_key("entity"))
    out = keyed.join(w, (keyed["_key"] == w["_key"]) & (keyed["season"] == w["_season"]), "left")
    return out.drop("_key", "_season")


def features_extended(panel: DataFrame, balance: DataFrame, grain: str) -> DataFrame:
    """Exploratory features: rolling sums across seasons, stress counts,
    drought flag, interactions, previous-season means, last year's water."""
    df = add_indices(panel)
    sums = {f"rain_{n}": (F.col("rain"), n, 1) for n in DOMAIN.window_sizes}
    sums |= {f"gdd_{n}": (F.col("gdd"), n, 1) for n in DOMAIN.window_sizes}
    s = DOMAIN.stress_window
    sums["hot_30"] = (hot_flag("tmax"), s, 1)
    sums["dry_30"] = (dry_flag("rain", null_is_dry=False), s, 1)
    df = rolling_sums(df, ["entity"], panel_order(df, grain), sums)
    df = df.withColumn("drought", F.when(F.col("rain_60") < DOMAIN.drought_rain_60, 1).otherwise(0))
    df = add_products(df, rolling=True, rain_gdd=True)
    df = attach_previous(df, rain="mean", rain_name="prev_rain_mean")
    return attach_water(df, balance)


def season_stress(daily: DataFrame) -> DataFrame:
    """Per site and season: days, hot and dry days, degree days, VPD, rain."""
    g = gdd("tmax", "tmin")
    return daily.groupBy("entity", "season", "season_start").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("tmax") > DOMAIN.hot_tmax, 1)).alias("hot_days"),
        F.count(F.when((F.col("rain") < DOMAIN.dry_rain) | F.col("rain").isNull(), 1)).alias("dry_days"),
        F.coalesce(F.sum(F.coalesce(g, F.lit(0.0))), F.lit(0.0)).alias("gdd_total"),
        F.avg(vpd("tmean", "rh")).alias("vpd_mean"),
        F.coalesce(F.sum("rain"), F.lit(0.0)).alias("rain_total"),
    )


def season_lags(season_panel: DataFrame) -> DataFrame:
    """Season rain total and mean NDVI beside those of the previous available season."""
    prev = previous_season(season_panel, aggs={"rain_total": F.sum("rain"), "ndvi_mean": F.avg("ndvi")},
                           label="season")
    return prev.select(
        "entity", "season", "season_start",
        F.col("rain_total").cast("double").alias("rain_total"),
        F.col("ndvi_mean").cast("double").alias("ndvi_mean"),
        "prev_season",
        F.col("prev_rain_total").cast("double").alias("prev_rain_total"),
        F.col("prev_ndvi_mean").cast("double").alias("prev_ndvi_mean"),
        (F.col("season_start") - F.col("prev_season_start")).cast("int").alias("gap"),
    )
