"""Feature tables of the three panel grains, water balance and season summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.operators import features as ft
from cropcast.operators.panel import DAILY_COLUMNS, parse_water, rollup_monthly, rollup_season
from cropcast.operators.water import yearly_water_balance
from cropcast.plans import sql_common as q
from cropcast.plans.panels import build_daily
from cropcast.session import materialize
from cropcast.sources import read_raw

MONTHLY_COLUMNS = ("entity", "season", "season_start", "year", "month", "region", "soil",
                   "altitude", "tmax", "tmin", "tmean", "rh", "wind", "radiation", "rain", "ndvi",
                   "area_ha", "production_t", "yield_sc_ha")
SEASON_COLUMNS = tuple(c for c in MONTHLY_COLUMNS if c not in ("year", "month"))
ROLLING = ("rain_30", "rain_60", "rain_90", "gdd_30", "gdd_60", "gdd_90", "hot_30", "dry_30")
AGG_FEATURES = ("gdd", "vpd", "ndvi_x_radiation", "ndvi_sq", "tmean_sq", "temp_deviation_sq",
                "prev_rain_sum", "prev_ndvi")
DAILY_FEATURES = ("gdd", "vpd", *ROLLING, "ndvi_x_radiation", "ndvi_x_rain_90", "ndvi_x_gdd_90",
                  "ndvi_sq", "tmean_sq", "temp_deviation_sq", "prev_rain_sum", "prev_ndvi")
EXTENDED_FEATURES = ("gdd", "vpd", *ROLLING, "drought", "ndvi_x_radiation", "ndvi_x_rain_90",
                     "ndvi_x_gdd_90", "rain_x_gdd_90", "ndvi_sq", "tmean_sq", "temp_deviation_sq",
                     "prev_rain_mean", "prev_ndvi", "prev_year_reserve", "prev_year_rain")


def build_features_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = materialize(build_daily(spark, data_dir))
    return ft.features_daily(daily).select(*DAILY_COLUMNS, *DAILY_FEATURES)


def build_features_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = materialize(rollup_monthly(build_daily(spark, data_dir)))
    return ft.features_aggregated(panel).select(*MONTHLY_COLUMNS, *AGG_FEATURES)


def build_features_season(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = materialize(rollup_season(build_daily(spark, data_dir)))
    return ft.features_aggregated(panel).select(*SEASON_COLUMNS, *AGG_FEATURES)


def features_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel with degree days, VPD, season-bounded rolling sums and
    stress counts, interactions, squares and previous-season values."""
    return build_features_daily(spark, data_dir)


def features_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly panel with indices, interactions, squares and previous season."""
    return build_features_monthly(spark, data_dir)


def features_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season panel with indices, interactions, squares and previous season."""
    return build_features_season(spark, data_dir)


def water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rain minus crop ET per site, clipped to soil capacity."""
    return yearly_water_balance(parse_water(read_raw(spark, data_dir, "water_daily")))


def build_features_extended(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    daily = build_daily(spark, data_dir)
    balance = water_balance(spark, data_dir)
    if grain == "daily":
        panel, lead = daily, DAILY_COLUMNS
    elif grain == "monthly":
        panel, lead = rollup_monthly(daily), MONTHLY_COLUMNS
    else:
        panel, lead = rollup_season(daily), SEASON_COLUMNS
    return ft.features_extended(materialize(panel), balance, grain).select(*lead, *EXTENDED_FEATURES)


def features_extended_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory daily features: rolling sums across seasons, stress and
    drought flags, interactions, previous-season means, last year's water."""
    return build_features_extended(spark, data_dir, "daily")


def features_extended_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory monthly features (rows counted across seasons)."""
    return build_features_extended(spark, data_dir, "monthly")


def features_extended_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory season features (windows over earlier seasons)."""
    return build_features_extended(spark, data_dir, "season")


def season_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season rain total and mean NDVI beside the previous available season's."""
    return ft.season_lags(rollup_season(build_daily(spark, data_dir)))


def season_stress_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, hot and dry days, degree days, VPD and rain per site and season."""
    return ft.season_stress(build_daily(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

_TIE = "tmin, tmean, rh, wind, radiation, ndvi, soil, altitude, region, area_ha, production_t, yield_sc_ha"


def _nf(cols: str) -> str:
    return ", ".join(f"{c.strip()} NULLS FIRST" for c in cols.split(","))


def _prev_cte(source: str, rain_fn: str, name: str) -> str:
    return f"""
prev AS (SELECT entity, season_start,
                CAST(lag(r) OVER (PARTITION BY entity ORDER BY season_start) AS DOUBLE) AS {name},
                CAST(lag(n) OVER (PARTITION BY entity ORDER BY season_start) AS DOUBLE) AS prev_ndvi
         FROM (SELECT entity, season_start, {rain_fn}(rain) AS r, avg(ndvi) AS n
               FROM {source} GROUP BY 1, 2) s)"""


_PRODUCTS = """ndvi * radiation AS ndvi_x_radiation"""
_SQUARES = """ndvi * ndvi AS ndvi_sq, tmean * tmean AS tmean_sq,
  (tmean - 24.0) * (tmean - 24.0) AS temp_deviation_sq"""


def _bounded(col: str, n: int, win: str, min_rows: int) -> str:
    return (f"CASE WHEN count(*) OVER {win} >= {min_rows} "
            f"THEN CAST(sum(CAST({col} AS DECIMAL(30, 10))) OVER {win} AS DOUBLE) END")


_DAILY_COLS = ", ".join(f"f.{c}" for c in DAILY_COLUMNS)

FEATURES_DAILY_SQL = q.with_ctes(q.PREPARED_CTES, q.daily_cte(), f"""
f AS (SELECT entity, obs_date, season, season_start, year, month, soil, altitude,
             coalesce(tmax, tmean) AS tmax, tmin, tmean, rh, wind, radiation,
             coalesce(rain, 0.0) AS rain, ndvi, region, area_ha, production_t, yield_sc_ha,
             coalesce({q.gdd_sql()}, 0.0) AS gdd, {q.vpd_sql()} AS vpd
      FROM panel_daily),
r AS (SELECT *,
        {_bounded('rain', 30, 'w30', 15)} AS rain_30, {_bounded('rain', 60, 'w60', 30)} AS rain_60,
        {_bounded('rain', 90, 'w90', 45)} AS rain_90, {_bounded('gdd', 30, 'w30', 15)} AS gdd_30,
        {_bounded('gdd', 60, 'w60', 30)} AS gdd_60, {_bounded('gdd', 90, 'w90', 45)} AS gdd_90,
        {_bounded('CASE WHEN tmax > 34 THEN 1 ELSE 0 END', 30, 'w30', 15)} AS hot_30,
        {_bounded('CASE WHEN rain < 1 OR rain IS NULL THEN 1 ELSE 0 END', 30, 'w30', 15)} AS dry_30
      FROM f
      WINDOW w30 AS (PARTITION BY entity, season ORDER BY {_nf('obs_date, rain, tmax, ' + _TIE)}
                     ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
             w60 AS (PARTITION BY entity, season ORDER BY {_nf('obs_date, rain, tmax, ' + _TIE)}
                     ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
             w90 AS (PARTITION BY entity, season ORDER BY {_nf('obs_date, rain, tmax, ' + _TIE)}
                     ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)),
{_prev_cte('f', 'sum', 'prev_rain_sum')}
""", body=f"""
SELECT {_DAILY_COLS.replace('f.', 'r.')}, r.gdd, r.vpd, rain_30, rain_60, rain_90, gdd_30, gdd_60,
       gdd_90, hot_30, dry_30, ndvi * radiation AS ndvi_x_radiation,
       ndvi * rain_90 AS ndvi_x_rain_90, ndvi * gdd_90 AS ndvi_x_gdd_90, {_SQUARES},
       p.prev_rain_sum, p.prev_ndvi
FROM r LEFT JOIN prev p ON p.entity = r.entity AND p.season_start = r.season_start
""")


def _agg_features_sql(keys: str, cols: tuple[str, ...]) -> str:
    sel = ", ".join(f"a.{c}" for c in cols)
    return q.with_ctes(q.PREPARED_CTES, q.daily_cte(), f"a AS ({q.rollup_select(keys)})",
                       _prev_cte("a", "sum", "prev_rain_sum"), body=f"""
SELECT {sel}, {q.gdd_sql('a.tmax', 'a.tmin')} AS gdd, {q.vpd_sql('a.tmean', 'a.rh')} AS vpd,
       ndvi * radiation AS ndvi_x_radiation, {_SQUARES}, p.prev_rain_sum, p.prev_ndvi
FROM a LEFT JOIN prev p ON p.entity = a.entity AND p.season_start = a.season_start
""")


FEATURES_MONTHLY_SQL = _agg_features_sql(q.MONTHLY_KEYS, MONTHLY_COLUMNS)
FEATURES_SEASON_SQL = _agg_features_sql(q.SEASON_KEYS, SEASON_COLUMNS)

WATER_CTES = f"""
water_records AS (
  SELECT site_key, obs_date, CAST(year(obs_date) AS INTEGER) AS year, rain, eto,
         coalesce(eto, 0.0) * 0.8 AS etc
  FROM (SELECT lower({q.strip_sql('entity')}) AS site_key, {q.date_sql('obs_date')} AS obs_date,
               {q.decimal_sql('rain_text')} AS rain, {q.decimal_sql('eto_text')} AS eto
        FROM water_daily) w WHERE obs_date IS NOT NULL),
water_balance AS (
  SELECT site_key, year, {q.season_label_sql('year')} AS season, rain, etc, surplus,
         CASE WHEN surplus < 0 THEN 0.0 WHEN surplus > 780.0 THEN 780.0 ELSE surplus END AS reserve,
         lag(CASE WHEN surplus < 0 THEN 0.0 WHEN surplus > 780.0 THEN 780.0 ELSE surplus END)
           OVER (PARTITION BY site_key ORDER BY year) AS prev_year_reserve,
         lag(rain) OVER (PARTITION BY site_key ORDER BY year) AS prev_year_rain
  FROM (SELECT site_key, year, coalesce(sum(rain), 0.0) AS rain, coalesce(sum(etc), 0.0) AS etc,
               coalesce(sum(rain), 0.0) - coalesce(sum(etc), 0.0) AS surplus
        FROM water_records GROUP BY 1, 2) y)
"""

WATER_BALANCE_SQL = q.with_ctes(WATER_CTES, body="SELECT * FROM water_balance")


def _extended_sql(source_cte: str, cols: tuple[str, ...], order: str) -> str:
    sel = ", ".join(f"r.{c}" for c in cols)

    def s(col, n):
        return (f"CAST(sum(CAST({col} AS DECIMAL(30, 10))) OVER (PARTITION BY entity ORDER BY {_nf(order)} "
                f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS DOUBLE)")
    return q.with_ctes(q.PREPARED_CTES, q.daily_cte(), WATER_CTES, source_cte, f"""
g AS (SELECT *, {q.gdd_sql()} AS gdd, {q.vpd_sql()} AS vpd FROM src),
r AS (SELECT *, {s('rain', 30)} AS rain_30, {s('rain', 60)} AS rain_60, {s('rain', 90)} AS rain_90,
             {s('gdd', 30)} AS gdd_30, {s('gdd', 60)} AS gdd_60, {s('gdd', 90)} AS gdd_90,
             {s('CASE WHEN tmax > 34 THEN 1 ELSE 0 END', 30)} AS hot_30,
             {s('CASE WHEN rain < 1 THEN 1 ELSE 0 END', 30)} AS dry_30
      FROM g),
{_prev_cte('g', 'avg', 'prev_rain_mean')}
""", body=f"""
SELECT {sel}, r.gdd, r.vpd, rain_30, rain_60, rain_90, gdd_30, gdd_60, gdd_90, hot_30, dry_30,
       CASE WHEN rain_60 < 150 THEN 1 ELSE 0 END AS drought,
       ndvi * radiation AS ndvi_x_radiation, ndvi * rain_90 AS ndvi_x_rain_90,
       ndvi * gdd_90 AS ndvi_x_gdd_90, rain_90 * gdd_90 AS rain_x_gdd_90, {_SQUARES},
       p.prev_rain_mean, p.prev_ndvi, wb.prev_year_reserve, wb.prev_year_rain
FROM r LEFT JOIN prev p ON p.entity = r.entity AND p.season_start = r.season_start
LEFT JOIN water_balance wb ON wb.site_key = lower({q.strip_sql('r.entity')}) AND wb.season = r.season
""")


FEATURES_EXTENDED_DAILY_SQL = _extended_sql(
    "src AS (SELECT * FROM panel_daily)", DAILY_COLUMNS,
    "season_start, obs_date, rain, tmax, " + _TIE)
FEATURES_EXTENDED_MONTHLY_SQL = _extended_sql(
    f"src AS ({q.rollup_select(q.MONTHLY_KEYS)})", MONTHLY_COLUMNS,
    "season_start, year, month, region, soil, tmin, tmean, rh, wind, radiation, ndvi, altitude, "
    "area_ha, production_t, yield_sc_ha")
FEATURES_EXTENDED_SEASON_SQL = _extended_sql(
    f"src AS ({q.rollup_select(q.SEASON_KEYS)})", SEASON_COLUMNS,
    "season_start, region, soil, tmin, tmean, rh, wind, radiation, ndvi, altitude, "
    "area_ha, production_t, yield_sc_ha")

SEASON_LAGS_SQL = q.with_ctes(q.PREPARED_CTES, q.daily_cte(), f"a AS ({q.rollup_select(q.SEASON_KEYS)})",
                              body="""
SELECT entity, season, season_start, rain_total, ndvi_mean,
       lag(season) OVER w AS prev_season, lag(rain_total) OVER w AS prev_rain_total,
       lag(ndvi_mean) OVER w AS prev_ndvi_mean,
       CAST(season_start - lag(season_start) OVER w AS INTEGER) AS gap
FROM (SELECT entity, season, season_start, CAST(sum(rain) AS DOUBLE) AS rain_total,
             CAST(avg(ndvi) AS DOUBLE) AS ndvi_mean FROM a GROUP BY 1, 2, 3) s
WINDOW w AS (PARTITION BY entity ORDER BY season_start)
""")

SEASON_STRESS_COUNTS_SQL = q.with_ctes(q.PREPARED_CTES, q.daily_cte(), body=f"""
SELECT entity, season, season_start, count(*) AS days,
       count(*) FILTER (WHERE tmax > 34) AS hot_days,
       count(*) FILTER (WHERE rain < 1 OR rain IS NULL) AS dry_days,
       coalesce(sum(coalesce({q.gdd_sql()}, 0.0)), 0.0) AS gdd_total,
       avg({q.vpd_sql()}) AS vpd_mean, coalesce(sum(rain), 0.0) AS rain_total
FROM panel_daily GROUP BY entity, season, season_start
""")
