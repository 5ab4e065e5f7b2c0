"""DuckDB SQL building blocks for the reference queries that check the jobs.

The raw tables are views under their own names. Every expression mirrors a
Column expression in cropcast.functions.
"""

from cropcast.functions.parse import ISO_DATE
from cropcast.functions.text import LAYER_NAME_PATTERN, WHITESPACE_CLASS

_WS = WHITESPACE_CLASS


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def date_sql(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '{ISO_DATE}') "
            f"THEN try_cast({x} AS DATE) END")


def decimal_sql(x: str) -> str:
    t = f"replace({x}, ',', '.')"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN CAST({t} AS DOUBLE) END")


def nan_null_sql(x: str) -> str:
    # isfinite rather than isnan: DuckDB can fold isnan away using Parquet
    # statistics that do not record NaN.
    return f"CASE WHEN NOT isfinite({x}) AND NOT isinf({x}) THEN NULL ELSE {x} END"


def round_sql(x: str, d: int) -> str:
    s = float(10 ** d)
    return f"(round_even(({x}) * {s}, 0) / {s})"


def season_start_sql(d: str) -> str:
    return f"CAST(year({d}) - CASE WHEN month({d}) < 9 THEN 1 ELSE 0 END AS INTEGER)"


def season_label_sql(s: str) -> str:
    return f"printf('%02d/%02d', ({s}) % 100, (({s}) + 1) % 100)"


def label_start_sql(label: str) -> str:
    yy = f"try_cast(substring({label}, 1, 2) AS INTEGER)"
    return f"CAST(CASE WHEN {yy} >= 70 THEN {yy} + 1900 ELSE {yy} + 2000 END AS INTEGER)"


def recover_name_sql(x: str) -> str:
    found = f"regexp_extract({x}, '{LAYER_NAME_PATTERN}', 1)"
    return strip_sql(f"replace(CASE WHEN {found} = '' THEN {x} ELSE {found} END, '_', ' ')")


def gdd_sql(tmax: str = "tmax", tmin: str = "tmin") -> str:
    x = f"(({tmax} + {tmin}) / 2 - 10.0)"
    return f"CASE WHEN {x} < 0 THEN 0.0 ELSE {x} END"


def vpd_sql(t: str = "tmean", rh: str = "rh") -> str:
    v = f"(0.6108 * exp(17.27 * {t} / ({t} + 237.3)) * (1.0 - {rh} / 100))"
    return f"CASE WHEN {v} < 0 THEN 0.0 ELSE {v} END"


# Cleaned inputs shared by every panel query.
PREPARED_CTES = f"""
sites AS (SELECT entity FROM study_sites WHERE entity IS NOT NULL),
ndvi_prepared AS (
  SELECT obs_date, ndvi, entity FROM (
    SELECT obs_date, {round_sql(nan_null_sql('ndvi'), 4)} AS ndvi,
           {recover_name_sql('entity_raw')} AS entity
    FROM ndvi_readings) n
  WHERE entity IN (SELECT entity FROM sites)),
yield_prepared AS (
  SELECT entity, season, region, area_ha, production_t,
         {round_sql('production_t * (1000.0 / 60.0) / area_ha', 2)} AS yield_sc_ha
  FROM (SELECT {strip_sql('entity')} AS entity, season, region, area_ha,
               {decimal_sql('production_text')} AS production_t
        FROM harvest_reports) h
  WHERE production_t IS NOT NULL AND area_ha IS NOT NULL AND area_ha > 0),
weather_prepared AS (
  SELECT entity, obs_date, soil, altitude, tmax, tmin, tmean, rh, wind, radiation, rain, received_at
  FROM (SELECT entity, {date_sql('obs_date')} AS obs_date, soil,
               {nan_null_sql('altitude')} AS altitude, {nan_null_sql('tmax')} AS tmax,
               {nan_null_sql('tmin')} AS tmin, {nan_null_sql('tmean')} AS tmean,
               {nan_null_sql('rh')} AS rh, {nan_null_sql('wind')} AS wind,
               {nan_null_sql('radiation')} AS radiation, {nan_null_sql('rain')} AS rain,
               received_at
        FROM weather_daily) w
  WHERE obs_date IS NOT NULL AND month(obs_date) IN (9, 10, 11, 12, 1, 2, 3)),
ndvi_monthly AS (
  SELECT entity, {season_label_sql('ss')} AS season, ss AS season_start, y AS year, m AS month,
         avg(ndvi) AS ndvi
  FROM (SELECT entity, ndvi, d, {season_start_sql('d')} AS ss, year(d) AS y, month(d) AS m
        FROM (SELECT entity, ndvi, {date_sql('obs_date')} AS d FROM ndvi_prepared) x
        WHERE d IS NOT NULL) z
  GROUP BY entity, ss, y, m)
"""


def daily_cte(strip_names: bool = True, source: str = "weather_prepared") -> str:
    ent = strip_sql("w.entity") if strip_names else "w.entity"
    return f"""
weather_sited AS (
  SELECT * FROM (SELECT {ent} AS entity, w.obs_date, w.soil, w.altitude, w.tmax, w.tmin, w.tmean,
                        w.rh, w.wind, w.radiation, w.rain FROM {source} w) s
  WHERE entity IN (SELECT entity FROM sites)),
panel_daily AS (
  SELECT w.entity, w.obs_date, {season_label_sql(season_start_sql('w.obs_date'))} AS season,
         {season_start_sql('w.obs_date')} AS season_start,
         CAST(year(w.obs_date) AS INTEGER) AS year, CAST(month(w.obs_date) AS INTEGER) AS month,
         w.soil, w.altitude, w.tmax, w.tmin, w.tmean, w.rh, w.wind, w.radiation, w.rain,
         n.ndvi, h.region, h.area_ha, h.production_t, h.yield_sc_ha
  FROM weather_sited w
  JOIN ndvi_monthly n ON n.entity = w.entity AND n.year = year(w.obs_date)
                      AND n.month = month(w.obs_date)
  JOIN (SELECT * FROM yield_prepared WHERE entity IN (SELECT entity FROM sites)) h
       ON h.entity = w.entity
      AND h.season = {season_label_sql(season_start_sql('w.obs_date'))}
  WHERE n.ndvi IS NOT NULL AND h.area_ha IS NOT NULL AND h.production_t IS NOT NULL
    AND h.yield_sc_ha IS NOT NULL)
"""


def rollup_select(keys: str, source: str = "panel_daily") -> str:
    return f"""
SELECT {keys}, avg(altitude) AS altitude, avg(tmax) AS tmax, avg(tmin) AS tmin,
       avg(tmean) AS tmean, avg(rh) AS rh, avg(wind) AS wind, avg(radiation) AS radiation,
       coalesce(sum(rain), 0.0) AS rain, avg(ndvi) AS ndvi,
       min({{'a': area_ha, 'p': production_t, 'y': yield_sc_ha}}).a AS area_ha,
       min({{'a': area_ha, 'p': production_t, 'y': yield_sc_ha}}).p AS production_t,
       min({{'a': area_ha, 'p': production_t, 'y': yield_sc_ha}}).y AS yield_sc_ha
FROM {source} WHERE soil IS NOT NULL AND region IS NOT NULL
GROUP BY {keys}
"""


MONTHLY_KEYS = "entity, season, season_start, year, month, region, soil"
SEASON_KEYS = "entity, season, season_start, region, soil"


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n" + body
