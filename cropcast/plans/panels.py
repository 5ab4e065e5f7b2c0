"""Daily, monthly and season panels of the study sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators.panel import (
    assemble_daily, clean_ndvi, clean_weather, clean_yield, monthly_ndvi,
    rollup_monthly, rollup_season, rollup_season_by_site, with_season,
)
from cropcast.functions import (
    parse_date, season_label, season_start_of_date, season_start_of_label, strip_ws,
)
from cropcast.operators.cleaning import filter_entities
from cropcast.plans import sql_common as q
from cropcast.sources import read_raw


def daily_from(weather: DataFrame, readings: DataFrame, reports: DataFrame, sites: DataFrame,
               strip_weather_names: bool = True) -> DataFrame:
    """The daily panel of raw weather, NDVI readings and harvest reports of the study sites."""
    return assemble_daily(clean_weather(weather), monthly_ndvi(clean_ndvi(readings, sites)),
                          clean_yield(reports), sites, strip_weather_names)


def build_daily(spark: SparkSession, data_dir: str, strip_weather_names: bool = True) -> DataFrame:
    tables = (read_raw(spark, data_dir, name)
              for name in ("weather_daily", "ndvi_readings", "harvest_reports", "study_sites"))
    return daily_from(*tables, strip_weather_names)


def panel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop-season weather days joined with monthly NDVI and harvest facts."""
    return build_daily(spark, data_dir)


def panel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel rolled up to (entity, season, year, month, region, soil)."""
    return rollup_monthly(build_daily(spark, data_dir))


def panel_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and season: total rain, mean weather, day-weighted NDVI, yield."""
    return rollup_season(build_daily(spark, data_dir))


def panel_season_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season panel on (entity, season) with first-known soil and region;
    weather names are matched as stored, unstripped."""
    return rollup_season_by_site(build_daily(spark, data_dir, strip_weather_names=False))


def site_season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather days, NDVI readings and harvest reports per study site and season."""
    sites = read_raw(spark, data_dir, "study_sites")
    weather = clean_weather(read_raw(spark, data_dir, "weather_daily"))
    weather = filter_entities(weather.withColumn("entity", strip_ws("entity")), sites)
    wdays = (weather.withColumn("season_start", season_start_of_date("obs_date"))
             .groupBy("entity", "season_start")
             .agg(F.count_distinct("obs_date").alias("weather_days")))
    ndvi = clean_ndvi(read_raw(spark, data_dir, "ndvi_readings"), sites)
    ndvi = ndvi.withColumn("d", parse_date("obs_date")).where(
        F.col("d").isNotNull() & F.col("ndvi").isNotNull())
    nread = (ndvi.withColumn("season_start", season_start_of_date("d"))
             .groupBy("entity", "season_start").agg(F.count(F.lit(1)).alias("ndvi_readings")))
    harvest = filter_entities(clean_yield(read_raw(spark, data_dir, "harvest_reports")), sites)
    # A label whose years do not follow each other names no season.
    hrep = (harvest.withColumn("season_start", season_start_of_label("season"))
            .where(F.col("season") == season_label("season_start"))
            .groupBy("entity", "season_start").agg(F.count(F.lit(1)).alias("harvest_reports")))
    counts = (wdays.join(nread, ["entity", "season_start"], "full")
              .join(hrep, ["entity", "season_start"], "full")
              .na.fill(0, ["weather_days", "ndvi_readings", "harvest_reports"]))
    return counts.select(
        "entity", season_label("season_start").alias("season"), "season_start",
        "weather_days", "ndvi_readings", "harvest_reports",
        ((F.col("weather_days") > 0) & (F.col("ndvi_readings") > 0)
         & (F.col("harvest_reports") > 0)).alias("has_panel"))


PANEL_DAILY_SQL = q.with_ctes(q.PREPARED_CTES, q.daily_cte(), body="SELECT * FROM panel_daily")

PANEL_MONTHLY_SQL = q.with_ctes(q.PREPARED_CTES, q.daily_cte(), body=q.rollup_select(q.MONTHLY_KEYS))

PANEL_SEASON_SQL = q.with_ctes(q.PREPARED_CTES, q.daily_cte(), body=q.rollup_select(q.SEASON_KEYS))

PANEL_SEASON_BY_SITE_SQL = q.with_ctes(q.PREPARED_CTES, q.daily_cte(strip_names=False), body="""
SELECT entity, season, season_start,
       arg_min(region, {'d': obs_date, 'v': region}) FILTER (WHERE region IS NOT NULL) AS region,
       arg_min(soil, {'d': obs_date, 'v': soil}) FILTER (WHERE soil IS NOT NULL) AS soil,
       avg(altitude) AS altitude, avg(tmax) AS tmax, avg(tmin) AS tmin, avg(tmean) AS tmean,
       avg(rh) AS rh, avg(wind) AS wind, avg(radiation) AS radiation,
       coalesce(sum(rain), 0.0) AS rain, avg(ndvi) AS ndvi,
       min({'a': area_ha, 'p': production_t, 'y': yield_sc_ha}).a AS area_ha,
       min({'a': area_ha, 'p': production_t, 'y': yield_sc_ha}).p AS production_t,
       min({'a': area_ha, 'p': production_t, 'y': yield_sc_ha}).y AS yield_sc_ha
FROM panel_daily GROUP BY entity, season, season_start
""")

SITE_SEASON_COVERAGE_SQL = q.with_ctes(q.PREPARED_CTES, f"""
wd AS (SELECT entity, {q.season_start_sql('obs_date')} AS season_start,
              count(DISTINCT obs_date) AS weather_days
       FROM (SELECT {q.strip_sql('entity')} AS entity, obs_date FROM weather_prepared) w
       WHERE entity IN (SELECT entity FROM sites) GROUP BY 1, 2),
nr AS (SELECT entity, {q.season_start_sql('d')} AS season_start, count(*) AS ndvi_readings
       FROM (SELECT entity, ndvi, {q.date_sql('obs_date')} AS d FROM ndvi_prepared) n
       WHERE d IS NOT NULL AND ndvi IS NOT NULL GROUP BY 1, 2),
hr AS (SELECT entity, {q.label_start_sql('season')} AS season_start, count(*) AS harvest_reports
       FROM yield_prepared WHERE entity IN (SELECT entity FROM sites) GROUP BY 1, 2),
allk AS (SELECT entity, season_start FROM wd UNION SELECT entity, season_start FROM nr
         UNION SELECT entity, season_start FROM hr)
""", body=f"""
SELECT k.entity, {q.season_label_sql('k.season_start')} AS season, k.season_start,
       coalesce(wd.weather_days, 0) AS weather_days, coalesce(nr.ndvi_readings, 0) AS ndvi_readings,
       coalesce(hr.harvest_reports, 0) AS harvest_reports,
       coalesce(wd.weather_days, 0) > 0 AND coalesce(nr.ndvi_readings, 0) > 0
         AND coalesce(hr.harvest_reports, 0) > 0 AS has_panel
FROM allk k
LEFT JOIN wd ON wd.entity = k.entity AND wd.season_start = k.season_start
LEFT JOIN nr ON nr.entity = k.entity AND nr.season_start = k.season_start
LEFT JOIN hr ON hr.entity = k.entity AND hr.season_start = k.season_start
""")
