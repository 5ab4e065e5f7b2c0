"""Stream jobs over a data folder: the raw table files are the stream source."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cropcast.session import scratch_path
from cropcast.sources import read_raw
from cropcast.streaming import ndvi as ndvi_stream
from cropcast.streaming import weather as ws


def _glob(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}*.parquet")


def weather_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current weather day table kept by the streaming merge of deliveries."""
    store = ws.WeatherStore(scratch_path(spark, "weather-ingest"))
    ws.run_ingest(spark, _glob(data_dir, "weather_daily"), store)
    return ws.read_days(spark, store)


def weather_stream_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running season rain, degree-day and hot-day totals from the weather stream."""
    store = ws.WeatherStore(scratch_path(spark, "weather-totals"))
    ws.run_ingest(spark, _glob(data_dir, "weather_daily"), store, totals=True)
    return ws.read_totals(spark, store)


def incremental_panel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season panel refreshed for the site-seasons each weather batch touches."""
    store = ws.WeatherStore(scratch_path(spark, "panel-refresh"))
    inputs = ws.panel_inputs(spark, read_raw(spark, data_dir, "ndvi_readings"),
                             read_raw(spark, data_dir, "harvest_reports"),
                             read_raw(spark, data_dir, "study_sites"))
    ws.run_ingest(spark, _glob(data_dir, "weather_daily"), store, panel_inputs=inputs)
    return ws.read_panel(spark, store)


def ndvi_stream_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean NDVI per study site maintained from the readings stream."""
    root = scratch_path(spark, "ndvi-monthly")
    ndvi_stream.run_monthly(spark, _glob(data_dir, "ndvi_readings"),
                            read_raw(spark, data_dir, "study_sites"), root)
    return ndvi_stream.read_monthly(spark, root)


def _merged_panel_sql() -> str:
    from cropcast.plans import sql_common as q
    from cropcast.plans.reports import UPSERT_WEATHER_DAYS_SQL
    merged = (f"merged AS (SELECT site AS entity, obs_date, soil, altitude, tmax, tmin, tmean, rh, wind, "
              f"radiation, rain FROM ({UPSERT_WEATHER_DAYS_SQL}) u "
              f"WHERE month(obs_date) IN (9, 10, 11, 12, 1, 2, 3))")
    return q.with_ctes(q.PREPARED_CTES, merged, q.daily_cte(source="merged"),
                       body=q.rollup_select(q.SEASON_KEYS))


INCREMENTAL_PANEL_REFRESH_SQL = _merged_panel_sql()


def _totals_sql() -> str:
    from cropcast.plans import sql_common as q
    from cropcast.plans.reports import UPSERT_WEATHER_DAYS_SQL
    return f"""
SELECT site, {q.season_label_sql(q.season_start_sql('obs_date'))} AS season,
       {q.season_start_sql('obs_date')} AS season_start, count(*) AS days,
       coalesce(sum(rain), 0.0) AS rain_total, coalesce(sum({q.gdd_sql()}), 0.0) AS gdd_total,
       count(*) FILTER (WHERE tmax > 34) AS hot_days
FROM ({UPSERT_WEATHER_DAYS_SQL}) u WHERE month(obs_date) IN (9, 10, 11, 12, 1, 2, 3)
GROUP BY 1, 2, 3
"""


WEATHER_STREAM_SEASON_TOTALS_SQL = _totals_sql()


def _ndvi_sql() -> str:
    from cropcast.plans import sql_common as q
    return q.with_ctes(q.PREPARED_CTES, body=f"""
SELECT entity, {q.season_label_sql(q.season_start_sql('d'))} AS season,
       {q.season_start_sql('d')} AS season_start, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, avg(ndvi) AS ndvi, count(*) AS readings
FROM (SELECT entity, ndvi, {q.date_sql('obs_date')} AS d FROM ndvi_prepared) x
WHERE d IS NOT NULL GROUP BY entity, d_y, d_m, season, season_start, year, month
""".replace("GROUP BY entity, d_y, d_m, season, season_start, year, month",
            "GROUP BY entity, season, season_start, year, month"))


NDVI_STREAM_MONTHLY_SQL = _ndvi_sql()
