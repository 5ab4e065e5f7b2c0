"""Cleaning jobs for the raw sources."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cropcast.operators.panel import (
    clean_ndvi, clean_weather, clean_yield, monthly_ndvi, parse_water,
)
from cropcast.plans import sql_common as q
from cropcast.sources import read_raw, write_table

log = logging.getLogger(__name__)


def prepare_ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned NDVI readings of the study sites (see clean_ndvi)."""
    return clean_ndvi(read_raw(spark, data_dir, "ndvi_readings"),
                      read_raw(spark, data_dir, "study_sites"))


def prepare_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned harvest reports with yield in bags per hectare, all sites."""
    return clean_yield(read_raw(spark, data_dir, "harvest_reports"))


def prepare_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop-season weather days with parsed dates, all sites."""
    return clean_weather(read_raw(spark, data_dir, "weather_daily"))


def parse_water_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed full-year rain and evapotranspiration records."""
    return parse_water(read_raw(spark, data_dir, "water_daily"))


def ndvi_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean NDVI per study site, ready to attach to weather days."""
    return monthly_ndvi(prepare_ndvi(spark, data_dir))


def write_observed(df: DataFrame, path: str, stage: str, fmt: str = "parquet") -> int:
    """Write a stage table and return its row count, measured during the write."""
    obs = Observation(stage)
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt)
    rows = obs.get["rows"]
    log.info("%s: %d rows written to %s", stage, rows, path)
    return rows


def prepare_ndvi_stage(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Write the cleaned readings; report when no study site is found."""
    rows = write_observed(prepare_ndvi(spark, data_dir), out_path, "prepare_ndvi")
    if rows == 0:
        log.warning("prepare_ndvi: no study site found in the NDVI readings")
    return rows


PREPARE_NDVI_SQL = q.with_ctes(q.PREPARED_CTES, body="SELECT obs_date, ndvi, entity FROM ndvi_prepared")

PREPARE_YIELD_SQL = q.with_ctes(
    q.PREPARED_CTES,
    body="SELECT entity, season, region, area_ha, production_t, yield_sc_ha FROM yield_prepared")

PREPARE_WEATHER_SQL = q.with_ctes(q.PREPARED_CTES, body="SELECT * FROM weather_prepared")

PARSE_WATER_RECORDS_SQL = f"""
SELECT site_key, obs_date, CAST(year(obs_date) AS INTEGER) AS year, rain, eto,
       coalesce(eto, 0.0) * 0.8 AS etc
FROM (SELECT lower({q.strip_sql('entity')}) AS site_key, {q.date_sql('obs_date')} AS obs_date,
             {q.decimal_sql('rain_text')} AS rain, {q.decimal_sql('eto_text')} AS eto
      FROM water_daily) w
WHERE obs_date IS NOT NULL
"""

NDVI_MONTHLY_MEANS_SQL = q.with_ctes(q.PREPARED_CTES, body="SELECT * FROM ndvi_monthly")
