"""Batch entry points that write every stage's table."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.config import CORRELATION_COLUMNS
from cropcast.operators import features as ft
from cropcast.operators.panel import (
    DAILY_COLUMNS, assemble_daily, clean_ndvi, clean_weather, clean_yield, monthly_ndvi, parse_water, rollup_monthly,
    rollup_season,
)
from cropcast.operators.profiling import correlation_matrix
from cropcast.operators.water import yearly_water_balance
from cropcast.plans import features, forecasts, panels, reports
from cropcast.session import scratch_path
from cropcast.sources import read_raw, write_partitioned
from cropcast.sources.versions import read_version, write_version

log = logging.getLogger(__name__)


class StageError(RuntimeError):
    """A stage of the refresh failed; the message names it."""


def export_panel_tables(daily: DataFrame, out_dir: str) -> DataFrame:
    """Write the three panels partitioned by season_start, replacing only the
    partitions written; returns rows written per (grain, season_start)."""
    counts = None
    for grain, panel in (("daily", daily), ("monthly", rollup_monthly(daily)),
                         ("season", rollup_season(daily))):
        path = f"{out_dir}/panel_{grain}"
        write_partitioned(panel, path, "season_start")
        written = panel.sparkSession.read.parquet(path)
        c = (written.join(panel.select("season_start").distinct(), "season_start", "left_semi")
             .groupBy("season_start").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(grain).alias("grain"), F.col("season_start").cast("int").alias("season_start"),
                     "rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def export_panels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily, monthly and season panels as season-partitioned tables."""
    out_dir = out_dir or scratch_path(spark, "panels")
    return export_panel_tables(panels.build_daily(spark, data_dir).cache(), out_dir)


def _stage(name: str, out_dir: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Build a stage's table and store it as the current version.

    A failing stage raises StageError naming it; its last good table stays the
    current one and is readable all the time.
    """
    try:
        table = write_version(make(), f"{out_dir}/{name}")
    except Exception as exc:
        raise StageError(f"stage {name} failed: {exc}") from exc
    log.info("stage %s written under %s", name, out_dir)
    return table


def refresh_stages(spark: SparkSession, data_dir: str) -> list[tuple[str, Callable[[dict[str, DataFrame]], DataFrame]]]:
    """Each table's name and how it is made from the raw inputs and the tables before it."""
    def raw(name: str) -> DataFrame:
        return read_raw(spark, data_dir, name)

    return [
        ("prepare_ndvi", lambda t: clean_ndvi(raw("ndvi_readings"), raw("study_sites"))),
        ("prepare_yield", lambda t: clean_yield(raw("harvest_reports"))),
        ("prepare_weather", lambda t: clean_weather(raw("weather_daily"))),
        ("panel_daily", lambda t: assemble_daily(
            t["prepare_weather"], monthly_ndvi(t["prepare_ndvi"]), t["prepare_yield"], raw("study_sites"))),
        ("panel_monthly", lambda t: rollup_monthly(t["panel_daily"])),
        ("panel_season", lambda t: rollup_season(t["panel_daily"])),
        ("features_daily", lambda t: ft.features_daily(t["panel_daily"]).select(
            *DAILY_COLUMNS, *features.DAILY_FEATURES)),
        ("features_monthly", lambda t: ft.features_aggregated(t["panel_monthly"]).select(
            *features.MONTHLY_COLUMNS, *features.AGG_FEATURES)),
        ("features_season", lambda t: ft.features_aggregated(t["panel_season"]).select(
            *features.SEASON_COLUMNS, *features.AGG_FEATURES)),
        ("water_balance", lambda t: yearly_water_balance(parse_water(raw("water_daily")))),
        ("feature_correlations", lambda t: correlation_matrix(t["features_monthly"], CORRELATION_COLUMNS)),
    ]


def refresh_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild every cleaned, panel and feature table in order, each from the stored tables before it.

    Returns a row for each table: position, table_name and rows. `out_dir` holds
    the tables from run to run; without it they go to a new folder. The run stops at the first failing stage.
    """
    out_dir = out_dir or scratch_path(spark, "refresh")
    tables: dict[str, DataFrame] = {}
    for name, make in refresh_stages(spark, data_dir):
        tables[name] = _stage(name, out_dir, lambda: make(tables))
    counts = [(i, name, table.count()) for i, (name, table) in enumerate(tables.items(), 1)]
    return spark.createDataFrame(counts, "position int, table_name string, rows long")


def full_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All tables of `refresh_tables`, then every forecast and the report; returns the season panel.

    Forecasts are by far the longest part.
    """
    out_dir = out_dir or scratch_path(spark, "refresh")
    refresh_tables(spark, data_dir, out_dir)
    for grain in ("daily", "monthly", "season"):
        for name, job in (("hybrid", forecasts.hybrid_forecast), ("tabular", forecasts.tabular_forecast),
                          ("ensemble", forecasts.ensemble_forecast)):
            _stage(f"{name}_forecast_{grain}", out_dir, lambda: job(spark, data_dir, grain))
    _stage("run_report", out_dir, lambda: reports.run_report(spark, data_dir))
    return read_version(spark, f"{out_dir}/panel_season")
