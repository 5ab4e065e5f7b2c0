"""Partition-replacing exports and stage-by-stage refresh."""

import os

import pytest
from pyspark.sql import functions as F

from cropcast.plans import features, panels, refresh
from cropcast.plans.reports import upsert_weather_days
from cropcast.session import scratch_path
from cropcast.sources.versions import read_version
from tests.compare import assert_same_rows, duck


def test_export_replaces_only_written_partitions(spark, data_root):
    daily = panels.build_daily(spark, os.path.join(data_root, "sf0.001")).cache()
    out = scratch_path(spark, "export")
    first = {(r["grain"], r["season_start"]): r["rows"] for r in refresh.export_panel_tables(daily, out).collect()}
    seasons = sorted({k[1] for k in first})
    assert len(seasons) >= 2
    one = seasons[0]
    again = daily.where(F.col("season_start") == one).limit(5)
    refresh.export_panel_tables(again, out)
    back = spark.read.parquet(f"{out}/panel_daily").groupBy("season_start").count().collect()
    got = {r["season_start"]: r["count"] for r in back}
    assert got[one] == 5
    assert all(got[s] == first[("daily", s)] for s in seasons[1:])


def test_failing_stage_is_named_and_keeps_last_table(spark, data_root):
    out = scratch_path(spark, "refresh")
    good = spark.range(3)
    refresh._stage("demo", out, lambda: good)

    def broken():
        raise ValueError("made-up failure for the test")

    with pytest.raises(refresh.StageError, match="demo"):
        refresh._stage("demo", out, broken)
    assert read_version(spark, f"{out}/demo").count() == 3


def test_refresh_stores_every_table_and_repeats_itself(spark, data_root):
    data_dir, out = os.path.join(data_root, "sf0.001"), scratch_path(spark, "refresh")
    first = refresh.refresh_tables(spark, data_dir, out).orderBy("position").collect()
    assert len(first) == 11 and first[-1].table_name == "feature_correlations"
    season = read_version(spark, f"{out}/panel_season")
    assert_same_rows(season, duck(data_dir), panels.PANEL_SEASON_SQL)
    assert_same_rows(read_version(spark, f"{out}/features_daily"), duck(data_dir), features.FEATURES_DAILY_SQL)
    assert refresh.refresh_tables(spark, data_dir, out).orderBy("position").collect() == first
    assert season.count() == {r.table_name: r.rows for r in first}["panel_season"]


def test_merging_weather_twice_changes_only_the_count(spark, data_root):
    data_dir, table = os.path.join(data_root, "sf0.001"), scratch_path(spark, "days")
    once = upsert_weather_days(spark, data_dir, table)
    twice = upsert_weather_days(spark, data_dir, table)
    values = [c for c in once.columns if c != "deliveries"]
    assert once.select(values).exceptAll(twice.select(values)).isEmpty() and once.count() == twice.count()
    assert twice.agg(F.sum("deliveries")).first()[0] == 2 * once.agg(F.sum("deliveries")).first()[0]
