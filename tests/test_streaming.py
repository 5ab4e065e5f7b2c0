"""The streaming merge equals the batch merge, across batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from cropcast.operators.merge import merge_days
from cropcast.operators.panel import clean_ndvi, monthly_ndvi
from cropcast.session import scratch_path
from cropcast.sources import read_raw
from cropcast.streaming import ndvi as ndvi_stream
from cropcast.streaming import weather as ws


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def deliveries(spark, data_root):
    raw = read_raw(spark, os.path.join(data_root, "sf0.001"), "weather_daily")
    src = scratch_path(spark, "deliveries")
    ordered = raw.withColumn("_b", F.ntile(4).over(
        __import__("pyspark.sql").sql.Window.orderBy("received_at", "entity", "obs_date")))
    for b in range(1, 5):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{src}/part{b}")
    return raw, src


def test_stream_restart_matches_batch_upsert(spark, deliveries):
    raw, src = deliveries
    landing = scratch_path(spark, "landing")
    store = ws.WeatherStore(scratch_path(spark, "store"))
    for b in (1, 2):
        spark.read.parquet(f"{src}/part{b}").write.parquet(f"{landing}/weather_daily_{b}.parquet")
    ws.run_ingest(spark, f"{landing}/weather_daily_*.parquet", store, totals=True)
    for b in (3, 4):
        spark.read.parquet(f"{src}/part{b}").write.parquet(f"{landing}/weather_daily_{b}.parquet")
    ws.run_ingest(spark, f"{landing}/weather_daily_*.parquet", store, totals=True)
    assert _rows(ws.read_days(spark, store)) == _rows(merge_days(None, raw))
    want_totals = ws.season_totals(merge_days(None, raw))
    got = {(r["site"], r["season"]): r for r in ws.read_totals(spark, store).collect()}
    want = {(r["site"], r["season"]): r for r in want_totals.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k]["days"] == want[k]["days"] and got[k]["hot_days"] == want[k]["hot_days"]
        assert got[k]["rain_total"] == pytest.approx(want[k]["rain_total"])


def test_merge_is_order_free(spark, deliveries):
    raw, src = deliveries
    parts = [spark.read.parquet(f"{src}/part{b}") for b in (1, 2, 3, 4)]
    forward = None
    for p in parts:
        forward = merge_days(forward, p)
    backward = None
    for p in reversed(parts):
        backward = merge_days(backward, p)
    assert _rows(forward) == _rows(backward) == _rows(merge_days(None, raw))


def test_waiting_weather_files_are_one_batch(spark, deliveries):
    raw, src = deliveries
    store = ws.WeatherStore(scratch_path(spark, "store"))
    ws.run_ingest(spark, f"{src}/part*", store)
    assert spark.read.parquet(store.rejected).select("epoch").distinct().count() == 1
    days = spark.read.parquet(store.days)
    assert len(days.inputFiles()) == days.select("obs_month").distinct().count()
    assert _rows(ws.read_days(spark, store)) == _rows(merge_days(None, raw))


def test_days_are_merged_again_only_where_batches_meet(spark, deliveries, monkeypatch):
    raw, src = deliveries
    merges, merge = [], ws.reduce_days
    monkeypatch.setattr(ws, "reduce_days", lambda rows: merges.append(1) or merge(rows))
    store, landing = ws.WeatherStore(scratch_path(spark, "store")), scratch_path(spark, "landing")
    first = spark.read.parquet(f"{src}/part1")
    first.write.parquet(f"{landing}/weather_daily_1.parquet")
    ws.run_ingest(spark, f"{landing}/weather_daily_*.parquet", store)
    assert len(merges) == 1
    raw.write.parquet(f"{landing}/weather_daily_2.parquet")
    ws.run_ingest(spark, f"{landing}/weather_daily_*.parquet", store)
    assert len(merges) == 3
    assert _rows(ws.read_days(spark, store)) == _rows(merge_days(None, first.unionByName(raw)))


def test_waiting_ndvi_files_are_one_batch(spark, data_root):
    readings = read_raw(spark, os.path.join(data_root, "sf0.001"), "ndvi_readings")
    sites = read_raw(spark, os.path.join(data_root, "sf0.001"), "study_sites")
    src, root = scratch_path(spark, "readings"), scratch_path(spark, "monthly")
    readings.repartition(3).write.parquet(src)
    ndvi_stream.run_monthly(spark, src, sites, root)
    assert spark.read.parquet(f"{root}/updates").select("epoch").distinct().count() == 1
    got = {(r["entity"], r["year"], r["month"]): r["ndvi"] for r in ndvi_stream.read_monthly(spark, root).collect()}
    want = {(r["entity"], r["year"], r["month"]): r["ndvi"] for r in monthly_ndvi(clean_ndvi(readings, sites)).collect()}
    assert got == pytest.approx(want)


def _batches(spark, store):
    return spark.read.parquet(store.rejected).select("epoch").distinct().count()


def test_season_totals_do_not_depend_on_batches(spark, deliveries):
    _, src = deliveries
    whole, single = (ws.WeatherStore(scratch_path(spark, "totals")) for _ in range(2))
    ws.run_ingest(spark, f"{src}/part*", whole, totals=True)
    ws.run_ingest(spark, f"{src}/part*", single, totals=True, max_bytes=1)
    assert (_batches(spark, whole), _batches(spark, single)) == (1, 4)
    want = {(r["site"], r["season"]): list(r)[2:] for r in ws.read_totals(spark, single).collect()}
    got = {(r["site"], r["season"]): list(r)[2:] for r in ws.read_totals(spark, whole).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_season_panel_does_not_depend_on_batches(spark, deliveries, data_root):
    _, src = deliveries
    inputs = ws.panel_inputs(spark, *(read_raw(spark, os.path.join(data_root, "sf0.001"), name)
                                      for name in ("ndvi_readings", "harvest_reports", "study_sites")))
    whole, single = (ws.WeatherStore(scratch_path(spark, "panel")) for _ in range(2))
    ws.run_ingest(spark, f"{src}/part*", whole, panel_inputs=inputs)
    ws.run_ingest(spark, f"{src}/part*", single, panel_inputs=inputs, max_bytes=1)
    assert (_batches(spark, whole), _batches(spark, single)) == (1, 4)
    want = {tuple(r)[:5]: list(r)[5:] for r in ws.read_panel(spark, single).collect()}
    got = {tuple(r)[:5]: list(r)[5:] for r in ws.read_panel(spark, whole).collect()}
    assert want and got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
