"""Reports on small tables made for the tests, with results worked out by hand."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from cropcast.operators.panel import assemble_daily
from cropcast.plans import reports

WEATHER = ("entity string, obs_date string, soil string, altitude double, latitude double, longitude double, tmax double, "
           "tmin double, tmean double, rh double, wind double, radiation double, rain double, sunshine double, received_at timestamp")


def _weather(spark, folder, rows):
    rows = [(site, day, "clay", *[1.0] * 9, rain, None, received) for site, day, rain, received in rows]
    spark.createDataFrame(rows, WEATHER).write.parquet(f"{folder}/weather_daily.parquet")
    spark.createDataFrame([("Aldeia",)], "entity string").write.parquet(f"{folder}/study_sites.parquet")


def test_delays_are_counted_in_utc(spark, tmp_path):
    on_time = datetime(2020, 1, 8, 0, 0, tzinfo=timezone.utc)
    late = datetime(2020, 1, 8, 1, 0, tzinfo=timezone.utc)
    _weather(spark, tmp_path, [("Aldeia", "2020-01-01", 1.0, on_time), ("Aldeia", "2020-01-01", 1.0, late)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = reports.late_delivery_report(spark, str(tmp_path)).first()
            assert (row.rows, row.late_rows, row.max_delay_days) == (2, 1, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_season_rain_counts_each_day_once(spark, tmp_path):
    first, again = (datetime(2020, 1, d, tzinfo=timezone.utc) for d in (2, 9))
    _weather(spark, tmp_path, [("Aldeia", "2020-01-01", 5.0, first), ("Aldeia", "2020-01-01", 7.0, again),
                               ("Aldeia", "2020-01-02", 3.0, again), ("Aldeia", "2020-06-01", 90.0, again),
                               ("Elsewhere", "2020-01-01", 50.0, first)])
    rows = reports.season_rain_anomaly(spark, str(tmp_path)).collect()
    assert [(r.entity, r.season, r.rain_total) for r in rows] == [("Aldeia", "19/20", 10.0)]


def test_panel_keeps_a_measure_that_no_row_has(spark):
    weather = spark.sql("SELECT 'Aldeia' AS entity, date'2020-01-01' AS obs_date, 'clay' AS soil, 1D AS tmax, 1D AS tmin, "
                        "1D AS tmean, 1D AS rh, 1D AS wind, 1D AS radiation, 1D AS rain, 'x' AS region")
    months = spark.sql("SELECT 'Aldeia' AS entity, 2020 AS year, 1 AS month, 0.5D AS ndvi")
    harvest = spark.sql("SELECT 'Aldeia' AS entity, '19/20' AS season, 'x' AS region, 1D AS area_ha, 1D AS production_t, 1D AS yield_sc_ha")
    panel = assemble_daily(weather, months, harvest, spark.createDataFrame([("Aldeia",)], "entity string"))
    assert panel.select(F.col("altitude")).collect() == [(None,)]
