"""Profiles, data-quality reports, correlations and run-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropcast.config import CORRELATION_COLUMNS, DOMAIN
from cropcast.functions import (
    parse_date, recover_site_name, season_label, season_start_of_date,
    season_start_of_label, strip_ws, vpd,
)
from cropcast.operators import profiling as prof
from cropcast.operators.cleaning import filter_entities, filter_season_months
from cropcast.operators.features import add_products, panel_order
from cropcast.operators.merge import merge_days
from cropcast.operators.panel import (
    clean_ndvi, clean_weather, clean_yield, rollup_monthly, rollup_season, with_measures, with_season,
)
from cropcast.operators.quality import harvest_rules, split_valid, weather_rules
from cropcast.operators.runlogs import latest_results, result_history
from cropcast.operators.windows import rolling_sums
from cropcast.functions import gdd, hot_flag, dry_flag, yield_per_area_unrounded
from cropcast.plans import sql_common as q
from cropcast.plans.features import build_features_monthly
from cropcast.plans.panels import build_daily
from cropcast.session import materialize, scratch_path
from cropcast.sources import read_raw
from cropcast.sources.versions import read_version, store_root, write_version


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of nulls per column of the daily panel, highest first."""
    return prof.missing_report(build_daily(spark, data_dir))


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and mean yield of the daily, monthly and season panels."""
    daily = materialize(build_daily(spark, data_dir))
    return (prof.table_profile(daily, "daily", 20)
            .unionByName(prof.table_profile(rollup_monthly(daily), "monthly", 19))
            .unionByName(prof.table_profile(rollup_season(daily), "season", 17)))


def region_season_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted yield per region and season over all cleaned reports."""
    h = clean_yield(read_raw(spark, data_dir, "harvest_reports")).where(F.col("region").isNotNull())
    g = h.groupBy("region", "season").agg(
        F.count_distinct("entity").alias("sites"), F.count(F.lit(1)).alias("reports"),
        F.sum("area_ha").alias("area_ha"), F.sum("production_t").alias("production_t"))
    return g.select("region", "season", season_start_of_label("season").alias("season_start"),
                    "sites", "reports", "area_ha", "production_t",
                    F.try_divide(F.col("production_t") * F.lit(1000.0 / DOMAIN.bag_kg),
                                 F.col("area_ha")).alias("yield_sc_ha"))


def harvest_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-seasons reported more than once and whether the reports agree."""
    h = clean_yield(read_raw(spark, data_dir, "harvest_reports"))
    g = h.groupBy("entity", "season").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(F.struct("region", "area_ha", "production_t")).alias("distinct_reports"),
        F.min("production_t").alias("min_production_t"),
        F.max("production_t").alias("max_production_t"))
    return g.where(F.col("reports") > 1).withColumn("conflicting", F.col("distinct_reports") > 1)


def region_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons in which a site's region is absent from its previous reported season."""
    h = (clean_yield(read_raw(spark, data_dir, "harvest_reports"))
         .where(F.col("region").isNotNull()).select("entity", "season", "region").distinct()
         .withColumn("season_start", season_start_of_label("season")))
    per = h.groupBy("entity", "season_start").agg(
        F.first("season").alias("season"), F.collect_set("region").alias("regions"),
        F.min("region").alias("min_region"))
    w = Window.partitionBy("entity").orderBy("season_start")
    per = per.select("entity", "season_start", "season", "regions",
                     F.lag("season").over(w).alias("prev_season"),
                     F.lag("regions").over(w).alias("prev_regions"),
                     F.lag("min_region").over(w).alias("prev_region"))
    cur = per.where(F.col("prev_season").isNotNull()).select(
        "entity", "season", F.explode("regions").alias("region"), "prev_season", "prev_regions",
        "prev_region")
    return cur.where(~F.array_contains("prev_regions", F.col("region"))).select(
        "entity", "season", "region", "prev_season", "prev_region")


def site_name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of a site per source, its cleaned form and study status."""
    def names(table, col, source):
        return (read_raw(spark, data_dir, table).groupBy(F.col(col).alias("raw_name"))
                .agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(source)))
    spelled = (names("weather_daily", "entity", "weather")
               .unionByName(names("water_daily", "entity", "water"))
               .unionByName(names("ndvi_readings", "entity_raw", "ndvi"))
               .unionByName(names("harvest_reports", "entity", "harvest")))
    cleaned = spelled.withColumn("clean_name", F.when(
        F.col("source") == "ndvi", recover_site_name("raw_name")).otherwise(strip_ws("raw_name")))
    sites = read_raw(spark, data_dir, "study_sites").select(
        F.col("entity").alias("_site")).where(F.col("_site").isNotNull()).distinct()
    out = cleaned.join(sites, cleaned["clean_name"] == sites["_site"], "left")
    return out.select("source", "raw_name", "clean_name",
                      F.col("_site").isNotNull().alias("in_study"), "rows")


def late_delivery_report(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    """Per site and month: rows, late rows, longest delay and redelivered rows.

    Days and delays are counted in UTC, whatever the session's time zone. Rows
    are first reduced per (site, day), then per (site, month), both as partial
    aggregates before their shuffles.
    """
    w = read_raw(spark, data_dir, "weather_daily").select(
        strip_ws("entity").alias("site"), parse_date("obs_date").alias("obs_date"), "received_at"
    ).where(F.col("obs_date").isNotNull())
    day = 86_400_000_000
    received, observed = F.unix_micros(F.col("received_at").cast("timestamp")), F.unix_date("obs_date")
    per_day = w.groupBy("site", "obs_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(received > (observed + late_days) * F.lit(day), 1)).alias("late"),
        F.max(F.floor(received / day) - observed).alias("delay"))
    return per_day.groupBy("site", F.year("obs_date").alias("year"),
                           F.month("obs_date").alias("month")).agg(
        F.sum("n").alias("rows"), F.sum("late").alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("redelivered_rows"))


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of tmax and rain per site and season."""
    w = with_measures(clean_weather(read_raw(spark, data_dir, "weather_daily"))).withColumn(
        "entity", strip_ws("entity"))
    start = season_start_of_date("obs_date")
    g = w.groupBy("entity", season_label(start).alias("season")).agg(
        *prof.group_quantiles(w, [], "tmax", (0.1, 0.5, 0.9), "tmax"),
        *prof.group_quantiles(w, [], "rain", (0.1, 0.5, 0.9), "rain"))
    return g.select("entity", "season", "n_tmax", "tmax_p10", "tmax_p50", "tmax_p90",
                    "n_rain", "rain_p10", "rain_p50", "rain_p90")


def approx_ndvi_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median NDVI per study site and month."""
    n = clean_ndvi(read_raw(spark, data_dir, "ndvi_readings"), read_raw(spark, data_dir, "study_sites"))
    n = n.withColumn("d", parse_date("obs_date")).where(F.col("d").isNotNull())
    return n.groupBy("entity", F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.count("ndvi").alias("readings"),
        F.percentile_approx("ndvi", 0.5, 10000).alias("ndvi_median"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact nulls and approximate distinct values of every raw weather column."""
    return prof.distinct_profile(read_raw(spark, data_dir, "weather_daily"))


def quarantine_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weather rows failing validation, with the rules they break; stored as the table of weather in quarantine."""
    failing = split_valid(read_raw(spark, data_dir, "weather_daily"), weather_rules())[1]
    return write_version(failing, f"{store_root(spark)}/quarantine/weather_daily")


def quarantine_harvest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw harvest reports failing validation, with the rules they break; stored as the table of reports in quarantine."""
    failing = split_valid(read_raw(spark, data_dir, "harvest_reports"), harvest_rules())[1]
    return write_version(failing, f"{store_root(spark)}/quarantine/harvest_reports")


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model, R² and RMSE from each run log's last results summary."""
    return latest_results(read_raw(spark, data_dir, "run_logs"))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores from every results summary of every run log."""
    return result_history(read_raw(spark, data_dir, "run_logs"))


def upsert_weather_days(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge deliveries into the stored table of weather days, the latest delivery of a site and day winning.

    `table` is the folder that holds it from run to run; without it a new one is
    made. Readers see the last merged table until the new one is complete.
    """
    table = table or scratch_path(spark, "weather-days")
    return write_version(merge_days(read_version(spark, table), read_raw(spark, data_dir, "weather_daily")), table)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of yield and the monthly features."""
    return prof.correlation_matrix(build_features_monthly(spark, data_dir), CORRELATION_COLUMNS)


SYNERGY_COLUMNS = ("yield", "tmax", "tmin", "tmean", "rh", "wind", "radiation", "rain", "ndvi",
                   "gdd", "vpd_tmax", "rain_90", "gdd_90", "hot_30", "dry_30", "ndvi_x_radiation",
                   "ndvi_x_rain_90", "ndvi_x_gdd_90", "rain_x_gdd_90", "ndvi_sq", "tmean_sq", "temp_deviation_sq")


def synergy_panel(panel: DataFrame, grain: str) -> DataFrame:
    """Exploratory synergy features of one grain: unrounded yield, tmax-based
    VPD, rolling rain and degree days over 90 rows, 30-row stress counts,
    interactions and squares. Frames run over the whole table, ordered by site
    and then in time, so a site's first frames reach into the site before it."""
    df = panel.withColumns({
        "yield": yield_per_area_unrounded("production_t", "area_ha"),
        "gdd": gdd("tmax", "tmin"),
        "vpd_tmax": vpd("tmax", "rh", clip=False),
    })
    sums = {"rain_90": (F.col("rain"), 90, 1), "gdd_90": (F.col("gdd"), 90, 1),
            "hot_30": (hot_flag("tmax"), 30, 1), "dry_30": (dry_flag("rain", null_is_dry=False), 30, 1)}
    df = rolling_sums(df, [], ["entity", *panel_order(df, grain)], sums)
    return add_products(df, rolling=True, rain_gdd=True)


def synergy_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory correlation matrix per grain (daily, monthly, season)."""
    daily = materialize(build_daily(spark, data_dir))
    out = None
    for grain, panel in (("daily", daily), ("monthly", materialize(rollup_monthly(daily))),
                         ("season", materialize(rollup_season(daily)))):
        m = prof.correlation_matrix(synergy_panel(panel, grain), SYNERGY_COLUMNS)
        m = m.select(F.lit(grain).alias("grain"), "*")
        out = m if out is None else out.unionByName(m)
    return out


# ---------------------------------------------------------------- reference SQL

MISSING_REPORT_SQL = q.with_ctes(q.PREPARED_CTES, q.daily_cte(), """
counts AS (
  UNPIVOT (SELECT count(*) AS _rows,
      count(*) FILTER (WHERE entity IS NULL) AS entity,
      count(*) FILTER (WHERE obs_date IS NULL) AS obs_date,
      count(*) FILTER (WHERE season IS NULL) AS season,
      count(*) FILTER (WHERE season_start IS NULL) AS season_start,
      count(*) FILTER (WHERE year IS NULL) AS year,
      count(*) FILTER (WHERE month IS NULL) AS month,
      count(*) FILTER (WHERE soil IS NULL) AS soil,
      count(*) FILTER (WHERE altitude IS NULL OR isnan(altitude)) AS altitude,
      count(*) FILTER (WHERE tmax IS NULL OR isnan(tmax)) AS tmax,
      count(*) FILTER (WHERE tmin IS NULL OR isnan(tmin)) AS tmin,
      count(*) FILTER (WHERE tmean IS NULL OR isnan(tmean)) AS tmean,
      count(*) FILTER (WHERE rh IS NULL OR isnan(rh)) AS rh,
      count(*) FILTER (WHERE wind IS NULL OR isnan(wind)) AS wind,
      count(*) FILTER (WHERE radiation IS NULL OR isnan(radiation)) AS radiation,
      count(*) FILTER (WHERE rain IS NULL OR isnan(rain)) AS rain,
      count(*) FILTER (WHERE ndvi IS NULL OR isnan(ndvi)) AS ndvi,
      count(*) FILTER (WHERE region IS NULL) AS region,
      count(*) FILTER (WHERE area_ha IS NULL OR isnan(area_ha)) AS area_ha,
      count(*) FILTER (WHERE production_t IS NULL OR isnan(production_t)) AS production_t,
      count(*) FILTER (WHERE yield_sc_ha IS NULL OR isnan(yield_sc_ha)) AS yield_sc_ha
    FROM panel_daily)
  ON COLUMNS(* EXCLUDE (_rows)) INTO NAME column_name VALUE m)
""", body="""
SELECT column_name, m * 100.0 / _rows AS null_pct,
       CAST(row_number() OVER (ORDER BY m * 100.0 / _rows DESC, column_name ASC) AS INTEGER) AS rank
FROM counts WHERE _rows > 0
""")

PANEL_PROFILE_SQL = q.with_ctes(q.PREPARED_CTES, q.daily_cte(),
                                f"mo AS ({q.rollup_select(q.MONTHLY_KEYS)})",
                                f"se AS ({q.rollup_select(q.SEASON_KEYS)})", body="""
SELECT 'daily' AS grain, count(*) AS rows, 20 AS columns, avg(yield_sc_ha) AS mean_yield FROM panel_daily
UNION ALL SELECT 'monthly', count(*), 19, avg(yield_sc_ha) FROM mo
UNION ALL SELECT 'season', count(*), 17, avg(yield_sc_ha) FROM se
""")

REGION_SEASON_YIELD_SQL = q.with_ctes(q.PREPARED_CTES, body=f"""
SELECT region, season, {q.label_start_sql('season')} AS season_start, count(DISTINCT entity) AS sites,
       count(*) AS reports, sum(area_ha) AS area_ha, sum(production_t) AS production_t,
       sum(production_t) * (1000.0 / 60.0) / sum(area_ha) AS yield_sc_ha
FROM yield_prepared WHERE region IS NOT NULL GROUP BY region, season
""")

HARVEST_CONFLICTS_SQL = q.with_ctes(q.PREPARED_CTES, body="""
SELECT entity, season, count(*) AS reports,
       count(DISTINCT {'r': region, 'a': area_ha, 'p': production_t}) AS distinct_reports,
       min(production_t) AS min_production_t, max(production_t) AS max_production_t,
       count(DISTINCT {'r': region, 'a': area_ha, 'p': production_t}) > 1 AS conflicting
FROM yield_prepared GROUP BY entity, season HAVING count(*) > 1
""")

REGION_CHANGES_SQL = q.with_ctes(q.PREPARED_CTES, f"""
h AS (SELECT DISTINCT entity, season, region, {q.label_start_sql('season')} AS ss
      FROM yield_prepared WHERE region IS NOT NULL),
s AS (SELECT DISTINCT entity, ss, season FROM h),
p AS (SELECT entity, ss, season, lag(ss) OVER (PARTITION BY entity ORDER BY ss) AS pss,
             lag(season) OVER (PARTITION BY entity ORDER BY ss) AS prev_season FROM s)
""", body="""
SELECT h.entity, h.season, h.region, p.prev_season,
       (SELECT min(h2.region) FROM h h2 WHERE h2.entity = h.entity AND h2.ss = p.pss) AS prev_region
FROM h JOIN p ON p.entity = h.entity AND p.ss = h.ss
WHERE p.pss IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM h h3 WHERE h3.entity = h.entity AND h3.ss = p.pss AND h3.region = h.region)
""")

SITE_NAME_RECONCILIATION_SQL = f"""
WITH n AS (
  SELECT 'weather' AS source, entity AS raw_name, {q.strip_sql('entity')} AS clean_name FROM weather_daily
  UNION ALL SELECT 'water', entity, {q.strip_sql('entity')} FROM water_daily
  UNION ALL SELECT 'ndvi', entity_raw, {q.recover_name_sql('entity_raw')} FROM ndvi_readings
  UNION ALL SELECT 'harvest', entity, {q.strip_sql('entity')} FROM harvest_reports)
SELECT source, raw_name, clean_name,
       clean_name IN (SELECT entity FROM study_sites WHERE entity IS NOT NULL) AS in_study,
       count(*) AS rows
FROM n GROUP BY source, raw_name, clean_name
"""

LATE_DELIVERY_REPORT_SQL = f"""
WITH w AS (SELECT {q.strip_sql('entity')} AS site, {q.date_sql('obs_date')} AS obs_date, received_at
           FROM weather_daily),
d AS (SELECT site, obs_date, count(*) AS n,
             count(*) FILTER (WHERE received_at > CAST(obs_date AS TIMESTAMP) + INTERVAL 7 DAY) AS late,
             max(CAST(received_at AS DATE) - obs_date) AS delay
      FROM w WHERE obs_date IS NOT NULL GROUP BY 1, 2)
SELECT site, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       CAST(sum(n) AS BIGINT) AS rows, CAST(sum(late) AS BIGINT) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS redelivered_rows
FROM d GROUP BY 1, 2, 3
"""

QUARANTINE_HARVEST_ROWS_SQL = f"""
SELECT season, entity, region, area_ha, production_text, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN production_text IS NULL OR NOT regexp_matches(replace(production_text, ',', '.'),
                '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN 'bad_production' END,
      CASE WHEN area_ha IS NULL OR area_ha <= 0 THEN 'bad_area' END,
      CASE WHEN NOT coalesce(regexp_matches(season, '^[0-9]{{2}}/[0-9]{{2}}$')
                AND CAST(substring(season, 4, 2) AS INTEGER)
                    = (CAST(substring(season, 1, 2) AS INTEGER) + 1) % 100, false)
           THEN 'bad_season' END,
      CASE WHEN entity IS NULL OR entity <> {q.strip_sql('entity')}
                OR entity <> nfc_normalize(entity) THEN 'bad_name' END,
      CASE WHEN region IS NULL THEN 'missing_region' END], lambda x: x IS NOT NULL) AS reasons
  FROM harvest_reports) t
WHERE len(reasons) > 0
"""

_F = q.nan_null_sql
QUARANTINE_WEATHER_ROWS_SQL = f"""
SELECT entity, obs_date, soil, altitude, latitude, longitude, tmax, tmin, tmean, rh, wind,
       radiation, rain, sunshine, received_at, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN ({q.date_sql('obs_date')}) IS NULL THEN 'bad_date' END,
      CASE WHEN entity IS NULL OR entity <> {q.strip_sql('entity')} OR {q.strip_sql('entity')} = ''
           THEN 'bad_name' END,
      CASE WHEN coalesce({_F('rh')} > 100, false) THEN 'rh_over_100' END,
      CASE WHEN coalesce({_F('tmax')} < {_F('tmin')}, false) THEN 'temp_order' END,
      CASE WHEN {_F('tmax')} IS NULL OR {_F('tmin')} IS NULL OR {_F('tmean')} IS NULL
             OR {_F('rh')} IS NULL OR {_F('wind')} IS NULL OR {_F('radiation')} IS NULL
             OR {_F('rain')} IS NULL THEN 'missing_measure' END], lambda x: x IS NOT NULL) AS reasons
  FROM weather_daily) t
WHERE len(reasons) > 0
"""

UPSERT_WEATHER_DAYS_SQL = f"""
WITH k AS (SELECT {q.strip_sql('entity')} AS site, {q.date_sql('obs_date')} AS obs_date, soil,
                  {_F('altitude')} AS altitude, {_F('tmax')} AS tmax, {_F('tmin')} AS tmin,
                  {_F('tmean')} AS tmean, {_F('rh')} AS rh, {_F('wind')} AS wind,
                  {_F('radiation')} AS radiation, {_F('rain')} AS rain, received_at
           FROM weather_daily),
r AS (SELECT *, row_number() OVER (PARTITION BY site, obs_date
                 ORDER BY received_at DESC NULLS LAST, rain DESC NULLS LAST, tmax DESC NULLS LAST,
                          tmin DESC NULLS LAST, tmean DESC NULLS LAST, rh DESC NULLS LAST,
                          wind DESC NULLS LAST, radiation DESC NULLS LAST, altitude DESC NULLS LAST,
                          soil DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY site, obs_date) AS deliveries
      FROM k WHERE obs_date IS NOT NULL)
SELECT site, obs_date, soil, altitude, tmax, tmin, tmean, rh, wind, radiation, rain, received_at,
       deliveries
FROM r WHERE rn = 1
"""

RUN_REPORT_SQL = """
WITH l AS (
  SELECT log_id, line_no, line,
         contains(line, '--- RESUMO FINAL DOS RESULTADOS ---') AS is_header,
         contains(line, '--- RESUMO FINAL DOS RESULTADOS ---') OR NOT contains(line, 'INFO')
           OR NOT contains(line, '|') AS is_break
  FROM run_logs),
m AS (SELECT *, max(CASE WHEN is_header THEN line_no END) OVER w AS hdr,
             max(CASE WHEN is_break THEN line_no END) OVER w AS brk
      FROM l WINDOW w AS (PARTITION BY log_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
hb AS (SELECT log_id, line_no AS hdr, row_number() OVER (PARTITION BY log_id ORDER BY line_no) AS block_no,
              count(*) OVER (PARTITION BY log_id) AS n_blocks
       FROM l WHERE is_header),
b AS (SELECT m.log_id, m.line_no, m.line, hb.block_no, hb.n_blocks, string_split(m.line, '|') AS parts
      FROM m JOIN hb ON hb.log_id = m.log_id AND hb.hdr = m.hdr
      WHERE NOT m.is_break AND m.brk = m.hdr),
p AS (SELECT log_id, line_no, block_no, n_blocks,
             regexp_extract(substr(parts[1], instr(parts[1], 'INFO -') + 6), '^\\s*(\\S+)', 1) AS model,
             instr(parts[1], 'INFO -') > 0 AS has_info,
             CASE WHEN len(string_split(parts[2], ':')) >= 2
                  THEN try_cast(trim(string_split(parts[2], ':')[2]) AS DOUBLE) END AS r2,
             CASE WHEN instr(parts[3], ':') > 0
                  THEN try_cast(trim(split_part(substr(parts[3], instr(parts[3], ':') + 1), 'sc/ha', 1)) AS DOUBLE) END AS rmse,
             len(parts) AS n_parts
      FROM b),
v AS (SELECT * FROM p WHERE n_parts = 3 AND has_info AND model <> '' AND r2 IS NOT NULL AND rmse IS NOT NULL),
last AS (SELECT log_id, block_no, n_blocks, model, arg_max(r2, line_no) AS r2, arg_max(rmse, line_no) AS rmse
         FROM v GROUP BY log_id, block_no, n_blocks, model)
"""

RUN_REPORT_SQL, RUN_HISTORY_SQL = (
    RUN_REPORT_SQL + "SELECT log_id, model, r2, rmse FROM last WHERE block_no = n_blocks",
    RUN_REPORT_SQL + "SELECT log_id, CAST(block_no AS INTEGER) AS block_no, model, r2, rmse, "
                     "block_no = n_blocks AS is_latest FROM last",
)


def _correlation_sql(cols) -> str:
    pairs = []
    for a in cols:
        for b in cols:
            n = f"regr_count({b}, {a})"
            sxx, syy, sxy = f"regr_sxx({b}, {a})", f"regr_syy({b}, {a})", f"regr_sxy({b}, {a})"
            ok = f"{n} >= 2 AND {sxx} > 0 AND {syy} > 0"
            r = "1.0" if a == b else f"least(1.0, greatest(-1.0, {sxy} / sqrt({sxx} * {syy})))"
            pairs.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST({n} AS BIGINT) AS n, "
                         f"CASE WHEN {ok} THEN {r} END AS r FROM fm")
    return "\nUNION ALL ".join(pairs)


def _feature_correlations_sql() -> str:
    from cropcast.plans.features import FEATURES_MONTHLY_SQL
    clean = ", ".join(f"{q.nan_null_sql(c)} AS {c}" for c in CORRELATION_COLUMNS)
    return (f"WITH fm AS (SELECT {clean} FROM ({FEATURES_MONTHLY_SQL}) x)\n"
            + _correlation_sql(CORRELATION_COLUMNS))


FEATURE_CORRELATIONS_SQL = _feature_correlations_sql()


def site_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: reported seasons, mean yield and the linear yield trend
    (bags per hectare per year) over all cleaned harvest reports."""
    h = clean_yield(read_raw(spark, data_dir, "harvest_reports")).withColumn(
        "season_start", season_start_of_label("season").cast("double"))
    return h.groupBy("entity").agg(
        F.count_distinct("season").alias("seasons"), F.count(F.lit(1)).alias("reports"),
        F.avg("yield_sc_ha").alias("mean_yield"),
        F.regr_slope("yield_sc_ha", "season_start").alias("trend_per_year"),
        F.regr_r2("yield_sc_ha", "season_start").alias("trend_r2"))


def season_rain_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study site and season: rain of the crop months, each day counted once
    by its latest delivery, the site's mean and spread over its seasons, and the
    standardised anomaly."""
    days = merge_days(None, read_raw(spark, data_dir, "weather_daily")).withColumnRenamed("site", "entity")
    days = filter_season_months(filter_entities(days, read_raw(spark, data_dir, "study_sites")))
    per = with_season(days).groupBy("entity", "season", "season_start").agg(
        F.coalesce(F.sum("rain"), F.lit(0.0)).alias("rain_total"))
    w = Window.partitionBy("entity")
    out = per.withColumns({"site_mean": F.avg("rain_total").over(w),
                           "site_sd": F.stddev_samp("rain_total").over(w)})
    return out.withColumn("anomaly", F.when(F.col("site_sd") > 0, (F.col("rain_total") - F.col("site_mean"))
                                            / F.col("site_sd")))


SITE_YIELD_TREND_SQL = q.with_ctes(q.PREPARED_CTES, body=f"""
SELECT entity, count(DISTINCT season) AS seasons, count(*) AS reports, avg(yield_sc_ha) AS mean_yield,
       regr_slope(yield_sc_ha, CAST({q.label_start_sql('season')} AS DOUBLE)) AS trend_per_year,
       regr_r2(yield_sc_ha, CAST({q.label_start_sql('season')} AS DOUBLE)) AS trend_r2
FROM yield_prepared GROUP BY entity
""")

SEASON_RAIN_ANOMALY_SQL = f"""
WITH days AS ({UPSERT_WEATHER_DAYS_SQL}),
started AS (SELECT site AS entity, rain, year(obs_date) - CAST(month(obs_date) < 9 AS INT) AS season_start
            FROM days WHERE month(obs_date) NOT BETWEEN 4 AND 8 AND site IN (SELECT entity FROM study_sites)),
per AS (SELECT entity, printf('%02d/%02d', season_start % 100, (season_start + 1) % 100) AS season, season_start,
               coalesce(sum(rain), 0.0) AS rain_total
        FROM started GROUP BY entity, season_start)
""" + """
SELECT entity, season, season_start, rain_total, avg(rain_total) OVER w AS site_mean,
       stddev_samp(rain_total) OVER w AS site_sd,
       CASE WHEN stddev_samp(rain_total) OVER w > 0
            THEN (rain_total - avg(rain_total) OVER w) / stddev_samp(rain_total) OVER w END AS anomaly
FROM per WINDOW w AS (PARTITION BY entity)
"""
