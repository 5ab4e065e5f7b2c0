"""Model-input tables built from the feature panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.config import DAILY_SEQUENCE_FEATURES, DOMAIN, MODEL_FEATURES
from cropcast.functions import strip_ws, yield_per_area_unrounded
from cropcast.functions.parse import parse_decimal
from cropcast.operators import model_inputs as mi
from cropcast.operators.features import daily_order
from cropcast.operators.panel import rollup_season
from cropcast.plans import sql_common as q
from cropcast.plans.features import (
    build_features_daily, build_features_monthly, build_features_season,
)
from cropcast.plans.panels import build_daily
from cropcast.sources import read_raw
from cropcast.sources.versions import record_metrics

TEST = DOMAIN.test_season


def train_rows(test: str = TEST):
    """Condition selecting training rows: every season but the test season."""
    return F.col("season") != F.lit(test)


def holdout_split(spark: SparkSession, data_dir: str, test: str | int = TEST) -> DataFrame:
    """Season panel keys flagged train or test; fails when a side is empty."""
    panel = rollup_season(build_daily(spark, data_dir))
    return mi.holdout_split(panel, test).select(
        "entity", "season", "season_start", "region", "soil", "is_test")


def scaled_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    fm = build_features_monthly(spark, data_dir)
    return mi.flag_test(mi.minmax_scale(fm, MODEL_FEATURES, train_rows()))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly model features min-max scaled with training-row bounds."""
    return scaled_monthly(spark, data_dir).select(
        "entity", "season", "year", "month", "region", "soil", "is_test", "x")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of site, region, soil and season over the monthly features."""
    return mi.category_dictionary(build_features_monthly(spark, data_dir))


def season_sequences_daily(spark: SparkSession, data_dir: str, steps: int = 210) -> DataFrame:
    """Ordered, scaled daily feature vectors per site-season, cut and zero-padded."""
    fd = build_features_daily(spark, data_dir)
    scaled = mi.minmax_scale(fd, DAILY_SEQUENCE_FEATURES, train_rows())
    seqs = mi.build_sequences(scaled, ["entity", "season", "season_start"], daily_order(fd), "x",
                              steps, len(DAILY_SEQUENCE_FEATURES), carry=["yield_sc_ha"])
    return mi.flag_test(seqs).select("entity", "season", "season_start", "seq", "seq_len",
                                     "yield_sc_ha", "is_test")


def monthly_sequences(spark: SparkSession, data_dir: str, steps: int) -> DataFrame:
    scaled = scaled_monthly(spark, data_dir)
    seqs = mi.build_sequences(scaled, ["entity", "season", "season_start"],
                              ["year", "month", "region", "soil"], "x", steps, len(MODEL_FEATURES),
                              carry=["yield_sc_ha", "area_ha", "production_t", "soil", "region"])
    return mi.flag_test(seqs)


def season_sequences_monthly(spark: SparkSession, data_dir: str, steps: int = 7) -> DataFrame:
    """Ordered, scaled monthly feature vectors per site-season, cut and zero-padded."""
    return monthly_sequences(spark, data_dir, steps).select(
        "entity", "season", "season_start", "seq", "seq_len", "yield_sc_ha", "is_test")


def sequence_summaries(spark: SparkSession, data_dir: str, steps: int = 12) -> DataFrame:
    """Per-feature mean and max over each zero-padded monthly sequence."""
    seqs = monthly_sequences(spark, data_dir, steps)
    return mi.sequence_summary(seqs, len(MODEL_FEATURES), steps).select(
        "entity", "season", "seq_mean", "seq_max")


def build_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = build_features_season(spark, data_dir)
    codes = mi.category_dictionary(fs)
    scaled = mi.minmax_scale(fs, MODEL_FEATURES, train_rows(), out="_f")
    coded = mi.attach_codes(scaled, codes, ["soil", "region", "entity"])
    x = F.concat("_f", F.array(*[F.col(f"{c}_code").cast("double") for c in ("soil", "region", "entity")]))
    return mi.flag_test(coded).select(
        "entity", "season", "season_start", "region", "soil", "is_test", x.alias("x"),
        F.col("yield_sc_ha").alias("label"), "area_ha", "production_t")


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-grain model input: scaled features plus codes, yield as label."""
    return build_model_matrix(spark, data_dir).select(
        "entity", "season", "region", "soil", "is_test", "x", "label")


def cv_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Contiguous, unshuffled k-fold assignment of the training season rows."""
    panel = rollup_season(build_daily(spark, data_dir)).where(train_rows())
    return mi.contiguous_folds(panel, ["season_start", "region", "soil"], k).select(
        "entity", "season", "region", "soil", "position", "fold")


def yield_outlier_filter(spark: SparkSession, data_dir: str,
                         floor: float = DOMAIN.low_yield_floor) -> DataFrame:
    """Harvest reports at or above the yield floor (unrounded yield); the number below it goes to the table of metrics."""
    h = read_raw(spark, data_dir, "harvest_reports").select(
        strip_ws("entity").alias("entity"), "season", "region", "area_ha",
        parse_decimal("production_text").alias("production_t"))
    h = h.where(F.col("production_t").isNotNull() & F.col("area_ha").isNotNull()
                & (F.col("area_ha") > 0))
    h = h.withColumn("yield_sc_ha", yield_per_area_unrounded("production_t", "area_ha"))
    kept, removed = mi.filter_low_yield(h, floor)
    record_metrics(spark, "yield_outlier_filter", rows_below_yield_floor=removed)
    return kept


def season_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target, area, production, soil and region from each site-season's first day."""
    fd = build_features_daily(spark, data_dir)
    order = F.struct(*[F.col(c) for c in daily_order(fd)])
    heads = fd.groupBy("entity", "season", "season_start").agg(
        F.min_by(F.struct("yield_sc_ha", "area_ha", "production_t", "soil", "region"), order).alias("_h"),
        F.count(F.lit(1)).alias("rows"))
    return heads.select("entity", "season", "season_start",
                        *[F.col(f"_h.{c}").alias(c) for c in
                          ("yield_sc_ha", "area_ha", "production_t", "soil", "region")], "rows")


def training_sample(spark: SparkSession, data_dir: str, n: int = 1000,
                    seed: int = DOMAIN.seed) -> DataFrame:
    """Seeded sample of up to n training rows of the monthly features."""
    fm = build_features_monthly(spark, data_dir).where(train_rows())
    return mi.seeded_sample(fm, n, seed).select(
        "entity", "season", "season_start", "year", "month", "region", "soil", "yield_sc_ha")


# ---------------------------------------------------------------- reference SQL

def _season_ctes() -> list[str]:
    return [q.PREPARED_CTES, q.daily_cte(), f"ps AS ({q.rollup_select(q.SEASON_KEYS)})"]


HOLDOUT_SPLIT_SQL = q.with_ctes(*_season_ctes(), body=f"""
SELECT entity, season, season_start, region, soil, season = '{TEST}' AS is_test FROM ps
""")

CV_FOLDS_SQL = q.with_ctes(*_season_ctes(), """
t AS (SELECT entity, season, region, soil,
             CAST(row_number() OVER (ORDER BY entity, season_start, region, soil) - 1 AS INTEGER) AS position,
             count(*) OVER () AS n
      FROM ps WHERE season <> '23/24')
""", body="""
SELECT entity, season, region, soil, position,
       CAST(CASE WHEN position < (n % 5) * (n // 5 + 1) THEN position // (n // 5 + 1)
                 ELSE (n % 5) + (position - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold
FROM t
""")

YIELD_OUTLIER_FILTER_SQL = f"""
SELECT entity, season, region, area_ha, production_t, yield_sc_ha FROM (
  SELECT *, production_t * 1000.0 / 60.0 / area_ha AS yield_sc_ha FROM (
    SELECT {q.strip_sql('entity')} AS entity, season, region, area_ha,
           {q.decimal_sql('production_text')} AS production_t FROM harvest_reports) h
  WHERE production_t IS NOT NULL AND area_ha IS NOT NULL AND area_ha > 0) y
WHERE yield_sc_ha >= 10
"""


def _features_monthly_sql() -> str:
    from cropcast.plans.features import FEATURES_MONTHLY_SQL
    return FEATURES_MONTHLY_SQL


def _scaled_sql(source_sql: str, keys: str, extra: str = "") -> str:
    z = {c: f"coalesce({q.nan_null_sql(c)}, 0.0)" for c in MODEL_FEATURES}
    zcols = ", ".join(f"{v} AS {c}" for c, v in z.items())
    bounds = ", ".join(f"min({c}) FILTER (WHERE season <> '{TEST}') AS lo_{c}, "
                       f"max({c}) FILTER (WHERE season <> '{TEST}') AS hi_{c}" for c in MODEL_FEATURES)
    vals = ", ".join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END"
                     for c in MODEL_FEATURES)
    return f"""
WITH src AS ({source_sql}),
z AS (SELECT {keys}, season, yield_sc_ha {extra}, {zcols} FROM src),
b AS (SELECT {bounds} FROM z)
SELECT {keys}, season, season = '{TEST}' AS is_test, [{vals}] AS x, yield_sc_ha {extra}
FROM z, b"""


SCALED_FEATURES_SQL = f"""
SELECT entity, season, year, month, region, soil, is_test, x FROM (
{_scaled_sql(_features_monthly_sql(), "entity, year, month, region, soil")}) s
"""

_CODES = """
SELECT 'entity' AS column_name, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT entity AS value FROM src WHERE entity IS NOT NULL) e
UNION ALL
SELECT 'region', value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER)
FROM (SELECT DISTINCT region AS value FROM src WHERE region IS NOT NULL) r
UNION ALL
SELECT 'soil', value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER)
FROM (SELECT DISTINCT soil AS value FROM src WHERE soil IS NOT NULL) s
UNION ALL
SELECT 'season', value, CAST(row_number() OVER (ORDER BY ss, value) - 1 AS INTEGER)
FROM (SELECT DISTINCT season AS value, season_start AS ss FROM src WHERE season IS NOT NULL) t
"""

CATEGORY_CODES_SQL = f"WITH src AS ({_features_monthly_sql()})\n{_CODES}"


def _model_matrix_sql() -> str:
    from cropcast.plans.features import FEATURES_SEASON_SQL
    scaled = _scaled_sql(FEATURES_SEASON_SQL, "entity, region, soil")
    return f"""
WITH src AS ({FEATURES_SEASON_SQL}),
codes AS ({_CODES}),
sc AS ({scaled})
SELECT sc.entity, sc.season, sc.region, sc.soil, sc.is_test,
       list_concat(sc.x, [CAST(coalesce(cs.code, -1) AS DOUBLE), CAST(coalesce(cr.code, -1) AS DOUBLE),
                          CAST(coalesce(ce.code, -1) AS DOUBLE)]) AS x,
       sc.yield_sc_ha AS label
FROM sc
LEFT JOIN codes cs ON cs.column_name = 'soil' AND cs.value = sc.soil
LEFT JOIN codes cr ON cr.column_name = 'region' AND cr.value = sc.region
LEFT JOIN codes ce ON ce.column_name = 'entity' AND ce.value = sc.entity
"""


MODEL_MATRIX_SQL = _model_matrix_sql()


def _season_heads_sql() -> str:
    from cropcast.plans.features import FEATURES_DAILY_SQL
    order = ("obs_date, rain, tmax, tmin, tmean, rh, wind, radiation, ndvi, soil, altitude, region, "
             "area_ha, production_t, yield_sc_ha")
    nf = ", ".join(f"{c.strip()} NULLS FIRST" for c in order.split(","))
    return f"""
WITH fd AS ({FEATURES_DAILY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY entity, season ORDER BY {nf}) AS rn,
             count(*) OVER (PARTITION BY entity, season) AS rows FROM fd)
SELECT entity, season, season_start, yield_sc_ha, area_ha, production_t, soil, region, rows
FROM r WHERE rn = 1
"""


SEASON_HEADS_SQL = _season_heads_sql()
