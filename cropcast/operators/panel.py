"""Cleaning of the three sources and their assembly into panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.config import DOMAIN, WEATHER_MEANS
from cropcast.session import broadcast_limit, materialize
from cropcast.functions import (
    crop_et, nan_to_null, parse_date, parse_decimal, recover_site_name,
    round_half_even, season_label, season_start_of_date, site_key, strip_ws,
    yield_per_area,
)
from cropcast.operators.cleaning import (
    conform, drop_empty_columns, filter_entities, filter_positive_area,
    filter_season_months, nan_to_null_all,
)

HARVEST_REQUIRED = ("season", "entity", "region", "area_ha", "production_text")
WEATHER_POSITION_COLUMNS = ("latitude", "longitude")


def clean_ndvi(readings: DataFrame, sites: DataFrame, decimals: int = 4) -> DataFrame:
    """Site name recovered from the layer label, study sites only, value
    rounded half-to-even. Readings are neither averaged nor deduplicated.

    A tile has thousands of readings but one label, so names are recovered
    once per distinct label: the label dictionary is written to the
    checkpoint folder and measured, and when it fits under the session's
    broadcast threshold it is broadcast to the scan of the readings. A
    dictionary too large to broadcast would need a shuffle of every reading
    to be joined, which costs more than the pattern, so names are then
    recovered row by row on the scan. A stream is cleaned row by row too.
    """
    rounded = round_half_even(nan_to_null("ndvi"), decimals).alias("ndvi")
    if readings.isStreaming:
        named = readings.withColumn("entity", recover_site_name("entity_raw"))
    else:
        labels = materialize(readings.select("entity_raw").distinct().withColumn(
            "entity", recover_site_name("entity_raw")))
        size = labels.agg(F.sum(F.octet_length("entity_raw") + F.octet_length("entity") + 32)).first()[0]
        limit = broadcast_limit(readings.sparkSession)
        if limit >= 0 and (size or 0) <= limit:
            named = readings.join(F.broadcast(labels), "entity_raw")
        else:
            named = readings.withColumn("entity", recover_site_name("entity_raw"))
    # The allow-list is an inner join with the deduplicated sites on a
    # null-safe key; the planner broadcasts the sites when their measured
    # size allows.
    allowed = (sites.select(F.col("entity").alias("_site"))
               .where(F.col("_site").isNotNull()).distinct())
    return named.join(allowed, named["entity"].eqNullSafe(allowed["_site"])).select(
        F.col("obs_date"), rounded, F.col("entity"))


def clean_yield(reports: DataFrame) -> DataFrame:
    """Parse production, drop unusable rows, compute bags per hectare."""
    conform(reports, required=HARVEST_REQUIRED)
    parsed = reports.select(
        strip_ws("entity").alias("entity"), "season", "region", "area_ha",
        parse_decimal("production_text").alias("production_t"),
    )
    usable = filter_positive_area(
        parsed.where(F.col("production_t").isNotNull() & F.col("area_ha").isNotNull()))
    return usable.withColumn("yield_sc_ha", yield_per_area("production_t", "area_ha"))


def clean_weather(weather: DataFrame, months=DOMAIN.season_months) -> DataFrame:
    """Drop all-null and position columns, parse dates, keep crop months.

    The all-null test runs over every input row, before any row is dropped.
    """
    df = nan_to_null_all(drop_empty_columns(weather))
    df = conform(df, drop=WEATHER_POSITION_COLUMNS)
    df = df.withColumn("obs_date", parse_date("obs_date")).where(F.col("obs_date").isNotNull())
    return filter_season_months(df, "obs_date", months)


def parse_water(water: DataFrame, kc: float = DOMAIN.kc) -> DataFrame:
    """Typed daily rain and ET records keyed by a lower-cased site name."""
    df = water.select(
        site_key("entity").alias("site_key"),
        parse_date("obs_date").alias("obs_date"),
        parse_decimal("rain_text").alias("rain"),
        parse_decimal("eto_text").alias("eto"),
    ).where(F.col("obs_date").isNotNull())
    return df.select(
        "site_key", "obs_date", F.year("obs_date").alias("year"), "rain", "eto",
        crop_et("eto", kc).alias("etc"),
    )


def with_season(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Add season label, season start year, calendar year and month."""
    start = season_start_of_date(F.col(date_col))
    return df.withColumns({
        "season_start": start,
        "season": season_label(start),
        "year": F.year(date_col),
        "month": F.month(date_col),
    })


def monthly_ndvi(ndvi: DataFrame) -> DataFrame:
    """Mean cleaned reading per (entity, year, month), all twelve months.

    Partial aggregation runs before the shuffle, so a site holding many
    tiles sends one partial row per task and month, not its readings. The
    season follows from the month, so months are labelled, not readings.
    """
    dated = ndvi.withColumn("obs_date", parse_date("obs_date")).where(F.col("obs_date").isNotNull())
    means = dated.groupBy("entity", F.trunc("obs_date", "month").alias("first_day")).agg(F.avg("ndvi").alias("ndvi"))
    return with_season(means, "first_day").select("entity", "season", "season_start", "year", "month", "ndvi")


DAILY_COLUMNS = (
    "entity", "obs_date", "season", "season_start", "year", "month", "soil",
    "altitude", "tmax", "tmin", "tmean", "rh", "wind", "radiation", "rain",
    "ndvi", "region", "area_ha", "production_t", "yield_sc_ha",
)


def with_measures(weather: DataFrame) -> DataFrame:
    """Cleaned weather with soil and all measures; those that no row has come back as nulls."""
    kinds = {"soil": "string", **{c: "double" for c in (*WEATHER_MEANS, "rain")}}
    return weather.withColumns({c: F.lit(None).cast(kind) for c, kind in kinds.items() if c not in weather.columns})


def assemble_daily(weather: DataFrame, ndvi_months: DataFrame, harvest: DataFrame,
                   sites: DataFrame, strip_weather_names: bool = True) -> DataFrame:
    """One row per weather day of each study site and harvest report.

    weather is cleaned weather, ndvi_months the monthly means, harvest the
    cleaned reports. Both joins are equi-joins whose build side shrinks to
    months and seasons; the planner broadcasts them while their measured
    size allows and falls back to a sort-merge join beyond it. A column
    that cleaning dropped because no row has it comes back as null.
    """
    weather = with_measures(weather)
    if strip_weather_names:
        weather = weather.withColumn("entity", strip_ws("entity"))
    weather = with_season(filter_entities(weather, sites))
    harvest = filter_entities(harvest, sites).select(
        "entity", "season", "region", "area_ha", "production_t", "yield_sc_ha")
    months = ndvi_months.select("entity", "year", "month", "ndvi").where(F.col("ndvi").isNotNull())
    daily = (weather.drop("region")
             .join(months, ["entity", "year", "month"], "inner")
             .join(harvest, ["entity", "season"], "inner"))
    daily = daily.na.drop(subset=["ndvi", "area_ha", "production_t", "yield_sc_ha"])
    return daily.select(*DAILY_COLUMNS)


MEASURE_COLUMNS = WEATHER_MEANS + ("rain", "ndvi", "area_ha", "production_t", "yield_sc_ha")
REPORT = ("area_ha", "production_t", "yield_sc_ha")
_AVERAGED = WEATHER_MEANS + ("ndvi",)


def _rollup(daily: DataFrame, keys: list[str], first_known: bool = False) -> DataFrame:
    """Means, rain total and one harvest report per group.

    Two levels: the daily rows are first reduced per (group, report[, soil,
    region]) with hash aggregation (sums and counts, combined map-side), and
    only that small table is reduced to the groups, where the report is
    chosen and, for first_known, the first-known soil and region are taken
    by their first date. No aggregate over daily rows needs a sort.
    """
    inner = list(keys) + list(REPORT) + (["soil", "region"] if first_known else [])
    level1 = daily.groupBy(*inner).agg(
        *[F.sum(c).alias(f"_s_{c}") for c in _AVERAGED],
        *[F.count(c).alias(f"_n_{c}") for c in _AVERAGED],
        F.sum("rain").alias("_s_rain"),
        *([F.min("obs_date").alias("_first")] if first_known else []))
    aggs = [F.when(F.sum(f"_n_{c}") > 0, F.sum(f"_s_{c}") / F.sum(f"_n_{c}")).alias(c) for c in _AVERAGED]
    aggs.append(F.coalesce(F.sum("_s_rain"), F.lit(0.0)).alias("rain"))
    # Harvest facts of one report of the group, kept together.
    aggs.append(F.min(F.struct(*REPORT)).alias("_report"))
    if first_known:
        # The smallest value breaks a tie between rows of the same first date.
        aggs += [F.min_by(c, F.when(F.col(c).isNotNull(), F.struct("_first", c))).alias(c)
                 for c in ("region", "soil")]
    out = level1.groupBy(*keys).agg(*aggs)
    out = out.withColumns({c: F.col(f"_report.{c}") for c in REPORT})
    lead = list(keys) + (["region", "soil"] if first_known else [])
    return out.select(*lead, *MEASURE_COLUMNS)


def rollup_monthly(daily: DataFrame) -> DataFrame:
    """Daily panel to one row per (entity, season, year, month, region, soil)."""
    keys = ["entity", "season", "season_start", "year", "month", "region", "soil"]
    return _rollup(daily.na.drop(subset=["soil", "region"]), keys)


def rollup_season(daily: DataFrame) -> DataFrame:
    """Daily panel to one row per (entity, season, region, soil); means are
    over days, so NDVI is weighted by days rather than months."""
    keys = ["entity", "season", "season_start", "region", "soil"]
    return _rollup(daily.na.drop(subset=["soil", "region"]), keys)


def rollup_season_by_site(daily: DataFrame) -> DataFrame:
    """Season rollup on (entity, season) alone; soil and region are the first
    non-null value in date order within the group."""
    return _rollup(daily, ["entity", "season", "season_start"], first_known=True)
