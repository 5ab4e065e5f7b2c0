"""Weather deliveries as a stream, merged into a current day table.

Each micro-batch is reduced to one row per (site, day) and written to a
delivery log partitioned by the batch id; rewriting a batch after a restart
replaces its own partition, so nothing is counted twice. The current day
table, partitioned by observation month, is then rebuilt for the months the
batch touched, from the log alone. Season totals and the season panel are
refreshed the same way for the seasons the batch touched. Structured
Streaming's checkpoint records which input files each batch held, so a
restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.config import DOMAIN
from cropcast.functions import gdd, parse_date, season_label, season_start_of_date, strip_ws
from cropcast.operators.merge import DAY_COLUMNS, keyed_deliveries, reduce_days
from cropcast.operators.panel import (
    assemble_daily, clean_ndvi, clean_yield, monthly_ndvi, rollup_season,
)
from cropcast.sources.sinks import write_partitioned
from cropcast.sources.tables import BATCH_BYTES, stream_raw


def obs_month():
    """yyyyMM of the observation day, the day table's partition key."""
    return (F.year("obs_date") * 100 + F.month("obs_date")).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _replace(rows: DataFrame, path: str, *keys: str) -> None:
    """Write the partitions that `rows` belong to, leaving all others as they are.

    Rows are gathered by partition first. Otherwise every task would write a file
    into every month; the planner splits partitions that are large.
    """
    (rows.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


@dataclass
class WeatherStore:
    """Folders of one ingest run under a shared root."""

    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def days(self) -> str:
        return f"{self.root}/days"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def totals(self) -> str:
        return f"{self.root}/season_totals"

    @property
    def panel(self) -> str:
        return f"{self.root}/panel_season"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def season_totals(days: DataFrame) -> DataFrame:
    """Season rain, degree-day and hot-day totals per site over merged days
    in September to March."""
    d = days.where(F.month("obs_date").isin(list(DOMAIN.season_months)))
    start = season_start_of_date("obs_date")
    g = gdd("tmax", "tmin")
    return d.groupBy("site", start.alias("season_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("rain"), F.lit(0.0)).alias("rain_total"),
        F.coalesce(F.sum(g), F.lit(0.0)).alias("gdd_total"),
        F.count(F.when(F.col("tmax") > DOMAIN.hot_tmax, 1)).alias("hot_days"),
    ).select("site", season_label("season_start").alias("season"), "season_start", "days",
             "rain_total", "gdd_total", "hot_days")


class WeatherMerge:
    """foreachBatch handler keeping the day table (and optionally the season
    totals and the season panel) current."""

    def __init__(self, store: WeatherStore, totals: bool = False,
                 panel_inputs: tuple[DataFrame, DataFrame, DataFrame] | None = None):
        self.store = store
        self.totals = totals
        self.panel_inputs = panel_inputs

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        s = self.store
        # One light pass over the dates tells the months touched and the rows without a valid date.
        dates = batch.select(parse_date("obs_date").alias("obs_date"))
        months = {r["obs_month"]: r["count"] for r in dates.groupBy(obs_month().alias("obs_month")).count().collect()}
        rejected = months.pop(None, 0)
        _replace(spark.range(1).select(F.lit(rejected).cast("long").alias("rows"), F.lit(epoch).alias("epoch")), s.rejected, "epoch")
        if not months:
            return
        reduced = reduce_days(keyed_deliveries(batch)).withColumn("obs_month", obs_month())
        _replace(reduced.withColumn("epoch", F.lit(epoch)), s.log, "obs_month", "epoch")
        log = spark.read.parquet(s.log).where(F.col("obs_month").isin(list(months)))
        # Months that no other batch has touched are merged already and only copied.
        shared = [r["obs_month"] for r in log.where(F.col("epoch") != epoch).select("obs_month").distinct().collect()]
        if len(shared) < len(months):
            write_partitioned(log.where(~F.col("obs_month").isin(shared)).select(*DAY_COLUMNS, "obs_month"), s.days, "obs_month")
        if shared:
            days = reduce_days(log.where(F.col("obs_month").isin(shared)).select(*DAY_COLUMNS))
            _replace(days.withColumn("obs_month", obs_month()), s.days, "obs_month")
        starts = sorted({(m // 100) - (1 if m % 100 < 9 else 0) for m in months})
        # By the partition key, so that only these seasons' files are read.
        first = F.floor(F.col("obs_month") / 100) - F.when(F.col("obs_month") % 100 < DOMAIN.season_start_month, 1).otherwise(0)
        touched = spark.read.parquet(s.days).where(first.isin(starts))
        if self.totals:
            _replace(season_totals(touched.select(*DAY_COLUMNS)), s.totals, "season_start")
        if self.panel_inputs is not None:
            ndvi, harvest, sites = self.panel_inputs
            weather = touched.select(F.col("site").alias("entity"), "obs_date", "soil", "altitude", "tmax",
                                     "tmin", "tmean", "rh", "wind", "radiation", "rain").where(
                F.month("obs_date").isin(list(DOMAIN.season_months)))
            panel = rollup_season(assemble_daily(weather, ndvi, harvest, sites))
            _replace(panel, s.panel, "season_start")


def weather_stream(spark: SparkSession, source_glob: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw weather deliveries read as a file stream, oldest files first."""
    return stream_raw(spark, source_glob, "weather_daily", max_bytes)


def run_ingest(spark: SparkSession, source_glob: str, store: WeatherStore, totals: bool = False,
               panel_inputs=None, max_bytes: int = BATCH_BYTES) -> None:
    """Process every available delivery file, then stop (restartable)."""
    handler = WeatherMerge(store, totals, panel_inputs)
    q = (weather_stream(spark, source_glob, max_bytes).writeStream
         .foreachBatch(handler).option("checkpointLocation", store.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_days(spark: SparkSession, store: WeatherStore) -> DataFrame:
    return spark.read.parquet(store.days).select(*DAY_COLUMNS)


def read_totals(spark: SparkSession, store: WeatherStore) -> DataFrame:
    return spark.read.parquet(store.totals).select(
        "site", "season", "season_start", "days", "rain_total", "gdd_total", "hot_days")


def read_panel(spark: SparkSession, store: WeatherStore) -> DataFrame:
    cols = ["entity", "season", "season_start", "region", "soil", "altitude", "tmax", "tmin", "tmean",
            "rh", "wind", "radiation", "rain", "ndvi", "area_ha", "production_t", "yield_sc_ha"]
    return spark.read.parquet(store.panel).select(*cols)


def panel_inputs(spark: SparkSession, ndvi_raw: DataFrame, harvest_raw: DataFrame,
                 sites: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Static sides of the season panel: monthly NDVI, cleaned harvest, sites."""
    ndvi = monthly_ndvi(clean_ndvi(ndvi_raw, sites)).cache()
    harvest = clean_yield(harvest_raw).cache()
    return ndvi, harvest, sites.cache()
