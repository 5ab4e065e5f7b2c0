"""NDVI readings as a stream, kept as monthly means per study site.

A stateful streaming aggregation holds, per (entity, year, month), the sum
and count of rounded readings; its state is checkpointed. Each micro-batch's
updated groups are written under their batch id, so a replayed batch
replaces its own output; the current table is the latest version of each
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropcast.functions import parse_date, season_label, season_start_of_date
from cropcast.operators.panel import clean_ndvi
from cropcast.sources.tables import BATCH_BYTES, stream_raw


def ndvi_stream(spark: SparkSession, source_glob: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    return stream_raw(spark, source_glob, "ndvi_readings", max_bytes)


def monthly_state(readings: DataFrame, sites: DataFrame) -> DataFrame:
    cleaned = clean_ndvi(readings, sites).withColumn("d", parse_date("obs_date")).where(
        F.col("d").isNotNull())
    return cleaned.groupBy("entity", F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.sum("ndvi").alias("ndvi_sum"), F.count("ndvi").alias("ndvi_n"),
        F.count(F.lit(1)).alias("readings"))


def run_monthly(spark: SparkSession, source_glob: str, sites: DataFrame, root: str,
                max_bytes: int = BATCH_BYTES) -> None:
    out = f"{root}/updates"

    def write(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(out))

    q = (monthly_state(ndvi_stream(spark, source_glob, max_bytes), sites).writeStream
         .outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def read_monthly(spark: SparkSession, root: str) -> DataFrame:
    ups = spark.read.parquet(f"{root}/updates")
    latest = ups.groupBy("entity", "year", "month").agg(
        F.max_by(F.struct("ndvi_sum", "ndvi_n", "readings"), "epoch").alias("s"))
    start = (F.col("year") - F.when(F.col("month") < 9, 1).otherwise(0)).cast("int")
    return latest.select(
        "entity", season_label(start).alias("season"), start.alias("season_start"),
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.when(F.col("s.ndvi_n") > 0, F.col("s.ndvi_sum") / F.col("s.ndvi_n")).alias("ndvi"),
        F.col("s.readings").alias("readings"))
