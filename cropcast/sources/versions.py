"""Tables that are replaced as a whole, and results that are kept for the inputs they were made from.

Each write goes to a folder of its own. Only when it is complete does one small
file, appended to the table's list of versions, make it the current one. A write
that breaks off midway leaves the last good version in place, and readers of an older
version are not disturbed, as nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast import __version__
from cropcast.session import checkpoint_root

VERSION_SCHEMA = "number long, version string, written_at timestamp"


def store_root(spark: SparkSession) -> str:
    """The folder in spark.cropcast.store.dir, or one under the checkpoint folder."""
    return spark.conf.get("spark.cropcast.store.dir", None) or f"{checkpoint_root(spark)}/store"


def versions(spark: SparkSession, path: str) -> DataFrame:
    """All complete versions of a table: number, version and written_at; empty if there is none yet."""
    try:
        return spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSION_SCHEMA)


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a table, or None before its first write."""
    last = versions(spark, path).orderBy(F.desc("number"), F.desc("version")).first()
    return None if last is None else spark.read.parquet(f"{path}/data/{last.version}")


def write_version(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a table as its new current version, and return that. `df` may read the version before."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    number = (versions(spark, path).agg(F.max("number")).first()[0] or 0) + 1
    df.write.parquet(f"{path}/data/{version}", partitionBy=partition_by)
    row = spark.range(1, numPartitions=1).select(F.lit(number).cast("long").alias("number"), F.lit(version).alias("version"),
                                                 F.current_timestamp().alias("written_at"))
    row.write.mode("append").parquet(f"{path}/versions")
    return spark.read.parquet(f"{path}/data/{version}")


def fingerprint(df: DataFrame, *settings: object) -> str:
    """A name for the rows of a table, in any order, the settings used with them and this package's version."""
    rows = df.select(F.xxhash64(*df.columns).alias("a"), F.xxhash64(F.lit(1), *df.columns).alias("b"))
    sums = rows.agg(F.count(F.lit(1)), *(F.sum(F.col(c).cast("decimal(38,0)")) for c in "ab")).first()
    return hashlib.sha256(repr((__version__, df.dtypes, tuple(map(str, sums)), settings)).encode()).hexdigest()[:32]


def remembered(spark: SparkSession, name: str, key: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The stored result for a key from `fingerprint`; it is made, and stored, if there is none yet."""
    path = f"{store_root(spark)}/{name}/{key}"
    found = read_version(spark, path)
    return write_version(make(), path) if found is None else found


METRIC_SCHEMA = "job string, metric string, value double, recorded_at timestamp"


def record_metrics(spark: SparkSession, job: str, **values: float) -> None:
    """Append figures that a job reports beside its result, such as the number of rows it removed."""
    rows = spark.createDataFrame([(job, name, float(value)) for name, value in values.items()],
                                 "job string, metric string, value double").coalesce(1)
    rows.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(f"{store_root(spark)}/metrics")


def recorded_metrics(spark: SparkSession) -> DataFrame:
    """All figures that jobs have reported: job, metric, value, recorded_at."""
    return spark.read.schema(METRIC_SCHEMA).parquet(f"{store_root(spark)}/metrics")
