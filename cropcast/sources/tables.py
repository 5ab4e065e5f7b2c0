"""The raw input tables, one Parquet dataset each under a data folder."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "weather_daily": _schema(
        ("entity", S), ("obs_date", S), ("soil", S), ("altitude", D),
        ("latitude", D), ("longitude", D), ("tmax", D), ("tmin", D),
        ("tmean", D), ("rh", D), ("wind", D), ("radiation", D), ("rain", D),
        ("sunshine", D), ("received_at", TS)),
    "water_daily": _schema(
        ("obs_date", S), ("entity", S), ("rain_text", S), ("eto_text", S)),
    "ndvi_readings": _schema(("obs_date", S), ("ndvi", D), ("entity_raw", S)),
    "harvest_reports": _schema(
        ("season", S), ("entity", S), ("region", S), ("area_ha", D),
        ("production_text", S)),
    "study_sites": _schema(("entity", S)),
    "run_logs": _schema(("log_id", S), ("line_no", I), ("line", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


#: Bytes of files that one micro-batch of a stream takes in.
BATCH_BYTES = 1 << 30


def stream_raw(spark: SparkSession, source_glob: str, name: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """A raw table's files as a stream, oldest first.

    Each micro-batch updates stored tables, which costs the same for a small file as
    for many. So a batch is bounded by its bytes and not by a number of files.
    """
    return (spark.readStream.schema(RAW_SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes)
            .option("latestFirst", False).parquet(source_glob))


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the raw tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "data_dir"):
            raise AttributeError(name)
        return read_raw(self.spark, self.data_dir, name)
