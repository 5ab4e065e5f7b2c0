"""Stage outputs: whole-table and partition-replacing writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a stage table, replacing what was there."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions present in df; others stay untouched.

    Rows are sorted by the partition column inside each task so a task keeps
    one file open at a time; no shuffle concentrates a partition in one task.
    """
    (df.sortWithinPartitions(partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by).parquet(path))


def read_stage(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    return reader.format(fmt).load(path)


def count_by(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
