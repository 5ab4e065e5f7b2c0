"""Helpers shared by the corpus operators: reading tables, sized joins, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cropcast.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Largest table that is sent whole to every task.
BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet dataset of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _bytes(column: Column, kind: DataType) -> Column:
    """About how many bytes a value takes in memory."""
    if isinstance(kind, ArrayType):
        width = 32 if isinstance(kind.elementType, StructType) else 8
        return F.lit(24) + F.greatest(F.size(column), F.lit(0)) * width
    if isinstance(kind, (StringType, BinaryType)):
        return F.lit(24) + F.coalesce(F.octet_length(column), F.lit(0))
    return F.lit(24 if isinstance(kind, StructType) else 8)


def sized(table: DataFrame) -> DataFrame:
    """A table that is usually small, ready to be joined to a large one.

    It is written to the checkpoint folder and measured. Up to BROADCAST_BYTES
    it is marked for broadcast; beyond that Spark shuffles both sides and
    splits skewed keys.
    """
    table = materialize(table)
    row = sum((_bytes(F.col("`" + f.name.replace("`", "``") + "`"), f.dataType) for f in table.schema), F.lit(16))
    small = (table.agg(F.sum(row.cast("long"))).first()[0] or 0) <= BROADCAST_BYTES
    return F.broadcast(table) if small else table


def join_sized(left: DataFrame, right: DataFrame, on, how: str = "left") -> DataFrame:
    """Join with a side that is usually small, see `sized`."""
    return left.join(sized(right), on, how)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with its component's smallest node.

    `edges` has columns a and b of one orderable type; self-loops, repeated
    edges and nulls are ignored. Returns (node, component), one row per node
    with an edge. Alternates two star contractions: each node first hangs its
    larger neighbours on its smallest one, then hangs its smaller neighbours
    there, until nothing moves. The number of steps grows with the logarithm of
    the longest path, hubs are aggregated before the shuffle, and each step is
    checkpointed.
    """
    edges = materialize(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        hung = (both.join(low, "a").filter("b > a")
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(
            hung.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
