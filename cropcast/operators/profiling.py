"""Table profiles: null rates, sizes, distinct counts, correlations, quantiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropcast.session import ship_package


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _long_form(row_struct_cols: list) -> DataFrame:
    return F.inline(F.array(*row_struct_cols))


def missing_report(df: DataFrame) -> DataFrame:
    """Percent of null (or NaN) values per column, highest first.

    One aggregate pass yields a single row of counts; it is unpivoted into
    one row per column and ranked (the ranked table has one row per column).
    """
    def missing(c):
        cond = F.col(c).isNull() | F.isnan(F.col(c)) if _is_double(df, c) else F.col(c).isNull()
        return F.count(F.when(cond, 1)).alias(f"m_{c}")
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(c) for c in df.columns])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("m")) for c in df.columns]
    long = counts.where(F.col("_rows") > 0).select("_rows", F.inline(F.array(*pairs)))
    long = long.withColumn("null_pct", F.col("m") * 100.0 / F.col("_rows"))
    rank = Window.orderBy(F.desc("null_pct"), F.asc("column_name"))
    return long.select("column_name", "null_pct", F.row_number().over(rank).cast("int").alias("rank"))


def table_profile(df: DataFrame, grain: str, columns: int, target: str = "yield_sc_ha") -> DataFrame:
    """Row count, column count and mean target of one table."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.avg(target).alias("mean_yield")).select(
        F.lit(grain).alias("grain"), "rows", F.lit(columns).cast("int").alias("columns"), "mean_yield")


def distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, exact nulls and approximate distinct non-null values per column.

    Each value is hashed with its own type (64-bit xxhash), so every column
    becomes one (column, hash) record and a single HyperLogLog++ sketch per
    column is merged map-side: the shuffle carries one partial sketch per
    column and task.
    """
    recs = [F.struct(F.lit(c).alias("column_name"),
                     F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
            for c in df.columns]
    long = df.select(F.inline(F.array(*recs)))
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("h").isNull(), 1)).alias("nulls"),
        F.approx_count_distinct("h", rsd).alias("distinct_approx"))
    return stats.select("column_name", "rows", "nulls", "distinct_approx")


def _pair_moments(values: np.ndarray, pairs: Sequence[tuple[int, int]]) -> np.ndarray:
    """Per pair of columns, over the rows that have both: n, both means, sxx, syy and sxy, one line each."""
    known, out = ~np.isnan(values), np.zeros((6, len(pairs)))
    for at, (i, j) in enumerate(pairs):
        both = known[i] & known[j]
        x, y = values[i][both], values[j][both]
        if len(x):
            # Taken from the first value, the mean of equal values is that value, and their variance exactly 0.
            mean_x, mean_y = x[0] + (x - x[0]).mean(), y[0] + (y - y[0]).mean()
            x, y = x - mean_x, y - mean_y
            out[:, at] = len(x), mean_x, mean_y, x @ x, y @ y, x @ y
    return out


def _merged_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The moments of two sets of rows together."""
    n, dx, dy = a[0] + b[0], b[1] - a[1], b[2] - a[2]
    share = b[0] / np.maximum(n, 1)
    return np.stack([n, a[1] + dx * share, a[2] + dy * share,
                     *(a[k] + b[k] + d * a[0] * share for k, d in ((3, dx * dx), (4, dy * dy), (5, dx * dy)))])


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows.

    Each task reduces its rows, batch by batch, to the moments of every pair
    of columns, so the shuffle carries one row per pair and task. NaN counts
    as missing. r is null below two rows or at zero variance; the diagonal
    is 1 wherever r is defined.
    """
    cols = list(cols)
    ship_package(df.sparkSession)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    fields = ["n", "mean_x", "mean_y", "sxx", "syy", "sxy"]

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((6, len(pairs)))
        for batch in batches:
            total = _merged_moments(total, _pair_moments(batch.to_numpy(float).T.copy(), pairs))
        yield pd.DataFrame(pairs, columns=["i", "j"]).join(pd.DataFrame(total.T, columns=fields))

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        total = reduce(_merged_moments, parts[fields].to_numpy(float)[:, :, None])
        return parts[["i", "j"]].head(1).assign(**dict(zip(fields, total[:, 0])))

    schema = "i int, j int, " + ", ".join(f"{name} double" for name in fields)
    stats = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).mapInPandas(
        reduce_rows, schema).groupBy("i", "j").applyInPandas(merge, schema)
    names = F.array(*[F.lit(c) for c in cols])
    grid = df.sparkSession.range(len(cols)).select(F.col("id").cast("int").alias("a")).crossJoin(
        df.sparkSession.range(len(cols)).select(F.col("id").cast("int").alias("b")))
    keyed = grid.withColumns({"i": F.least("a", "b"), "j": F.greatest("a", "b")})
    out = keyed.join(F.broadcast(stats), ["i", "j"], "left")
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    return out.select(names[F.col("a")].alias("feature_a"),
                      names[F.col("b")].alias("feature_b"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      F.when(ok, r).alias("r"))


def group_quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float],
                    prefix: str, accuracy: int = 10000) -> list:
    """Aggregate expressions: exact non-null count and approximate quantiles."""
    q = F.percentile_approx(col, list(probs), accuracy)
    out = [F.count(col).alias(f"n_{prefix}")]
    for i, p in enumerate(probs):
        out.append(q.getItem(i).alias(f"{prefix}_p{int(round(p * 100)):02d}"))
    return out
