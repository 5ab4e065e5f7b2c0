"""Model inputs: hold-out split, scaling, category codes, sequences, folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import DOMAIN
from cropcast.operators.windows import ordered_positions


class EmptySplitError(ValueError):
    """Raised when a side of the hold-out split has no rows."""


def normalise_test_season(test: str | int) -> str:
    """A season label; a bare four-digit year means the season ending in it."""
    text = str(test).strip()
    if len(text) == 4 and text.isdigit():
        y = int(text)
        return f"{(y - 1) % 100:02d}/{y % 100:02d}"
    return text


def flag_test(df: DataFrame, test: str | int = DOMAIN.test_season, col: str = "season") -> DataFrame:
    return df.withColumn("is_test", F.col(col) == F.lit(normalise_test_season(test)))


def holdout_split(df: DataFrame, test: str | int = DOMAIN.test_season) -> DataFrame:
    """Flag the test season and check both sides hold rows (one aggregate)."""
    flagged = flag_test(df, test)
    sides = flagged.agg(F.count(F.when(F.col("is_test"), 1)).alias("test"),
                        F.count(F.when(~F.col("is_test"), 1)).alias("train")).first()
    for side in ("test", "train"):
        if sides[side] == 0:
            raise EmptySplitError(f"hold-out split has no {side} rows (test season "
                                  f"{normalise_test_season(test)})")
    return flagged


def fit_minmax(df: DataFrame, cols: Sequence[str], train: Column | None = None) -> DataFrame:
    """One-row table of per-feature (lo, hi) over the fitting rows, nulls as 0."""
    src = df.where(train) if train is not None else df
    filled = src.select(*[_zero(c).alias(c) for c in cols])
    return filled.agg(*[F.min(c).alias(f"lo_{c}") for c in cols],
                      *[F.max(c).alias(f"hi_{c}") for c in cols])


def _zero(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def apply_minmax(df: DataFrame, bounds: DataFrame, cols: Sequence[str], out: str = "x") -> DataFrame:
    """(v - lo)/(hi - lo) per feature, 0 for a constant feature; into an array.

    The bounds table has exactly one row, so the join is a broadcast of one
    row whatever the data size.
    """
    joined = df.crossJoin(F.broadcast(bounds))
    vals = []
    for c in cols:
        lo, hi = F.col(f"lo_{c}"), F.col(f"hi_{c}")
        vals.append(F.when(hi == lo, F.lit(0.0)).otherwise((_zero(c) - lo) / (hi - lo)))
    return joined.withColumn(out, F.array(*vals)).drop(*bounds.columns)


def minmax_scale(df: DataFrame, cols: Sequence[str], train: Column | None = None,
                 out: str = "x") -> DataFrame:
    return apply_minmax(df, fit_minmax(df, cols, train), cols, out)


def category_dictionary(df: DataFrame, cols: Sequence[str] = ("entity", "region", "soil"),
                        season: str | None = "season") -> DataFrame:
    """(column_name, value, code): 0-based position among sorted distinct values;
    seasons are ordered by their start year. Positions are taken over the
    distinct values with a range-partitioned running count, so no task holds
    the whole dictionary."""
    parts = []
    for c in cols:
        vals = df.select(F.col(c).alias("value")).where(F.col("value").isNotNull()).distinct()
        coded = ordered_positions(vals, ["value"], out="code")
        parts.append(coded.select(F.lit(c).alias("column_name"), "value",
                                  F.col("code").cast("int").alias("code")))
    if season:
        vals = df.select(F.col(season).alias("value"), "season_start").where(
            F.col("value").isNotNull()).distinct()
        coded = ordered_positions(vals, ["season_start", "value"], out="code")
        parts.append(coded.select(F.lit(season).alias("column_name"), "value",
                                  F.col("code").cast("int").alias("code")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attach_codes(df: DataFrame, dictionary: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add <col>_code for each column from the dictionary; null values get -1."""
    for c in cols:
        d = dictionary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}_code"))
        df = df.join(d, df[c].eqNullSafe(d[f"_v_{c}"]), "left").drop(f"_v_{c}")
        df = df.withColumn(f"{c}_code", F.coalesce(F.col(f"{c}_code"), F.lit(-1)))
    return df


def build_sequences(df: DataFrame, keys: Sequence[str], order: Sequence[str], vector: str,
                    steps: int, n_features: int, carry: Sequence[str] = ()) -> DataFrame:
    """Per group: the vectors of the first `steps` rows in order, zero-padded.

    Rows beyond `steps` are removed before collecting, so a group never
    collects more than `steps` vectors. carry columns come from the first row.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= steps)
    first = F.min_by(F.struct(*carry), F.col("_rn")) if carry else None
    agg = ranked.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_rn"), F.col(vector).alias("v")))).alias("_s"),
        *([first.alias("_first")] if carry else []))
    zero = F.array_repeat(F.lit(0.0), n_features)
    vecs = F.transform("_s", lambda s: s["v"])
    pad = F.array_repeat(zero, F.lit(steps) - F.size("_s"))
    out = agg.withColumns({"seq": F.concat(vecs, pad), "seq_len": F.size("_s").cast("int")})
    return out.select(*keys, "seq", "seq_len", *[F.col(f"_first.{c}").alias(c) for c in carry])


def sequence_summary(seqs: DataFrame, n_features: int, steps: int) -> DataFrame:
    """Per-feature mean (dividing by all steps, padding included) and max."""
    idx = F.sequence(F.lit(0), F.lit(n_features - 1))
    mean = F.transform(idx, lambda i: F.aggregate(
        "seq", F.lit(0.0), lambda acc, step: acc + F.element_at(step, i + 1)) / F.lit(float(steps)))
    mx = F.transform(idx, lambda i: F.array_max(F.transform("seq", lambda step: F.element_at(step, i + 1))))
    return seqs.withColumns({"seq_mean": mean, "seq_max": mx})


def contiguous_folds(df: DataFrame, order: Sequence[str], k: int = 5, group: str = "entity") -> DataFrame:
    """0-based position in `order` and a contiguous, unshuffled fold of k.

    Positions come from per-group counts and their running offsets; the
    offsets are range-partitioned running sums over one row per group, so
    no task holds every group.
    """
    w = Window.partitionBy(group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranked = df.withColumn("_rn", F.row_number().over(w))
    counts = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    counts = ordered_positions(counts, [group], weight="_n", out="_off")
    total = counts.agg(F.sum("_n").alias("_total"))
    counts = counts.crossJoin(F.broadcast(total))
    pos = ranked.join(counts, group).withColumn(
        "position", (F.col("_off") + F.col("_rn") - 1).cast("int"))
    n, p = F.col("_total"), F.col("position")
    q, r = F.floor(n / k), n % k
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / q))
    return pos.withColumn("fold", fold.cast("int")).drop("_rn", "_n", "_off", "_total")


def filter_low_yield(df: DataFrame, floor: float = DOMAIN.low_yield_floor,
                     col: str = "yield_sc_ha") -> tuple[DataFrame, int]:
    """Rows at or above the floor, and the number of rows below it, counted at once."""
    return df.where(F.col(col) >= floor), df.where(F.col(col) < floor).count()


def seeded_sample(df: DataFrame, n: int = 1000, seed: int = DOMAIN.seed) -> DataFrame:
    """min(n, rows) rows without replacement, chosen by a seeded hash of each
    row's values. Identical rows tie, and any of them is the same row, so the
    draw does not depend on partitioning."""
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("_k", key).orderBy("_k", *df.columns).limit(n).drop("_k")
