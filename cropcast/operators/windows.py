"""Row-count rolling windows, previous-season lags and positions in an order.

Frames count rows, not days. Rows get their position in the group's order first
and fall into buckets of equal size; each bucket also receives the last rows of
the one before it that its first frames reach back to. A window partition
therefore holds one bucket, however many rows a site, a season or a table has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.session import materialize

#: Rows of a window partition.
BUCKET = 1 << 16

# Window sums run in fixed point so that the result does not depend on the
# order in which an engine adds the frame's values; thresholds on the sums
# (such as a drought limit) then flip at the same place everywhere. Each value
# is rounded once to 10 decimals and held as an exact count of 1e-10 units in
# a long, so frames add longs instead of wide decimals. Values so large that a
# frame of them could overflow are added as doubles beside them.
EXACT = "decimal(30,10)"
_UNITS = 10 ** 10


def _order(cols: Sequence) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence, out: str = "_place") -> DataFrame:
    """Add `out`: how many rows of the same group come before each in the order.

    The rows are sorted in ranges and written to the checkpoint folder. A row's
    place follows from its place in the range and the counts of the ranges before
    it, so a group may span any number of tasks. An empty `group` numbers the
    whole table. `df` is read more than once and should be materialized.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*_order(group), *_order(order)]
    # Rows that tie in the whole order are dealt to many ranges by the last key.
    runs = materialize(df.withColumn("_spread", F.monotonically_increasing_id())
                       .repartitionByRange(ranges, *keys, "_spread").sortWithinPartitions(*keys, "_spread")
                       .drop("_spread").withColumn("_at", F.monotonically_increasing_id()))
    runs = runs.withColumn("_run", F.shiftright("_at", 33))
    before = Window.partitionBy(*group).orderBy("_run")
    shifts = (runs.groupBy(*group, "_run").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select(*(F.col(c).alias(f"_g_{c}") for c in group), F.col("_run").alias("_g_run"),
                      (F.sum("_n").over(before) - F.col("_n") - F.col("_first")).alias("_shift")))
    same = [runs[c].eqNullSafe(shifts[f"_g_{c}"]) for c in group] + [runs["_run"] == shifts["_g_run"]]
    joined = runs.join(shifts, same)
    return joined.select(*df.columns, (F.col("_at") + F.col("_shift")).alias(out))


def rolling_sums(df: DataFrame, group: Sequence[str], order: Sequence,
                 sums: dict[str, tuple[Column, int, int]], bucket: int = BUCKET) -> DataFrame:
    """Sums over the last rows of each group, the current one included.

    sums maps an output name to (value expression, frame rows, minimum rows). A
    frame of fewer than the minimum rows gives null, and so does one without any
    value; nulls are skipped otherwise. With an empty `group` frames run over the
    whole table. Keys of `order` should tell all rows apart.
    """
    reach = max(rows for _, rows, _ in sums.values()) - 1
    bucket = max(bucket, reach)
    values = {}
    for name, (expr, rows, _) in sums.items():
        small = F.abs(expr) < F.lit((2**63 - 1) / _UNITS / rows - 1)
        values[f"_v_{name}"] = F.when(small, (expr.cast(EXACT) * F.lit(_UNITS)).cast("long"))
        values[f"_w_{name}"] = F.when(~small, expr.cast("double"))
    own = F.floor(F.col("_place") / bucket)
    late = F.col("_place") % bucket >= bucket - reach
    rows = number_rows(df.withColumns(values), group, order).withColumn(
        "_bucket", F.explode(F.when(late, F.array(own, own + 1)).otherwise(F.array(own))))
    base = Window.partitionBy(*group, "_bucket").orderBy("_place")
    out = {}
    for name, (_, size, least) in sums.items():
        frame = base.rowsBetween(1 - size, 0)
        exact = F.sum(f"_v_{name}").over(frame).cast("double") / F.lit(float(_UNITS))
        large = F.sum(f"_w_{name}").over(frame)
        total = F.coalesce(exact + large, exact, large)
        out[name] = F.when(F.col("_place") >= least - 1, total) if least > 1 else total
    return rows.withColumns(out).where(F.col("_bucket") == own).select(*df.columns, *out)


def previous_season(df: DataFrame, entity: str = "entity", season_start: str = "season_start",
                    aggs: dict[str, Column] | None = None, label: str | None = None) -> DataFrame:
    """Per (entity, season_start): the aggregates of the entity's latest
    earlier season present. One row per entity-season; the window runs over
    this small summary table, never over panel rows."""
    per_season = df.groupBy(entity, season_start).agg(
        *[expr.alias(name) for name, expr in (aggs or {}).items()],
        *([F.first(label).alias(label)] if label else []))
    w = Window.partitionBy(entity).orderBy(season_start)
    lagged = {f"prev_{name}": F.lag(name).over(w) for name in (aggs or {})}
    if label:
        lagged[f"prev_{label}"] = F.lag(label).over(w)
    lagged["prev_season_start"] = F.lag(season_start).over(w)
    return per_season.withColumns(lagged)


def running_max_chunked(df: DataFrame, key: str, order: str, exprs: dict[str, Column],
                        chunk: int = 65536) -> DataFrame:
    """Running maximum of each expression up to and including the current row,
    per key in `order` (an integer position), evaluated chunk by chunk.

    A per-(key, chunk) summary carries the maxima of earlier chunks, so a key
    with very many rows is split over many window partitions of at most
    `chunk` rows each instead of landing in one task.
    """
    cid = F.floor(F.col(order) / chunk).cast("long")
    tagged = df.withColumn("_chunk", cid).withColumns({f"_x_{n}": e for n, e in exprs.items()})
    summary = tagged.groupBy(key, "_chunk").agg(*[F.max(f"_x_{n}").alias(f"_m_{n}") for n in exprs])
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_chunk", *[F.max(f"_m_{n}").over(earlier).alias(f"_c_{n}") for n in exprs])
    within = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(carry, [key, "_chunk"], "left")
    out = out.withColumns({n: F.greatest(F.max(f"_x_{n}").over(within), F.col(f"_c_{n}")) for n in exprs})
    return out.drop("_chunk", *[f"_x_{n}" for n in exprs], *[f"_c_{n}" for n in exprs])


def ordered_positions(df: DataFrame, order: Sequence, weight: str | None = None,
                      out: str = "_pos", partitions: int | None = None) -> DataFrame:
    """Add `out`: the number of rows (or the sum of `weight`) before each row
    in a total order over the whole table.

    The rows are range-partitioned on the order, each range keeps a running
    sum of its own rows, and a range's offset is the sum of the ranges before
    it. The only window over the whole table therefore runs over one row per
    range (at most `partitions` rows), never over data rows. The order must
    be total for the positions to be repeatable.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = _order(order)
    wt = F.col(weight) if weight else F.lit(1)
    ranged = df.repartitionByRange(n, *cols).withColumn("_op_range", F.spark_partition_id())
    within = Window.partitionBy("_op_range").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_op_local", F.coalesce(F.sum(wt).over(within), F.lit(0)))
    before = Window.orderBy("_op_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_op_range").agg(F.sum(wt).alias("_op_t"))
               .select("_op_range", F.coalesce(F.sum("_op_t").over(before), F.lit(0)).alias("_op_off")))
    return (local.join(F.broadcast(offsets), "_op_range")
            .withColumn(out, F.col("_op_off") + F.col("_op_local"))
            .drop("_op_range", "_op_local", "_op_off"))
