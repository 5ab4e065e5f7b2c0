"""Mix documents of several sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropcast.llm.support import WORD, join_sized, read_table
from cropcast.session import materialize

MAX_REPEATS = 3
ROWS_PER_BUCKET = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    `sizes` has one row per source with its `source_size`. The weights repeat
    over the sources in code-point order, null last. Each source gets its
    weight's share of all words, at most `max_repeats` times what it holds;
    what is cut off goes to the others by weight. That is least(cap, level *
    weight), where the common level is the largest one that some prefix of the
    sources, ordered by cap over weight, asks for when it is capped.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(cycle, (rank - 1) % len(weights) + 1))
    cap = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    return (ranked.withColumn("level", level)
            .withColumn("target", F.least(cap, F.max("level").over(every) * F.col("weight")))
            .drop("weight", "level"))


def _uniform(*parts) -> Column:
    """A repeatable number in [0, 1) made from a hash of the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def _hypergeometric(total: Column, good: Column, draws: Column, u: Column) -> Column:
    """How many of `good` marked items are among `draws` drawn from `total`.

    Inverse transform over the support within ten standard deviations of the
    mean, which holds all but a share below the precision of a double.
    """
    share = good / F.greatest(total, F.lit(1))
    mean = draws * share
    spread = F.sqrt(mean * (1 - share) * (total - draws) / F.greatest(total - 1, F.lit(1))) * 10 + 10
    low = F.greatest(F.lit(0), draws - (total - good), F.floor(mean - spread)).cast("long")
    high = F.least(good, draws, F.ceil(mean + spread)).cast("long")
    support = F.sequence(low, F.greatest(low, high))

    def following(weight, x):
        return (weight * (good - x).cast("double") * (draws - x).cast("double")
                / ((x + 1).cast("double") * F.greatest(total - good - draws + x + 1, F.lit(1)).cast("double")))

    mass = F.aggregate(
        support, F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")),
        lambda acc, x: F.struct(following(acc["w"], x).alias("w"), (acc["sum"] + acc["w"]).alias("sum")),
        lambda acc: acc["sum"])
    drawn = F.aggregate(
        support, F.struct(F.lit(1.0).alias("w"), (mass * u).alias("left"), low.alias("x")),
        lambda acc, x: F.struct(following(acc["w"], x).alias("w"), (acc["left"] - acc["w"]).alias("left"),
                                F.when(acc["left"] >= 0, x).otherwise(acc["x"]).alias("x")),
        lambda acc: acc["x"])
    return drawn


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal every source's blocks out to `shards` shards of equal block counts.

    `quotas` has (source, blocks). One root row holds all quotas. Every level
    halves the shards of each row and draws how many blocks of each source go
    left from the multivariate hypergeometric distribution, one source after
    the other. Both halves keep contiguous ranges of block numbers, so the
    leaves own disjoint blocks and the quotas are met exactly. Returns
    (source, block, shard).
    """
    part = F.struct("source", F.lit(0).cast("long").alias("start"), F.col("blocks").alias("quota"))
    total = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["quota"])
    nodes = (quotas.filter("blocks > 0").agg(F.sort_array(F.collect_list(part)).alias("parts"))
             .select(F.lit(0).alias("first"), F.lit(shards).alias("width"), "parts", total.alias("all")))
    width = shards
    while width > 1:
        half = F.floor(F.col("width") / 2).cast("int")

        def up_to(shard):
            return F.floor(F.col("all") * shard / float(shards)).cast("long")

        def draw(acc, p):
            x = _hypergeometric(acc["total"], p["quota"], acc["need"],
                                _uniform(F.lit(seed), F.col("first"), F.col("width"), p["source"]))
            return F.struct((acc["total"] - p["quota"]).alias("total"), (acc["need"] - x).alias("need"),
                            F.concat(acc["left"], F.array(x)).alias("left"))

        drawn = F.aggregate(
            "parts",
            F.struct(total.alias("total"), (up_to(F.col("first") + half) - up_to(F.col("first"))).alias("need"),
                     F.array().cast("array<bigint>").alias("left")),
            draw, lambda acc: acc["left"])
        left = F.transform("parts", lambda p, i: F.struct(
            p["source"].alias("source"), p["start"].alias("start"), F.get("left", i).alias("quota")))
        right = F.transform("parts", lambda p, i: F.struct(
            p["source"].alias("source"), (p["start"] + F.get("left", i)).alias("start"),
            (p["quota"] - F.get("left", i)).alias("quota")))
        whole = F.array(F.struct("first", "width", "parts"))
        halves = F.array(
            F.struct("first", half.alias("width"), left.alias("parts")),
            F.struct((F.col("first") + half).alias("first"), (F.col("width") - half).alias("width"),
                     right.alias("parts")))
        nodes = (nodes.withColumn("left", F.when(F.col("width") > 1, drawn))
                 .select("all", F.explode(F.when(F.col("width") > 1, halves).otherwise(whole)).alias("node"))
                 .select("node.*", "all"))
        width = (width + 1) // 2
    return (nodes.select(F.col("first").alias("shard"), F.inline("parts")).filter("quota > 0")
            .select("source", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("quota") - 1))
                    .alias("block"), "shard"))


def assign_shards(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), block_words: int = 20_000,
                  blocks_per_shard: int = 50, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """Decide how often each document enters the mix, and into which shards.

    `docs` needs doc_id, text and source; other columns pass through. Documents
    over twice their source's mean size are taken target / source_size times,
    rounded up or down by a hash. The others stand in a line, permuted by hash,
    and the line repeats until what is left of the target is reached: a copy is
    taken when its middle word lies before that point. So a source misses its
    target by about half an ordinary document, whatever its longest ones hold.
    What is taken is cut into blocks of `block_words`, which `split_quotas`
    deals out to the shards.

    Adds size, source_size, target, copies, copy, shard and position. There is
    one row per copy taken, and one with null copy, shard and position for each
    document that is left out. Null texts have size 0, null sources form one
    source, repeated rows count one by one, and an empty table gives an empty
    result. Columns of `docs` named like the added ones are replaced.
    """
    added = ("size", "source_size", "target", "copies", "copy", "shard", "position")
    docs = docs.drop(*added)
    sized = (docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
             .withColumn("__at", _uniform(F.lit(seed), "doc_id", "source", "text")))
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("__rows")),
        weights, max_repeats)
    sources = materialize(sources.withColumn("__buckets", F.ceil(F.col("__rows") / ROWS_PER_BUCKET))
                          .withColumn("__mean", F.col("source_size") / F.col("__rows")).drop("__rows"))
    line = join_sized(sized, sources.withColumnRenamed("source", "__source"),
                      F.col("source").eqNullSafe(F.col("__source")))
    line = line.withColumn("__bucket", F.floor(F.col("__at") * F.col("__buckets")))

    rate = F.col("target") / F.col("source_size")
    large = F.col("size") > 2 * F.col("__mean")
    drawn = F.coalesce(F.floor(rate + _uniform(F.lit(seed + 2), "__at")), F.lit(0))
    line = line.withColumn("__large", F.when(large, drawn)).withColumn("__small", F.when(large, 0).otherwise(F.col("size")))

    starts = line.groupBy("__source", "__bucket", "target").agg(
        F.sum("__small").alias("__words"), F.sum(F.coalesce(F.col("__large"), F.lit(0)) * F.col("size")).alias("__taken"))
    source = Window.partitionBy("__source")
    before = source.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(
        F.struct("__source", "__bucket").alias("__key"),
        F.coalesce(F.sum("__words").over(before), F.lit(0)).alias("__start"),
        F.sum("__words").over(source).alias("__lap"),
        (F.col("target") - F.sum("__taken").over(source)).alias("__rest"))
    line = join_sized(line.withColumn("__here", F.struct("__source", "__bucket")), starts,
                      F.col("__here").eqNullSafe(F.col("__key")))
    within = (Window.partitionBy("__source", "__bucket").orderBy("__at", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    middle = F.col("__start") + F.coalesce(F.sum("__small").over(within), F.lit(0)) + F.col("__small") / 2
    laps = F.ceil((F.col("__rest") - F.col("__middle")) / F.col("__lap"))
    line = (line.withColumn("__middle", middle)
            .withColumn("copies", F.coalesce("__large", F.greatest(F.lit(0), F.least(laps, F.lit(max_repeats))),
                                             F.lit(0)).cast("int")))
    copies = line.withColumn("copy", F.explode_outer(
        F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))))
    along = F.when(F.col("__large").isNull(), (F.col("__middle") + F.col("copy") * F.col("__lap")) / F.col("__rest"))
    along = F.coalesce(along, _uniform(F.lit(seed + 3), "__at", "copy"))
    quota = F.ceil(F.col("target") / block_words)
    block = F.greatest(F.lit(0), F.least(F.floor(along * quota), quota - 1))
    copies = copies.withColumn("__block", F.struct("source", block.cast("long").alias("block")))

    quotas = sources.select("source", F.ceil(F.col("target") / block_words).cast("long").alias("blocks"))
    blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    dealt = split_quotas(quotas, max(1, -(-blocks // blocks_per_shard)), seed)
    dealt = dealt.select(F.struct("source", "block").alias("__dealt"), "shard")
    mixed = join_sized(copies, dealt, F.col("__block").eqNullSafe(F.col("__dealt")))
    return (mixed.withColumn("position", F.when(F.col("copy").isNotNull(),
                                                F.xxhash64(F.lit(seed + 1), "__at", "copy")))
            .select(*docs.columns, *added))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: one row per copy taken, one shard after the other, each shuffled.

    Takes the options of `assign_shards` and returns the columns of `docs` with
    copy, shard and position.
    """
    taken = assign_shards(docs, **options).filter("copy is not null")
    kept = [c for c in taken.columns if c not in ("size", "source_size", "target", "copies")]
    return taken.select(*kept).repartition("shard").sortWithinPartitions("shard", "position")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of all sources takes from each document."""
    dealt = assign_shards(read_table(spark, data_dir, "documents"))
    return dealt.filter("copy is null or copy = 0").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "copies", F.col("shard").alias("first_shard"))
