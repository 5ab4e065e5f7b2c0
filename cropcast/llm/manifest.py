"""Fingerprint a dataset as a tree of hashes, and prove that a document belongs to it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropcast.llm.support import join_sized, lower_ascii, read_table
from cropcast.session import materialize

#: Nodes that one parent covers.
WIDTH = 16
#: Nodes that one builder takes; it completes up to two levels above them.
SPAN = WIDTH ** 2
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of texts put together."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, a dash for null."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def _number(leaves: DataFrame) -> DataFrame:
    """Add each leaf's place in its tree, from 0, and the tree's size.

    Leaves are sorted over the whole table in ranges. A leaf's place follows from
    its place in the range and the counts of the ranges before it.
    """
    ranges = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = materialize(leaves)
    # Equal leaves are interchangeable; the last key deals them to many ranges.
    order = ["tree", "key", "digest", "spread"]
    runs = materialize(leaves.withColumn("spread", F.monotonically_increasing_id())
                       .repartitionByRange(ranges, *order).sortWithinPartitions(*order).drop("spread")
                       .withColumn("at", F.monotonically_increasing_id()))
    runs = runs.withColumn("run", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    counts = (runs.groupBy("tree", "run").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("tree", "run", F.sum("n").over(tree).alias("size"),
                      (F.sum("n").over(tree.orderBy("run")) - F.col("n") - F.col("first")).alias("shift")))
    return join_sized(runs, counts, ["tree", "run"], "inner").select(
        "tree", "size", (F.col("at") + F.col("shift")).alias("place"), "digest", "item")


def _nodes_at(layer: int) -> Column:
    """Nodes that a tree has where the builders of a layer start."""
    return F.ceil(F.col("size") / F.lit(SPAN ** layer)).cast("long") if layer else F.col("size")


def _build(inputs: DataFrame, layer: int) -> DataFrame:
    """Complete the levels above aligned stretches of SPAN nodes, one builder for each.

    A builder writes its nodes in the order they are completed: each run of
    WIDTH nodes with their parent after it, and the node above all last.
    """
    built = (inputs.groupBy("tree", "size", F.floor(F.col("place") / SPAN).alias("builder"))
             .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("inputs")))
    digests = F.transform("inputs", lambda x: x["digest"])
    starts = F.sequence(F.lit(1), F.size("inputs"), F.lit(WIDTH))
    runs = F.transform(starts, lambda start: F.slice(digests, start, WIDTH))
    closed = F.transform(runs, lambda run: F.concat(run, F.array(F.sha2(F.array_join(run, ""), 256))))
    last = F.sha2(F.array_join(F.transform(closed, lambda run: F.element_at(run, -1)), ""), 256)
    nodes = (F.when(_nodes_at(layer) == 1, digests)
             .when(_nodes_at(layer) <= WIDTH, F.flatten(closed))
             .otherwise(F.concat(F.flatten(closed), F.array(last))))
    return materialize(built.select("tree", "size", "builder", F.transform("inputs", lambda x: x["item"]).alias("items"),
                                    nodes.alias("nodes")))


def _siblings(layer: int, place: Column) -> Column:
    """What stands before and after a node and its parent in their runs, lowest first.

    Subtree sizes give the positions in a builder's stretch: a run follows all
    runs before it and their parents, a parent follows its own run.
    """
    count = F.size("items")

    def step(run: Column, at: Column) -> Column:
        return F.struct(F.array_join(F.slice(run, F.lit(1), at), "").alias("before"),
                        F.array_join(F.slice(run, at + 2, WIDTH), "").alias("after"))

    number = F.floor(place / WIDTH).cast("int")
    run = F.slice("nodes", number * (WIDTH + 1) + 1, F.least(F.lit(WIDTH), count - number * WIDTH))
    parents = F.transform(F.sequence(F.lit(0), F.floor((count - 1) / WIDTH).cast("int")),
                          lambda p: F.get("nodes", F.least((p + 1) * WIDTH, count) + p))
    low = step(run, place % WIDTH)
    return (F.when(_nodes_at(layer) == 1, F.slice(F.array(low), 1, 0))
            .when(_nodes_at(layer) <= WIDTH, F.array(low))
            .otherwise(F.array(low, step(parents, number))))


@dataclass
class Manifest:
    """A forest of hash trees, one for each value of `tree`, as written by its builders."""

    layers: list[DataFrame]

    def log(self) -> DataFrame:
        """All nodes: tree, layer, builder, its number of inputs, and its nodes in order of completion."""
        return reduce(DataFrame.unionByName, (
            built.select("tree", "size", F.lit(layer).alias("layer"), "builder", F.size("items").alias("inputs"), "nodes")
            for layer, built in enumerate(self.layers)))

    def roots(self) -> DataFrame:
        """tree, size and root."""
        return reduce(DataFrame.unionByName, (
            built.filter(_nodes_at(layer + 1) == 1).select("tree", "size", F.element_at("nodes", -1).alias("root"))
            for layer, built in enumerate(self.layers)))

    def proofs(self, above: DataFrame) -> DataFrame:
        """Each leaf's item with its steps to the root.

        `above` has a row for each tree: tree, size, steps to go on with above
        the tree's root, and `known`, which is handed down to every leaf.
        """
        paths = None
        for layer in reversed(range(len(self.layers))):
            ends = above.filter((_nodes_at(layer + 1) == 1) & ((_nodes_at(layer) > 1) | F.lit(layer == 0)))
            ends = ends.select("tree", F.lit(0).cast("long").alias("builder"), "steps", "known")
            paths = ends if paths is None else ends.unionByName(paths)
            built = self.layers[layer].join(paths, ["tree", "builder"])
            places = F.sequence(F.lit(0), F.size("items") - 1)
            rows = built.select("tree", F.explode(F.transform(places, lambda place: F.struct(
                (F.col("builder") * SPAN + place).alias("builder"), F.get("items", place).alias("item"),
                F.concat(_siblings(layer, place), F.col("steps")).alias("steps"), F.col("known").alias("known")))).alias("row"))
            paths = rows.select("tree", "row.builder", "row.steps", "row.known")
        return rows.select("tree", "row.item", "row.steps", "row.known")


def build_forest(leaves: DataFrame) -> Manifest:
    """Build a hash tree over the leaves of each tree.

    `leaves` has tree (not null), key, digest and item; leaves are ordered by key,
    null first. While a tree has several nodes, each WIDTH consecutive ones get a
    parent, also if fewer are left at the end. Builders take SPAN nodes each, so
    the largest tree sets how many layers of builders there are, and no task
    holds more than a builder's nodes, however large a tree is.
    """
    inputs = _number(leaves)
    largest = inputs.agg(F.max("size")).first()[0] or 0
    layers = [_build(inputs, 0)]
    while SPAN ** len(layers) < largest:
        layer = len(layers)
        layers.append(_build(layers[-1].filter(_nodes_at(layer) > 1).select(
            "tree", "size", F.col("builder").alias("place"), F.element_at("nodes", -1).alias("digest"),
            F.lit(0).alias("item")), layer))
    return Manifest(layers)


def prove_rows(leaves: DataFrame, source: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Proofs that rows belong to a dataset.

    One tree is built over the leaves of each source, ordered by `key`, and one
    over the trees' roots, ordered by source, null first. Adds subroot (of the
    row's source), root (of the dataset) and steps: for each level up to the root
    the siblings before and after, as digests put together. `fold` leads from leaf
    and steps to the root.

    Columns of these names are replaced, all others stay; they must be of types
    that can be ordered. Rows without source form a source of their own, rows
    without key come first, repeated rows are leaves of their own, and an
    empty table gives no rows.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "steps")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    forest = build_forest(leaves.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
                                        F.struct(*kept).alias("item")))
    subroots = forest.roots()
    top = build_forest(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"),
                                       F.struct("tree", "size", "root").alias("item")))
    none = F.slice(F.array(F.struct(F.lit("").alias("before"), F.lit("").alias("after"))), 1, 0)
    above = top.proofs(top.roots().select("tree", "size", none.alias("steps"), F.col("root").alias("known")))
    above = materialize(above.select("item.tree", "item.size", "steps", F.struct(
        F.col("item.root").alias("subroot"), F.col("known").alias("root")).alias("known")))
    return forest.proofs(above).select("item.*", "known.*", "steps")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, and whether each document still leads to its root.

    In every fifth document the letters A-Z are lower-cased after the manifest is
    made, as a test of the proofs: those that had any no longer verify.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(c) for c in LEAF_FIELDS]
    tampered = [lower_ascii(F.col(c)) if c == "text" else F.col(c) for c in LEAF_FIELDS]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"),
                         F.when(changed, leaf_digest(tampered)).alias("changed_leaf"))
    proofs = prove_rows(leaves)
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    folded = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                           fold(F.coalesce("changed_leaf", "leaf"), F.col("steps")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
