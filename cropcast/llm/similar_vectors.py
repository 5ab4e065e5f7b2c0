"""Link embeddings of high cosine similarity, and group linked ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.support import connected_components, read_table
from cropcast.session import materialize, ship_package

#: Vectors that one task holds of each side of a comparison.
CHUNK = 2048
PIVOTS = 64


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale vectors to length one; drop those that have no direction."""
    for batch in batches:
        vectors = batch.column("embedding")
        kept, units = [], []
        for i in np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False)):
            own = vectors[i].values.cast(pa.float64())
            vector = own.to_numpy(zero_copy_only=False) if own.null_count == 0 else np.empty(0)
            if len(vector) and np.isfinite(vector).all() and (peak := np.abs(vector).max()) > 0:
                vector = vector / peak
                kept.append(i)
                units.append((vector / np.sqrt(vector @ vector)).tobytes())
        rows = batch.take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), pa.array(units, pa.binary())],
                                         names=["vec_id", "label", "unit"])


def _matrix(units: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float64).reshape(len(units), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _nearest(pivots: list[bytes]):
    """The pivot of equal length that is nearest to each vector, and how far it is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, far = np.zeros(len(batch), np.int32), np.full(len(batch), 2.0)
            sizes = np.array([len(u) for u in batch.column("unit").to_pylist()], np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                numbers = [i for i, p in enumerate(pivots) if len(p) == size]
                if numbers:
                    d = _distances(_matrix(batch.column("unit").take(pa.array(own))),
                                   np.frombuffer(b"".join(pivots[i] for i in numbers), np.float64).reshape(len(numbers), -1))
                    cells[own], far[own] = np.array(numbers)[d.argmin(axis=1)], d.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(far)],
                                             names=[*batch.schema.names, "cell", "far"])
    return run


def _cover_tree(points: np.ndarray, least: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nested levels of nodes with halving radii: (centre, parent's place, covering radius) each.

    The last level holds every point. Centres of a level are further apart than
    its radius and stay centres below.
    """
    levels, radius, centres = [], 1.0, [0]
    near = np.zeros(len(points), np.int64)
    distance = _distances(points, points[:1])[:, 0]
    levels.append((np.array(centres), np.zeros(1, np.int64), np.array([distance.max()])))
    while radius > least:
        parents = list(range(len(centres)))
        above = near.copy()
        while distance.max() > radius:
            new = int(distance.argmax())
            d = _distances(points, points[new:new + 1])[:, 0]
            # A point moves only within its node, so that nodes stay nested.
            moved = (d < distance) & (above == above[new])
            near[moved], distance[moved] = len(centres), d[moved]
            near[new], distance[new] = len(centres), 0.0
            parents.append(int(above[new]))
            centres.append(new)
        cover = np.zeros(len(centres))
        np.maximum.at(cover, near, distance)
        levels.append((np.array(centres), np.array(parents), cover))
        radius /= 2
    levels.append((np.arange(len(points)), near, np.zeros(len(points))))
    return levels


def _linked(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which points of a and b are similar: both cover trees are walked down together.

    A pair of nodes is dropped when the distance of its centres less both
    covering radii exceeds the distance that belongs to the cosine.
    """
    reach = np.sqrt(2 - 2 * cosine)
    alive = np.ones((1, 1), bool)
    for (ca, pa_, ra), (cb, pb, rb) in zip(_cover_tree(a, reach), _cover_tree(b, reach)):
        alive = alive[np.ix_(pa_, pb)]
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        close = (_distances(a[ca[rows]], b[cb[columns]]) <= reach + ra[rows, None] + rb[columns] + 1e-9)
        alive[np.ix_(rows, columns)] &= close
    rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    alive[np.ix_(rows, columns)] &= a[rows] @ b[columns].T >= cosine
    return alive


def _compare(cosine: float):
    """Links of two chunks: how many each vector has, and a forest that connects what they connect."""
    def run(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        units = _matrix(table.column("unit").combine_chunks())
        same = not (side == 1).any()
        first = np.flatnonzero(side == 0)
        second = first if same else np.flatnonzero(side == 1)
        links = _linked(units[first], units[second], cosine)
        if same:
            np.fill_diagonal(links, False)
        counts = np.zeros(len(ids), np.int64)
        counts[first] += links @ copies[second]
        if not same:
            counts[second] += links.T @ copies[first]
        root = np.arange(len(ids))
        while True:  # the smallest place that a link leads to, again and again
            ahead = root.copy()
            low = np.where(links, root[second], len(ids)).min(axis=1, initial=len(ids))
            ahead[first] = np.minimum(ahead[first], low)
            low = np.where(links, ahead[first, None], len(ids)).min(axis=0, initial=len(ids))
            ahead[second] = np.minimum(ahead[second], low)
            ahead = ahead[ahead]
            if (ahead == root).all():
                break
            root = ahead
        kept = counts > 0
        return pa.table({"vec_id": ids[kept], "links": counts[kept], "root": ids[root[kept]]})
    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Count each vector's similar vectors and name the smallest id that they lead to.

    `vectors` has vec_id, embedding and label. Two vectors are linked when their
    labels are equal and not null and their cosine, in double precision, is at
    least `cosine` (which must be over 0.5). Vectors that are null, empty or zero, or hold a null or
    non-finite number, are linked with nothing; neither are vectors of different
    lengths.

    Equal vectors are handled as one with a number of copies. The others go to
    cells around at most PIVOTS vectors, and to chunks of about CHUNK within
    these. Pairs of cells whose covering radii rule out a link are never brought
    together; two chunks are compared through their cover trees, and give back
    counts and a forest rather than pairs. Vectors without structure leave
    nothing to rule out: then the work grows with the square of a label's size.

    Returns vec_id, n_links, component_id and kept (is its own component_id),
    one row for each row of `vectors`.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.filter("label is not null and vec_id is not null").select("vec_id", "label", "embedding")
    units = materialize(usable.mapInArrow(_units, usable.select("vec_id", "label", F.lit(b"").alias("unit")).schema))
    kinds = units.groupBy("label", "unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    largest = units.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    wanted = min(PIVOTS, -(-largest // CHUNK))
    pivots = [bytes(r["unit"]) for r in kinds.orderBy(F.xxhash64("unit"), "label").limit(wanted).select("unit").collect()]
    schema = "label {0}, unit binary, vec_id {1}, copies long, cell int, far double".format(
        units.schema["label"].dataType.simpleString(), units.schema["vec_id"].dataType.simpleString())
    placed = kinds.mapInArrow(_nearest(pivots), schema).withColumn("cell", F.struct("cell", F.length("unit").alias("size")))
    placed = materialize(placed)
    cells = placed.groupBy("label", "cell").agg(F.count("*").alias("n"), F.max("far").alias("radius"))
    cells = cells.withColumn("pieces", F.ceil(F.col("n") / CHUNK).cast("int"))
    chunks = placed.join(cells.select("label", "cell", "pieces"), ["label", "cell"]).withColumn(
        "piece", F.pmod(F.xxhash64("unit"), F.col("pieces")).cast("int"))

    apart = [(i, j, float(np.linalg.norm(np.frombuffer(p) - np.frombuffer(q))))
             for i, p in enumerate(pivots) for j, q in enumerate(pivots) if len(p) == len(q)]
    apart = spark.createDataFrame(apart or [(0, 0, 0.0)], "i int, j int, apart double")
    nodes = cells.select("label", "cell", "radius", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    there = nodes.select("label", *(F.col(c).alias(f"{c}2") for c in ("cell", "radius", "piece")))
    reach = float(np.sqrt(2 - 2 * cosine))
    pairs = (nodes.join(there, "label").filter("cell.size = cell2.size and struct(cell, piece) <= struct(cell2, piece2)")
             .join(apart, (F.col("cell.cell") == F.col("i")) & (F.col("cell2.cell") == F.col("j")), "left")
             .filter(F.coalesce("apart", F.lit(0.0)) <= reach + F.col("radius") + F.col("radius2") + 1e-9)
             .withColumn("pair", F.struct("label", "cell", "piece", "cell2", "piece2")))
    sides = F.array(F.struct("cell", "piece", F.lit(0).alias("side")),
                    F.struct(F.col("cell2").alias("cell"), F.col("piece2").alias("piece"), F.lit(1).alias("side")))
    alone = (F.col("cell") == F.col("cell2")) & (F.col("piece") == F.col("piece2"))
    asked = pairs.select("label", F.xxhash64("pair").alias("pair"),
                         F.explode(F.when(alone, F.slice(sides, 1, 1)).otherwise(sides)).alias("s")).select("label", "pair", "s.*")
    sent = chunks.join(asked, ["label", "cell", "piece"]).select("pair", "side", "vec_id", "unit", "copies")
    id_type = units.schema["vec_id"].dataType.simpleString()
    found = materialize(sent.groupBy("pair").applyInArrow(_compare(cosine), f"vec_id {id_type}, links long, root {id_type}"))

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    one_each = (placed.select("label", "unit", "copies", "vec_id").join(links, "vec_id", "left")
                .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component_id")))
    known = units.join(one_each, ["label", "unit"]).select("vec_id", "n_links", "component_id").dropDuplicates(["vec_id"])
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
