"""Find the vectors with the highest inner products, without missing any."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropcast.llm.support import read_table
from cropcast.session import materialize, ship_package

#: Points of a tree's leaf, and of a shard; with more than SHARDS shards' worth of points, shards grow.
LEAF = 256
SHARD = 1 << 14
SHARDS = 1 << 16
#: Vectors that the cuts between cells are chosen from, and the most cells.
SAMPLE = 1 << 16
CELLS = 1 << 12
#: Largest whole number that a component may become; with up to 2048 components every score is then exact.
LARGEST = 1 << 17
#: A score below all others.
NONE = -(1 << 46)


def _matrix(points: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of whole numbers; shorter ones are filled up with zeros."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    values = points.flatten().to_numpy(zero_copy_only=False)
    lengths = points.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(points), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


def median_cuts(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut points in two at the median of their widest dimension, `depth` times.

    Returns dimension and value of each cut, the parts of cut i being cuts 2i + 1 and 2i + 2.
    """
    wide, value, parts = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1), [points]
    for i in range(2**depth - 1):
        own = parts[i]
        if len(own):
            wide[i] = np.ptp(own, axis=0).argmax()
            value[i] = np.median(own[:, wide[i]])
        right = own[:, wide[i]] > value[i]
        parts += [own[~right], own[right]]
        parts[i] = None
    return wide, value


def _cells(wide: np.ndarray, value: np.ndarray, size: int):
    """The part of all cuts that each point falls into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, cell = _matrix(batch.column("point"), size), np.zeros(len(batch), np.int64)
            while len(cell) and cell[0] < len(wide):  # all points are as deep
                cell = 2 * cell + 1 + (points[np.arange(len(cell)), wide[cell]] > value[cell])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=[*batch.schema.names, "cell"])
    return run


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """KD-tree of median splits: order of the points, bounds of its leaves in it, lowest and highest corner of each node's box.

    The nodes below node i are 2i + 1 and 2i + 2; the leaves come last.
    """
    depth = max(0, int(np.ceil(np.log2(max(1, len(points)) / LEAF))))
    leaves = 2**depth
    bounds = len(points) * np.arange(leaves + 1) // leaves
    order = np.arange(len(points))
    for step in (2**d for d in range(depth, 0, -1)):
        for i in range(0, leaves, step):
            start, middle, end = bounds[[i, i + step // 2, i + step]]
            own = order[start:end]
            wide = np.ptp(points[own], axis=0).argmax()
            order[start:end] = own[np.argpartition(points[own, wide], middle - start)]
    low, high = [np.minimum.reduceat(points[order], bounds[:-1])], [np.maximum.reduceat(points[order], bounds[:-1])]
    while len(low[0]) > 1:
        low.insert(0, np.minimum(low[0][::2], low[0][1::2]))
        high.insert(0, np.maximum(high[0][::2], high[0][1::2]))
    return order, bounds, np.concatenate(low), np.concatenate(high)


def _index(size: int):
    """A shard's tree as one row."""
    def run(table: pa.Table) -> pa.Table:
        points = _matrix(table.column("point"), size)
        order, bounds, low, high = build_tree(points)
        columns = {"rows": table.column("row").to_numpy()[order], "ids": table.column("vec_id").to_numpy()[order],
                   "points": points[order].astype(np.int32), "bounds": bounds, "low": low.astype(np.int32), "high": high.astype(np.int32)}
        return pa.table({"shard": table.column("shard")[:1].cast(pa.int64()),
                         "low_corner": pa.array([low[0].astype(np.int64).tolist()]), "high_corner": pa.array([high[0].astype(np.int64).tolist()]),
                         **{name: pa.array([x.tobytes()], pa.binary()) for name, x in columns.items()}})
    return run


def _box_bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest inner product that each query could have with a point of each box."""
    above = np.maximum(queries, 0)
    return above @ high.T + (queries - above) @ low.T


def search_tree(points: np.ndarray, rank: np.ndarray, bounds: np.ndarray, low: np.ndarray, high: np.ndarray,
                queries: np.ndarray, own: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
    """The k best points of a tree for each query, as score * number of points + rank.

    Queries walk the tree together, always on to the node whose box could hold
    the highest score for any of them. A query skips a node if the box can't reach
    its k-th best score so far, which starts at `least`. `own` is the place of a
    query among the points (or -1), which isn't an answer.
    """
    count, leaves = len(points), len(bounds) - 1
    bound = _box_bounds(queries, low, high)
    best = np.full((len(queries), k), NONE * count)
    least = least.copy()
    heap = [(-bound[:, 0].max(initial=NONE), 0)]
    while heap:
        _, node = heappop(heap)
        asking = np.flatnonzero(bound[:, node] >= least)
        if not len(asking):
            continue
        if node < leaves - 1:
            for child in (2 * node + 1, 2 * node + 2):
                heappush(heap, (-bound[asking, child].max(), child))
            continue
        start, end = bounds[node - leaves + 1:node - leaves + 3]
        scores = queries[asking] @ points[start:end].T
        itself = np.flatnonzero((own[asking] >= start) & (own[asking] < end))
        scores[itself, own[asking[itself]] - start] = NONE
        better = (scores >= least[asking, None]).any(axis=1)
        asking = asking[better]
        both = np.concatenate([best[asking], scores[better].astype(np.int64) * count + rank[start:end]], axis=1)
        best[asking] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        least[asking] = np.maximum(least[asking], best[asking].min(axis=1) // count)
    return best


def _ask(boxes: tuple[np.ndarray, np.ndarray, np.ndarray], first: bool):
    """Send each query to the shard with the most promising box, or then to all others that could still better its answers."""
    shards, low, high = boxes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = _matrix(batch.column("point"), low.shape[1])
            bound = _box_bounds(queries, low, high)
            if not len(queries):
                continue
            wanted = np.arange(len(shards)) == bound.argmax(axis=1)[:, None]
            least = batch.column("least").to_numpy()
            if not first:
                wanted = ~wanted & (bound >= least[:, None])
            for i in np.flatnonzero(wanted.any(axis=0)):
                own = np.flatnonzero(wanted[:, i])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(shards[i])]), *(pa.array([x.tobytes()], pa.binary()) for x in (
                        batch.column("row").to_numpy()[own], least[own], queries[own].astype(np.int32)))],
                    names=["shard", "asking", "least", "queries"])
    return run


def _answer(size: int, k: int):
    """Search a shard's tree for a block of queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                def get(name: str, kind=np.int64) -> np.ndarray:
                    return np.frombuffer(batch.column(name)[i].as_buffer(), kind)
                rows, ids, asking = get("rows"), get("ids"), get("asking")
                by_id, by_row = np.argsort(-ids, kind="stable"), np.argsort(rows)
                rank = np.empty(len(ids), np.int64)
                rank[by_id] = np.arange(len(ids))
                at = by_row[np.minimum(np.searchsorted(rows, asking, sorter=by_row), len(rows) - 1)]
                low, high, points, queries = (get(name, np.int32).reshape(-1, size).astype(float)
                                              for name in ("low", "high", "points", "queries"))
                best = search_tree(points, rank, get("bounds"), low, high, queries,
                                   np.where(rows[at] == asking, at, -1), get("least"), k)
                query, place = np.nonzero(best // len(ids) >= np.maximum(get("least"), NONE + 1)[:, None])
                found = best[query, place]
                yield pa.RecordBatch.from_arrays([pa.array(asking[query]), pa.array(ids[by_id[found % len(ids)]]), pa.array(found // len(ids))],
                                                 names=["row", "vec_id", "score"])
    return run


def search_vectors(vectors: DataFrame, every: int, k: int, scale: int = 64) -> DataFrame:
    """The k vectors with the highest inner product for each query, over all vectors.

    `vectors` has vec_id (a whole number) and embedding. Components are turned into
    floor(scale * x), at most LARGEST either way. Queries are the rows whose vec_id
    is divisible by `every`; every other row can be an answer, but not the query's
    own. Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id.

    Median cuts, chosen from a sample, deal the vectors to cells, and each cell to
    shards of about SHARD points, so that many equal vectors are no burden. Each
    shard gets a KD-tree. A query first goes to the shard whose box promises
    most; the k-th score found there goes with it to the other shards, and spares
    all boxes that can't reach it.

    Vectors that are null or hold a null or non-finite component, and rows without
    vec_id, take no part. Missing components of shorter vectors count as zero. Each
    row with a repeated vec_id is a vector, and a query, of its own; rank then starts
    anew for each. Further columns are left out, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    points = materialize(vectors.filter(F.col("vec_id").isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), whole.alias("point")))
    count, size = points.agg(F.count("*"), F.max(F.size("point"))).first()
    size = max(1, size or 0)

    shard = max(SHARD, count // SHARDS)
    depth = int(np.ceil(np.log2(min(CELLS, max(1, count / shard)))))
    step = max(1, count // SAMPLE)
    sample = points.filter(F.pmod(F.xxhash64("row"), F.lit(step)) == 0).select("point").toArrow().column("point") if depth else None
    cuts = median_cuts(_matrix(sample, size) if depth else np.zeros((0, size)), depth)
    placed = materialize(points.mapInArrow(_cells(*cuts, size), points.withColumn("cell", F.lit(0).cast("long")).schema))
    pieces, shards = [], 0
    for cell, n in placed.groupBy("cell").count().collect():
        pieces.append((cell, shards, -(-n // shard)))
        shards += -(-n // shard)
    dealt = placed.join(F.broadcast(spark.createDataFrame(pieces, "cell long, start long, pieces long")), "cell").select(
        (F.col("start") + F.pmod(F.xxhash64("row"), F.col("pieces"))).alias("shard"), "row", "vec_id", "point")
    index = materialize(dealt.groupBy("shard").applyInArrow(
        _index(size), "shard long, low_corner array<long>, high_corner array<long>, rows binary, ids binary, points binary, "
                      "bounds binary, low binary, high binary"))
    corners = index.select("shard", "low_corner", "high_corner").toArrow()
    boxes = (corners.column("shard").to_numpy(), _matrix(corners.column("low_corner"), size), _matrix(corners.column("high_corner"), size))

    # Queries of a cell stand together, as they tend to need the same shards.
    queries = placed.filter(F.col("vec_id") % every == 0).select("cell", "row", "vec_id", "point")
    queries = materialize(queries.repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "cell", "row").sortWithinPartitions("cell"))

    def ask(asked: DataFrame, first: bool) -> DataFrame:
        blocks = asked.mapInArrow(_ask(boxes, first), "shard long, asking binary, least binary, queries binary")
        return materialize(blocks.join(index.drop("low_corner", "high_corner"), "shard").mapInArrow(
            _answer(size, k), "row long, vec_id long, score long"))

    none = F.lit(NONE).cast("long")
    promising = ask(queries.select("row", "point", none.alias("least")), True)
    reached = promising.groupBy("row").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    others = ask(queries.join(reached, "row", "left").select("row", "point", F.coalesce("least", none).alias("least")), False)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    best = promising.union(others).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.join(queries.select("row", F.col("vec_id").alias("query_id")), "row").select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings most like each twentieth one."""
    return search_vectors(read_table(spark, data_dir, "embeddings"), every=20, k=20)
