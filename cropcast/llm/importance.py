"""Draw the documents that are most like a target collection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropcast.llm.hashing import text_bytes
from cropcast.llm.support import read_table
from cropcast.session import materialize, ship_package

#: Hash buckets that features are counted in.
BUCKETS = 10_000
#: Words of the longest feature.
LONGEST = 3
#: Bytes, and words, that are worked on at a time.
PIECE = 1 << 18
#: Rows that splitters are chosen from, and segments that they make at most.
SAMPLES = 1 << 16
SEGMENTS = 1 << 12
SEGMENT_ROWS = 1 << 20
ORDER = ("low", "id", "at")


def _crc_steps() -> np.ndarray:
    """CRC-32 register after each of the 256 bytes, from an empty register."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()
_NEAR = 64


def _apply(table: np.ndarray, crc: np.ndarray, at=0) -> np.ndarray:
    """Move registers on by zero bytes; row `at` of `table` holds what each of their four bytes becomes."""
    at = np.asarray(at, np.intp) * 1024
    out = table[at + (crc & 255)]
    for k in (1, 2, 3):
        out ^= table[at + (k * 256) + ((crc >> np.uint32(8 * k)) & 255)]
    return out


def _moves() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables to move a register on by 0 to _NEAR - 1 zero bytes, and by _NEAR, 2 * _NEAR, 4 * _NEAR and so on."""
    row = np.concatenate([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
    near = [row]
    for _ in range(_NEAR):
        near.append((near[-1] >> np.uint32(8)) ^ _STEPS[near[-1] & 255])
    far = [near.pop()]
    for _ in range(32):
        far.append(_apply(far[-1], far[-1]))
    return np.concatenate(near), far


_MOVE, _MOVE_FAR = _moves()


def shift(crc: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """CRC-32 registers after as many further zero bytes."""
    out = _apply(_MOVE, crc, zeros & (_NEAR - 1))
    rest = zeros // _NEAR
    for table in _MOVE_FAR:
        if not rest.any():
            break
        odd = np.flatnonzero(rest & 1)
        out[odd] = _apply(table, out[odd])
        rest = rest >> 1
    return out


_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([_STEPS[b + 32 if 65 <= b <= 90 else b] for b in range(256)], np.uint32)
#: What a lower-cased byte adds to the register when so many bytes follow it.
_ADDS = shift(np.tile(_LOWER, _NEAR), np.repeat(np.arange(_NEAR), 256))


def _word_pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """CRC-32 of each word from an empty register, its length and its place in the data."""
    start, end = int(bounds[0]), int(bounds[-1])
    while start < end:
        stop = min(start + PIECE, end)
        while stop < end:  # a piece ends where a text or a word does
            edge = int(bounds[np.searchsorted(bounds, stop, "right") - 1])
            gaps = np.flatnonzero(~_IN_WORD[data[start:stop]])
            cut = max(edge, start + int(gaps[-1]) + 1 if len(gaps) else 0)
            if cut > start:
                stop = cut
                break
            stop = min(stop + PIECE, end)
        own = data[start:stop]
        inside = _IN_WORD[own]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = bounds[np.searchsorted(bounds, start):np.searchsorted(bounds, stop)] - start
        first[edges] = inside[edges]
        opens = np.flatnonzero(first[inside])
        if len(opens):
            lengths = np.diff(np.append(opens, np.count_nonzero(inside)))
            after = np.repeat(opens + lengths, lengths) - np.arange(1, lengths.sum() + 1)
            adds = _ADDS[(after & (_NEAR - 1)) * 256 + own[inside]]
            if lengths.max() > _NEAR:
                adds = shift(adds, after - (after & (_NEAR - 1)))
            yield np.bitwise_xor.reduceat(adds, opens), lengths, np.flatnonzero(first) + start
        start = stop


def feature_buckets(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all features of some texts, and the place in the column of the text of each.

    A feature is a run of 1 to LONGEST words, in lower case and joined by one
    space; its bucket is its CRC-32 modulo `buckets`. The checksum of a run
    follows from those of its words, so no run is ever put together.
    """
    data, bounds = text_bytes(column)
    if not len(column) or bounds[-1] == bounds[0]:
        return
    kept = None
    for crc, lengths, places in _word_pieces(data, bounds):
        text = np.searchsorted(bounds, places, "right") - 1
        # Runs that began in the piece before go on in this one.
        old = len(kept[0]) if kept else 0
        if kept:
            crc, lengths, text = (np.concatenate(x) for x in zip(kept, (crc, lengths, text)))
        spaced = crc ^ shift(np.full(len(crc), _STEPS[0x20]), lengths)
        run = shift(np.full(len(crc), 0xFFFFFFFF, np.uint32), lengths) ^ crc
        for words in range(1, LONGEST + 1):
            if words > 1:
                n = len(crc) - words + 1
                if n <= 0:
                    break
                run = shift(run[:n], lengths[words - 1:] + 1) ^ spaced[words - 1:]
            new = max(0, old - words + 1)  # runs before it ended in the piece before
            ends = text[new + words - 1:]
            whole = text[new:len(text) - words + 1] == ends
            yield (~run[new:][whole] % np.uint32(buckets)).astype(np.int64), ends[whole]
        kept = tuple(x[-(LONGEST - 1):] for x in (crc, lengths, text))


def count_buckets(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; each task sends one count a bucket."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _ in feature_buckets(batch.column(0), buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a text's weight: 1000 times the log of how much likelier the target has it."""
    inside = (target + 1.0) * (corpus.sum() + float(len(corpus)))
    return np.floor(1000 * np.log(inside / ((corpus + 1.0) * (target.sum() + float(len(corpus)))))).astype(np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the sum of the gains of a text's features."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = len(batch)
            features, weights, words = (np.zeros(texts, np.int64) for _ in range(3))
            for found, text in feature_buckets(batch.column("text"), len(gains)):
                opens = np.flatnonzero(np.diff(text, prepend=-1))
                if len(opens):
                    features[text[opens]] += np.diff(np.append(opens, len(text)))
                    weights[text[opens]] += np.add.reduceat(gains[found], opens)
            # w words give w, w - 1 and w - 2 features of the three lengths.
            words = np.where(features <= 3, (features + 1) // 2, features // 3 + 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(weights)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    wanted = docs.select("doc_id", "text")
    zero = F.lit(0).cast("long")
    schema = wanted.select("doc_id", zero.alias("n_words"), zero.alias("n_features"), zero.alias("weight")).schema
    return wanted.mapInArrow(run, schema)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise that turns the highest sums of weight and noise into a draw by weight; it depends on seed and doc_id alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def _segments(splitters: np.ndarray):
    """Number of splitters before each row, in the order of falling score, then doc_id and place; -1 if it doesn't compete."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = np.full(len(batch), -1, np.int32)
            own = np.flatnonzero(batch.column("eligible").to_numpy(zero_copy_only=False))
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False)[own] for c in ORDER])
            order = np.lexsort(np.concatenate([splitters, keys], axis=1)[::-1].astype(np.int64))
            before = np.empty(len(order), np.int32)
            before[order] = np.cumsum(order < splitters.shape[1])
            segments[own] = before[splitters.shape[1]:]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segments)], names=[*batch.schema.names, "segment"])
    return run


def rank_highest(rows: DataFrame, eligible: Column, share: tuple[int, int]) -> DataFrame:
    """Give the highest scores among eligible rows their ranks from 1; all others get null.

    `rows` has doc_id (a whole number), score (long) and further columns. `share` is
    the part to rank, as numerator and denominator, rounded down. Ties go to the
    smaller doc_id, null last; rows equal in both get successive ranks.

    Parallel sorting by regular sampling: each task sorts its rows, every n-th row
    of such a run goes to the driver (about SAMPLES in all), and splitters
    taken from them at even steps cut all runs into segments. Counts of the
    segments tell which of them hold ranked rows; only these are exchanged and
    merged, and the counts before a segment lead from places to ranks.
    """
    spark = rows.sparkSession
    ship_package(spark)
    kept = F.struct(*(c for c in rows.columns if c != "rank"))
    low = F.coalesce(-F.col("score"), F.lit(0)).alias("low")
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id")
    runs = materialize(rows.select(F.coalesce(eligible, F.lit(False)).alias("eligible"), low, number, kept.alias("row"))
                       .sortWithinPartitions("eligible", "low", "id").withColumn("at", F.monotonically_increasing_id()))
    competing = runs.filter("eligible").select(*ORDER)
    total = competing.count()
    wanted = total * share[0] // share[1]

    # Each run begins at another place, so that short runs are sampled as well.
    step = max(1, total // SAMPLES)
    phase = F.pmod(F.xxhash64(F.shiftright("at", 33)), F.lit(step))
    samples = competing.filter(F.pmod("at", F.lit(step)) == phase).toPandas().to_numpy(np.int64).T
    samples = samples[:, np.lexsort(samples[::-1])]
    parts = min(SEGMENTS, max(total // SEGMENT_ROWS, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    splitters = samples[:, np.arange(1, parts) * samples.shape[1] // parts] if samples.size else samples

    schema = runs.withColumn("segment", F.lit(0)).schema
    dealt = materialize(runs.mapInArrow(_segments(splitters), schema))
    before, upper = 0, []
    for segment, count in sorted(tuple(r) for r in dealt.filter("eligible").groupBy("segment").count().collect()):
        if before < wanted:
            upper.append((segment, before))
        before += count
    offsets = F.broadcast(spark.createDataFrame(upper, "segment int, before long"))
    merged = Window.partitionBy("segment").orderBy(*ORDER)
    rank = F.row_number().over(merged) + F.col("before")
    ranked = dealt.join(offsets, "segment").select("row", F.when(rank <= wanted, rank).alias("rank"))
    others = dealt.join(offsets, "segment", "left_anti").select("row", F.lit(None).cast("long").alias("rank"))
    return ranked.union(others).select("row.*", "rank")


def draw_like(docs: DataFrame, target: DataFrame, share: tuple[int, int] = (5, 100), least_words: int = 20,
              seed: int = 42) -> DataFrame:
    """Draw a share of the documents by importance: how much likelier the target's features are than the corpus's.

    `docs` has doc_id (a whole number) and text, `target` has text. Features are
    runs of 1 to 3 words, counted in hashed buckets; weight is a sum over a
    document's features, and score adds noise fixed by seed and doc_id.

    Returns doc_id, n_features, weight, score and rank for every row of `docs`; rank
    counts the drawn documents from the highest score, null for all others.
    Null and empty texts have no features, weight 0, and are never drawn, nor
    are documents of under `least_words` words. Repeated rows compete one by
    one. A row without doc_id has no score and isn't drawn. Further columns are
    left out.
    """
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    scored = weigh_texts(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    return rank_highest(scored, eligible, share).select("doc_id", "n_features", "weight", "score", "rank")


def target_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth part of all documents that is most like the benchmark's texts."""
    return draw_like(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
