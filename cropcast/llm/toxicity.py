"""Score texts for toxicity with two class-conditional language models."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.hashing import PIECE, text_bytes
from cropcast.llm.support import read_table
from cropcast.session import ship_package

#: At most so many labelled documents of each class are learned from.
SAMPLE = 6_000
#: Parts of the sample that the trial models leave out, one at a time.
PARTS = 4
#: Bytes in the longest n-gram, and in the longest one that both classes share.
ORDER = 5
SHARED = 2
DISCOUNT = 0.75

_PLAIN = np.arange(256, dtype=np.uint64)
_PLAIN[65:91] += np.uint64(32)
_PLAIN[9:14] = 32


def _grams(data: np.ndarray, bounds: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The ORDER bytes up to each place, in lower case, as one number; spaces stand before a text."""
    openings = bounds[np.searchsorted(bounds, start - ORDER):np.searchsorted(bounds, stop)]
    grams = _PLAIN[data[start:stop]]
    for back in range(1, ORDER):
        earlier = np.full(stop - start, 32, np.uint64)
        skipped = min(max(back - start, 0), stop - start)
        earlier[skipped:] = _PLAIN[data[start - back + skipped:max(stop - back, 0)]]
        for i in range(back):
            at = openings + i - start
            earlier[at[(at >= 0) & (at < stop - start)]] = 32
        grams |= earlier << np.uint64(8 * back)
    return grams


def _pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    for start in range(int(bounds[0]), int(bounds[-1]), PIECE):
        yield start, min(start + PIECE, int(bounds[-1]))


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


class ClassModels:
    """Interpolated Kneser-Ney models of the bytes of two classes of text.

    Each class has its own counts for the long n-grams and discounts them; what
    is freed goes to the next shorter n-grams, which count in how many distinct
    places they occur. Up to SHARED bytes both classes use the same counts, so an
    expression that a class lacks is as likely there as its parts are anywhere.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """`counts` has a row for each distinct n-gram, a column for each class."""
        levels, byte = [(grams, counts.astype(np.float64))], np.uint64(8)
        for order in range(ORDER - 1, SHARED - 1, -1):
            longer, kinds = levels[-1]
            shorter, at = np.unique(longer & np.uint64((1 << 8 * order) - 1), return_inverse=True)
            levels.append((shorter, np.stack([np.bincount(at, kinds[:, c] > 0, len(shorter)) for c in (0, 1)], 1)))
        self.levels: list[tuple] = []
        likely = None
        for keys, n in reversed(levels):
            contexts, at = np.unique(keys >> byte, return_inverse=True)
            if likely is None:
                n = np.repeat(n.sum(axis=1, keepdims=True), 2, axis=1)
            total = np.stack([np.bincount(at, n[:, c], len(contexts)) for c in (0, 1)], 1)
            kinds = np.stack([np.bincount(at, n[:, c] > 0, len(contexts)) for c in (0, 1)], 1)
            freed = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            if likely is None:
                below = np.full_like(n, 1 / 256)
            else:
                below = likely[np.searchsorted(below_keys, keys & np.uint64((1 << 8 * order) - 1))]
            likely = np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[at] + freed[at] * below
            below_keys, order = keys, SHARED + len(self.levels)
            seen, opened = np.log(likely), np.log(freed)
            self.levels.insert(0, (order, keys, seen[:, 1] - seen[:, 0], contexts, opened[:, 1] - opened[:, 0]))

    def compare(self, column: pa.Array) -> np.ndarray:
        """Log-likelihood per byte of each text, toxic less ordinary; 0 for empty texts."""
        data, bounds = text_bytes(column)
        totals = np.zeros(len(column))
        for start, stop in _pieces(data, bounds):
            grams = _grams(data, bounds, start, stop)
            ratio, left = np.zeros(stop - start), np.arange(stop - start)
            for order, keys, seen, contexts, opened in self.levels:
                asked = grams[left] & np.uint64((1 << 8 * order) - 1)
                at, found = _find(keys, asked)
                ratio[left[found]] += seen[at[found]]
                left, asked = left[~found], asked[~found]
                at, found = _find(contexts, asked >> np.uint64(8))
                ratio[left[found]] += opened[at[found]]
            sums = np.append(0, np.cumsum(ratio))[np.clip(bounds, start, stop) - start]
            totals += np.diff(sums)
        return totals / np.maximum(np.diff(bounds), 1)


def _fit_curve(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through weighted labels, lightly held back."""
    scale = max(float(np.std(x)), 1e-9)
    design, beta = np.stack([x / scale, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (label - p)) - 1e-2 * beta
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.clip(np.linalg.solve(bend, slope), -1, 1)
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct n-grams of each part and class of texts with the columns part and toxic."""
    for batch in batches:
        group = batch.column("part").to_numpy(zero_copy_only=False) * 2 + batch.column("toxic").to_numpy(zero_copy_only=False)
        data, bounds = text_bytes(batch.column("text"))
        for start, stop in _pieces(data, bounds):
            grams = _grams(data, bounds, start, stop)
            own = np.repeat(group, np.diff(np.clip(bounds, start, stop)))
            for number in np.unique(group):
                keys, counts = np.unique(grams[own == number], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), number, np.int32)),
                     pa.array(counts.astype(np.int64))], names=["gram", "group", "n"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Callable[[Column], Column]:
    """Learn to tell how likely a text is toxic; returns a function from a text column to that probability.

    `docs` has doc_id and text; `labels` has doc_id and toxic (0, 1 or null) for
    the documents to learn from. At most `sample` documents of each class are
    drawn by hash and counted into two class models. A logistic curve leads from
    the difference of the models' length-normalised log-likelihoods to the
    probability; it is fitted on the same texts, each compared by models that
    leave out its part, one of PARTS. The models' size is bounded
    by the sample, so they are sent to every task, and all whole texts are
    scored where they are read, without a shuffle.

    Null and empty texts get the score of a text that speaks for neither class. If a
    class has no labelled text, every score is the share of toxic labels.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)]
    learned = (docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
               .select("text", "toxic", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(PARTS)).cast("int").alias("part")))
    groups = 2 * PARTS
    counted = (learned.mapInArrow(_count_grams, "gram long, group int, n long").groupBy("gram")
               .agg(*(F.sum(F.when(F.col("group") == g, F.col("n")).otherwise(0)).alias(f"n{g}") for g in range(groups)))
               .orderBy("gram").toPandas())
    grams = counted["gram"].to_numpy(np.int64).view(np.uint64)
    counts = counted.drop(columns="gram").to_numpy(np.int64).reshape(-1, PARTS, 2)
    every = counts.sum(axis=1)

    def models(left_out: int | None = None):
        kept = every if left_out is None else every - counts[:, left_out]
        used = kept.sum(axis=1) > 0
        return ClassModels(grams[used], kept[used]) if used.any() else None

    trials = spark.sparkContext.broadcast([models(part) for part in range(PARTS)])
    final = spark.sparkContext.broadcast(models())

    def try_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("part").to_numpy(zero_copy_only=False)
            score = np.zeros(len(part))
            for p, model in enumerate(trials.value):
                if model and (part == p).any():
                    score[part == p] = model.compare(batch.column("text").filter(pa.array(part == p)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(score)], names=["toxic", "score"])

    # Only texts go to Python and only scores come back.
    @F.arrow_udf("double")
    def compare(texts: pa.Array) -> pa.Array:
        return pa.array(final.value.compare(texts) if final.value else np.zeros(len(texts)))

    trial: pd.DataFrame = learned.mapInArrow(try_out, "toxic int, score double").toPandas()
    trials.destroy()
    label = trial["toxic"].to_numpy(np.float64)
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    slope, offset = 0.0, float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    if 0 < label.sum() < len(label):
        weight = np.where(label == 1, share / label.mean(), (1 - share) / (1 - label.mean()))
        fitted = _fit_curve(trial["score"].to_numpy(), label, weight)
        slope, offset = fitted if fitted[0] > 0 else (slope, offset)
    return lambda text: 1 / (1 + F.exp(-(compare(text) * slope + offset)))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Probability that each text is toxic, as `learn_toxicity` tells.

    Adds score (0 to 1) to the columns of `docs`, without text; a column of that
    name is replaced. Repeated rows are scored one by one.
    """
    toxicity = learn_toxicity(docs, labels, sample)
    return docs.withColumn("score", toxicity(F.col("text"))).drop("text")


def fold(modulus: int) -> Column:
    """A document's fold: a checksum of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four folds out of five."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(fold(5) != 0)
    return score_toxicity(docs, labels).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
