"""Score texts with a word bigram model smoothed by deleted interpolation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.hashing import SPACED, hash_words, mix
from cropcast.llm.support import read_table
from cropcast.session import materialize, ship_package

#: Bytes of text that are counted and scored together.
BLOCK = 1 << 23
LEARN, TUNE, SCORE = 0, 1, 2
_END = np.uint64(0x2545F4914F6CDD1D)
_PAIR = np.uint64(1 << 63)


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, one byte plane after the other, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(planes.tobytes()).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts of one role into blocks: each block's distinct words, and its texts as places among them."""
    names = ["block", "role", "doc_ids", "sizes", "tokens", "words", "n_tokens"]
    number = TaskContext.get().partitionId() << 32
    waiting: dict[int, list] = {LEARN: [], TUNE: [], SCORE: []}
    held = dict.fromkeys(waiting, 0)

    def emit(role: int) -> pa.RecordBatch:
        nonlocal number
        ids, words, sizes = zip(*waiting[role])
        found, tokens = np.unique(np.concatenate(words), return_inverse=True)
        number += 1
        waiting[role], held[role] = [], 0
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([role], pa.int32()), pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())),
             pa.array([_pack(np.concatenate(sizes))]), pa.array([_pack(tokens)]), pa.array([_pack(found)]),
             pa.array([len(tokens)])], names=names)

    for batch in batches:
        roles = batch.column("role").to_numpy(zero_copy_only=False)
        for role in waiting:
            own = batch.filter(pa.array(roles == role))
            for at in range(0, len(own), 256):
                part = own.slice(at, 256)
                words, bounds = hash_words(part.column("text"), SPACED)
                # Every text closes with an end mark, which is also what its first word follows.
                waiting[role].append((part.column("doc_id"), np.insert(words, bounds[1:], _END), np.diff(bounds) + 1))
                held[role] += part.nbytes
                if held[role] >= BLOCK:
                    yield emit(role)
    for role in waiting:
        if waiting[role]:
            yield emit(role)


def _ngrams(tokens: np.ndarray, words: np.ndarray):
    """Keys and counts of a block's words and pairs, and where each token's word, context and pair stand."""
    end = np.searchsorted(words, _END)
    before = np.append(end, tokens[:-1]).astype(np.int64)
    pairs, at, counts = np.unique(before * len(words) + tokens.astype(np.int64), return_inverse=True, return_counts=True)
    keys = np.concatenate([mix(words) & ~_PAIR,
                           mix(words[pairs // len(words)] * np.uint64(3) + words[pairs % len(words)]) | _PAIR])
    return keys, np.append(np.bincount(tokens.astype(np.int64), minlength=len(words)), counts), before, at + len(words)


def _ask(parts: int):
    """Split each block's n-grams by ranges of their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts, *_ = _ngrams(_unpack(row["tokens"]), _unpack(row["words"]))
                order = np.argsort(keys)
                keys, counts = keys[order], counts[order] * (row["role"] != SCORE)
                part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                edges = np.searchsorted(part, np.arange(parts + 1))
                own = [p for p in range(parts) if edges[p] < edges[p + 1]]
                spans = [slice(edges[p], edges[p + 1]) for p in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.int32()), pa.array([row["block"]] * len(own)), pa.array([row["role"]] * len(own), pa.int32()),
                     pa.array([_pack(np.diff(keys[s], prepend=np.uint64(0))) for s in spans]),
                     pa.array([_pack(counts[s]) for s in spans])], names=["part", "block", "role", "keys", "counts"])
    return run


def _answer(table: pa.Table) -> pa.Table:
    """Add up the counts of one range of n-grams, and send every block those it asked for."""
    rows = table.to_pylist()
    keys = [np.cumsum(_unpack(r["keys"]), dtype=np.uint64) for r in rows]
    counts = [_unpack(r["counts"]).astype(np.float64) for r in rows]
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    every = np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)
    tuned = np.bincount(at, np.concatenate([c * (r["role"] == TUNE) for c, r in zip(counts, rows)]), len(found)).astype(np.int64)
    ends = np.cumsum([0, *map(len, keys)])
    kinds = int(((every > 0) & (found < _PAIR)).sum())
    return pa.table({
        "block": [r["block"] for r in rows], "part": pa.array([r["part"] for r in rows], pa.int32()),
        "total": [_pack(every[at[a:b]]) for a, b in zip(ends[:-1], ends[1:])],
        "learnt": [_pack((every - tuned)[at[a:b]]) if r["role"] == TUNE else None for r, a, b in zip(rows, ends[:-1], ends[1:])],
        "kinds": pa.array([kinds] + [0] * (len(rows) - 1), pa.int64())})


def _token_counts(row: dict, field: str):
    """For each token of a block: counts of its pair, of its context and of its word."""
    tokens = _unpack(row["tokens"])
    keys, _, before, pair = _ngrams(tokens, _unpack(row["words"]))
    counts = np.empty(len(keys), np.int64)
    counts[np.argsort(keys)] = np.concatenate([_unpack(a[field]) for a in row["answers"]]).astype(np.int64)
    return counts[pair], counts[before], counts[tokens.astype(np.int64)]


def _estimates(pair, context, word, total: int, kinds: int):
    """Relative frequencies of each token after its context, alone, and among all words alike; the context's bucket."""
    bucket = np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)
    return np.stack([pair / np.maximum(context, 1), word / max(total, 1), np.full(len(word), 1 / (kinds + 1))]), bucket


def _tune(total: int, kinds: int):
    """Count the tuning tokens by bucket and by rounded ratios of their estimates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                p, bucket = _estimates(*_token_counts(row, "learnt"), total, kinds)
                ratio = np.where(p[:2] > 0, np.round(np.log2(np.maximum(p[:2], 1e-30) / p[2]) * 8), -999).astype(np.int64)
                cells, n = np.unique(np.stack([bucket, *ratio]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, cells), pa.array(n)], names=["bucket", "pair", "word", "n"])
    return run


def _mixture(cells, rounds: int = 100) -> np.ndarray:
    """Weights of the three estimates in each bucket, by expectation-maximisation."""
    weights = np.full((65, 3), 1 / 3)
    if len(cells):
        bucket = cells["bucket"].to_numpy()
        p = np.stack([np.where(cells[c] > -999, 2.0 ** (cells[c] / 8), 0) for c in ("pair", "word")] + [np.ones(len(cells))], 1)
        for _ in range(rounds):
            share = weights[bucket] * p
            share *= (cells["n"].to_numpy() / share.sum(axis=1))[:, None]
            mass = np.stack([np.bincount(bucket, share[:, i], 65) for i in range(3)], 1) + 1e-3
            weights = mass / mass.sum(axis=1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def _score(total: int, kinds: int, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pair, context, word = _token_counts(row, "total")
                p, bucket = _estimates(pair, context, word, total, kinds)
                sizes = _unpack(row["sizes"]).astype(np.int64)
                starts = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(sizes), pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
                     pa.array(np.full(len(sizes), total)),
                     pa.array(np.add.reduceat(np.log10((word + 1) / (total + kinds + 1)), starts)),
                     pa.array(np.add.reduceat(np.log10((weights[bucket].T * p).sum(axis=0)), starts))],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, learn: Column, tune: Column) -> DataFrame:
    """log10 probability of every text under a model learned from some of them.

    A token's probability mixes its relative frequency after the word before it,
    its relative frequency anywhere, and an equal share for each known word and
    for all unknown ones together. The weights differ by how often the context
    occurs, and are learned by expectation-maximisation on the texts marked
    `tune`, with the counts of the other texts marked `learn`. The final counts
    are those of all texts marked `learn`.

    Texts are packed into blocks. Each block asks once for its distinct words
    and pairs; ranges of n-gram hashes are added up in one place each and
    answered to the blocks, so no word is hot, however frequent. `docs` has
    doc_id (a whole number) and text. Returns doc_id, n_tokens, n_known,
    train_tokens, base_score (words alone, add-one smoothing) and score, one row
    for each row of `docs`. A null or empty text has one token, its end. Without
    texts to learn from, all tokens are unknown.
    """
    ship_package(docs.sparkSession)
    role = F.when(learn & tune, TUNE).when(learn, LEARN).otherwise(SCORE)
    blocks = materialize(docs.select("doc_id", "text", role.alias("role")).mapInArrow(
        _blocks, "block long, role int, doc_ids array<long>, sizes binary, tokens binary, words binary, n_tokens long"))
    sizes = {r["role"]: r for r in blocks.groupBy("role").agg(F.sum("n_tokens").alias("n"), F.count("*").alias("blocks")).collect()}
    tokens = {r: sizes[r]["n"] if r in sizes else 0 for r in (LEARN, TUNE, SCORE)}
    parts = max(1, sum(r["blocks"] for r in sizes.values()))
    asked = blocks.select("block", "role", "tokens", "words").mapInArrow(
        _ask(parts), "part int, block long, role int, keys binary, counts binary")
    answers = materialize(asked.groupBy("part").applyInArrow(
        _answer, "block long, part int, total binary, learnt binary, kinds long"))
    kinds = answers.agg(F.sum("kinds")).first()[0] or 0

    def answered(rows: DataFrame, field: str) -> DataFrame:
        own = answers.filter(F.col(field).isNotNull()).groupBy("block").agg(
            F.sort_array(F.collect_list(F.struct("part", field))).alias("answers"))
        return rows.join(own, "block")

    cells = (answered(blocks.filter(F.col("role") == TUNE), "learnt")
             .mapInArrow(_tune(tokens[LEARN], kinds), "bucket long, pair long, word long, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    total = tokens[LEARN] + tokens[TUNE]
    return answered(blocks, "total").mapInArrow(
        _score(total, kinds, _mixture(cells)),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from six folds out of seven."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    scored = score_texts(read_table(spark, data_dir, "documents"), fold != 2, fold == 5)
    return scored.select("doc_id", (fold == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
