"""Remove passages that occur more than once in the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.hashing import PIECE, SPACED, mix, small_batches, text_bytes
from cropcast.llm.support import join_sized, read_table, sized
from cropcast.session import materialize, ship_package

#: Bytes of a passage that is removed when it repeats.
LENGTH = 400

#: Neighbouring suffixes that the second pass sorts together.
SEGMENT = 12

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = 0x5851F42D4C957F2D
_AT_BITS = np.uint64(22)


class _Digits:
    """Hashes of any substrings of a piece of text, from running sums."""

    powers = np.empty(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            size = max(len(data) + 1, 4096)
            _Digits.powers = np.cumprod(np.full(size, _STEP, np.uint64))
            _Digits.inverses = np.cumprod(np.full(size, pow(_STEP, -1, 1 << 64), np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.powers[:len(data)], out=self.sums[1:])

    def all_of(self, length: int) -> np.ndarray:
        """The substring of this length at every place."""
        sums = self.sums[length:] - self.sums[:-length]
        return mix(sums * self.inverses[:len(sums)])

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[first]) * self.inverses[first] + (end - first).astype(np.uint64))


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each value and the `width` - 1 after it."""
    count = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, values.max())).reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onwards[:count], up_to[width - 1:width - 1 + count])


def _runs(data: np.ndarray, bounds: np.ndarray, start: int, stop: int, length: int):
    """Sort the suffixes that start in [start, stop) by their first digit.

    The digit of a suffix is the half-length gram with the least hash among its
    first `length` bytes, so neighbours mostly share one and form a run. Returns
    for each run: text, first place in it, number of suffixes, how far ahead of
    that place the digit stands, hash of the digit and of all bytes that the run's
    suffixes cover.
    """
    half = length // 2
    digits = _Digits(data[start:min(stop + length - 1, int(bounds[-1]))])
    if len(digits.sums) <= length:
        return (np.empty(0, np.int64),) * 6
    grams = digits.all_of(half)
    ranked = (grams >> _AT_BITS << _AT_BITS) | np.arange(len(grams), dtype=np.uint64)
    least = _least_ahead(ranked, length - half + 1) & np.uint64((1 << int(_AT_BITS)) - 1)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(np.clip(bounds, start, start + len(least))))
    whole = np.flatnonzero(np.arange(start, start + len(least)) + length <= bounds[texts + 1])
    if not len(whole):
        return (np.empty(0, np.int64),) * 6
    least, texts = least[whole], texts[whole]
    opens = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (texts[1:] != texts[:-1])))
    first = whole[opens]
    count = np.diff(np.append(opens, len(whole)))
    at = least[opens].astype(np.int64)
    return (texts[opens], first + start - bounds[texts[opens]], count, at - first, grams[at],
            digits.between(first, first + count + length - 1))


_RUNS = "text_key long, first int, n int, ahead int, digit long, run long"


def _run_batch(keys, first, count, ahead, digit, run) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), *(pa.array(c.astype(np.int32)) for c in (first, count, ahead)),
         pa.array(digit.view(np.int64)), pa.array(run.view(np.int64))],
        names=["text_key", "first", "n", "ahead", "digit", "run"])


def _first_pass(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            for start in range(int(bounds[0]), int(bounds[-1]), PIECE):
                text, *found = _runs(data, bounds, start, min(start + PIECE, int(bounds[-1])), length)
                yield _run_batch(keys[text], *found)
    return run


def _next_pass(length: int, width: int):
    """Split runs into segments of up to `width` suffixes and sort these by a longer digit.

    Segments are aligned to the first digit, so equal suffixes fall into equal
    segments. The digit is what all suffixes of a whole segment share: a segment
    alone with it holds no repeated suffix.
    """
    furthest = length - length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, bounds = text_bytes(batch.column("text"))
            runs = batch.column("runs")
            text = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(zero_copy_only=False))
            first, count, ahead = (runs.flatten().field(c).to_numpy() for c in ("first", "n", "ahead"))
            found = []
            for begin, n, gram in zip((bounds[text] + first).tolist(), count.tolist(), ahead.tolist()):
                digits = _Digits(data[begin:begin + n + length - 1])
                part = (gram - np.arange(n)) // width
                opens = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                ends = np.append(opens[1:], n)
                low = part[opens] * width
                high = np.minimum(low + width - 1, furthest)
                found.append((opens, ends - opens, gram - opens, digits.between(gram - low, gram - high + length),
                              digits.between(opens, ends + length - 1)))
            if found:
                opens, *rest = (np.concatenate(c) for c in zip(*found))
                sizes = [len(f[0]) for f in found]
                keys = batch.column("text_key").to_numpy(zero_copy_only=False)[text]
                yield _run_batch(np.repeat(keys, sizes), np.repeat(first, sizes) + opens, *rest)
    return run


def _shared(runs: DataFrame) -> DataFrame:
    """The runs whose digit occurs more than once."""
    digits = runs.groupBy("digit").agg(F.count("*").alias("members")).filter("members > 1").select("digit")
    return runs.join(digits, "digit")


def _sort_out(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that repeat as a whole, and those that the next digit must decide.

    Equal runs repeat in every suffix. One of them stays open as a partner for
    others with the same digit. Groups are counted before the shuffle and never
    gathered.
    """
    live = materialize(_shared(runs))
    code = F.xxhash64("text_key", "first")
    by_run = live.groupBy("digit", "run").agg(F.count("*").alias("copies"), F.min(code).alias("one"))
    # Runs of a digit whose runs all repeat need no further pass, nor has a digit with one kind of run.
    by_digit = (by_run.groupBy("digit").agg(F.count("*").alias("kinds"), F.min("copies").alias("least"))
                .filter("kinds > 1 and least = 1").select("digit", F.lit(True).alias("mixed")))
    kinds = by_run.join(by_digit, "digit", "left").filter("copies > 1 or mixed")
    decided = materialize(live.join(kinds, ["digit", "run"]).select(
        "text_key", "first", "n", "ahead", (F.col("copies") > 1).alias("repeated"),
        (F.col("mixed").isNotNull() & (code == F.col("one"))).alias("open")))
    return decided.filter("repeated").select("text_key", "first", "n"), decided.filter("open")


def _texts_with(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts in which runs are open, with a list of these."""
    listed = runs.groupBy("text_key").agg(F.collect_list(F.struct("first", "n", "ahead")).alias("runs"))
    return join_sized(texts, listed, "text_key", "inner")


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches of text that repeated byte strings of `length` cover.

    Radix sort of all suffixes from the most significant digit, no deeper than
    `length` bytes. The first pass groups runs of neighbouring suffixes by a gram
    of half the length that all of them contain, the second splits what is left
    into segments of SEGMENT suffixes with a digit of nearly the whole length, the
    last one takes single suffixes. After each pass, what is alone with its digit
    is unique and drops out, and what equals another in all bytes is found. So
    only the edges of shared passages get as far as the last pass. A text that
    occurs several times repeats everywhere and is sorted once.

    `docs` has text and text_key, a hash of the text. Returns (text_key, first,
    n): strings of `length` that start at `first` and up to n - 1 bytes later cover
    what repeated ones do.
    """
    texts = docs.select("text_key", "text").filter(F.octet_length("text") >= length)
    copied = sized(texts.groupBy("text_key").agg(F.count("*").alias("copies")).filter("copies > 1").select("text_key"))
    copies = materialize(texts.join(copied, "text_key", "left_semi").dropDuplicates(["text_key"]))
    texts = texts.join(copied, "text_key", "left_anti").union(copies)

    whole, runs = _sort_out(texts.mapInArrow(_first_pass(length), _RUNS))
    parts, segments = _sort_out(_texts_with(texts, runs).mapInArrow(_next_pass(length, SEGMENT), _RUNS))
    single = _shared(_texts_with(texts, segments).mapInArrow(_next_pass(length, 1), _RUNS))
    found = (copies.select("text_key", F.lit(0).alias("first"), (F.octet_length("text") - length + 1).alias("n"))
             .union(whole).union(parts).union(single.select("text_key", "first", "n")))
    # Strings that start less than `length` bytes apart touch, so one entry covers the same bytes.
    return (found.groupBy("text_key", F.expr(f"first div {length}").alias("stretch"))
            .agg(F.min("first").alias("first"), F.max(F.col("first") + F.col("n")).alias("end"))
            .select("text_key", "first", (F.col("end") - F.col("first")).alias("n")))


def _short_windows(length: int, words: int):
    """Each run of `words` words under `length` bytes: its text, first byte, size and hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            for start in range(int(bounds[0]), int(bounds[-1]), PIECE):
                stop = min(start + PIECE, int(bounds[-1]))
                # One byte before the piece tells whether a word goes on there.
                before = min(1, start - int(bounds[0]))
                piece = data[start - before:min(stop + length, int(bounds[-1]))]
                inside = SPACED[piece] != 0
                edges = bounds[(bounds > start - before) & (bounds < start - before + len(piece))] - start + before
                opens, closes = inside.copy(), inside.copy()
                opens[1:] &= ~inside[:-1]
                closes[:-1] &= ~inside[1:]
                opens[edges] = inside[edges]
                closes[edges - 1] = inside[edges - 1]
                first, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
                first, end = first[:max(0, len(first) - words + 1)], end[words - 1:]
                text = np.searchsorted(bounds, first + start - before, "right") - 1
                short = ((end - first < length) & (first >= before) & (first < stop - start + before)
                         & (end + start - before <= bounds[text + 1]))
                first, end, text = first[short], end[short], text[short]
                if len(first):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[text]), pa.array(first + start - before - bounds[text]),
                         pa.array((end - first).astype(np.int32)), pa.array(_Digits(piece).between(first, end).view(np.int64))],
                        names=["text_key", "first", "size", "passage"])
    return run


def short_repeats(docs: DataFrame, length: int, words: int) -> DataFrame:
    """Where repeated strings of `words` words start that are shorter than `length` bytes.

    `docs` is that of `repeated_starts`, and so is the result: n is below 1 by the
    bytes that a string lacks to `length`.
    """
    windows = materialize(docs.select("text_key", "text").filter("text is not null")
                          .mapInArrow(_short_windows(length, words), "text_key long, first long, size int, passage long"))
    shared = windows.groupBy("passage").agg(F.count("*").alias("members")).filter("members > 1").select("passage")
    return (join_sized(windows, shared, "passage", "left_semi")
            .select("text_key", "first", (F.col("size") - length + 1).alias("n")))


def _cut(length: int, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, bounds = text_bytes(batch.column("text"))
            kept, removed, spans = [], [], []
            for i, starts in enumerate(batch.column("starts")):
                own = data[bounds[i]:bounds[i + 1]]
                if starts.is_valid and len(starts):
                    places = starts.values.to_numpy()
                    first = places >> 32
                    end = first + (places & 0xFFFFFFFF) - 1
                    order = np.argsort(first)
                    first, end = first[order], np.maximum.accumulate(end[order])
                    opens = np.append(True, first[1:] > end[:-1])
                    first, end = first[opens], end[np.append(opens[1:], True)]
                    edges = np.concatenate([[0], np.stack([first, end], 1).ravel(), [len(own)]])
                    kept.append(b"".join(own[a:b].tobytes() for a, b in edges.reshape(-1, 2)))
                    removed.append(int((end - first).sum()))
                    spans.append(len(first))
                else:
                    kept.append(own.tobytes())
                    removed.append(0)
                    spans.append(0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(kept, pa.binary()),
                 pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                names=[*columns, "kept", "n_bytes", "n_removed", "n_spans"])
    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """Cut every byte out of the texts that a repeated string of `length` bytes covers.

    A string repeats when it also starts anywhere else in the corpus, in the
    same text or another; overlaps count, and all copies are cut, also the first.
    Matches never cross texts, and are judged on the texts as they came. What a
    text loses depends on its bytes alone, so equal texts share one entry. With
    `words`, strings of so many words between white space count, too, if they are
    shorter than `length`.

    Replaces text by kept (the bytes that are left, where a cut may fall within a
    character; `whole_text` drops such bytes), n_bytes, n_removed and n_spans (runs of removed bytes). A null
    text is empty; a repeated row loses everything if it has `length` bytes.
    """
    ship_package(docs.sparkSession)
    columns = [c for c in docs.columns if c not in ("text", "kept", "n_bytes", "n_removed", "n_spans")]
    texts = docs.select(*columns, "text").withColumn("text_key", F.xxhash64("text"))
    starts = repeated_starts(texts, length)
    if words is not None:
        starts = starts.union(short_repeats(texts, length, words))
    # First place and bytes covered, as one number.
    place = F.shiftleft(F.col("first").cast("long"), 32) + F.col("n") + length
    starts = starts.groupBy("text_key").agg(F.collect_set(place).alias("starts"))
    marked = join_sized(texts, starts, "text_key").select(*columns, "text", "starts")
    schema = docs.select(*columns, F.lit(b"").alias("kept"), *(F.lit(0).cast("long").alias(c)
                                                               for c in ("n_bytes", "n_removed", "n_spans"))).schema
    return marked.mapInArrow(_cut(length, columns), schema)


def whole_text(docs: DataFrame, column: str = "kept") -> DataFrame:
    """Turn a column of UTF-8 bytes into text, leaving out the rests of cut characters."""
    schema = docs.withColumn(column, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, column):
            at = batch.schema.get_field_index(column)
            texts = [None if b is None else b.decode("utf-8", "ignore") for b in batch.column(at).to_pylist()]
            yield batch.set_column(at, column, pa.array(texts, pa.string()))

    return docs.mapInArrow(run, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to repeated passages, with a checksum of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
