"""Find benchmark passages in documents, tolerating substituted words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.support import join_sized, lower_ascii, read_table
from cropcast.session import materialize

#: Which of the next words count (1) and which may differ (0), by the least number
#: of words of the items they are for. Wherever the words stand that may differ (two
#: of 13, two of 10, one of 8), one mask at least fits between them at some place.
MASKS = {13: ("11110111", "1110110011", "11010010111"),
         10: ("111011", "1101011", "1110011"),
         8: ("111111", "1101111", "1111011")}
CHUNK = 512
MIN_WORDS = 8
WINDOW = 13
MIN_SHARE = 0.8


def _words(text: Column) -> Column:
    """Lower-case words without the punctuation around them."""
    return F.filter(F.split(lower_ascii(text), r"[\x00-/:-@\[-`{-\x7F]+"), lambda w: w != "")


def _seeds(rows: DataFrame, keys: Sequence[str], masks: Sequence[str]) -> DataFrame:
    """One row (keys, at, seed) for each word position and mask, from the column `words`.

    Long texts are cut into overlapping chunks first, so the windows of one
    chunk only are held at a time. Positions whose window runs over the end of
    the text have no seed.
    """
    span = max(map(len, masks))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(CHUNK))
    chunks = (rows.filter(F.size("words") >= min(map(len, masks)))
              .select(*keys, "words", F.explode(starts).alias("first"))
              .select(*keys, "first", F.slice("words", F.col("first") + 1, CHUNK + span - 1).alias("part")))
    shifted = [F.slice("part", i + 1, CHUNK).alias(f"w{i}") for i in range(span)]
    windows = chunks.select(*keys, "first", F.posexplode(F.arrays_zip(*shifted)).alias("i", "w"))
    seeds = []
    for mask in masks:
        kept = [F.col(f"w.w{i}") for i, bit in enumerate(mask) if bit == "1"]
        seeds.append(F.when(F.col(f"w.w{len(mask) - 1}").isNotNull(), F.xxhash64(F.lit(int(mask, 2)), *kept)))
    return (windows.select(*keys, (F.col("first") + F.col("i")).alias("at"), F.explode(F.array(*seeds)).alias("seed"))
            .filter("seed is not null"))


def find_leaks(docs: DataFrame, items: DataFrame, masks: Mapping[int, Sequence[str]] = MASKS,
               min_words: int = MIN_WORDS, window: int = WINDOW, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    `docs` has doc_id and text, `items` has item_id and text. Every word
    position of both is hashed once for each mask, which leaves out fixed
    places. Equal hashes name an alignment of a document and an item; around it
    the item's words are compared with the document's, one by one. The item
    leaks when at least `min_share` of `window` successive words agree, or of all
    its words if it has fewer. Short items have masks of their own, which are
    looked up only if there are such items. MASKS miss no leak under the default
    `window` and `min_share`; other values need other masks.

    Returns (doc_id, item_id, n_words, n_equal), one row for each document and
    item that leaks there, with the item's number of words and how many agree.
    Null and empty texts, and items under `min_words` words, are never found.
    Repeated rows are reported once; other columns are ignored.
    """
    texts = docs.select("doc_id", "text").filter("text is not null").withColumn("row", F.xxhash64("doc_id", "text"))
    worded = items.filter("text is not null").select("item_id", _words(F.col("text")).alias("words"))
    worded = worded.filter(F.size("words") >= min_words).distinct()
    least = F.lit(min(masks))
    for length in sorted(masks):
        least = F.when(F.size("words") >= length, length).otherwise(least)
    worded = materialize(worded.withColumn("least", least))
    used = sorted(row.least for row in worded.select("least").distinct().collect()) or [max(masks)]
    asked = reduce(DataFrame.union, [_seeds(worded.filter(F.col("least") == n), ["item_id"], masks[n]) for n in used])
    asked = asked.withColumnRenamed("at", "item_at").distinct()
    found = _seeds(texts.select("row", _words(F.col("text")).alias("words")), ["row"],
                   list(dict.fromkeys(mask for n in used for mask in masks[n])))
    aligned = (join_sized(found, asked, "seed", "inner")
               .select("row", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    aligned = aligned.join(worded.select("item_id", F.col("words").alias("item_words")), "item_id")

    text = texts.select("doc_id", "row", "text")
    checked = join_sized(text, aligned, "row", "inner").withColumn("words", _words(F.col("text")))
    skipped = F.greatest(F.lit(0), -F.col("shift"))
    there = F.slice("words", F.greatest(F.lit(0), F.col("shift")) + 1, F.size("item_words") - skipped)
    ours = F.slice("item_words", skipped + 1, F.size("item_words"))
    same = F.transform(F.arrays_zip(there.alias("a"), ours.alias("b")), lambda w: w["a"].eqNullSafe(w["b"]).cast("int"))
    length = F.least(F.lit(window), F.size("item_words"))
    sums = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("same") - length + 1)),
                       lambda i: F.aggregate(F.slice("same", i, length), F.lit(0), lambda n, x: n + x))
    scored = (checked.withColumn("same", same)
              .filter(F.array_max(sums) >= F.ceil(min_share * length))
              .select("doc_id", "row", "item_id", F.size("item_words").alias("n_words"),
                      F.aggregate("same", F.lit(0), lambda n, x: n + x).alias("n_equal")))
    return (scored.groupBy("doc_id", "row", "item_id")
            .agg(F.max("n_words").alias("n_words"), F.max("n_equal").alias("n_equal")).drop("row"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
