"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cropcast.llm import (
    decontamination, language_model, mixing, preferences, repeated_passages, similar_vectors,
    token_counts, toxicity, url_filters,
)

WORDS = [f"w{i}" for i in range(400)]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(rng.choices(WORDS, k=count))


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(3)
    base = prose(rng, 150)
    passage = prose(rng, 120)
    rows = [prose(rng, rng.randint(1, 200)) for _ in range(40)]
    rows += [base, base, *(edited(rng, base, n % 7) for n in range(40))]
    rows += [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(6)]
    rows += [None, "", " \n\t", "one", "one two", "ONE two", "é" * 500, "ab" * 700]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 9 == 0 else f"s{i % 4}", 7) for i, t in texts],
                                 "doc_id long, text string, source string, n_bytes int")


def spaced(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def linked_texts(texts, words: int, percent: int) -> dict[int, tuple[int, int]]:
    """Size of each text's set and the smallest id of its group, from all pairs."""
    sets = {}
    for i, text in texts:
        w = spaced(text)
        sets[i] = {tuple(w[j:j + words]) for j in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in range(a)
             if (common := len(sets[a] & sets[b])) and 100 * common >= percent * len(sets[a] | sets[b])]
    root, before = {i: i for i in sets}, None
    while root != before:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_repeated_passages_match_all_substrings(docs, texts):
    length = 400
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(b[p:p + length] for b in data.values() for p in range(len(b) - length + 1))
    expected = {}
    for i, b in data.items():
        cut = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                cut[p:p + length] = True
        expected[i] = (len(b), int(cut.sum()), bytes(np.frombuffer(b, np.uint8)[~cut]))
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == expected
    assert any(n for _, n, _ in expected.values())


def test_repeats_at_every_distance_from_the_edges_of_a_passage(spark):
    rng = np.random.default_rng(3)
    passage, *rest = ("".join(map(chr, rng.integers(97, 123, n))) for n in (90, *[70] * 24))
    texts = [rest[i] + passage[i:90 - i // 2] + rest[i + 12] for i in range(12)] * 2 + [passage, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in repeated_passages.remove_repeats(docs, 40).collect()}
    assert all(got[i] == (len(texts[i]), 1) for i in range(24))
    assert got[24] == (90, 1) and got[25] == got[26] == (0, 0)

    single = {r.doc_id: r.n_removed for r in repeated_passages.remove_repeats(docs.filter("doc_id < 12"), 40).collect()}
    for i in range(12):
        text, covered = texts[i], set()
        for at in range(len(text) - 39):
            if any(text[at:at + 40] in texts[j] for j in range(12) if j != i):
                covered.update(range(at, at + 40))
        assert single[i] == len(covered)


def test_language_model_counts_and_gain(docs, texts):
    learn = F.col("doc_id") % 3 != 0
    scored = {r.doc_id: r for r in language_model.score_texts(docs, learn, F.col("doc_id") % 3 == 1).collect()}
    tokens = {i: [*spaced(t), None] for i, t in texts}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        row = scored[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws))
    held_out = [r for i, r in scored.items() if i % 3 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_token_counts_match_the_library(docs, spark):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    odd = ["", " ", "\n", "a\n b", "  a   b ", "▁▁x", "<s> </s>", "\t日本 語\r\n", "a" * 3000, None]
    rows = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    for frame in (rows, docs.select("doc_id", "text")):
        got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(frame, model).collect()}
        assert got == {r.doc_id: len(library.encode(r.text or "")) for r in frame.collect()}


def test_mix_meets_targets_and_repeats(docs):
    options = {"block_words": 100, "blocks_per_shard": 5}
    dealt = mixing.assign_shards(docs, **options).cache()
    by_source = (dealt.filter("copy is null or copy = 0").groupBy("source")
                 .agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"),
                      F.max("size").alias("largest"), F.max("copies").alias("copies")).collect())
    assert len(by_source) == 5
    for row in by_source:
        assert abs(row.taken - row.target) <= row.largest and row.copies <= 3
    again = mixing.assign_shards(docs, **options)
    assert dealt.exceptAll(again).isEmpty() and dealt.select("shard").distinct().count() > 5


def test_split_quotas_deals_every_block_once(spark):
    quotas = spark.createDataFrame([("a", 700), ("b", 20), (None, 3), ("c", 0)], "source string, blocks long")
    dealt = mixing.split_quotas(quotas, 7).cache()
    assert {r.source: (r.n, r.d) for r in dealt.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("block").alias("d")).collect()} == {"a": (700, 700), "b": (20, 20), None: (3, 3)}
    sizes = [r["count"] for r in dealt.groupBy("shard").count().collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1


def test_benchmark_leaks_tolerate_changed_words(spark):
    rng = random.Random(5)
    item = prose(rng, 30)
    changed = item.split(" ")
    changed[4] = changed[17] = "other"
    rows = [(1, f"{prose(rng, 50)} {' '.join(changed).upper()} {prose(rng, 9)}"), (2, prose(rng, 300)), (3, None), (4, ""),
            (5, item), (5, item), (6, " ".join(item.split(" ")[:6]) + " " + prose(rng, 40))]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(9, item), (8, None), (7, "short one")], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 9, 30, 28), (5, 9, 30, 30)]


def test_benchmark_leaks_are_found_wherever_words_changed(spark):
    rng = random.Random(11)
    items, rows = [], []
    for size, changes in ((8, 1), (9, 1), (10, 2), (11, 2), (12, 2), (13, 2), (20, 2)):
        item = [f"i{size}x{n}" for n in range(size)]
        items.append((size, " ".join(item)))
        for places in combinations(range(min(size, 13)), changes):
            quote = ["other" if n in places else word for n, word in enumerate(item[:13])]
            rows.append((size * 1000 + len(rows), f"{prose(rng, 15)} {' '.join(quote)} {prose(rng, 15)}"))
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i // 1000) for i, _ in rows]


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    rows = [(i, [float(x) for x in centres[i % 30] + rng.normal(size=16) * 0.15], i % 3) for i in range(240)]
    rows += [(240, rows[0][1], 0), (241, [0.0] * 16, 0), (242, None, 0), (243, rows[1][1], None),
             (244, [float("nan")] * 16, 1), (245, [1.0, None], 1), (246, [1.0, 2.0], 1)]
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, k in rows[:241]}
    links = {i: [j for j in good if j != i and rows[i][2] == rows[j][2] and good[i] @ good[j] >= 0.98] for i in good}
    root = {i: i for i, _, _ in rows}
    for _ in range(50):
        root |= {i: min([root[i], *(root[j] for j in links[i])]) for i in good}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors.link_vectors(table).collect()}
    assert got == {i: (len(links.get(i, [])), root[i], root[i] == i) for i in root}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, edited(rng, prose(rng, 80), 2) + (" snarkle grumph" * 3 if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200, 400)) >= 195
    assert 0 <= scores[900] <= 1 and scores[900] == scores[901]


def test_url_verdicts_follow_links(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.example.net/en/x"), (2, "http://b.net/de/"), (3, "https://c.com/1?utm_source=z"), (4, "http://d.com/2"),
         (5, None), (6, "no scheme"), (7, "http://e.com/3")], "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, verdict string")
    links = spark.createDataFrame([("https://c.com/1?utm_source=z", "http://b.net/de/"), ("http://e.com/3", "http://A.example.net/en/x"),
                                   ("http://e.com/3", "http://b.net/other"), (None, "x")], "a string, b string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_pages(pages, rules, links).collect()}
    assert got == {1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("b.net", "/de/", "net/", "block"),
                   3: ("c.com", "/1", None, "block"), 4: ("d.com", "/2", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("e.com", "/3", None, "allow")}


def test_url_rules_hold_for_link_targets_outside_the_table(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    canonical = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame(
        [(1, "http://a.com/1", refresh.format("http://b.net/x/")), (2, "http://a.com/2", canonical.format("//b.net/y")),
         (3, "http://a.com/3", canonical.format("/4")), (4, "http://a.com/5", refresh.format("http://c.com/de/")),
         (5, "http://c.com/de?ref=1", "")], "page_id long, url string, html string")
    rules = spark.createDataFrame([("net", "/", "block"), ("c.com", "/de/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict)
           for r in url_filters.judge_pages(pages, rules, url_filters.page_links(pages)).collect()}
    assert got == {1: (None, "block"), 2: (None, "block"), 3: (None, "allow"), 4: (None, "block"), 5: (None, "allow")}


def test_relative_links_are_resolved_and_similar_urls_are_not_linked(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = spark.createDataFrame(
        [(1, "http://a.com/x/1?q", refresh.format("b.html#top")), (2, "http://a.com", refresh.format("./c")),
         (3, "http://a.com/d", refresh.format("?e=1")), (4, "http://a.com/f", refresh.format("mailto:x@b.net")),
         (5, "http://a.com/g/", ""), (6, "http://a.com/g", None), (7, None, refresh.format("/h"))],
        "page_id long, url string, html string")
    assert {tuple(r) for r in url_filters.page_links(pages).collect()} == {
        ("http://a.com/x/1?q", "http://a.com/x/b.html"), ("http://a.com", "http://a.com/c"),
        ("http://a.com/d", "http://a.com/d?e=1")}


def test_preferences_share_one_prompt(spark):
    # Conversations made up for the test.
    turns = [(1, s, 0, "user", "Hi") for s in ("chosen", "rejected", "chosen")]
    turns += [(1, "chosen", 1, "assistant", "Hello"), (1, "rejected", 1, "assistant", None), (2, "chosen", None, None, "x")]
    rows = {r.pair_id: r for r in preferences.format_preferences(
        spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert (rows[1].n_shared, rows[1].prompt, rows[1].chosen) == (1, "<|user|>\nHi\n", "<|assistant|>\nHello\n")
    span = rows[1].chosen_trained[0]
    assert rows[1].chosen[span.start:span.end] == "Hello" and rows[1].rejected_trained == []
    assert (rows[2].prompt, rows[2].rejected) == ("", "")


def test_toxicity_takes_texts_of_a_few_bytes(spark):
    """The texts are made up for the test."""
    docs = spark.createDataFrame([(0, "vile words here"), (1, "kind words here"), (2, "abc")], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    score = toxicity.learn_toxicity(docs, labels)
    assert all(0 < r[0] < 1 for r in docs.filter("doc_id = 2").select(score(F.col("text"))).collect())
