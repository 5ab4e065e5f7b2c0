"""Manifest, importance draw and vector search against plain loops, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropcast.llm import importance, manifest, vector_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, source string, lang string, n_chars int, text string, root int, steps int"


def hashed(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([hashed(out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def leaf_of(row) -> str:
    return hashed("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def plain_proofs(rows) -> list[tuple]:
    """doc_id, leaf, subroot, root and siblings of each row."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append((own, levels([leaf_of(r) for r in own])))
    top = levels([tree[-1][0] for _, tree in trees])
    out = []
    for number, (own, tree) in enumerate(trees):
        for place, row in enumerate(own):
            siblings = []
            for nodes, at in ((tree, place), (top, number)):
                for level in nodes[:-1]:
                    run = level[at // 16 * 16:at // 16 * 16 + 16]
                    siblings += run[:at % 16] + run[at % 16 + 1:]
                    at //= 16
            out.append((row[0], tree[0][place], tree[-1][0], top[-1][0], hashed(siblings)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def manifest_rows():
    """Sources of 1, 16, 17, 300 and 4,200 rows, and odd rows."""
    rng = random.Random(4)
    rows = [(i, s, "en", i % 7, f"text {rng.random()} É") for s, n in
            (("a", 1), ("b", 16), ("é", 17), (None, 300), ("Big", 4200)) for i in range(n)]
    rows += [(5, "odd", None, None, None)] * 3 + [(None, "odd", "en", 1, "no id"), (6, "odd", "", 0, ""), (7, "odd", "en", 9, "x" * 300_000)]
    rng.shuffle(rows)
    return [(*r, 1, 2) for r in rows]


def test_manifest_matches_plain_trees(spark, manifest_rows):
    docs = spark.createDataFrame(manifest_rows, DOCS)
    leaves = docs.withColumn("leaf", manifest.leaf_digest([F.col(c) for c in manifest.LEAF_FIELDS]))
    proofs = manifest.prove_rows(leaves)
    assert {"text", "lang", "n_chars"} <= set(proofs.columns)
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    got = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256),
                        (manifest.fold(F.col("leaf"), F.col("steps")) == F.col("root")).alias("leads"),
                        (manifest.fold(F.sha2("leaf", 256), F.col("steps")) == F.col("root")).alias("misleads")).collect()
    assert all(r.leads and not r.misleads for r in got)
    assert sorted((tuple(r[:5]) for r in got), key=str) == plain_proofs(manifest_rows)


def test_manifest_log_holds_nodes_in_order_of_completion(spark):
    leaves = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(40)]
    forest = manifest.build_forest(spark.createDataFrame([("t", i, d, i) for i, d in enumerate(leaves)],
                                                         "tree string, key int, digest string, item int"))
    low = levels(leaves)
    assert [r.nodes for r in forest.log().collect()] == [
        [*leaves[:16], low[1][0], *leaves[16:32], low[1][1], *leaves[32:], low[1][2], low[2][0]]]


def test_manifest_of_an_empty_table_is_empty(spark):
    leaves = spark.createDataFrame([], DOCS).withColumn("leaf", F.lit(""))
    assert manifest.prove_rows(leaves).collect() == []


def words_of(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def features_of(text) -> list[int]:
    words = words_of(text)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target) -> list[tuple]:
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(features_of(text))
    for text in target:
        wanted.update(features_of(text))
    s, t = sum(corpus.values()), sum(wanted.values())
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    out, competing = [], []
    for place, (doc_id, text) in enumerate(docs):
        found = features_of(text)
        weight = sum(gains[b] for b in found)
        drawn = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None])
        if doc_id is not None and len(words_of(text)) >= 20:
            competing.append((-score, doc_id, place))
    for rank, (_, _, place) in enumerate(sorted(competing)[:20 * len(competing) // 100], 1):
        out[place][4] = rank
    return sorted(map(tuple, out), key=str)


@pytest.fixture(scope="module")
def draw_rows():
    """Prose with odd rows: nulls, repeated rows, very long words and texts."""
    rng = random.Random(8)
    vocabulary = ["Alpha", "béta", "x", "42", "a_b", "don't", "ΩMEGA", "y" * 63, "y" * 64, "y" * 65, "Z" * 700, *(f"w{i}" for i in range(300))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 90))) for _ in range(400)]
    texts += [None, "", " ,;", "one", "one two", "q" * 400_000 + " tail", "Mixed, CASE\n" * 40_000]
    rows = list(enumerate(texts))
    return rows + rows[:3] * 2 + [(None, texts[0])]


@pytest.mark.parametrize("samples", [importance.SAMPLES, 16])
def test_draw_matches_plain_loop(spark, draw_rows, monkeypatch, samples):
    monkeypatch.setattr(importance, "SAMPLES", samples)
    docs = spark.createDataFrame([(i, t, i) for i, t in draw_rows], "doc_id long, text string, score long").repartition(7)
    target = [t for _, t in draw_rows[:30]] + [None]
    got = importance.draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string"), share=(20, 100)).collect()
    assert sorted(map(tuple, got), key=str) == plain_draw(draw_rows, target)


def test_features_do_not_depend_on_pieces(spark, draw_rows, monkeypatch):
    import pyarrow as pa
    column = pa.array([t for _, t in draw_rows])[1:]

    def found():
        out = Counter()
        for buckets, texts in importance.feature_buckets(column, 10_000):
            out.update(zip(buckets.tolist(), texts.tolist()))
        return out
    whole = found()
    assert whole == Counter((b, i) for i, (_, t) in enumerate(draw_rows[1:]) for b in features_of(t))
    monkeypatch.setattr(importance, "PIECE", 50)
    column = column[:300]
    assert found() == Counter({key: n for key, n in whole.items() if key[1] < 300})


def test_draw_from_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_like(docs, docs).collect() == []


@pytest.fixture(scope="module")
def vectors():
    """Clusters, one very common vector, short, null and broken vectors."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + 0.1 * rng.normal(size=8)).tolist()) for i in range(900)]
    rows += [(i, [0.5] * 8) for i in range(900, 1300)]
    rows += [(1300, None), (1305, []), (1310, [1.0, 2.0]), (1315, [math.nan] * 8), (1320, [math.inf] * 8), (1325, [None] * 8),
             (None, [9.0] * 8), (5, [0.1] * 8), (5, [0.1] * 8)]
    return rows


@pytest.mark.parametrize("leaf,shard", [(vector_search.LEAF, vector_search.SHARD), (8, 100)])
def test_vector_search_matches_all_scores(spark, vectors, monkeypatch, leaf, shard):
    monkeypatch.setattr(vector_search, "LEAF", leaf)
    monkeypatch.setattr(vector_search, "SHARD", shard)
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors], "vec_id long, embedding array<double>, shard int")
    got = vector_search.search_vectors(table, every=5, k=7).collect()
    whole = [(i, np.floor(64 * np.array(v + [0.0] * (8 - len(v))))) for i, v in vectors
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for place, (i, v) in enumerate(whole):
        if i % 5 == 0:
            others = sorted((-int(v @ w), j) for at, (j, w) in enumerate(whole) if at != place)[:7]
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(others, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_vector_search_of_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_search.search_vectors(spark.createDataFrame([], schema), 20, 20).collect() == []
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], schema)
    assert [tuple(r) for r in vector_search.search_vectors(few, 20, 20).collect()] == [(0, 1, 1, 64 * 128)]


def test_tree_search_skips_no_answer(monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF", 8)
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.integers(-9, 9, (700, 5)), np.full((300, 5), 4)]).astype(float)
    order, bounds, low, high = vector_search.build_tree(points)
    assert sorted(order) == list(range(1000)) and len(bounds) == 129 and len(low) == len(high) == 255
    ids = rng.permutation(1000)
    queries = points[order][:60]
    best = vector_search.search_tree(points[order], 999 - ids, bounds, low, high, queries, np.arange(60), np.full(60, vector_search.NONE), 9)
    for place, query in enumerate(queries):
        scores = points[order] @ query
        want = sorted((-int(scores[i]), int(ids[i])) for i in range(1000) if i != place)[:9]
        assert sorted((-int(b // 1000), 999 - int(b % 1000)) for b in best[place]) == want
