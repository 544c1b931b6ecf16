"""Vector search, text search and the tree of conversation openings against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from barsift.llm import lexical, neighbours, prefixes

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SMALL = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def nearest(queries, rows, k):
    """Scores of every pair, sorted."""
    found = {}
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), r) for r, b in rows if r != q)[:k]
        found |= {(q, n + 1): (r, -s) for n, (s, r) in enumerate(scores)}
    return found


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(k, rng.integers(-300, 300, 6).tolist()) for k in range(400)]
    rows += [(k, [7, 7, 7, 7, 7, 7]) for k in range(400, 700)]  # one vector many times
    rows += [(700, [1, 2]), (701, []), (702, [-300] * 6)]
    df = spark.createDataFrame([*rows, (703, None), (None, [1])], "vec_id long, vector array<long>").withColumn("score", F.lit("x"))
    queries = [r for r in rows if r[0] % 25 == 0 or r[0] > 699]
    monkeypatch.setattr(neighbours, "SCORES_AT_ONCE", 3000)
    for block in (10_000, 9):
        found = neighbours.most_similar(df.where("vec_id % 25 = 0 or vec_id > 699"), df, 5, block).collect()
        assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == nearest(queries, rows, 5)


def test_nearest_vectors_of_few_and_large(spark):
    big = [(1, [2**30, 5]), (2, [2**30, -5]), (3, [-(2**31), 1])]  # scores of up to 2^61
    df = spark.createDataFrame(big, "vec_id long, vector array<long>").repartition(3)
    found = neighbours.most_similar(df, df).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == nearest(big, big, 5)
    assert neighbours.most_similar(df.limit(0), df).count() == neighbours.most_similar(df, df.limit(0)).count() == 0


def test_vectors_without_finite_components_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (5, None), (6, [])]
    found = neighbours.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: r.vector for r in found} == {1: [128, -1], 6: []}


def ranked(docs, items, k):
    """Every document scored for every item, by the formula."""
    counts = {d: Counter(TERM.findall((t or "").translate(SMALL))) for d, t in docs}
    counts = {d: c for d, c in counts.items() if c}
    n_docs, words = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    found = {}
    for item, text in items:
        scores = []
        for d, c in counts.items():
            m = 75 + 25 * sum(c.values()) * n_docs // words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in TERM.findall((text or "").translate(SMALL)) if c[t])
            if score > 0:
                scores.append((-score, d))
        found |= {(item, n + 1): (d, -s) for n, (s, d) in enumerate(sorted(scores)[:k])}
    return found


def test_ranked_documents_equal_brute_force(spark, data_root, monkeypatch):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "text")
    items = spark.read.parquet(str(data_root / "sf0.01" / "benchmark.parquet"))
    want = ranked([tuple(r) for r in docs.collect()], [tuple(r) for r in items.select("item_id", "text").collect()], 20)
    monkeypatch.setattr(lexical, "FIRST_READ", 16)
    monkeypatch.setattr(lexical, "BLOCK_ENTRIES", 20_000)
    found = lexical.rank_documents(docs, items).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == want


def test_ranked_documents_on_odd_rows(spark):
    # texts made up for the test
    long = " ".join(f"w{k}" for k in range(50_000))
    docs = [(9, "Apple pie, APPLE tart"), (2, "apple pie apple tart"), (3, None), (4, ""), (5, " !? \x00"), (6, "Äpfel äpfel ÄPFEL"), (7, long)]
    items = [(1, "apple"), (2, "Äpfel w3 w3"), (3, None), (4, "?!"), (5, "unknown"), (6, "tart pie w49999")]
    schema = "id long, text string"
    df = spark.createDataFrame(docs, schema).withColumnRenamed("id", "doc_id").withColumns({"n": F.lit("x"), "terms": F.lit("x")})
    what = spark.createDataFrame(items + items[:1], schema).withColumnRenamed("id", "item_id").withColumn("doc_id", F.lit(1))
    for block in (100, 2):
        found = lexical.rank_documents(df, what, 3, block).collect()
        assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == ranked(docs, items, 3)
    assert lexical.rank_documents(df.limit(0), what).collect() == lexical.rank_documents(df, what.limit(0)).collect() == []
    nobody = df.withColumn("doc_id", F.when(F.col("doc_id") != 9, F.col("doc_id")))
    assert [r.doc_id for r in lexical.rank_documents(nobody, what.where("item_id = 1")).orderBy("rank").collect()] == [None, 2]


def openings(conversations):
    """Every node of a plain tree of prefixes, with the counts asked for."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = {}
    for p in sorted(members, key=len, reverse=True):
        own = below.setdefault(p, [0, 0, 0])  # children, leaves, saved
        own[1] = own[1] or 1
        own[2] += (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        if p:
            up = below.setdefault(p[:-1], [0, 0, 0])
            up[:] = up[0] + 1, up[1] + own[1], up[2] + own[2]
    ends = lambda p: ",".join(str(c) for c in sorted(c for c in members[p] if len(conversations[c]) == len(p)))
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), *below[p], hashlib.sha256(ends(p).encode()).hexdigest())
                  for p, m in members.items())


def test_tree_of_openings_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "COLUMNS", 3)
    monkeypatch.setattr(prefixes, "IDS_IN_ROW", 7)
    rng = random.Random(4)
    talks = {c: [(rng.choice("ab"), rng.choice(["", "x", "yé", "🎉 z"])) for _ in range(rng.choice([1, 2, 3, 7]))] for c in range(300)}
    talks |= {c: [("a", "x"), ("b", "same")] for c in range(300, 900)}  # one conversation many times
    talks |= {1000: [("a", "x")] * 40, 1001: [], 1002: []}
    rows = [(c, n, r or None, t or None) for c, turns in talks.items() for n, (r, t) in enumerate(turns)]
    rows += [(None, 1, "a", "without a conversation")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("x"))
    members = spark.createDataFrame([(1001,), (1002,), (5,), (None,)], "conv_id long")
    for size in (500_000, 60):
        found = prefixes.prefix_tree(turns.repartition(5), members, size)
        assert sorted(tuple(-1 if v is None else v for v in r) for r in found.collect()) == openings(talks)
    assert prefixes.prefix_tree(turns.limit(0)).collect() == []


def test_order_of_turns(spark):
    # null comes first; turns of one number keep one order, wherever they are read
    rows = [(1, None, "a", "first"), (1, 2, "a", "last"), (1, 1, "b", "x"), (1, 1, "a", "y"),
            (2, 2, "a", "last"), (2, 1, "a", "y"), (2, 1, "b", "x"), (2, None, "a", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = prefixes.prefix_tree(turns.repartition(4)).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(d, 2) for d in range(5)]
