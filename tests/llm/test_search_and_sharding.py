"""Vector search, shards, source mixing and the connected components they rest on."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from taxomatch.llm import graph, mixing, sharding, topk

DOCS = "doc_id bigint, text string, lang string, source string"


def test_top_k_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) * (1 + i % 5) for _ in range(6)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [1.0, None, 0.0, 0.0]), (304, [math.nan] * 6), (305, [0.5]), (306, [math.inf] * 6)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    found = topk.top_k(vectors, F.col("vec_id") % 50 == 0, slice_rows=64, block_queries=3).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_top_k_with_missing_and_repeated_ids(spark):
    rng = random.Random(7)
    large = 1152921504606846977
    rows = [(i, [float(rng.randrange(-50, 50)) for _ in range(5)]) for i in [*range(120), 0, 3, 3, large]] + [(None, [99.0] * 5), (0, [60.0] * 5)]
    rows += [rows[5]] * 12
    found = topk.top_k(spark.createDataFrame(rows, "vec_id bigint, v array<double>"), F.col("vec_id") % 3 == 0, k=10, slice_rows=50, block_queries=7).collect()
    best = defaultdict(lambda: -math.inf)
    for q, x in rows:
        for i, v in rows:
            if q is not None and i is not None and q % 3 == 0 and q != i:
                best[q, i] = max(best[q, i], sum(a * b for a, b in zip(x, v)))
    want = set()
    for q in {q for q, _ in best}:
        want |= {(q, rank, i, int(-s)) for rank, (s, i) in enumerate(sorted((-s, i) for (p, i), s in best.items() if p == q)[:10], 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_top_k_of_no_vectors(spark):
    vectors = topk.integer_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))
    assert topk.top_k(vectors, F.lit(True)).count() == 0


def test_components(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(k, k + 1) for k in range(300, 340)]
    name = {}
    for a, b in edges:
        name.setdefault(a, a), name.setdefault(b, b)
    for _ in name:
        for a, b in edges:
            name[a] = name[b] = min(name[a], name[b])
    found = dict(graph.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {k: v for k, v in name.items() if any(a != b and k in (a, b) for a, b in edges)}


def test_shards_are_even_and_keep_copies_together(spark):
    line = "a line that several documents have in common, long enough to link them"
    texts = [f"own text {i}" for i in range(61)] + ["copy"] * 5 + [f"{line}\nrest {i}" for i in range(6)] + [None, ""]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] + [(0, texts[0], None, None)], DOCS)
    rows = sharding.shard_documents(docs, shards=4).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
    counts = [len(v) for v in by_shard.values()]
    assert sum(counts) == len(texts) + 1 and max(counts) - min(counts) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in by_shard.values())
    assert len({r["shard"] for r in rows if texts[r["doc_id"]] == "copy"}) == 1
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_linked_groups_stay_whole(spark):
    texts = [f"the line that only the documents of group number {g} have in common\nown text {g} {i}" for g in range(400) for i in range(5)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert Counter(r["shard"] for r in rows) == {s: 250 for s in range(8)}
    assert len({(r["doc_id"] // 5, r["shard"]) for r in rows}) == 400


def test_shared_passages_link_documents(spark):
    rng = random.Random(9)
    own = [" ".join(f"w{rng.randrange(9000)}" for _ in range(80)) for _ in range(90)]
    passages = [" ".join(f"p{rng.randrange(9000)}" for _ in range(50)) for _ in range(10)]
    # Documents 3g to 3g + 2 hold passage g, each within a line of its own.
    texts = [f"{t[: len(t) // 2]} {passages[i // 3]} {t[len(t) // 2 :]}" if i < 30 else t for i, t in enumerate(own)]
    shard = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), shards=3).collect()}
    pairs = [(a, b) for a in range(90) for b in range(a) if any(p in texts[a] and p in texts[b] for p in passages)]
    assert len(pairs) == 30 and sum(shard[a] != shard[b] for a, b in pairs) == 0


def test_budget_goes_to_siblings_first(spark):
    leaves = [("a", "en", "small", 10, 1.0), ("a", "en", "large", 1000, 1.0), ("a", "de", "other", 1000, 2.0), ("b", "en", "x", 1000, 4.0)]
    df = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens bigint, weight double")
    found = {r["source"]: r["budget"] for r in mixing.leaf_budgets(df, 800.0, 1.0).collect()}
    # Each language of a is due 200; what the small source cannot give comes from its sibling.
    assert found == {"small": 10.0, "large": 190.0, "other": 200.0, "x": 400.0}
    # Once all of b is used, a gets the rest.
    found = {r["source"]: r["budget"] for r in mixing.leaf_budgets(df, 2400.0, 1.0).collect()}
    assert found["x"] == 1000.0 and math.isclose(sum(found.values()), 2400.0)


def test_mixing_meets_the_budgets(spark):
    rows = [(i, "word " * (1 + i % 9), "en", "big" if i % 4 else "small") for i in range(2000)]
    rows += [(5000, None, None, None), (5001, "", "en", None), (5002, "some words here", None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("epoch", F.lit("a column of the same name"))
    mixed = mixing.mix_sources(docs, F.lit("all"), F.lit(1.0), max_epochs=1.5, tokens=F.size(F.split("text", " ")))
    assert mixed.columns == [*docs.columns, "mix_epoch"]
    got = mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n"), F.count_distinct("doc_id").alias("d")).collect()
    held = Counter()
    for _, text, _, source in rows:
        held[source] += len(text.split(" ")) if text is not None else 0
    by_source = {r["source"]: r["n"] for r in got}
    assert abs(by_source["small"] - 1.5 * held["small"]) <= 9
    assert abs(sum(by_source.values()) - sum(held.values())) <= 30
    assert mixing.mix_sources(docs.limit(0), F.lit("all"), F.lit(1.0)).count() == 0
