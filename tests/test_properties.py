"""Laws of the matching jobs, checked on the smallest scale against brute
force or against each other."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxomatch.operators import crosswalk as cw
from taxomatch.operators import reports
from taxomatch.operators import scoring as sc
from taxomatch.operators.search import reverse_top_k
from taxomatch.plans import jobs
from taxomatch.plans.matching import Matching


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_prefix_join_equals_every_pair(spark, small_dir):
    m = Matching(spark, small_dir)
    codes = cw.record_codes(m.records)
    rules = m.rules.select(F.col("src_pos").alias("rule_pos"), "ipc_prefix")
    naive = codes.join(rules, codes.code.startswith(rules.ipc_prefix))
    assert rows(cw.match_codes_to_rules(m.records, m.rules), "record_id", "code", "rule_pos") == rows(naive, "record_id", "code", "rule_pos")


def test_rule_order_and_repeats_do_not_matter(spark, small_dir):
    m = Matching(spark, small_dir)
    shuffled = m.rules.unionByName(m.rules).withColumn("src_pos", -F.col("src_pos"))
    again = cw.with_ksic_prefixes(m.records, shuffled)
    assert rows(again, "record_id", "ksic_prefixes") == rows(m.mapped, "record_id", "ksic_prefixes")


def test_top_k_is_prefix_of_top_k_plus_one(spark, small_dir):
    five = Matching(spark, small_dir, k=5).top10
    six = Matching(spark, small_dir, k=6).top10.where(F.col("rank") <= 5)
    assert rows(five, "record_id", "rank", "item_id", "similarity") == rows(six, "record_id", "rank", "item_id", "similarity")


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    # A new plan each time, as jobs of one session share theirs.
    base = rows(Matching(spark, small_dir).top(), "record_id", "rank", "item_id", "similarity")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = rows(Matching(spark, small_dir).top(), "record_id", "rank", "item_id", "similarity")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == other


def test_a_catalog_beyond_the_broadcast_gives_the_same_scores(spark, small_dir):
    m = Matching(spark, small_dir)
    wanted = m.mapped.select("record_id", F.lit(10).alias("k"))
    best = sc.blocked_scores(m.mapped, m.postings, m.record_vectors, m.item_vectors, F.lit(10), "best", m.dim, block_rows=50, records_per_tile=7)
    ranked = sc.rank_rows(best.withColumn("similarity", sc.round_score("raw")), wanted, m.items, 10)
    assert rows(ranked, "record_id", "rank", "item_id", "similarity") == rows(m.top10, "record_id", "rank", "item_id", "similarity")
    every = sc.blocked_scores(m.mapped, m.postings, m.record_vectors, m.item_vectors, F.lit(1), "all", m.dim, block_rows=333)
    assert rows(every.withColumn("similarity", sc.round_score("raw")), "record_id", "item_id", "similarity") == rows(m.scored, "record_id", "item_id", "similarity")


def test_best_records_per_item_leave_out_most_pairs(spark, small_dir):
    m = Matching(spark, small_dir)
    few = m.best_per_item(1)
    best = rows(reverse_top_k(few, m.records, 1), "item_id", "record_id", "similarity")
    assert best == rows(reverse_top_k(m.scored, m.records, 1), "item_id", "record_id", "similarity")
    assert few.count() < m.scored.count() / 2


def test_scores_round_like_decimals(spark):
    values = [0.1234565, -0.1234565, 0.0000005, -0.0000004, 0.9999995, 1.0, 0.0, float("nan"), None, 12345.6789015]
    values += np.random.default_rng(5).uniform(-1, 1, 5000).tolist() + [(2 * i + 1) / 2e6 for i in range(-500, 500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert df.where(~sc.round_score("v").eqNullSafe(F.round("v", 6))).count() == 0


def test_wide_vectors_and_a_catalog_larger_than_the_broadcast(spark, monkeypatch):
    rng = np.random.default_rng(4)
    dim = 1536

    def vectors(n, prefix=""):
        v = rng.normal(size=(n, dim))
        v = (v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32)
        return [(f"{prefix}{i}" if prefix else i, x.tolist()) for i, x in enumerate(v)]

    items = spark.createDataFrame(vectors(400), "item_id bigint, unit array<float>")
    texts = items.select("item_id", F.col("item_id").cast("string").alias("item_text"))
    postings = spark.createDataFrame([(f"{c:05d}", i) for i in range(400) for c in {i * 37 % 90, i * 11 % 70}], "ksic5 string, item_id bigint")
    rec_vecs = spark.createDataFrame(vectors(60, "R"), "record_id string, unit array<float>")
    records = spark.createDataFrame([(f"R{i}", [["0"], ["0001", "00012"], ["0004", "0007"], ["9"], []][i % 5]) for i in range(60)], "record_id string, ksic_prefixes array<string>")

    def top():
        return rows(sc.top_k(records, postings, rec_vecs, items, texts, dim=dim), "record_id", "rank", "item_id", "similarity")

    whole = top()
    monkeypatch.setattr(sc, "vector_rows", lambda dim, budget=0: 100)
    assert sc.item_index(items, postings, dim) is None
    assert top() == whole and len(whole) == 36 * 10


def test_scores_agree_with_jvm_expression(spark, small_dir):
    m = Matching(spark, small_dir)
    jvm = sc.score_pairs(m.candidates, m.record_vectors, m.item_vectors, m.dim)
    assert rows(jvm, "record_id", "item_id", "similarity") == rows(m.scored, "record_id", "item_id", "similarity")


def test_approximate_search_keeps_recall(spark, small_dir):
    m = Matching(spark, small_dir)
    exact = m.top10
    approx = m.top(approx=True)
    assert exact.groupBy("record_id").count().orderBy("record_id").collect() == approx.groupBy("record_id").count().orderBy("record_id").collect()
    scored = approx.join(m.scored.withColumnRenamed("similarity", "s"), ["record_id", "item_id"])
    assert scored.where(F.col("s") != F.col("similarity")).count() == 0 and scored.count() == approx.count()
    hits = exact.join(approx.select("record_id", "item_id"), ["record_id", "item_id"]).count()
    assert hits >= 0.9 * exact.count()


def test_recall_report_counts_what_the_search_returned(spark):
    exact = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1), ("C", 5)], "record_id string, item_id bigint")
    found = spark.createDataFrame([("A", 2), ("A", 9), ("B", 1), ("C", 5)], "record_id string, item_id bigint")
    counts = spark.createDataFrame([("A", 40), ("B", 1), ("C", 99), ("D", 0)], "record_id string, n_candidates bigint")
    got = {r[0]: tuple(r)[1:] for r in reports.search_recall(exact, found, counts).collect()}
    assert got == {b: (0, 0, None) for b in ("0", "100-999", "1000-9999", "10000+")} | {"1-9": (1, 1, 1.0), "10-99": (2, 1, 0.75)}


def test_approximate_counts_are_close(spark, small_dir):
    m = Matching(spark, small_dir)
    exact = jobs.search_diagnostics(spark, small_dir).where(F.col("n_prefixes") > 0).select("record_id", "n_candidates")
    est = jobs.approx_candidate_counts(spark, small_dir)
    both = exact.join(est, "record_id")
    assert both.count() == est.count() == exact.count()
    within = both.where(F.abs(F.col("n_est") - F.col("n_candidates")) <= 0.05 * F.col("n_candidates") + 1).count()
    assert within >= 0.95 * both.count()
    del m


def test_search_one_record_checks_its_arguments(spark, small_dir):
    first = Matching(spark, small_dir).records.orderBy("src_pos").first().record_id
    assert jobs.search_one_record(spark, small_dir, first, 0).count() == 0
    assert jobs.search_one_record(spark, small_dir, first, 3).count() <= 3
    with pytest.raises(KeyError, match="no such id"):
        jobs.search_one_record(spark, small_dir, "no such id")
    with pytest.raises(ValueError):
        jobs.search_one_record(spark, small_dir, first, -1)


def test_every_result_is_a_candidate(spark, small_dir):
    m = Matching(spark, small_dir)
    assert m.top10.join(m.candidates, ["record_id", "item_id"], "left_anti").count() == 0


def test_out_of_order_check_splits_a_hot_id(spark):
    import datetime as dt

    from taxomatch.operators.reports import out_of_order_ids

    t0 = dt.datetime(2024, 1, 1)
    rows = [("HOT", i, t0 + dt.timedelta(minutes=i)) for i in range(300)]
    rows[150] = ("HOT", 150, t0 + dt.timedelta(minutes=151, seconds=30))
    rows += [("CALM", 1000 + i, t0 + dt.timedelta(minutes=i)) for i in range(5)]
    rows += [("EDGE", 2000, t0 + dt.timedelta(minutes=2)), ("EDGE", 2001, t0 + dt.timedelta(minutes=1))]
    df = spark.createDataFrame(rows, "record_id string, src_pos long, received_at timestamp")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = {r.record_id: r.arrived_out_of_order for r in out_of_order_ids(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    brute = {}
    for rid in {r[0] for r in rows}:
        mine = sorted((p, t) for r, p, t in rows if r == rid)
        brute[rid] = any(a[1] > b[1] for a in mine for b in mine if a[0] < b[0])
    assert got == brute == {"HOT": True, "CALM": False, "EDGE": True}
