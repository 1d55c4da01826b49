"""Compacting the embedding store, and answers as things stood in the past."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from taxomatch.operators import embedding as emb
from taxomatch.operators import history
from taxomatch.operators import vectors as vec
from taxomatch.functions import text_key
from taxomatch.sources.tables import read_table


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_compacted_store_gives_the_same_vectors(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    store, commits = read_table(spark, folder, "vector_store"), read_table(spark, folder, "store_commits")
    counts = emb.compact_store(store, commits, str(tmp_path / "once")).collect()
    assert sum(r["n_invalid"] for r in counts) > 0 and sum(r["n_superseded"] for r in counts) > 0
    smaller, log = emb.read_store(spark, str(tmp_path / "once"))
    assert smaller.count() == sum(r["n_kept"] for r in counts) < store.count()
    for r in counts:
        assert rows(vec.usable_vectors(smaller, log, r["model"], r["dim"])) == rows(vec.usable_vectors(store, commits, r["model"], r["dim"]))
    again = emb.compact_store(smaller, log, str(tmp_path / "twice")).collect()
    assert all(r["n_rows"] == r["n_kept"] for r in again)


def day(n):
    return dt.datetime(2024, 1, n)


def test_answers_follow_arrivals_and_vectors(spark):
    """One patent, two goods: the patent arrives on day 2, its vector on day 4, a better vector of good 1 on day 6, an earlier export row on day 8."""
    export = spark.createDataFrame(
        [(5, "P1", "lamp", "G06F", day(2)), (1, "P1", "lamp", "H04L", day(8))], "src_pos long, record_id string, title_raw string, ipc_raw string, received_at timestamp"
    )
    texts = spark.createDataFrame([("lamp", [1.0, 0.0], 2), ("a", [1.0, 0.5], 1), ("b", [0.0, 1.0], 1), ("b", [1.0, 0.0], 3)], "text string, embedding array<float>, chunk_id long")
    store = texts.selectExpr("*", "'m' AS model", "2 AS dim", "timestamp'2024-01-01' AS written_at").withColumn("text_sha256", text_key("text"))
    made = [1, 3, 5, 7, 9]
    requests = spark.createDataFrame(
        [(i, f"B{i}", "P1", None, day(i), "ann") for i in made], "request_id long, batch_id string, record_id string, top_k int, requested_at timestamp, requested_by string"
    )
    matching = SimpleNamespace(
        export=export, store=store, requests=requests, model="m", dim=2,
        commits=spark.createDataFrame([(1, day(1)), (2, day(4)), (3, day(6))], "chunk_id long, committed_at timestamp"),
        rules=spark.createDataFrame([(1, "G06F", ["26"])], "src_pos long, ipc_prefix string, ksic_set array<string>"),
        items=spark.createDataFrame([(0, "a"), (1, "b")], "item_id long, item_text string"),
        postings=spark.createDataFrame([("26110", 0), ("26120", 1)], "ksic5 string, item_id long"),
    )
    got = {r["request_id"]: tuple(r)[1:] for r in history.outdated_answers(matching).collect()}
    now = ("no_candidates", [])
    want = {1: ("unknown", []), 3: ("no_vector", []), 5: ("answered", [0, 1]), 7: ("answered", [1, 0])}
    assert got == {i: ("ann", old, now[0], items, now[1]) for i, (old, items) in want.items()}
