"""Stages of the corpus pipeline lose no documents that they should keep, also if a doc_id is null or repeats."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from taxomatch.llm.tables import scratch_path

DOCS = "doc_id bigint, text string, lang string, source string"


def some_texts(n: int) -> list[str]:
    rng = random.Random(8)
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(n)]


def test_near_duplicates_leave_one_document_of_each_text(spark):
    a, b, c, d, e = some_texts(5)
    rows = [(None, a), (None, b), (7, c), (7, d), (7, c), (None, d), (3, e), (2, e), (None, e)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(map(str, spark.createDataFrame([(None, a), (None, b), (7, c), (7, d), (2, e)], "doc_id bigint, text string").collect()))


def test_contaminated_documents_alone_are_dropped(spark):
    a, b, c, passage = some_texts(4)
    folder = scratch_path(spark, "corpus")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, None, None) for i, t in [(1, a), (1, f"{b} {passage}"), (None, passage), (None, c)]], DOCS)
    assert {(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()} == {(1, a), (None, c)}


def test_every_document_gets_one_shard(spark):
    texts = some_texts(20)
    rows = [(None if i % 3 == 0 else i // 4, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)
    placed = corpus_pipeline.shard(spark, docs, "")
    assert placed.columns == [*docs.columns, "shard", "slot"]
    found = placed.collect()
    assert sorted(str((r["doc_id"], r["text"])) for r in found) == sorted(map(str, rows))
    assert len({(r["shard"], r["slot"]) for r in found}) == len(rows)


def test_mixing_takes_only_from_sources_above_their_share(spark):
    def left(sources):
        docs = spark.createDataFrame([(i, "word " * (20 + 300 * (i // 2 % 3)), "en", s) for i, s in enumerate(sources)], DOCS)
        return Counter(r["source"] for r in corpus_pipeline.mix(spark, docs, "").collect())

    assert left(["a"] * 120) == {"a": 120}
    assert left(["a", "b"] * 60) == {"a": 60, "b": 60}
    uneven = left(["a"] * 1140 + ["b"] * 60)
    assert uneven["b"] >= 58 and 1000 < uneven["a"] < 1140


def test_all_stages(spark):
    folder = scratch_path(spark, "corpus")
    texts = some_texts(124)
    passage, texts = texts[0], texts[1:]
    # Invented insults, made up for the test.
    toxic = [f"{t} you stupid grobnak idiot, everybody hates you" for t in texts[:40]]
    clean = texts[40:]
    rows = [(i, t) for i, t in enumerate(toxic + clean)] + [(500, clean[0]), (501, f"{clean[1]} more"), (502, f"{passage} and more"), (None, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", "kept", 1.5, i, 7) for i, t in rows], f"{DOCS}, mix_epoch string, score double, row_key bigint, shard int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i < 40)) for i in range(120)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, _ in rows if i is None or i >= 40}

    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns[:-1], "shard", "slot"]
    found = found.collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(["None", *map(str, range(40, 123))])
    assert {(r["mix_epoch"], r["score"], r["row_key"] == r["doc_id"]) for r in found} == {("kept", 1.5, True)}
    counts = Counter(r["shard"] for r in found)
    assert max(counts.values()) - min(counts.values()) <= 1
