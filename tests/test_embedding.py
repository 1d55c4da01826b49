"""Embedding requests and the store: retries, resume, invalidation, force."""

from __future__ import annotations

import datetime as dt
import hashlib
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxomatch.operators import embedding as emb
from taxomatch.operators.vectors import usable_vectors
from taxomatch.operators.workers import ship_by_value

# The fake provider below runs in Spark's Python workers, which cannot import
# this test module, so its code travels by value.
ship_by_value(sys.modules[__name__])


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


class CountingProvider:
    """Made up for the test: returns the text length as a vector and counts
    the texts it was sent in a file-backed log, since workers run apart."""

    def __init__(self, dim, log_path, fail=None):
        self.dim, self.log_path, self.fail = dim, log_path, fail

    def client(self, credential, settings):
        def embed(texts):
            with open(self.log_path, "a", encoding="utf-8") as f:
                for t in texts:
                    f.write(t + "\n")
            if self.fail and any(self.fail in t for t in texts):
                raise RuntimeError("provider is down")
            return np.array([[float(len(t))] + [1.0] * (self.dim - 1) for t in texts], dtype=np.float32)

        return embed


class FlakyProvider:
    """Made up for the test: fails the first times that it gets a text, and logs every request with its settings."""

    def __init__(self, log_path, failures):
        self.log_path, self.failures = log_path, failures

    def client(self, credential, settings):
        def embed(texts):
            with open(self.log_path, "a+", encoding="utf-8") as f:
                f.seek(0)
                before = [line.split("\t")[0] for line in f]
                f.write("".join(f"{t}\t{credential} {settings.model} {settings.dim} {settings.timeout}\n" for t in texts))
            if any(before.count(t) < self.failures.get(t, 0) for t in texts):
                raise OSError("timeout")
            return np.ones((len(texts), settings.dim), dtype=np.float32)

        return embed


def test_retry_schedule_and_final_failure(spark, tmp_folder):
    waits, log = [], tmp_folder + "/requests.log"
    settings = emb.EmbeddingSettings(model="m", dim=2, timeout=7.0, batch_size=1, tasks=3, credentials=("a", "b"))
    texts = emb.in_batches(spark.createDataFrame([(sha(t), t) for t in ("good", "twice", "down")], "text_sha256 string, text string"), settings)
    found, failed = emb.send_until_done(texts, FlakyProvider(log, {"twice": 2, "down": 99}), settings, sleep=waits.append)
    assert {r.text_sha256 for r in found.collect()} == {sha("good"), sha("twice")}
    assert [r.text_sha256 for r in failed.collect()] == [sha("down")]
    assert waits == [1.5, 2.5, 4.5, 8.5, 16.5]
    sent = _sent(log)
    # Six requests in all for a batch that always fails, each on its own credential.
    assert {t: sum(line.startswith(t) for line in sent) for t in ("good", "twice", "down")} == {"good": 1, "twice": 3, "down": 6}
    assert all(line.endswith(" m 2 7.0") for line in sent) and len({line for line in sent if line.startswith("down")}) == 1
    with pytest.raises(RuntimeError, match="timeout"):
        emb.embed_texts(texts, FlakyProvider(log, {"good": 99}), emb.EmbeddingSettings(dim=2, max_attempts=1))


def test_retry_wait_is_capped():
    assert emb.retry_wait(10) == 60.0


def test_vectors_stay_aligned_with_keys(spark):
    texts = spark.createDataFrame([(sha(t), t) for t in ["a", "bb", "ccc", ""]], "text_sha256 string, text string")
    provider = emb.HashingProvider()
    got = {r.text_sha256: list(r.embedding) for r in emb.embed_texts(texts, provider, emb.EmbeddingSettings(dim=8, batch_size=2)).collect()}
    direct = provider.client("x", emb.EmbeddingSettings(dim=8))(["a", "bb", "ccc"])
    for i, t in enumerate(["a", "bb", "ccc"]):
        assert got[sha(t)] == pytest.approx(list(direct[i]))
    assert got[sha("")] == [0.0] * 8


def _empty_store(spark, root):
    store = spark.createDataFrame([], emb.VECTOR_SCHEMA)
    commits = spark.createDataFrame([], emb.COMMIT_SCHEMA)
    return emb.copy_store(spark, store, commits, root)


def _sent(path):
    try:
        with open(path, encoding="utf-8") as f:
            return [line.rstrip("\n") for line in f]
    except FileNotFoundError:
        return []


def test_refresh_resume_and_force(spark, tmp_folder):
    root = _empty_store(spark, tmp_folder + "/store")
    log = tmp_folder + "/sent.log"
    words = [f"text {i}" for i in range(40)]
    texts = spark.createDataFrame([(sha(t), t) for t in words + [""]], "text_sha256 string, text string")
    settings = emb.EmbeddingSettings(dim=4, batch_size=8)

    with pytest.raises(RuntimeError):
        emb.refresh_store(spark, root, texts, CountingProvider(4, log), settings, chunk_rows=10, fail_after_chunks=2)
    store, commits = emb.read_store(spark, root)
    done = usable_vectors(store, commits, settings.model, settings.dim).count()
    assert 0 < done < 40

    first = len(_sent(log))
    status, run = emb.refresh_store(spark, root, texts, CountingProvider(4, log), settings, chunk_rows=10)
    resent = _sent(log)[first:]
    assert len(resent) == 40 - done and len(set(resent)) == len(resent)
    counts = {r.status: r["count"] for r in status.groupBy("status").count().collect()}
    assert counts == {"reused": done, "embedded": 40 - done}

    before = len(_sent(log))
    status, _ = emb.refresh_store(spark, root, texts, CountingProvider(4, log), settings, chunk_rows=10)
    assert len(_sent(log)) == before
    assert {r.status for r in status.collect()} == {"reused"}

    status, _ = emb.refresh_store(spark, root, texts, CountingProvider(4, log), settings, chunk_rows=10, force=True)
    assert len(_sent(log)) == before + 40
    assert {r.status for r in status.collect()} == {"embedded"}


def test_failed_chunk_commits_nothing(spark, tmp_folder):
    root = _empty_store(spark, tmp_folder + "/store")
    texts = spark.createDataFrame([(sha(t), t) for t in ["good", "bad text"]], "text_sha256 string, text string")
    settings = emb.EmbeddingSettings(dim=2, max_attempts=1)
    with pytest.raises(Exception):
        emb.refresh_store(spark, root, texts, CountingProvider(2, tmp_folder + "/log", fail="bad"), settings)
    store, commits = emb.read_store(spark, root)
    assert usable_vectors(store, commits, settings.model, 2).count() == 0


def test_other_model_is_not_reused(spark, tmp_folder):
    t0 = dt.datetime(2024, 1, 1)
    store = spark.createDataFrame([(sha("x"), "old-model", 2, [1.0, 0.0], 1, t0)], emb.VECTOR_SCHEMA)
    commits = spark.createDataFrame([(1, "r", "old-model", 2, 1, t0, t0)], emb.COMMIT_SCHEMA)
    root = emb.copy_store(spark, store, commits, tmp_folder + "/store")
    texts = spark.createDataFrame([(sha("x"), "x")], "text_sha256 string, text string")
    status, _ = emb.refresh_store(spark, root, texts, emb.HashingProvider(), emb.EmbeddingSettings(dim=2))
    assert [r.status for r in status.collect()] == ["embedded"]
    store, commits = emb.read_store(spark, root)
    assert usable_vectors(store, commits, "txt-embed-s", 2).where(F.col("text_sha256") == sha("x")).count() == 1
