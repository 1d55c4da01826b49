"""Embedding texts through a pluggable provider, and keeping the store current.

A provider turns a list of texts into a float32 matrix. It is given to the
jobs as a picklable object with ``client(credential, settings)``; a client
gets the model, the vector size and the timeout from the settings. Batches
of texts are dealt over the credentials, so that all are busy at once, and
the credentials themselves are read on the executors, never carried in a
column or a plan.

A failing batch is sent up to ``max_attempts`` times in all, on the same
credential, with a wait of ``min(60, 2 ** attempt + 0.5)`` seconds between
attempts. Each attempt is a job over the batches still open, and its outcomes
are stored as rows. So a failure never makes Spark rerun a task, and a task
that is rerun for another reason repeats one attempt, not all of them. The
store resolves keys that were written twice when it is read.
"""

from __future__ import annotations

import datetime
import hashlib
import itertools
import math
import os
import sys
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxomatch.operators.workers import ship_by_value
from taxomatch.sources.storage import new_output_dir, shared_dir


@dataclass(frozen=True)
class EmbeddingSettings:
    """Model, vector size and request settings of an embedding run."""

    model: str = "txt-embed-s"
    dim: int = 32
    batch_size: int = 256
    max_attempts: int = 6
    timeout: float = 60.0
    credentials: tuple[str, ...] = ("default",)
    tasks: int = 0


class HashingProvider:
    """A deterministic, offline provider: signed feature hashing of the
    text's words and character trigrams into the buckets of a vector.

    It is lexical, so it says nothing about meaning; it lets the pipeline
    run and be tested without a hosted model.
    """

    def client(self, credential: str, settings: EmbeddingSettings):
        dim = settings.dim

        def embed(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float32)
            for i, text in enumerate(texts):
                words = text.lower().split()
                grams = [text[j : j + 3] for j in range(max(1, len(text) - 2))]
                for feature in words + grams:
                    h = int.from_bytes(hashlib.md5(feature.encode("utf-8")).digest()[:8], "little")
                    out[i, h % dim] += 1.0 if (h >> 63) & 1 else -1.0
            return out

        return embed


def retry_wait(attempt: int) -> float:
    """Seconds to wait after failed attempt number ``attempt`` (0-based)."""
    return min(60.0, 2.0**attempt + 0.5)


def checked_vectors(embed, texts: list[str], dim: int) -> np.ndarray:
    """What ``embed`` returns for ``texts``; fails unless it is one finite vector of ``dim`` elements each."""
    out = np.asarray(embed(texts), dtype=np.float32)
    if out.shape != (len(texts), dim):
        raise ValueError(f"provider returned an array of shape {out.shape} for {len(texts)} texts and {dim} elements")
    if not np.isfinite(out).all():
        raise ValueError("provider returned a vector with a value that is not a number")
    return out


# A batch is numbered by its task and its place in it.
_TASK = 1 << 33


def in_batches(texts: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """``texts`` (text_sha256, text) with their ``batch``, stored so that every attempt sees the same batches.

    Rows are spread over ``settings.tasks`` tasks (default: the session's
    shuffle partitions).
    """
    spark = texts.sparkSession
    shared_dir(spark)
    n = settings.tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = texts.select("text_sha256", "text").repartition(n, "text_sha256").withColumn("_at", F.monotonically_increasing_id())
    place = F.floor(F.col("_at") % _TASK / settings.batch_size)
    return placed.select("text_sha256", "text", (F.shiftright("_at", 33) * _TASK + place).alias("batch")).checkpoint(eager=True)


_OUTCOMES = "batch bigint, text_sha256 string, embedding array<float>, error string"


def _send(rows: DataFrame, provider, settings: EmbeddingSettings) -> DataFrame:
    """One attempt for each batch of ``rows``: batch, text_sha256, and embedding or error. Empty texts get zeros without a request."""
    ship_by_value(sys.modules[__name__])

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clients = {}
        lines = (row for part in arrow for row in zip(*(part.column(c).to_pylist() for c in ("batch", "text_sha256", "text"))))
        for batch, group in itertools.groupby(lines, key=lambda row: row[0]):
            _, keys, texts = zip(*group)
            credential = settings.credentials[batch // _TASK % len(settings.credentials)]
            vectors, error = np.zeros((len(texts), settings.dim), dtype=np.float32), None
            todo = [i for i, t in enumerate(texts) if t]
            try:
                if todo:
                    if credential not in clients:
                        clients[credential] = provider.client(credential, settings)
                    vectors[todo] = checked_vectors(clients[credential], [texts[i] for i in todo], settings.dim)
            except Exception as err:
                error = f"{type(err).__name__}: {err}"
            found = list(vectors) if error is None else [None] * len(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch] * len(texts), pa.int64()), pa.array(keys, pa.string()), pa.array(found, pa.list_(pa.float32())), pa.array([error] * len(texts), pa.string())],
                names=["batch", "text_sha256", "embedding", "error"],
            )

    return rows.select("batch", "text_sha256", "text").mapInArrow(run, _OUTCOMES)


def send_until_done(rows: DataFrame, provider, settings: EmbeddingSettings, sleep=time.sleep) -> tuple[DataFrame, DataFrame]:
    """Send the batches of ``rows``, and those that fail again, up to ``max_attempts`` times in all.

    Returns the stored outcomes of the batches that worked and of those that
    finally failed.
    """
    spark = rows.sparkSession
    root = new_output_dir(spark, "embedding-attempts")
    for attempt in range(settings.max_attempts):
        if attempt:
            sleep(retry_wait(attempt - 1))
            still_open = failed.select("batch").distinct()
            rows = rows.join(still_open, "batch", "left_semi").repartition("batch").sortWithinPartitions("batch")
        _send(rows, provider, settings).write.parquet(f"{root}/attempt={attempt}")
        failed = spark.read.schema(_OUTCOMES).parquet(f"{root}/attempt={attempt}").where("error is not null")
        if failed.isEmpty():
            break
    return spark.read.schema(f"{_OUTCOMES}, attempt int").parquet(root).where("error is null").select("batch", "text_sha256", "embedding"), failed


def _fail(failed: DataFrame, settings: EmbeddingSettings) -> None:
    for row in failed.select("error").limit(1).collect():
        raise RuntimeError(f"embedding failed after {settings.max_attempts} attempts: {row['error']}")


def embed_texts(texts: DataFrame, provider, settings: EmbeddingSettings = EmbeddingSettings()) -> DataFrame:
    """One vector per (text_sha256, text) row: text_sha256, embedding. Fails if a batch fails after its last attempt."""
    found, failed = send_until_done(in_batches(texts, settings), provider, settings)
    _fail(failed, settings)
    return found.select("text_sha256", "embedding")


# The store -------------------------------------------------------------------

VECTORS = "vector_store"
COMMITS = "store_commits"

VECTOR_SCHEMA = "text_sha256 string, model string, dim int, embedding array<float>, chunk_id bigint, written_at timestamp"
COMMIT_SCHEMA = "chunk_id bigint, run_id string, model string, dim int, n_rows int, started_at timestamp, committed_at timestamp"


@dataclass
class StoreRun:
    """What one refresh run did: its id and the chunks it committed."""

    run_id: str
    chunks: list[int] = field(default_factory=list)
    sent: int = 0


def read_store(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The store's rows and commit log."""
    return spark.read.parquet(os.path.join(root, VECTORS)), spark.read.parquet(os.path.join(root, COMMITS))


def commit_chunks(spark: SparkSession, root: str, run_id: str, settings: EmbeddingSettings, sizes: dict[int, int], started: datetime.datetime) -> None:
    """Record written chunks, given as rows by chunk_id, in the commit log; all of them or none."""
    if not sizes:
        return
    now = datetime.datetime.now(datetime.timezone.utc)
    rows = [(chunk_id, run_id, settings.model, settings.dim, n, started, now) for chunk_id, n in sizes.items()]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, COMMITS))


def refresh_store(
    spark: SparkSession,
    root: str,
    texts: DataFrame,
    provider,
    settings: EmbeddingSettings = EmbeddingSettings(),
    force: bool = False,
    chunk_rows: int = 50_000,
    chunks_at_once: int = 16,
    fail_after_chunks: int | None = None,
) -> tuple[DataFrame, StoreRun]:
    """Bring the store at ``root`` up to date for ``texts`` (text_sha256, text).

    Keys that already have a usable vector of this model and size are
    reused; the others are split into chunks of whole batches. Several chunks
    are embedded at once, appended to the store and then recorded in the
    commit log. A chunk with a batch that finally fails commits nothing, the
    run fails after the other chunks of its turn are committed, and a rerun
    sends only the keys still without a usable vector. With ``force`` every
    key is sent again. Returns text_sha256 and status ('reused' or
    'embedded'), plus a summary of the run. ``fail_after_chunks`` stops the
    run after that many chunks, to rehearse an interruption.
    """
    from taxomatch.operators.vectors import usable_vectors

    store, commits = read_store(spark, root)
    before = usable_vectors(store, commits, settings.model, settings.dim).select("text_sha256").checkpoint(eager=True)
    keys = texts.where(F.col("text") != "").select("text_sha256", "text").dropDuplicates(["text_sha256"])
    todo = in_batches(keys if force else keys.join(before, "text_sha256", "left_anti"), settings)
    n_chunks = math.ceil(todo.count() / chunk_rows)
    run = StoreRun(run_id=f"run-{int(time.time() * 1000)}")
    # Never used before, so rows that an interrupted run left behind stay uncommitted.
    first_id = uuid.uuid4().int >> 65
    chunk = F.pmod(F.shiftright("batch", 33) + F.col("batch") % _TASK, F.lit(max(n_chunks, 1)))
    done = 0
    while done < n_chunks:
        if fail_after_chunks is not None and done >= fail_after_chunks:
            raise RuntimeError(f"run stopped after {done} chunks")
        turn = min(chunks_at_once, (fail_after_chunks or n_chunks) - done, n_chunks - done)
        started = datetime.datetime.now(datetime.timezone.utc)
        found, failed = send_until_done(todo.where(chunk.between(done, done + turn - 1)), provider, settings)
        found = found.withColumn("chunk_id", (chunk + first_id).cast("bigint"))
        if not failed.isEmpty():
            found = found.join(failed.select((chunk + first_id).cast("bigint").alias("chunk_id")).distinct(), "chunk_id", "left_anti")
        vectors = found.select(
            "text_sha256", F.lit(settings.model).alias("model"), F.lit(settings.dim).alias("dim"), "embedding", "chunk_id", F.current_timestamp().alias("written_at")
        )
        vectors.write.mode("append").parquet(os.path.join(root, VECTORS))
        sizes = {r["chunk_id"]: r["count"] for r in found.groupBy("chunk_id").count().collect()}
        commit_chunks(spark, root, run.run_id, settings, sizes, started)
        run.chunks += sizes
        run.sent += sum(sizes.values())
        _fail(failed, settings)
        done += turn
    status = F.when(F.col("_had").isNotNull() & F.lit(not force), "reused").otherwise("embedded")
    had = before.withColumn("_had", F.lit(True))
    return keys.join(had, "text_sha256", "left").select("text_sha256", status.alias("status")), run


def copy_store(spark: SparkSession, store: DataFrame, commits: DataFrame, root: str) -> str:
    """Write a store (rows and commit log) under ``root``."""
    store.write.parquet(os.path.join(root, VECTORS))
    commits.write.parquet(os.path.join(root, COMMITS))
    return root


def compact_store(store: DataFrame, commits: DataFrame, target: str) -> DataFrame:
    """Write to ``target``, a new folder, a store with only the rows that a search can still use.

    Per text, model and size that is the one row that ``usable_vectors``
    picks; all models stay, as a later run may return to them. The old store
    is only read. The commit log is written last, so a copy that was
    interrupted cannot be opened. Returns, per model and dim: n_rows before,
    n_invalid and n_superseded, which are left out, and n_kept.
    """
    from taxomatch.operators.vectors import judged_rows, newest_row

    spark = store.sparkSession
    judged = judged_rows(store, commits)
    best = judged.where("reason is null").groupBy("text_sha256", "model", "dim").agg(newest_row().alias("_b"))
    kept = best.select("text_sha256", "model", "dim", "_b.embedding", "_b.chunk_id", "_b.written_at")
    kept.select(store.columns).write.parquet(os.path.join(target, VECTORS))
    commits.write.parquet(os.path.join(target, COMMITS))

    before = judged.groupBy("model", "dim").agg(F.count(F.lit(1)).alias("n_rows"), F.count("reason").alias("n_invalid"))
    after = read_store(spark, target)[0].groupBy("model", "dim").agg(F.count(F.lit(1)).alias("n_kept"))
    counts = before.join(after, ["model", "dim"], "left").na.fill(0, ["n_kept"])
    return counts.select("model", "dim", "n_rows", "n_invalid", (F.col("n_rows") - F.col("n_invalid") - F.col("n_kept")).alias("n_superseded"), "n_kept")


def embed_until_complete(
    spark: SparkSession,
    root: str,
    texts: DataFrame,
    provider,
    settings: EmbeddingSettings = EmbeddingSettings(),
) -> DataFrame:
    """Repeat refresh passes until no text lacks a usable vector, or until a
    batch fails after its last attempt; a pass after which as many texts
    are missing as before counts as failed. Returns one row per pass: pass,
    n_sent, n_missing (texts still without a vector after the pass) and
    error (null when the pass finished)."""
    from taxomatch.operators.vectors import usable_vectors

    keys = texts.where(F.col("text") != "").select("text_sha256").distinct()
    passes = []
    for number in itertools.count(1):
        error = None
        sent = 0
        try:
            _, run = refresh_store(spark, root, texts, provider, settings)
            sent = run.sent
        except Exception as err:
            error = str(err)[:500]
        store, commits = read_store(spark, root)
        usable = usable_vectors(store, commits, settings.model, settings.dim).select("text_sha256")
        missing = keys.join(usable, "text_sha256", "left_anti").count()
        if error is None and passes and missing and missing >= passes[-1][2]:
            error = "the provider's vectors for the missing texts are unusable"
        passes.append((number, sent, missing, error))
        if missing == 0 or error is not None:
            break
    return spark.createDataFrame(passes, "pass int, n_sent long, n_missing long, error string")
