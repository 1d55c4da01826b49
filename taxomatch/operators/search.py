"""Searching: looking up requested records, serving request lists, ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxomatch.functions import strip_ws

DEFAULT_K = 10


def lookup_records(mapped: DataFrame, requested: DataFrame) -> DataFrame:
    """Prepared records whose id was requested exactly, once each.

    Columns: record_id, title, ipc_list, ksic_prefixes.
    """
    ids = requested.where(F.col("record_id").isNotNull()).select("record_id").distinct()
    return mapped.join(ids, "record_id", "left_semi").select("record_id", "title", "ipc_list", "ksic_prefixes")


def _normalized_id(c) -> F.Column:
    return F.upper(strip_ws(c))


def unknown_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Requests whose id names no record: request_id, batch_id, record_id, reason.

    reason is 'missing' (null or ''), 'variant' (equal to a record id after
    trimming and upper-casing both) or 'unknown'.
    """
    known = records.select("record_id", F.lit(True).alias("_known"))
    variants = records.select(_normalized_id("record_id").alias("_norm")).distinct().withColumn("_variant", F.lit(True))
    req = requests.select("request_id", "batch_id", "record_id").join(known, "record_id", "left").where(F.col("_known").isNull())
    req = req.withColumn("_norm", _normalized_id("record_id")).join(variants, "_norm", "left")
    reason = (
        F.when(F.col("record_id").isNull() | (F.col("record_id") == ""), "missing")
        .when(F.col("_variant").isNotNull(), "variant")
        .otherwise("unknown")
    )
    return req.select("request_id", "batch_id", "record_id", reason.alias("reason"))


def with_status(asked: DataFrame, requests: DataFrame) -> DataFrame:
    """Add k and ``status`` to requests whose column ``_known`` is null where the id names no record.

    status is 'unknown', 'rejected', 'collapsed' or 'answered'. Only the
    greatest request_id naming an id within a batch of ``requests`` is
    answered; a negative k is rejected. Collapsing looks at one (batch, id)
    at a time, so it never gathers a whole batch.
    """
    last = requests.where(F.col("record_id").isNotNull()).groupBy("batch_id", "record_id").agg(F.max("request_id").alias("_last"))
    asked = asked.join(last, ["batch_id", "record_id"], "left").withColumn("k", F.coalesce(F.col("top_k"), F.lit(DEFAULT_K)))
    status = (
        F.when(F.col("_known").isNull(), "unknown")
        .when(F.col("k") < 0, "rejected")
        .when(F.col("request_id") < F.col("_last"), "collapsed")
        .otherwise("answered")
    )
    return asked.withColumn("status", status)


def judge_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Each request with k and its status: request_id, batch_id, record_id, k, requested_at, status."""
    known = records.select("record_id", F.lit(True).alias("_known"))
    judged = with_status(requests.join(known, "record_id", "left"), requests)
    return judged.select("request_id", "batch_id", "record_id", "k", "requested_at", "status")


def served_rows(matching, requests: DataFrame) -> DataFrame:
    """Each answered request's ranked rows, with the request's k.

    Columns: batch_id, request_id, record_id, k, rank, item_id, item_text,
    similarity. Each requested record is ranked once with the largest k any
    request asks for, then every request takes its own first k rows.
    """
    judged = judge_requests(requests, matching.records)
    answered = judged.where((F.col("status") == "answered") & (F.col("k") > 0)).select("batch_id", "request_id", "record_id", "k")
    wanted = answered.groupBy("record_id").agg(F.max("k").alias("k"))
    targets = matching.mapped.join(wanted, "record_id")
    ranked = matching.top(records=targets, k="k")
    return answered.join(ranked, "record_id").where(F.col("rank") <= F.col("k"))


def serve_requests(matching, requests: DataFrame) -> DataFrame:
    """Each answered request's top-k goods.

    Columns: batch_id, request_id, record_id, rank, item_id, item_text,
    similarity.
    """
    served = served_rows(matching, requests)
    return served.select("batch_id", "request_id", "record_id", "rank", "item_id", "item_text", "similarity")


def batch_summary(matching, requests: DataFrame) -> DataFrame:
    """Per batch: request counts by status, result rows and time span."""
    judged = judge_requests(requests, matching.records)
    rows = serve_requests(matching, requests).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_result_rows"))
    per_batch = judged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == "unknown").alias("n_unknown"),
        F.count_if(F.col("status") == "rejected").alias("n_rejected"),
        F.count_if(F.col("status") == "collapsed").alias("n_collapsed"),
        F.count_if(F.col("status") == "answered").alias("n_answered"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    out = per_batch.join(rows, "batch_id", "left").withColumn("n_result_rows", F.coalesce("n_result_rows", F.lit(0)).cast("bigint"))
    return out.select("batch_id", "n_requests", "n_unknown", "n_rejected", "n_collapsed", "n_answered", "n_result_rows", "first_at", "last_at")


def search_one(matching, record_id: str, k: int = DEFAULT_K) -> DataFrame:
    """Top-k goods of one record; fails for an unknown id or a negative k.

    Columns: record_id, rank, item_id, item_text, similarity.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    target = matching.mapped.where(F.col("record_id") == F.lit(record_id))
    if target.limit(1).count() == 0:
        raise KeyError(f"unknown record_id {record_id!r}")
    if k == 0:
        return matching.top(records=target, k=1).limit(0)
    return matching.top(records=target, k=k)


def reverse_top_k(scored: DataFrame, records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per item, the k records with the highest similarity, ties by record_id.

    The row_number limit is applied map-side before the shuffle, so an item
    that is a candidate of very many records sends only k rows per task.
    Columns: item_id, rank, record_id, title, similarity.
    """
    w = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), F.col("record_id"))
    best = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    named = best.join(records.select("record_id", "title"), "record_id")
    return named.select("item_id", F.col("rank").cast("int").alias("rank"), "record_id", "title", "similarity")
