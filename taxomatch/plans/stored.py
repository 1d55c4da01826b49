"""Searching an index that was built earlier, without the tables it was built from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxomatch.operators import candidates as cand
from taxomatch.operators import scoring as sc
from taxomatch.operators import search as srch
from taxomatch.sources import index_store
from taxomatch.sources.storage import shared_dir


class StoredMatching:
    """The current version of a stored index, opened once and searched many times.

    The search functions of ``taxomatch.operators.search`` take it in place of
    a ``Matching``. Requested ids are filters on the stored records, so only
    those records are scored. The first search prepares the catalog for
    scoring, and later ones reuse it. An index committed after opening is not
    seen.
    """

    def __init__(self, spark: SparkSession, index_root: str):
        self.tables = index_store.open_index(spark, index_root)

    @property
    def mapped(self) -> DataFrame:
        """record_id, src_pos, title, ipc_list, ksic_prefixes."""
        return self.tables["records"]

    records = mapped

    @cached_property
    def dim(self) -> int:
        """Number of elements of the stored vectors; 1 if there are none."""
        first = self.tables["item_vectors"].select(F.size("unit")).first()
        return first[0] if first else 1

    @cached_property
    def scoring_index(self):
        return sc.item_index(self.tables["item_vectors"], self.tables["postings"], self.dim)

    def top(self, records: DataFrame | None = None, k=srch.DEFAULT_K) -> DataFrame:
        """Best goods per record: record_id, rank, item_id, item_text, similarity."""
        t = self.tables
        return sc.top_k(
            self.mapped if records is None else records,
            t["postings"],
            t["record_vectors"],
            t["item_vectors"],
            t["items"],
            k=k,
            dim=self.dim,
            index=self.scoring_index,
        )


def search_index(spark: SparkSession, index_root: str, record_ids: DataFrame | None = None, k: int = srch.DEFAULT_K) -> DataFrame:
    """Top-k goods from a stored index, of every record or of those in ``record_ids`` (record_id).

    Unknown, null and repeated ids add no rows.
    """
    index = StoredMatching(spark, index_root)
    if record_ids is None:
        return index.top(k=k)
    return index.top(index.mapped.join(record_ids.select("record_id").distinct(), "record_id", "left_semi"), k)


def serve_from_index(spark: SparkSession, index_root: str, requests: DataFrame) -> DataFrame:
    """Each answered request's top-k goods from a stored index."""
    return srch.serve_requests(StoredMatching(spark, index_root), requests)


def answer_requests(spark: SparkSession, index_root: str, requests: DataFrame, results_path: str) -> DataFrame:
    """Answer request lists from a stored index and report the outcome of every request.

    The answered requests' goods (batch_id, request_id, record_id, rank,
    item_id, item_text, similarity) are written to ``results_path``. Returns
    request_id, batch_id, outcome and item_ids, the goods best first.
    outcome is 'unknown', 'rejected' (negative k), 'collapsed' (a later
    request of the batch names the same id), 'no_candidates', 'no_vector' (no
    candidate can be scored) or 'answered'. A bad request never stops others.
    """
    index = StoredMatching(spark, index_root)
    shared_dir(spark)
    judged = srch.judge_requests(requests, index.records).checkpoint(eager=True)
    open_ = judged.where("status = 'answered'")
    # At least one good each, which tells a request for none from one without any.
    wanted = open_.groupBy("record_id").agg(F.greatest(F.max("k"), F.lit(1)).alias("k"))
    targets = index.mapped.join(wanted, "record_id")
    ranked = index.top(targets, "k").checkpoint(eager=True)
    served = open_.select("batch_id", "request_id", "record_id", "k").join(ranked, "record_id")
    columns = ["batch_id", "request_id", "record_id", "rank", "item_id", "item_text", "similarity"]
    served.where("rank <= k").select(columns).write.parquet(results_path)

    counts = cand.candidate_counts(targets.select("record_id", "ksic_prefixes"), index.tables["postings"])
    lists = served.groupBy("request_id").agg(F.array_sort(F.collect_list(F.when(F.col("rank") <= F.col("k"), F.struct("rank", "item_id")))).alias("goods"))
    told = judged.join(counts, "record_id", "left").join(lists, "request_id", "left")
    outcome = F.when(F.col("status") != "answered", F.col("status")).when(F.col("n_candidates") == 0, "no_candidates").when(F.col("goods").isNull(), "no_vector").otherwise("answered")
    return told.select("request_id", "batch_id", outcome.alias("outcome"), F.coalesce("goods.item_id", F.array().cast("array<bigint>")).alias("item_ids"))
