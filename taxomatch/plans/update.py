"""Keeping a stored index and its published top-k lists current.

A new export row or a new vector changes few lists. Which ones follows from
the index itself: a good whose vector changed can enter the list of any record
with a KSIC prefix that one of its codes starts with, and leave the lists that
hold it. Only those records are scored again, most of them against the changed
goods alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxomatch.functions import code_prefixes, text_key
from taxomatch.operators import scoring as sc
from taxomatch.operators import vectors as vec
from taxomatch.operators.joins import broadcast_if_bounded
from taxomatch.plans.build import changed_records
from taxomatch.plans.stored import StoredMatching
from taxomatch.sources import index_store
from taxomatch.sources.storage import shared_dir

RESULT_COLUMNS = ["record_id", "rank", "item_id", "item_text", "similarity"]


def publish_results(spark: SparkSession, index_root: str, k: int = 10) -> None:
    """Search every record of the index and store the lists in it, as table ``results``."""
    top = StoredMatching(spark, index_root).top(k=k).select(RESULT_COLUMNS)
    shared_dir(spark)
    index_store.write_tables(spark, index_root, {"results": top.checkpoint(eager=True)})


def _moved(owners: DataFrame, units: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Owners whose unit vector differs from the stored one: ``key``, unit (null if it has none now) and whether it had one."""
    now = owners.select(key).join(units, key, "left")
    before = stored.select(key, F.col("unit").alias("_before"))
    both = now.join(before, key, "left").where(~F.col("unit").eqNullSafe(F.col("_before")))
    return both.select(key, "unit", F.col("_before").isNotNull().alias("had"))


def _misses(index: dict[str, DataFrame], records: DataFrame, changed: DataFrame, usable: DataFrame) -> DataFrame:
    """Texts without a vector, judged anew only for titles that came or went and for texts with a new vector."""
    replaced = index["records"].join(changed.select("record_id"), "record_id", "left_semi")
    titles = broadcast_if_bounded(changed.select("title").unionByName(replaced.select("title")).distinct())
    holders = records.select("title").join(titles, "title", "left_semi")
    items = index["items"].join(titles.withColumnRenamed("title", "item_text"), "item_text", "left_semi")
    again = vec.embedding_misses(holders, items, usable)
    kept = index["misses"].join(titles.withColumnRenamed("title", "text"), "text", "left_anti").join(usable, "text_sha256", "left_anti")
    return kept.unionByName(again.select(kept.columns))


def update_index_and_results(
    spark: SparkSession,
    index_root: str,
    new_rows: DataFrame,
    raw_rules: DataFrame,
    store: DataFrame,
    commits: DataFrame,
    model: str = vec.DEFAULT_MODEL,
    dim: int = vec.DEFAULT_DIM,
    k: int = 10,
) -> DataFrame:
    """Bring the index and its lists up to date after new export rows and vectors, in one commit.

    ``store`` and ``commits`` are the whole embedding store; only chunks that
    the index has not seen are looked at. Afterwards records, vectors, missing
    texts and lists equal those of a full rebuild. Returns one row per record
    whose list names other goods or another order: record_id, change ('added',
    'removed' or 'changed'), old_items and new_items.
    """
    shared_dir(spark)
    index = index_store.open_index(spark, index_root)
    changed = changed_records(index["records"], new_rows, raw_rules).checkpoint(eager=True)
    records = index["records"].join(changed, "record_id", "left_anti").unionByName(changed.drop("action"))

    # Vectors: only texts that a new chunk holds, or that a changed record brings.
    chunks = vec.committed_chunks(commits).select("chunk_id")
    fresh = chunks.join(index["chunks"], "chunk_id", "left_anti")
    written = store.where((F.col("model") == model) & (F.col("dim") == dim)).join(broadcast_if_bounded(fresh), "chunk_id", "left_semi").select("text_sha256")
    keys = written.distinct().checkpoint(eager=True)
    needed = broadcast_if_bounded(keys.unionByName(changed.select(text_key("title").alias("text_sha256"))).distinct())
    usable = vec.usable_vectors(store.join(needed, "text_sha256", "left_semi"), commits, model, dim)
    units = vec.unit_vectors(usable).checkpoint(eager=True)

    by_text = broadcast_if_bounded(keys)
    touched = records.withColumn("text_sha256", text_key("title")).join(by_text, "text_sha256", "left_semi").select("record_id", "title")
    touched = touched.unionByName(changed.select("record_id", "title")).distinct()
    moved_records = _moved(touched, vec.record_vectors(touched, units, dim), index["record_vectors"], "record_id").checkpoint(eager=True)
    held = index["items"].withColumn("text_sha256", text_key("item_text")).join(by_text, "text_sha256", "left_semi").select("item_id", "item_text")
    moved_items = _moved(held, vec.item_vectors(held, units, dim), index["item_vectors"], "item_id").checkpoint(eager=True)
    record_vectors = index["record_vectors"].join(moved_records, "record_id", "left_anti").unionByName(moved_records.where("unit is not null").select("record_id", "unit"))
    new_vectors = moved_items.where("unit is not null").select("item_id", "unit")
    item_vectors = index["item_vectors"].join(moved_items, "item_id", "left_anti").unionByName(new_vectors)

    # Lists to make anew: of changed records, and those that hold a good with another vector.
    old = index["results"]
    anew = (
        changed.select("record_id").unionByName(moved_records.select("record_id"))
        .unionByName(old.join(F.broadcast(moved_items.where("had").select("item_id")), "item_id", "left_semi").select("record_id"))
        .distinct().checkpoint(eager=True)
    )

    def top(which: DataFrame, postings: DataFrame, vectors: DataFrame) -> DataFrame:
        return sc.top_k(which, postings, record_vectors, vectors, index["items"], k=k, dim=dim).select(RESULT_COLUMNS)

    made_anew = top(records.join(anew, "record_id", "left_semi"), index["postings"], item_vectors)
    # Other lists can only gain a changed good: those of the records that one of its code prefixes leads to.
    codes = index["postings"].join(F.broadcast(new_vectors.select("item_id")), "item_id", "left_semi")
    reached = codes.select(F.explode(code_prefixes("ksic5")).alias("prefix")).distinct()
    pairs = records.select("record_id", F.explode("ksic_prefixes").alias("prefix")).join(broadcast_if_bounded(reached), "prefix", "left_semi")
    gaining = pairs.select("record_id").distinct().join(anew, "record_id", "left_anti").checkpoint(eager=True)
    gained = top(records.join(gaining, "record_id", "left_semi"), codes, new_vectors)
    best = Window.partitionBy("record_id").orderBy(F.desc("similarity"), "item_id")
    both = old.join(gaining, "record_id", "left_semi").unionByName(gained).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    lists = made_anew.unionByName(both.select(RESULT_COLUMNS)).checkpoint(eager=True)

    def listed(rows: DataFrame, name: str) -> DataFrame:
        in_order = F.array_sort(F.collect_list(F.struct("rank", "item_id", "similarity")))
        return rows.groupBy("record_id").agg(in_order.alias(name))

    judged = anew.unionByName(gaining)
    compared = judged.join(listed(old.join(judged, "record_id", "left_semi"), "old"), "record_id", "left").join(listed(lists, "new"), "record_id", "left")
    differing = compared.where(~F.col("old").eqNullSafe(F.col("new"))).checkpoint(eager=True)

    whole = {} if fresh.isEmpty() and changed.isEmpty() else {"misses": _misses(index, records, changed, usable.select("text_sha256")), "chunks": chunks}
    if not moved_items.isEmpty():
        whole["item_vectors"] = item_vectors
    index_store.update_tables(
        spark,
        index_root,
        {
            "records": (changed, changed),
            "record_vectors": (moved_records, moved_records.where("unit is not null")),
            "results": (differing, lists.join(differing.select("record_id"), "record_id", "left_semi")),
        },
        whole,
    )
    none = F.array().cast("array<bigint>")
    items = differing.select("record_id", F.coalesce(F.col("old.item_id"), none).alias("old_items"), F.coalesce(F.col("new.item_id"), none).alias("new_items"))
    change = F.when(F.size("old_items") == 0, "added").when(F.size("new_items") == 0, "removed").otherwise("changed")
    return items.where("old_items != new_items").select("record_id", change.alias("change"), "old_items", "new_items")
