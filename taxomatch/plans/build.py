"""Building the stored index and merging newly arrived export rows into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxomatch.operators import crosswalk as cw
from taxomatch.operators import embedding as emb
from taxomatch.operators import records as rec
from taxomatch.operators import reports
from taxomatch.operators import vectors as vec
from taxomatch.plans.matching import FileMatching, Matching, shared_matching
from taxomatch.sources import index_store
from taxomatch.sources.storage import new_output_dir, shared_dir


def index_tables(m: Matching) -> dict[str, DataFrame]:
    """The tables of a searchable index, as lazy plans."""
    return {
        "records": m.mapped,
        "items": m.items,
        "postings": m.postings,
        "record_vectors": m.record_vectors,
        "item_vectors": m.item_vectors,
        "misses": vec.embedding_misses(m.mapped, m.items, m.usable),
        "chunks": vec.committed_chunks(m.commits).select("chunk_id"),
    }


def build_match_index(spark: SparkSession, data_dir: str, index_root: str | None = None) -> DataFrame:
    """Build the index from the input tables, replace any earlier index as a
    whole, and return the build counts read back from what was written.

    Without ``index_root`` the index goes to a new folder under the
    session's shared checkpoint folder.
    """
    m = shared_matching(spark, data_dir)
    root = index_root or new_output_dir(spark, "index")
    index_store.write_tables(spark, root, index_tables(m))
    stored = index_store.open_index(spark, root)
    return reports.index_stats(stored["records"], m.rules, m.catalog, stored["items"])


def build_index_from_files(
    spark: SparkSession,
    export_path: str,
    rules_path: str,
    goods_path: str,
    store_root: str,
    index_root: str,
    provider,
    settings: emb.EmbeddingSettings = emb.EmbeddingSettings(),
    force: bool = False,
) -> DataFrame:
    """Build the index straight from the raw export files and both crosswalk sheets.

    The first row of a patent number wins, in the order of file names and
    lines. Texts without a usable vector in the store are sent to
    ``provider`` and added to it, with ``force`` all texts are; the build
    fails, and the earlier index stays, if a batch fails after its last
    attempt. The new index replaces the earlier one as a whole.

    Returns one row per stored record and good: owner ('record' or 'item'),
    owner_id, text and ksic, the record's KSIC prefixes or the good's codes.
    """
    m = FileMatching(spark, export_path, rules_path, goods_path, store_root, settings.model, settings.dim)
    texts = vec.texts_needing_vectors(m.mapped, m.items)
    emb.refresh_store(spark, store_root, texts, provider, settings, force=force)
    index_store.write_tables(spark, index_root, index_tables(m))
    stored = index_store.open_index(spark, index_root)
    codes = stored["postings"].groupBy("item_id").agg(F.array_sort(F.collect_set("ksic5")).alias("ksic"))
    items = stored["items"].join(codes, "item_id")
    return stored["records"].select(F.lit("record").alias("owner"), F.col("record_id").alias("owner_id"), F.col("title").alias("text"), F.col("ksic_prefixes").alias("ksic")).unionByName(
        items.select(F.lit("item").alias("owner"), F.col("item_id").cast("string").alias("owner_id"), F.col("item_text").alias("text"), "ksic")
    )


def open_index_summary(spark: SparkSession, index_root: str) -> DataFrame:
    """Open a stored index and count its records, items and vectors."""
    return index_store.index_summary(index_store.open_index(spark, index_root))


def record_table(export: DataFrame, raw_rules: DataFrame) -> DataFrame:
    """Prepared records with their KSIC prefixes, from raw export rows."""
    return cw.with_ksic_prefixes(rec.prepare_records(export), cw.prepare_rules(raw_rules))


def changed_records(stored: DataFrame, new_rows: DataFrame, raw_rules: DataFrame) -> DataFrame:
    """Records that ``new_rows`` add to the ``stored`` ones or put in their place, with action 'inserted' or 'replaced'.

    The first row of a patent number in source order keeps winning: a new
    row replaces the stored one only if its src_pos is smaller.
    """
    incoming = record_table(new_rows, raw_rules)
    places = stored.select("record_id", F.col("src_pos").alias("_stored_pos"))
    joined = incoming.join(places, "record_id", "left").where(F.col("_stored_pos").isNull() | (F.col("src_pos") < F.col("_stored_pos")))
    action = F.when(F.col("_stored_pos").isNull(), "inserted").otherwise("replaced")
    return joined.select(*stored.columns, action.alias("action"))


def merge_records(spark: SparkSession, index_root: str, new_rows: DataFrame, raw_rules: DataFrame) -> DataFrame:
    """Upsert newly arrived export rows into the stored records table.

    Only the new rows are cleaned and mapped, and only the parts of the table
    that hold a changed record are written. Returns all records with action
    'kept', 'inserted' or 'replaced'.
    """
    stored = index_store.read_index_table(spark, index_root, "records")
    shared_dir(spark)
    changed = changed_records(stored, new_rows, raw_rules).checkpoint(eager=True)
    index_store.update_tables(spark, index_root, {"records": (changed, changed)}, {})
    return stored.join(changed, "record_id", "left_anti").withColumn("action", F.lit("kept")).unionByName(changed)
