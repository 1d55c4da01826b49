"""The embedding store: resolving, validating and attaching unit vectors.

The store is append-only. A run writes rows in chunks and records each chunk
in a commit log when the chunk is complete; rows of a chunk without a commit
never count. That is what lets an interrupted run restart safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxomatch.functions import is_finite_vector, l2_normalize, text_key, zeros
from taxomatch.operators.joins import broadcast_if_bounded

DEFAULT_MODEL = "txt-embed-s"
DEFAULT_DIM = 32


def committed_chunks(commits: DataFrame) -> DataFrame:
    """chunk_id and committed_at of every chunk that committed."""
    return commits.where(F.col("committed_at").isNotNull()).select("chunk_id", "committed_at")


def usable_rows(store: DataFrame, commits: DataFrame, model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIM) -> DataFrame:
    """Store rows of ``model`` and ``dim`` that may be used, with their chunk's committed_at.

    They belong to a committed chunk and hold exactly ``dim`` finite elements.
    """
    rows = store.where((F.col("model") == model) & (F.col("dim") == dim) & is_finite_vector("embedding", dim))
    return rows.join(broadcast_if_bounded(committed_chunks(commits)), "chunk_id")


def newest_row() -> Column:
    """The row to use among several of one text, as a struct.

    The latest commit wins, then the latest write, then the greatest
    chunk_id, then the smallest vector element-wise. The choice is a ``max``
    over a struct, so it is combined map-side and a key written many times
    does not gather in one task.
    """
    neg = F.transform("embedding", lambda x: -x)
    return F.max(F.struct("committed_at", "written_at", "chunk_id", neg.alias("neg"), "embedding"))


def usable_vectors(store: DataFrame, commits: DataFrame, model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIM) -> DataFrame:
    """One usable vector per text key for ``model`` and ``dim``: text_sha256, embedding, chunk_id."""
    best = usable_rows(store, commits, model, dim).groupBy("text_sha256").agg(newest_row().alias("_b"))
    return best.select("text_sha256", F.col("_b.embedding").alias("embedding"), F.col("_b.chunk_id").alias("chunk_id"))


def vector_versions(store: DataFrame, commits: DataFrame, model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIM) -> DataFrame:
    """Every vector that was ever the usable one of its text, and when.

    Columns: text_sha256, embedding, since and until (null for the present
    one). At a time t with since <= t < until, ``usable_vectors`` gave it.
    """
    best = usable_rows(store, commits, model, dim).groupBy("text_sha256", "committed_at").agg(newest_row().alias("_b"))
    following = F.lead("committed_at").over(Window.partitionBy("text_sha256").orderBy("committed_at"))
    return best.select("text_sha256", F.col("_b.embedding").alias("embedding"), F.col("committed_at").alias("since"), following.alias("until"))


def judged_rows(store: DataFrame, commits: DataFrame) -> DataFrame:
    """All store rows with their chunk's committed_at and ``reason``, the first why a row must never be used.

    Reasons in order: 'uncommitted', 'null', 'length', 'non_finite'; null for
    a usable row. Rows are judged against their own model and dim.
    """
    rows = store.join(broadcast_if_bounded(committed_chunks(commits)), "chunk_id", "left")
    emb = F.col("embedding")
    finite = F.forall(emb, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    reason = (
        F.when(F.col("committed_at").isNull(), "uncommitted")
        .when(emb.isNull(), "null")
        .when(F.size(emb) != F.col("dim"), "length")
        .when(~finite, "non_finite")
    )
    return rows.withColumn("reason", reason)


def invalid_store_rows(store: DataFrame, commits: DataFrame) -> DataFrame:
    """Store rows that must never be used, each with its reason; repeated rows appear repeatedly."""
    rows = judged_rows(store, commits).where(F.col("reason").isNotNull())
    return rows.select("text_sha256", "model", "dim", "chunk_id", "written_at", "reason")


def unit_vectors(usable: DataFrame) -> DataFrame:
    """text_sha256 and unit: each usable vector scaled to length 1."""
    return usable.select("text_sha256", l2_normalize("embedding").alias("unit"))


def stale_vectors(store: DataFrame, commits: DataFrame, model: str = DEFAULT_MODEL, dim: int = DEFAULT_DIM) -> DataFrame:
    """Texts whose committed vectors all come from another model or dimension.

    Columns: text_sha256, variants (sorted distinct 'model/dim' strings).
    """
    committed = store.join(broadcast_if_bounded(committed_chunks(commits).select("chunk_id")), "chunk_id")
    other = committed.where((F.col("model") != model) | (F.col("dim") != dim))
    variants = other.groupBy("text_sha256").agg(
        F.array_sort(F.collect_set(F.concat(F.col("model"), F.lit("/"), F.col("dim").cast("string")))).alias("variants")
    )
    current = usable_vectors(store, commits, model, dim).select("text_sha256")
    return variants.join(current, "text_sha256", "left_anti")


def _owner_vectors(texts: DataFrame, units: DataFrame, dim: int) -> DataFrame:
    """Vectors for (owner_id, text) rows: zeros for '', else the unit of its key.

    One left join serves both cases, so the owners are read once.
    """
    keyed = texts.withColumn("text_sha256", F.when(F.col("text") != "", text_key("text")))
    joined = keyed.join(units, "text_sha256", "left")
    unit = F.when(F.col("text") == "", zeros(dim)).otherwise(F.col("unit"))
    return joined.select("owner_id", unit.alias("unit")).where(F.col("unit").isNotNull())


def record_vectors(records: DataFrame, units: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """record_id and unit for every record whose title has a vector."""
    texts = records.select(F.col("record_id").alias("owner_id"), F.col("title").alias("text"))
    return _owner_vectors(texts, units, dim).withColumnRenamed("owner_id", "record_id")


def item_vectors(items: DataFrame, units: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """item_id and unit for every item whose text has a vector."""
    texts = items.select(F.col("item_id").alias("owner_id"), F.col("item_text").alias("text"))
    return _owner_vectors(texts, units, dim).withColumnRenamed("owner_id", "item_id")


def index_vectors(records: DataFrame, items: DataFrame, units: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """All index vectors: owner ('record' or 'item'), owner_id (string), unit."""
    recs = record_vectors(records, units, dim).select(F.lit("record").alias("owner"), F.col("record_id").alias("owner_id"), "unit")
    its = item_vectors(items, units, dim).select(F.lit("item").alias("owner"), F.col("item_id").cast("string").alias("owner_id"), "unit")
    return recs.unionByName(its)


def texts_needing_vectors(records: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct non-empty texts to embed: text_sha256, text, source.

    source is 'title', 'item' or 'both'. A text shared by many records
    counts once; the empty text never needs a vector.
    """
    titles = records.select(F.col("title").alias("text"), F.lit(1).alias("_t"), F.lit(0).alias("_i"))
    goods = items.select(F.col("item_text").alias("text"), F.lit(0).alias("_t"), F.lit(1).alias("_i"))
    texts = titles.unionByName(goods).where(F.col("text") != "")
    grouped = texts.groupBy("text").agg(F.max("_t").alias("_t"), F.max("_i").alias("_i"))
    source = F.when((F.col("_t") == 1) & (F.col("_i") == 1), "both").when(F.col("_t") == 1, "title").otherwise("item")
    return grouped.select(text_key("text").alias("text_sha256"), "text", source.alias("source"))


def embedding_misses(records: DataFrame, items: DataFrame, usable: DataFrame) -> DataFrame:
    """Texts that still lack a usable vector: text_sha256, text, source."""
    return texts_needing_vectors(records, items).join(usable.select("text_sha256"), "text_sha256", "left_anti")
