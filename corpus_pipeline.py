"""Turn a raw corpus into training shards, one stage after another.

Each stage gets the documents that its predecessor kept, written as Parquet
and read again, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxomatch.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from taxomatch.llm.tables import read_table, stored

SHARDS = 8
READ = ("doc_id", "text", "lang", "source")


def _keyed(docs: DataFrame) -> DataFrame:
    """(row_key, document): a key for each row, as a doc_id may be null or repeat, and the whole row. Stored, so that all readers see the same keys."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("document")), "keyed-documents")


def _by_key(keyed: DataFrame) -> DataFrame:
    """Keys and texts, as (doc_id, text)."""
    return keyed.select(F.col("row_key").alias("doc_id"), "document.text")


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that the operators read, and all others in one, so that no result column can take their names."""
    return docs.select(*READ, F.struct(*[c for c in docs.columns if c not in READ]).alias("others"))


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c) if c in READ else F.col("others")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose toxicity score reaches 0.7."""
    scored = toxicity.score_documents(_packed(docs), read_table(spark, sf_dir, "labels"))
    return _unpacked(scored.where("score < 0.7"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document in each class of near duplicates: that of smallest doc_id, or one without if none has any."""
    keyed = _keyed(docs)
    found = near_duplicates.near_duplicates(_by_key(keyed)).select(F.col("doc_id").alias("row_key"), "class_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    kept = found.join(keyed.select("row_key", "document.doc_id"), "row_key").groupBy("class_id").agg(F.min(order).alias("first")).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage of five words or more; shorter ones are common phrases."""
    keyed = _keyed(docs)
    hits = decontamination.find_passages(_by_key(keyed), read_table(spark, sf_dir, "benchmark")).where("end_word - first_word + edits >= 5")
    return keyed.join(hits.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring down sources that hold more than their share by size to the power 0.9. Balanced sources lose nothing."""
    mixed = mixing.mix_sources(_packed(docs), mixing.document_form(F.col("text")), F.pow("tokens", F.lit(0.9)), budget_share=None, max_epochs=1.0)
    return _unpacked(mixed, docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document and its position in it, in place of columns of these names."""
    keyed = _keyed(docs)
    placed = sharding.shard_documents(_by_key(keyed), shards=SHARDS).select(F.col("doc_id").alias("row_key"), F.struct("shard", "slot").alias("place"))
    kept = [F.col("document")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return keyed.join(placed, "row_key").select(*kept, "place.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
