"""Catalog preparation, the item dictionary and the postings index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxomatch.functions import clean_text, pad_code
from taxomatch.sources.storage import shared_dir


def prepare_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Usable catalog rows: src_pos, ksic5 (zero-padded code), item_text.

    Rows with a null code or good are dropped, then rows whose cleaned good
    is ''. Repeated (code, good) pairs stay.
    """
    rows = raw_catalog.where(F.col("ksic_code").isNotNull() & F.col("item_raw").isNotNull())
    cat = rows.select("src_pos", pad_code("ksic_code").alias("ksic5"), clean_text("item_raw").alias("item_text"))
    return cat.where(F.col("item_text") != "")


def dense_number(df: DataFrame, order: str, id_col: str, n_parts: int | None = None) -> DataFrame:
    """Add ``id_col`` = 0, 1, 2, ... following ascending ``order`` (unique).

    The rows are range-partitioned and sorted on ``order``; each row's id is
    its position inside its partition plus the row count of all earlier
    partitions. Only the per-partition counts meet in one place, so no
    single task ever receives the whole table. The ids are the global rank
    of ``order``, so they do not depend on how the rows were cut.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = n_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, order).sortWithinPartitions(order)
    # The range bounds are sampled at run time, so two evaluations could cut
    # the rows differently; a reliable checkpoint fixes one cut for both the
    # counts and the positions, and survives the loss of an executor.
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ranged = ranged.withColumn("_part", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND((1 << 33) - 1))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    out = numbered.withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
    return out.drop("_mid", "_part", "_local", "_offset")


def catalog_index(catalog: DataFrame) -> DataFrame:
    """Item dictionary with postings, from one aggregation over the catalog.

    One row per distinct item_text: item_id (dense, in order of first
    src_pos), item_text, first_pos and codes, the sorted distinct ksic5 it
    is listed under. Items and postings are both projections of this.
    """
    grouped = catalog.groupBy("item_text").agg(
        F.min("src_pos").alias("first_pos"),
        F.array_sort(F.collect_set("ksic5")).alias("codes"),
    )
    return dense_number(grouped, "first_pos", "item_id").select("item_id", "item_text", "first_pos", "codes")


def items_of(index: DataFrame) -> DataFrame:
    """Items table: item_id, item_text."""
    return index.select("item_id", "item_text")


def postings_of(index: DataFrame) -> DataFrame:
    """Postings: one row per distinct (ksic5, item_id)."""
    return index.select(F.explode("codes").alias("ksic5"), "item_id")


def distinct_codes(postings: DataFrame) -> DataFrame:
    """Distinct catalog codes in code-point order with their item counts.

    Columns: pos (1-based), ksic5, n_items. Numbered with ``dense_number``.
    """
    counts = postings.groupBy("ksic5").agg(F.countDistinct("item_id").alias("n_items"))
    numbered = dense_number(counts, "ksic5", "_pos")
    return numbered.select((F.col("_pos") + 1).cast("int").alias("pos"), "ksic5", "n_items")
