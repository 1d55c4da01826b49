"""Record preparation: first-row-wins de-duplication, title and code cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxomatch.functions import clean_text, parse_ipc_list


def keep_first_rows(df: DataFrame, key: str = "record_id", order: str = "src_pos") -> DataFrame:
    """Keep, per non-empty ``key``, the whole row with the smallest ``order``.

    Rows whose key is null or '' are dropped; keys are compared exactly.
    The minimum is taken over a struct that starts with ``order``, so the
    aggregation combines map-side before the shuffle and a key holding a
    large share of the rows never lands whole in one task.
    """
    others = [c for c in df.columns if c not in (key, order)]
    valid = df.where(F.col(key).isNotNull() & (F.col(key) != ""))
    first = valid.groupBy(key).agg(F.min(F.struct(order, *others)).alias("_first"))
    return first.select(*[F.col(key) if c == key else F.col(f"_first.{c}") for c in df.columns])


def prepare_records(export: DataFrame) -> DataFrame:
    """One clean record per patent number, from its first export row.

    Columns: record_id, src_pos, title (cleaned), ipc_list (parsed codes).
    """
    first = keep_first_rows(export.select("src_pos", "record_id", "title_raw", "ipc_raw"))
    return first.select(
        "record_id",
        "src_pos",
        clean_text("title_raw").alias("title"),
        parse_ipc_list("ipc_raw").alias("ipc_list"),
    )


def late_rows(export: DataFrame) -> DataFrame:
    """Flag rows that arrived after some row with a larger ``src_pos``.

    A row is late when its ``received_at`` is later than the earliest
    ``received_at`` among rows with a larger ``src_pos``. The suffix minimum
    is computed with range-partitioned running minima, so no task holds the
    whole table: each range partition takes the minimum of all later ranges
    from a small per-range summary.
    """
    from pyspark.sql import Window

    rows = export.select("src_pos", "received_at")
    n_parts = int(export.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n_parts, "src_pos").withColumn("_part", F.spark_partition_id())
    summary = ranged.groupBy("_part").agg(F.min("received_at").alias("_part_min"))
    later = Window.orderBy(F.col("_part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = summary.select("_part", F.min("_part_min").over(later).alias("_after_min"))
    within = Window.partitionBy("_part").orderBy(F.col("src_pos").desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_min", F.min("received_at").over(within))
    joined = local.join(F.broadcast(bounds), "_part")
    suffix_min = F.least(F.col("_local_min"), F.col("_after_min"))
    return joined.select("src_pos", "received_at", F.coalesce(F.col("received_at") > suffix_min, F.lit(False)).alias("is_late"))
