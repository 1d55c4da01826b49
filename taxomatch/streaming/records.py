"""Keeping the record index and its results current as export rows stream in.

Export rows arrive as files in a folder. One streaming query keeps, per
patent number, the first row in source order with Spark's stateful
aggregation (a ``min`` over a struct led by src_pos), in update mode: each
micro-batch emits only the patent numbers whose first row changed. Those
rows are cleaned, mapped to KSIC prefixes against the static rules, ranked
against the static catalog, and appended to change logs, one folder per
batch id. Re-running a batch overwrites its own folder, and the state and
source offsets live in the checkpoint, so a stopped query restarts without
losing or doubling rows.

A second streaming query logs when each row arrived, from which late rows are counted.

The current tables are views over the change logs: per patent number, the
change with the smallest src_pos, which is the latest one written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxomatch.functions import clean_text, parse_ipc_list, text_key
from taxomatch.operators import crosswalk as cw
from taxomatch.operators import reports
from taxomatch.operators.records import late_rows

RECORDS = "record_changes"
RESULTS = "result_changes"
ARRIVALS = "arrivals"


def export_stream(spark: SparkSession, source: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Export rows as a stream of the Parquet files arriving in ``source``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(os.path.join(root, table, f"batch={batch_id}"))


def run_record_stream(
    spark: SparkSession,
    source: str,
    schema,
    raw_rules: DataFrame,
    root: str,
    checkpoint: str,
    search=None,
    files_per_batch: int = 1,
) -> None:
    """Process every export file in ``source`` into the change logs under ``root``.

    ``search``, when given, maps changed prepared records (with
    ksic_prefixes) to their ranked results; those are logged too.
    """
    rules = cw.prepare_rules(raw_rules).checkpoint(eager=True)
    stream = export_stream(spark, source, schema, files_per_batch)
    valid = stream.where(F.col("record_id").isNotNull() & (F.col("record_id") != ""))
    firsts = valid.groupBy("record_id").agg(F.min(F.struct("src_pos", "title_raw", "ipc_raw")).alias("_f"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "record_id",
            F.col("_f.src_pos").alias("src_pos"),
            clean_text("_f.title_raw").alias("title"),
            parse_ipc_list("_f.ipc_raw").alias("ipc_list"),
        )
        mapped = cw.with_ksic_prefixes(rows, rules)
        _write_batch(mapped, root, RECORDS, batch_id)
        if search is not None:
            written = spark.read.parquet(os.path.join(root, RECORDS, f"batch={batch_id}")).drop("batch_id")
            ranked = search(written).join(written.select("record_id", "src_pos"), "record_id")
            _write_batch(ranked, root, RESULTS, batch_id)

    query = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(checkpoint, "records"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_arrival_stream(spark: SparkSession, source: str, schema, root: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Log the source position and the arrival time of every row read.

    Whether a row is late is judged when the log is read, so the count does
    not depend on how rows are dealt to files or files to batches.
    """
    stream = export_stream(spark, source, schema, files_per_batch).select("src_pos", "received_at")

    def log(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, root, ARRIVALS, batch_id)

    query = (
        stream.writeStream.foreachBatch(log)
        .option("checkpointLocation", os.path.join(checkpoint, "arrivals"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _current(spark: SparkSession, root: str) -> DataFrame:
    """Per record, its change with the smallest src_pos (earliest batch on ties)."""
    changes = spark.read.parquet(os.path.join(root, RECORDS))
    w = F.min(F.struct("src_pos", "batch_id", "title", "ipc_list", "ksic_prefixes")).alias("_c")
    best = changes.groupBy("record_id").agg(w)
    return best.select("record_id", *[F.col(f"_c.{c}").alias(c) for c in ("src_pos", "batch_id", "title", "ipc_list", "ksic_prefixes")])


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """The record index now: record_id, src_pos, title, ipc_list, ksic_prefixes."""
    return _current(spark, root).drop("batch_id")


def current_results(spark: SparkSession, root: str) -> DataFrame:
    """Ranked results of the current record rows only, from the batch that
    wrote them; results of displaced or re-emitted rows are dropped."""
    results = spark.read.parquet(os.path.join(root, RESULTS))
    current = _current(spark, root).select("record_id", "src_pos", "batch_id")
    return results.join(current, ["record_id", "src_pos", "batch_id"]).select("record_id", "rank", "item_id", "item_text", "similarity")


def current_stats(spark: SparkSession, root: str) -> DataFrame:
    """n_rows, n_late, n_records, n_unmapped, pct_unmapped of the stream so far."""
    arrivals = late_rows(spark.read.parquet(os.path.join(root, ARRIVALS))).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_late").alias("n_late"),
    )
    recs = current_records(spark, root).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.size("ksic_prefixes") == 0).alias("n_unmapped")
    )
    row = reports.merge_single_rows(arrivals, recs)
    return row.select("n_rows", "n_late", "n_records", "n_unmapped", reports.percent(F.col("n_unmapped"), F.col("n_records")).alias("pct_unmapped"))


def current_title_misses(spark: SparkSession, root: str, usable: DataFrame) -> DataFrame:
    """Distinct non-empty titles of the current records without a usable
    vector: text_sha256, text."""
    titles = current_records(spark, root).where(F.col("title") != "").select(F.col("title").alias("text")).distinct()
    keyed = titles.select(text_key("text").alias("text_sha256"), "text")
    return keyed.join(usable.select("text_sha256"), "text_sha256", "left_anti")
