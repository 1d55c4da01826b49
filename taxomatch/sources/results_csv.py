"""Writing search results as CSV: one dataset, or one file per request."""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pa_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxomatch.functions import safe_name
from taxomatch.operators.workers import ship_by_value
from taxomatch.sources.storage import shared_dir

RESULT_COLUMNS = (("record_id", "string"), ("rank", "int"), ("item_id", "bigint"), ("item_text", "string"), ("similarity", "double"))


def write_results_dataset(results: DataFrame, path: str) -> None:
    """Write results as a CSV dataset with a header; quotes are doubled,
    values with commas, quotes or line breaks are quoted, and surrounding
    spaces are kept (ids are not trimmed)."""
    cols = [F.col(c).cast("string").alias(c) for c, _ in RESULT_COLUMNS]
    writer = results.select(*cols).write.option("header", "true").option("quote", '"').option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def read_results_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a results dataset back: every column as text, then cast."""
    schema = ", ".join(f"{c} string" for c, _ in RESULT_COLUMNS)
    reader = spark.read.schema(schema).option("header", "true").option("multiLine", "true").option("quote", '"').option("escape", '"')
    raw = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in RESULT_COLUMNS])


def file_names(served: DataFrame) -> DataFrame:
    """Add file_name = 'top{k}_{safe id}.csv' to served rows carrying k."""
    return served.withColumn("file_name", F.concat(F.lit("top"), F.col("k").cast("string"), F.lit("_"), safe_name("record_id"), F.lit(".csv")))


def colliding_batches(named: DataFrame) -> DataFrame:
    """batch_id and file_name where two answered ids of a batch share a file name."""
    per_file = named.select("batch_id", "file_name", "record_id").distinct().groupBy("batch_id", "file_name").agg(
        F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("record_id")).alias("record_ids")
    )
    return per_file.where(F.col("n_ids") > 1)


def _bom_csv(rows: list[dict]) -> str:
    out = ["rank,similarity,item_text"]
    for row in rows:
        text = str(row["item_text"])
        if any(ch in text for ch in ',"\r\n'):
            text = '"' + text.replace('"', '""') + '"'
        out.append(f"{row['rank']},{row['similarity']!r},{text}")
    return "\ufeff" + "\n".join(out) + "\n"


def _file_writer(folder: str):
    """Writer of files to a folder on any file system, each under another name until it is whole."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = pa_fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder)}")
        made = set()
        for files in batches:
            for file in files.to_pylist():
                target, name = f"{base}/{file['batch_id']}", file["file_name"]
                if target not in made:
                    system.create_dir(target)
                    made.add(target)
                partial = f"{target}/.{name}.{uuid.uuid4().hex}"
                with system.open_output_stream(partial) as f:
                    f.write(_bom_csv(file["rows"]).encode("utf-8"))
                system.move(partial, f"{target}/{name}")
            yield files.select(["batch_id", "record_id", "file_name", "n_rows"])

    return write


def write_result_files(served: DataFrame, folder: str) -> DataFrame:
    """Write each answered request's rows to '<folder>/<batch_id>/top{k}_{safe}.csv'.

    ``served`` has batch_id, request_id, record_id, k, rank, similarity and
    item_text. Files start with a byte-order mark and hold the header
    rank,similarity,item_text and the rows in rank order. Batches where two
    ids share a file name write nothing (see ``colliding_batches``). Each
    file is one row with its at most k lines, written by the task that
    holds it, before this returns. Returns batch_id, record_id, file_name,
    n_rows per file.
    """
    ship_by_value(sys.modules[__name__])
    shared_dir(served.sparkSession)
    # Read for the collisions and for the files, but searched once.
    named = file_names(served).checkpoint(eager=True)
    bad = colliding_batches(named).select("batch_id").distinct()
    good = named.join(bad, "batch_id", "left_anti")
    rows = good.select("batch_id", "file_name", "record_id", "rank", "similarity", "item_text")
    in_order = F.array_sort(F.collect_list(F.struct("rank", "similarity", "item_text")))
    files = rows.groupBy("batch_id", "file_name").agg(F.first("record_id").alias("record_id"), in_order.alias("rows"))
    files = files.withColumn("n_rows", F.size("rows"))
    written = files.mapInArrow(_file_writer(folder), "batch_id string, record_id string, file_name string, n_rows int")
    return written.checkpoint(eager=True)
