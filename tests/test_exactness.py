"""Cases that show only with large numbers, wide files, other file layouts and interrupted runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from taxomatch.functions.ksic import expand_ksic_cell
from taxomatch.operators import embedding as emb
from taxomatch.operators import vectors as vec
from taxomatch.operators.reports import item_frequency, percent
from taxomatch.sources.export_csv import EXPORT_COLUMNS, read_record_export
from taxomatch.streaming import records as st


def test_percentages_round_once(spark):
    rows = [(5_000, 10_000_020), (5_000, 10_000_000), (1, 3), (1, 0)]
    got = spark.createDataFrame(rows, "n bigint, d bigint").select(percent(F.col("n"), F.col("d"))).collect()
    assert [r[0] for r in got] == [0.0, 0.1, 33.3, None]


def test_means_round_once(spark):
    # The mean is 0.00000049995..., which must not become 0.0000005 first.
    top = spark.range(10_001).select(F.lit(1).alias("item_id"), F.lit("x").alias("item_text"), F.lit(1).alias("rank"), F.when(F.col("id") < 5_000, 0.000001).otherwise(0.0).alias("similarity"))
    assert item_frequency(top).first()["mean_similarity"] == 0.0


def test_wide_ranges_expand(spark):
    row = spark.createDataFrame([("000001~150000",)], "c string").select(expand_ksic_cell("c").alias("codes")).first()
    assert len(row["codes"]) == 150_000 and row["codes"][-1] == "150000"


def test_required_column_far_to_the_right(spark, tmp_folder):
    names = [f"c{i}" for i in range(90)] + list(EXPORT_COLUMNS.values())
    values = [str(i) for i in range(90)] + ["KR1", "a title, with a comma", "G06F 17/30"]
    path = os.path.join(tmp_folder, "wide.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("exported\n" + ",".join(names) + "\n" + ",".join(f'"{v}"' for v in values) + "\n")
    row = read_record_export(spark, path).first()
    assert (row["record_id"], row["title_raw"], row["ipc_raw"]) == ("KR1", "a title, with a comma", "G06F 17/30")


@pytest.mark.parametrize("files", [1, 4])
def test_late_rows_in_any_file_layout(spark, tmp_folder, files):
    start = dt.datetime(2024, 1, 1)
    # Rows 5 and 20 arrive after rows that follow them.
    rows = [(i, f"R{i}", "t", "G06F", start + dt.timedelta(hours=i + (30 if i in (5, 20) else 0))) for i in range(40)]
    export = spark.createDataFrame(rows, "src_pos bigint, record_id string, title_raw string, ipc_raw string, received_at timestamp")
    source, state = os.path.join(tmp_folder, "in"), os.path.join(tmp_folder, "state")
    export.repartition(files, F.hash("src_pos")).write.parquet(source)
    rules = spark.createDataFrame([(1, "G06F%", "58")], "src_pos bigint, ipc_pattern string, ksic_cell string")
    for _ in range(2):  # the second start finds nothing new
        st.run_record_stream(spark, source, export.schema, rules, state, os.path.join(tmp_folder, "checkpoint"))
        st.run_arrival_stream(spark, source, export.schema, state, os.path.join(tmp_folder, "checkpoint"))
    stats = st.current_stats(spark, state).first()
    assert (stats["n_rows"], stats["n_late"], stats["n_records"]) == (40, 2, 40)


def test_rows_of_an_interrupted_write_stay_unused(spark, tmp_folder, monkeypatch):
    root = emb.copy_store(spark, spark.createDataFrame([], emb.VECTOR_SCHEMA), spark.createDataFrame([], emb.COMMIT_SCHEMA), os.path.join(tmp_folder, "store"))
    texts = spark.createDataFrame([("k1", "one"), ("k2", "two")], "text_sha256 string, text string")

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(emb, "commit_chunks", stop)  # after the rows, before the commit
        with pytest.raises(InterruptedError):
            emb.refresh_store(spark, root, texts, emb.HashingProvider(), emb.EmbeddingSettings(dim=8))
    emb.refresh_store(spark, root, texts.where("text_sha256 = 'k1'"), emb.HashingProvider(), emb.EmbeddingSettings(dim=8))
    store, commits = emb.read_store(spark, root)
    assert store.count() == 3
    assert [r["text_sha256"] for r in vec.usable_vectors(store, commits, "txt-embed-s", 8).collect()] == ["k1"]
