"""Readers and writers: export files, crosswalk sheets, result files, index."""

from __future__ import annotations

import os

import pytest

from taxomatch.sources import export_csv, index_store, results_csv

HEADER = "번호,명칭(원문),국제특허분류,출원인\n"


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_export_files(spark, tmp_folder):
    # Made-up export rows with the awkward cases of real exports.
    write(os.path.join(tmp_folder, "a.csv"), "﻿# export\n\n# rows: 3\n# source\n" + HEADER
          + 'KR1,"a, ""quoted""\r\nsecond line",G06F-005/00,x\n,NA,nan,\nKR3,,,y\n')
    write(os.path.join(tmp_folder, "b.csv"), "﻿# export\n\n# rows: 1\n# source\n" + HEADER + "KR4,null,A1D,z\n")
    got = sorted(tuple(r) for r in export_csv.read_record_export(spark, os.path.join(tmp_folder, "*.csv")).collect())
    assert got == [
        ("a.csv", "", "NA", "nan"),
        ("a.csv", "KR1", 'a, "quoted"\r\nsecond line', "G06F-005/00"),
        ("a.csv", "KR3", "", ""),
        ("b.csv", "KR4", "null", "A1D"),
    ]


def test_export_header_must_name_required_columns(spark, tmp_folder):
    write(os.path.join(tmp_folder, "c.csv"), "﻿# export\n\n# rows\n# source\n번호,명칭(원문),출원인\nKR1,t,x\n")
    with pytest.raises(ValueError, match="국제특허분류"):
        export_csv.read_record_export(spark, os.path.join(tmp_folder, "c.csv"))


def test_one_large_file_is_read_in_pieces(spark, tmp_folder):
    # Made-up rows: a third of the titles hold line breaks, one is longer than several pieces.
    titles = [f"title {i}" + ("\nsecond, \"line\"\r\n\nlast " * (i % 5) if i % 3 == 0 else "") for i in range(3000)]
    titles[1500] = "long\n" * 20_000
    lines = [f'KR{i},"{t.replace(chr(34), chr(34) * 2)}",G06F,x\n' for i, t in enumerate(titles)]
    write(os.path.join(tmp_folder, "big.csv"), "\ufeff# export\n\n# rows\n# source\n" + HEADER + "".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = export_csv.read_record_export(spark, tmp_folder, with_src_pos=True).orderBy("src_pos").collect()
        assert spark.read.text(tmp_folder).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.record_id, r.title_raw) for r in rows] == [(f"KR{i}", t) for i, t in enumerate(titles)]


def test_files_of_one_name_keep_their_rows_and_order(spark, tmp_folder):
    for folder, first in (("a", "KR1"), ("b", "KR2")):
        os.mkdir(os.path.join(tmp_folder, folder))
        write(os.path.join(tmp_folder, folder, "export.csv"), f"\ufeff# export\n{HEADER}{first},{folder},,x\nKR3,{folder},,x\n")
    write(os.path.join(tmp_folder, "a", "earlier.csv"), f"국제특허분류,명칭(원문),번호\nA01D,first,KR3\n")
    rows = export_csv.read_record_export(spark, os.path.join(tmp_folder, "*"), with_src_pos=True).orderBy("src_pos").collect()
    assert [(r.record_id, r.title_raw, r.ipc_raw) for r in rows] == [("KR3", "first", "A01D"), ("KR1", "a", ""), ("KR3", "a", ""), ("KR2", "b", ""), ("KR3", "b", "")]


def test_crosswalk_sheets(spark, tmp_folder):
    rules = os.path.join(tmp_folder, "rules.csv")
    goods = os.path.join(tmp_folder, "goods.csv")
    write(rules, '특허코드(IPC),KSIC(제11차),업종명\nG06F%,10,a\nA01D%,"",b\n,01~03,c\n')
    write(goods, "ksic 세세분류(11차),지정상품(국문),영문\n1110.0,grain,x\n,meat,y\n")
    got = sorted(tuple(r) for r in export_csv.read_crosswalk_sheets(spark, rules, goods).collect())
    assert got == [
        ("goods", 1, "1110.0", "grain"),
        ("goods", 2, None, "meat"),
        ("rules", 1, "G06F%", "10"),
        ("rules", 2, "A01D%", ""),
        ("rules", 3, None, "01~03"),
    ]
    write(goods, "ksic 세세분류(11차),지정상품(국문),영문\nabc,grain,x\n")
    with pytest.raises(Exception, match="abc"):
        export_csv.read_crosswalk_sheets(spark, rules, goods).collect()


def test_results_dataset_round_trip(spark, tmp_folder):
    rows = [(" KR1 ", 1, 3, 'good, "odd"\nname', 0.5), ("KR2", 2, 4, "plain", -0.25)]
    df = spark.createDataFrame(rows, "record_id string, rank int, item_id bigint, item_text string, similarity double")
    results_csv.write_results_dataset(df, os.path.join(tmp_folder, "out"))
    back = results_csv.read_results_dataset(spark, os.path.join(tmp_folder, "out"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_result_files(spark, tmp_folder):
    served = spark.createDataFrame(
        [
            ("B1", 1, "KR 10-2020/특허", 10, 1, 0.9, "a"),
            ("B1", 1, "KR 10-2020/특허", 10, 2, 0.8, "b, c"),
            ("B2", 2, "A-1", 10, 1, 0.5, "x"),
            ("B2", 3, "A/1", 10, 1, 0.4, "y"),
        ],
        "batch_id string, request_id long, record_id string, k int, rank int, similarity double, item_text string",
    )
    written = results_csv.write_result_files(served, tmp_folder).collect()
    assert [(r.batch_id, r.file_name, r.n_rows) for r in written] == [("B1", "top10_KR_10_2020_특허.csv", 2)]
    with open(os.path.join(tmp_folder, "B1", "top10_KR_10_2020_특허.csv"), "rb") as f:
        data = f.read()
    assert data.startswith(b"\xef\xbb\xbf") and data.decode("utf-8-sig").splitlines()[0] == "rank,similarity,item_text"
    assert not os.path.exists(os.path.join(tmp_folder, "B2"))
    clashes = results_csv.colliding_batches(results_csv.file_names(served)).collect()
    assert [(r.batch_id, r.n_ids) for r in clashes] == [("B2", 2)]


def test_rows_of_result_files_are_computed_once(spark, tmp_folder):
    def noted(batches):
        with open(os.path.join(tmp_folder, "runs"), "a") as f:
            f.write("x")
        yield from batches

    columns = "batch_id string, request_id long, record_id string, k int, rank int, similarity double, item_text string"
    served = spark.createDataFrame([("B1", 1, "A1", 10, 1, 0.9, "a")], columns).coalesce(1).mapInPandas(noted, columns)
    results_csv.write_result_files(served, os.path.join(tmp_folder, "files"))
    assert os.path.getsize(os.path.join(tmp_folder, "runs")) == 1


def test_index_versions(spark, tmp_folder):
    root = os.path.join(tmp_folder, "index")
    first = spark.createDataFrame([("R1", [])], "record_id string, ksic_prefixes array<string>")
    index_store.write_tables(spark, root, {"records": first})
    second = spark.createDataFrame([("R2", ["01"])], "record_id string, ksic_prefixes array<string>")
    index_store.write_tables(spark, root, {"records": second})
    got = index_store.read_index_table(spark, root, "records").collect()
    assert [(r.record_id, list(r.ksic_prefixes)) for r in got] == [("R2", ["01"])]
    index_store.write_tables(spark, root, {"records": first})
    assert [list(r.ksic_prefixes) for r in index_store.read_index_table(spark, root, "records").collect()] == [[]]
