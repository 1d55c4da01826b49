"""End-to-end golden case: a few hand-built rows through the whole pipeline.

The rows are made up for the test. Each one catches a likely misreading of
the matching rules; the expected values were worked out by hand.
"""

from __future__ import annotations

import hashlib
import os

import pytest

from taxomatch.plans import jobs

RECORDS = [
    ("R1", "  데이터　처리  장치{DATA DEVICE} ", "G06F-005/00, G06F 5/00,H05K-011/02"),
    ("R2", "Harvester", "A1D"),
    ("R1", "later duplicate", "A01D-001/00"),
    ("", "no id", "G06F-005/00"),
    ("R3", "Unmapped", "C07D-213/04, junk"),
    ("R4", "None", ""),
    ("R5", "Orphan code", "B60L-050/60"),
    ("R6", "Server", "G06F-050/00"),
]
RULES = [("G06F%", "620, 631"), ("G06F 5/%", "5822"), ("H05K 11/%", "262"), ("A01D%", "01~03"), ("B60L%", "999"), ("%", "10"), ("C07D%", None)]
CATALOG = [
    (62010.0, "software"), (63111.0, "hosting"), (58221.0, " software "), (26221.0, "circuit board"),
    (2040.0, "timber"), (1110.0, "grain"), (62010.0, "software"), (58222.0, "compiler"),
    (10110.0, "meat"), (None, "no code"), (62021.0, "nan"),
]
TITLE_VECTORS = {"R1": [2, 0], "R2": [0, 1], "R3": [1, 0], "R5": [1, 0], "R6": [0, 3]}
ITEM_VECTORS = [[3, 4], [0, 2], [-1, 0], [0, 0], [5, 12], [4, 3], [1, 0]]
ITEMS = ["software", "hosting", "circuit board", "timber", "grain", "compiler", "meat"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    """Write the golden rows as the six input tables of one folder."""
    import datetime as dt

    folder = str(tmp_path_factory.mktemp("golden"))
    t0 = dt.datetime(2024, 1, 1)
    export = [
        (i, rid, title, ipc, "applicant", "2024.01.01", "", "export_a.csv", t0 + dt.timedelta(hours=i))
        for i, (rid, title, ipc) in enumerate(RECORDS)
    ]
    spark.createDataFrame(
        export,
        "src_pos bigint, record_id string, title_raw string, ipc_raw string, applicant string, filed_on string, "
        "abstract string, export_file string, received_at timestamp",
    ).write.parquet(os.path.join(folder, "patent_export.parquet"))
    spark.createDataFrame([(i, p, c, "name") for i, (p, c) in enumerate(RULES)], "src_pos bigint, ipc_pattern string, ksic_cell string, ksic_name string").write.parquet(
        os.path.join(folder, "ipc_ksic_rules.parquet")
    )
    spark.createDataFrame([(i, c, t, "en", 1) for i, (c, t) in enumerate(CATALOG)], "src_pos bigint, ksic_code double, item_raw string, item_en string, nice_class int").write.parquet(
        os.path.join(folder, "ksic_goods.parquet")
    )
    titles = {"R1": "데이터 처리 장치{DATA DEVICE}", "R2": "Harvester", "R3": "Unmapped", "R5": "Orphan code", "R6": "Server"}
    store = [(sha(titles[r]), "txt-embed-s", 2, [float(x) for x in v], 1, t0) for r, v in TITLE_VECTORS.items()]
    store += [(sha(ITEMS[i]), "txt-embed-s", 2, [float(x) for x in v], 1, t0) for i, v in enumerate(ITEM_VECTORS)]
    spark.createDataFrame(store, "text_sha256 string, model string, dim int, embedding array<float>, chunk_id bigint, written_at timestamp").write.parquet(
        os.path.join(folder, "vector_store.parquet")
    )
    spark.createDataFrame([(1, "run", "txt-embed-s", 2, len(store), t0, t0)], "chunk_id bigint, run_id string, model string, dim int, n_rows int, started_at timestamp, committed_at timestamp").write.parquet(
        os.path.join(folder, "store_commits.parquet")
    )
    spark.createDataFrame([(1, "B1", "R1", 3, "AN1", t0)], "request_id bigint, batch_id string, record_id string, top_k int, requested_by string, requested_at timestamp").write.parquet(
        os.path.join(folder, "search_requests.parquet")
    )
    return folder


def test_items(spark, golden_dir):
    got = sorted((r.item_id, r.item_text) for r in jobs.build_item_dictionary(spark, golden_dir).collect())
    assert got == list(enumerate(ITEMS))


def test_prefixes(spark, golden_dir):
    got = {r.record_id: list(r.ksic_prefixes) for r in jobs.map_records_to_ksic_prefixes(spark, golden_dir).collect()}
    assert got == {"R1": ["262", "5822", "620", "631"], "R2": ["01", "02", "03"], "R3": [], "R4": [], "R5": ["999"], "R6": ["620", "631"]}


def test_candidates(spark, golden_dir):
    got = {}
    for r in jobs.generate_candidates(spark, golden_dir).collect():
        got.setdefault(r.record_id, []).append(r.item_id)
    assert {k: sorted(v) for k, v in got.items()} == {"R1": [0, 1, 2, 5], "R2": [3, 4], "R6": [0, 1]}


def test_top3(spark, golden_dir):
    from taxomatch.plans.matching import Matching

    m = Matching(spark, golden_dir, dim=2, k=3)
    got = sorted((r.record_id, r.rank, r.similarity, r.item_text) for r in m.top10.collect())
    assert got == [
        ("R1", 1, 0.8, "compiler"), ("R1", 2, 0.6, "software"), ("R1", 3, 0.0, "hosting"),
        ("R2", 1, 0.923077, "grain"), ("R2", 2, 0.0, "timber"),
        ("R6", 1, 1.0, "hosting"), ("R6", 2, 0.8, "software"),
    ]


def test_stats(spark, golden_dir):
    row = jobs.index_stats(spark, golden_dir).collect()[0].asDict()
    assert row == {"n_records": 6, "n_rules": 5, "n_unmapped": 2, "pct_unmapped": 33.3, "n_pairs": 9, "n_items": 7, "n_codes": 8}
