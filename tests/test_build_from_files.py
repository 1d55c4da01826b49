"""The index built from raw files: row order over files, vectors, failures and force."""

from __future__ import annotations

import os
import sys

import pytest

from taxomatch.operators import embedding as emb
from taxomatch.plans import build, stored
from taxomatch.operators.workers import ship_by_value
from taxomatch.sources import index_store

# The provider below runs in Spark's workers, which cannot import this module.
ship_by_value(sys.modules[__name__])

HEADER = "번호,명칭(원문),국제특허분류,출원인\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


class Down:
    """Made up for the test: a provider that never answers."""

    def client(self, credential, settings):
        raise OSError("no route")


def test_build_replace_and_fail(spark, tmp_folder):
    # Made-up export rows; KR1 stands in both files.
    write(f"{tmp_folder}/export/b.csv", f"﻿# export\n{HEADER}KR1,later title,A01D,x\nKR2,wheat mower,A01D 34/00,x\n")
    write(f"{tmp_folder}/export/a.csv", f"﻿# export\n{HEADER}KR1,grain mill,B02C,x\nKR3,,,x\n")
    write(f"{tmp_folder}/rules.csv", "특허코드(IPC),KSIC(제11차)\nB02C%,10\nA01D%,01~02\n")
    write(f"{tmp_folder}/goods.csv", "ksic 세세분류(11차),지정상품(국문)\n10100.0,flour\n1110.0,wheat\n1110.0,flour\n")
    store = emb.copy_store(spark, spark.createDataFrame([], emb.VECTOR_SCHEMA), spark.createDataFrame([], emb.COMMIT_SCHEMA), f"{tmp_folder}/store")
    paths = [f"{tmp_folder}/export", f"{tmp_folder}/rules.csv", f"{tmp_folder}/goods.csv", store, f"{tmp_folder}/index"]
    settings = emb.EmbeddingSettings(dim=256, max_attempts=1)

    def rows(provider=emb.HashingProvider(), **more):
        return sorted(map(tuple, build.build_index_from_files(spark, *paths, provider, settings, **more).collect()))

    want = [
        ("item", "0", "flour", ["01110", "10100"]), ("item", "1", "wheat", ["01110"]),
        ("record", "KR1", "grain mill", ["10"]), ("record", "KR2", "wheat mower", ["01", "02"]), ("record", "KR3", "", []),
    ]
    assert rows() == want
    tables = index_store.open_index(spark, paths[4])
    assert tables["record_vectors"].count() == 3 and tables["item_vectors"].count() == 2 and tables["misses"].isEmpty()
    assert {(r.record_id, r.rank, r.item_text) for r in stored.search_index(spark, paths[4], k=1).collect()} == {("KR1", 1, "flour"), ("KR2", 1, "wheat")}

    # All vectors are known, so a second build sends nothing; a forced one does, and its failure leaves the index.
    assert rows(Down()) == want
    with pytest.raises(RuntimeError, match="no route"):
        rows(Down(), force=True)
    assert index_store.open_index(spark, paths[4])["records"].count() == 3
    written = emb.read_store(spark, store)[0].count()
    assert rows(force=True) == want and emb.read_store(spark, store)[0].count() == 2 * written

    write(f"{tmp_folder}/goods.csv", "ksic 세세분류(11차),지정상품(국문)\nabc,flour\n")
    with pytest.raises(Exception, match="abc"):
        rows()
