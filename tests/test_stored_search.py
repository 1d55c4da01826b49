"""Searching a stored index gives what a search of its input tables gives."""

from __future__ import annotations

import pytest

from taxomatch.operators import search
from taxomatch.plans import build, jobs, stored, update
from taxomatch.plans.matching import Matching
from taxomatch.sources import index_store
from taxomatch.sources.tables import read_table


@pytest.fixture(scope="module")
def index_root(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stored") / "index")
    build.build_match_index(spark, small_dir, root).collect()
    return root


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_all_records(spark, small_dir, index_root):
    want = jobs.search_all_records_top10(spark, small_dir)
    assert rows(stored.search_index(spark, index_root).select(want.columns)) == rows(want)


def test_some_records(spark, small_dir, index_root):
    every = rows(stored.search_index(spark, index_root, k=3))
    chosen = sorted({r[0] for r in every})[:2]
    ids = spark.createDataFrame([(chosen[0],), (chosen[0],), (chosen[1],), (None,), ("no such record",)], "record_id string")
    assert rows(stored.search_index(spark, index_root, ids, k=3)) == [r for r in every if r[0] in chosen]


def test_one_record_reads_only_its_row(spark, small_dir, index_root):
    index = stored.StoredMatching(spark, index_root)
    record_id = index.top().select("record_id").first()[0]
    found = search.search_one(index, record_id)
    assert rows(found) == rows(jobs.search_one_record(spark, small_dir, record_id))
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "record_id" in line]
    assert scans and all("EqualTo(record_id," in line for line in scans)
    with pytest.raises(KeyError):
        search.search_one(index, "no such record")


def test_requests(spark, small_dir, index_root):
    requests = read_table(spark, small_dir, "search_requests")
    want = jobs.serve_search_requests(spark, small_dir)
    assert rows(stored.serve_from_index(spark, index_root, requests).select(want.columns)) == rows(want)


class Early(Matching):
    """The tables before a cut: some export rows have not come and some chunks are not committed yet."""

    @property
    def export(self):
        return super().export.where(EARLY_ROWS)

    @property
    def commits(self):
        return super().commits.where(EARLY_CHUNKS)


EARLY_ROWS = "received_at < timestamp'2024-01-01'"
EARLY_CHUNKS = "committed_at < timestamp'2024-01-01'"


def lists(df):
    found = {}
    for r in df.orderBy("record_id", "rank").collect():
        found.setdefault(r["record_id"], []).append(r["item_id"])
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_updated_index_equals_a_rebuilt_one(spark, data_root, tmp_path, folder):
    now, root = Matching(spark, f"{data_root}/{folder}"), str(tmp_path / "index")
    index_store.write_tables(spark, root, build.index_tables(Early(spark, now.inputs.data_dir)))
    update.publish_results(spark, root)
    before = lists(index_store.read_index_table(spark, root, "results"))
    new_rows = now.export.where(f"not {EARLY_ROWS}")

    def run():
        return {r["record_id"]: tuple(r)[1:] for r in update.update_index_and_results(spark, root, new_rows, now.raw_rules, now.store, now.commits).collect()}

    got = run()
    index = index_store.open_index(spark, root)
    for name, want in (build.index_tables(now) | {"results": now.top().select(update.RESULT_COLUMNS)}).items():
        assert sorted(map(str, index[name].select(want.columns).collect())) == sorted(map(str, want.collect())), name
    after = lists(index["results"])
    want = {}
    for i in before.keys() | after.keys():
        old, new = before.get(i, []), after.get(i, [])
        if old != new:
            want[i] = ("removed" if not new else "changed" if old else "added", old, new)
    assert got == want and {"added", "changed"} <= {w[0] for w in want.values()}

    # Without new data nothing changes and nothing is written.
    versions = index_store.current_versions(spark, root)
    assert run() == {} and index_store.current_versions(spark, root) == versions


def test_an_update_writes_only_parts_with_changed_records(spark, tmp_path):
    root, schema = str(tmp_path / "index"), "record_id string, title string"
    index_store.write_tables(spark, root, {"records": spark.createDataFrame([(f"R{i}", "old") for i in range(100)], schema)})
    for title in ("new", "newer", None):
        rows_now = spark.createDataFrame([("R7", title)] if title else [], schema)
        index_store.update_tables(spark, root, {"records": (spark.createDataFrame([("R7",)], "record_id string"), rows_now)}, {})
        stored_now = index_store.current_versions(spark, root)["records"]
        assert [len(parts) for parts in stored_now.newer.values()] == [1] and stored_now.parts == 8
        found = {r["record_id"]: r["title"] for r in index_store.read_index_table(spark, root, "records").collect()}
        assert found == {f"R{i}": "old" for i in range(100) if i != 7} | ({"R7": title} if title else {})
