"""The stored, searchable index: versioned Parquet tables plus a commit log.

Every write goes to a new version folder. Only after all its files are in
place are rows appended to the commit log, naming the version of each table
written. Readers take, per table, the versions of the latest commits, so they
see either the previous index or the new one, never a mix, and a failed
build leaves the index as it was.

Tables keyed by record_id are stored in parts by a hash of it. An update
writes only the parts that hold a changed record; the log then names the
version of those parts, and the others stay where they are.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_TABLES = ("records", "items", "postings", "record_vectors", "item_vectors", "misses")

#: Tables stored in parts by record_id, and about how many records one part gets.
IN_PARTS = ("records", "record_vectors", "results")
PART_RECORDS = 200_000
#: Versions that a table may be spread over before an update writes it anew as a whole.
MAX_VERSIONS = 20

_COMMITS = "_commits"
# ``part`` is null where a version holds a whole table of ``parts`` parts.
_LOG = "version string, table string, part int, parts int, committed_at timestamp"


def _part_of(parts: int) -> Column:
    return F.pmod(F.xxhash64("record_id"), F.lit(parts)).cast("int")


def _new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _path(root: str, version: str, name: str) -> str:
    return os.path.join(root, f"v={version}", name)


def _write(df: DataFrame, path: str, parts: int | None) -> None:
    if parts is None:
        df.write.parquet(path)
    else:
        df.withColumn("part", _part_of(parts)).repartition("part").write.partitionBy("part").parquet(path)


def _commit(spark: SparkSession, root: str, rows: list[tuple]) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(*r, now) for r in rows], _LOG).coalesce(1).write.mode("append").parquet(os.path.join(root, _COMMITS))


def write_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as one new version, each in place of the earlier one, and commit it; returns the version."""
    version = _new_version()
    parts = None
    rows = []
    for name, df in tables.items():
        if name in IN_PARTS and parts is None:
            parts = max(8, tables.get("records", df).count() // PART_RECORDS)
        n = parts if name in IN_PARTS else None
        _write(df, _path(root, version, name), n)
        rows.append((version, name, None, n))
    _commit(spark, root, rows)
    return version


@dataclass
class Stored:
    """Where the current rows of a table are: its last whole version, and later versions of some of its parts."""

    version: str
    parts: int | None
    newer: dict[str, list[int]]


def current_versions(spark: SparkSession, root: str) -> dict[str, Stored]:
    """The current versions of every table of the index."""
    log = spark.read.schema(_LOG).parquet(os.path.join(root, _COMMITS))
    # One row per table and part is left.
    latest = log.groupBy("table", "part").agg(F.max(F.struct("committed_at", "version", "parts")).alias("v")).select("table", "part", "v.*").collect()
    whole = {r["table"]: r for r in latest if r["part"] is None}
    newer: dict[str, dict[str, list[int]]] = defaultdict(lambda: defaultdict(list))
    for r in latest:
        if r["part"] is not None and r["committed_at"] > whole[r["table"]]["committed_at"]:
            newer[r["table"]][r["version"]].append(r["part"])
    return {name: Stored(r["version"], r["parts"], dict(newer[name])) for name, r in whole.items()}


def read_index_table(spark: SparkSession, root: str, name: str, versions: dict[str, Stored] | None = None, only: list[int] | None = None) -> DataFrame:
    """The current rows of one index table, or of some of its parts."""
    versions = versions or current_versions(spark, root)
    if name not in versions:
        raise KeyError(f"index at {root} has no table {name!r}")
    at = versions[name]
    found = spark.read.parquet(_path(root, at.version, name))
    if at.parts is None:
        return found
    if "part" not in found.columns:  # no rows, so no parts
        found = found.withColumn("part", F.lit(None).cast("int"))
    schema, moved = found.schema, [p for parts in at.newer.values() for p in parts]
    if moved:
        found = found.where(~F.col("part").isin(moved))
    for version, parts in at.newer.items():
        found = found.unionByName(spark.read.schema(schema).parquet(_path(root, version, name)).where(F.col("part").isin(parts)))
    if only is not None:
        found = found.where(F.col("part").isin(only))
    return found.drop("part")


def update_tables(spark: SparkSession, root: str, changes: dict[str, tuple[DataFrame, DataFrame]], whole: dict[str, DataFrame]) -> None:
    """Change some records of tables in parts, and replace other tables, in one commit.

    ``changes`` gives, per table, the ids of the changed records (record_id)
    and all their new rows; records that get no rows are removed. Only the
    parts with a changed record are read and written, the others stay.
    """
    versions, version, rows = current_versions(spark, root), _new_version(), []
    for name, (ids, new_rows) in changes.items():
        parts = versions[name].parts
        touched = sorted(r["part"] for r in ids.select(_part_of(parts).alias("part")).distinct().collect())
        if not touched:
            continue
        every = len(versions[name].newer) >= MAX_VERSIONS
        kept = read_index_table(spark, root, name, versions, None if every else touched).join(ids.select("record_id").distinct(), "record_id", "left_anti")
        _write(kept.unionByName(new_rows.select(kept.columns)), _path(root, version, name), parts)
        rows += [(version, name, p, parts) for p in ([None] if every else touched)]
    for name, df in whole.items():
        df.write.parquet(_path(root, version, name))
        rows.append((version, name, None, None))
    if rows:
        _commit(spark, root, rows)


def open_index(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All current tables of the index."""
    versions = current_versions(spark, root)
    return {name: read_index_table(spark, root, name, versions) for name in versions}


def index_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row: n_records, n_items, n_record_vectors, n_item_vectors and dim,
    the largest number of elements among stored vectors."""
    recs = tables["records"].agg(F.count(F.lit(1)).alias("n_records"))
    items = tables["items"].agg(F.count(F.lit(1)).alias("n_items"))
    rv = tables["record_vectors"].agg(F.count(F.lit(1)).alias("n_record_vectors"), F.max(F.size("unit")).alias("_d1"))
    iv = tables["item_vectors"].agg(F.count(F.lit(1)).alias("n_item_vectors"), F.max(F.size("unit")).alias("_d2"))
    from taxomatch.operators.reports import merge_single_rows

    row = merge_single_rows(recs, items, rv, iv)
    dim = F.coalesce(F.greatest("_d1", "_d2"), F.lit(0)).cast("int")
    return row.select("n_records", "n_items", "n_record_vectors", "n_item_vectors", dim.alias("dim"))
