"""Scoring candidate pairs and ranking the best goods per record.

The score of a pair is the dot product of two unit vectors summed left to
right in double precision, rounded half up to six decimals.

Candidate pairs are never built in the JVM or shuffled. A piece of the catalog
holds its items in the order of their codes, so the candidates of a prefix are
a range found by binary search. An Arrow-batched Python function scores all
records with the same prefixes against their common candidates in one matrix
product, and returns every scored pair, or only the best rows of each record or
of each item plus near ties; Spark rounds the scores and ranks the few
remaining rows.

A catalog within the broadcast budget is one piece, sent to every worker once.
A larger one is cut into blocks of fixed size. Each record goes to the blocks
that its prefixes lead to, and its best rows of all blocks are ranked together.
"""

from __future__ import annotations

import sys

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxomatch.functions import dot, round_score
from taxomatch.operators.candidates import in_code_order, prefix_ranges
from taxomatch.operators.crosswalk import minimal_prefixes
from taxomatch.operators.joins import NARROW_ROWS, broadcast_if_bounded, every_tile, spread, tile_of, tiles, vector_rows
from taxomatch.operators.workers import ship_by_value

# Records that are scored against a block of a large catalog in one group.
RECORDS_PER_TILE = 20_000

# Scores within this distance of a record's k-th best raw score are kept
# for the exact ranking: rounding to six places moves a score by at most
# 5e-7, and a BLAS sum differs from a left-to-right sum by far less.
TIE_MARGIN = 2e-6

# Pairs that a Python worker scores at once, and rows of a batch that it returns.
CHUNK_PAIRS = 1 << 18

# Scale of the 8-bit vectors that pick candidate pools in approximate search,
# and the pool size as a multiple of k.
APPROX_SCALE = 127.0
APPROX_POOL = 3

# Most that a product sum in single precision is off, per element of two unit vectors.
SINGLE_ERROR = 1.2e-7

SCORED_SCHEMA = "record_id string, item_id bigint, raw double"


def score_pairs(pairs: DataFrame, rec_vecs: DataFrame, item_vecs: DataFrame, dim: int) -> DataFrame:
    """Similarity of given (record_id, item_id) pairs whose sides have vectors,
    computed with JVM array expressions."""
    items = broadcast_if_bounded(item_vecs.select("item_id", F.col("unit").alias("_iv")), vector_rows(dim))
    recs = rec_vecs.select("record_id", F.col("unit").alias("_rv"))
    scored = pairs.join(recs, "record_id").join(items, "item_id")
    scored = scored.select("record_id", "item_id", dot("_rv", "_iv").alias("raw"))
    return scored.select("record_id", "item_id", round_score("raw").alias("similarity"))


# Python-worker side -----------------------------------------------------------


def exact_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row-wise dot products summed left to right, like the JVM expression."""
    acc = np.zeros(left.shape[0], dtype=np.float64)
    for j in range(left.shape[1]):
        acc += left[:, j] * right[:, j]
    return acc


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``left`` and ``right``, summed like ``exact_dot``."""
    left, right = left.astype(np.float64), right.astype(np.float64)
    acc = np.zeros((len(left), len(right)))
    for j in range(left.shape[1]):
        acc += left[:, j, None] * right[None, :, j]
    return acc


def best_columns(scores: np.ndarray, ks: np.ndarray, margin: float) -> np.ndarray:
    """True where a score is within ``margin`` of the k-th best of its row, for the row's k."""
    n = scores.shape[1]
    bar = np.full(len(scores), -np.inf, scores.dtype)
    for k in np.unique(ks[ks < n]):
        bar[ks == k] = np.partition(scores[ks == k], n - k, axis=1)[:, n - k]
    return scores >= bar[:, None] - margin


class BestRecords:
    """The k best scores that each item has had so far."""

    def __init__(self, n_items: int, k: int):
        self.scores = np.full((k, n_items), -np.inf, np.float32)

    def keep(self, scores: np.ndarray, rows: np.ndarray, margin: float) -> np.ndarray:
        """True where a record's score may be among the k best of the item in its column."""
        keep = scores >= self.scores[0, rows] - margin
        changed = np.flatnonzero(keep.any(axis=0))
        k = len(self.scores)
        best = np.sort(np.concatenate([self.scores[:, rows[changed]], scores[:, changed]]), axis=0)[-k:]
        self.scores[:, rows[changed]] = best
        keep[:, changed] &= scores[:, changed] >= best[0] - margin
        return keep


def score_group(units, ks, rows, catalog, mode, best_records):
    """Score records against the catalog rows that are candidates of them all.

    Returns (record index, row, exact raw score). Candidates are compared in
    single precision first, whose error is within the margin; only those that
    may be among the best are scored exactly.
    """
    items = catalog.units[rows]
    if mode == "all":
        raw = exact_products(units, items)
        return np.repeat(np.arange(len(units)), len(rows)), np.tile(rows, len(units)), raw.ravel()
    margin = TIE_MARGIN + units.shape[1] * SINGLE_ERROR
    if mode == "approx":
        coarse = np.rint(units * APPROX_SCALE) @ np.rint(items * APPROX_SCALE).T
        # Whole numbers, so one key orders them by score and then by row.
        order = np.argsort(np.arange(len(rows)) - coarse.astype(np.int64) * len(rows), axis=1)
        keep = np.zeros(coarse.shape, bool)
        np.put_along_axis(keep, order, np.arange(len(rows)) < APPROX_POOL * ks[:, None], axis=1)
    elif mode == "items":
        keep = best_records.keep(units @ items.T, rows, margin)
    else:
        keep = best_columns(units @ items.T, ks, margin)
    record, column = np.nonzero(keep)
    return record, rows[column], exact_dot(units[record].astype(np.float64), items[column].astype(np.float64))


@dataclass
class Catalog:
    """Items with a vector, and the rows of the items under each code, codes in order."""

    item_ids: np.ndarray
    units: np.ndarray
    codes: list[str]
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, item_ids: np.ndarray, units: np.ndarray, posted_codes: list[str], posted_ids: np.ndarray) -> Catalog:
        """From vectors by item and postings; postings of items without a vector are left out."""
        order = np.argsort(item_ids)
        item_ids, units = item_ids[order], units[order]
        posted = np.isin(posted_ids, item_ids)
        pairs = sorted((c, i) for c, i, p in zip(posted_codes, posted_ids.tolist(), posted) if p)
        codes = sorted({c for c, _ in pairs})
        starts = np.searchsorted(np.array([c for c, _ in pairs], dtype=object), np.array(codes + ["\U0010ffff"], dtype=object)) if pairs else np.zeros(1, np.int64)
        return cls(item_ids, units, codes, starts, np.searchsorted(item_ids, np.array([i for _, i in pairs], dtype=np.int64)))

    def candidates(self, prefixes: list[str]) -> np.ndarray:
        """Distinct rows of the items with a code that starts with one of ``prefixes``."""
        found = []
        for p in prefixes:
            first, last = bisect_left(self.codes, p), bisect_left(self.codes, p + "\U0010ffff")
            found.append(self.rows[self.starts[first] : self.starts[last]])
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def score_batches(batches, catalog: Catalog, mode: str, dim: int):
    """Batches of (record_id, k, unit, prefixes) in, batches of (record_id, item_id, raw) out.

    ``mode`` is "all" for every pair, "best" or "approx" for the k best items
    of each record, or "items" for the k best records of each item.
    """
    known: dict[tuple, np.ndarray] = {}
    best_records = None
    for batch in batches:
        rid = batch.column("record_id")
        units = batch.column("unit").flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(-1, dim)
        ks = batch.column("k").to_numpy(zero_copy_only=False).astype(np.int64)
        if mode == "items" and best_records is None and len(ks):
            best_records = BestRecords(len(catalog.item_ids), int(ks[0]))
        alike: dict[tuple, list[int]] = {}
        for i, prefixes in enumerate(batch.column("prefixes").to_pylist()):
            alike.setdefault(tuple(prefixes), []).append(i)
        found, n_found = [], 0
        for prefixes, members in alike.items():
            if prefixes not in known:
                if len(known) >= 1000:
                    known.clear()
                known[prefixes] = catalog.candidates(prefixes)
            rows = known[prefixes]
            step = max(1, CHUNK_PAIRS // max(1, len(rows)))
            for start in range(0, len(members) if len(rows) else 0, step):
                some = np.array(members[start : start + step])
                record, row, raw = score_group(units[some], ks[some], rows, catalog, mode, best_records)
                found.append((some[record], row, raw))
                n_found += len(record)
                if n_found >= CHUNK_PAIRS:
                    yield _scored_batch(rid, catalog, found)
                    found, n_found = [], 0
        if n_found:
            yield _scored_batch(rid, catalog, found)


def _scored_batch(rid: pa.Array, catalog: Catalog, found: list[tuple]) -> pa.RecordBatch:
    record, row, raw = map(np.concatenate, zip(*found))
    return pa.RecordBatch.from_arrays([rid.take(pa.array(record)), pa.array(catalog.item_ids[row], pa.int64()), pa.array(raw, pa.float64())], names=["record_id", "item_id", "raw"])


# Driver side ----------------------------------------------------------------


def item_index(item_vecs: DataFrame, postings: DataFrame, dim: int):
    """The catalog as a broadcast when it fits the budget, else None.

    Vectors and postings are counted up to their bounds before anything is
    collected.
    """
    max_rows = vector_rows(dim)
    if item_vecs.limit(max_rows + 1).count() > max_rows or postings.limit(NARROW_ROWS + 1).count() > NARROW_ROWS:
        return None
    vecs = item_vecs.select("item_id", "unit").toPandas()
    units = np.stack(vecs["unit"].to_numpy()).astype(np.float32) if len(vecs) else np.zeros((0, dim), np.float32)
    table = postings.select("ksic5", "item_id").toPandas()
    catalog = Catalog.of(vecs["item_id"].to_numpy(dtype=np.int64), units, table["ksic5"].tolist(), table["item_id"].to_numpy(dtype=np.int64))
    ship_by_value(sys.modules[__name__])
    return item_vecs.sparkSession.sparkContext.broadcast(catalog)


def _record_inputs(records: DataFrame, rec_vecs: DataFrame, k_col) -> DataFrame:
    """record_id, k, unit, prefixes for records with prefixes, a vector and k > 0."""
    base = records.where(F.size("ksic_prefixes") > 0).select(
        "record_id", k_col.cast("int").alias("k"), minimal_prefixes("ksic_prefixes").alias("prefixes")
    )
    return base.where(F.col("k") > 0).join(rec_vecs, "record_id").select("record_id", "k", "unit", "prefixes")


def _broadcast_scores(records, rec_vecs, bc, k_col, mode: str, dim: int) -> DataFrame:
    ship_by_value(sys.modules[__name__])
    inputs = spread(_record_inputs(records, rec_vecs, k_col), "record_id")

    def run(batches):
        return score_batches(batches, bc.value, mode, dim)

    return inputs.mapInArrow(run, SCORED_SCHEMA)


def scored_candidate_pairs(records: DataFrame, postings: DataFrame, rec_vecs: DataFrame, item_vecs: DataFrame, dim: int, index=None, per_item: int | None = None) -> DataFrame:
    """Every scored candidate pair: record_id, item_id, similarity.

    ``index`` reuses a broadcast from ``item_index``. With ``per_item``, pairs
    that cannot be among the ``per_item`` best records of their item are left out.
    """
    bc = index if index is not None else item_index(item_vecs, postings, dim)
    k, mode = F.lit(per_item or 1), "items" if per_item else "all"
    if bc is None:
        raw = blocked_scores(records, postings, rec_vecs, item_vecs, k, mode, dim)
    else:
        raw = _broadcast_scores(records, rec_vecs, bc, k, mode, dim)
    return raw.select("record_id", "item_id", round_score("raw").alias("similarity"))


def top_k(
    records: DataFrame,
    postings: DataFrame,
    rec_vecs: DataFrame,
    item_vecs: DataFrame,
    items: DataFrame,
    k=10,
    approx: bool = False,
    dim: int | None = None,
    index=None,
) -> DataFrame:
    """The best ``k`` candidate goods of every record by similarity.

    ``k`` is an int, or the name of a per-record column of ``records``.
    Ranked by rounded similarity descending, then smaller item_id; ranks
    run 1..min(k, n) without gaps. Columns: record_id, rank, item_id,
    item_text, similarity. With ``approx``, each record's pool of 3k
    candidates is chosen on 8-bit vectors and then scored exactly.
    ``index`` reuses a broadcast from ``item_index`` across calls.
    """
    k_col = F.col(k) if isinstance(k, str) else F.lit(int(k))
    wanted = records.select("record_id", k_col.cast("int").alias("k"))
    if dim is None:
        dim = len(item_vecs.select("unit").first()[0]) if item_vecs.limit(1).count() else 1
    bc = index if index is not None else item_index(item_vecs, postings, dim)
    mode = "approx" if approx else "best"
    if bc is None:
        best = blocked_scores(records, postings, rec_vecs, item_vecs, k_col, mode, dim)
    else:
        best = _broadcast_scores(records, rec_vecs, bc, k_col, mode, dim)
    literal_k = None if isinstance(k, str) else int(k)
    return rank_rows(best.withColumn("similarity", round_score("raw")), wanted, items, literal_k)


def rank_rows(scored: DataFrame, wanted: DataFrame, items: DataFrame, literal_k: int | None = None) -> DataFrame:
    """Rank scored (record_id, item_id, similarity) rows per record and keep
    the first k, where ``wanted`` gives record_id and k (or ``literal_k``)."""
    w = Window.partitionBy("record_id").orderBy(F.col("similarity").desc(), F.col("item_id"))
    if literal_k is not None:
        kept = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= literal_k)
    else:
        ranked = scored.join(wanted, "record_id").withColumn("rank", F.row_number().over(w))
        kept = ranked.where(F.col("rank") <= F.col("k"))
    named = kept.join(broadcast_if_bounded(items), "item_id")
    return named.select("record_id", F.col("rank").cast("int").alias("rank"), "item_id", "item_text", "similarity")


# Catalogs beyond the broadcast ------------------------------------------------


def blocked_scores(records, postings, rec_vecs, item_vecs, k_col, mode: str, dim: int, block_rows: int | None = None, records_per_tile: int = RECORDS_PER_TILE) -> DataFrame:
    """record_id, item_id, raw: what a broadcast of the whole catalog would give, block by block.

    Postings are cut into blocks of ``block_rows`` in code order. A block
    that many records need is sent to several groups, each with a tile of
    the records, so a group's memory is bounded on both sides.
    """
    ship_by_value(sys.modules[__name__])
    block_rows = block_rows or vector_rows(dim, 64 << 20)
    ordered = in_code_order(postings.join(item_vecs.select("item_id"), "item_id", "left_semi"))
    inputs = _record_inputs(records, rec_vecs, k_col)
    ranges = inputs.select("record_id", F.explode("prefixes").alias("prefix")).join(broadcast_if_bounded(prefix_ranges(ordered)), "prefix")
    first, last = (F.floor(F.col(c) / block_rows) for c in ("first", "last"))
    needed = ranges.select("record_id", F.explode(F.sequence(first, last)).alias("block")).distinct()
    counts = needed.groupBy("block").agg(F.count(F.lit(1)).alias("n")).select("block", tiles(F.col("n"), records_per_tile).alias("tiles"))
    counts = broadcast_if_bounded(counts)
    left = needed.join(counts, "block").join(inputs, "record_id").select("block", tile_of(F.col("record_id"), F.col("tiles")).alias("tile"), "record_id", "k", "unit", "prefixes")
    blocks = ordered.withColumn("block", F.floor(F.col("pos") / block_rows)).join(counts, "block")
    right = blocks.join(item_vecs, "item_id").select("block", every_tile(F.col("tiles")).alias("tile"), "ksic5", "item_id", "unit")

    def score(recs: pa.Table, items: pa.Table) -> pa.Table:
        ids, first_rows = np.unique(items.column("item_id").to_numpy(), return_index=True)
        units = items.column("unit").combine_chunks().flatten().to_numpy().reshape(-1, dim)
        catalog = Catalog.of(ids, units[first_rows], items.column("ksic5").to_pylist(), items.column("item_id").to_numpy())
        found = list(score_batches(recs.to_batches(), catalog, mode, dim))
        return pa.Table.from_batches(found, pa.schema([("record_id", pa.string()), ("item_id", pa.int64()), ("raw", pa.float64())]))

    found = left.groupBy("block", "tile").cogroup(right.groupBy("block", "tile")).applyInArrow(score, SCORED_SCHEMA)
    # An item under codes of two blocks is found in both, with the same score.
    return found.dropDuplicates(["record_id", "item_id"])
