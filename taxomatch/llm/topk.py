"""Exact top-k inner-product search over norm-sorted vectors.

Each query first meets the longest vectors, which gives a score that its k best
must reach. By Cauchy-Schwarz that bounds the length of the vectors worth
comparing, so shorter ones are not even sent to it. Vectors are rotated to the
axes of an SVD, so that the first coordinates carry most of an inner product. A
partial sum over them plus the bound of the rest drops more pairs; what is left
is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxomatch.operators.catalog import dense_number

#: Most numbers in the longest vectors that every query meets first. They change the pruning only, never the result.
FIRST_NUMBERS = 500_000
#: Vectors that the rotation is fitted on. It changes the pruning only, never the result.
SVD_ROWS = 10_000


def integer_vectors(vectors: DataFrame, *others: str, scale: int = 1024) -> DataFrame:
    """Rows (vec_id, ``others``, v) with v = floor(scale * x) as whole doubles; vectors that are null or hold null or non-finite components are left out."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~bad).select("vec_id", *others, F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"))


def _matrix(rows: pd.Series, dim: int) -> np.ndarray:
    """Rows as a matrix; missing trailing components count as zero."""
    out = np.zeros((len(rows), dim))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _exact(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Inner products of paired rows of whole numbers, in integers once doubles would round."""
    if len(q) and float(np.abs(q).max()) * float(np.abs(v).max()) * q.shape[1] >= 2**53:
        q, v = q.astype(np.int64), v.astype(np.int64)
    return np.einsum("ij,ij->i", q, v).astype(np.int64)


class _Search:
    """Best k of each query of one block, while vectors pass by in order of falling length."""

    def __init__(self, ids: np.ndarray, q: np.ndarray, floor: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.q, self.axes, self.k = ids, q, axes, k
        self.rotated, self.head = q @ axes, max(1, q.shape[1] // 4)
        self.norm = np.linalg.norm(q, axis=1)
        self.rest = np.linalg.norm(self.rotated[:, self.head :], axis=1)
        self.best = np.zeros((3, 0), np.int64)  # query, score, vector
        self.floor = floor.copy()

    def add(self, ids: np.ndarray, v: np.ndarray) -> None:
        norm = np.linalg.norm(v, axis=1)
        slack = 1e-9 * (1 + self.norm * norm.max())
        open_queries = np.flatnonzero(self.norm * norm.max() + slack >= self.floor)
        if not len(open_queries):
            return
        rotated = v @ self.axes
        partial = self.rotated[open_queries, : self.head] @ rotated[:, : self.head].T
        bound = partial + np.outer(self.rest[open_queries], np.linalg.norm(rotated[:, self.head :], axis=1))
        at, col = np.nonzero(bound + slack[open_queries, None] >= self.floor[open_queries, None])
        row = open_queries[at]
        full = np.concatenate([(self.rotated[row[i : i + 65536]] * rotated[col[i : i + 65536]]).sum(axis=1) for i in range(0, len(row), 65536)] or [np.zeros(0)])
        near = (full + slack[row] >= self.floor[row]) & (self.ids[row] != ids[col])
        row, col = row[near], col[near]
        scores = np.concatenate([_exact(self.q[row[i : i + 65536]], v[col[i : i + 65536]]) for i in range(0, len(row), 65536)] or [np.zeros(0, np.int64)])
        all_ = np.concatenate([self.best, np.stack([row, scores, ids[col]])], axis=1)
        # An id that several vectors share counts with the best of them.
        all_ = all_[:, np.lexsort((-all_[1], all_[2], all_[0]))]
        again = (all_[0, 1:] == all_[0, :-1]) & (all_[2, 1:] == all_[2, :-1])
        all_ = all_[:, np.concatenate([[True], ~again])[: all_.shape[1]]]
        all_ = all_[:, np.lexsort((all_[2], -all_[1], all_[0]))]
        first = np.searchsorted(all_[0], all_[0])
        rank = np.arange(all_.shape[1]) - first
        self.best = all_[:, rank < self.k]
        last = all_[:, rank == self.k - 1]
        self.floor[last[0]] = np.maximum(self.floor[last[0]], last[1])

    def result(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": self.ids[self.best[0]], "vec_id": self.best[2], "score": self.best[1]})


def _with_floors(queries: DataFrame, longest: pd.DataFrame, dim: int, k: int) -> DataFrame:
    """Add ``floor``, a score that the k best of a query reach, and ``least_length``, that of the shortest vector that can reach it."""
    first = longest.drop_duplicates("vec_id")
    ids, v = first["vec_id"].to_numpy(), _matrix(first["v"], dim)
    longest_norm = float(np.linalg.norm(v, axis=1).max(initial=0.0))

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                some = batch.iloc[i : i + 1024]
                q = _matrix(some["v"], dim)
                norm = np.linalg.norm(q, axis=1)
                scores = np.where(some["vec_id"].to_numpy()[:, None] == ids, -np.inf, q @ v.T)
                floor = np.full(len(q), -np.inf)
                if len(ids) >= k:
                    floor = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k] - 1e-9 * (1 + norm * longest_norm)
                yield some.assign(floor=floor, least_length=np.maximum(floor, 0) / np.maximum(norm, 1e-300) * (1 - 1e-9))

    return queries.mapInPandas(bound, "vec_id bigint, v array<double>, floor double, least_length double")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, slice_rows: int = 65_536, block_queries: int = 4096) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has (vec_id, v); the rows where ``is_query`` holds are queries
    and are compared with all rows but those of their own id. Ties go to the
    smaller vec_id. Rows without a vec_id take no part. Rows that share one
    count as one, with the best score that any of their vectors gives. Shorter
    vectors count as padded with zeros.

    Queries, in the order of the length that they ask for, and vectors are
    dealt to a grid of blocks. A task holds one block of queries and a batch of
    vectors at a time.
    """
    vectors = vectors.where("vec_id is not null")
    n, dim = vectors.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    dim = max(1, dim or 1)
    sample = _matrix(vectors.limit(SVD_ROWS).select("v").toPandas()["v"], dim)
    axes = np.linalg.svd(sample.T @ sample)[0]
    slices = -(-max(n, 1) // slice_rows)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    longest = vectors.orderBy(length.desc(), "vec_id").limit(max(k + 1, FIRST_NUMBERS // dim)).toPandas()

    bounded = _with_floors(vectors.where(is_query).select("vec_id", "v"), longest, dim, k)
    placed = dense_number(bounded.withColumn("place", F.struct("least_length", "vec_id")), "place", "number")
    placed = placed.withColumn("block", F.floor(F.col("number") / block_queries).cast("int"))
    # One number for thousands of queries, rising from block to block.
    least = [x for _, x in sorted(placed.groupBy("block").agg(F.min("least_length")).collect())]
    reached = F.size(F.filter(F.array(*map(F.lit, least)).cast("array<double>"), lambda x: x <= F.col("length")))

    part = F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int")
    queries = placed.select("block", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(0).alias("side"), F.lit(0.0).alias("length"), "floor", "vec_id", "v")
    others = vectors.withColumn("length", length).withColumn("reached", reached).where("reached > 0")
    others = others.select(F.explode(F.sequence(F.lit(0), F.col("reached") - 1)).alias("block"), part.alias("slice"), F.lit(1).alias("side"), "length", F.lit(0.0).alias("floor"), "vec_id", "v")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, held, running = None, [], None
        for batch in batches:
            for (block, part, side), rows in batch.groupby(["block", "slice", "side"], sort=True):
                if cell != (block, part):
                    if running:
                        yield running.result()
                    cell, held, running = (block, part), [], None
                if side == 0:
                    held.append(rows)
                    continue
                if running is None:
                    q = pd.concat(held)
                    running = _Search(q["vec_id"].to_numpy(), _matrix(q["v"], dim), q["floor"].to_numpy(), axes, k)
                for i in range(0, len(rows), 1024):
                    some = rows.iloc[i : i + 1024]
                    running.add(some["vec_id"].to_numpy(), _matrix(some["v"], dim))
        if running:
            yield running.result()

    grid = queries.unionByName(others).repartition(slices * max(1, len(least)), "block", "slice")
    found = grid.sortWithinPartitions("block", "slice", "side", F.desc("length")).mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
