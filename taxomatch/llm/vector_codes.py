"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Nearest entries are found exactly. The distances of every part to a few fixed
pivots are computed once; in each round, the distances of the entries to the
same pivots bound the distance between part and entry from below, so that most
entries are never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxomatch.llm.tables import stored

PARTS, ENTRIES, ROUNDS, PIVOTS = 4, 256, 4, 8
#: Rows that are compared with all entries of a codebook at once.
_ROWS = 2048


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of paired rows of integers."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def _to_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each row to each pivot."""
    return np.sqrt(np.stack([_squared(x, p[None, :]) for p in pivots], axis=1).astype(float)) if len(pivots) else np.zeros((len(x), 0))


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries that lie far apart: each one is the farthest from those before it."""
    chosen = [0]
    nearest = _squared(entries, entries[:1])
    while len(chosen) < min(count, len(entries)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squared(entries, entries[chosen[-1] :][:1]))
    return entries[chosen]


def nearest_entries(x: np.ndarray, away: np.ndarray, entries: np.ndarray, entries_away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest entry of each row of ``x``; ties go to the lower number.

    ``away`` and ``entries_away`` are the distances to the pivots. Their
    largest difference is a lower bound. Entries are compared in order of the
    bound, in waves, until no bound of a row is below its best distance.
    """
    bound = np.zeros((len(x), len(entries)))
    for mine, theirs in zip(away.T, entries_away.T):
        np.maximum(bound, np.abs(mine[:, None] - theirs[None, :]), out=bound)
    # Rounding must never raise a bound above the true distance.
    bound = np.square(np.maximum(bound * (1 - 1e-12) - 1e-6, 0))
    best = np.full(len(x), np.iinfo(np.int64).max)
    number = np.full(len(x), len(entries))
    open_rows, start, width = np.arange(len(x)), 0, 1
    order = np.argsort(bound, axis=1, kind="stable")
    bound = np.take_along_axis(bound, order, axis=1)
    while len(open_rows) and start < len(entries):
        wave = slice(start, start + width)
        at, col = np.nonzero(bound[open_rows, wave] <= best[open_rows, None])
        row = open_rows[at]
        entry = order[row, start + col]
        distance = _squared(x[row], entries[entry])
        # The best of a row comes first once its rows are sorted by distance and number.
        by = np.lexsort((entry, distance, row))
        first = by[np.unique(row[by], return_index=True)[1]]
        r, d, e = row[first], distance[first], entry[first]
        better = (d < best[r]) | ((d == best[r]) & (e < number[r]))
        best[r[better]], number[r[better]] = d[better], e[better]
        start, width = start + width, width * 4
        if start < len(entries):
            open_rows = open_rows[bound[open_rows, start] <= best[open_rows]]
    return number, best


@dataclass
class Codebooks:
    """Entries of each part as integers, and the pivots of each part."""

    entries: list[np.ndarray]
    pivots: list[np.ndarray]

    def encode(self, v: np.ndarray, away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances, one column per part."""
        width = v.shape[1] // len(self.entries)
        numbers, errors = [], []
        at = 0
        for k, (entries, pivots) in enumerate(zip(self.entries, self.pivots)):
            entries_away = _to_pivots(entries, pivots)
            found = [
                nearest_entries(v[i : i + _ROWS, k * width : (k + 1) * width], away[i : i + _ROWS, at : at + len(pivots)], entries, entries_away)
                for i in range(0, len(v), _ROWS)
            ]
            numbers.append(np.concatenate([n for n, _ in found]))
            errors.append(np.concatenate([e for _, e in found]))
            at += len(pivots)
        return np.stack(numbers, axis=1), np.stack(errors, axis=1)

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position."""
        return hashlib.sha256(",".join(str(c) for part in self.entries for c in part.ravel().tolist()).encode()).hexdigest()


def _rows(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width).astype(kind, copy=False)


def _moved(table: DataFrame, books: Codebooks, width: int) -> Codebooks:
    """Codebooks whose entries are the rounded-down means of the parts assigned to them; unused entries stay."""
    n_pivots, step = sum(map(len, books.pivots)), width // len(books.entries)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(e), step), np.int64) for e in books.entries]
        count = [np.zeros(len(e), np.int64) for e in books.entries]
        for batch in batches:
            v = _rows(batch.column("v"), width, np.int64)
            if len(v):
                numbers, _ = books.encode(v, _rows(batch.column("away"), n_pivots, float))
                for k in range(len(total)):
                    np.add.at(total[k], numbers[:, k], v[:, k * step : (k + 1) * step])
                    count[k] += np.bincount(numbers[:, k], minlength=len(count[k]))
        for k in range(len(total)):
            used = np.flatnonzero(count[k])
            if len(used):
                part, entry, place = np.full(len(used) * step, k), np.repeat(used, step), np.tile(np.arange(step), len(used))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (part, entry, place, total[k][used].ravel(), np.repeat(count[k][used], step))], ["part", "entry", "place", "total", "n"])

    found = table.select("v", "away").mapInArrow(sums, "part bigint, entry bigint, place bigint, total bigint, n bigint")
    # At most one row for each component of the codebooks.
    means = found.groupBy("part", "entry", "place").agg(F.expr("sum(cast(total as decimal(38,0)))").alias("total"), F.sum("n").alias("n")).collect()
    entries = [e.copy() for e in books.entries]
    for part, entry, place, total, n in means:
        entries[part][entry, place] = int(total) // n
    return Codebooks(entries, books.pivots)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Codes of ``vectors`` (vec_id, label, v) and the codebooks.

    The codes have vec_id, label, ``numbers`` (one entry per part) and
    ``error``, the squared distances summed over the parts. ``v`` holds
    integers; squared distances must fit in a long. Shorter vectors count as
    padded with zeros, up to a multiple of ``parts``. The codebooks start with
    the vectors of smallest vec_id, those without an id last. Rows may repeat.
    """
    spark = vectors.sparkSession
    width = -(-max(vectors.agg(F.max(F.size("v"))).first()[0] or 1, 1) // parts) * parts
    padded = vectors.select("vec_id", "label", F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("v"))).alias("v"))
    first = np.array([r["v"] for r in padded.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()], np.int64).reshape(-1, width)
    step = width // parts
    start = [first[:, k * step : (k + 1) * step] for k in range(parts)]
    books = Codebooks(start, [choose_pivots(e) if len(e) else e for e in start])
    if not len(first):
        return spark.createDataFrame([], f"vec_id {dict(vectors.dtypes)['vec_id']}, label {dict(vectors.dtypes)['label']}, numbers array<bigint>, error bigint"), books

    pivots = books.pivots

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _rows(batch.column("v"), width, np.int64)
            away = np.concatenate([_to_pivots(v[:, k * step : (k + 1) * step], p) for k, p in enumerate(pivots)], axis=1)
            lists = pa.ListArray.from_arrays(np.arange(len(v) + 1, dtype=np.int32) * away.shape[1], away.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "away"])

    kinds = ", ".join(f"{c} {t}" for c, t in padded.dtypes)
    table = stored(padded.mapInArrow(measured, f"{kinds}, away array<double>"), "pivot-distances")
    for _ in range(rounds):
        books = _moved(table, books, width)

    n_pivots = sum(map(len, pivots))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _rows(batch.column("v"), width, np.int64)
            if len(v):
                numbers, errors = books.encode(v, _rows(batch.column("away"), n_pivots, float))
                lists = pa.ListArray.from_arrays(np.arange(len(v) + 1, dtype=np.int32) * parts, numbers.astype(np.int64).ravel())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), lists, pa.array(errors.sum(axis=1))], ["vec_id", "label", "numbers", "error"])

    kept = ", ".join(f"{c} {t}" for c, t in padded.dtypes if c != "v")
    return table.mapInArrow(encoded, f"{kept}, numbers array<bigint>, error bigint"), books
