"""Vector codes equal those of a plain search for the nearest entry."""

from __future__ import annotations

import numpy as np

from taxomatch.llm import vector_codes


def plain(v: np.ndarray, entries: int, rounds: int):
    """The definition, every part compared with every entry."""
    step = v.shape[1] // 4
    codes, error, books = [], np.zeros(len(v), np.int64), []
    for k in range(4):
        x = v[:, k * step : (k + 1) * step]
        book = x[:entries].copy()
        for r in range(rounds + 1):
            distance = ((x[:, None, :] - book[None]) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            if r < rounds:
                for e in set(nearest.tolist()):
                    book[e] = x[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        error += distance.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), error, books


def test_equals_a_plain_search(spark):
    rng = np.random.default_rng(12)
    v = np.floor(rng.normal(size=(700, 16)) * rng.choice([3, 40], size=(700, 1))).astype(int)
    v[100:140] = v[0]
    rows = [(i, None if i % 5 == 0 else i % 3, x.tolist()) for i, x in enumerate(v)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows[::-1], "vec_id bigint, label int, v array<bigint>").repartition(5), entries=32)
    want_codes, want_error, want_books = plain(v, 32, 4)
    got = {r["vec_id"]: r for r in codes.collect()}
    assert len(got) == 700
    for i, label, _ in rows:
        assert (got[i]["label"], got[i]["numbers"], got[i]["error"]) == (label, want_codes[i].tolist(), want_error[i])
    assert all((a == b).all() for a, b in zip(books.entries, want_books))


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(3)
    centres = rng.integers(-1000, 1000, size=(256, 16))
    x = centres[rng.integers(0, 256, 4000)] + rng.integers(-20, 20, size=(4000, 16))
    pivots = vector_codes.choose_pivots(centres)
    compared, squared = [], vector_codes._squared
    away, entries_away = vector_codes._to_pivots(x, pivots), vector_codes._to_pivots(centres, pivots)
    vector_codes._squared = lambda a, b: compared.append(len(a)) or squared(a, b)
    try:
        number, _ = vector_codes.nearest_entries(x, away, centres, entries_away)
    finally:
        vector_codes._squared = squared
    assert (number == ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert sum(compared) < 0.1 * len(x) * len(centres)


def test_odd_vectors(spark):
    schema = "vec_id bigint, label int, v array<bigint>, away int"
    codes, _ = vector_codes.compress(spark.createDataFrame([(1, 1, [1, 2, 3, 4, 5], 0), (1, 1, [], 0), (None, None, [9], 0), (None, None, [9], 0)], schema))
    assert sorted((r["vec_id"] or 0, r["error"]) for r in codes.collect()) == [(0, 0), (0, 0), (1, 0), (1, 0)]
    assert vector_codes.compress(spark.createDataFrame([], schema))[0].count() == 0
