"""Similar documents, repeated lines and benchmark passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Row

from taxomatch.llm import decontamination, line_dedup, near_duplicates

WORDS = [f"w{i}" for i in range(400)]


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(2)] = rng.choice([[], [rng.choice(WORDS)]])
    return words


@pytest.mark.parametrize("block_docs", [2048, 7])
def test_similar_documents(spark, monkeypatch, block_docs):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block_docs)
    rng = random.Random(1)
    texts = []
    for _ in range(12):
        base = rng.choices(WORDS, k=rng.randrange(40, 200))
        texts += [" ".join(base), " ".join(base).upper()] + [" ".join(edited(rng, base, rng.randrange(5))) for _ in range(rng.randrange(8))]
    texts += [None, "", "  ", "two words", "Two  words", "two other", "w1 " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")

    def grams(text):
        words = (text or "").lower().split()
        n = min(5, len(words))
        return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if words else frozenset()

    normal = [" ".join((t or "").lower().split()) for t in texts]
    first = {t: normal.index(t) for t in normal}
    sets = {i: grams(t) for t, i in first.items()}
    pairs = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0]
    name = {i: i for i in sets}
    for _ in sets:
        for a, b in pairs:
            name[a] = name[b] = min(name[a], name[b])
    found = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (name[first[t]], first[t], sum(first[t] in p for p in pairs)) for i, t in enumerate(normal)}


def test_a_large_group_of_near_copies_is_copied_to_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 100)
    rng, compared = random.Random(3), []
    deal = near_duplicates._cells
    monkeypatch.setattr(near_duplicates, "_cells", lambda *tables: compared.append(deal(*tables)) or compared[0])
    base = rng.choices(WORDS, k=200)
    texts = {" ".join(edited(rng, base, rng.randrange(1, 4))) for _ in range(400)}
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(sorted(texts))), "doc_id bigint, text string"))
    assert {r["class_id"] for r in found.collect()} == {0}
    assert compared[0].count() <= 8 * len(texts)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert line_dedup.deduplicate_lines(docs).count() == 0


def test_repeated_lines(spark):
    rng = random.Random(2)
    bases = [rng.choices(WORDS, k=rng.randrange(3, 40)) for _ in range(40)]
    texts = ["\n".join([" ".join(edited(rng, rng.choice(bases), rng.randrange(3))) for _ in range(rng.randrange(6))] + ["", "}"]) for _ in range(60)]
    texts += [None, "", texts[0], "a b c\na b c"]
    large = rng.choices(WORDS, k=30)
    texts += ["\n".join(" ".join(edited(rng, large, rng.randrange(6))) for _ in range(5)) for _ in range(40)]
    texts += ["w1\tw2  w3\xa0w4 w5 w6\r", "W1 w2 w3 w4\tw5 w6", "\t\tw7 w8\r", "w9 w9 w9\n" * 3]
    texts += ["Yes.\nw1 w2\n本サイトの内容の無断転載を禁じます。\n\u3000", "yes.\nw2 w1\nw1 w3\n本サイトの内容の無断転載を禁じます。\n\u3000"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    seen: list[frozenset] = []
    want = {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = frozenset(line.lower().split())
            if words:
                match = any(len(words & s) >= 0.8 * len(words | s) for s in seen)
                seen.append(words)
                if match:
                    continue
            kept.append(line)
        want[i] = None if text is None else "\n".join(kept)
    assert {r["doc_id"]: r["text"] for r in line_dedup.deduplicate_lines(docs).collect()} == want


def test_lines_of_rows_without_id_stay(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d\ne f g"), (5, "a b c d\ne f g"), (6, "e f g")], "doc_id bigint, text string")
    found = line_dedup.deduplicate_lines(docs).select("doc_id", "text", "n_removed").collect()
    assert sorted(map(str, found)) == sorted(str(Row(doc_id=i, text=t, n_removed=n)) for i, t, n in [(None, "a b c d", 0), (5, "e f g", 1), (5, "e f g", 1), (6, "", 1)])


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = [(5, "a b c d\ne f g\na b c d"), (5, "h i j\nk l m\nn o p"), (None, "q r s\nt u v"), (None, "w x y\nq r s")]
    found = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found if r["doc_id"]) == [(5, "a b c d\ne f g"), (5, "h i j\nk l m\nn o p")]
    # Of the rows without an id, one comes first and keeps the line that both hold.
    assert sorted(r["n_removed"] for r in found if not r["doc_id"]) == [0, 1]


def test_similar_documents_with_missing_and_repeated_ids(spark):
    rng = random.Random(6)
    a, b, c = (rng.choices(WORDS, k=100) for _ in range(3))
    near = [" ".join([*t[:-1], "changed"]) for t in (a, b, c)]
    large = 1152921504606846977
    rows = [(7, " ".join(a)), (7, " ".join(b)), (large, near[0]), (large + 1, near[1]), (None, " ".join(c)), (None, near[2]), (None, "alone"), (9, near[2])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [(7, 7, 7, 1), (7, 7, 7, 1), (large, 7, large, 1), (large + 1, 7, large + 1, 1), (None, 9, None, 1), (None, 9, 9, 1), (None, None, None, 0), (9, 9, 9, 1)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_passages_of_documents_with_missing_and_large_ids(spark):
    large = 1152921504606846977
    docs = spark.createDataFrame([(None, "x a b c d e"), (large, "a b c d e"), (large, "y y a b c d e"), (1, None)], "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([(large, "a b c d e"), (None, "a b c d e")], "item_id bigint, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert sorted(str(tuple(r)) for r in found) == sorted(str((d, i, at, at + 5, 0)) for d, at in [(None, 1), (large, 0), (large, 2)] for i in (large, None))


def test_short_benchmark_items(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e"), (2, "f g h i"), (3, "j k"), (4, "l"), (5, "")], "item_id bigint, text string")
    texts = ["x x", "a b c d e", "f g h i", "x f g y i", "x j k", "j x k", "L", "l x", "x x", "", "x l"]
    found = decontamination.find_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1), benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 0, 5, 0), (2, 2, 0, 4, 0), (4, 3, 1, 3, 0), (6, 4, 0, 1, 0), (7, 4, 0, 1, 0), (10, 4, 1, 2, 0)]


def test_five_words_with_the_middle_one_changed():
    rng = np.random.default_rng(1)
    items = list(rng.integers(1, 1 << 62, (400, 5)).astype(np.uint64))
    texts = [np.concatenate([x[:2], [np.uint64(k + 1)], x[3:]]) for k, x in enumerate(items)]
    found = {(text, item) for text, item, *_ in decontamination.Benchmark(list(range(400)), items, 0.2).search(texts)}
    assert found <= {(k, k) for k in range(400)} and len(found) >= 0.9 * 400


def test_benchmark_passages(spark):
    rng = random.Random(4)
    items = [rng.choices(WORDS, k=rng.randrange(12, 60)) for _ in range(50)]
    benchmark = [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "w1 w2"), (92, " ".join(items[0]))]
    docs, want = [], set()
    for i in range(200):
        words = rng.choices(WORDS, k=rng.randrange(0, 300))
        if i % 2:
            k = rng.randrange(50)
            at = rng.randrange(len(words) + 1)
            words[at:at] = edited(rng, items[k], rng.randrange(len(items[k]) // 6))
            want |= {(i, k)} | ({(i, 92)} if k == 0 else set())
        docs.append((i, " ".join(words)))
    docs += [(200, None), (201, "")]
    want |= {(i, 91) for i, text in docs if " w1 w2 " in f" {text} "}
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(benchmark, "item_id bigint, text string")).collect()
    got = {(r["doc_id"], r["item_id"]) for r in found}
    assert not got - want and len(got) >= 0.98 * len(want)
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_passages(spark.createDataFrame(docs, "doc_id bigint, text string"), none).count() == 0
