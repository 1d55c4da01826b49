"""Finds benchmark passages in documents, edited ones included.

A CGK random walk embeds a run of words so that runs within a small edit
distance agree at many coordinates. Sampled coordinates are the keys of
repeated hash tables, which propose an item for each item-sized window of a
document, and the exact word edit distance decides. Before that, windows with
too few word trigrams of the benchmark to be within the allowed distance of any
item are passed over; the q-gram lemma makes that step lossless. Lengths for
which it asks for no shared trigram skip that step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxomatch.llm.words import normal_words, windows, word_hashes

#: Shorter items are only found word for word.
MIN_WORDS = 5
#: Coordinates in the key of a hash table, and tables that sample one embedding.
SAMPLED, TABLES_PER_WALK = 3, 16
#: Share of runs at the allowed distance that must meet in some table from their first word alone; the windows beside it add to that.
#: Each length takes as many embeddings as that needs.
RECALL = 0.95
#: Words of documents searched at a time.
CHUNK_WORDS = 2_000_000
#: Items, and characters in them, searched in one pass over the documents; a larger benchmark takes more passes.
ITEMS_PER_PASS, CHARS_PER_PASS = 20_000, 20_000_000


def table_keys(words: np.ndarray, starts: np.ndarray, length: int, embedding: int) -> np.ndarray:
    """Keys (tables x starts) of the windows of ``length`` words at ``starts``.

    The walk reads a word at each of its 3 * length steps, and a random bit of
    the word and the step tells whether it moves on. A key holds what the walk
    read at the sampled steps.
    """
    rng = np.random.default_rng((embedding, length))
    # After about 2 * length steps most walks have left the window and read nothing.
    samples = rng.integers(0, 2 * length - length // 4, (TABLES_PER_WALK, SAMPLED))
    salts = rng.integers(0, 1 << 63, 3 * length).astype(np.uint64)
    keys = np.arange(1, TABLES_PER_WALK + 1, dtype=np.uint64)[:, None] * np.ones(len(starts), np.uint64)
    at = starts.copy()
    end, last = starts + length, len(words) - 1
    for step in range(int(samples.max()) + 1):
        read = words[np.minimum(at, last)] * (at < end)
        for table in np.flatnonzero((samples == step).any(axis=1)):
            keys[table] = (keys[table] ^ read) * np.uint64(0x9E3779B97F4A7C15)
            keys[table] ^= keys[table] >> np.uint64(29)
        at += (((read ^ salts[step]) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(63)).astype(np.int64)
    return keys


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Least word edits between ``item`` and any run of ``text``: (edits, start, end)."""
    n = len(text)
    cost, start = np.zeros(n + 1, np.int64), np.arange(n + 1)
    position = np.arange(n + 1)
    for i, word in enumerate(item):
        new, origin = cost + 1, start.copy()
        change = cost[:-1] + (text != word)
        better = change <= new[1:]
        new[1:][better], origin[1:][better] = change[better], start[:-1][better]
        # Words of the text left out, along the row: a running minimum.
        low = np.minimum.accumulate(new - position)
        source = np.maximum.accumulate(np.where(new - position == low, position, 0))
        cost, start = low + position, origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


@dataclass
class Benchmark:
    """Items ready for the search; sent to the workers whole, so its size is bounded by ``ITEMS_PER_PASS``."""

    ids: list
    items: list[np.ndarray]
    max_edits: float
    own_trigrams: list[np.ndarray] = field(init=False)
    trigrams: np.ndarray = field(init=False)
    tables: dict[int, list[list[tuple[np.ndarray, np.ndarray]]]] = field(init=False)

    def __post_init__(self):
        self.own_trigrams = [np.unique(windows(x, 3)) for x in self.items]
        self.trigrams = np.unique(np.concatenate(self.own_trigrams))
        lengths = np.array([len(x) for x in self.items])
        self.tables = {}
        for length in np.unique(lengths).tolist():
            members = np.flatnonzero(lengths == length)
            words = np.concatenate([self.items[m] for m in members])
            starts = np.arange(len(members)) * length
            self.tables[length] = []
            for embedding in range(self._embeddings(length)):
                orders = [(keys, np.argsort(keys, kind="stable")) for keys in table_keys(words, starts, length, embedding)]
                self.tables[length].append([(keys[order], members[order]) for keys, order in orders])

    def edits(self, length: int) -> int:
        return int(self.max_edits * length) if length >= MIN_WORDS else 0

    def _embeddings(self, length: int) -> int:
        """Embeddings needed for the recall, measured on random runs with the allowed number of edits."""
        rng = np.random.default_rng(length)
        runs = rng.integers(1, 1 << 62, (200, length)).astype(np.uint64)
        edited = runs.copy()
        for row in edited:
            for kind in rng.integers(0, 3, self.edits(length)):
                at = rng.integers(0, length)
                if kind == 0:
                    row[at] = rng.integers(1, 1 << 62)
                elif kind == 1:
                    row[at:-1] = row[at + 1 :].copy()
                else:
                    row[at + 1 :] = row[at:-1].copy()
        starts, missed, n = np.arange(200) * length, np.ones(200, bool), 0
        while missed.mean() > 1 - RECALL:
            missed &= (table_keys(runs.ravel(), starts, length, n) != table_keys(edited.ravel(), starts, length, n)).all(axis=0)
            n += 1
        return n

    def search(self, texts: list[np.ndarray]) -> Iterator[tuple]:
        """(position of the text, item id, first word, end, edits) of the best place of each item in each text."""
        gap = np.zeros(1, np.uint64)
        # With one more gap, a trigram starts at each word.
        words = np.concatenate([x for text in texts for x in (text, gap)] + [gap])
        first = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
        if len(words) < 3:
            return
        grams = windows(words, 3)
        at = np.minimum(np.searchsorted(self.trigrams, grams), len(self.trigrams) - 1)
        total = np.concatenate(([0], np.cumsum(self.trigrams[at] == grams)))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}

        def dense(start: np.ndarray, length: int, needed: int) -> np.ndarray:
            if needed <= 0:
                return start
            until = np.minimum(start + length + self.edits(length) - 2, len(grams))
            return start[total[until] - total[start] >= needed]

        least = {length: max(0, length - 2 - 3 * self.edits(length)) for length in self.tables}
        near_any = dense(np.arange(len(grams)), max(least), min(least.values()))
        for length, embeddings in self.tables.items():
            edits, needed = self.edits(length), least[length]
            start = dense(near_any, length, needed)
            if not len(start):
                continue
            places = set()
            for embedding, tables in enumerate(embeddings):
                for found, (keys, members) in zip(table_keys(words, start, length, embedding), tables):
                    low, high = np.searchsorted(keys, found, "left"), np.searchsorted(keys, found, "right")
                    for i in np.flatnonzero(high > low):
                        places.update((int(m), int(start[i]) // length) for m in members[low[i] : high[i]])
            for member, part in places:
                # The part may touch two texts.
                for text in range(np.searchsorted(first, part * length, "right") - 1, min(len(texts), np.searchsorted(first, (part + 1) * length, "left"))):
                    begin, end = max(first[text], part * length - edits), min(first[text + 1] - 1, (part + 2) * length + edits)
                    own = self.own_trigrams[member]
                    near = grams[begin : max(begin, end - 2)]
                    if (own[np.minimum(np.searchsorted(own, near), len(own) - 1)] == near).sum() < needed:
                        continue
                    distance, low, high = edit_distance(self.items[member], words[begin:end])
                    if distance <= edits:
                        place = (distance, int(begin - first[text]) + low, int(begin - first[text]) + high)
                        best[text, member] = min(best.get((text, member), place), place)
        for (text, member), (distance, low, high) in best.items():
            yield text, self.ids[member], low, high, distance


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[list, list[np.ndarray]]]:
    ids, texts, held = [], [], 0
    for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
        ids.append(doc_id.as_py())
        texts.append(word_hashes(normal_words(text.as_py())))
        held += len(texts[-1])
        if held >= CHUNK_WORDS:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def find_passages(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """Benchmark items in ``docs`` (doc_id, text): doc_id, item_id, first_word, end_word and edits.

    An item of n words is found where some run of words is within
    ``max_edits`` * n word edits; each document gives the best place per item.
    Words are split at white space and compared in lower case. Null and empty
    texts hold nothing, ids may be null or repeat, repeated items with one text are all reported, and items
    (item_id, text) of fewer than five words are only found word for word.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null")
    n_items, n_chars = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = max(1, -(-n_items // ITEMS_PER_PASS), -(-n_chars // CHARS_PER_PASS))
    schema, found = "doc_id bigint, item_id bigint, first_word int, end_word int, edits int", None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        hashes = [word_hashes(normal_words(row["text"])) for row in rows]
        held = [i for i, h in enumerate(hashes) if len(h)]
        if not held:
            continue
        # Part of the function, which Spark sends to workers that lack this package too.
        items_held = Benchmark([rows[i]["item_id"] for i in held], [hashes[i] for i in held], max_edits)

        def search(batches: Iterator[pa.RecordBatch], held=items_held) -> Iterator[pa.RecordBatch]:
            kinds = {"doc_id": pa.int64(), "item_id": pa.int64(), "first_word": pa.int32(), "end_word": pa.int32(), "edits": pa.int32()}
            for batch in batches:
                for ids, texts in _chunks(batch):
                    hits = [(ids[text], item, *map(int, place)) for text, item, *place in held.search(texts)]
                    columns = zip(*hits) if hits else [[]] * len(kinds)
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], list(kinds))

        part = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found
