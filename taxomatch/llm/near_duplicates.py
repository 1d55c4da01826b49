"""Similarity join of documents by the Jaccard index of their word n-grams.

MinHash bands bring documents that may be similar into one candidate group.
Within it MinHash values are compared a few at a time: a pair is dropped once
the posterior probability that it reaches the threshold is below a tolerance.
The pairs that stay are verified on their whole n-gram sets. Groups are
compared in full square blocks, so a huge one is spread over many tasks, its
documents are copied to few of them, and only per-document counts leave a
block, never its pairs. Blocks that share no band are not compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxomatch.llm.graph import components
from taxomatch.llm.tables import stored
from taxomatch.llm.words import normal_words, windows, word_hashes

WORDS = 5
THRESHOLD = 0.8
#: A pair at the threshold shares none of the bands with probability (1 - 0.8**6)**32 = 0.00006.
BANDS, BAND_SIZE = 32, 6
#: MinHash values compared between two looks at the posterior.
STEP = 32
TOLERANCE = 1e-5
#: Most documents, and most n-grams, on one side of a block.
BLOCK_DOCS, BLOCK_GRAMS = 16_384, 4_000_000
#: Documents on one side that are compared at once.
TILE = 2048
#: An n-gram that more pairs share is counted by matrix product, others pair by pair.
FREQUENT = 1024


def _minhashes(grams: np.ndarray) -> np.ndarray:
    n = BANDS * BAND_SIZE
    k = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    factor, offset = (k >> np.uint64(32)).astype(np.uint32) | np.uint32(1), (k ^ (k >> np.uint64(29))).astype(np.uint32)
    low = np.full(n, 0xFFFFFFFF, np.uint32)
    h = (grams >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(h), 512):
        some = h[i : i + 512, None] * factor + offset
        some ^= some >> np.uint32(15)
        np.minimum(low, (some * np.uint32(0x2C1B3C6D)).min(axis=0), out=low)
    return low


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by a digest of its words and one key per band."""
    for batch in batches:
        digests, bands = [], []
        for text in batch.column("text"):
            normal = normal_words(text.as_py())
            digests.append(hashlib.blake2b(normal.encode("utf-8", "surrogatepass"), digest_size=16).digest())
            grams = windows(word_hashes(normal), WORDS)
            bands.append(_band_keys(_minhashes(grams)) if len(grams) else np.zeros(0, np.int64))
        columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "digest", "bands"])


def _band_keys(minhashes: np.ndarray) -> np.ndarray:
    """One key per band, which also tells the bands apart."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in minhashes.reshape(BANDS, BAND_SIZE).T.astype(np.uint64):
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the text by its MinHash values and its sorted set of n-grams."""
    for batch in batches:
        for i in range(0, len(batch), 256):
            part = batch.iloc[i : i + 256]
            sets = [np.unique(windows(word_hashes(normal_words(t)), WORDS)) for t in part["text"]]
            yield part.drop(columns="text").assign(minhashes=[_minhashes(s).tobytes() for s in sets], grams=[s.tobytes() for s in sets])


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values, the fewest matches with which a pair stays.

    With a uniform prior, a pair with m matches of n has a Beta(m + 1, n - m + 1)
    posterior of its similarity.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    least = {}
    for n in range(STEP, BANDS * BAND_SIZE + 1, STEP):
        for m in range(n + 1):
            density = np.exp(m * np.log(x / threshold) + (n - m) * np.log((1 - x) / (1 - threshold)))
            if density[x >= threshold].sum() >= tolerance * density.sum():
                least[n] = m
                break
    return least


def _shared(left: list[np.ndarray], right: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of left[a] and right[b]."""
    ua, ia = np.unique(a, return_inverse=True)
    ub, ib = np.unique(b, return_inverse=True)
    if len(a) <= 4 * (len(ua) + len(ub)):
        return np.array([len(np.intersect1d(left[i], right[j], assume_unique=True)) for i, j in zip(a, b)], np.int64)
    # Many pairs of few documents: count the n-grams of all pairs at once.
    sides = []
    for sets, used in ((left, ua), (right, ub)):
        sides.append((np.concatenate([sets[i] for i in used]), np.repeat(np.arange(len(used)), [len(sets[i]) for i in used])))
    common = np.intersect1d(*[np.unique(grams) for grams, _ in sides], assume_unique=True)
    places = []
    for grams, row in sides:
        at = np.searchsorted(common, grams)
        known = at < len(common)
        known[known] = common[at[known]] == grams[known]
        order = np.argsort(at[known], kind="stable")
        places.append((at[known][order], row[known][order]))
    counts = [np.bincount(at, minlength=len(common)) for at, _ in places]
    frequent = counts[0] * counts[1] > FREQUENT
    total = _rare_matches(places, counts, ~frequent, (len(ua), len(ub)))
    number = np.cumsum(frequent) - 1
    places = [(number[at[frequent[at]]], row[frequent[at]]) for at, row in places]
    for start in range(0, int(frequent.sum()), 4096):
        tiles = []
        for (at, row), n in zip(places, total.shape):
            lo, hi = np.searchsorted(at, (start, start + 4096))
            tile = np.zeros((n, min(4096, int(frequent.sum()) - start)), np.float32)
            tile[row[lo:hi], at[lo:hi] - start] = 1
            tiles.append(tile)
        total += tiles[0] @ tiles[1].T
    return total[ia, ib].astype(np.int64)


def _rare_matches(places: list[tuple[np.ndarray, np.ndarray]], counts: list[np.ndarray], rare: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """For each pair of rows, how many of the ``rare`` n-grams both hold; ``places`` are (n-gram, row) in the order of n-grams."""
    (at, row), (_, other) = places
    at, row = at[rare[at]], row[rare[at]]
    first = np.cumsum(counts[1]) - counts[1]
    total = np.zeros(shape[0] * shape[1], np.float32)
    ends = np.cumsum(counts[1][at])
    start = 0
    while start < len(at):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + 4_000_000, side="right")))
        n = counts[1][at[start:stop]]
        met = np.arange(n.sum()) + np.repeat(first[at[start:stop]] - (np.cumsum(n) - n), n)
        total += np.bincount(np.repeat(row[start:stop], n) * shape[1] + other[met], minlength=len(total))
        start = stop
    return total.reshape(shape)


def similar_pairs(left: pd.DataFrame, right: pd.DataFrame, threshold: float, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``left``, in ``right``) of the pairs that reach the threshold; with one table given twice, each pair once."""
    signatures = [np.stack([np.frombuffer(x, np.uint32) for x in side["minhashes"]]) for side in (left, right)]
    matches = np.zeros((len(left), len(right)), np.uint8)
    for k in range(STEP):
        matches += signatures[0][:, k, None] == signatures[1][None, :, k]
    keep = matches >= least[STEP]
    a, b = np.nonzero(np.triu(keep, 1) if left is right else keep)
    found = matches[a, b].astype(np.int64)
    # Where very many pairs stay, counting the n-grams of all is less work than more looks.
    looks = range(2 * STEP, BANDS * BAND_SIZE + 1, STEP) if len(a) <= 64 * (len(left) + len(right)) else ()
    for n in looks:
        for i in range(0, len(a), 100_000):
            cut = slice(i, i + 100_000)
            found[cut] += (signatures[0][a[cut], n - STEP : n] == signatures[1][b[cut], n - STEP : n]).sum(axis=1)
        stay = found >= least[n]
        a, b, found = a[stay], b[stay], found[stay]
    if not len(a):
        return a, b
    sets = [[np.frombuffer(x, np.uint64) for x in side["grams"]] for side in (left, right)]
    sizes = [np.array([len(s) for s in side]) for side in sets]
    shared = _shared(*sets, a, b)
    similar = shared >= threshold * (sizes[0][a] + sizes[1][b] - shared) - 1e-9
    return a[similar], b[similar]


def _smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each position reaches over the pairs."""
    low = ids.copy()
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        if (new == low).all():
            return low
        low = new


def _cells(sets: DataFrame, bands: DataFrame) -> DataFrame:
    """Deal ``sets`` (component, id, minhashes, grams) to the cells in which they are compared: adds block, i and j.

    A component that fits in one block is one cell. A larger one is cut along
    the most frequent band of each document, which keeps near copies together.
    Bands of few documents share blocks, so that blocks are full and few. A
    cell holds two blocks with a band in common.
    """
    fill = F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_grams") / BLOCK_GRAMS)
    sized = sets.select("component", "id", (F.length("grams") / 8).alias("n_grams"))
    large = sized.groupBy("component").agg(F.ceil(fill).alias("blocks")).where("blocks > 1")
    whole = sets.join(large, "component", "left_anti").select("*", *[F.lit(0).cast("bigint").alias(c) for c in ("block", "i", "j")])

    homes = bands.groupBy("id").agg(F.max(F.struct("n", "band")).alias("most")).select("id", F.col("most.band").alias("home"))
    cut = sized.join(large, "component").join(homes, "id")
    cut = cut.join(cut.groupBy("component", "home").agg(fill.alias("fill")), ["component", "home"])
    own = F.xxhash64("home", F.pmod(F.xxhash64("id"), F.ceil("fill")))
    block = F.when(F.col("fill") > 0.25, own).otherwise(F.pmod(F.xxhash64("home"), F.col("blocks")))
    cut = stored(cut.select("component", "id", block.alias("block")), "blocks")
    meet = stored(cut.join(bands, "id").select("component", "band", "block").distinct(), "band-blocks")
    pairs = meet.alias("x").join(meet.alias("y"), ["component", "band"]).where("x.block <= y.block").select("component", F.col("x.block").alias("i"), F.col("y.block").alias("j")).distinct()
    sides = pairs.select("component", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"), "i", "j")
    return whole.unionByName(sets.join(cut.join(sides, ["component", "block"]), ["component", "id"]))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, text_id and n_links.

    Documents with the same words are copies: ``text_id`` is their smallest
    doc_id. ``n_links`` counts the other texts that reach the threshold with
    this one, and ``class_id`` is the smallest doc_id that can be reached over
    such links. Words are split at white space and compared in lower case; a
    text of fewer than five words is one n-gram. Null and empty texts are
    copies of each other and similar to no other text.

    Rows are told apart by their text, so those that share a doc_id are judged
    each on its own, though their classes may have the same name. A class in
    which no row has a doc_id has the name null.
    """
    keyed = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    signed = stored(keyed.mapInArrow(_signed, f"doc_id {dict(docs.dtypes)['doc_id']}, text_key bigint, digest binary, bands array<bigint>"), "signatures")
    texts = signed.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.min(F.struct("doc_id", "text_key")).alias("source"), F.any_value("bands").alias("bands"))
    texts = stored(texts.withColumn("id", F.monotonically_increasing_id()), "texts")
    bands = texts.select("id", F.explode("bands").alias("band"))
    lowest = bands.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    bands = stored(bands.join(lowest, "band").select("id", "band", "b", "n"), "shared-bands")
    groups = components(bands.select(F.col("id").alias("a"), "b"))

    sources = texts.join(groups, "id").select("id", "component", F.col("source.doc_id").alias("source_id"), F.col("source.text_key").alias("source_key"))
    same = F.col("doc_id").eqNullSafe(F.col("source_id")) & (F.col("text_key") == F.col("source_key"))
    members = keyed.join(sources, same).select("component", "id", "text").dropDuplicates(["id"])
    sets = stored(members.mapInPandas(_with_sets, "component bigint, id bigint, minhashes binary, grams binary"), "compared-sets")
    cells = _cells(sets, bands.select("id", "band", "n"))
    least = least_matches(threshold, TOLERANCE)

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        i, j = cell["i"].iloc[0], cell["j"].iloc[0]
        cell = cell.sort_values("id", ignore_index=True)
        places = np.arange(len(cell))
        sides = [np.flatnonzero(cell["block"] == block) for block in (i, j)]
        tiles = [[side[k : k + TILE] for k in range(0, len(side), TILE)] for side in sides]
        links, joined = np.zeros(len(cell), np.int64), []
        for x, first in enumerate(tiles[0]):
            left = cell.iloc[first]
            for y, second in enumerate(tiles[1]):
                if i == j and y < x:
                    continue
                a, b = similar_pairs(left, left if i == j and x == y else cell.iloc[second], threshold, least)
                a, b = first[a], second[b]
                links += np.bincount(a, minlength=len(cell)) + np.bincount(b, minlength=len(cell))
                low = _smallest_linked(places, a, b)
                moved = np.flatnonzero(low < places)
                joined.append((moved, low[moved]))
        reached = _smallest_linked(places, *map(np.concatenate, zip(*joined))) if joined else places
        ids = cell["id"].to_numpy()
        out = pd.DataFrame({"id": ids, "links": links, "reached": ids[reached]})
        return out[out["links"] > 0]

    linked = stored(cells.groupBy("component", "i", "j").applyInPandas(compare, "id bigint, links bigint, reached bigint"), "links")
    classes = components(linked.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    links = linked.groupBy("id").agg(F.sum("links").alias("n_links")).join(classes, "id")
    links = stored(texts.select("id", "digest", "text_id").join(links, "id"), "linked-texts")
    names = links.groupBy("component").agg(F.min("text_id").alias("class_id"))
    found = texts.select("digest", "text_id").join(links.join(names, "component").select("digest", "class_id", "n_links"), "digest", "left")
    class_id = F.when(F.col("n_links").isNull(), F.col("text_id")).otherwise(F.col("class_id"))
    return signed.select("doc_id", "digest").join(found, "digest").select("doc_id", class_id.alias("class_id"), "text_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
