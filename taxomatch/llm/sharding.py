"""Shards of equal document counts that keep linked documents together.

Documents that share a whole text, a long line or a passage are linked. Each
begins in a cluster with those that share its rarest link. Balanced label
propagation then pulls clusters towards the shards of the documents that they
share text with, as far as the quotas between shards allow. A last cut by
position makes the counts equal and goes between clusters where it can.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxomatch.llm.tables import stored
from taxomatch.llm.words import normal_words, windows, word_hashes
from taxomatch.operators.catalog import dense_number


#: Words in a hashed run, and neighbouring runs of which the smallest hash is a key: documents that share 43 words in a row share a key.
RUN, WINDOW = 12, 32


def passage_keys(text: str | None) -> np.ndarray:
    """The smallest hash of every ``WINDOW`` neighbouring runs of ``RUN`` words; none for shorter texts."""
    runs = windows(word_hashes(normal_words(text)), RUN)
    if len(runs) < WINDOW:
        return np.zeros(0, np.int64)
    low, width = runs, 1
    while width < WINDOW:  # a power of two
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    return np.unique(low).view(np.int64)


def text_links(text: Column, min_chars: int = 60) -> Column:
    """Keys that link documents: for the whole text, for each distinct line of at least ``min_chars`` characters, and for passages of 43 words or more."""

    @F.pandas_udf("array<bigint>")
    def passages(texts: pd.Series) -> pd.Series:
        return texts.map(passage_keys)

    lines = F.filter(F.split(text, "\n"), lambda x: F.length(x) >= min_chars)
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.transform(lines, lambda x: F.xxhash64(x)), passages(text)))


def _propagated(links: DataFrame, labels: DataFrame, shards: int, n: int, turn: int) -> DataFrame:
    """One round: ``labels`` (row, cluster, shard) after the moves that the quotas allow."""
    here = [F.count_if(F.col("shard") == s).cast("double") for s in range(shards)]
    hubs = links.join(labels, "row").groupBy("key").agg(F.array(*here).alias("at"))
    pulls = links.join(hubs, "key").groupBy("row").agg(F.array(*[F.sum(F.col("at")[s] / F.col("links")) for s in range(shards)]).alias("pull"), F.sum(1 / F.col("links")).alias("own"))
    # A document does not pull itself.
    pull = F.transform("pull", lambda x, i: F.when(i == F.col("shard"), x - F.col("own")).otherwise(x))
    scored = labels.join(pulls, "row", "left").withColumn("pull", pull)
    best = F.array_position("pull", F.array_max("pull")).cast("int") - 1
    wish = F.when(F.array_max("pull") > F.get("pull", F.col("shard")) + 1e-9, best).otherwise(F.col("shard"))
    wishes = stored(scored.select("row", "cluster", "shard", F.coalesce(wish, "shard").alias("wish")), "shard-wishes")

    flow = {(a, b): c for a, b, c in wishes.groupBy("shard", "wish").count().collect()}  # at most shards * shards rows
    size = [sum(c for (a, _), c in flow.items() if a == s) for s in range(shards)]
    odds = []
    for (a, b), wanted in flow.items():
        if a != b:
            spare = max(0, n / shards - size[b]) / shards
            odds += [F.lit(a * shards + b), F.lit(min(1.0, (flow.get((b, a), 0) + spare) / wanted))]
    if not odds:
        return wishes.select("row", "cluster", "shard")
    # A cluster draws one number, so those of it with the same wish move together.
    draw = F.pmod(F.xxhash64("cluster", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
    moves = draw < F.coalesce(F.create_map(*odds)[F.col("shard") * shards + F.col("wish")], F.lit(0.0))
    return wishes.select("row", "cluster", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 8, rounds: int = 4, keys: Column | None = None) -> DataFrame:
    """Deal ``docs`` (doc_id, text) to ``shards`` whose counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    and slot, the gapless position within the shard. ``keys`` gives the links
    of a row (by default ``text_links``). A cluster of linked documents is cut
    only if it exceeds the room that a shard has left. Null texts count as empty;
    rows that repeat are dealt like any others.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"), (text_links(text) if keys is None else keys).alias("keys"),
    )
    base = stored(base, "shard-documents")
    n = base.count()
    links = base.select("row", F.explode("keys").alias("key"))
    shared = links.groupBy("key").agg(F.count(F.lit(1)).alias("links")).where("links > 1")
    links = stored(links.join(shared, "key"), "shard-links")
    # Equal texts have the same keys and so the same cluster.
    rarest = links.groupBy("row").agg(F.min(F.struct("links", "key")).alias("rarest"))
    clusters = base.select("row", "text_key").join(rarest, "row", "left").select("row", F.coalesce("rarest.key", "text_key").alias("cluster"))
    labels = stored(clusters.withColumn("shard", F.pmod(F.xxhash64("cluster"), F.lit(shards)).cast("int")), "shard-labels")
    for turn in range(rounds):
        labels = _propagated(links, labels, shards, n, turn)

    # Linked documents keep their shard as far as it has room. The rest of them
    # and the unlinked ones, which are at home anywhere, fill up the shards.
    linked = links.select("row").distinct().withColumn("linked", F.lit(True))
    home = F.when(F.col("linked"), F.col("shard")).otherwise(shards)
    placed = labels.join(linked, "row", "left").select("row", F.struct(home.alias("home"), "cluster", "row").alias("place")).join(base.drop("keys", "text_key"), "row")
    ranked = dense_number(placed, "place", "rank")
    settled = dict(ranked.groupBy("place.home").count().collect())  # at most shards + 1 rows
    room = [n // shards + (s < n % shards) for s in range(shards)]

    def whole(start: int, taken: int, left: int) -> int:
        """``taken`` of the ``left`` ranks from ``start``, or fewer so that no cluster is cut."""
        if not 0 < taken < left:
            return taken
        cut = ranked.where(F.col("rank") == start + taken).select("place.home", "place.cluster").first()
        first = ranked.where((F.col("place.home") == cut[0]) & (F.col("place.cluster") == cut[1])).agg(F.min("rank")).first()[0]
        return max(0, first - start)

    # Ranges of ranks and where each begins: shard, first rank, first slot. First
    # the settled ones, then the pool of the others, the unlinked ones last.
    ranges, pool, before, filled = [], [], 0, [0] * shards
    for s in range(shards + 1):
        held = settled.get(s, 0)
        if s < shards and min(room[s], held):
            # A cluster that exceeds the shard fills it.
            filled[s] = whole(before, min(room[s], held), held) or min(room[s], held)
            ranges.append((before, s, 0))
        if held > (stays := filled[s] if s < shards else 0):
            pool.append((before + stays, held - stays, s < shards))
        before += held
    # Clusters go where they fit; what fits nowhere is cut in the second pass.
    for keep_whole in (True, False):
        rest = []
        for start, left, linked_ones in pool:
            if linked_ones or not keep_whole:
                for s in sorted(range(shards), key=lambda s: filled[s] - room[s]):
                    free = min(left, room[s] - filled[s])
                    taken = whole(start, free, left) if keep_whole else free
                    if taken:
                        ranges.append((start, s, filled[s]))
                        filled[s], start, left = filled[s] + taken, start + taken, left - taken
            if left:
                rest.append((start, left, linked_ones))
        pool = rest
    target = F.struct(F.lit(0).alias("shard"), F.col("rank").alias("slot"))
    for start, s, slot in sorted(ranges):
        target = F.when(F.col("rank") >= start, F.struct(F.lit(s).alias("shard"), (F.col("rank") - start + slot).alias("slot"))).otherwise(target)
    return ranked.withColumn("target", target).select("doc_id", "size", "text_crc32", "target.shard", "target.slot")
