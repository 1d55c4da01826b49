"""Removes lines that repeat or nearly repeat an earlier line of the corpus.

An exact set-similarity join in DataFrame functions only. The words of a line
are ordered from rare to common. Two lines as similar as the threshold must
share a word among the first few of each, which the join finds; the places of
that word and the lengths of the lines rule out most pairs, and the Jaccard
index of the whole sets decides.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxomatch.llm.tables import stored

#: White space that separates words as a space does.
OTHER_SPACES = "\t\x0b\f\r\xa0\u3000"
#: Counters of the word frequencies. Words that share one count as common, which costs time but no match.
COUNTERS = 1 << 16
#: Bits of a word's hash that follow its frequency class in the sort key.
HASH_BITS = 58
#: Most numbers in a table that is sent to every task, about 100 MB.
BROADCAST_NUMBERS = 4_000_000


def _split(line: Column) -> Column:
    """The lower-case words of a line."""
    # Looking for each character is cheap, and few lines have to be rewritten.
    other = reduce(or_, [line.contains(c) for c in OTHER_SPACES])
    plain = F.when(other, F.translate(line, OTHER_SPACES, " " * len(OTHER_SPACES))).otherwise(line)
    return F.array_remove(F.split(F.lower(plain), " "), "")


def _hashes(words: Column) -> Column:
    """Hashes of the distinct words."""
    return F.transform(F.array_distinct(words), lambda w: F.xxhash64(w))


def _ordered(words: Column, classes: Column) -> Column:
    """Words from rare to common, each as its frequency class and hash in one number."""
    mask = (1 << HASH_BITS) - 1
    return F.sort_array(F.transform(words, lambda h: F.shiftleft(F.get(classes, h.bitwiseAND(COUNTERS - 1).cast("int")).cast("bigint"), HASH_BITS).bitwiseOR(h.bitwiseAND(mask))))


def _frequency_classes(texts: DataFrame) -> Column:
    """A constant array with the binary logarithm of each counter, up to 31, counted over the words of ``texts``."""
    words = texts.select(F.explode(F.split(F.lower(F.replace(F.col("text"), F.lit("\n"), F.lit(" "))), " ")).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(COUNTERS - 1).alias("counter")).count().collect()
    classes = ["0"] * COUNTERS
    for counter, n in counts:
        classes[counter] = str(min(31, n.bit_length()))
    return F.split(F.lit(",".join(classes)), ",").cast("array<int>")


def _parities(words: Column) -> Column:
    """128 bits: whether the number of words of each hash class is odd. Sets differ in at least as many words as bits."""
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")

    def half(odd: int) -> Column:
        mine = F.filter(words, lambda h: h.bitwiseAND(64) == 64 * odd)
        return F.aggregate(mine, zero, lambda bits, h: bits.bitwiseXOR(F.call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))))

    return F.struct(half(0).alias("low"), half(1).alias("high"))


def _joined_to_few(rows: DataFrame, few: DataFrame, on: str, how: str, weight: int) -> DataFrame:
    """Join that sends ``few`` to every task if its ``weight`` in numbers is bounded, so that ``rows`` stay where they are."""
    return rows.join(F.broadcast(few) if weight <= BROADCAST_NUMBERS else few, on, how)


def _sketches(lines: DataFrame, classes: Column, threshold: float) -> DataFrame:
    """What the search needs of each line: its numbers of all and of distinct words, the rarest words, and hashes and parities of all."""
    split = lines.select("doc_id", "row_key", "line_no", "key", _split(F.col("line")).alias("words"))
    hashed = split.select("doc_id", "row_key", "line_no", "key", F.size("words").alias("n_words"), _hashes(F.col("words")).alias("hashes"))
    n = F.size("hashes")
    rarest = F.slice(_ordered(F.col("hashes"), classes), 1, n - F.ceil(threshold * n - 1e-9).cast("int") + 1)
    return hashed.select("doc_id", "row_key", "line_no", "key", "n_words", n.alias("n"), rarest.alias("rarest"), _parities(F.col("hashes")).alias("parities"), F.array(F.array_min("hashes"), F.array_max("hashes")).alias("ends"))


def _may_match(threshold: float, shared: Column | None = None) -> Column:
    """Whether the lines ``a`` and ``b`` can reach the threshold, by length and parities and, if given, by the most words they can share."""
    total = F.col("a.n") + F.col("b.n")
    needed = threshold / (1 + threshold) * total - 1e-9
    differing = sum(F.bit_count(F.col(f"a.parities.{half}").bitwiseXOR(F.col(f"b.parities.{half}"))) for half in ("low", "high"))
    return ((F.least("a.n", "b.n") if shared is None else shared) >= needed) & (differing <= total - 2 * needed)


def _matched(pairs: DataFrame, lines: DataFrame, places: DataFrame, threshold: float) -> DataFrame:
    """Keys of the later lines of those ``pairs`` (a, b) that reach the threshold on their whole word sets."""
    pairs = stored(pairs, "line-pairs")
    used = stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "compared-lines")
    texts = _joined_to_few(lines.select("key", "line"), used, "key", "left_semi", used.count()).dropDuplicates(["key"])
    sets = stored(texts.select("key", _hashes(_split(F.col("line"))).alias("words")).join(places, "key"), "line-words")
    x, y = (sets.select(F.col("key").alias(k), F.struct("place", "words").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    shared = F.size(F.array_intersect("x.words", "y.words"))
    similar = pairs.join(x, "a").join(y, "b").where(shared >= threshold * (F.size("x.words") + F.size("y.words") - shared) - 1e-9)
    return stored(similar.select(F.when(F.col("x.place") < F.col("y.place"), F.col("b")).otherwise(F.col("a")).alias("key")).distinct(), "matched-lines")


def later_matches(lines: DataFrame, sketches: DataFrame, places: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keys of the distinct lines that reach the threshold with a line of earlier place, as (key).

    ``places`` (key, place) tells where each line first occurs; ``sketches``
    has one row per distinct line. Near copies are first compared with the
    earliest line that has the same smallest or largest word hash. That
    settles most lines of a large group, and the join then leaves out pairs
    of settled lines.
    """
    ends = sketches.select("key", "n", "parities", F.struct("doc_id", "row_key", "line_no").alias("place"), F.explode(F.array_distinct("ends")).alias("end"))
    earliest = ends.groupBy("end").agg(F.min(F.struct("place", "key", "n", "parities")).alias("first"), F.count(F.lit(1)).alias("lines"))
    a = earliest.where("lines > 1").select("end", "first.*").alias("a")
    near = a.join(ends.alias("b"), (F.col("a.end") == F.col("b.end")) & (F.col("a.key") != F.col("b.key")) & _may_match(threshold))
    settled = _matched(near.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct(), lines, places, threshold)

    marked = _joined_to_few(sketches, settled.withColumn("settled", F.lit(True)), "key", "left", 2 * settled.count())
    prefixes = marked.select("key", "n", "parities", F.coalesce("settled", F.lit(False)).alias("settled"), F.posexplode("rarest").alias("i", "word"))
    a, b = prefixes.alias("a"), prefixes.alias("b")
    # Of the words that two lines share, the rarest has all others behind it in both.
    behind = F.least(F.col("a.n") - F.col("a.i"), F.col("b.n") - F.col("b.i"))
    pairs = a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("a.key") < F.col("b.key")) & ~(F.col("a.settled") & F.col("b.settled")) & _may_match(threshold, behind))
    found = _matched(pairs.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct(), lines, places, threshold)
    return settled.union(found).distinct()


def deduplicate_lines(docs: DataFrame, threshold: float = 0.8, min_words: int = 1) -> DataFrame:
    """``docs`` (doc_id, text) without the lines that match an earlier one: doc_id, text, n_lines and n_removed.

    Earlier means a smaller doc_id or, within a document, a smaller line
    number. Rows without a doc_id come first. Rows that share a doc_id but not
    their text follow each other in a fixed order, each with its own lines. Lines of fewer than ``min_words`` words stay, by default only blank
    ones. A line in a script without spaces is one word, so its copies match.
    Similarity is the Jaccard index of the distinct lower-case words. A null
    text stays null, and rows that repeat a document are treated alike.
    """
    split = F.split("text", "\n")
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    lines = docs.select("doc_id", "row_key", F.posexplode(split).alias("line_no", "line")).withColumn("key", F.xxhash64(F.trim("line")))
    place = F.struct("doc_id", "row_key", "line_no")
    sketches = stored(_sketches(lines, _frequency_classes(docs), threshold), "line-sketches").where(F.col("n_words") >= min_words)
    first = stored(sketches.groupBy("key").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("copies")), "lines")
    repeated = first.where("copies > 1")
    distinct = _joined_to_few(sketches, repeated, "key", "left", 4 * repeated.count()).where(F.col("place").isNull() | (place == F.col("place"))).drop("place", "copies")
    matched = later_matches(lines, distinct, first.select("key", "place"), threshold).withColumn("matched", F.lit(True))
    gone = stored(first.join(matched, "key", "left").where("copies > 1 or matched"), "repeated-lines")
    removed = (
        _joined_to_few(sketches.select("doc_id", "row_key", "line_no", "key"), gone, "key", "inner", 4 * gone.count())
        .where(F.col("matched") | (place > F.col("place")))
        .groupBy("row_key").agg(F.collect_set("line_no").alias("removed"))
    )
    removed = stored(removed, "removed-lines")
    weight = removed.agg(F.sum(F.size("removed") + 1)).first()[0] or 0
    none = F.array().cast("array<int>")
    marked = _joined_to_few(docs, removed, "row_key", "left", weight).withColumn("removed", F.coalesce("removed", none))
    kept = F.filter(split, lambda x, i: ~F.array_contains("removed", i))
    return marked.select("doc_id", F.array_join(kept, "\n").alias("text"), F.coalesce(F.size(split), F.lit(0)).alias("n_lines"), F.size("removed").alias("n_removed"))
