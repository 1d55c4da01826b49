"""How far sources diverge from each other and from their language, term by term.

Frequent terms are found by iceberg refinement: prefixes of terms are extended
level by level, and a prefix that too few documents hold is dropped with every
term that begins with it, before those terms are counted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxomatch.llm.tables import stored

#: Shares are counted in parts of this many.
UNIT = 1_000_000_000
#: Bytes of a prefix at the first level; each level doubles them.
FIRST_LEVEL = 8
#: Counts that a task holds before it passes them on.
_HELD = 400_000
#: Most (term, source) cells that are compared in one group.
_CELLS = 4_000_000

#: Letters of ASCII in lower case and all bytes of other characters; the rest separates terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("kind", pa.string()), ("docs", pa.int64()), ("n", pa.int64())])


def _first_level(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of terms, and documents of the prefixes of longer ones.

    ``kind`` is 'short' for terms of at most ``length`` bytes, 'long' for
    others and 'prefix' for what those begin with.
    """
    docs: dict[tuple, Counter] = defaultdict(Counter)
    seen: dict[tuple, Counter] = defaultdict(Counter)
    prefixes: dict[tuple, Counter] = defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for group, counts in docs.items():
            terms = list(counts)
            kinds = ["short" if len(t) <= length else "long" for t in terms]
            yield from rows(group, terms, kinds, counts.values(), map(seen[group].__getitem__, terms))
        for group, counts in prefixes.items():
            yield from rows(group, list(counts), ["prefix"] * len(counts), counts.values(), [0] * len(counts))
        for table in (docs, seen, prefixes):
            table.clear()

    def rows(group: tuple, terms: list[bytes], kinds: list[str], n_docs: Iterable[int], n: Iterable[int]) -> Iterator[pa.RecordBatch]:
        columns = [[group[0]] * len(terms), [group[1]] * len(terms), terms, kinds, list(n_docs), list(n)]
        whole = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _COUNTS)], schema=_COUNTS)
        yield from (whole.slice(i, 100_000) for i in range(0, len(terms), 100_000))

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            group = (lang, source)
            counts = Counter(text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split())
            before = len(docs[group]) + len(prefixes[group])
            docs[group].update(counts.keys())
            seen[group].update(counts)
            prefixes[group].update({t[:length] for t in counts if len(t) > length})
            held += len(docs[group]) + len(prefixes[group]) - before
            if held >= _HELD:
                yield from passed_on()
                held = 0
    yield from passed_on()


def frequent_terms(docs: DataFrame, least_docs: int = 3, first_level: int = FIRST_LEVEL) -> DataFrame:
    """(lang, source, term, n, lang_n) for the terms that at least ``least_docs`` documents of a language hold.

    ``n`` counts occurrences in the source, ``lang_n`` in the language.
    ``docs`` has lang, source and text, all without nulls.
    """
    schema = "lang string, source string, term binary, kind string, docs bigint, n bigint"
    found = stored(docs.select("lang", "source", "text").mapInArrow(lambda batches: _first_level(batches, first_level), schema), "term-counts")
    counts, rest = found.where("kind != 'long'"), found.where("kind = 'long'").drop("kind")
    in_lang = Window.partitionBy("lang", "term")
    kept, length = None, first_level
    while True:
        whole = counts.where("kind = 'short'").groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
        whole = whole.withColumns({"lang_docs": F.sum("docs").over(in_lang), "lang_n": F.sum("n").over(in_lang)})
        whole = stored(whole.where(F.col("lang_docs") >= least_docs).select("lang", "source", F.col("term").cast("string").alias("term"), "n", "lang_n"), "frequent-terms")
        kept = whole if kept is None else kept.unionByName(whole)
        prefixes = counts.where("kind = 'prefix'").groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
        prefixes = prefixes.select("lang", F.col("term").alias("prefix"))
        rest = rest.withColumn("prefix", F.substring("term", 1, length)).join(prefixes, ["lang", "prefix"], "left_semi").drop("prefix")
        rest = stored(rest.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")), "longer-terms")
        if rest.isEmpty():
            return kept
        length *= 2
        short = F.octet_length("term") <= length
        # A document may count several times for a prefix here, which keeps some rare ones but drops no frequent one.
        counts = rest.select("lang", "source", F.substring("term", 1, length).alias("term"), F.when(short, "short").otherwise("prefix").alias("kind"), "docs", "n")
        rest = rest.where(~short)


def _share(n: Column, total: Column) -> Column:
    """1 + floor(UNIT * (n + 1) / total), in decimals where a long would overflow."""
    near = (n + 1) * F.lit(UNIT)
    wide = (n + 1).cast("decimal(29,0)") * F.lit(UNIT).cast("decimal(10,0)")
    by = F.when(n < 9_000_000_000, F.call_function("div", F.when(n < 9_000_000_000, near), total)).otherwise(F.call_function("div", wide, total.cast("decimal(38,0)")))
    return F.lit(1) + by


def _distances(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Sums over the terms of a block for each ordered pair of sources.

    ``left`` holds the shares (term, source, p) of terms that occur in a
    source, ``right`` the share p0 of any other term in it.
    """
    right = right.sort_values("source")
    term, terms = pd.factorize(left["term"])
    shares = np.repeat(right["p0"].to_numpy(np.int64)[None, :], len(terms), axis=0)
    shares[term, pd.Index(right["source"]).get_indexer(left["source"])] = left["p"].to_numpy(np.int64)
    out = []
    for k, source in enumerate(right["source"]):
        apart = shares[:, k : k + 1] - shares
        out.append(pd.DataFrame({"lang": right["lang"], "source": source, "item": right["source"], "value": (apart * apart // shares).sum(axis=0)}))
    found = pd.concat(out) if out and len(terms) else pd.DataFrame({c: [] for c in ("lang", "source", "item", "value")})
    return found[found["source"] != found["item"]]


def audit_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Divergence of each (lang, source) from the other sources of its language, and the terms that set it apart.

    Returns (lang, source, part, item, value, rank). In part ``pair`` the item
    is another source and the value the sum of floor((p - q)^2 / q) over all
    frequent terms of the language, p being the shares in the source and q
    those in the other. In part ``term`` the item is one of the ``top_terms``
    terms that the source uses most beyond the language's share q. Null text,
    lang and source count as empty; a source without terms is compared too.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = frequent_terms(docs, least_docs)
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    vocabulary = terms.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_size"))
    sources = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    sources = stored(sources.na.fill(0, ["size", "terms", "lang_size"]).withColumn("sources", F.count(F.lit(1)).over(Window.partitionBy("lang"))), "sources")

    shares = terms.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("size") + F.col("terms")))
    blocks = F.ceil(F.col("terms") * F.col("sources") / _CELLS).cast("int")
    cells = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "term", "source", "p")
    absent = sources.where("terms > 0").select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source", _share(F.lit(0).cast("bigint"), F.col("size") + F.col("terms")).alias("p0"))
    sums = cells.groupBy("lang", "block").cogroup(absent.groupBy("lang", "block")).applyInPandas(_distances, "lang string, source string, item string, value bigint")
    others = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = others.join(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")

    q = _share(F.col("lang_n"), F.col("lang_size") + F.col("terms"))
    above = shares.withColumn("q", q).where("p > q")
    telling = above.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"), F.row_number().over(by_value).alias("rank"))
    top = telling.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    return ranked.unionByName(top.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
