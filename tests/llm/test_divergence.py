"""Source divergence equals a plain count of all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from taxomatch.llm import divergence


def expected(rows, top):
    """The definition, term by term."""
    docs = [tuple(x or "" for x in r) for r in rows]
    tokens = [(lang, source, [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]) for lang, source, text in docs]
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in tokens:
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang, source in counts:
        kept = [t for t, d in held[lang].items() if d >= 3]
        others = [s for g, s in counts if g == lang]
        total = {t: sum(counts[lang, s][t] for s in others) for t in kept}

        def share(c):
            size = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // size for t in kept}

        p = share(counts[lang, source])
        pairs = []
        for other in others:
            if other != source:
                q = share(counts[lang, other])
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other))
        q = share(total)
        terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)]
    return sorted(out)


def test_equals_a_plain_count(spark):
    rng = random.Random(11)
    stems = ["a", "É", "ab", "Ünïcödé", "extraordinar", "internationalization", "データ処理の方法", "x" * 40, "x" * 41, "ſ", "İ"]
    words = [s + e for s in stems for e in ("", "y", "ily", "Z", "🙂")]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "ß", None]), rng.choice([" ", "-", "1_"]).join(rng.choices(words, k=rng.randrange(12)))) for _ in range(150)]
    rows += [("en", "empty", None), ("en", "empty", "12 34"), ("fr", "one", "un deux"), ("fr", "two", ""), ("it", "alone", "uno uno uno")] + [rows[0]] * 3
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, term int, doc int")
    got = divergence.audit_sources(docs, top_terms=5).collect()
    assert sorted(map(tuple, got)) == expected(rows, 5)


def test_prefixes_of_rare_terms_are_dropped_early(spark):
    docs = spark.createDataFrame([("en", "s", f"commonbeginning{'x' * i} rareword{c}{'y' * 30}") for i, c in enumerate("abc")] + [("en", "s", "commonbeginning")] * 3, "lang string, source string, text string")
    assert [tuple(r) for r in divergence.frequent_terms(docs).collect()] == [("en", "s", "commonbeginning", 4, 4)]


def test_a_long_term_is_counted_before_it_leaves_the_task():
    docs = pa.RecordBatch.from_pydict({"doc": list(range(50)), "lang": ["en"] * 50, "source": ["s"] * 50, "text": ["extraordinarily"] * 50})
    assert sum(found.num_rows for found in divergence._first_level(iter([docs]), 8)) == 2


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_beyond_a_long(spark):
    row = spark.range(1).select(divergence._share(divergence.F.lit(10**13), divergence.F.lit(3 * 10**13)).alias("p")).first()
    assert row["p"] == 1 + 10**9 * (10**13 + 1) // (3 * 10**13)
