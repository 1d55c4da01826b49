"""Toxicity scores from weak supervision.

Lexicons, a pattern and word stems found in labelled documents vote on a
sample of documents. A generative label model estimates how often each voter
speaks up for toxic and for clean documents and how voters depend on each
other, and a linear classifier is trained on its posterior labels.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that label model and classifier are fitted on, at most. Stems are counted over all.
TRAINING_ROWS = 20_000
#: Most labels that are sent to every task.
BROADCAST_LABELS = 2_000_000
#: The most telling stems have a weight each; further ones share one with others of their voter.
OWN_WEIGHTS = 1_000
STEM_LENGTHS = range(4, 9)
#: Letters of scripts without spaces between words. There, any two letters in a row count like a stem.
UNSPACED = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]"
#: A stem is taken if it marks toxic documents this often more, at this log-likelihood ratio (p below 0.000001).
LIFT, EVIDENCE = 10, 25.0
STEM_VOTERS = 4

LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons stupid imbecile dumb dumbass retard clown fool",
    "contempt": "loser losers worthless pathetic disgusting scum trash garbage filth vermin pig",
    "profanity": "fuck fucking shit bullshit bitch bastard asshole cunt whore slut",
    "german": "idiot dumm dummkopf arschloch scheisse scheiße hurensohn abschaum wertlos erbärmlich fotze",
    "french": "idiot imbécile crétin connard connasse salaud pute merde ordure minable",
    "spanish": "idiota imbécil estúpido estúpida pendejo puta mierda cabrón basura asqueroso",
}
_LETTERS = re.compile(r"[^\W\d_]+")
_UNSPACED = re.compile(UNSPACED)
_SPELLED = re.compile(r"(?<!\w)(?:\w[ .*_-]){3,}\w(?!\w)")


def held_out(doc_id: Column) -> Column:
    """Rows that are kept for measuring: nothing is learned from their labels."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


@dataclass
class Features:
    """Words and stems looked up in a text. ``voter`` tells whose vote each one is."""

    words: dict[str, int]
    stems: dict[str, int]
    voter: np.ndarray

    def __post_init__(self):
        self.lengths = {len(s) for s in self.stems if s[-1] != "." and len(s) >= min(STEM_LENGTHS)}

    def of(self, text: str | None) -> list[int]:
        """Features of a text; the last one stands for a lexicon word spelled out letter by letter."""
        text = (text or "").lower()
        words = set(_LETTERS.findall(text))
        hits = [self.words[w] for w in words & self.words.keys()]
        signs = {w + "." for w in words if len(w) < min(STEM_LENGTHS)}
        for n in self.lengths:
            signs |= {w[:n] for w in words}
        if _UNSPACED.search(text):
            signs |= {w[i : i + 2] for w in words if _UNSPACED.search(w) for i in range(len(w) - 1)}
        hits += {self.stems[s] for s in signs & self.stems.keys()}
        if any("".join(_LETTERS.findall(m)) in self.words for m in _SPELLED.findall(text)):
            hits.append(len(self.voter) - 1)
        return hits


def _features(stems: list[str]) -> Features:
    words: dict[str, int] = {}
    voter = []
    for k, lexicon in enumerate(LEXICONS.values()):
        for word in lexicon.split():
            if word not in words:
                words[word] = len(voter)
                voter.append(k)
    places = {s: len(voter) + (i if i < OWN_WEIGHTS else OWN_WEIGHTS + i % STEM_VOTERS) for i, s in enumerate(stems)}
    voter += [len(LEXICONS) + i % STEM_VOTERS for i in range(min(len(stems), OWN_WEIGHTS + STEM_VOTERS))]
    return Features(words, places, np.array(voter + [len(LEXICONS) + STEM_VOTERS]))


def telling_stems(labelled: DataFrame) -> list[str]:
    """Word beginnings that mark toxic documents in ``labelled`` (text, toxic), the most telling first, none the beginning of another.

    Words shorter than a stem count whole and end in a full stop here.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))

    def beginnings(n: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) >= n), lambda w: F.substring(w, 1, n))

    short = F.transform(F.filter(words, lambda w: F.length(w) < min(STEM_LENGTHS)), lambda w: F.concat(w, F.lit(".")))
    unspaced = F.filter(words, lambda w: w.rlike(UNSPACED) & (F.length(w) > 1))
    pairs = F.flatten(F.transform(unspaced, lambda w: F.transform(F.sequence(F.lit(1), F.length(w) - 1), lambda i: F.substring(w, i, F.lit(2)))))
    starts = F.array_distinct(F.flatten(F.array(short, pairs, *[beginnings(n) for n in STEM_LENGTHS])))
    stems = labelled.select("toxic", F.explode(starts).alias("stem"))
    often = stems.groupBy("stem").agg(F.count_if(F.col("toxic") == 1).alias("n1"), F.count_if(F.col("toxic") == 0).alias("n0")).where("n1 >= 4")
    counts = labelled.groupBy("toxic").count().collect()
    total = {t: c for t, c in counts}
    t1, t0 = float(total.get(1, 0)), float(total.get(0, 0))
    if not t1 or not t0:
        return []
    n1, n0 = F.col("n1"), F.col("n0")
    rate = (n1 + n0) / (t1 + t0)

    def part(n: Column, expected: Column) -> Column:
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    evidence = 2 * (part(n1, rate * t1) + part(n0, rate * t0))
    found = often.where(n1 / t1 >= LIFT * (n0 + 0.5) / t0).select("stem", evidence.alias("evidence"))
    rows = found.where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "stem").collect()
    known = {r["stem"] for r in rows}
    return [s for s in (r["stem"] for r in rows) if not any(s[:n] in known for n in range(min(STEM_LENGTHS), len(s)))]


def label_model(votes: np.ndarray, annotated: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of toxicity for each row of ``votes`` (1 or 0 for each voter).

    The annotation counts as one more voter whose accuracy is estimated with
    the others by expectation maximisation. Voters that still agree within a
    class depend on each other and share their weight.
    """
    votes = np.column_stack([votes, annotated]).astype(float)
    posterior = np.clip(annotated.astype(float), 0.02, 0.98)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        speaks, prior = [], []
        for p in (posterior, 1 - posterior):
            speaks.append((p @ votes + 0.1) / (p.sum() + 1))
            prior.append((p.sum() + 1) / (len(votes) + 2))
        rest = votes - posterior[:, None] * speaks[0] - (1 - posterior)[:, None] * speaks[1]
        scale = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        dependence = np.clip((rest.T @ rest) / len(votes) / np.outer(scale, scale), 0, 1)
        weight = 1 / dependence.sum(axis=1).clip(1)
        odds = np.log(prior[0] / prior[1]) + votes @ (weight * np.log(speaks[0] / speaks[1])) + (1 - votes) @ (weight * np.log((1 - speaks[0]) / (1 - speaks[1])))
        posterior = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return posterior


def linear_classifier(x: np.ndarray, y: np.ndarray, ridge: float = 0.02) -> np.ndarray:
    """Weights of a logistic regression of soft labels; the last one is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step.clip(-2, 2)
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Features, np.ndarray]:
    """Features and weights, learned from labelled documents that are not held out."""
    toxic = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~held_out(F.col("doc_id")))
    texts = docs.select("doc_id", "text").where("text is not null")
    labelled = texts.join(F.broadcast(toxic) if toxic.count() <= BROADCAST_LABELS else toxic, "doc_id").select("text", "toxic")
    chosen = toxic.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    features = _features(telling_stems(labelled))
    n = len(features.voter)

    def look(batches):
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "hits": [features.of(t) for t in batch["text"]]})

    rows = sample.mapInPandas(look, "toxic int, hits array<int>").limit(2 * TRAINING_ROWS).toPandas()
    x = np.zeros((len(rows), n), np.float32)
    for i, hits in enumerate(rows["hits"]):
        x[i, hits] = 1
    votes = np.stack([x[:, features.voter == k].any(axis=1) for k in range(features.voter.max() + 1)], axis=1)
    y = label_model(votes, rows["toxic"].to_numpy()) if len(rows) else np.zeros(0)
    # One row with each feature and as many without any say what holds before a label is seen.
    return features, linear_classifier(np.vstack([x, np.eye(n), np.zeros((n, n))]), np.concatenate([y, np.full(n, 0.95), np.full(n, 0.02)]))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a text is toxic.

    Only the text enters a score. Null and empty texts get the score of a text
    without any sign of toxicity. Without labels the lexicons alone decide.
    """
    features, weights = fit(docs, labels)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + np.exp(-float(np.clip(weights[-1] + weights[features.of(t)].sum(), -30, 30)))) for t in text], dtype=float)

    return docs.withColumn("score", score("text"))
