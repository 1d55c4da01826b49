"""Candidate generation: which goods a record's KSIC prefixes allow.

An item is a candidate of a record when a code posted for the item starts
with one of the record's KSIC prefixes. Postings are numbered in code order,
so the codes that start with a prefix are a range of numbers. Each record
looks up the ranges of its prefixes and meets the postings in fixed blocks of
numbers; no row ever holds all items of a prefix, and candidate pairs are not
shuffled.

Records with equal prefix sets (a *signature*) have equal candidates, so
counts are taken once per signature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxomatch.functions import code_prefixes
from taxomatch.operators.catalog import dense_number
from taxomatch.operators.crosswalk import minimal_prefixes
from taxomatch.operators.joins import broadcast_if_bounded, signature_key, spread

# Postings per block. A range that covers a block in part reads it whole.
BLOCK = 64


def code_prefix_table(postings: DataFrame) -> DataFrame:
    """(prefix, ksic5) for every prefix of every distinct posted code."""
    codes = postings.select("ksic5").distinct()
    return codes.select(F.explode(code_prefixes("ksic5")).alias("prefix"), "ksic5")


def record_signatures(records: DataFrame) -> DataFrame:
    """Records with a non-empty prefix set, keyed by their signature.

    Columns: record_id, sig (string key), signature (the array).
    """
    mapped = records.where(F.size("ksic_prefixes") > 0)
    return mapped.select("record_id", signature_key("ksic_prefixes").alias("sig"), F.col("ksic_prefixes").alias("signature"))


def in_code_order(postings: DataFrame) -> DataFrame:
    """Postings with ``pos``, their place in the order of codes and item ids, from 0."""
    placed = postings.select("ksic5", "item_id", F.struct("ksic5", "item_id").alias("_place"))
    return dense_number(placed, "_place", "pos").select("pos", "ksic5", "item_id")


def prefix_ranges(ordered: DataFrame) -> DataFrame:
    """First and last place of the codes that start with a prefix: prefix, first, last."""
    codes = ordered.groupBy("ksic5").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    prefixes = codes.select(F.explode(code_prefixes("ksic5")).alias("prefix"), "first", "last")
    return prefixes.groupBy("prefix").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _matched_blocks(records: DataFrame, postings: DataFrame) -> DataFrame:
    """The candidates of each record, a block of postings at a time: record_id, item_ids.

    An item under several codes counts where the first of them matches, so
    no item comes twice.
    """
    ordered = in_code_order(postings)
    codes = postings.groupBy("item_id").agg(F.collect_set("ksic5").alias("codes"))
    earlier = F.filter("codes", lambda c: c < F.col("ksic5"))
    placed = ordered.join(codes, "item_id").select(F.floor(F.col("pos") / BLOCK).alias("block"), F.struct("pos", "item_id", earlier.alias("earlier")).alias("entry"))
    blocks = placed.groupBy("block").agg(F.collect_list("entry").alias("entries"))
    prefixes = spread(records.where(F.size("ksic_prefixes") > 0), "record_id").select("record_id", minimal_prefixes("ksic_prefixes").alias("prefixes"))
    ranges = prefixes.select("*", F.explode("prefixes").alias("prefix")).join(broadcast_if_bounded(prefix_ranges(ordered)), "prefix")
    wanted = ranges.select("record_id", "prefixes", "first", "last", F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))).alias("block"))

    def matches(entry: Column) -> Column:
        counted = F.exists(entry["earlier"], lambda c: F.exists("prefixes", lambda p: c.startswith(p)))
        return entry["pos"].between(F.col("first"), F.col("last")) & ((F.size(entry["earlier"]) == 0) | ~counted)

    found = F.transform(F.filter("entries", matches), lambda entry: entry["item_id"])
    return wanted.join(broadcast_if_bounded(blocks), "block").select("record_id", found.alias("item_ids"))


def candidate_pairs(records: DataFrame, postings: DataFrame) -> DataFrame:
    """Distinct (record_id, item_id) candidate pairs.

    An item is a candidate when some code posted for it starts with some
    prefix of the record. Records without prefixes or matches have no rows.
    """
    return _matched_blocks(records, postings).select("record_id", F.explode("item_ids").alias("item_id"))


def signature_candidates(signatures: DataFrame, postings: DataFrame) -> DataFrame:
    """Distinct (sig, item_id) for distinct signatures (columns sig, signature)."""
    sets = signatures.select(F.col("sig").alias("record_id"), F.col("signature").alias("ksic_prefixes"))
    return candidate_pairs(sets, postings).withColumnRenamed("record_id", "sig")


def candidate_counts(records: DataFrame, postings: DataFrame) -> DataFrame:
    """Exact number of distinct candidates of every record (0 when none).

    Columns: record_id, n_candidates. Candidates are counted once per distinct
    prefix set, block by block, so only a number per set is kept in memory.
    """
    keyed = records.select("record_id", signature_key("ksic_prefixes").alias("sig"), "ksic_prefixes")
    sets = keyed.select(F.col("sig").alias("record_id"), "ksic_prefixes").dropDuplicates(["record_id"])
    counts = _matched_blocks(sets, postings).groupBy(F.col("record_id").alias("sig")).agg(F.sum(F.size("item_ids")).alias("n"))
    return keyed.join(counts, "sig", "left").select("record_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_candidates"))


def approx_candidate_counts(records: DataFrame, postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct candidates per record with a non-empty prefix set.

    Per signature, a HyperLogLog sketch counts distinct items over the raw
    prefix -> code -> item matches, which skips the exact de-duplication
    shuffle. Columns: record_id, n_est.
    """
    rec = record_signatures(records)
    sigs = rec.select("sig", "signature").distinct()
    sig_prefixes = sigs.select("sig", F.explode("signature").alias("prefix"))
    matches = sig_prefixes.join(broadcast_if_bounded(code_prefix_table(postings)), "prefix").join(broadcast_if_bounded(postings), "ksic5")
    est = matches.groupBy("sig").agg(F.approx_count_distinct("item_id", rsd).alias("n_est"))
    return rec.join(est, "sig", "left").select("record_id", F.coalesce("n_est", F.lit(0)).cast("bigint").alias("n_est"))
