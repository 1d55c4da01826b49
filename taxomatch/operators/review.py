"""Reports for maintainers: what each rule contributes, which rules are missing, what shorter vectors change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxomatch.functions import code_prefixes
from taxomatch.operators.crosswalk import match_codes_to_rules, record_codes
from taxomatch.operators.joins import broadcast_if_bounded

# First characters of padded codes. As a prefix set they reach the whole catalog.
EVERY_CODE = ("-", *"0123456789")

# Lengths of the KSIC prefixes that are proposed for new rules.
PROPOSED_LENGTHS = (2, 3, 4, 5)


def rule_contribution(top: DataFrame, records: DataFrame, rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Per rule, the result rows it allows and those that no other rule allows.

    A rule allows a row of ``top`` when one of the record's codes starts with
    its IPC prefix and a code of the good with one of its KSIC prefixes.
    Columns: src_pos, ipc_prefix, n_results, n_records, n_only. Rows are
    counted per record first, so a rule that matches most records sends few
    rows to its last count.
    """
    matched = match_codes_to_rules(records, rules).select("record_id", "rule_pos").distinct()
    prefixes = rules.select(F.col("src_pos").alias("rule_pos"), F.explode("ksic_set").alias("prefix"))
    posted = postings.select("item_id", F.explode(code_prefixes("ksic5")).alias("prefix")).distinct()
    reach = prefixes.join(posted, "prefix").select("rule_pos", "item_id").distinct()
    allowed = top.select("record_id", "item_id").join(matched, "record_id").join(broadcast_if_bounded(reach), ["rule_pos", "item_id"])
    alone = F.count(F.lit(1)).over(Window.partitionBy("record_id", "item_id")) == 1
    per_record = allowed.withColumn("_alone", alone).groupBy("record_id", "rule_pos").agg(F.count(F.lit(1)).alias("n"), F.count_if("_alone").alias("n_only"))
    per_rule = per_record.groupBy(F.col("rule_pos").alias("src_pos")).agg(
        F.sum("n").alias("n_results"), F.count(F.lit(1)).alias("n_records"), F.sum("n_only").alias("n_only")
    )
    counts = ["n_results", "n_records", "n_only"]
    return rules.select("src_pos", "ipc_prefix").join(per_rule, "src_pos", "left").na.fill(0, counts).select("src_pos", "ipc_prefix", *counts)


def list_overlap(full: DataFrame, other: DataFrame) -> DataFrame:
    """How far the lists of ``other`` agree with those of ``full``, in one row.

    Columns: n_records with a list in ``full``, mean_overlap (the mean share
    of a list's goods that the other list holds too) and n_same_first.
    """
    found = other.select("record_id", "item_id", F.col("rank").alias("_rank"))
    same_first = F.coalesce((F.col("rank") == 1) & (F.col("_rank") == 1), F.lit(False))
    per_record = full.join(found, ["record_id", "item_id"], "left").groupBy("record_id").agg(
        (F.count("_rank") / F.count(F.lit(1))).alias("share"), F.max(same_first).alias("same")
    )
    return per_record.agg(F.count(F.lit(1)).alias("n_records"), F.avg("share").alias("mean_overlap"), F.count_if("same").alias("n_same_first"))


def uncovered_subclasses(records: DataFrame, uncovered: DataFrame) -> DataFrame:
    """The subclasses of each record's codes that no rule covers (``uncovered``: code): record_id, subclass."""
    codes = record_codes(records).join(broadcast_if_bounded(uncovered.select("code")), "code", "left_semi")
    return codes.select("record_id", F.substring("code", 1, 4).alias("subclass")).distinct()


def rule_proposals(subclasses: DataFrame, nearest: DataFrame, postings: DataFrame) -> DataFrame:
    """KSIC prefixes that the goods nearest to a subclass's records suggest.

    ``nearest`` holds each record's most similar goods of the whole catalog.
    A record supports a prefix if a code of one of them starts with it.
    Columns: subclass, prefix, n_records and share, of the subclass's records
    that have nearest goods.
    """
    codes = nearest.select("record_id", "item_id").join(broadcast_if_bounded(postings), "item_id")
    each = F.array(*[F.substring("ksic5", 1, n) for n in PROPOSED_LENGTHS])
    support = codes.select("record_id", F.explode(each).alias("prefix")).distinct()
    judged = subclasses.join(nearest.select("record_id").distinct(), "record_id", "left_semi")
    totals = judged.groupBy("subclass").agg(F.count(F.lit(1)).alias("_total"))
    counts = judged.join(support, "record_id").groupBy("subclass", "prefix").agg(F.count(F.lit(1)).alias("n_records"))
    return counts.join(broadcast_if_bounded(totals), "subclass").select("subclass", "prefix", "n_records", (F.col("n_records") / F.col("_total")).alias("share"))
