"""Crosswalk rules: IPC prefix -> KSIC prefix set, and mapping records through them.

"Code starts with prefix" is evaluated as an equi-join: every code is
exploded into its prefixes and joined on equality with the rule prefixes.
That plans as a hash join instead of the nested-loop join a ``startswith``
condition would need, and it returns exactly the same pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxomatch.functions import code_prefixes, expand_ksic_cell, pattern_to_prefix
from taxomatch.operators.catalog import dense_number
from taxomatch.operators.joins import broadcast_if_bounded


def prepare_rules(raw_rules: DataFrame) -> DataFrame:
    """Usable crosswalk rules: src_pos, ipc_prefix, ksic_set.

    Rows with a null pattern or cell are dropped, then rows whose prefix is
    ''. Repeated rules stay as separate rows, and empty sets stay.
    """
    rows = raw_rules.where(F.col("ipc_pattern").isNotNull() & F.col("ksic_cell").isNotNull())
    rules = rows.select(
        "src_pos",
        pattern_to_prefix("ipc_pattern").alias("ipc_prefix"),
        expand_ksic_cell("ksic_cell").alias("ksic_set"),
    )
    return rules.where(F.col("ipc_prefix") != "")


def rules_by_prefix(rules: DataFrame) -> DataFrame:
    """One row per distinct prefix: the union of its rules' KSIC sets.

    Columns: ipc_prefix, ksic_set (sorted, distinct), n_rules.
    """
    return rules.groupBy("ipc_prefix").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ksic_set")))).alias("ksic_set"),
        F.count(F.lit(1)).alias("n_rules"),
    )


def record_codes(records: DataFrame) -> DataFrame:
    """One row per (record_id, code) of the records' IPC lists."""
    return records.select("record_id", F.explode("ipc_list").alias("code"))


def match_codes_to_rules(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (record, code, rule) where the code starts with the rule's prefix.

    Columns: record_id, code, rule_pos, ipc_prefix. Repeated rules give
    repeated rows; matching is by characters, case-sensitive, one way.
    """
    codes = record_codes(records).select("record_id", "code", F.explode(code_prefixes("code")).alias("ipc_prefix"))
    rule_side = broadcast_if_bounded(rules.select(F.col("src_pos").alias("rule_pos"), "ipc_prefix"))
    return codes.join(rule_side, "ipc_prefix").select("record_id", "code", "rule_pos", "ipc_prefix")


def with_ksic_prefixes(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``ksic_prefixes``: the sorted union of the KSIC sets of all rules
    matched by any of the record's codes, ``[]`` when nothing matches.

    Every prefix of every code is looked up in a broadcast map of rules, and
    the matches are gathered back per record by an aggregation that runs
    map-side first. When ``records`` is already partitioned by record_id
    (as ``prepare_records`` leaves it), this adds no shuffle at all.
    """
    lookup = broadcast_if_bounded(rules_by_prefix(rules).select(F.col("ipc_prefix").alias("_p"), F.col("ksic_set").alias("_set")))
    cols = records.columns
    all_prefixes = F.array_distinct(F.flatten(F.transform("ipc_list", code_prefixes)))
    exploded = records.select(*cols, F.posexplode_outer(all_prefixes).alias("_at", "_p"))
    # Most prefixes match no rule: one row is enough to keep their record.
    matched = exploded.join(lookup, "_p", "left").where(F.col("_set").isNotNull() | (F.coalesce("_at", F.lit(0)) == 0))
    carried = [F.first(c).alias(c) for c in cols if c != "record_id"]
    union = F.array_sort(F.array_distinct(F.flatten(F.collect_list("_set"))))
    return matched.groupBy("record_id").agg(*carried, union.alias("ksic_prefixes")).select(*cols, "ksic_prefixes")


def minimal_prefixes(c) -> "F.Column":
    """The prefixes of a set that extend no other prefix of the same set.

    Every code reached by a longer prefix is also reached by the shorter one
    it extends, so candidates depend only on these.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(col, lambda p: ~F.exists(col, lambda q: (q != p) & p.startswith(q)))


def order_rules_longest_first(rules: DataFrame) -> DataFrame:
    """Rules listed longest prefix first, equal lengths in sheet order.

    Columns: position (1-based), src_pos, ipc_prefix, ksic_set.
    """
    ordered = rules.withColumn("_order", F.struct(-F.length("ipc_prefix"), "src_pos"))
    numbered = dense_number(ordered, "_order", "_number")
    return numbered.select((F.col("_number") + 1).cast("int").alias("position"), "src_pos", "ipc_prefix", "ksic_set")


def nested_prefixes(rules: DataFrame) -> DataFrame:
    """Pairs of distinct prefixes where the inner one extends the outer one.

    Columns: outer_prefix, inner_prefix, n_outer_rules, n_inner_rules.
    Found by exploding each prefix into its shorter prefixes and joining on
    equality, not by comparing every pair.
    """
    counts = rules.groupBy("ipc_prefix").agg(F.count(F.lit(1)).alias("n_rules"))
    inner = counts.select(
        F.col("ipc_prefix").alias("inner_prefix"),
        F.col("n_rules").alias("n_inner_rules"),
        F.explode(code_prefixes("ipc_prefix")).alias("outer_prefix"),
    ).where(F.col("outer_prefix") != F.col("inner_prefix"))
    outer = counts.select(F.col("ipc_prefix").alias("outer_prefix"), F.col("n_rules").alias("n_outer_rules"))
    return inner.join(outer, "outer_prefix").select("outer_prefix", "inner_prefix", "n_outer_rules", "n_inner_rules")
