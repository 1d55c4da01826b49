"""Build counts, quality reports and coverage reports over the pipeline tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxomatch.functions import clean_text, code_prefixes, normalize_ipc, parse_ipc_list, safe_name, subclass_of, text_key
from taxomatch.functions.ipc import split_ipc_cell
from taxomatch.functions.ksic import expand_ksic_cell, pattern_to_prefix, reversed_range_count, split_cell_tokens
from taxomatch.functions.text import is_missing_code_cell
from taxomatch.operators.candidates import code_prefix_table, record_signatures, signature_candidates
from taxomatch.operators.joins import broadcast_if_bounded
from taxomatch.operators.records import late_rows


def half_up(n: Column, d: Column) -> Column:
    """n / d for whole numbers, rounded once to a whole number, halves away from zero; null when d is 0."""
    n, d = n.cast("decimal(38,0)"), F.nullif(d.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    return F.signum(n).cast("bigint") * F.call_function("div", 2 * F.abs(n) + d, 2 * d)


def percent(n: Column, d: Column) -> Column:
    """100 * n / d rounded half up to one decimal; null when d is 0."""
    return half_up(1000 * n.cast("bigint"), d) / 10


def merge_single_rows(*rows: DataFrame) -> DataFrame:
    """Combine one-row DataFrames with distinct columns into one row.

    The rows are stacked with nulls in the other columns and folded by a
    global ``max``, which avoids a cross join.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    names = [c for r in rows for c in r.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def index_stats(mapped: DataFrame, rules: DataFrame, catalog: DataFrame, items: DataFrame) -> DataFrame:
    """One row: n_records, n_rules, n_unmapped, pct_unmapped, n_pairs, n_items, n_codes."""
    recs = mapped.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.size("ksic_prefixes") == 0).alias("n_unmapped"),
    )
    row = merge_single_rows(
        recs,
        rules.agg(F.count(F.lit(1)).alias("n_rules")),
        catalog.agg(F.count(F.lit(1)).alias("n_pairs"), F.countDistinct("ksic5").alias("n_codes")),
        items.agg(F.count(F.lit(1)).alias("n_items")),
    )
    return row.select(
        "n_records",
        "n_rules",
        "n_unmapped",
        percent(F.col("n_unmapped"), F.col("n_records")).alias("pct_unmapped"),
        "n_pairs",
        "n_items",
        "n_codes",
    )


def records_without_vectors(records: DataFrame, usable: DataFrame) -> DataFrame:
    """Per subclass: n_records and n_without_vector (non-empty title, no vector)."""
    keyed = records.select(subclass_of("ipc_list").alias("subclass"), "title", text_key("title").alias("text_sha256"))
    have = usable.select("text_sha256", F.lit(True).alias("_has"))
    joined = keyed.join(have, "text_sha256", "left")
    missing = (F.col("title") != "") & F.col("_has").isNull()
    return joined.groupBy("subclass").agg(F.count(F.lit(1)).alias("n_records"), F.count_if(missing).alias("n_without_vector"))


def search_diagnostics(mapped: DataFrame, counts: DataFrame) -> DataFrame:
    """Per record: title, n_codes, codes_shown, ksic_prefixes, n_prefixes, n_candidates."""
    shown = F.concat(
        F.array_join(F.slice("ipc_list", 1, 8), ", "),
        F.when(F.size("ipc_list") > 8, F.lit(" ...")).otherwise(F.lit("")),
    )
    joined = mapped.join(counts, "record_id", "left")
    return joined.select(
        "record_id",
        "title",
        F.size("ipc_list").cast("int").alias("n_codes"),
        shown.alias("codes_shown"),
        "ksic_prefixes",
        F.size("ksic_prefixes").cast("int").alias("n_prefixes"),
        F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
    )


# Decade buckets of candidate counts, with their lower bounds.
CANDIDATE_BUCKETS = (("0", 0), ("1-9", 1), ("10-99", 10), ("100-999", 100), ("1000-9999", 1000), ("10000+", 10000))


def candidate_bucket() -> Column:
    """The bucket of ``n_candidates``."""
    return reduce(lambda acc, b: F.when(F.col("n_candidates") >= b[1], F.lit(b[0])).otherwise(acc), CANDIDATE_BUCKETS[1:], F.lit("0"))


def search_recall(exact: DataFrame, approximate: DataFrame, counts: DataFrame) -> DataFrame:
    """Recall of an approximate search per bucket of candidate count; all buckets present.

    A record's recall is the share of its exact goods that the approximate
    search returned at any rank. Columns: bucket, n_records, n_complete (those
    with recall 1) and recall, their mean, null for an empty bucket.
    """
    hit = approximate.select("record_id", "item_id", F.lit(1).alias("_hit"))
    per_record = exact.select("record_id", "item_id").join(hit, ["record_id", "item_id"], "left").groupBy("record_id")
    recall = per_record.agg((F.count("_hit") / F.count(F.lit(1))).alias("recall")).join(counts, "record_id")
    per_bucket = recall.groupBy(candidate_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("recall") == 1).alias("n_complete"), F.avg("recall").alias("recall")
    )
    buckets = counts.sparkSession.createDataFrame([(b,) for b, _ in CANDIDATE_BUCKETS], "bucket string")
    return buckets.join(F.broadcast(per_bucket), "bucket", "left").na.fill(0, ["n_records", "n_complete"])


def vector_coverage(rules: DataFrame, postings: DataFrame, item_vecs: DataFrame) -> DataFrame:
    """Per KSIC prefix of the rules, the goods it reaches and those that lack a vector.

    Columns: prefix, n_items, n_without_vector, pct_without_vector (one
    decimal, null if the prefix reaches nothing).
    """
    prefixes = rules.select(F.explode("ksic_set").alias("prefix")).distinct()
    lacking = postings.join(item_vecs.select("item_id", F.lit(0).alias("_lacks")), "item_id", "left")
    reach = lacking.select(F.explode(code_prefixes("ksic5")).alias("prefix"), "item_id", F.coalesce("_lacks", F.lit(1)).alias("_lacks")).distinct()
    counts = reach.groupBy("prefix").agg(F.count(F.lit(1)).alias("n_items"), F.sum("_lacks").alias("n_without_vector"))
    out = prefixes.join(broadcast_if_bounded(counts), "prefix", "left").na.fill(0, ["n_items", "n_without_vector"])
    # Tenths of a percent in whole numbers, so that the quotient is rounded once.
    tenths = F.expr("(2000 * n_without_vector + n_items) div nullif(2 * n_items, 0)")
    return out.select("prefix", "n_items", "n_without_vector", (tenths / 10).alias("pct_without_vector"))


def candidate_histogram(counts: DataFrame) -> DataFrame:
    """Records and pairs per bucket of candidate count; all buckets present."""
    n = F.col("n_candidates")
    per_bucket = counts.groupBy(candidate_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("n_records"), F.sum(n).alias("n_pairs"))
    spark = counts.sparkSession
    buckets = spark.createDataFrame([(b,) for b, _ in CANDIDATE_BUCKETS], "bucket string")
    out = buckets.join(F.broadcast(per_bucket), "bucket", "left")
    return out.select(
        "bucket",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
    )


def signature_sizes(mapped: DataFrame, postings: DataFrame) -> DataFrame:
    """Per distinct non-empty prefix set: n_records, n_candidates, n_pairs."""
    rec = record_signatures(mapped)
    per_sig = rec.groupBy("sig").agg(F.first("signature").alias("signature"), F.count(F.lit(1)).alias("n_records"))
    cands = signature_candidates(per_sig.select("sig", "signature"), postings)
    n_cand = cands.groupBy("sig").agg(F.count(F.lit(1)).alias("n_candidates"))
    out = per_sig.join(n_cand, "sig", "left").withColumn("n_candidates", F.coalesce("n_candidates", F.lit(0)).cast("bigint"))
    return out.select("signature", "n_records", "n_candidates", (F.col("n_records") * F.col("n_candidates")).alias("n_pairs"))


def explain_matches(top: DataFrame, mapped: DataFrame, postings: DataFrame) -> DataFrame:
    """Per result row: the posted codes and record prefixes that made it a candidate."""
    posted = top.select("record_id", "rank", "item_id").join(broadcast_if_bounded(postings), "item_id")
    code_side = posted.select("record_id", "rank", "item_id", "ksic5", F.explode(code_prefixes("ksic5")).alias("prefix"))
    prefix_side = mapped.select("record_id", F.explode("ksic_prefixes").alias("prefix"))
    via = code_side.join(prefix_side, ["record_id", "prefix"])
    return via.groupBy("record_id", "rank", "item_id").agg(
        F.array_sort(F.collect_set("ksic5")).alias("via_codes"),
        F.array_sort(F.collect_set("prefix")).alias("via_prefixes"),
    )


def item_frequency(top: DataFrame) -> DataFrame:
    """Per item in the results: n_records, n_rank1, mean_similarity (6 places)."""
    # Similarities have six decimals, so they sum up exactly as whole millionths.
    millionths = F.sum(F.round(F.col("similarity") * 1_000_000).cast("bigint"))
    mean = half_up(millionths, F.count("similarity")) / 1_000_000
    return top.groupBy("item_id", "item_text").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("rank") == 1).alias("n_rank1"),
        mean.alias("mean_similarity"),
    )


def group_goods_profile(top: DataFrame, groups: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """Per group (column ``grp``), the ``n`` items most often in its records' results.

    ``groups`` maps each record_id to one grp, and ``top`` lists an item once
    per record, so counting rows counts records and a task keeps one number
    per group and item. Columns: grp, rank, item_id, item_text, n_records. The
    per-group limit runs map-side first, so a dominant group reaches the final
    ranking as few rows.
    """
    counts = top.select("record_id", "item_id").join(groups, "record_id").groupBy("grp", "item_id").agg(F.count(F.lit(1)).alias("n_records"))
    w = Window.partitionBy("grp").orderBy(F.col("n_records").desc(), F.col("item_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.join(broadcast_if_bounded(items), "item_id").select("grp", F.col("rank").cast("int").alias("rank"), "item_id", "item_text", "n_records")


def ipc_tokens(export: DataFrame) -> DataFrame:
    """src_pos, token and code of every token of a non-missing IPC cell."""
    rows = export.where(~is_missing_code_cell("ipc_raw"))
    tokens = rows.select("src_pos", F.explode(split_ipc_cell("ipc_raw")).alias("token"))
    return tokens.select("src_pos", "token", normalize_ipc("token").alias("code"))


def ipc_parse_failures(export: DataFrame) -> DataFrame:
    """Failing tokens with total occurrences and the number of rows holding them."""
    failed = ipc_tokens(export).where(F.col("code").isNull())
    per_row = failed.groupBy("token", "src_pos").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("token").agg(F.sum("n").alias("n_occurrences"), F.count(F.lit(1)).alias("n_rows"))


def rule_cell_anomalies(raw_rules: DataFrame) -> DataFrame:
    """One row per (rule row, issue): null_cell, empty_prefix, empty_set,
    reversed_range, literal_token."""
    both = F.col("ipc_pattern").isNotNull() & F.col("ksic_cell").isNotNull()
    ksic_set = expand_ksic_cell("ksic_cell")
    literal = F.exists(ksic_set, lambda t: ~t.rlike("^[0-9]+$"))
    issues = F.array(
        F.when(~both, F.lit("null_cell")),
        F.when(both & (pattern_to_prefix("ipc_pattern") == ""), F.lit("empty_prefix")),
        F.when(both & (F.size(ksic_set) == 0), F.lit("empty_set")),
        F.when(both & (reversed_range_count("ksic_cell") > 0), F.lit("reversed_range")),
        F.when(both & literal, F.lit("literal_token")),
    )
    flagged = raw_rules.select("src_pos", "ipc_pattern", "ksic_cell", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    return flagged


def catalog_quality(raw_catalog: DataFrame, catalog: DataFrame, postings: DataFrame) -> DataFrame:
    """One row of catalog defects and structure counts."""
    raw = raw_catalog.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ksic_code").isNull()).alias("n_null_code"),
        F.count_if(F.col("item_raw").isNull()).alias("n_null_text"),
        F.count_if(F.col("item_raw").isNotNull() & (clean_text("item_raw") == "")).alias("n_empty_text"),
    )
    kept = catalog.agg(
        F.count(F.lit(1)).alias("n_kept"),
        (F.count(F.lit(1)) - F.countDistinct("ksic5", "item_text")).alias("n_repeat_pairs"),
    )
    per_item = postings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    multi = per_item.agg(F.count_if(F.col("n") >= 2).alias("n_multi_code_items"))
    odd = catalog.where(F.length("ksic5") != 5).agg(F.countDistinct("ksic5").alias("n_odd_codes"))
    return merge_single_rows(raw, kept, multi, odd).select(
        *[F.col(c).cast("bigint") for c in ("n_rows", "n_null_code", "n_null_text", "n_empty_text", "n_kept", "n_repeat_pairs", "n_multi_code_items", "n_odd_codes")]
    )


def out_of_order_ids(rows: DataFrame) -> DataFrame:
    """record_id and arrived_out_of_order for (record_id, src_pos, received_at) rows.

    An id's rows arrived out of order exactly when two neighbours in
    src_pos order are inverted. Rows are range-partitioned on
    (record_id, src_pos), so one id with very many rows spreads over several
    tasks; neighbours are compared inside each range, and the first and
    last row of every range of an id are compared across ranges afterwards
    (an id has at most one such entry per range).
    """
    n_parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n_parts, "record_id", "src_pos").withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy("_part", "record_id").orderBy("src_pos")
    inner = ranged.withColumn("_inv", F.coalesce(F.lag("received_at").over(w) > F.col("received_at"), F.lit(False)))
    pieces = inner.groupBy("_part", "record_id").agg(
        F.min(F.struct("src_pos", "received_at")).alias("_first"),
        F.max(F.struct("src_pos", "received_at")).alias("_last"),
        F.max("_inv").alias("_inv"),
    )
    per_id = pieces.groupBy("record_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_first.src_pos").alias("p"), F.col("_first.received_at").alias("f"), F.col("_last.received_at").alias("l")))).alias("_runs"),
        F.max("_inv").alias("_inv"),
    )
    across = F.exists(
        F.sequence(F.lit(1), F.greatest(F.size("_runs") - 1, F.lit(1))),
        lambda i: (F.size("_runs") > 1) & (F.element_at("_runs", i)["l"] > F.element_at("_runs", i + 1)["f"]),
    )
    return per_id.select("record_id", (F.col("_inv") | across).alias("arrived_out_of_order"))


def duplicate_ids(export: DataFrame) -> DataFrame:
    """Ids with two or more export rows: n_rows, n_versions, first and last
    src_pos, and whether an earlier row arrived after a later one.

    Counts are aggregations that combine map-side; the arrival check is
    ``out_of_order_ids``, which splits an id with very many rows.
    """
    rows = export.where(F.col("record_id").isNotNull() & (F.col("record_id") != ""))
    rows = rows.select(
        "record_id", "src_pos", "received_at", clean_text("title_raw").alias("title"), parse_ipc_list("ipc_raw").alias("ipc_list")
    )
    grouped = rows.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("title", "ipc_list").alias("n_versions"),
        F.min("src_pos").alias("first_src_pos"),
        F.max("src_pos").alias("last_src_pos"),
    ).where(F.col("n_rows") >= 2)
    repeated = rows.select("record_id", "src_pos", "received_at").join(grouped.select("record_id"), "record_id", "left_semi")
    return grouped.join(out_of_order_ids(repeated), "record_id")


def safe_name_collisions(records: DataFrame) -> DataFrame:
    """Safe file names shared by several record ids: safe_name, n_ids, record_ids."""
    named = records.select("record_id", safe_name("record_id").alias("safe_name"))
    grouped = named.groupBy("safe_name").agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("record_id")).alias("record_ids"))
    return grouped.where(F.col("n_ids") >= 2)


def export_file_quality(export: DataFrame) -> DataFrame:
    """Per export file: row count, defects and first and last arrival."""
    valid_id = F.col("record_id").isNotNull() & (F.col("record_id") != "")
    firsts = export.where(valid_id).groupBy("record_id").agg(F.min("src_pos").alias("_first"))
    bad = ipc_tokens(export).where(F.col("code").isNull()).groupBy("src_pos").agg(F.count(F.lit(1)).alias("_bad"))
    late = late_rows(export).select("src_pos", "is_late")
    rows = export.select("export_file", "src_pos", "record_id", "received_at", F.size(parse_ipc_list("ipc_raw")).alias("_n_codes"))
    rows = rows.join(firsts, "record_id", "left").join(bad, "src_pos", "left").join(late, "src_pos")
    return rows.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~valid_id).alias("n_empty_id"),
        F.count_if(valid_id & (F.col("src_pos") > F.col("_first"))).alias("n_repeat_id"),
        F.count_if(F.col("_n_codes") == 0).alias("n_no_codes"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("n_bad_tokens"),
        F.count_if(F.col("is_late")).alias("n_late"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def unmapped_by_subclass(mapped: DataFrame) -> DataFrame:
    """Per subclass: n_records, n_unmapped, pct_unmapped."""
    grouped = mapped.groupBy(subclass_of("ipc_list").alias("subclass")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.size("ksic_prefixes") == 0).alias("n_unmapped"),
    )
    return grouped.withColumn("pct_unmapped", percent(F.col("n_unmapped"), F.col("n_records")))


def rule_usage(rules: DataFrame, matches: DataFrame) -> DataFrame:
    """Per prepared rule: distinct records and codes it matches (0 when none)."""
    per_rule = matches.groupBy("rule_pos").agg(
        F.countDistinct("record_id").alias("n_records"),
        F.countDistinct("code").alias("n_codes"),
    )
    out = rules.select("src_pos", "ipc_prefix").join(per_rule.withColumnRenamed("rule_pos", "src_pos"), "src_pos", "left")
    return out.select(
        "src_pos",
        "ipc_prefix",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_codes", F.lit(0)).cast("bigint").alias("n_codes"),
    )


def unmatched_codes(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Standard codes no rule prefix covers: code, n_records."""
    codes = records.select("record_id", F.explode("ipc_list").alias("code"))
    distinct_codes = codes.select("code").distinct()
    prefixes = broadcast_if_bounded(rules.select(F.col("ipc_prefix").alias("_p")).distinct())
    covered = distinct_codes.select("code", F.explode(code_prefixes("code")).alias("_p")).join(prefixes, "_p").select("code").distinct()
    uncovered = codes.join(covered, "code", "left_anti")
    return uncovered.groupBy("code").agg(F.count(F.lit(1)).alias("n_records"))


def prefix_reach(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Per KSIC prefix of the rules: n_rules, n_codes and n_items it reaches."""
    prefixes = rules.select(F.explode("ksic_set").alias("prefix")).groupBy("prefix").agg(F.count(F.lit(1)).alias("n_rules"))
    reach = prefixes.select("prefix").join(broadcast_if_bounded(code_prefix_table(postings)), "prefix")
    reach = reach.join(broadcast_if_bounded(postings), "ksic5")
    counts = reach.groupBy("prefix").agg(F.countDistinct("ksic5").alias("n_codes"), F.countDistinct("item_id").alias("n_items"))
    out = prefixes.join(counts, "prefix", "left")
    return out.select(
        "prefix",
        "n_rules",
        F.coalesce("n_codes", F.lit(0)).cast("bigint").alias("n_codes"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
    )


def unreachable_items(index: DataFrame, mapped: DataFrame, postings: DataFrame) -> DataFrame:
    """Items no record can reach: item_id, item_text, codes.

    Reachability only depends on the distinct prefixes in use, so no
    candidate pair is built.
    """
    used = mapped.select(F.explode("ksic_prefixes").alias("prefix")).distinct()
    reached_codes = used.join(broadcast_if_bounded(code_prefix_table(postings)), "prefix").select("ksic5").distinct()
    reached = postings.join(reached_codes, "ksic5").select("item_id").distinct()
    return index.join(reached, "item_id", "left_anti").select("item_id", "item_text", "codes")
