"""Named jobs: each takes a SparkSession and a folder of input tables and
returns the result DataFrame, built lazily from the shared ``Matching`` plan.

The folder holds one Parquet dataset per input table: patent_export,
ipc_ksic_rules, ksic_goods, vector_store, store_commits, search_requests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxomatch.functions import (
    clean_text,
    code_prefixes,
    expand_ksic_cell,
    normalize_ipc,
    pad_code,
    parse_ipc_list,
    pattern_to_prefix,
    safe_name,
    strip_ws,
    subclass_of,
    text_key,
)
from taxomatch.functions.ipc import split_ipc_cell
from taxomatch.functions.ksic import reversed_range_count, split_cell_tokens
from taxomatch.operators import candidates as cand
from taxomatch.operators import catalog as cat
from taxomatch.operators import embedding as emb
from taxomatch.operators import crosswalk as cw
from taxomatch.operators import history
from taxomatch.operators import records as rec
from taxomatch.operators import reports, review
from taxomatch.operators import scoring as sc
from taxomatch.operators import search as srch
from taxomatch.operators import vectors as vec
from taxomatch.operators.joins import broadcast_if_bounded
from taxomatch.plans.matching import Matching, shared_matching
from taxomatch.sources import results_csv
from taxomatch.sources.storage import new_output_dir, shared_dir

# Cleaning -----------------------------------------------------------------


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row's title, cleaned: src_pos, title."""
    export = shared_matching(spark, data_dir).export
    return export.select("src_pos", clean_text("title_raw").alias("title"))


def clean_item_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row's designated good, cleaned: src_pos, item_text."""
    goods = shared_matching(spark, data_dir).raw_catalog
    return goods.select("src_pos", clean_text("item_raw").alias("item_text"))


def normalize_ipc_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comma-separated IPC token with its standard form or null.

    Columns: src_pos, pos (1-based), token (as split), code.
    """
    export = shared_matching(spark, data_dir).export.where(F.col("ipc_raw").isNotNull())
    tokens = export.select("src_pos", F.posexplode(F.split("ipc_raw", ",", -1)).alias("p", "token"))
    return tokens.select("src_pos", (F.col("p") + 1).cast("int").alias("pos"), "token", normalize_ipc("token").alias("code"))


def parse_ipc_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row's ordered, distinct standard codes: src_pos, ipc_list."""
    export = shared_matching(spark, data_dir).export
    return export.select("src_pos", parse_ipc_list("ipc_raw").alias("ipc_list"))


def rule_patterns_to_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crosswalk pattern as a literal prefix: src_pos, ipc_prefix."""
    rules = shared_matching(spark, data_dir).raw_rules
    return rules.select("src_pos", pattern_to_prefix("ipc_pattern").alias("ipc_prefix"))


def expand_ksic_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crosswalk KSIC cell expanded to its prefix set: src_pos, ksic_set."""
    rules = shared_matching(spark, data_dir).raw_rules
    return rules.select("src_pos", expand_ksic_cell("ksic_cell").alias("ksic_set"))


def pad_ksic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null catalog code as a zero-padded string: src_pos, ksic5."""
    goods = shared_matching(spark, data_dir).raw_catalog.where(F.col("ksic_code").isNotNull())
    return goods.select("src_pos", pad_code("ksic_code").alias("ksic5"))


def prepare_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean record per patent number: record_id, src_pos, title, ipc_list."""
    return shared_matching(spark, data_dir).records


def dedup_records_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole first export row of every patent number, unchanged."""
    return rec.keep_first_rows(shared_matching(spark, data_dir).export)


def prepare_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable crosswalk rules: src_pos, ipc_prefix, ksic_set."""
    return shared_matching(spark, data_dir).rules


def prepare_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable catalog rows: src_pos, ksic5, item_text."""
    return shared_matching(spark, data_dir).catalog


# Crosswalk and catalog ------------------------------------------------------


def prefix_join_codes_to_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (record, code, rule) where the code starts with the rule prefix."""
    m = shared_matching(spark, data_dir)
    return cw.match_codes_to_rules(m.records, m.rules)


def map_records_to_ksic_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's KSIC prefixes: record_id, ksic_prefixes."""
    return shared_matching(spark, data_dir).mapped.select("record_id", "ksic_prefixes")


def build_item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct goods with dense ids in first-seen order: item_id, item_text."""
    return shared_matching(spark, data_dir).items


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inverted index: ksic5, item_id."""
    return shared_matching(spark, data_dir).postings


def distinct_catalog_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct catalog codes with item counts: pos, ksic5, n_items."""
    return cat.distinct_codes(shared_matching(spark, data_dir).postings)


def generate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's candidate goods: record_id, item_id."""
    return shared_matching(spark, data_dir).candidates


def order_rules_longest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules longest prefix first: position, src_pos, ipc_prefix, ksic_set."""
    return cw.order_rules_longest_first(shared_matching(spark, data_dir).rules)


def nested_rule_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix pairs where the inner prefix extends the outer one."""
    return cw.nested_prefixes(shared_matching(spark, data_dir).rules)


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build counts in one row."""
    m = shared_matching(spark, data_dir)
    return reports.index_stats(m.mapped, m.rules, m.catalog, m.items)


# Vectors ------------------------------------------------------------------


def resolve_vector_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable vector per text key: text_sha256, embedding, chunk_id."""
    return shared_matching(spark, data_dir).usable


def vector_store_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows that must never be used, with the reason."""
    m = shared_matching(spark, data_dir)
    return vec.invalid_store_rows(m.store, m.commits)


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable vectors scaled to unit length: text_sha256, unit."""
    return shared_matching(spark, data_dir).units


def stale_model_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts whose committed vectors all come from other models or sizes."""
    m = shared_matching(spark, data_dir)
    return vec.stale_vectors(m.store, m.commits, m.model, m.dim)


def embedding_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct texts still lacking a usable vector: text_sha256, text, source."""
    m = shared_matching(spark, data_dir)
    return vec.embedding_misses(m.records, m.items, m.usable)


def assemble_index_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit vectors of records and items: owner, owner_id, unit."""
    m = shared_matching(spark, data_dir)
    return vec.index_vectors(m.records, m.items, m.units, m.dim)


def records_without_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IPC subclass: records, and records whose title lacks a vector."""
    m = shared_matching(spark, data_dir)
    return reports.records_without_vectors(m.records, m.usable)


# Scoring and search ---------------------------------------------------------


def score_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored candidate pair: record_id, item_id, similarity."""
    return shared_matching(spark, data_dir).scored


def search_all_records_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's ten most similar allowed goods."""
    return shared_matching(spark, data_dir).top10


def approx_top10_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-10 search with candidate pools picked on 8-bit vectors."""
    return shared_matching(spark, data_dir).top(approx=True)


def search_one_record(spark: SparkSession, data_dir: str, record_id: str | None = None, k: int = 10) -> DataFrame:
    """Top-k goods of one record; without ``record_id``, of the first record
    in source order."""
    m = shared_matching(spark, data_dir)
    if record_id is None:
        record_id = m.records.orderBy("src_pos").select("record_id").first()[0]
    return srch.search_one(m, record_id, k)


def lookup_records_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared record behind every requested patent number."""
    m = shared_matching(spark, data_dir)
    return srch.lookup_records(m.mapped, m.requests.select("record_id"))


def unknown_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests naming no record, with reason 'missing', 'variant' or 'unknown'."""
    m = shared_matching(spark, data_dir)
    return srch.unknown_requests(m.requests, m.records)


def serve_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answered request's top-k goods."""
    m = shared_matching(spark, data_dir)
    return srch.serve_requests(m, m.requests)


def request_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request list: answered, unknown, rejected, collapsed and result rows."""
    m = shared_matching(spark, data_dir)
    return srch.batch_summary(m, m.requests)


def search_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: title, codes, prefixes and candidate count."""
    m = shared_matching(spark, data_dir)
    return reports.search_diagnostics(m.mapped, m.candidate_counts)


def approx_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated candidate count of every mapped record: record_id, n_est."""
    m = shared_matching(spark, data_dir)
    return cand.approx_candidate_counts(m.mapped, m.postings)


def candidate_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and pairs per decade bucket of candidate count."""
    m = shared_matching(spark, data_dir)
    return reports.candidate_histogram(m.candidate_counts)


def approx_top10_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the approximate top-10 search against the exact one, per bucket of candidate count."""
    m = shared_matching(spark, data_dir)
    return reports.search_recall(m.top10, m.top(approx=True), m.candidate_counts)


def item_vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per KSIC prefix of the crosswalk, the share of goods it reaches that still lack a vector."""
    m = shared_matching(spark, data_dir)
    return reports.vector_coverage(m.rules, m.postings, m.item_vectors)


def candidate_sets_by_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, candidates and pairs per distinct KSIC prefix set."""
    m = shared_matching(spark, data_dir)
    return reports.signature_sizes(m.mapped, m.postings)


def explain_top10_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Through which codes and prefixes each top-10 good became a candidate."""
    m = shared_matching(spark, data_dir)
    return reports.explain_matches(m.top10, m.mapped, m.postings)


def reverse_top10_records_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per good, the ten most similar patents among those allowed to match it."""
    m = shared_matching(spark, data_dir)
    return srch.reverse_top_k(m.best_per_item(10), m.records, 10)


def item_top10_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per good: how often it appears in top-10 lists, and at rank 1."""
    return reports.item_frequency(shared_matching(spark, data_dir).top10)


def applicant_goods_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, the five goods most often in its patents' top 10."""
    m = shared_matching(spark, data_dir)
    owners = rec.keep_first_rows(m.export.select("src_pos", "record_id", "applicant")).select("record_id", F.col("applicant").alias("grp"))
    return reports.group_goods_profile(m.top10, owners, m.items, 5).withColumnRenamed("grp", "applicant")


def subclass_goods_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IPC subclass, the ten goods most often in its patents' top 10."""
    m = shared_matching(spark, data_dir)
    groups = m.mapped.select("record_id", subclass_of("ipc_list").alias("grp"))
    return reports.group_goods_profile(m.top10, groups, m.items, 10).withColumnRenamed("grp", "subclass")


# Reviewing rules, vectors and answers -----------------------------------------


def rule_top10_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crosswalk rule, the top-10 rows it allows and those that depend on it alone."""
    m = shared_matching(spark, data_dir)
    return review.rule_contribution(m.top10, m.records, m.rules, m.postings)


def propose_missing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """KSIC prefixes for the IPC subclasses that the crosswalk misses, from the goods nearest to their patents."""
    m = shared_matching(spark, data_dir)
    shared_dir(spark)
    # Read three times below, so found once, from records whose codes are parsed already.
    subclasses = review.uncovered_subclasses(m.mapped, reports.unmatched_codes(m.mapped, m.rules)).checkpoint(eager=True)
    every = F.array(*[F.lit(c) for c in review.EVERY_CODE])
    targets = subclasses.select("record_id", every.alias("ksic_prefixes")).distinct()
    vectors = m.record_vectors.where(F.exists("unit", lambda x: x != 0))
    nearest = sc.top_k(targets, m.postings, vectors, m.item_vectors, m.items, k=m.k, dim=m.dim, index=m.scoring_index).checkpoint(eager=True)
    return review.rule_proposals(subclasses, nearest, m.postings)


def shorter_vector_impact(spark: SparkSession, data_dir: str, dims: tuple[int, ...] = (16, 8)) -> DataFrame:
    """Per shorter vector size, how far the top-10 lists agree with those of whole vectors."""
    m = shared_matching(spark, data_dir)
    shared_dir(spark)

    def impact(dim: int) -> DataFrame:
        cut = m.usable.select("text_sha256", F.slice("embedding", 1, dim).alias("embedding"))
        units = vec.unit_vectors(cut).checkpoint(eager=True)
        short = sc.top_k(m.mapped, m.postings, vec.record_vectors(m.mapped, units, dim), vec.item_vectors(m.items, units, dim), m.items, k=m.k, dim=dim)
        return review.list_overlap(m.top10, short).select(F.lit(dim).alias("dim"), "n_records", "mean_overlap", "n_same_first")

    return reduce(DataFrame.unionByName, map(impact, dims))


def outdated_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past requests that would be answered differently today."""
    return history.outdated_answers(shared_matching(spark, data_dir))


# Quality and coverage reports ------------------------------------------------


def ipc_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw IPC tokens that fail to parse: token, n_occurrences, n_rows."""
    return reports.ipc_parse_failures(shared_matching(spark, data_dir).export)


def rule_cell_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk rows whose pattern or cell expands to nothing useful."""
    return reports.rule_cell_anomalies(shared_matching(spark, data_dir).raw_rules)


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog sheet's defects and goods-to-codes structure in one row."""
    m = shared_matching(spark, data_dir)
    return reports.catalog_quality(m.raw_catalog, m.catalog, m.postings)


def duplicate_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patent numbers exported more than once, and how the repeats differ."""
    return reports.duplicate_ids(shared_matching(spark, data_dir).export)


def safe_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patent numbers whose result file names would collide."""
    return reports.safe_name_collisions(shared_matching(spark, data_dir).records)


def export_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows and defects."""
    return reports.export_file_quality(shared_matching(spark, data_dir).export)


def unmapped_records_by_subclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IPC subclass: records, unmapped records and their share."""
    return reports.unmapped_by_subclass(shared_matching(spark, data_dir).mapped)


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: how many patents and distinct codes it matches."""
    m = shared_matching(spark, data_dir)
    return reports.rule_usage(m.rules, cw.match_codes_to_rules(m.records, m.rules))


def unmatched_ipc_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard IPC codes no rule covers, with how many records use them."""
    m = shared_matching(spark, data_dir)
    return reports.unmatched_codes(m.records, m.rules)


def ksic_prefix_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per KSIC prefix of the crosswalk: rules, codes and goods it reaches."""
    m = shared_matching(spark, data_dir)
    return reports.prefix_reach(m.rules, m.postings)


def unreachable_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods that are a candidate of no record."""
    m = shared_matching(spark, data_dir)
    return reports.unreachable_items(m.index, m.mapped, m.postings)


# Exports ------------------------------------------------------------------


def export_results_dataset(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the all-records top 10 as one CSV dataset and read it back.

    Without ``path`` the dataset goes to a new folder under the session's
    shared checkpoint folder.
    """
    target = path or new_output_dir(spark, "results")
    results_csv.write_results_dataset(shared_matching(spark, data_dir).top10, target)
    return results_csv.read_results_dataset(spark, target)


def export_top_k_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write each answered request's results to its own CSV file, one folder
    per request list; returns batch_id, record_id, file_name, n_rows per file."""
    m = shared_matching(spark, data_dir)
    target = folder or new_output_dir(spark, "result-files")
    return results_csv.write_result_files(srch.served_rows(m, m.requests), target)


def export_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request lists whose answered ids would share a result file name."""
    m = shared_matching(spark, data_dir)
    return results_csv.colliding_batches(results_csv.file_names(srch.served_rows(m, m.requests)))


# Embedding ------------------------------------------------------------------


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every distinct non-empty title and good with the offline
    hashing provider: text_sha256, embedding."""
    m = shared_matching(spark, data_dir)
    texts = vec.texts_needing_vectors(m.records, m.items)
    return emb.embed_texts(texts, emb.HashingProvider(), emb.EmbeddingSettings(model=m.model, dim=m.dim))


def compact_vector_store(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the embedding store anew without rows that no search can use; counts per model and dimension.

    Without ``target`` the new store goes to a new folder under the session's
    shared checkpoint folder. The old store stays as it is.
    """
    m = shared_matching(spark, data_dir)
    return emb.compact_store(m.store, m.commits, target or new_output_dir(spark, "store"))
