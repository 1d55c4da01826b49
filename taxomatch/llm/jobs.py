"""The operators applied to the corpus tables of a folder, each as (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxomatch.llm import (
    decontamination,
    divergence,
    line_dedup,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    secret_scan,
    sharding,
    topk,
    toxicity,
    vector_codes,
    warc,
)
from taxomatch.llm.tables import read_table, scratch_path, stored


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector."""
    vectors = stored(topk.integer_vectors(read_table(spark, folder, "embeddings")), "vectors")
    found = topk.top_k(vectors, F.col("vec_id") % 100 == 0, k=10)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans and their digest."""
    docs = read_table(spark, folder, "documents").withColumnRenamed("doc_id", "path")
    found = secret_scan.scan_versions(docs, scratch_path(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(F.col("path").alias("doc_id"), count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal counts, linked documents together."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn so that sources count by the square root of their size, small ones up to three times."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.document_form(F.col("text")), F.sqrt("tokens"), max_epochs=3.0)
    return mixed.select("doc_id", mixing.document_form(F.col("text")).alias("domain"), "lang", "source", F.ceil(F.octet_length("text") / 4).alias("tokens"), "mix_epoch")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a record of a deduplicated web archive, as read back from it."""
    path = scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, folder, "pages"), path)
    return warc.read_archive(spark, path)


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class, copies and number of links of every document at a similarity of 0.8 over five-word n-grams."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents, with place and number of edits."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept from the training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, read_table(spark, folder, "labels"))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return main_text.extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that match an earlier line of the corpus."""
    return line_dedup.deduplicate_lines(read_table(spark, folder, "documents"))


def audit_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of a language diverge from each other, and the 200 terms that set each apart."""
    found = divergence.audit_sources(read_table(spark, folder, "documents"))
    return found.withColumn("rank", F.col("rank").cast("int"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every vector, with its error and that of all vectors with the same label."""
    vectors = read_table(spark, folder, "embeddings")
    whole = topk.integer_vectors(vectors, "label").withColumn("v", F.col("v").cast("array<bigint>"))
    codes, books = vector_codes.compress(whole)
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("numbers", lambda n: F.lower(F.lpad(F.hex(n), 2, "0"))), "")
    same = F.col("c.label").eqNullSafe(F.col("l.label"))
    return codes.alias("c").join(by_label.alias("l"), same).select("vec_id", code.alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, their digest and the highest score."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    base = [d.kind for d in personal_data.DETECTORS if d.certain]

    def joined(findings):
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in base]
    certain = F.filter("findings", lambda x: x["kind"].isin(base))
    return found.select("doc_id", *counts, F.sha2(joined(certain), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"), F.array_max(F.transform("findings", lambda x: x["score"])).alias("top_score"))
