"""Answering past requests as things stood when they were made.

Export rows and vectors both arrive over time. Each is kept with the span in
which it counted, so a request looks up its record, its title's vector and the
vectors of its candidates by time, and all moments are searched in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxomatch.functions import clean_text, l2_normalize, parse_ipc_list, text_key, zeros
from taxomatch.operators import crosswalk as cw
from taxomatch.operators import scoring as sc
from taxomatch.operators import search as srch
from taxomatch.operators.candidates import code_prefix_table
from taxomatch.operators.catalog import dense_number
from taxomatch.operators.joins import broadcast_if_bounded
from taxomatch.operators.vectors import vector_versions


def counted_at(at: str) -> Column:
    """Whether a row counted at time ``at``; null means now."""
    started = F.col(at).isNull() | (F.col("since") <= F.col(at))
    return started & (F.col("until").isNull() | (F.col(at) < F.col("until")))


def record_versions(export: DataFrame) -> DataFrame:
    """Every export row that was ever the first of its patent number: record_id, title_raw, ipc_raw, since, until.

    Of the rows of one delivery only the first can count, which is settled
    before the shuffle.
    """
    valid = export.where(F.col("record_id").isNotNull() & (F.col("record_id") != ""))
    first = valid.groupBy("record_id", "received_at").agg(F.min(F.struct("src_pos", "title_raw", "ipc_raw")).alias("_row"))
    by_time = Window.partitionBy("record_id").orderBy("received_at")
    lowest = F.min("_row.src_pos").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = first.withColumn("_lowest", lowest).where(F.col("_row.src_pos") == F.col("_lowest"))
    return counted.select("record_id", "_row.title_raw", "_row.ipc_raw", F.col("received_at").alias("since"), F.lead("received_at").over(by_time).alias("until"))


def answers_over_time(matching, asked: DataFrame) -> DataFrame:
    """The answer to every request at a given moment: case, outcome, item_ids.

    ``asked`` holds the columns of the requests, ``case`` (a unique string)
    and ``at``, null for now. Outcomes are those of answering requests from a
    stored index; the crosswalk, the catalog and the request lists count whole
    at every moment.
    """
    wanted = broadcast_if_bounded(asked.select("record_id").distinct())
    versions = record_versions(matching.export.join(wanted, "record_id", "left_semi")).withColumn("_known", F.lit(True))
    then = versions.select("record_id", "title_raw", "ipc_raw", "_known", F.col("since"), F.col("until"))
    found = asked.join(then, "record_id").where(counted_at("at")).select("case", "title_raw", "ipc_raw", "_known")
    judged = srch.with_status(asked.join(found, "case", "left"), matching.requests).checkpoint(eager=True)

    # One record per case, so that a patent may differ from one moment to another.
    records = judged.where("status = 'answered'").select(F.col("case").alias("record_id"), "at", clean_text("title_raw").alias("title"), parse_ipc_list("ipc_raw").alias("ipc_list"))
    records = cw.with_ksic_prefixes(records, matching.rules).checkpoint(eager=True)
    vectors = vector_versions(matching.store, matching.commits, matching.model, matching.dim)
    vectors = vectors.select("text_sha256", l2_normalize("embedding").alias("unit"), "since", "until").checkpoint(eager=True)
    titled = records.where("title != ''").select("record_id", "at", text_key("title").alias("text_sha256")).join(vectors, "text_sha256").where(counted_at("at")).select("record_id", "unit")
    record_vectors = titled.unionByName(records.where("title = ''").select("record_id", zeros(matching.dim).alias("unit")))

    # Each vector that a good ever had is scored as an item of its own.
    goods = matching.items.select("item_id", text_key("item_text").alias("text_sha256")).join(vectors, "text_sha256")
    goods = dense_number(goods.withColumn("_order", F.struct("item_id", "since")), "_order", "version").select("version", "item_id", "unit", "since", "until")
    item_vectors = goods.select(F.col("version").alias("item_id"), "unit")
    postings = matching.postings.join(goods.select("item_id", "version"), "item_id").select("ksic5", F.col("version").alias("item_id"))
    scored = sc.scored_candidate_pairs(records, postings, record_vectors, item_vectors, matching.dim).withColumnRenamed("item_id", "version")
    spans = broadcast_if_bounded(goods.select("version", "item_id", "since", "until"))
    moments = judged.select(F.col("case").alias("record_id"), "at", "k")
    valid = scored.join(spans, "version").join(broadcast_if_bounded(moments), "record_id").where(counted_at("at"))

    best = Window.partitionBy("record_id").orderBy(F.desc("similarity"), "item_id")
    # At least one good each, which tells a request for none from one without any.
    ranked = valid.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.greatest("k", F.lit(1)))
    listed = F.array_sort(F.collect_list(F.when(F.col("rank") <= F.col("k"), F.struct("rank", "item_id"))))
    lists = ranked.groupBy(F.col("record_id").alias("case")).agg(listed.alias("goods"))
    reached = broadcast_if_bounded(code_prefix_table(matching.postings).select("prefix").distinct())
    reaching = records.select(F.col("record_id").alias("case"), F.explode("ksic_prefixes").alias("prefix")).join(reached, "prefix", "left_semi")
    told = judged.join(reaching.select("case").distinct().withColumn("_some", F.lit(True)), "case", "left").join(lists, "case", "left")
    outcome = F.when(F.col("status") != "answered", F.col("status")).when(F.col("_some").isNull(), "no_candidates").when(F.col("goods").isNull(), "no_vector").otherwise("answered")
    return told.select("case", outcome.alias("outcome"), F.coalesce("goods.item_id", F.array().cast("array<bigint>")).alias("item_ids"))


def outdated_answers(matching) -> DataFrame:
    """Requests whose outcome or goods differ between the time they were made and now.

    Columns: request_id, requested_by, old_outcome, new_outcome, old_items,
    new_items. A change of similarity alone is none.
    """
    requests = matching.requests.withColumn("_id", F.col("request_id").cast("string"))
    before = requests.select("*", F.concat(F.lit("old "), "_id").alias("case"), F.col("requested_at").alias("at"))
    now = requests.select("*", F.concat(F.lit("new "), "_id").alias("case"), F.lit(None).cast("timestamp").alias("at"))
    answers = answers_over_time(matching, before.unionByName(now).drop("_id")).withColumn("_id", F.substring_index("case", " ", -1))
    sides = answers.groupBy("_id").agg(*[F.max(F.when(F.col("case").startswith(side), F.struct("outcome", "item_ids"))).alias(side) for side in ("old", "new")])
    changed = sides.where("old != new").join(requests, "_id")
    return changed.select(
        "request_id", "requested_by", F.col("old.outcome").alias("old_outcome"), F.col("new.outcome").alias("new_outcome"),
        F.col("old.item_ids").alias("old_items"), F.col("new.item_ids").alias("new_items"),
    )
