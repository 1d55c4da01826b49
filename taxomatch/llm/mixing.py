"""Token budgets for a tree of domains, languages and sources.

In DataFrame functions only. Weights are summed up the tree and the budget is
handed down it. What a node cannot use goes to its siblings first, and only
what all of them cannot use reaches the siblings of their parent. Each source
then gives whole passes over its documents and the start of one more, in an
order that a seed fixes for each pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxomatch.llm.tables import stored

LEVELS = ("domain", "lang", "source")
#: Pieces that a source's order is cut into. Only the piece with the cut in it is sorted.
PIECES = 4096


def _shared_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``budget`` of each parent over its nodes by ``weight``, none above its ``capacity``."""
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf"))
    ordered = family.orderBy("ratio", "node")
    taken = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("ratio", ratio).withColumn("full", (F.col("weight") > 0) & (F.col("ratio") * left <= F.col("budget") - taken))
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    share = F.when(F.col("full"), F.col("capacity")).when(open_weight > 0, F.greatest(rest, F.lit(0.0)) * F.col("weight") / open_weight).otherwise(0.0)
    return nodes.withColumn("budget", share).drop("ratio", "full")


def leaf_budgets(leaves: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Budgets of ``leaves`` (domain, lang, source, tokens, weight), in tokens."""
    tree = leaves.withColumn("capacity", F.col("tokens") * float(max_epochs))
    for depth in range(1, len(LEVELS) + 1):
        path, parent = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        level = tree.groupBy(*path).agg(F.sum("weight").alias("weight"), F.sum("capacity").alias("capacity")).withColumn("node", F.col(path[-1]))
        level = level.join(above, parent) if parent else level.withColumn("budget", F.lit(float(budget)))
        above = _shared_out(level, parent).select(*path, "budget")
    return leaves.join(above, list(LEVELS))


def _even_tokens(leaves: DataFrame, weight: Column) -> float:
    """Tokens that sources hold within their shares by ``weight``: all of them if the sources are balanced."""
    sources = leaves.groupBy("source").agg(F.sum("tokens").alias("tokens")).withColumn("weight", weight.cast("double"))
    tokens, weights = sources.agg(F.sum("tokens"), F.sum("weight")).first()
    return sources.agg(F.sum(F.least("tokens", F.col("weight") * (tokens / weights)))).first()[0] if weights else 0.0


def mix_sources(docs: DataFrame, domain: Column, weight: Column, budget_share: float | None = 1.0, max_epochs: float = 1.0, seed: int = 7, tokens: Column | None = None) -> DataFrame:
    """Rows of ``docs`` chosen so that sources get token shares by ``weight``; adds ``mix_epoch`` (from 0).

    ``weight`` is a column of a source's ``tokens``; ``budget_share`` is the
    budget as a share of all tokens, or None for all but those that sources hold
    beyond their shares by weight; ``max_epochs`` is the most passes over a source. A document holds ``tokens``, by default a quarter of its UTF-8
    bytes, and counts whole: the last one is kept if more than half of it fits.
    Null languages, sources and domains form groups of their own, null texts
    hold no tokens, and repeated rows are separate documents. An input column
    named mix_epoch is replaced.
    """
    columns = docs.columns
    size = F.ceil(F.octet_length("text") / 4) if tokens is None else tokens
    path = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    keyed = docs.select(F.struct(*[docs[c] for c in columns]).alias("doc"), F.coalesce(size, F.lit(0)).cast("bigint").alias("tokens"), *[F.coalesce(c.cast("string"), F.lit("\0")).alias(k) for k, c in path.items()], F.xxhash64("doc_id").alias("key"))
    leaves = keyed.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").withColumn("weight", weight.cast("double"))
    leaves = stored(leaves, "mix-sources")
    budget = _even_tokens(leaves, weight) if budget_share is None else budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    plan = stored(
        leaf_budgets(leaves, budget, max_epochs)
        .withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
        .select(*LEVELS, "whole", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")).alias("rest")),
        "mix-plan",
    )

    order = F.xxhash64(F.lit(seed), "epoch", "key")
    piece = F.shiftright("order", 52) + PIECES // 2
    passes = F.explode(F.sequence(F.lit(0), F.col("whole"))).alias("epoch")

    def drawn(rows: DataFrame) -> DataFrame:
        """Each document once for every pass that its source begins."""
        dealt = rows.join(plan, list(LEVELS)).select("*", passes)
        return dealt.withColumn("order", order).withColumn("piece", piece)

    sums = drawn(keyed.drop("doc")).where("epoch = whole").groupBy(*LEVELS, "rest", "piece").agg(F.sum("tokens").alias("held"))
    upto = F.sum("held").over(Window.partitionBy(*LEVELS).orderBy("piece"))
    cuts = sums.withColumn("upto", upto).where("upto > rest").groupBy(*LEVELS).agg(F.min(F.struct("piece", (F.col("rest") - F.col("upto") + F.col("held")).alias("left"))).alias("cut")).select(*LEVELS, "cut.*")
    plan = stored(plan.join(cuts, list(LEVELS), "left").select(*LEVELS, "whole", F.coalesce("piece", F.lit(PIECES)).alias("cut_piece"), F.coalesce("left", F.lit(0.0)).alias("cut_left")), "mix-cuts")

    rows = drawn(keyed)
    within = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("order", "key").rowsBetween(Window.unboundedPreceding, 0))
    edge = rows.where("epoch = whole and piece = cut_piece").withColumn("upto", within).where(F.col("upto") - F.col("tokens") / 2 < F.col("cut_left"))
    inside = rows.where("epoch < whole or piece < cut_piece")
    kept = inside.select("doc", "epoch").unionByName(edge.select("doc", "epoch"))
    return kept.select(*[F.col("doc")[c].alias(c) for c in columns if c.lower() != "mix_epoch"], F.col("epoch").alias("mix_epoch"))


def document_form(text: Column) -> Column:
    """Domain of a text by its length: note, article or long read."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return F.when(size < 1_000, "note").when(size < 10_000, "article").otherwise("long read")
