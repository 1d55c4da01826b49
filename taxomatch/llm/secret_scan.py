"""Secret scans over a ledger of text versions, in DataFrame functions only.

Every version of a text is addressed by the SHA-256 of its content. A run
scans only pairs of content and rule version that the ledger lacks, appends
what it found, and joins the findings back to every path with that content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxomatch.llm.spans import SPANS, bound, spans


@dataclass(frozen=True)
class Rule:
    """A secret pattern. Matches whose ``group`` has fewer than ``min_length`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # The length stands in the pattern: a run is one match or none either way.
    Rule("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", "[0-9a-f]{16,}", 0, 16),
)


def spans_of(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as (start, end), in code points, end exclusive."""
    hits = bound(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), lambda hits: spans(F.split(text, rule.pattern, -1), hits))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    long_enough = F.filter(F.arrays_zip(hits.alias("span"), checked.alias("checked")), lambda x: F.length(x["checked"]) >= rule.min_length)
    return F.when(text.rlike(rule.pattern), F.transform(long_enough, lambda x: x["span"])).otherwise(F.array().cast(SPANS))


def _ledger(versions: DataFrame, path: str) -> DataFrame:
    spark, schema = versions.sparkSession, f"blob string, kind string, version int, spans {SPANS}"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_versions(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every row of ``versions`` (path, text): path, blob and ``findings``.

    ``findings`` holds (kind, start, end) by start, then by the order of the
    rules. A null text is scanned as an empty one. Paths may repeat or be null;
    each row gets its findings. The ledger at ``ledger_path`` is created if missing.
    """
    rows = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    ledger = _ledger(versions, ledger_path)
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    unseen = (
        rows.groupBy("blob").agg(F.min("path").alias("path"))
        .select("blob", "path", F.inline(wanted))
        .join(ledger.select("blob", "kind", "version"), ["blob", "kind", "version"], "left_anti")
        .groupBy("blob", "path").agg(F.collect_set("kind").alias("todo"))
    )
    scans = F.array(*[
        F.when(F.array_contains("todo", r.kind), F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), spans_of(F.col("text"), r).alias("spans")))
        for r in rules
    ])
    # The path of a text may be null.
    same = (F.col("row.blob") == F.col("new.blob")) & F.col("row.path").eqNullSafe(F.col("new.path"))
    scanned = rows.alias("row").join(unseen.alias("new"), same).select("row.blob", F.explode(F.filter(scans, lambda x: x.isNotNull())).alias("x"))
    scanned.select("blob", "x.*").write.mode("append").parquet(ledger_path)

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    current = F.array(*[F.lit(f"{r.kind} {r.version}") for r in rules])
    found = (
        _ledger(versions, ledger_path)
        .where((F.size("spans") > 0) & F.array_contains(current, F.concat_ws(" ", "kind", "version")))
        .groupBy("blob", "kind").agg(F.first("spans").alias("spans"))
        .select("blob", "kind", F.inline("spans"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list(F.struct("start", order[F.col("kind")].alias("rule"), "end", "kind"))).alias("findings"))
    )
    none = F.array().cast("array<struct<start:bigint,rule:int,end:bigint,kind:string>>")
    findings = F.transform(F.coalesce("findings", none), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return rows.select("path", "blob").join(found, "blob", "left").select("path", "blob", findings.alias("findings"))
