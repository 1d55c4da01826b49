"""Plan checks: prefix matching uses hash joins, cleaning stays in the JVM,
and per-group top-k limits run before the shuffle."""

from __future__ import annotations

from taxomatch.operators.candidates import candidate_counts
from taxomatch.operators.joins import spread
from taxomatch.plans import jobs
from taxomatch.plans.matching import Matching


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prefix_joins_are_hash_joins(spark, small_dir):
    for name in ("prefix_join_codes_to_rules", "map_records_to_ksic_prefixes", "generate_candidates", "nested_rule_prefixes"):
        plan = plan_of(getattr(jobs, name)(spark, small_dir))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


def test_cleaning_has_no_python(spark, small_dir):
    for name in ("prepare_records", "prepare_rules", "prepare_catalog", "parse_ipc_lists", "expand_ksic_cells"):
        plan = plan_of(getattr(jobs, name)(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_group_limits_run_map_side(spark, small_dir):
    df = jobs.reverse_top10_records_per_item(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or "WindowGroupLimit" in str(
        df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_scan_prunes_columns(spark, small_dir):
    plan = plan_of(jobs.prepare_records(spark, small_dir))
    assert "abstract" not in plan and "applicant" not in plan


def test_counting_candidates_keeps_only_numbers_per_prefix_set(spark, small_dir):
    m = Matching(spark, small_dir)
    plan = plan_of(candidate_counts(m.mapped, m.postings))
    assert "sum(size(item_ids" in plan and "bitmap" not in plan


def test_goods_profiles_keep_one_number_per_group_and_item(spark, small_dir):
    for name in ("applicant_goods_profile", "subclass_goods_profile"):
        assert "distinct record_id" not in plan_of(getattr(jobs, name)(spark, small_dir)), name


def test_proposing_rules_parses_codes_once(spark, small_dir):
    assert "ipc_raw" not in plan_of(jobs.propose_missing_rules(spark, small_dir))


def test_rows_dealt_by_their_key_are_still_spread_over_all_tasks(spark):
    dealt = spark.range(100).selectExpr("id % 50 AS record").groupBy("record").count()
    worked = spread(dealt, "record").mapInArrow(lambda batches: batches, dealt.schema)
    assert worked.rdd.getNumPartitions() == max(8, spark.sparkContext.defaultParallelism)
