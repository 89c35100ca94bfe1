"""Tests for physical plan properties that matter on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortlens import runtime
from cohortlens.operators import rollups
from cohortlens.operators.cleaning import label_cohort
from cohortlens.operators.statistics import correlations
from cohortlens.plans import enrolments, evaluation
from cohortlens.sources.inputs import Inputs
from tests.support import get_executed_plan, session_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_enrolment_join_runs_in_jvm_with_one_shuffle_per_side(spark, tiny_data):
    with session_settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            enrolments.join_enrolment_sources(Inputs(spark, tiny_data))
        )
    # Enrolments, registrations and assessments are shuffled once; clicks and submissions twice.
    assert plan.count("Exchange hashpartitioning") == 7
    assert not any(
        node in plan for node in ("Python", "Cartesian", "Broadcast", "SinglePartition")
    )


def test_small_assessments_table_is_broadcast_without_hint(spark, tiny_data):
    assert "BroadcastHashJoin" in get_executed_plan(
        enrolments.assessment_rollup(spark, tiny_data)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_data):
    assert "date_interaction" not in get_executed_plan(
        enrolments.activity_rollup(spark, tiny_data)
    )
    plan = get_executed_plan(evaluation.macro_metrics(spark, tiny_data))
    assert "y_score" not in plan
    assert "In(task" in plan


def test_hot_student_key_triggers_aqe_skew_join(spark):
    student_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")
    students_df = spark.range(0, 90_000, 1, 8).select(
        student_id.alias("guid_student_id"), "id"
    )
    assessments_df = students_df.withColumn("status", F.md5(F.col("id").cast("string")))
    clicks_df = students_df.withColumns(
        {"guid_site_id": F.lit("s"), "sum_clics": F.lit(1)}
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, NO_BROADCAST | skew_join_conf):
        plan = get_executed_plan(label_cohort(assessments_df, clicks_df))
    assert "skew=true" in plan


def test_activity_by_outcome_scales_partition_count_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(rollups, "RECORDS_PER_TASK", 100, raising=False)
    course = "'A' AS code_module", "'B' AS code_presentation"
    log_df = spark.range(3000).selectExpr(
        "id % 10 AS id_student", *course, "id DIV 10 AS id_site"
    )
    sites_df = spark.range(200).selectExpr("id AS id_site", "'quiz' AS activity_type")
    # Student 0 has two enrolments and student 9 has none.
    students_df = spark.range(10).selectExpr(
        "id % 9 AS id_student", *course, "'Pass' AS final_result"
    )
    clicks_df = log_df.withColumn("sum_click", F.lit(2))
    result_df = rollups.activity_per_outcome_and_type(clicks_df, sites_df, students_df)
    assert set(map(tuple, result_df.collect())) == {
        ("Pass", "quiz", 4000, 2000, 200, 9),
        ("Pass", None, 2000, 1000, 100, 9),
    }
    plan = get_executed_plan(result_df)
    assert len(re.findall(r"Exchange hashpartitioning\(id_student.*, 30\)", plan)) == 2
    assert "Expand" not in plan


def test_correlations_aggregate_without_exploding_rows(spark):
    df = spark.range(100).selectExpr(
        "id AS a", "id * id AS b", "nullif(id % 5, 0) AS c"
    )
    plan = get_executed_plan(correlations(df, df.columns))
    assert "Generate" not in plan[plan.rindex("HashAggregate") :]


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    rdd = runtime.materialise(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    assert (
        runtime.ensure_checkpoint_dir(spark).removeprefix("file:")
        in rdd.getCheckpointFile().get()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.ensure_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_parallel_calls_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    owners = runtime.run_in_parallel(spark, [lambda: sc.getLocalProperty("owner")] * 2)
    sc.setLocalProperty("owner", None)
    assert owners == ["caller", "caller"]


def test_activity_rollup_pre_aggregates_sites_before_shuffle(spark, capsys):
    course = "'A' AS code_module", "'B' AS code_presentation"
    site_expr = "if(id < 2048, id % 1024 - 512, NULL) AS id_site"
    log_df = spark.range(0, 2050, 1, 2).selectExpr(
        "id DIV 2049 AS id_student", *course, site_expr
    )
    activity_df = rollups.activity_per_enrolment(
        log_df.withColumn("sum_click", F.lit(2))
    )
    assert sorted(activity_df.collect()) == [
        (0, "A", "B", 4098, 2049, 1024),
        (1, "A", "B", 2, 1, 0),
    ]
    activity_df.explain("formatted")
    assert max(map(int, re.findall(r"rowCount=(\d+)\)", capsys.readouterr().out))) == 6
