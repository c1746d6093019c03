"""Experiment preparation, the minimal evaluation and single fits on the small tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from edgecost.jobs import evaluation
from edgecost.operators import cleaning, experiments
from edgecost.operators.cohorts import GENERAL_ALL, Cohort
from edgecost.sources import tables


def test_prepared_split_holds_out_a_fifth_of_every_task(spark, small):
    runs = evaluation.distinct_runs(spark, small)
    prepared = experiments.prepare_cohort(runs, GENERAL_ALL)
    frame = prepared.frame.join(runs.select("run_id", "ai_task"), "run_id")
    per_task = frame.groupBy("ai_task").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("split") == "Test", 1).otherwise(0)).alias("t")
    )
    for r in per_task.collect():
        assert r["t"] == math.ceil(0.2 * r["n"])
    feasible = cleaning.filter_feasible(cleaning.distinct_runs(tables.runs(spark, small))).count()
    assert prepared.frame.count() == feasible


def test_copies_are_looked_for_only_among_dealt_runs(spark, small):
    plan = evaluation.distinct_runs(spark, small)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange")
    assert "Aggregate" in above and "Aggregate" not in below


def test_constant_columns_hold_one_value_and_no_null(spark):
    rows = [(1, "a", None, "x", None), (2, "a", None, None, "y"), (3, "a", None, "x", "y")]
    assert experiments.constant_columns(spark.createDataFrame(rows, "id int, same string, none string, gap string, late string")) == ["same"]


def test_pruned_cohort_drops_constant_columns(spark, small):
    runs = evaluation.distinct_runs(spark, small)
    prepared = experiments.prepare_cohort(runs, Cohort("platform-reduction", "jetson-nano2", "platform"))
    assert "platform" not in prepared.categorical


def test_minimal_slice_is_one_learned_row(spark, small):
    rows = evaluation.minimal_slice(spark, small).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row["study"], row["cohort"], row["target"], row["model"]) == ("task-reduction", "100", "INFERENCE_TIME", "DT5")
    runs = evaluation.distinct_runs(spark, small)
    prepared = experiments.prepare_cohort(runs, Cohort("task-reduction", "100", "min_rows", 100))
    mean = prepared.frame.where("split = 'Train'").agg(F.avg("inference_time")).first()[0]
    baseline = prepared.frame.where("split = 'Test'").agg(F.avg(F.abs(F.col("inference_time") - F.lit(mean)))).first()[0]
    assert 0 < row["mae_test"] < baseline


def test_linear_fit_scores_every_feasible_run(spark, small):
    out = evaluation.fitted_linear(spark, small)
    feasible = cleaning.filter_feasible(cleaning.distinct_runs(tables.runs(spark, small))).count()
    assert out.count() == feasible == out.select("run_id").distinct().count()
    assert out.where(F.col("y_pred").isNull() | F.isnan("y_pred")).count() == 0


def test_equal_cohorts_share_predictions_and_match_a_run_alone(spark, small, scratch_dir):
    cohorts = [("task-reduction", "100", "GPU_LOAD"), ("platform-reduction", "300", "GPU_LOAD"), ("platform-reduction", "jetson-nano2", "GPU_LOAD")]
    rows = evaluation.run_grid(spark, small, scratch_dir, only=cohorts).collect()
    alone = evaluation.platform_specific_inference_time(spark, small, "jetson-nano2", "GPU_LOAD").collect()
    found = {(r["study"], r["cohort"], r["model"]): r["mae_test"] for r in rows}
    assert len(found) == len(rows) == 42
    for r in alone:
        assert found[r["study"], r["cohort"], r["model"]] == pytest.approx(r["mae_test"], rel=1e-9)


def test_sweep_scores_every_run_with_every_model_and_seed(spark, small):
    found = evaluation.general_model_sweep(spark, small)
    counts = found.groupBy("model", "seed").agg(F.count("*").alias("n"), F.countDistinct("run_id").alias("runs"), F.count("y_pred").alias("p")).collect()
    feasible = cleaning.filter_feasible(cleaning.distinct_runs(tables.runs(spark, small))).count()
    assert len(counts) == 28 * 3
    assert {(r["n"], r["runs"], r["p"]) for r in counts} == {(feasible,) * 3}


def test_left_out_runs_are_reported(spark, small, scratch_dir):
    runs = tables.runs(spark, small)
    blank = F.when(F.col("network") == "posefalcon", None).otherwise(F.col("gpu_load"))
    runs.withColumn("gpu_load", F.when(F.col("latency") == "/", F.col("gpu_load")).otherwise(blank)).write.parquet(f"{scratch_dir}/bench_runs.parquet")
    missing = cleaning.filter_feasible(cleaning.distinct_runs(runs)).where("network = 'posefalcon'").count()
    found = evaluation.left_out_runs(spark, scratch_dir)
    assert found.pop("gpu_load") == missing > 0 and set(found.values()) == {0}
