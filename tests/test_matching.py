"""Failures, unmeasured pairs, unseen devices and forest sizes on the small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgecost.functions.parsing import is_failed
from edgecost.jobs import evaluation, matching
from edgecost.operators import experiments, trees
from edgecost.operators.cohorts import GENERAL_ALL
from edgecost.operators.failures import KNOWN_BEFORE, failure_probabilities
from edgecost.sources import tables


def test_failure_probabilities(spark, small):
    runs = tables.runs(spark, small).select("run_id", "latency", *KNOWN_BEFORE).distinct()
    found = matching.run_failures(spark, small).join(runs, "run_id").toPandas()
    assert len(found) == runs.count() and found["p_failed"].between(0, 1).all()
    assert found["failed"].sum() == runs.where(is_failed("latency")).count()
    for _, some in found.groupby("failed"):
        assert (some["split"] == "Test").sum() == -(-len(some) // 5)
    assert abs(found["p_failed"].mean() - found["failed"].mean()) < 0.02
    assert (found.groupby(list(KNOWN_BEFORE), dropna=False)["p_failed"].nunique() == 1).all()


def test_boards_that_often_fail_are_told_apart(spark):
    # made-up runs: large networks fail on the small board six times in seven
    rows = [(i, "/" if i % 4 == 3 and i % 7 else "1", f"n{i % 2}", None, "fp16", f"b{i // 2 % 2}", "trt", "cpu") for i in range(4000)]
    runs = spark.createDataFrame(rows, "run_id long, latency string, " + ", ".join(f"{c} string" for c in KNOWN_BEFORE))
    found = failure_probabilities(runs).where("split = 'Test'").toPandas()
    worst = found["run_id"] % 4 == 3
    assert found[worst]["p_failed"].mean() == pytest.approx(6 / 7, abs=0.05) and found[~worst]["p_failed"].max() < 0.05


def test_forest_sizes(spark, small, monkeypatch):
    specs = [s for s in evaluation.catalogue(spark, small) if s.model in ("RF10", "RF25")]
    monkeypatch.setattr(matching, "catalogue", lambda *_: specs)
    curve = matching.forest_size_curve(spark, small).toPandas().sort_values("n_trees", ignore_index=True)
    assert list(curve["n_trees"]) == list(range(1, 26)) and curve["chosen"].sum() == 1
    good = curve["mae_test"] <= 1.01 * curve["mae_test"].iloc[-1]
    assert curve["n_trees"][curve["chosen"]].item() == curve["n_trees"][good].min()
    single = evaluation.evaluate(spark, small, GENERAL_ALL, ["INFERENCE_TIME"], models=["RF10", "RF25"]).toPandas().set_index("model")
    for name, k in (("RF10", 10), ("RF25", 25)):
        for error in ("mse_test", "mae_test", "mape_test"):
            assert curve[error][k - 1] == pytest.approx(single.loc[name, error], rel=1e-9)


def test_unseen_networks_and_boards(spark, small, monkeypatch):
    monkeypatch.setattr(matching, "FOLDS_AT_ONCE", 15)
    found = matching.unseen_networks_and_boards(spark, small, model="DT10").toPandas()
    total = (found["n_train"] + found["n_test"]).unique()
    assert len(total) == 1 and (found.groupby("held_out_kind")["n_test"].sum() == total[0]).all()
    # one board, fitted by itself
    runs = evaluation.distinct_runs(spark, small, ["inference_time"])
    frame = experiments.prepare_cohort(runs, GENERAL_ALL, ["inference_time"]).frame.join(runs.select("run_id", "platform"), "run_id")
    frame = frame.withColumn("split", F.when(F.col("platform") == "rpi4", "Test").otherwise("Train"))
    alone = trees.with_cell(frame).join(trees.fitted(frame, ["inference_time"], depths=[10]), "cell").where("split = 'Test'").toPandas()
    mine = found[found["held_out"] == "rpi4"].iloc[0]
    assert mine["n_test"] == len(alone)
    assert mine["mae_test"] == pytest.approx(np.abs(alone["dt_10"] - alone["inference_time"]).mean(), rel=1e-9)
    mean = frame.where("split = 'Train'").agg(F.avg("inference_time")).first()[0]
    assert mine["baseline_mae"] == pytest.approx(np.abs(mean - alone["inference_time"]).mean(), rel=1e-9)


def test_cost_matrix(spark, small):
    found = matching.cost_matrix(spark, small).toPandas()
    pair = [*matching.CONFIGURATION, *matching.SETUP]
    assert len(found) == len(found[list(matching.CONFIGURATION)].drop_duplicates()) * len(found[list(matching.SETUP)].drop_duplicates())
    assert not found.duplicated(pair).any() and (found["n_runs"] == 0).any()
    runs = experiments.prepare_cohort(evaluation.distinct_runs(spark, small), GENERAL_ALL).frame.toPandas()
    for target in ("inference_time", "gpu_load", "power_consumption"):
        assert found[f"pred_{target}"].between(runs[target].min(), runs[target].max()).all()
    measured = found.loc[found.index.repeat(found["n_runs"])]
    assert measured["pred_inference_time"].mean() == pytest.approx(runs["inference_time"].mean(), rel=0.1)
