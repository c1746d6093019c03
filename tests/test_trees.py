"""Trees grown over distinct feature vectors, against an exhaustive search on small made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from edgecost.operators import trees


def _searched(x, w, y, rows, depth):
    """Predictions of a tree that tries every split of every node one by one."""
    inside = w * rows
    mean = (inside * y).sum() / inside.sum()
    best = (1e-9, None)
    error = (inside * (y - mean) ** 2).sum()
    for c in range(x.shape[1] if depth else 0):
        values = np.unique(x[inside > 0, c])
        for cut in (values[1:] + values[:-1]) / 2:
            sides = [inside * (x[:, c] <= cut), inside * (x[:, c] > cut)]
            left = sum((s * (y - (s * y).sum() / s.sum()) ** 2).sum() for s in sides)
            if error - left > best[0] * (1 + 1e-7):
                best = (error - left, (c, cut))
    if best[1] is None:
        return np.where(rows, mean, 0.0)
    c, cut = best[1]
    return sum(_searched(x, w, y, rows & side, depth - 1) for side in (x[:, c] <= cut, x[:, c] > cut))


def _rows(n=60, seed=4):
    rng = np.random.default_rng(seed)
    kind = rng.integers(0, 3, n)
    x = np.column_stack([kind == 0, kind == 1, rng.integers(0, 6, n) / 5, rng.integers(0, 9, n) / 8]).astype(float)
    return x, rng.integers(0, 3, n).astype(float), 5 * x[:, 0] + 3 * x[:, 2] ** 2 + rng.normal(0, 1, n)


@pytest.mark.parametrize("seed", range(5))
def test_grown_tree_equals_an_exhaustive_search(seed):
    x, w, y = _rows(seed=seed)
    found = trees.grown(x, w[:, None], (w * y)[:, None], [0, 1, 3, 30])[:, 0]
    for i, depth in enumerate([0, 1, 3, 30]):
        np.testing.assert_allclose(found[:, i], _searched(x, w, y, np.ones(len(x), bool), depth), atol=1e-9)


def _frame(spark, partitions):
    x, _, y = _rows(200)
    rows = [(i, "Test" if i % 5 == 0 else "Train", float(y[i]) if i % 17 else None, x[i].tolist()) for i in range(len(x))]
    frame = spark.createDataFrame(rows, "run_id long, split string, label double, x array<double>")
    return frame.withColumn("features", array_to_vector("x")).drop("x").repartition(partitions), x, y


def _predicted(frame, **fit):
    """Predictions of each row by run_id."""
    found = trees.fitted(frame, ["label"], **fit)
    return trees.with_cell(frame).join(found, "cell").orderBy("run_id").toPandas()


def test_tree_over_cells_equals_the_tree_over_rows(spark):
    frame, x, y = _frame(spark, 3)
    learned = np.array([[float(i % 5 > 0 and i % 17 > 0)] for i in range(len(y))])
    got = _predicted(frame, depths=[2, 30])
    for depth in (2, 30):
        wanted = trees.grown(x, learned, learned * y[:, None], [depth])[:, 0, 0]
        np.testing.assert_allclose(got[f"dt_{depth}"], wanted, atol=1e-9)


def test_forest_is_the_same_under_any_partitioning_and_largest_size(spark):
    one = _predicted(_frame(spark, 1)[0], sizes=[3, 12], seeds=[0, 5])
    other = _predicted(_frame(spark, 7)[0], sizes=[12], seeds=[0, 5])
    assert len(one) == 200
    for seed in (0, 5):
        np.testing.assert_allclose(one[f"rf_12_s{seed}"], other[f"rf_12_s{seed}"], atol=1e-9)
    assert not np.allclose(one["rf_3_s0"], one["rf_12_s0"])
    assert not np.allclose(one["rf_12_s0"], one["rf_12_s5"])


@pytest.mark.parametrize("most_cells", [7, 40])
def test_trees_are_the_same_wherever_tasks_take_over(spark, most_cells):
    frame, _, y = _frame(spark, 2)
    frame = frame.withColumn("other", F.when(F.col("run_id") % 3 > 0, -2 * F.col("label"))).withColumn("flat", F.lit(1.5))
    fit = {"depths": [1, 4, 30], "sizes": [2, 11], "seeds": [5]}
    whole, split = (trees.fitted(frame, ["label", "other", "flat"], most_cells=m, **fit).toPandas() for m in (10_000, most_cells))
    order = ["cell", "target"]
    whole, split = (f.sort_values(order, ignore_index=True) for f in (whole, split))
    assert len(whole) == 3 * whole["cell"].nunique() and whole["cell"].nunique() > 60
    np.testing.assert_allclose(whole[split.columns].to_numpy(), split.to_numpy(), atol=1e-9)


def test_bootstrap_weights_have_mean_and_variance_one():
    drawn = trees.bootstrap_weights(np.arange(20_000), 5, np.arange(10))
    np.testing.assert_allclose(drawn.mean(axis=0), 1, atol=0.03)
    np.testing.assert_allclose(drawn.var(axis=0), 1, atol=0.06)


def test_no_training_rows_is_an_error(spark):
    frame, _, _ = _frame(spark, 1)
    with pytest.raises(Exception, match="no training rows"):
        trees.fitted(frame.withColumn("split", F.lit("Test")), ["label"], depths=[3]).collect()


def test_a_task_sums_a_bounded_number_of_runs(spark, monkeypatch):
    frame, *_ = _frame(spark, 3)
    fit = {"depths": [3], "sizes": [4], "seeds": [0]}
    whole = _predicted(frame, **fit)
    monkeypatch.setattr(trees, "RUNS_PER_TASK", 40)
    plan = trees.fitted(frame, ["label"], **fit)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"rangepartitioning\(cell.*, 5\), REPARTITION_BY_NUM", plan)
    pd.testing.assert_frame_equal(_predicted(frame, **fit).drop(columns="features"), whole.drop(columns="features"))
