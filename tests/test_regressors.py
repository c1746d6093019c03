"""Catalogue regressors checked against exact numpy solutions and their laws.

The inputs are small frames built here: a one-hot block that makes the design
rank deficient, a numeric column, a few repeated feature rows and a zero label.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgecost.operators import blocks, networks, regressors, trees


def _frame(spark, n=120, seed=3):
    rng = np.random.default_rng(seed)
    level = rng.integers(0, 3, size=n)
    x1 = rng.uniform(0, 1, size=n)
    y = 2.0 + 3.0 * (level == 1) - 1.5 * (level == 2) + 4.0 * x1 + rng.normal(0, 0.3, size=n)
    y[0] = 0.0
    rows = []
    for i in range(n):
        onehot = [1.0 if level[i] == k else 0.0 for k in range(3)]
        rows.append((i, "Train", float(y[i]), Vectors.dense([*onehot, float(x1[i])])))
    for i in range(5):  # repeated feature rows with different labels
        rows.append((n + i, "Train", float(y[i] + 1.0), rows[i][3]))
    schema = T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("split", T.StringType()),
            T.StructField("label", T.DoubleType()),
            T.StructField("features", VectorUDT()),
        ]
    )
    df = spark.createDataFrame(rows, schema)
    x = np.array([r[3].toArray() for r in rows])
    yy = np.array([r[2] for r in rows])
    return df, x, yy


def _predict(df, theta):
    return {r["run_id"]: r["p"] for r in df.select("run_id", regressors.linear_prediction(theta).alias("p")).collect()}


def test_least_squares_fitted_values_are_exact(spark):
    df, x, y = _frame(spark)
    (g,), _ = regressors.gram_sums(df, ["label"])
    theta = regressors.solve_least_squares(g)
    z = np.hstack([x, np.ones((len(y), 1))])
    ref, *_ = np.linalg.lstsq(z, y, rcond=None)
    got = _predict(df, theta)
    np.testing.assert_allclose([got[i] for i in range(len(y))], z @ ref, rtol=1e-7, atol=1e-7)


def test_ridge_matches_closed_form(spark):
    df, x, y = _frame(spark)
    (g,), _ = regressors.gram_sums(df, ["label"])
    theta = regressors.solve_ridge(g, 1.0)
    xm, ym = x.mean(axis=0), y.mean()
    xc = x - xm
    w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ (y - ym))
    b = ym - xm @ w
    np.testing.assert_allclose(theta, np.append(w, b), rtol=1e-8, atol=1e-8)


def _svr_objective(theta, x, y, c=1.0):
    z = np.hstack([x, np.ones((len(y), 1))])
    return 0.5 * float(theta @ theta) + c * float(np.abs(y - z @ theta).sum())


def test_linear_svr_reaches_the_minimum(spark):
    df, x, y = _frame(spark, n=60)
    (theta, other), history = regressors.fit_linear_svr(df.withColumn("other", 3 - F.col("label")), ["label", "other"], 1.0)
    got = _svr_objective(theta, x, y)
    # Brute-force reference: many majorise-minimise steps in numpy alone.
    z = np.hstack([x, np.ones((len(y), 1))])
    ref = np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ y)
    for _ in range(3000):
        w = 1.0 / np.maximum(np.abs(y - z @ ref), 1e-12)
        ref = np.linalg.solve((z * w[:, None]).T @ z + np.eye(z.shape[1]), (z * w[:, None]).T @ y)
    best = _svr_objective(ref, x, y)
    assert got <= best * 1.01
    assert (history[-1] <= history[0]).all()
    assert _svr_objective(other, x, 3 - y) <= _svr_objective(theta * 0, x, 3 - y)


def _fitted(df, **fit):
    return trees.with_cell(df).join(trees.fitted(df, ["label"], **fit), "cell").orderBy("run_id").toPandas()


@pytest.mark.parametrize("depth", [1, 2, 5])
def test_tree_laws(spark, depth):
    df, _, _ = _frame(spark)
    out, column = _fitted(df, depths=[depth]), f"dt_{depth}"
    values = out[column].round(9).unique()
    assert len(values) <= 2**depth
    for v in values:
        assert out.loc[out[column].round(9) == v, "label"].mean() == pytest.approx(v, rel=1e-7, abs=1e-7)


def test_forest_prefixes_are_bounded_and_repeatable(spark):
    df, _, y = _frame(spark)
    a, b = (_fitted(df, sizes=[2, 6], seeds=[5]) for _ in range(2))
    for col in ("rf_2_s5", "rf_6_s5"):
        assert a[col].between(y.min() - 1e-9, y.max() + 1e-9).all()
        np.testing.assert_allclose(a[col], b[col], atol=1e-12)
    assert not np.allclose(a["rf_2_s5"], a["rf_6_s5"])


@pytest.mark.parametrize("rows_per_part", [1000, 40])
def test_network_training_lowers_the_loss(spark, rows_per_part):
    df, x, y = _frame(spark)
    df = df.where("label != 0").withColumn("other", F.when(F.col("run_id") % 2 > 0, 10 + F.col("label")))
    stacks = [((5,), 0), ((4, 3), 7)]
    found, losses = networks.train_networks(df, ["label", "other"], stacks, epochs=5, rows_per_part=rows_per_part)
    for stack in stacks:
        assert losses[stack].shape == (6, 2) and (losses[stack][-1] < losses[stack][0]).all()
    p = networks.network_predictions(df, found, ["run_id"]).toPandas()["p"]
    assert len(p) == df.count() and all(len(v) == 4 and np.isfinite(v).all() for v in p)


def test_networks_of_several_seeds_train_as_each_does_alone(spark):
    df, _, _ = _frame(spark)
    df = df.where("label != 0")
    together, _ = networks.train_networks(df, ["label"], [((4, 3), 0), ((4, 3), 5)], epochs=2)
    for stack, weights in together.items():
        alone, _ = networks.train_networks(df, ["label"], [stack], epochs=2)
        np.testing.assert_allclose(weights, alone[stack], rtol=1e-3, atol=1e-4)


def test_parts_trained_in_one_task_give_the_networks_of_parts_trained_apart(spark, monkeypatch):
    df, _, _ = _frame(spark)
    df, stack = df.where("label != 0"), ((4, 3), 5)
    found = []
    for parts in (1, 100):
        monkeypatch.setattr(networks, "PARTS_PER_TASK", parts)
        found.append(networks.train_networks(df, ["label"], [stack], epochs=2, rows_per_part=3))
    (apart, losses), (together, same) = found
    np.testing.assert_allclose(together[stack], apart[stack], rtol=1e-4, atol=1e-5)
    np.testing.assert_allclose(same[stack], losses[stack], rtol=1e-4)


def test_moments_of_idle_weights_become_zero():
    rng, y = np.random.default_rng(0), np.ones((1, 640), np.float32)
    x = rng.uniform(size=(640, 3)).astype(np.float32)
    weights = networks.initial_weights(3, (4,), 0)[None, None]
    state, orders = np.float32([weights, 0 * weights, 0 * weights]), np.arange(640)[None]
    steps = networks.trained(state, 0, (4,), x, y, orders)
    x[:, 2] = 0  # from now on nothing moves the weights of this feature
    for _ in range(120):
        steps = networks.trained(state, steps, (4,), x, y, orders)
    first = np.abs(state[1])
    assert not ((first > 0) & (first < np.finfo(np.float32).tiny)).any()


def test_blocks_keep_every_value(spark):
    df, _, _ = _frame(spark)
    df = df.coalesce(1).withColumn("other", F.when(F.col("run_id") % 2 > 0, F.col("label") / 3))
    found = list(blocks.unpacked(blocks.stored_blocks(df, ["label", "other"]).toPandas(), 2))
    x, y = (np.concatenate(a, axis=1) for a in zip(*found, strict=True))
    want = df.toPandas()
    np.testing.assert_array_equal(x.T, np.stack([v.toArray() for v in want["features"]]))
    np.testing.assert_array_equal(y.T, want[["label", "other"]].to_numpy(float))


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(7, 3)), rng.uniform(1, 2, size=(2, 7))
    y[1, 2] = np.nan
    params = np.stack([networks.initial_weights(3, (4, 2), s) for s in (1, 2)]) + 0.1
    known = (~np.isnan(y)).sum(axis=1)
    found = networks.gradient(params, (4, 2), x, y)
    for i in range(params.shape[1]):
        step = np.zeros_like(params)
        step[:, i] = 1e-6
        up, down = (networks.relative_loss(networks.outputs(params + d, (4, 2), x), y) / known for d in (step, -step))
        np.testing.assert_allclose(found[:, i], (up - down) / 2e-6, rtol=1e-4, atol=1e-4)


def test_glorot_initialisation():
    weights = networks.initial_weights(10, (4,), 7)[None]
    (w1, b1), (w2, b2) = networks.layers(weights, 10, (4,))
    assert np.abs(w1).max() <= np.sqrt(6 / 14) and np.abs(w2).max() <= np.sqrt(6 / 5)
    assert not b1.any() and not b2.any()
