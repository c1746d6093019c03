"""The model catalogue, and the regressors that Spark or a small linear system solves.

A prepared frame holds one row per cohort run: run_id, split ('Train' or 'Test'), one or
more label columns and the assembled feature vector. Linear least squares, ridge and
linear support vector regression are solved from the augmented Gram matrix [x 1 y]'[x 1 y],
summed over the Train rows of all labels in one distributed aggregate; only the (p+2)^2
sums of each label reach the driver, where a p x p system is solved. The support vector
objective, with its absolute-residual loss, is minimised by iteratively reweighted least
squares: each pass is one weighted Gram aggregate.

Predictions of linear models are SQL expressions over the feature array, so scoring stays
in generated JVM code. Trees and networks have modules of their own; the forest here is a
``pyspark.ml`` stage, which a stored pipeline can hold.
"""

from __future__ import annotations

import math
import sys
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgecost.operators.blocks import stored_blocks, unpacked

# Tasks run this module's numpy helpers; shipping it by value keeps executors
# from needing the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = "features"
LABEL = "label"
PREDICTION = "y_pred"

# Depth used for a tree or forest without a depth limit (the deepest a Spark tree grows).
MAX_DEPTH = 30

# Split candidates per numeric feature; indicators need only two.
MAX_BINS = 128

# Memory for one fit's split statistics, small enough that several fits run at once.
FIT_MEMORY_MB = 128


@dataclass(frozen=True)
class ModelSpec:
    """One catalogue entry: name, family and its size parameter."""

    model: str
    family: str
    depth: int | None = None
    trees: int | None = None
    hidden: tuple[int, ...] = ()


def specs_from_catalog(rows: Sequence) -> list[ModelSpec]:
    """Model specs from model_catalog rows (model, family, max_depth, n_trees, hidden_widths)."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        hidden = tuple(int(h) for h in (d.get("hidden_widths") or ()))
        out.append(
            ModelSpec(
                model=d["model"],
                family=d["family"],
                depth=int(d["max_depth"]) if d.get("max_depth") is not None else None,
                trees=int(d["n_trees"]) if d.get("n_trees") is not None else None,
                hidden=hidden,
            )
        )
    return out


# --- linear models from the Gram matrix --------------------------------------------------


def gram_sums(prepared: DataFrame, labels: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """`weighted_gram_sums` of the Train rows, each with weight 1."""
    return weighted_gram_sums(_training_blocks(prepared, labels), len(labels))


def _training_blocks(prepared: DataFrame, labels: Sequence[str]) -> DataFrame:
    return stored_blocks(prepared.where("split = 'Train'"), labels)


def weighted_gram_sums(
    blocks: DataFrame, n_labels: int, theta: np.ndarray | None = None, c: float = 1.0, delta: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """For each label the sum over the rows of w * z z' with z = [x, 1, y], a (p+2) x (p+2)
    matrix, and the sum of absolute residuals at its row of ``theta`` (0 without it).

    Without ``theta`` every weight is 1. With it, w = c / max(|y - [x, 1].theta|, delta),
    the reweighting of absolute residuals. Rows without a label are left out for it.

    Each partition reduces its rows to one flat partial matrix with numpy, and
    Spark sums the partials per cell, so the driver receives (p+2)^2 numbers a
    label, whatever the row count.
    """
    delta = np.broadcast_to(delta, n_labels)

    def partial(batches):
        sums = None
        for x, y in (block for batch in batches for block in unpacked(batch, n_labels)):
            found = []
            for i, label in enumerate(y):
                known = ~np.isnan(label)
                z = np.ones((len(x) + 2, known.sum()))
                z[:-2], z[-1] = x if known.all() else x[:, known], label[known]
                size = np.zeros(0) if theta is None else np.abs(z[-1] - theta[i] @ z[:-1])
                weighted = z if theta is None else z * (c / np.maximum(size, delta[i]))
                found.append(np.append((weighted @ z.T).ravel(), size.sum()))
            sums = np.array(found) + (0 if sums is None else sums)
        if sums is not None:
            yield pd.DataFrame({"g": [sums.ravel()]})

    partials = blocks.mapInPandas(partial, "g array<double>")
    found = partials.select(F.posexplode("g").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    sums = found.sort_values("i")["v"].to_numpy().reshape(n_labels, -1)
    k = math.isqrt(max(sums.shape[1] - 1, 0))
    sums, size = sums[:, : k * k].reshape(-1, k, k), sums[:, -1:].ravel()
    if not k or not sums[:, -2, -2].all():
        raise ValueError("no training rows to fit")
    return sums, size


def solve_least_squares(g: np.ndarray) -> np.ndarray:
    """theta = [w, b] minimising the sum of squared residuals (a minimum-norm solution
    when the design is rank deficient; the fitted values are the same for all)."""
    return np.linalg.pinv(g[:-1, :-1], rcond=1e-12, hermitian=True) @ g[:-1, -1]


def solve_ridge(g: np.ndarray, alpha: float = 1.0) -> np.ndarray:
    """theta = [w, b] minimising squared residuals + alpha |w|^2, intercept unpenalised."""
    p = g.shape[0] - 2
    n = g[p, p]
    sx = g[:p, p]
    sy = g[p, p + 1]
    xx = g[:p, :p] - np.outer(sx, sx) / n
    xy = g[:p, p + 1] - sx * sy / n
    w = np.linalg.solve(xx + alpha * np.eye(p), xy)
    b = (sy - sx @ w) / n
    return np.append(w, b)


def fit_linear_svr(
    prepared: DataFrame, labels: Sequence[str], c: float = 1.0, max_iter: int = 100, tol: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """For each label theta = [w, b] minimising 0.5 (|w|^2 + b^2) + c * sum |y - w.x - b|.

    Majorise-minimise: |r| <= r^2 / (2|r_k|) + |r_k| / 2, so each step solves a
    penalised weighted least-squares problem with weights c / |r_k| and never
    raises the objective. Starts from the penalised least-squares solution; one
    aggregate serves a step of all labels. Returns theta and the objectives at every
    step, and warns of labels whose objective still falls by more than `tol` at the end.
    """
    blocks = _training_blocks(prepared, labels)
    g, _ = weighted_gram_sums(blocks, len(labels))
    one = np.eye(g.shape[1] - 1)
    theta = np.array([np.linalg.solve(c * m[:-1, :-1] + one, c * m[:-1, -1]) for m in g])
    delta = 1e-9 * np.maximum(np.sqrt(np.maximum(g[:, -1, -1], 0) / g[:, -2, -2]), 1e-3)
    best, history = theta, []
    for _ in range(max_iter):
        weighted, residual = weighted_gram_sums(blocks, len(labels), theta, c, delta)
        objective = 0.5 * (theta**2).sum(axis=1) + c * residual
        better = objective <= np.min([objective, *history], axis=0)
        best = np.where(better[:, None], theta, best)
        history.append(objective)
        falling = np.ones(len(labels), bool) if len(history) < 2 else np.abs(history[-2] - objective) > tol * objective
        if not falling.any():
            break
        theta = np.array([np.linalg.solve(m[:-1, :-1] + one, m[:-1, -1]) for m in weighted])
    else:
        named = [t for t, f in zip(labels, falling, strict=True) if f]
        warnings.warn(f"linear support vector fit of {', '.join(named)} stopped after {max_iter} steps", stacklevel=2)
    return best, np.array(history)


def linear_prediction(theta: np.ndarray) -> Column:
    """w.x + b as a SQL expression over the feature vector."""
    w = [float(v) for v in theta[:-1]]
    b = float(theta[-1])
    if not w:
        return F.lit(b)
    weights = F.array(*[F.lit(v) for v in w])
    x = vector_to_array(F.col(FEATURES))
    dot = F.aggregate(F.zip_with(x, weights, lambda a, v: a * v), F.lit(0.0), lambda acc, v: acc + v)
    return dot + F.lit(b)


# --- trees and forests -------------------------------------------------------------------


def tree_depth(spec: ModelSpec) -> int:
    return min(spec.depth or MAX_DEPTH, MAX_DEPTH)


def fit_forest(train: DataFrame, n_trees: int, seed: int, depth: int = MAX_DEPTH):
    """Bootstrap trees that consider every feature at every split."""
    est = RandomForestRegressor(
        featuresCol=FEATURES,
        labelCol=LABEL,
        predictionCol=PREDICTION,
        numTrees=n_trees,
        maxDepth=depth,
        maxBins=MAX_BINS,
        featureSubsetStrategy="all",
        bootstrap=True,
        subsamplingRate=1.0,
        minInstancesPerNode=1,
        cacheNodeIds=True,
        checkpointInterval=10,
        maxMemoryInMB=FIT_MEMORY_MB,
        seed=seed,
    )
    return est.fit(train)
