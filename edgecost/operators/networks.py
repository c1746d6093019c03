"""Dense ReLU networks for several targets, trained with the relative-error loss.

The networks of one architecture, one for each seed and target, train side by side: each
layer is one stacked matrix product, and those of one seed share batches. Every architecture
trains on each part of the training rows by itself. A part holds about
``ROWS_PER_PART`` rows; over several parts, each epoch starts from the mean of the
states that the parts reached, weighted by their rows. One Spark job trains all networks
for an epoch, or for all epochs if there is a single part and nothing to average.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgecost.operators.blocks import stored_blocks, unpacked

# Tasks run this module's numpy helpers; shipping it by value keeps executors from needing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_PART = 20_000
#: A task trains up to so many parts one after another, since each task has a cost of its own in every epoch.
PARTS_PER_TASK = 10
BATCH = 64
ADAM = {"rate": 0.001, "beta1": 0.9, "beta2": 0.999, "eps": 1e-7}

#: Moments below TINY become 0 every FLUSH steps. Those of idle units would else fade into numbers so small that arithmetic is slow.
TINY, FLUSH = 1e-30, 100

#: Weights and biases of each layer.
Layers = list[tuple[np.ndarray, np.ndarray]]
#: An architecture (widths of the hidden layers) and a seed.
Stack = tuple[tuple[int, ...], int]


def initial_weights(n_in: int, hidden: Sequence[int], seed: int) -> np.ndarray:
    """Glorot-uniform weights and zero biases of one network, layer after layer."""
    rng, parts, widths = np.random.default_rng(seed), [], [n_in, *hidden, 1]
    for a, b in zip(widths, widths[1:]):
        limit = math.sqrt(6 / (a + b))
        parts += [rng.uniform(-limit, limit, a * b), np.zeros(b)]
    return np.concatenate(parts)


def layers(params: np.ndarray, n_in: int, hidden: Sequence[int]) -> Layers:
    """Views of the weights and biases of each layer, for a stack of networks (the last axis holds one)."""
    out, at, widths = [], 0, [n_in, *hidden, 1]
    for a, b in zip(widths, widths[1:]):
        weights, biases = params[..., at : at + a * b], params[..., at + a * b : at + a * b + b]
        out.append((weights.reshape(*params.shape[:-1], a, b), biases[..., None, :]))
        at += a * b + b
    return out


def outputs(params: np.ndarray, hidden: Sequence[int], x: np.ndarray) -> np.ndarray:
    """Predictions of a stack of networks for the rows of x: networks by rows."""
    *inner, (weights, biases) = layers(params, x.shape[-1], hidden)
    for w, b in inner:
        x = np.maximum(x @ w + b, 0)
    return (x @ weights + biases)[..., 0]


def relative_loss(predicted: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sum of 100 |p - y| / max(|y|, 1e-7) over the labels of each network; missing ones are nan."""
    return np.nansum(100 * np.abs(predicted - y) / np.maximum(np.abs(y), 1e-7), axis=-1, dtype=float)


def loss_slopes(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The labels, missing ones as 0, and how steeply the mean loss of each row's batch rises with its error.

    Slopes are doubles, so that gradients are added up in double precision.
    """
    known = ~np.isnan(y)
    starts = np.arange(0, y.shape[-1], BATCH)
    counts = np.maximum(np.add.reduceat(known, starts, axis=-1, dtype=int), 1)
    y = np.where(known, y, 0)
    return y, np.where(known, 100 / np.maximum(np.abs(y), 1e-7), 0) / np.repeat(counts, BATCH, axis=-1)[..., : y.shape[-1]]


def gradient(params: np.ndarray, hidden: Sequence[int], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the mean loss of each network over a batch."""
    out = np.empty_like(params)
    set_gradient(layers(out, x.shape[-1], hidden), layers(params, x.shape[-1], hidden), x, *loss_slopes(y))
    return out


def set_gradient(out: Layers, stack: Layers, x: np.ndarray, y: np.ndarray, slopes: np.ndarray) -> None:
    """Write the gradient of a batch into the layers of `out`; small arrays make each call count, so there are few."""
    seen = [x]
    for w, b in stack:
        x = x @ w
        x += b
        if len(seen) < len(stack):
            np.maximum(x, 0, out=x)
            seen.append(x)
    x -= y[..., None]
    back = np.sign(x, out=x) * slopes[..., None]
    for i in range(len(stack) - 1, -1, -1):
        out[i][0][:] = seen[i].swapaxes(-1, -2) @ back
        out[i][1][:] = back.sum(axis=-2, keepdims=True)
        if i:
            back = back @ stack[i][0].swapaxes(-1, -2)
            back *= seen[i] > 0


def trained(state: np.ndarray, steps: int, hidden: Sequence[int], x: np.ndarray, y: np.ndarray, orders: np.ndarray) -> int:
    """One epoch of Adam over batches of the rows, in place; `state` holds weights and both moments.

    They have the axes seed, label and weight; `orders` has the order of the rows for each seed.
    Returns the number of steps taken since the start of training.
    """
    params, first, second = state
    rate, b1, b2, eps = ADAM.values()
    x, (y, slopes) = x[orders][:, None], loss_slopes(np.ascontiguousarray(np.swapaxes(y[:, orders], 0, 1)))
    g, change = np.empty_like(params), np.empty_like(params)
    stack, slots = layers(params, x.shape[-1], hidden), layers(g, x.shape[-1], hidden)
    for start in range(0, orders.shape[1], BATCH):
        now = slice(start, start + BATCH)
        set_gradient(slots, stack, x[:, :, now], y[..., now], slopes[..., now])
        if steps % FLUSH == 0:
            first[np.abs(first) < TINY] = 0
            second[second < TINY] = 0
        steps += 1
        np.subtract(g, first, out=change)
        change *= 1 - b1
        first += change
        g *= g
        g -= second
        g *= 1 - b2
        second += g
        np.sqrt(second, out=g)
        g += eps
        np.multiply(first, rate * math.sqrt(1 - b2**steps) / (1 - b1**steps), out=change)
        change /= g
        params -= change
    return steps


def train_networks(
    prepared: DataFrame,
    labels: Sequence[str],
    stacks: Sequence[Stack],
    epochs: int = 50,
    rows_per_part: int = ROWS_PER_PART,
) -> tuple[dict[Stack, np.ndarray], dict[Stack, np.ndarray]]:
    """Train a network of each stack for each label column on the Train rows.

    Returns the weights of each stack (one row a label) and its mean losses before
    training and after every epoch.
    """
    rows = prepared.where("split = 'Train'")
    parts = max(1, math.ceil(rows.count() / rows_per_part))
    dealt = stored_blocks(rows.repartitionByRange(parts, F.xxhash64("run_id")).sortWithinPartitions("run_id"), labels)
    parts = dealt.rdd.getNumPartitions()
    sample = dealt.first()
    if sample is None:
        raise ValueError("no training rows to fit")
    seeds: dict[tuple[int, ...], list[int]] = {}
    for hidden, seed in stacks:
        seeds.setdefault(hidden, []).append(seed)
    shapes = list(seeds)
    first = [np.array([[initial_weights(len(sample["flags"]), h, seed)] * len(labels) for seed in seeds[h]]) for h in shapes]
    state = [np.float32([w, 0 * w, 0 * w]) for w in first]
    dealt = dealt.withColumn("part", F.spark_partition_id())
    everywhere = dealt.withColumn("shape", F.lit(0))
    for i in range(1, len(shapes)):
        everywhere = everywhere.union(dealt.withColumn("shape", F.lit(i)))
    tasks = parts * len(shapes)
    together = min(PARTS_PER_TASK, math.ceil(tasks / (2 * dealt.sparkSession.sparkContext.defaultParallelism)))
    everywhere = everywhere.coalesce(math.ceil(tasks / together))
    schema = "shape int, n double, steps double, losses binary, state binary"
    at_once = epochs if parts == 1 else 1
    steps, losses = [0] * len(shapes), [[] for _ in shapes]

    for epoch in range(0, epochs, at_once):

        def train(batches: Iterator[pd.DataFrame], state=state, steps=steps, epoch=epoch) -> Iterator[pd.DataFrame]:
            data = [b for b in batches if len(b)]
            if not data:
                return
            sums = {}
            for (i, part), blocks in pd.concat(data).groupby(["shape", "part"]):
                x, y = (np.concatenate(a, axis=1) for a in zip(*unpacked(blocks, len(labels), np.float32), strict=True))
                hidden, x, now, taken = shapes[i], np.ascontiguousarray(x.T), state[i].copy(), steps[i]
                found = [relative_loss(outputs(now[0], hidden, x), y)]
                for k in range(epoch, epoch + at_once):
                    orders = np.array([np.random.default_rng([seed, k, part]).permutation(len(x)) for seed in seeds[hidden]])
                    taken = trained(now, taken, hidden, x, y, orders)
                    found.append(relative_loss(outputs(now[0], hidden, x), y))
                reached = len(x), taken * len(x), np.array(found), now.astype(float) * len(x)
                sums[i] = [a + b for a, b in zip(sums.get(i, [0] * 4), reached, strict=True)]
            for i, (n, taken, found, now) in sums.items():
                yield pd.DataFrame({"shape": [i], "n": n, "steps": taken, "losses": [found.tobytes()], "state": [now.tobytes()]})

        def add(found: pd.DataFrame) -> pd.DataFrame:
            sums = {c: [sum(np.frombuffer(b) for b in found[c]).tobytes()] for c in ("losses", "state")}
            return pd.DataFrame({"shape": found["shape"].iloc[:1], "n": found["n"].sum(), "steps": found["steps"].sum()} | sums)

        state, steps = list(state), list(steps)
        for r in everywhere.mapInPandas(train, schema).groupBy("shape").applyInPandas(add, schema).collect():
            i = r["shape"]
            state[i] = np.float32(np.frombuffer(r["state"]).reshape(state[i].shape) / r["n"])
            steps[i] = round(r["steps"] / r["n"])
            losses[i] += list(np.frombuffer(r["losses"]).reshape(-1, *state[i].shape[1:3])[bool(epoch) :] / r["n"])
    at = {(hidden, seed): (i, j) for i, hidden in enumerate(shapes) for j, seed in enumerate(seeds[hidden])}
    weights = {s: state[at[s][0]][0, at[s][1]] for s in stacks}
    return weights, {s: np.array(losses[at[s][0]])[:, at[s][1]] for s in stacks}


def network_predictions(prepared: DataFrame, networks: dict[Stack, np.ndarray], keep: Sequence[str]) -> DataFrame:
    """The kept columns and `p`: the predictions of each stack in turn, for each of its labels."""
    columns = prepared.select(*keep, vector_to_array("features", "float32").alias("x"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            p = np.concatenate([outputs(w, hidden, x) for (hidden, _), w in networks.items()]).T
            lists = pa.ListArray.from_arrays(np.arange(len(p) + 1, dtype=np.int32) * p.shape[1], p.ravel().astype(float))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), lists], [*keep, "p"])

    return columns.mapInArrow(score, columns.drop("x").schema.add("p", T.ArrayType(T.DoubleType())))
