"""Regression trees and forests over distinct feature vectors, for several targets at once.

Benchmark runs repeat a limited set of configurations, so the runs of each distinct
feature vector are first summed into one cell: for every tree and target its bootstrap
weight and weighted label. These sums give the same splits as the runs themselves. A
weight is drawn from the hash of run, seed and tree number, so a forest depends neither
on partitioning nor on the size of the largest forest.

A task grows a few trees over all cells if there are at most ``MOST_CELLS``. Of more
cells, the upper nodes of each tree are split from sums by tree, node, feature and value
that Spark adds up, and a task grows only what lies below one node that is small enough.
Both ways follow the same rule, so the limit moves work without changing a tree.

Cells that hold no training run are led down the trees with the others, which
scores them without a second pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tasks run this module's helpers; shipping it by value keeps executors from needing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Trees that one task grows for each target; their weights travel together.
TREES_PER_TASK = 10
#: Runs that one task sums into cells.
RUNS_PER_TASK = 100_000
#: Distinct feature vectors below one node up to which a task holds them all.
MOST_CELLS = 50_000
#: Cells times trees that are grown in step.
STEP = 40_000
#: Gains this close count as equal, relative to the largest gain and to the node's own term;
#: the first feature wins, indicators before numbers, and then the least value.
TIE, NOISE = 1e-9, 1e-12

#: Probabilities that a run is drawn at most 0, 1, 2, ... times.
_drawn = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))


def bootstrap_weights(run_ids: np.ndarray, seed: int, trees: np.ndarray) -> np.ndarray:
    """How often each run (row) is drawn for each tree (column): Poisson with mean 1."""
    with np.errstate(over="ignore"):
        stream = _mixed(trees.astype(np.uint64) + np.uint64(seed + 1) * np.uint64(0x9E3779B97F4A7C15))
        drawn = _mixed(_mixed(run_ids.astype(np.int64).view(np.uint64))[:, None] ^ stream[None, :])
    chance = (drawn >> np.uint64(11)) * 2.0**-53
    times = np.zeros(chance.shape, np.uint8)
    for most in _drawn[: np.searchsorted(_drawn, chance.max(initial=0), "right")]:  # faster than to search for each
        times += chance >= most
    return times.astype(float)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# --- growing trees within a task ------------------------------------------------------------


def grown(x: np.ndarray, weight: np.ndarray, label: np.ndarray, depths: Sequence[int], flags: np.ndarray | None = None) -> np.ndarray:
    """Predictions for each row of x by squared-error trees: rows by trees by depth limits.

    `weight` and `label` have a column for each tree; `label` holds the labels' weighted
    sums. Rows without weight are predicted but teach nothing. All nodes of a level are
    split at once, for all trees, at the midpoint between neighbouring values; a leaf may
    hold a single run. `flags` tells which features are indicators (0 or 1 everywhere).
    """
    n, trees = weight.shape
    if flags is None:
        flags = ((x == 0) | (x == 1)).all(axis=0)
    flag_columns, number_columns = np.flatnonzero(flags), np.flatnonzero(~flags)
    ones = _set_flags(x[:, flag_columns])
    numbers = np.ascontiguousarray(x[:, number_columns].T)
    w, s = weight.T.ravel(), label.T.ravel()
    entry, idle = np.flatnonzero(w > 0), np.flatnonzero(w == 0)
    place = np.cumsum(w > 0) - 1
    orders = []  # for each number, the entries by node and value
    for values in numbers:
        by_value = (np.arange(trees)[:, None] * n + np.argsort(values, kind="stable")).ravel()
        orders.append(place[by_value[w[by_value] > 0]])
    w, s, cell, idle_cell = w[entry], s[entry], entry % n, idle % n
    node, idle_node, nodes = entry // n, idle // n, trees
    value, out = np.zeros(n * trees), np.zeros((len(depths), n * trees))
    for depth in range(max(depths) + 1):
        total, summed = np.bincount(node, w, nodes), np.bincount(node, s, nodes)
        mean = summed / total
        value[entry], value[idle] = mean[node], mean[idle_node]
        out[[i for i, d in enumerate(depths) if d >= depth]] = value
        if depth == max(depths):
            break
        split, feature, threshold = _splits(
            (ones, flag_columns), (numbers, number_columns, orders), cell, node, w, s, total, summed, summed * mean
        )
        nodes = 2 * int(split.sum())
        if not nodes:
            break
        number = 2 * (np.cumsum(split) - 1)
        keep = split[node]
        place = np.cumsum(keep) - 1
        entry, cell, w, s, node = entry[keep], cell[keep], w[keep], s[keep], node[keep]
        node = number[node] + (x[cell, feature[node]] > threshold[node])
        small = node.astype(np.uint16) if nodes < 1 << 16 else node
        for i, order in enumerate(orders):
            order = place[order[keep[order]]]
            orders[i] = order[np.argsort(small[order], kind="stable")]
        keep = split[idle_node]
        idle, idle_cell, idle_node = idle[keep], idle_cell[keep], idle_node[keep]
        idle_node = number[idle_node] + (x[idle_cell, feature[idle_node]] > threshold[idle_node])
    return out.reshape(len(depths), trees, n).transpose(2, 1, 0)


def _set_flags(flags: np.ndarray) -> np.ndarray:
    """The indicators that each row sets, a column for each row, filled up with their number."""
    at, column = np.nonzero(flags)
    counts = np.bincount(at, minlength=len(flags))
    ones = np.full((len(flags), counts.max(initial=0)), flags.shape[1])
    ones[np.arange(ones.shape[1]) < counts[:, None]] = column
    return np.ascontiguousarray(ones.T)


def _splits(flags, numbers, cell, node, w, s, total, summed, base) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node whether it splits, by which feature and above which value."""
    (ones, flag_columns), (values_of, number_columns, orders) = flags, numbers
    nodes = np.arange(len(total))
    of, flag, flag_gain = _flag_gains(ones, len(flag_columns), cell, node, w, s, total, summed, base)
    gain, cut = np.full((len(orders) + 1, len(total)), -np.inf), np.full((len(orders) + 1, len(total)), 0.5)
    _raise(gain[0], of, flag_gain)
    begins = np.concatenate([[0], np.cumsum(np.bincount(node, minlength=len(total)))])
    for i, (values, order) in enumerate(zip(values_of, orders, strict=True), 1):
        n, v = node[order], values[cell[order]]
        ends = np.flatnonzero((v[1:] != v[:-1]) & (n[1:] == n[:-1]))
        if not len(ends):
            continue
        below_w, below_s = (np.concatenate([[0.0], np.cumsum(a[order])]) for a in (w, s))
        n = n[ends]
        wl, sl = below_w[ends + 1] - below_w[begins[n]], below_s[ends + 1] - below_s[begins[n]]
        gains = sl * sl / wl + (summed[n] - sl) ** 2 / (total[n] - wl) - base[n]
        _raise(gain[i], n, gains)
        chosen = np.flatnonzero(gains >= _nearly(gain[i], base)[n])[::-1]  # the first of each node is set last
        cut[i, n[chosen]] = (v[ends[chosen]] + v[ends[chosen] + 1]) / 2
    most = gain.max(axis=0)
    near = _nearly(most, base)
    which = np.argmax(gain >= near, axis=0)
    feature, threshold = np.append(-1, number_columns)[which], cut[which, nodes]
    chosen = np.flatnonzero(flag_gain >= near[of])[::-1]
    feature[of[chosen]], threshold[of[chosen]] = flag_columns[flag[chosen]], 0.5
    return most > 10 * NOISE * base + 1e-300, feature, threshold


def _nearly(gain: np.ndarray, base: np.ndarray) -> np.ndarray:
    return gain - TIE * np.abs(gain) - NOISE * base


def _raise(best: np.ndarray, of: np.ndarray, gains: np.ndarray) -> None:
    """Set the largest gain of each node; those of one node are neighbours."""
    if len(of):
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        best[of[first]] = np.maximum.reduceat(gains, first)


def _flag_gains(ones, m, cell, node, w, s, total, summed, base) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node, indicator and gain of every split by an indicator that leaves weight on both sides."""
    several = np.bincount(node, minlength=len(total)) > 1
    some = several[node]
    begin = (np.cumsum(several) - 1)[node[some]] * (m + 1)
    key, size = (ones[:, cell[some]] + begin).ravel(), int(several.sum()) * (m + 1)
    w1, s1 = (np.bincount(key, np.tile(a[some], len(ones)), size) for a in (w, s))
    found = np.flatnonzero(w1)
    of, flag = np.divmod(found, m + 1)
    of, w1, s1 = np.flatnonzero(several)[of], w1[found], s1[found]
    w0 = total[of] - w1
    both = (w0 > 0) & (flag < m)
    of, flag, w1, s1, w0 = of[both], flag[both], w1[both], s1[both], w0[both]
    return of, flag, s1 * s1 / w1 + (summed[of] - s1) ** 2 / w0 - base[of]


# --- splitting large nodes with Spark -------------------------------------------------------


@dataclass
class UpperNodes:
    """Nodes of all trees that hold too many cells for a task.

    A node is known by its tree and its number: 0 is a root, and those below node i are
    2i + 1 and 2i + 2. A feature of -1 marks a leaf.
    """

    key: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    feature: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    cut: np.ndarray = field(default_factory=lambda: np.zeros(0))
    mean: np.ndarray = field(default_factory=lambda: np.zeros(0))
    cells: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, rows: pd.DataFrame) -> None:
        key = np.concatenate([self.key, rows["tree"].to_numpy(np.int64) << 32 | rows["node"].to_numpy(np.int64)])
        order = np.argsort(key)
        self.key = key[order]
        for name in ("feature", "cut", "mean", "cells"):
            setattr(self, name, np.concatenate([getattr(self, name), rows[name].to_numpy()])[order])

    def lead(self, x: np.ndarray, tree: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Level by level, the node that each row of x has reached and its place in this table, or -1."""
        node = np.zeros(len(x), np.int64)
        while True:
            at = np.searchsorted(self.key, tree << 32 | node)
            at = np.where(np.append(self.key, -1)[at] == (tree << 32 | node), at, -1)
            yield node, at
            inner = np.flatnonzero((at >= 0) & (np.append(self.feature, -1)[at] >= 0))
            if not len(inner):
                return
            by = at[inner]
            node = node.copy()
            node[inner] = 2 * node[inner] + 1 + (x[inner, self.feature[by]] > self.cut[by])


def _each_tree(batch: pd.DataFrame, targets: int, widths: Sequence[int]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Block, number of the tree within it, rows, weights and labels of each tree in a batch of cells."""
    for block, rows in batch.groupby("block").indices.items():
        width = widths[block]
        sums = np.frombuffer(b"".join(batch["sums"].iloc[rows]), float).reshape(len(rows), targets, 2, width)
        for t in range(targets * width):
            if width == 1 or t % width < width - 1:  # the last column of a forest is no tree
                yield int(block), t, rows, sums[:, t // width, 0, t % width], sums[:, t // width, 1, t % width]


def split_large_nodes(sums: DataFrame, targets: int, widths: Sequence[int], flags: np.ndarray, depth: int, most_cells: int) -> UpperNodes:
    """Split every node with more than `most_cells` cells from sums by tree, node, feature and value.

    One Spark job a level. Only the chosen splits reach the driver: at most a few for each
    `most_cells` cells of a tree.
    """
    upper = UpperNodes()
    size = targets * max(widths)
    order = np.argsort(np.argsort(~flags, kind="stable"))

    for level in range(depth + 1):

        def reached(batches: Iterator[pd.DataFrame], level=level) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x = np.frombuffer(b"".join(batch["x"]), float).reshape(len(batch), -1)
                for block, t, rows, w, s in _each_tree(batch, targets, widths):
                    *_, (node, _) = upper.lead(x[rows], block * size + t)
                    now = np.flatnonzero(node + 1 >= 1 << level)
                    if len(now):
                        tree = {"tree": block * size + t, "node": node[now], "w": w[now], "s": s[now]}
                        yield pd.DataFrame(tree | {"x": list(x[rows[now]])})

        rows = sums.mapInPandas(reached, "tree long, node long, w double, s double, x array<double>")
        found = _best_splits(rows, flags, order).toPandas()
        large = found[found["cells"] > most_cells].copy()
        if not len(large):
            break
        leaf = ~(large["gain"] > 10 * NOISE * large["base"] + 1e-300) | (level == depth)
        large.loc[leaf, "feature"] = -1
        upper.add(large.fillna({"feature": -1, "cut": 0.0}).astype({"feature": int}))
    return upper


def _best_splits(rows: DataFrame, flags: np.ndarray, order: np.ndarray) -> DataFrame:
    """The best split of each (tree, node) by the rule of `grown`: tree, node, cells, mean, base, gain, feature, cut."""
    node = ["tree", "node"]
    totals = rows.groupBy(*node).agg(F.count("*").alias("cells"), F.sum("w").alias("tw"), F.sum("s").alias("ts"))
    totals = totals.withColumn("base", F.col("ts") * F.col("ts") / F.col("tw"))
    is_flag = F.element_at(F.array(*[F.lit(bool(f)) for f in flags]), F.col("feature") + 1)
    values = rows.where("w > 0").select(*node, "w", "s", F.posexplode("x").alias("feature", "value"))
    values = values.where(~is_flag | (F.col("value") != 0)).groupBy(*node, "feature", "value").agg(F.sum("w").alias("w"), F.sum("s").alias("s"))
    rising = Window.partitionBy(*node, "feature").orderBy("value")
    gains = (
        values.select(
            *node,
            "feature",
            F.sum("w").over(rising).alias("w1"),
            F.sum("s").over(rising).alias("s1"),
            F.when(is_flag, 0.5).otherwise((F.col("value") + F.lead("value").over(rising)) / 2).alias("cut"),
        )
        .join(totals, node)
        .where((F.col("w1") < F.col("tw")) & F.col("cut").isNotNull())
        .withColumn("gain", F.expr("s1 * s1 / w1 + (ts - s1) * (ts - s1) / (tw - w1) - base"))
    )
    near = F.expr(f"gain >= most - {TIE} * abs(most) - {NOISE} * base")
    by_feature = Window.partitionBy(*node, "feature")
    best = gains.withColumn("most", F.max("gain").over(by_feature)).where(near)
    best = best.groupBy(*node, "feature", "base").agg(F.min("cut").alias("cut"), F.max("gain").alias("gain"))
    rank = F.element_at(F.array(*[F.lit(int(r)) for r in order]), F.col("feature") + 1)
    best = best.withColumn("most", F.max("gain").over(Window.partitionBy(*node))).where(near)
    best = best.groupBy(*node).agg(F.min(F.struct(rank.alias("rank"), "feature", "cut")).alias("first"), F.max("gain").alias("gain"))
    return totals.join(best, node, "left").select(
        *node, "cells", (F.col("ts") / F.col("tw")).alias("mean"), "base", "gain", "first.feature", "first.cut"
    )


# --- fitting --------------------------------------------------------------------------------


def fitted(
    prepared: DataFrame,
    labels: Sequence[str],
    depths: Sequence[int] = (),
    sizes: Sequence[int] = (),
    seeds: Sequence[int] = (),
    most_cells: int = MOST_CELLS,
    depth: int = 30,
) -> DataFrame:
    """Predictions for each distinct feature vector and label column, learned from the Train rows.

    Columns: cell (the hash of the vector), target (the label's place in `labels`), dt_<depth>
    for the tree of each depth limit, and rf_<size>_s<seed> for the mean of the first trees
    of each seed, which grow to `depth`. Runs without a label are left out for that label only.
    """
    parts, blocks, ranges = _fitted_parts(prepared, labels, depths, sizes, seeds, most_cells, depth)
    seed = F.element_at(F.array(*[F.lit(s) for s, _ in blocks]), F.col("block") + 1)
    columns = {f"dt_{d}": (-1, i, 1) for i, d in enumerate(depths)}
    columns |= {f"rf_{k}_s{seed}": (seed, i, k) for seed in seeds for i, k in enumerate(sizes)}
    least, mean, most = (F.element_at(F.array(*[F.lit(r[i]) for r in ranges]), F.first("target") + 1) for i in range(3))

    def predicted(s: int, i: int, k: int) -> Column:
        """The mean of k trees; rounding must not carry it past the labels."""
        return F.greatest(F.least(F.sum(F.when(seed == s, F.col(f"p{i}"))) / k + mean, most), least)

    return parts.groupBy("cell", "target").agg(*[predicted(*of).alias(name) for name, of in columns.items()])


def forest_members(
    prepared: DataFrame, label: str, n_trees: int, seeds: Sequence[int], most_cells: int = MOST_CELLS, depth: int = 30
) -> DataFrame:
    """What each tree of each seed's forest predicts for each distinct vector: cell, seed, trees (in their order)."""
    parts, blocks, ((_, center, _),) = _fitted_parts(prepared, [label], (), None, seeds, most_cells, depth, n_trees)
    sums = parts.groupBy("cell", "block").agg(*[F.sum(f"p{i}").alias(f"p{i}") for i in range(TREES_PER_TASK)])
    seed = F.element_at(F.array(*[F.lit(s) for s, _ in blocks]), F.col("block") + 1)
    own = F.struct("block", F.array(*[F.col(f"p{i}") + center for i in range(TREES_PER_TASK)]).alias("p"))
    found = sums.groupBy("cell", seed.alias("seed")).agg(F.flatten(F.array_sort(F.collect_list(own))["p"]).alias("trees"))
    return found.withColumn("trees", F.slice("trees", 1, n_trees))


def _fitted_parts(prepared, labels, depths, sizes, seeds, most_cells, depth, n_trees=0) -> tuple[DataFrame, list[tuple[int, int]], list[tuple[float, float, float]]]:
    """Partial sums of predictions by cell, target and block of trees; the blocks; each label's least, mean and largest value.

    The sums are of differences from the mean.

    Without `sizes` the columns hold single trees instead.
    """
    prepared = with_cell(prepared)
    usable = [(F.col("split") == "Train") & F.col(y).isNotNull() & ~F.isnan(F.col(y).cast("double")) for y in labels]
    learned = [F.when(u, F.col(y).cast("double")) for u, y in zip(usable, labels, strict=True)]
    row = prepared.agg(F.approx_count_distinct("cell", 0.01), F.count("*"), *[f(y) for y in learned for f in (F.min, F.avg, F.max)]).first()
    cells, runs, ranges = row[0], row[1], [row[i : i + 3] for i in range(2, len(row), 3)]
    centers = [mean for _, mean, _ in ranges]
    if None in centers:
        raise ValueError(f"no training rows to fit {labels[centers.index(None)]}")
    largest = n_trees or max(sizes, default=0)
    blocks = [(-1, 0)] * bool(depths) + [(seed, first) for seed in seeds for first in range(0, largest, TREES_PER_TASK)]
    widths = [1 if seed < 0 else TREES_PER_TASK + 1 for seed, _ in blocks]
    y = F.array(*[y - c for y, c in zip(learned, centers, strict=True)])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            cell, run = batch["cell"].to_numpy(), batch["run_id"].to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            x = [_unfolded(v) for v in batch["x"].take(pa.array(first)).to_pylist()]
            y = batch["y"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(batch), -1)
            once = (~np.isnan(y)).astype(float)[:, :, None]
            y = np.nan_to_num(y)[:, :, None]
            for number, (seed, start) in enumerate(blocks):
                drawn = np.ones((len(y), 1)) if seed < 0 else bootstrap_weights(run, seed, start + np.arange(TREES_PER_TASK))
                if seed >= 0:
                    drawn = np.append(drawn, np.ones((len(y), 1)), axis=1)
                weights = drawn[:, None] * once
                sums = np.add.reduceat(np.stack([weights, weights * y], axis=2), first)
                columns = [np.full(len(first), number, np.int32), cell[first], pa.array(x, pa.binary()), pa.array([r.tobytes() for r in sums], pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "cell", "x", "sums"])

    # ranges keep a cell's runs together, and split a cell that holds many
    near = prepared.select("cell", "run_id", y.alias("y"), F.unwrap_udt("features").alias("x"))
    near = near.repartitionByRange(max(1, -(-runs // RUNS_PER_TASK)), "cell", "run_id").sortWithinPartitions("cell", "run_id")
    sums = near.mapInArrow(summed, "block int, cell long, x binary, sums binary")
    upper, flags = UpperNodes(), None
    if cells > most_cells:
        sums = sums.groupBy("block", "cell").applyInPandas(_whole_cell, sums.schema).checkpoint(eager=True)
        flags = _indicators(prepared.select(vector_to_array("features").alias("x")))
        upper = split_large_nodes(sums, len(labels), widths, flags, max([*depths, *([depth] if seeds else [])]), most_cells)
    parts = _grown_parts(sums, blocks, widths, len(labels), depths, sizes, depth, upper, flags, most_cells)
    return parts, blocks, ranges


def _unfolded(vector: dict) -> bytes:
    """All numbers of a vector of which Spark may keep only those that are not 0."""
    if vector["indices"] is None:
        return np.array(vector["values"], float).tobytes()
    x = np.zeros(vector["size"])
    x[vector["indices"]] = vector["values"]
    return x.tobytes()


def _whole_cell(parts: pd.DataFrame) -> pd.DataFrame:
    """The sums of one cell, of which several tasks may have added up a part."""
    total = sum(np.frombuffer(s) for s in parts["sums"])
    return parts.iloc[:1].assign(sums=[total.tobytes()])


def _indicators(rows: DataFrame) -> np.ndarray:
    """Which features are 0 or 1 in all rows."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                yield pd.DataFrame({"feature": np.arange(x.shape[1]), "flag": ((x == 0) | (x == 1)).all(axis=0)})

    found = rows.select("x").mapInPandas(check, "feature int, flag boolean").groupBy("feature").agg(F.min("flag").alias("flag"))
    return found.toPandas().sort_values("feature")["flag"].to_numpy(bool)


def _grown_parts(sums, blocks, widths, targets, depths, sizes, depth, upper, flags, most_cells) -> DataFrame:
    """Sums of tree predictions by cell, target and block, in columns p0, p1, ..., one row for each group grown."""
    size = targets * max(widths)
    names = max(len(depths), TREES_PER_TASK if sizes is None else len(sizes))

    def handed_over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The cells below each small node of each tree, with the node's own and its ancestors' means."""
        for batch in batches:
            x, cell = np.frombuffer(b"".join(batch["x"]), float).reshape(len(batch), -1), batch["cell"].to_numpy()
            for block, t, rows, w, s in _each_tree(batch, targets, widths):
                limits = depths if blocks[block][0] < 0 else [depth]
                above, level = np.full((len(rows), len(limits)), np.nan), np.zeros(len(rows), int)
                for k, (node, at) in enumerate(upper.lead(x[rows], block * size + t)):
                    level[node + 1 >= 1 << k] = k
                    leaf = (at >= 0) & (np.append(upper.feature, -1)[at] < 0)
                    for i, limit in enumerate(limits):
                        now = (at >= 0) & (leaf | (limit == k)) & np.isnan(above[:, i])
                        above[now, i] = upper.mean[at[now]]
                chunk = np.where(leaf, cell[rows] % np.append(upper.cells // most_cells + 1, 1)[at], -1)
                known = {"block": block, "tree": t, "node": node, "chunk": chunk, "level": level, "cell": cell[rows]}
                known |= {"x": batch["x"].to_numpy()[rows], "sums": [r.tobytes() for r in np.stack([w, s], axis=1)]}
                yield pd.DataFrame(known | {"above": [r.tobytes() for r in above]})

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        block = int(group["block"].iloc[0])
        seed, start = blocks[block]
        cells, first, of = np.unique(group["cell"].to_numpy(), return_index=True, return_inverse=True)
        x = np.frombuffer(b"".join(group["x"].iloc[first]), float).reshape(len(cells), -1)
        parts = np.frombuffer(b"".join(group["sums"]), float).reshape(len(group), -1)
        total = np.zeros((len(cells), parts.shape[1]))
        np.add.at(total, of, parts)
        limits = list(depths) if seed < 0 else [depth]
        if "tree" in group:
            trees = [divmod(int(group["tree"].iloc[0]), widths[block])]
            above = np.frombuffer(b"".join(group["above"].iloc[first]), float).reshape(len(cells), 1, -1)
            level = int(group["level"].iloc[0])
            open_ = [i for i, d in enumerate(limits) if d > level or np.isnan(above[:, 0, i]).any()]
            found = above.copy()
            if open_ and group["chunk"].iloc[0] < 0:
                found[:, :, open_] = grown(x, total[:, :1], total[:, 1:], [limits[i] - level for i in open_], flags)
        else:
            weight, label = total.reshape(len(cells), targets, 2, -1).transpose(2, 0, 1, 3)
            trees = [(k, t) for k in range(targets) for t in range(max(1, widths[block] - 1))]
            drew = weight.any(axis=0)
            at = [(k, t if drew[k, t] else -1) for k, t in trees]  # a tree that drew no run learns from all
            weight, label = (np.stack([a[:, k, t] for k, t in at], axis=1) for a in (weight, label))
            step = max(1, STEP // len(cells))
            found = [grown(x, weight[:, i : i + step], label[:, i : i + step], limits, flags) for i in range(0, len(at), step)]
            found = np.concatenate(found, axis=1)
        out = []
        for k in sorted({k for k, _ in trees}):
            mine = [i for i, (target, _) in enumerate(trees) if target == k]
            sums = np.zeros((len(cells), names))
            if seed < 0:
                sums[:, : len(limits)] = found[:, mine[0]]
            elif sizes is None:
                for i in mine:
                    sums[:, trees[i][1]] = found[:, i, 0]
            else:
                for i, most in enumerate(sizes):
                    sums[:, i] = found[:, [j for j in mine if start + trees[j][1] < most], 0].sum(axis=1)
            out.append(pd.DataFrame({"cell": cells, "target": k, "block": block} | {f"p{i}": sums[:, i] for i in range(names)}))
        return pd.concat(out, ignore_index=True)

    schema = "cell long, target int, block int, " + ", ".join(f"p{i} double" for i in range(names))
    if not len(upper.key):
        return sums.repartition(len(blocks), "block").groupBy("block").applyInPandas(grow, schema)
    below = "block int, tree int, node long, chunk long, level int, cell long, x binary, sums binary, above binary"
    return sums.mapInPandas(handed_over, below).groupBy("block", "tree", "node", "chunk").applyInPandas(grow, schema)


def with_cell(prepared: DataFrame) -> DataFrame:
    """The prepared rows with `cell`, the key of `fitted` predictions, if they lack it."""
    return prepared if "cell" in prepared.columns else prepared.withColumn("cell", F.xxhash64(vector_to_array("features")))
