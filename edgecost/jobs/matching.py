"""Jobs that help to match networks with boards: failures, unmeasured pairs, unseen devices, forest sizes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecost.functions.errors import absolute_error, floored_relative_error, squared_error
from edgecost.functions.parsing import is_feasible, tile_area_strict, to_number
from edgecost.jobs.evaluation import catalogue, distinct_runs
from edgecost.operators import experiments, features, trees
from edgecost.operators.cohorts import GENERAL_ALL
from edgecost.operators.failures import KNOWN_BEFORE, failure_probabilities
from edgecost.schema import EPSILON_FLOOR, MODEL_SEEDS, NUMERIC_TEXT, TARGETS
from edgecost.sources import tables

#: Groups left out in turn that are fitted together.
FOLDS_AT_ONCE = 24


def run_failures(spark: SparkSession, root: str) -> DataFrame:
    """Estimated probability of failure of every run: run_id, split, failed, p_failed."""
    return failure_probabilities(tables.runs(spark, root).select("run_id", "latency", *KNOWN_BEFORE).distinct())


def forest_size_curve(spark: SparkSession, root: str, target: str = "INFERENCE_TIME", tolerance: float = 0.01) -> DataFrame:
    """Held-out errors of forests of 1, 2, 3, ... trees, up to the catalogue's largest.

    One forest is fitted for each seed; smaller ones are its first trees. `chosen` marks the
    smallest forest whose mean absolute error exceeds the largest one's by `tolerance` at most.
    """
    n_trees = max(s.trees or 1 for s in catalogue(spark, root) if s.family == "forest")
    prepared = experiments.prepare_cohort(distinct_runs(spark, root, [target]), GENERAL_ALL, [target])
    (label,) = prepared.labels([target])
    members = trees.forest_members(prepared.frame, label, n_trees, MODEL_SEEDS)
    tested = trees.with_cell(prepared.frame).where((F.col("split") == "Test") & F.col(label).isNotNull())
    tested = tested.select("cell", F.col(label).alias("y")).join(members, "cell").select("seed", "y", "trees")

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for seed, rows in batch.groupby("seed").indices.items():
                y = batch["y"].to_numpy()[rows, None]
                p = np.cumsum(np.stack(batch["trees"].iloc[rows].to_numpy()), axis=1) / np.arange(1, n_trees + 1)
                off = np.abs(p - y)
                found = np.stack([off**2, off, off / np.maximum(np.abs(y), EPSILON_FLOOR), np.ones_like(off)]).sum(axis=1)
                sums[seed] = found + sums.get(seed, 0)
        for seed, (squared, absolute, relative, n) in sums.items():
            yield pd.DataFrame({"seed": seed, "n_trees": np.arange(1, n_trees + 1), "s": squared, "a": absolute, "r": relative, "n": n})

    sums = tested.mapInPandas(errors, "seed int, n_trees int, s double, a double, r double, n double")
    names = {"s": "mse_test", "a": "mae_test", "r": "mape_test"}
    by_seed = sums.groupBy("seed", "n_trees").agg(*[(F.sum(c) / F.sum("n")).alias(name) for c, name in names.items()])
    curve = by_seed.groupBy("n_trees").agg(*[F.avg(name).alias(name) for name in names.values()]).checkpoint(eager=True)
    most = (1 + tolerance) * curve.where(F.col("n_trees") == n_trees).first()["mae_test"]
    chosen = curve.where(F.col("mae_test") <= most).agg(F.min("n_trees")).first()[0]
    return curve.select(F.lit(target.upper()).alias("target"), "n_trees", *names.values(), (F.col("n_trees") == chosen).alias("chosen"))


def unseen_networks_and_boards(spark: SparkSession, root: str, target: str = "INFERENCE_TIME", model: str = "RF10") -> DataFrame:
    """Errors on each network and each board when its runs take no part in training.

    Every group left out is a label of its own that only the other runs have, so one fit
    serves many groups. A group that holds all runs has no row.
    """
    (spec,) = [s for s in catalogue(spark, root) if s.model == model]
    fit = {"depths": [experiments.regressors.tree_depth(spec)]} if spec.family == "tree" else {"sizes": [spec.trees], "seeds": MODEL_SEEDS}
    runs = distinct_runs(spark, root, [target])
    prepared = experiments.prepare_cohort(runs, GENERAL_ALL, [target])
    (label,) = prepared.labels([target])
    known = prepared.frame.where(F.col(label).isNotNull() & ~F.isnan(label)).select("run_id", "features", F.col(label).alias("y"))
    frame = known.join(runs.select("run_id", "network", "platform"), "run_id").withColumn("split", F.lit("Train")).checkpoint(eager=True)

    total, summed = frame.agg(F.count("*"), F.sum("y")).first()
    groups = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("name")) for k in ("network", "platform")]))
    sizes = frame.select(groups.alias("g"), "y").groupBy("g").agg(F.count("*").alias("n"), F.sum("y").alias("s")).collect()
    folds = [(*r["g"], total - r["n"], (summed - r["s"]) / (total - r["n"])) for r in sizes if r["n"] < total]
    cells = trees.with_cell(frame).select("cell", "y", groups.alias("g"))
    parts = []
    for first in range(0, len(folds), FOLDS_AT_ONCE):
        some = folds[first : first + FOLDS_AT_ONCE]
        labels = {f"without_{i}": F.when(F.col(kind) != name, F.col("y")) for i, (kind, name, _, _) in enumerate(some)}
        found = trees.fitted(frame.withColumns(labels), list(labels), **fit)
        predicted = F.explode(F.array(*[c for c in found.columns if c not in ("cell", "target")])).alias("p")
        left_out = F.broadcast(
            spark.createDataFrame([(i, *f) for i, f in enumerate(some)], "target int, kind string, name string, n_train long, mean double")
        )
        held = cells.join(left_out, (F.col("g.kind") == F.col("kind")) & (F.col("g.name") == F.col("name")))
        parts.append(held.join(found.select("cell", "target", predicted), ["cell", "target"]).checkpoint(eager=True))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    per_run = len(MODEL_SEEDS) if spec.family == "forest" else 1
    return scored.groupBy(F.col("kind").alias("held_out_kind"), F.col("name").alias("held_out")).agg(
        F.lit(target.upper()).alias("target"),
        F.lit(model).alias("model"),
        F.first("n_train").alias("n_train"),
        (F.count("*") / per_run).cast("long").alias("n_test"),
        F.avg(F.abs(F.col("mean") - F.col("y"))).alias("baseline_mae"),
        F.avg(squared_error("y", "p")).alias("mse_test"),
        F.avg(absolute_error("y", "p")).alias("mae_test"),
        F.avg(floored_relative_error("y", "p")).alias("mape_test"),
    )


CONFIGURATION = ("ai_task", "network", "version", "input_tile", "num_precision", *NUMERIC_TEXT)
SETUP = ("platform", "engine", "processor")


def cost_matrix(spark: SparkSession, root: str, depth: int = 20) -> DataFrame:
    """All eight costs of every measured configuration on every known board setup, measured there or not.

    A tree for each cost learns from all feasible runs. Pairs that were never measured are led
    down the trees with the runs, as rows without a label. `n_runs` counts a pair's runs.
    """
    runs = distinct_runs(spark, root).where(is_feasible("latency"))
    numbers = [to_number(c).alias(c) for c in (*NUMERIC_TEXT, *TARGETS)]
    texts = ["ai_task", "network", "version", F.trim("input_tile").alias("input_tile"), "num_precision", "platform", "engine"]
    typed = runs.select("run_id", *texts, F.lower("processor").alias("processor"), *numbers).withColumn("tile_area", tile_area_strict("input_tile"))
    typed = typed.checkpoint(eager=True)
    encoder = features.fit_featurizer(typed)

    pair = [*CONFIGURATION, *SETUP]
    measured = typed.dropna(subset=pair)
    setups = measured.select(*SETUP).distinct().collect()  # at most boards times engines times processors
    known = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(SETUP, s, strict=True)]) for s in setups])
    pairs = measured.select(*CONFIGURATION, "tile_area").distinct().withColumn("setup", F.explode(known)).select("*", "setup.*").drop("setup")
    pairs = trees.with_cell(encoder.transform(pairs)).select(*pair, "cell", "features").checkpoint(eager=True)

    learned = encoder.transform(typed).select("run_id", F.lit("Train").alias("split"), *TARGETS, "features")
    asked = pairs.select(F.col("cell").alias("run_id"), F.lit("Pair").alias("split"), *[F.lit(None).cast("double").alias(t) for t in TARGETS], "features")
    found = trees.fitted(learned.unionByName(asked), TARGETS, depths=[depth])
    costs = found.groupBy("cell").agg(*[F.max(F.when(F.col("target") == i, F.col(f"dt_{depth}"))).alias(f"pred_{t}") for i, t in enumerate(TARGETS)])
    counts = measured.groupBy(*pair).agg(F.count("*").alias("n_runs"))
    return pairs.join(counts, pair, "left").join(costs, "cell").select(*pair, F.coalesce("n_runs", F.lit(0)).alias("n_runs"), *[f"pred_{t}" for t in TARGETS])
