"""Experiments: prepare a cohort, fit catalogue models for its targets, score every run.

An experiment is a (study, cohort, target) triple. A cohort is prepared once for all its
targets, in a fixed order: select its distinct runs (failed ones included), drop the
raw columns that are constant and non-null over them (reduced cohorts only),
drop failed runs, encode the features over the remaining runs, and split them
per task with the fixed split seed. The prepared frame is checkpointed to the
shared folder, so every model fit reads it back instead of recomputing it and a
lost executor only costs re-reading files.

Each family of models is fitted for all targets, seeds and sizes together. The families
run side by side from a few threads, since their many small Spark jobs leave room.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgecost.functions.parsing import is_feasible, tile_area_strict, to_number
from edgecost.operators import features, networks, regressors, splits
from edgecost.operators import trees as grown_trees
from edgecost.operators.cohorts import Cohort
from edgecost.operators.regressors import FEATURES, ModelSpec
from edgecost.schema import CATEGORICAL, MODEL_SEEDS, NUMERIC_FEATURES, RAW_COLUMNS, TARGETS

# Raw column each numeric feature is computed from.
_SOURCE_COLUMN = {"tile_area": "input_tile", "n_params": "n_params", "storage": "storage", "gflop": "gflop"}


class ExperimentError(ValueError):
    """An experiment that cannot run: empty cohort or a pruned target."""


def _target_column(target: str) -> str:
    col = target.lower()
    if col not in TARGETS:
        raise ExperimentError(f"unknown target {target!r}")
    return col


def constant_columns(members: DataFrame) -> list[str]:
    """The columns that hold one and the same value, not null, in every row."""
    first = members.first()
    if first is None:
        return []
    alike = [F.count(F.when(F.col(c) == F.lit(first[c]), 1)).alias(c) for c in members.columns]
    row = members.agg(*alike, F.count(F.lit(1)).alias("_n")).first()
    return [c for c in members.columns if row[c] == row["_n"]]


@dataclass(frozen=True)
class PreparedCohort:
    """A cohort encoded and split once: run_id, split, the feature vector, its hash `cell` and a label column for each target."""

    study: str
    cohort: str
    frame: DataFrame
    dropped: frozenset[str]
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    def labels(self, targets: Sequence[str]) -> list[str]:
        """The label columns of targets; a target that was pruned can't be fitted."""
        columns = [_target_column(t) for t in targets]
        for target, column in zip(targets, columns, strict=True):
            if column in self.dropped:
                raise ExperimentError(f"target {target} is constant over cohort {self.study}/{self.cohort}")
        return columns

    def left_out(self, targets: Sequence[str]) -> dict[str, int]:
        """How many of the feasible runs have no number for each target, and so teach and test nothing there."""
        missing = [F.count(F.when(F.col(c).isNull() | F.isnan(c), 1)) for c in self.labels(targets)]
        return dict(zip(targets, self.frame.agg(*missing).first(), strict=True))

    def fingerprint(self) -> tuple:
        """Equal for cohorts that hold the same runs with the same split, features and labels."""
        row = F.xxhash64(*sorted(self.frame.columns))
        return (*sorted(self.dropped), *self.frame.agg(F.count("*"), F.bit_xor(row), F.bit_xor(F.xxhash64(row))).first())


def prepare_cohort(runs: DataFrame, cohort: Cohort, targets: Sequence[str] = TARGETS) -> PreparedCohort:
    """Encode and split one cohort, with labels for the given targets. ``runs`` holds one row per run_id."""
    targets = [_target_column(t) for t in targets]
    needed = [c for c in RAW_COLUMNS if c in {"run_id", "latency", *CATEGORICAL, *_SOURCE_COLUMN.values(), *targets}]
    members = cohort.select(runs).select(*needed)
    dropped = set()
    if cohort.prunes_columns:
        members = members.checkpoint(eager=True)
        dropped = set(constant_columns(members))
    cats = [c for c in CATEGORICAL if c not in dropped]
    nums = [c for c in NUMERIC_FEATURES if _SOURCE_COLUMN[c] not in dropped]
    numeric = []
    for c in nums:
        src = _SOURCE_COLUMN[c]
        numeric.append((tile_area_strict(src) if c == "tile_area" else to_number(src)).alias(c))
    labels = [to_number(t).alias(t) for t in targets if t not in dropped]
    typed = members.where(is_feasible("latency")).select(
        "run_id", F.col("ai_task").alias("_stratum"), *cats, *numeric, F.struct("run_id", *labels).alias("_labels")
    )
    typed = typed.checkpoint(eager=True)  # so that texts are read as numbers once
    if typed.isEmpty():
        raise ExperimentError(f"cohort {cohort.study}/{cohort.name} has no runs to fit")
    singletons = "train" if cohort.singleton_strata_to_train else "test"
    split = splits.split_stratified(typed, ["_stratum"], singletons=singletons)
    encoder = features.fit_featurizer(typed, cats, nums)
    frame = grown_trees.with_cell(encoder.transform(split)).select("split", FEATURES, "cell", "_labels.*").checkpoint(eager=True)
    return PreparedCohort(cohort.study, cohort.name, frame, frozenset(dropped), tuple(cats), tuple(nums))


def fitted_linear_family(frame: DataFrame, labels: Sequence[str], specs: Sequence[ModelSpec]) -> list[Column]:
    """Predictions of each linear model in turn, for each label."""
    g, _ = regressors.gram_sums(frame, labels)
    solve = {
        "linear": lambda: [regressors.solve_least_squares(m) for m in g],
        "ridge": lambda: [regressors.solve_ridge(m, 1.0) for m in g],
        "linear_svr": lambda: regressors.fit_linear_svr(frame, labels, 1.0)[0],
    }
    return [regressors.linear_prediction(theta) for s in specs for theta in solve[s.family]()]


def _long(scored: DataFrame, targets: Sequence[str], labels: Sequence[str], entries: Sequence[tuple[int | None, str, int]]) -> DataFrame:
    """One row for each run and entry (target, model, seed) of its predictions `p`, in the same order.

    The rows of `scored` have the number of their target themselves if the entries have none.
    """
    known = F.array(*[F.struct(F.lit(t).cast("int").alias("t"), F.lit(m).alias("m"), F.lit(int(s)).alias("s")) for t, m, s in entries])
    own = F.col("target") if entries[0][0] is None else F.lit(None).cast("int")
    y = F.array(*[F.col(c) for c in labels])
    rows = scored.select("run_id", "split", own.alias("own"), y.alias("y"), F.posexplode("p").alias("i", "y_pred"))
    rows = rows.withColumn("e", F.element_at(known, F.col("i") + 1)).withColumn("t", F.coalesce("own", "e.t") + 1)
    names = F.array(*[F.lit(t.upper()) for t in targets])
    return rows.select(
        F.element_at(names, F.col("t")).alias("target"),
        F.col("e.m").alias("model"),
        F.col("e.s").alias("seed"),
        "run_id",
        "split",
        F.element_at("y", F.col("t")).alias("y_true"),
        "y_pred",
    )


def score_catalogue(
    prepared: PreparedCohort,
    targets: Sequence[str],
    specs: Sequence[ModelSpec],
    seeds: Sequence[int] = MODEL_SEEDS,
    epochs: int = 50,
) -> DataFrame:
    """Fit every model of ``specs`` with every seed for every target on the Train rows; score every row.

    Returns the long predictions: target, model, seed, run_id, split, y_true, y_pred.
    """
    frame, labels = prepared.frame, prepared.labels(targets)
    linear = [s for s in specs if s.family in ("linear", "ridge", "linear_svr")]
    single, forests, nets = ([s for s in specs if s.family == f] for f in ("tree", "forest", "mlp"))
    each = range(len(labels))

    def lines() -> DataFrame:
        p = F.array(*fitted_linear_family(frame, labels, linear))
        scored = frame.withColumn("p", F.flatten(F.array_repeat(p, len(seeds))))
        return _long(scored, targets, labels, [(t, s.model, seed) for seed in seeds for s in linear for t in each])

    def trees() -> DataFrame:
        depths, sizes = sorted({regressors.tree_depth(s) for s in single}), sorted({s.trees or 1 for s in forests})
        found = grown_trees.fitted(frame, labels, depths, sizes, seeds).checkpoint(eager=True)
        entries = [(None, s.model, seed) for s in [*single, *forests] for seed in seeds]
        columns = [f"dt_{regressors.tree_depth(s)}" for s in single for _ in seeds]
        columns += [f"rf_{s.trees or 1}_s{seed}" for s in forests for seed in seeds]
        scored = grown_trees.with_cell(frame).join(found, "cell").withColumn("p", F.array(*columns))
        return _long(scored, targets, labels, entries)

    def dense() -> DataFrame:
        stacks = [(s.hidden, seed) for s in sorted(nets, key=lambda s: -sum(s.hidden)) for seed in seeds]
        model = {s.hidden: s.model for s in nets}
        found, _ = networks.train_networks(frame, labels, stacks, epochs)
        scored = networks.network_predictions(frame, found, ["run_id", "split", *labels])
        return _long(scored, targets, labels, [(t, model[hidden], seed) for hidden, seed in found for t in each])

    wanted = [fit for fit, some in ((lines, linear), (dense, nets), (trees, single or forests)) if some]
    with ThreadPoolExecutor(max_workers=len(wanted)) as pool:
        parts = [f.result() for f in [pool.submit(fit) for fit in wanted]]
    return reduce(DataFrame.unionByName, parts)


def with_experiment(long: DataFrame, prepared: PreparedCohort) -> DataFrame:
    """Prefix long predictions with the experiments' study and cohort."""
    return long.select(F.lit(prepared.study).alias("study"), F.lit(prepared.cohort).alias("cohort"), *long.columns)
