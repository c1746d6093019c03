"""Training and evaluation jobs: cohorts by target, catalogue regressors, held-out errors.

Every job reads the runs export (and the model catalogue), prepares the
experiment's cohort, fits the catalogue models on the Train runs with the
three model seeds and reports per model the Test means of squared, absolute
and floored relative error, averaged over seeds.

Experiment outputs are two tables under one output folder, both partitioned
by study, cohort and target: ``predictions`` (every model and seed for every
cohort run, with its split) and ``performance``. A third, ``complete``, gets
one row per experiment only after both are written; a restarted grid skips
the experiments listed there and redoes any other whole, replacing only its
own partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecost.operators import experiments, metrics, regressors
from edgecost.operators.cohorts import GENERAL_ALL, Cohort, cohort_from_spec
from edgecost.operators.experiments import PreparedCohort
from edgecost.operators.regressors import ModelSpec
from edgecost.schema import CATEGORICAL, GENERAL, MODEL_SEEDS, NUMERIC_TEXT, PLATFORM_STUDY, TARGETS, TASK_STUDY
from edgecost.session import work_dir
from edgecost.sources import sinks, tables

PERFORMANCE_COLUMNS = ("study", "cohort", "target", "model", "mse_test", "mae_test", "mape_test")

# Cohorts of a grid that are prepared or fitted side by side.
COHORTS_AT_ONCE = 3

# Schemas of the three output tables; partition values are always read back as text.
PREDICTIONS_SCHEMA = (
    "model string, seed int, run_id bigint, split string, y_true double, y_pred double, "
    "study string, cohort string, target string"
)
PERFORMANCE_SCHEMA = (
    "model string, mse_test double, mae_test double, mape_test double, study string, cohort string, target string"
)
COMPLETE_SCHEMA = "n_models int, study string, cohort string, target string"


def catalogue(spark: SparkSession, root: str, cohort_studies_only: bool = False) -> list[ModelSpec]:
    """The model catalogue in catalogue order (a table of a few dozen rows)."""
    cat = tables.catalog(spark, root)
    if cohort_studies_only:
        cat = cat.where(F.col("in_cohort_studies"))
    return regressors.specs_from_catalog(cat.orderBy("catalogue_order").collect())


def distinct_runs(spark: SparkSession, root: str, targets: Sequence[str] = TARGETS) -> DataFrame:
    """One row per run_id of the runs export, with the columns that experiments on these targets need.

    Copies of a run are alike in every column. Runs are dealt by run_id first, since
    a task that reads a large file would else hold all its runs to look for copies.
    """
    features = [*CATEGORICAL, "input_tile", *NUMERIC_TEXT]
    runs = tables.runs(spark, root).select("run_id", "latency", *features, *[t.lower() for t in targets])
    return runs.repartition("run_id").distinct()


def _output_dir(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or work_dir(spark, purpose)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return _read(spark, path, schema)
    except AnalysisException:
        return None


def _of_experiments(study: str, cohort: str, targets: Sequence[str]):
    return (F.col("study") == study) & (F.col("cohort") == cohort) & F.col("target").isin(*[t.upper() for t in targets])


def run_experiments(
    spark: SparkSession,
    prepared: PreparedCohort,
    targets: Sequence[str],
    specs: Sequence[ModelSpec],
    out_dir: str,
    seeds: Sequence[int] = MODEL_SEEDS,
) -> DataFrame:
    """Fit a cohort's models for all targets; write predictions, then performance, then the completion marks."""
    long = experiments.score_catalogue(prepared, targets, specs, seeds)
    return _write_experiments(spark, experiments.with_experiment(long, prepared), prepared, targets, len(specs), out_dir)


def _write_experiments(
    spark: SparkSession, preds: DataFrame, prepared: PreparedCohort, targets: Sequence[str], n_models: int, out_dir: str
) -> DataFrame:
    mine = _of_experiments(prepared.study, prepared.cohort, targets)
    sinks.write_predictions(preds, f"{out_dir}/predictions")
    perf = metrics.performance(_read(spark, f"{out_dir}/predictions", PREDICTIONS_SCHEMA).where(mine))
    sinks.write_performance(perf.select(*PERFORMANCE_COLUMNS), f"{out_dir}/performance")
    marks = [(n_models, prepared.study, prepared.cohort, t.upper()) for t in targets]
    sinks.write_partitioned(spark.createDataFrame(marks, COMPLETE_SCHEMA).coalesce(1), f"{out_dir}/complete")
    return _read(spark, f"{out_dir}/performance", PERFORMANCE_SCHEMA).where(mine).select(*PERFORMANCE_COLUMNS)


def evaluate(
    spark: SparkSession,
    root: str,
    cohort: Cohort,
    targets: Sequence[str],
    models: Sequence[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """One cohort's experiments: the general study fits the whole catalogue, reduced cohorts the
    tree and forest models; ``models`` narrows the catalogue to the named models."""
    specs = catalogue(spark, root, cohort_studies_only=cohort.study != GENERAL)
    if models is not None:
        wanted = set(models)
        specs = [s for s in specs if s.model in wanted]
    prepared = experiments.prepare_cohort(distinct_runs(spark, root, targets), cohort, targets)
    return run_experiments(spark, prepared, targets, specs, _output_dir(spark, out_dir, "experiment"))


# --- the registered single experiments -----------------------------------------------------


def general_inference_time(spark: SparkSession, root: str, target: str = "INFERENCE_TIME") -> DataFrame:
    """All 28 catalogue models on every feasible run."""
    return evaluate(spark, root, GENERAL_ALL, [target])


def task_specific_inference_time(
    spark: SparkSession, root: str, task: str = "bodypose-estimation", target: str = "INFERENCE_TIME"
) -> DataFrame:
    """The 14 tree and forest models on one task's runs."""
    return evaluate(spark, root, Cohort(TASK_STUDY, task, "task"), [target])


def frequent_tasks_inference_time(
    spark: SparkSession, root: str, min_rows: int = 100, target: str = "INFERENCE_TIME"
) -> DataFrame:
    """The 14 tree and forest models on tasks with at least ``min_rows`` runs."""
    return evaluate(spark, root, Cohort(TASK_STUDY, str(min_rows), "min_rows", min_rows), [target])


def platform_specific_inference_time(
    spark: SparkSession, root: str, platform: str = "jetson-nano2", target: str = "INFERENCE_TIME"
) -> DataFrame:
    """The 14 tree and forest models on one board's runs."""
    return evaluate(spark, root, Cohort(PLATFORM_STUDY, platform, "platform"), [target])


def frequent_platforms_inference_time(
    spark: SparkSession, root: str, min_rows: int = 300, target: str = "INFERENCE_TIME"
) -> DataFrame:
    """The 14 tree and forest models on boards with at least ``min_rows`` runs."""
    return evaluate(spark, root, Cohort(PLATFORM_STUDY, str(min_rows), "min_rows", min_rows), [target])


def cpu_only_inference_time(spark: SparkSession, root: str, target: str = "INFERENCE_TIME") -> DataFrame:
    """The 14 tree and forest models on CPU-only boards without the ncnn engine."""
    return evaluate(spark, root, Cohort(PLATFORM_STUDY, "cpu-only", "cpu_only"), [target])


def all_general_targets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All 28 catalogue models for each of the eight targets, on one shared cohort and split.

    ``left_out_runs`` tells how many runs lack a number for each target.
    """
    return evaluate(spark, root, GENERAL_ALL, [t.upper() for t in TARGETS], out_dir=out_dir)


def left_out_runs(spark: SparkSession, root: str, cohort: Cohort = GENERAL_ALL) -> dict[str, int]:
    """For each target, the cohort's feasible runs that have no number for it and are left out of its models."""
    return experiments.prepare_cohort(distinct_runs(spark, root), cohort).left_out(TARGETS)


def minimal_slice(spark: SparkSession, root: str) -> DataFrame:
    """A depth-5 tree on tasks with at least 100 runs, inference time: one performance row."""
    return evaluate(spark, root, Cohort(TASK_STUDY, "100", "min_rows", 100), ["INFERENCE_TIME"], models=["DT5"])


# --- the experiment grid ---------------------------------------------------------------------


def grid_experiments(spark: SparkSession, root: str) -> list[tuple[Cohort, str]]:
    """(cohort, target) of every experiment_specs row, in experiment order (a 60-row table)."""
    rows = tables.specs(spark, root).orderBy("experiment_id").collect()
    return [(cohort_from_spec(r["study"], r["cohort"], r["cohort_kind"], r["min_rows"]), r["target"]) for r in rows]


def completed_experiments(spark: SparkSession, out_dir: str) -> set[tuple[str, str, str]]:
    """Experiments whose predictions and performance were both written."""
    done = _read_or_none(spark, f"{out_dir}/complete", COMPLETE_SCHEMA)
    if done is None:
        return set()
    return {(r["study"], r["cohort"], r["target"]) for r in done.select("study", "cohort", "target").distinct().collect()}


def run_grid(
    spark: SparkSession,
    root: str,
    out_dir: str,
    only: Sequence[tuple[str, str, str]] | None = None,
) -> DataFrame:
    """Run every grid experiment not yet complete under ``out_dir`` and return all performance rows.

    The runs are read once; each cohort is prepared once and its models are fitted for all its
    unfinished targets together, a few cohorts at a time. An experiment is redone whole when it
    is not marked complete. Thresholds that keep every task or board make cohorts of the same
    runs; such a cohort takes over the predictions of the one with most models.
    """
    grid = grid_experiments(spark, root)
    done = completed_experiments(spark, out_dir)
    wanted = set(only) if only is not None else None
    todo: dict[Cohort, list[str]] = {}
    for c, t in grid:
        key = (c.study, c.name, t.upper())
        if key not in done and (wanted is None or key in wanted):
            todo.setdefault(c, []).append(t.upper())
    if todo:
        runs = distinct_runs(spark, root).checkpoint(eager=True)
        specs = {GENERAL: catalogue(spark, root)}
        specs |= dict.fromkeys((TASK_STUDY, PLATFORM_STUDY), catalogue(spark, root, cohort_studies_only=True))

        def prepare(cohort: Cohort) -> tuple[tuple, PreparedCohort]:
            prepared = experiments.prepare_cohort(runs, cohort)
            return prepared.fingerprint(), prepared

        def fit(alike: list[PreparedCohort]) -> None:
            """Fit the first of some equal cohorts, and others only where it lacks a target or model."""
            first, *others = sorted(alike, key=lambda p: (-len(specs[p.study]), -len(targets[p.study, p.cohort])))
            run_experiments(spark, first, targets[first.study, first.cohort], specs[first.study], out_dir)
            for prepared in others:
                mine, models = targets[prepared.study, prepared.cohort], [s.model for s in specs[prepared.study]]
                if set(mine) <= set(targets[first.study, first.cohort]) and set(models) <= {s.model for s in specs[first.study]}:
                    known = _read(spark, f"{out_dir}/predictions", PREDICTIONS_SCHEMA)
                    known = known.where(_of_experiments(first.study, first.cohort, mine) & F.col("model").isin(*models))
                    known = experiments.with_experiment(known.drop("study", "cohort"), prepared)
                    _write_experiments(spark, known, prepared, mine, len(models), out_dir)
                else:
                    run_experiments(spark, prepared, mine, specs[prepared.study], out_dir)

        targets = {(c.study, c.name): t for c, t in todo.items()}
        with ThreadPoolExecutor(max_workers=COHORTS_AT_ONCE) as pool:
            alike: dict[tuple, list[PreparedCohort]] = {}
            for fingerprint, prepared in pool.map(prepare, todo):
                alike.setdefault(fingerprint, []).append(prepared)
            list(pool.map(fit, alike.values()))
    perf = _read(spark, f"{out_dir}/performance", PERFORMANCE_SCHEMA).select(*PERFORMANCE_COLUMNS)
    keys = {(c.study, c.name, t.upper()) for c, t in grid}
    keep = F.struct("study", "cohort", "target").isin(*[F.struct(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in keys])
    return perf.where(keep)


def experiment_grid(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All experiments of experiment_specs, one performance row per experiment and model."""
    return run_grid(spark, root, _output_dir(spark, out_dir, "grid"))


def experiment_grid_resume(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Restart the grid in ``out_dir``: finished experiments stay, the rest are run whole."""
    return run_grid(spark, root, _output_dir(spark, out_dir, "grid"))


# --- sweeps and single fits -----------------------------------------------------------------


def general_model_sweep(spark: SparkSession, root: str, target: str = "INFERENCE_TIME") -> DataFrame:
    """Every catalogue model and seed on the general cohort: model, seed, run_id, split, y_true, y_pred."""
    prepared = experiments.prepare_cohort(distinct_runs(spark, root, [target]), GENERAL_ALL, [target])
    long = experiments.score_catalogue(prepared, [target], catalogue(spark, root), MODEL_SEEDS)
    return long.select("model", "seed", "run_id", "split", "y_true", "y_pred")


def predict_all_general(
    spark: SparkSession, root: str, model: str = "RF10", seed: int = 0, target: str = "INFERENCE_TIME"
) -> DataFrame:
    """One model and seed fitted on the Train runs, scoring every feasible run."""
    specs = [s for s in catalogue(spark, root) if s.model == model]
    if not specs:
        raise ValueError(f"model {model!r} is not in the catalogue")
    prepared = experiments.prepare_cohort(distinct_runs(spark, root, [target]), GENERAL_ALL, [target])
    return experiments.score_catalogue(prepared, [target], specs, [seed]).select("run_id", "split", "y_true", "y_pred")


def _fit_all_runs(spark: SparkSession, root: str, spec: ModelSpec, seed: int, target: str = "INFERENCE_TIME") -> DataFrame:
    """Fit on every feasible run of the general cohort (no hold-out) and score them."""
    prepared = experiments.prepare_cohort(distinct_runs(spark, root, [target]), GENERAL_ALL, [target])
    whole = replace(prepared, frame=prepared.frame.withColumn("split", F.lit("Train")))
    return experiments.score_catalogue(whole, [target], [spec], [seed]).select("run_id", "y_true", "y_pred")


def fitted_linear(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of inference time on all feasible runs: run_id, y_true, y_pred."""
    return _fit_all_runs(spark, root, ModelSpec("LR", "linear"), 0)


def fitted_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Ridge fit (penalty 1, intercept free) of inference time on all feasible runs."""
    return _fit_all_runs(spark, root, ModelSpec("RIDGE", "ridge"), 0)


def fitted_linear_svr(spark: SparkSession, root: str) -> DataFrame:
    """Linear support vector fit (C 1, epsilon 0, intercept penalised) on all feasible runs."""
    return _fit_all_runs(spark, root, ModelSpec("SVR", "linear_svr"), 0)


def fitted_decision_tree(spark: SparkSession, root: str, depth: int = 10, seed: int = 0) -> DataFrame:
    """Regression tree with a depth limit on all feasible runs."""
    return _fit_all_runs(spark, root, ModelSpec(f"DT{depth}", "tree", depth=depth), seed)


def fitted_random_forest(spark: SparkSession, root: str, n_trees: int = 10, seed: int = 0) -> DataFrame:
    """Bootstrap forest, all features at every split, on all feasible runs."""
    return _fit_all_runs(spark, root, ModelSpec(f"RF{n_trees}", "forest", trees=n_trees), seed)


def fitted_mlp(spark: SparkSession, root: str, hidden: tuple[int, ...] = (10, 5), seed: int = 0) -> DataFrame:
    """Dense ReLU network trained with the relative-error loss on all feasible runs."""
    name = "NN." + ".".join(str(h) for h in hidden)
    return _fit_all_runs(spark, root, ModelSpec(name, "mlp", hidden=tuple(hidden)), seed)
