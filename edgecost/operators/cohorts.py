"""Cohorts: the subsets of runs an experiment trains and scores on.

Cohorts are selected before pruning and before failed runs are dropped, so
frequency thresholds count failed runs too. All selections work on distinct
runs (one row per run_id).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgecost.schema import CPU_ONLY_BOARDS, CPU_ONLY_EXCLUDED_ENGINE, GENERAL, PLATFORM_STUDY, TASK_STUDY


def cohort_task(runs: DataFrame, task: str) -> DataFrame:
    """Runs whose ai_task equals ``task`` exactly; null never matches."""
    return runs.where(F.col("ai_task") == F.lit(task))


def cohort_platform(runs: DataFrame, platform: str) -> DataFrame:
    """Runs on one board."""
    return runs.where(F.col("platform") == F.lit(platform))


def cpu_only_condition() -> Column:
    """On a CPU-only board and not on the excluded engine; a null engine is kept."""
    return F.col("platform").isin(*CPU_ONLY_BOARDS) & ~F.col("engine").eqNullSafe(F.lit(CPU_ONLY_EXCLUDED_ENGINE))


def cohort_cpu_only(runs: DataFrame) -> DataFrame:
    """Runs on rpi4, rpi3, imx8m-nano or stm32mp1, except those on ncnn. Processor is ignored."""
    return runs.where(cpu_only_condition())


def value_counts(runs: DataFrame, key: str) -> DataFrame:
    """Runs per non-null value of ``key``: key, n_runs."""
    return runs.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_runs"))


def frequent_values(runs: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Values of ``key`` carried by at least ``min_rows`` runs (inclusive)."""
    return value_counts(runs, key).where(F.col("n_runs") >= min_rows).select(key)


def cohort_frequent(runs: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Runs whose ``key`` is frequent; null keys never qualify, even for a zero threshold.

    The value counts are a small aggregate; the semi join lets adaptive
    execution broadcast it when it is small and shuffle otherwise.
    """
    return runs.join(frequent_values(runs, key, min_rows), key, "left_semi")


def cohort_frequent_tasks(runs: DataFrame, min_rows: int = 0) -> DataFrame:
    return cohort_frequent(runs, "ai_task", min_rows)


def cohort_frequent_platforms(runs: DataFrame, min_rows: int = 0) -> DataFrame:
    return cohort_frequent(runs, "platform", min_rows)


@dataclass(frozen=True)
class Cohort:
    """One experiment cohort.

    kind is 'all', 'task', 'platform', 'cpu_only' or 'min_rows'; a 'min_rows'
    cohort thresholds tasks in the task study and boards in the platform study.
    """

    study: str
    name: str
    kind: str
    min_rows: int | None = None

    @property
    def frequency_key(self) -> str | None:
        if self.kind != "min_rows":
            return None
        return "ai_task" if self.study == TASK_STUDY else "platform"

    @property
    def singleton_strata_to_train(self) -> bool:
        """Whether a task with a single feasible run stays in training.

        Cohorts thresholded by size and the platform study keep such a task in
        training; the general and single-task cohorts hold it out as usual.
        """
        return self.study == PLATFORM_STUDY or self.kind == "min_rows"

    @property
    def prunes_columns(self) -> bool:
        """The general study keeps every column; reduced cohorts drop constant ones."""
        return self.study != GENERAL

    def select(self, runs: DataFrame) -> DataFrame:
        """The cohort's runs, failed ones included."""
        if self.kind == "all":
            return runs
        if self.kind == "task":
            return cohort_task(runs, self.name)
        if self.kind == "platform":
            return cohort_platform(runs, self.name)
        if self.kind == "cpu_only":
            return cohort_cpu_only(runs)
        if self.kind == "min_rows":
            return cohort_frequent(runs, self.frequency_key, int(self.min_rows or 0))
        raise ValueError(f"unknown cohort kind {self.kind!r}")


GENERAL_ALL = Cohort(GENERAL, "all", "all")

# The eight cohorts of the study grid, in report column order.
GRID_COHORTS = (
    GENERAL_ALL,
    Cohort(TASK_STUDY, "100", "min_rows", 100),
    Cohort(TASK_STUDY, "face-landmarks-detection", "task"),
    Cohort(TASK_STUDY, "bodypose-estimation", "task"),
    Cohort(PLATFORM_STUDY, "cpu-only", "cpu_only"),
    Cohort(PLATFORM_STUDY, "300", "min_rows", 300),
    Cohort(PLATFORM_STUDY, "jetson-nano2", "platform"),
    Cohort(PLATFORM_STUDY, "jetson-xav-agx", "platform"),
)


def cohort_from_spec(study: str, cohort: str, kind: str, min_rows: int | None) -> Cohort:
    return Cohort(study, cohort, kind, int(min_rows) if min_rows is not None else None)


def membership(runs: DataFrame, cohorts: Sequence[Cohort] = GRID_COHORTS, counted: DataFrame | None = None) -> DataFrame:
    """One row per run and cohort containing it: the run's columns plus study, cohort.

    All cohorts come out of one pass over the runs: the two frequency tables
    are small aggregates joined back by key, and each run is expanded only into
    the cohorts it belongs to. Thresholds count the rows of ``counted``, by default
    those of ``runs``.
    """
    df = runs
    freq_keys = {c.frequency_key for c in cohorts if c.frequency_key}
    for key in sorted(freq_keys):
        counts = value_counts(runs if counted is None else counted, key).withColumnRenamed("n_runs", f"_n_{key}")
        df = df.join(counts, key, "left")
    conds = []
    for c in cohorts:
        if c.kind == "all":
            cond = F.lit(True)
        elif c.kind == "task":
            cond = F.col("ai_task").eqNullSafe(F.lit(c.name))
        elif c.kind == "platform":
            cond = F.col("platform").eqNullSafe(F.lit(c.name))
        elif c.kind == "cpu_only":
            cond = F.coalesce(cpu_only_condition(), F.lit(False))
        else:
            cond = F.coalesce(F.col(f"_n_{c.frequency_key}") >= F.lit(int(c.min_rows or 0)), F.lit(False))
        conds.append(F.struct(F.lit(c.study).alias("study"), F.lit(c.name).alias("cohort"), cond.alias("member")))
    base_cols = [c for c in runs.columns]
    return (
        df.select(*base_cols, F.explode(F.array(*conds)).alias("_m"))
        .where(F.col("_m.member"))
        .select(*base_cols, F.col("_m.study").alias("study"), F.col("_m.cohort").alias("cohort"))
    )
