"""Descriptive aggregates over the runs: counts, failure rates, typical costs, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.functions.parsing import is_failed, is_feasible, to_number
from edgecost.schema import RAW_COLUMNS, TARGETS


def run_counts(runs: DataFrame, key: str, drop_null_key: bool) -> DataFrame:
    """Distinct runs per value of ``key`` and how many of them completed."""
    df = runs.where(F.col(key).isNotNull()) if drop_null_key else runs
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(is_feasible("latency"), 1)).alias("n_feasible"),
    )


def failure_rate_by_config(runs: DataFrame) -> DataFrame:
    """Share of failed runs per (platform, engine, num_precision); nulls form their own group."""
    return (
        runs.groupBy("platform", "engine", "num_precision")
        .agg(F.count(F.lit(1)).alias("n_runs"), F.count(F.when(is_failed("latency"), 1)).alias("n_failed"))
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_runs"))
    )


def mean_targets_by_board(runs: DataFrame) -> DataFrame:
    """Mean of every target per (platform, network) over feasible runs."""
    return (
        runs.where(is_feasible("latency"))
        .groupBy("platform", "network")
        .agg(F.count(F.lit(1)).alias("n_feasible"), *[F.avg(to_number(t)).alias(f"avg_{t}") for t in TARGETS])
    )


def target_quantiles_approx(runs: DataFrame, target: str = "inference_time", accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile per (platform, network).

    percentile_approx keeps a bounded sketch per group, so a hot group costs no
    more memory than a small one; its values are actual observations whose rank
    lies within n / accuracy of the exact rank.
    """
    x = to_number(target)
    return (
        runs.where(is_feasible("latency"))
        .groupBy("platform", "network")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(x, 0.5, accuracy).alias("p50"),
            F.percentile_approx(x, 0.95, accuracy).alias("p95"),
        )
    )


CONFIG_COLUMNS = ("network", "version", "num_precision", "input_tile", "engine", "processor")


def distinct_configs_approx(runs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact distinct runs and approximate distinct configurations per board.

    A null is a value of its own: the configuration is hashed as a struct, in
    which null fields hash consistently. HyperLogLog++ keeps a fixed-size sketch
    per board.
    """
    cfg = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in CONFIG_COLUMNS], *[F.col(c).isNull() for c in CONFIG_COLUMNS])
    return runs.groupBy("platform").agg(
        F.count(F.lit(1)).alias("n_runs"), F.approx_count_distinct(cfg, rsd).alias("n_configs")
    )


def resent_run_report(raw_runs: DataFrame) -> DataFrame:
    """Runs that occur in more than one export row, with their copy count and whether
    all copies agree in every column (nulls equal to nulls).

    The comparison is a min and a max of the whole row as a struct, so it is a
    plain aggregate with a map-side partial step even for a run sent many times.
    """
    row = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    return (
        raw_runs.groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("n_copies") > 1)
        .select("run_id", "n_copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )
