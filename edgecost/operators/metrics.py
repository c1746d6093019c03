"""Held-out error metrics over long predictions.

Errors are averaged over test rows first, per experiment, model and seed, and
then over seeds: errors are averaged, never predictions. Every metric of a
level comes out of one grouped aggregate with a map-side partial step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.functions.errors import (
    absolute_error,
    floored_relative_error,
    squared_error,
    usable,
    zero_safe_relative_error,
)
from edgecost.operators.reshape import filter_test_rows

EXPERIMENT = ("study", "cohort", "target")


def scorable_test_rows(long: DataFrame) -> DataFrame:
    """Test rows whose prediction is neither null nor NaN."""
    return filter_test_rows(long).where(usable("y_pred"))


def test_metrics_by_seed(long: DataFrame, experiment: Sequence[str] = EXPERIMENT) -> DataFrame:
    """n_test, mse_test, mae_test and mape_test per experiment, model and seed."""
    return (
        scorable_test_rows(long)
        .groupBy(*experiment, "model", "seed")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg(squared_error("y_true", "y_pred")).alias("mse_test"),
            F.avg(absolute_error("y_true", "y_pred")).alias("mae_test"),
            F.avg(floored_relative_error("y_true", "y_pred")).alias("mape_test"),
        )
    )


def mean_over_seeds(by_seed: DataFrame, experiment: Sequence[str] = EXPERIMENT) -> DataFrame:
    """Average the three metrics over a model's seeds."""
    return by_seed.groupBy(*experiment, "model").agg(
        F.avg("mse_test").alias("mse_test"), F.avg("mae_test").alias("mae_test"), F.avg("mape_test").alias("mape_test")
    )


def performance(long: DataFrame, experiment: Sequence[str] = EXPERIMENT) -> DataFrame:
    """The performance table: per experiment and model, seed-averaged test errors."""
    return mean_over_seeds(test_metrics_by_seed(long, experiment), experiment)


def ape_rows(long: DataFrame) -> DataFrame:
    """Zero-safe relative error of every scorable held-out prediction."""
    return scorable_test_rows(long).select(
        *EXPERIMENT, "model", "seed", "row_no", zero_safe_relative_error("y_true", "y_pred").alias("ape")
    )


def mean_ape_by_seed(long: DataFrame) -> DataFrame:
    """Mean zero-safe error per experiment, model and seed over scorable test rows."""
    return (
        scorable_test_rows(long)
        .groupBy(*EXPERIMENT, "model", "seed")
        .agg(F.avg(zero_safe_relative_error("y_true", "y_pred")).alias("mean_ape"))
    )


def mean_ape_by_model(long: DataFrame) -> DataFrame:
    """Mean over seeds of the per-seed mean zero-safe error: one error per experiment and model."""
    return mean_ape_by_seed(long).groupBy(*EXPERIMENT, "model").agg(F.avg("mean_ape").alias("error"))


def seed_spread(long: DataFrame) -> DataFrame:
    """How far a model's per-seed errors lie apart."""
    return (
        mean_ape_by_seed(long)
        .groupBy(*EXPERIMENT, "model")
        .agg(
            F.count(F.lit(1)).alias("n_seeds"),
            F.min("mean_ape").alias("min_ape"),
            F.max("mean_ape").alias("max_ape"),
        )
        .withColumn("spread", F.col("max_ape") - F.col("min_ape"))
    )


def best_model(perf: DataFrame, catalog: DataFrame, rank_by_mae: Sequence[str] = ("GPU_LOAD",)) -> DataFrame:
    """The best model of each experiment: lowest mape_test, or lowest mae_test for targets
    whose true zeros make the relative error meaningless; ties go to catalogue order."""
    order = catalog.select("model", F.col("catalogue_order").cast("int").alias("_order"))
    metric = F.when(F.col("target").isin(*rank_by_mae), F.col("mae_test")).otherwise(F.col("mape_test"))
    ranked = perf.join(order, "model", "left").withColumn(
        "_key", F.struct(metric.alias("m"), F.coalesce(F.col("_order"), F.lit(2**31 - 1)).alias("o"), F.col("model"))
    )
    best = ranked.groupBy(*EXPERIMENT).agg(F.min("_key").alias("_best"))
    return ranked.join(best, list(EXPERIMENT)).where(F.col("_key") == F.col("_best")).select(
        *EXPERIMENT, "model", "mae_test", "mape_test"
    )
