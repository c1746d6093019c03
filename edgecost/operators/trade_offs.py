"""Configurations that no other beats in speed, power and accuracy together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.functions.parsing import is_feasible, to_number

CONFIGURATION = ("ai_task", "network", "version", "input_tile", "num_precision", "platform", "engine", "processor")
COSTS = ("inference_time", "power_consumption")


def configuration_medians(runs: DataFrame) -> DataFrame:
    """Runs and lower medians of time, power and quality of each rated configuration."""
    numbers = [to_number(c).alias(c) for c in (*COSTS, "quality")]
    used = runs.where(is_feasible("latency") & F.col("ai_task").isNotNull()).select(*CONFIGURATION, *numbers)
    medians = [F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").alias(c) for c in (*COSTS, "quality")]
    return (
        used.where(" AND ".join(f"{c} IS NOT NULL" for c in COSTS))
        .groupBy(*CONFIGURATION)
        .agg(F.count("*").alias("n_runs"), *medians)
        .where("quality IS NOT NULL")
    )


def _front(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of one task that none of them dominates; equal ones all stay."""
    points = np.column_stack([rows[COSTS[0]], rows[COSTS[1]], -rows["quality"]]).astype(float)
    values, of_row = np.unique(points, axis=0, return_inverse=True)
    best = np.zeros((0, 2))  # in this order only earlier values can dominate later ones
    stays = np.zeros(len(values), bool)
    for i, value in enumerate(values[:, 1:]):
        if not (best <= value).all(axis=1).any():
            stays[i] = True
            best = np.vstack([best[~(best >= value).all(axis=1)], value])
    return rows[stays[of_row.reshape(-1)]]


def trade_off_front(configurations: DataFrame) -> DataFrame:
    """The front of each task: first within every partition, then over what these leave.

    A configuration beaten within its partition is beaten overall, so only the
    small partial fronts are brought together.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch])
            kept = pd.concat([_front(group) for _, group in rows.groupby("ai_task")]) if len(rows) else rows
        if kept is not None:
            yield kept

    schema = configurations.schema
    return configurations.mapInPandas(partial, schema).groupBy("ai_task").applyInPandas(_front, schema)
