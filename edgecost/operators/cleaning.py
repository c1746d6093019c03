"""Cleaning of the raw runs: one row per run, feasibility, typed columns, pruning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.functions.parsing import is_feasible, tile_area, to_number
from edgecost.schema import CATEGORICAL, NUMERIC_TEXT, RAW_COLUMNS, TARGETS


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id; re-sent copies of a run are identical, so any copy serves.

    Planned as an aggregate with a map-side partial step, so a run sent many
    times is collapsed before the shuffle.
    """
    return runs.dropDuplicates(["run_id"])


def filter_feasible(runs: DataFrame, latency: str = "latency") -> DataFrame:
    """Drop failed runs (latency exactly '/'); a null latency is kept."""
    return runs.where(is_feasible(latency))


def cast_targets(runs: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Run id and each target as a double; '/', null and other text give null."""
    return runs.select("run_id", *[to_number(t).alias(t) for t in targets])


def cast_numeric_features(runs: DataFrame, trim_tile: bool = False) -> DataFrame:
    """Run id, the three numeric features as doubles and the tile area."""
    return runs.select(
        "run_id",
        *[to_number(c).alias(c) for c in NUMERIC_TEXT],
        tile_area("input_tile", trim=trim_tile).alias("tile_area"),
    )


def select_target(runs: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """One row per run and target: run_id, target (upper case), label."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(t.upper()).alias("target"), to_number(t).alias("label")) for t in targets])
    )
    return runs.select("run_id", stacked.alias("s")).select("run_id", "s.target", "s.label")


def constant_column_flags(cohort: DataFrame, columns: Iterable[str] = RAW_COLUMNS) -> DataFrame:
    """One row: for each column, whether every row holds the same non-null value.

    A column with a null anywhere is never constant, not even an all-null one.
    One aggregate pass computes all flags.
    """
    cols = list(columns)
    n = F.count(F.lit(1))
    exprs = [
        ((F.count(c) == n) & (n > 0) & (F.min(c) == F.max(c))).alias(c) for c in cols
    ]
    return cohort.agg(*exprs)


def constant_columns(cohort: DataFrame, columns: Iterable[str] = RAW_COLUMNS) -> list[str]:
    """Names of the columns pruning would drop from this cohort (a one-row action)."""
    cols = list(columns)
    row = constant_column_flags(cohort, cols).first()
    return [c for c in cols if row is not None and row[c]]


def kept_columns_long(cohorts: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Per cohort and column, whether the column survives pruning.

    ``cohorts`` is a runs table with an extra ``cohort`` column (a run may appear
    under several cohorts). One grouped aggregate covers every cohort; it compares
    64-bit hashes of the values, as the least and greatest text would need a sort of all rows.
    """
    cols = list(columns)
    n = F.count(F.lit(1))
    flags = cohorts.groupBy("cohort").agg(
        *[(~((F.count(c) == n) & (F.min(F.xxhash64(c)) == F.max(F.xxhash64(c))))).alias(c) for c in cols]
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("kept")) for c in cols]))
    return flags.select("cohort", stacked.alias("s")).select("cohort", "s.column_name", "s.kept")


def categorical_long(runs: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """One row per run and categorical column holding a value: run_id, column_name, level."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns]))
    return runs.select("run_id", stacked.alias("s")).select("run_id", "s.column_name", "s.level").where(
        F.col("level").isNotNull()
    )
