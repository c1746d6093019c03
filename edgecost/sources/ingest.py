"""Ingestion of the raw runs export into a typed, one-row-per-run table.

A run is quarantined (kept out of the typed table and written aside with a
reason) when its copies in the export differ, or when it completed but lacks
something the models need: its task, a parsable tile or a numeric feature or
target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.functions.parsing import is_feasible, tile_area, to_number
from edgecost.schema import NUMERIC_TEXT, RAW_COLUMNS, TARGETS

TYPED_COLUMNS = (
    "run_id",
    "measured_at",
    "ai_task",
    "network",
    "version",
    "input_tile",
    "num_precision",
    "platform",
    "engine",
    "processor",
    "feasible",
    "tile_area",
    *NUMERIC_TEXT,
    *TARGETS,
)


def typed_runs_with_reason(raw_runs: DataFrame) -> DataFrame:
    """One row per run_id with typed columns and a quarantine ``reason`` (null when clean).

    Copies are compared as a min and a max of the whole row as a struct, in one
    aggregate with a map-side partial step; the typed values come from the min.
    """
    row = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    per_run = raw_runs.groupBy("run_id").agg(F.min(row).alias("r"), F.max(row).alias("_hi"))
    r = per_run.select(F.col("r.*"), (~F.col("r").eqNullSafe(F.col("_hi"))).alias("_copies_differ"))
    feasible = is_feasible("latency")
    typed = r.select(
        "run_id",
        "measured_at",
        "ai_task",
        "network",
        "version",
        "input_tile",
        "num_precision",
        "platform",
        "engine",
        "processor",
        feasible.alias("feasible"),
        tile_area("input_tile", trim=True).alias("tile_area"),
        *[to_number(c).alias(c) for c in NUMERIC_TEXT],
        *[to_number(t).alias(t) for t in TARGETS],
        "_copies_differ",
    )
    missing_number = F.lit(False)
    for c in (*NUMERIC_TEXT, *TARGETS):
        missing_number = missing_number | F.col(c).isNull()
    reason = (
        F.when(F.col("_copies_differ"), F.lit("copies differ"))
        .when(F.col("feasible") & F.col("ai_task").isNull(), F.lit("completed run without ai_task"))
        .when(F.col("feasible") & F.col("tile_area").isNull(), F.lit("completed run without a parsable input_tile"))
        .when(F.col("feasible") & missing_number, F.lit("completed run with a missing numeric feature or target"))
    )
    return typed.withColumn("reason", reason).drop("_copies_differ")


def split_clean_and_quarantined(raw_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed clean runs, quarantined runs with reason)."""
    t = typed_runs_with_reason(raw_runs)
    clean = t.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    quarantined = t.where(F.col("reason").isNotNull()).select("run_id", "reason", *TYPED_COLUMNS[1:])
    return clean, quarantined


def ingest_runs(raw_runs: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed runs and the quarantine under ``out_dir`` and return the typed table.

    The typed table is read back from its written copy, so later steps start
    from a short lineage.
    """
    t = typed_runs_with_reason(raw_runs)
    t.write.mode("overwrite").parquet(f"{out_dir}/_staged")
    staged = raw_runs.sparkSession.read.parquet(f"{out_dir}/_staged")
    staged.where(F.col("reason").isNotNull()).select("run_id", "reason", *TYPED_COLUMNS[1:]).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    staged.where(F.col("reason").isNull()).select(*TYPED_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/runs")
    return raw_runs.sparkSession.read.parquet(f"{out_dir}/runs")
