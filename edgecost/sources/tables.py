"""Locations and readers of the input tables.

A table folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. The runs export can also be read from its CSV form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgecost.schema import RUNS_TEXT_SCHEMA
from edgecost.sources.delimited import read_runs_files

RUNS = "bench_runs"
EXPORTS = "pred_exports"
CATALOG = "model_catalog"
SPECS = "experiment_specs"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def scan_runs(spark: SparkSession, path: str) -> DataFrame:
    """The raw runs export with its explicit text schema.

    Every measured column stays text, exactly as exported; nothing is inferred.
    A path ending in ``.csv`` (or a folder of CSV parts named so) is read as CSV
    whose header names the columns; anything else as Parquet.
    """
    if path.rstrip("/").endswith(".csv"):
        return read_runs_files(spark, path)
    return spark.read.schema(RUNS_TEXT_SCHEMA).parquet(path)


def runs(spark: SparkSession, root: str) -> DataFrame:
    """The runs export of a table folder."""
    return scan_runs(spark, table_path(root, RUNS))


def exports(spark: SparkSession, root: str) -> DataFrame:
    """The wide prediction exports of a table folder."""
    return read_table(spark, root, EXPORTS)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOG)


def specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SPECS)
