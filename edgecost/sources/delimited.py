"""Delimited text files whose columns are matched by each file's own header."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgecost.operators.reshape import experiment_of_file
from edgecost.schema import RUNS_TEXT_SCHEMA

#: Columns of the runs export whose header is not their own name in upper case.
RUNS_HEADERS = {"network": "MODEL", "num_precision": "PRECISION", "n_params": "#PARAMS"}

#: Folder and name of a prediction file, which may itself be a folder of parts.
PREDICTION_FILE = r"([^/]+)/(predictions_[^/]+\.csv)(?:/[^/]*)?$"


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below a folder, grouped by the column names in their first line.

    One pass finds the first line of every file; only these lines reach the driver.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    begins = lines.where("_metadata.file_block_start = 0").select(F.col("_metadata.file_path").alias("file"), "value")
    found: dict[tuple[str, ...], list[str]] = {}
    for row in begins.groupBy("file").agg(F.first("value").alias("header")).collect():
        found.setdefault(tuple(next(csv.reader([row["header"]]))), []).append(row["file"])
    return found


def read_text_columns(spark: SparkSession, names: tuple[str, ...], files: list[str], line_breaks: bool) -> DataFrame:
    """Files of one header, every column as the text that is written; empty text is null.

    With ``line_breaks`` values may span lines, and each file is read by one task.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (
        spark.read.schema(schema)
        .options(header=True, mode="FAILFAST", multiLine=line_breaks, quote='"', escape='"', lineSep="\n")
        .options(nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(files)
    )


def read_runs_files(spark: SparkSession, path: str) -> DataFrame:
    """The runs export from CSV files under its original column names, in any order.

    Measured columns stay text, exactly as exported. Operators' notes may hold
    line breaks, so a file is read by one task: large exports should come in many
    files, or be written as Parquet once. A file that lacks a column is refused.
    """
    parts = []
    for names, files in files_by_header(spark, path).items():
        raw = read_text_columns(spark, names, files, line_breaks=True)
        columns = []
        for field in RUNS_TEXT_SCHEMA:
            header = RUNS_HEADERS.get(field.name, field.name.upper())
            columns.append(F.nullif(F.col(f"`{header}`"), F.lit("")).cast(field.dataType).alias(field.name))
        parts.append(raw.select(*columns))
    return reduce(DataFrame.unionByName, parts)


def read_prediction_files(spark: SparkSession, path: str) -> DataFrame:
    """Prediction files of model sweeps as one long table, a row per line and model column.

    Files lie at <study>/predictions_<TARGET>[_<cohort>].csv and hold the columns
    True and Set and one column <model>_<seed> for each model that the sweep fitted.
    """
    parts = []
    for names, files in files_by_header(spark, path).items():
        models = [n for n in names if n not in ("True", "Set")]
        cells = [
            F.struct(
                F.lit(n.rpartition("_")[0]).alias("model"),
                F.lit(int(n.rpartition("_")[2])).alias("seed"),
                F.col(f"`{n}`").cast("double").alias("y_pred"),
            )
            for n in models
        ]
        raw = read_text_columns(spark, names, files, line_breaks=False)
        name = F.regexp_extract(F.col("_metadata.file_path"), PREDICTION_FILE, 2)
        target, cohort = experiment_of_file(name)
        parts.append(
            raw.select(
                F.regexp_extract(F.col("_metadata.file_path"), PREDICTION_FILE, 1).alias("study"),
                cohort.alias("cohort"),
                target.alias("target"),
                F.col("Set").alias("split"),
                F.col("`True`").cast("double").alias("y_true"),
                F.explode(F.array(*cells)).alias("cell"),
            ).select("study", "cohort", "target", "cell.model", "cell.seed", "split", "y_true", "cell.y_pred")
        )
    return reduce(DataFrame.unionByName, parts)


def read_prediction_lines(spark: SparkSession, path: str) -> DataFrame:
    """The same files line by line: study, source_file, model_keys, y_true, split and y_pred in the order of model_keys."""
    parts = []
    for names, files in files_by_header(spark, path).items():
        models = [n for n in names if n not in ("True", "Set")]
        file = F.col("_metadata.file_path")
        parts.append(
            read_text_columns(spark, names, files, line_breaks=False).select(
                F.regexp_extract(file, PREDICTION_FILE, 1).alias("study"),
                F.regexp_extract(file, PREDICTION_FILE, 2).alias("source_file"),
                F.array(*[F.lit(n) for n in models]).alias("model_keys"),
                F.col("`True`").cast("double").alias("y_true"),
                F.col("Set").alias("split"),
                F.array(*[F.col(f"`{n}`").cast("double") for n in models]).alias("y_pred"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
