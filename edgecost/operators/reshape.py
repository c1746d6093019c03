"""Wide and long forms of prediction tables.

Prediction exports hold one column per model and seed, named
``p_<m>_s<n>``; <m> is the model name in lower case with '.' written '_'.
Inside the library predictions are long: one row per experiment, model, seed
and run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgecost.functions.errors import nan_to_null
from edgecost.schema import SHORTLIST, TARGETS

MODEL_COLUMN_PATTERN = r"^p_(.+)_s([0-9]+)$"
_MODEL_COLUMN_RE = re.compile(MODEL_COLUMN_PATTERN)

# Upper-case target names, longest first, so CPU_MEM_PEAK wins over CPU_MEM.
_TARGETS_LONGEST_FIRST = sorted((t.upper() for t in TARGETS), key=len, reverse=True)
EXPORT_FILE_PATTERN = r"^predictions_(" + "|".join(_TARGETS_LONGEST_FIRST) + r")(?:_(.+))?\.csv$"

EXPORT_FIXED_COLUMNS = ("source_file", "source_dir", "row_no", "y_true", "split")

LONG_COLUMNS = ("study", "cohort", "target", "model", "seed", "row_no", "split", "y_true", "y_pred")


def parse_model_key(column_name: str) -> tuple[str, int]:
    """'p_nn_10_5_s0' gives ('NN.10.5', 0)."""
    m = _MODEL_COLUMN_RE.match(column_name)
    if not m:
        raise ValueError(f"not a prediction column: {column_name!r}")
    return m.group(1).upper().replace("_", "."), int(m.group(2))


def model_key_columns(column_name: Column) -> tuple[Column, Column]:
    """The same parse as a column expression: (model, seed)."""
    model = F.upper(F.regexp_replace(F.regexp_extract(column_name, MODEL_COLUMN_PATTERN, 1), "_", "."))
    seed = F.regexp_extract(column_name, MODEL_COLUMN_PATTERN, 2).cast("int")
    return model, seed


def model_column_name(model: str, seed: int) -> str:
    """The export column of a model and seed: ('NN.10.5', 0) gives 'p_nn_10_5_s0'."""
    return f"p_{model.lower().replace('.', '_')}_s{seed}"


def prediction_columns(wide: DataFrame) -> list[str]:
    """The model columns of a wide export, in file order."""
    return [c for c in wide.columns if c not in EXPORT_FIXED_COLUMNS and _MODEL_COLUMN_RE.match(c)]


def experiment_of_file(source_file: Column) -> tuple[Column, Column]:
    """(target, cohort) named by an export file; cohort 'all' for the general study."""
    target = F.regexp_extract(source_file, EXPORT_FILE_PATTERN, 1)
    cohort = F.regexp_extract(source_file, EXPORT_FILE_PATTERN, 2)
    return F.nullif(target, F.lit("")), F.coalesce(F.nullif(cohort, F.lit("")), F.lit("all"))


def predictions_long(wide: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """One row per export row and non-null model column.

    ``models`` restricts the columns read (column pruning reaches the scan).
    A NaN prediction becomes null; a null cell gives no row.
    """
    cols = prediction_columns(wide)
    parsed = [(c, *parse_model_key(c)) for c in cols]
    if models is not None:
        keep = set(models)
        parsed = [p for p in parsed if p[1] in keep]
    target, cohort = experiment_of_file(F.col("source_file"))
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).alias("model"), F.lit(s).alias("seed"), F.col(c).alias("y_pred"))
                for c, m, s in parsed
            ]
        )
    )
    return (
        wide.select(
            F.col("source_dir").alias("study"),
            cohort.alias("cohort"),
            target.alias("target"),
            "row_no",
            "split",
            "y_true",
            cells.alias("c"),
        )
        .where(F.col("c.y_pred").isNotNull())
        .select(
            "study",
            "cohort",
            "target",
            F.col("c.model").alias("model"),
            F.col("c.seed").alias("seed"),
            "row_no",
            "split",
            "y_true",
            nan_to_null(F.col("c.y_pred")).alias("y_pred"),
        )
    )


def filter_selected_models(long: DataFrame, models: Sequence[str] = SHORTLIST) -> DataFrame:
    """Keep a fixed list of models (exact, case-sensitive names)."""
    return long.where(F.col("model").isin(*models))


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Keep held-out rows: split exactly 'Test'."""
    return df.where(F.col("split") == F.lit("Test"))


def predictions_wide(long: DataFrame, keys: Sequence[str], models: Sequence[tuple[str, int]]) -> DataFrame:
    """A column per model and seed, grouped by ``keys`` (which must include the run key).

    Pivot values are passed explicitly, so no extra job discovers them.
    """
    names = [model_column_name(m, s) for m, s in models]
    return (
        long.withColumn("_k", F.concat_ws("_", F.col("model"), F.col("seed").cast("string")))
        .groupBy(*keys)
        .pivot("_k", [f"{m}_{s}" for m, s in models])
        .agg(F.first("y_pred"))
        .select(*keys, *[F.col(f"`{m}_{s}`").alias(n) for (m, s), n in zip(models, names)])
    )


def column_names_frame(wide: DataFrame):
    """The model columns of an export as rows: column_name, model, seed."""
    spark = wide.sparkSession
    rows = [(c, *parse_model_key(c)) for c in prediction_columns(wide)]
    return spark.createDataFrame(rows, "column_name string, model string, seed int")
