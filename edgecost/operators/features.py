"""Feature encoding: indicators for the categorical columns, scaled numbers.

The feature vector of a run is, in order: one indicator per level of ai_task,
network, version, num_precision, platform, engine and processor (levels sorted
by code point, exact text, a null sets no indicator of its column), then the
tile area, n_params, storage and gflop, each min-max scaled over the cohort
(a constant column gives 0, and so does a missing number).

Encoding is a fitted ``PipelineModel`` of built-in stages, so the vocabulary and
the scaling frozen at fit time travel with the model to batch or stream
scoring. Only the vocabulary and eight numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.functions.parsing import tile_area_strict, to_number
from edgecost.schema import CATEGORICAL, NUMERIC_FEATURES, NUMERIC_TEXT

FEATURES = "features"


def typed_features(runs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """run_id, the categorical columns as stored, the numeric features as doubles.

    The tile area is parsed strictly: feasible runs must hold '<int>x<int>'.
    """
    return runs.select(
        "run_id",
        *CATEGORICAL,
        tile_area_strict("input_tile").alias("tile_area"),
        *[to_number(c).alias(c) for c in NUMERIC_TEXT],
        *extra,
    )


def _scaled_name(c: str) -> str:
    return f"{c}__scaled"


def scaling_statistics(df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> dict[str, tuple[float, float]]:
    """Min and max of each numeric feature, in one aggregate."""
    row = df.agg(*[F.min(c).alias(f"min_{c}") for c in numeric], *[F.max(c).alias(f"max_{c}") for c in numeric]).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in numeric}


def _scaling_sql(stats: dict[str, tuple[float, float]]) -> str:
    """Min-max scaling frozen at fit time; a missing number takes the bottom of the range (0)."""
    parts = []
    for c, (lo, hi) in stats.items():
        if lo is None or hi is None or not hi > lo:
            expr = "CAST(0.0 AS DOUBLE)"
        else:
            expr = f"coalesce((`{c}` - CAST({lo!r} AS DOUBLE)) / CAST({hi - lo!r} AS DOUBLE), CAST(0.0 AS DOUBLE))"
        parts.append(f"{expr} AS `{_scaled_name(c)}`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def fit_featurizer(
    cohort: DataFrame,
    categorical: Sequence[str] = CATEGORICAL,
    numeric: Sequence[str] = NUMERIC_FEATURES,
) -> PipelineModel:
    """Fit the encoding on a cohort's feasible runs (train and test together).

    ``categorical`` and ``numeric`` list the feature columns still present; a
    cohort that pruned a constant column passes it without that column.
    """
    cats = list(categorical)
    stages = []
    onehot_cols = []
    if cats:
        idx = {c: f"{c}__idx" for c in cats}
        indexer = StringIndexer(
            inputCols=cats, outputCols=list(idx.values()), stringOrderType="alphabetAsc", handleInvalid="keep"
        ).fit(cohort)
        stages.append(indexer)
        filled = [c for c, levels in zip(cats, indexer.labelsArray, strict=True) if len(levels)]  # a column of nulls has no indicator
        onehot_cols = [f"{c}__ind" for c in filled]
        if filled:
            stages.append(OneHotEncoder(inputCols=[idx[c] for c in filled], outputCols=onehot_cols, dropLast=True))
    if numeric:
        stages.append(SQLTransformer(statement=_scaling_sql(scaling_statistics(cohort, numeric))))
    stages.append(
        VectorAssembler(
            inputCols=[*onehot_cols, *[_scaled_name(c) for c in numeric]], outputCol=FEATURES, handleInvalid="error"
        )
    )
    return Pipeline(stages=stages).fit(cohort)


def min_max_scaled(cohort: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """run_id and each numeric feature scaled to [0, 1] over the cohort (constant gives 0)."""
    stats = scaling_statistics(cohort, numeric)
    out = []
    for c, (lo, hi) in stats.items():
        if lo is None or hi is None or not hi > lo:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((F.col(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return cohort.select("run_id", *out)


def feature_arrays(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("run_id",)) -> DataFrame:
    """The feature vector as array<double>, for export and SQL comparison."""
    return model.transform(df).select(*keep, vector_to_array(F.col(FEATURES)).alias(FEATURES))
