"""Jobs over exported prediction files: long predictions, errors and reports.

The wide exports have one column per model and seed; every job here reads
them long, with study, cohort and target parsed from the file name and model
and seed from the column name. ``*_SQL`` constants state the results in DuckDB
SQL over the same tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecost.functions.errors import usable
from edgecost.operators import metrics, reports, reshape
from edgecost.schema import SHORTLIST
from edgecost.session import work_dir
from edgecost.sources import delimited, sinks, tables


def long_predictions(spark: SparkSession, root: str) -> DataFrame:
    """One row per exported prediction: experiment, model, seed, row, split, truth, prediction."""
    return reshape.predictions_long(tables.exports(spark, root))


_FILE_PATTERN = reshape.EXPORT_FILE_PATTERN
_COLUMN_PATTERN = reshape.MODEL_COLUMN_PATTERN

# DuckDB form of the long predictions, shared by the queries below.
EXPORTS_LONG_CTE = f"""
cells AS (
  UNPIVOT pred_exports ON COLUMNS('^p_.*_s[0-9]+$') INTO NAME column_name VALUE y_pred
), long AS (
  SELECT source_dir AS study,
    coalesce(nullif(regexp_extract(source_file, '{_FILE_PATTERN}', 2), ''), 'all') AS cohort,
    nullif(regexp_extract(source_file, '{_FILE_PATTERN}', 1), '') AS target,
    upper(replace(regexp_extract(column_name, '{_COLUMN_PATTERN}', 1), '_', '.')) AS model,
    CAST(regexp_extract(column_name, '{_COLUMN_PATTERN}', 2) AS INTEGER) AS seed,
    row_no, split, y_true, CASE WHEN isnan(y_pred) THEN NULL ELSE y_pred END AS y_pred
  FROM cells
), usable_test AS (
  SELECT * FROM long WHERE split = 'Test' AND y_pred IS NOT NULL
), ape AS (
  SELECT *, CASE WHEN y_true = 0 THEN abs(y_pred) ELSE abs(y_pred - y_true) / abs(y_true) END AS ape FROM usable_test
), by_seed AS (
  SELECT study, cohort, target, model, seed, avg(ape) AS mean_ape FROM ape GROUP BY ALL
), errors AS (
  SELECT study, cohort, target, model, avg(mean_ape) AS error FROM by_seed GROUP BY ALL
)
"""

PREDICTIONS_LONG_SQL = f"""
WITH {EXPORTS_LONG_CTE}
SELECT study, cohort, target, model, seed, row_no, split, y_true, y_pred FROM long
"""


def model_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every prediction column of the exports split into model and seed."""
    return reshape.column_names_frame(tables.exports(spark, root))


PARSE_MODEL_KEY_SQL = f"""
SELECT column_name, upper(replace(regexp_extract(column_name, '{_COLUMN_PATTERN}', 1), '_', '.')) AS model,
  CAST(regexp_extract(column_name, '{_COLUMN_PATTERN}', 2) AS INTEGER) AS seed
FROM information_schema.columns
WHERE table_name = 'pred_exports' AND column_name NOT IN ('source_file', 'source_dir', 'row_no', 'y_true', 'split')
"""


def test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows of the exports: source_file, row_no, y_true."""
    return reshape.filter_test_rows(tables.exports(spark, root)).select("source_file", "row_no", "y_true")


FILTER_TEST_ROWS_SQL = """
SELECT source_file, row_no, y_true FROM pred_exports WHERE split = 'Test'
"""


def shortlisted_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Long predictions of the six shortlisted tree and forest models only."""
    return reshape.predictions_long(tables.exports(spark, root), models=SHORTLIST)


FILTER_SELECTED_MODELS_SQL = f"""
WITH {EXPORTS_LONG_CTE}
SELECT study, cohort, target, model, seed, row_no, split, y_true, y_pred FROM long
WHERE model IN ('DT20', 'DT25', 'DT30', 'RF50', 'RF100', 'RF150')
"""


def models_in_exports(spark: SparkSession, root: str) -> DataFrame:
    """Regressors present in the exports per study, with their number of seeds."""
    return (
        long_predictions(spark, root)
        .groupBy("study", "model")
        .agg(F.countDistinct("seed").alias("n_seeds"))
    )


DISTINCT_MODELS_IN_EXPORTS_SQL = f"""
WITH {EXPORTS_LONG_CTE}
SELECT study, model, count(DISTINCT seed) AS n_seeds FROM long GROUP BY study, model
"""


def held_out_ape(spark: SparkSession, root: str) -> DataFrame:
    """Zero-safe relative error of every scorable held-out prediction."""
    return metrics.ape_rows(long_predictions(spark, root))


APE_ROWS_SQL = f"""
WITH {EXPORTS_LONG_CTE}
SELECT study, cohort, target, model, seed, row_no, ape FROM ape
"""


def metrics_by_seed(spark: SparkSession, root: str) -> DataFrame:
    """Held-out MSE, MAE and floored relative error per experiment, model and seed."""
    return metrics.test_metrics_by_seed(long_predictions(spark, root))


TEST_METRICS_BY_SEED_SQL = f"""
WITH {EXPORTS_LONG_CTE}
SELECT study, cohort, target, model, seed, count(*) AS n_test, avg((y_pred - y_true) * (y_pred - y_true)) AS mse_test,
  avg(abs(y_pred - y_true)) AS mae_test, avg(abs(y_pred - y_true) / greatest(abs(y_true), pow(2, -52))) AS mape_test
FROM usable_test GROUP BY ALL
"""


def ape_by_seed(spark: SparkSession, root: str) -> DataFrame:
    return metrics.mean_ape_by_seed(long_predictions(spark, root))


MEAN_APE_BY_SEED_SQL = f"""
WITH {EXPORTS_LONG_CTE}
SELECT study, cohort, target, model, seed, mean_ape FROM by_seed
"""


def errors(spark: SparkSession, root: str) -> DataFrame:
    """One zero-safe error per experiment and model, averaged over seeds."""
    return metrics.mean_ape_by_model(long_predictions(spark, root))


MEAN_APE_BY_MODEL_SQL = f"""
WITH {EXPORTS_LONG_CTE}
SELECT study, cohort, target, model, error FROM errors
"""


def rounded_errors(spark: SparkSession, root: str) -> DataFrame:
    return reports.rounded_errors(long_predictions(spark, root))


ROUND_METRICS_SQL = f"""
WITH {EXPORTS_LONG_CTE}
SELECT study, cohort, target, model, round_even(error * 100, 0) / 100 AS error_2dp FROM errors
"""


def model_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each exported model with its catalogue, shortlist and name order."""
    models = reshape.column_names_frame(tables.exports(spark, root)).select("model").distinct()
    return reports.order_models(models, tables.catalog(spark, root))


ORDER_MODELS_SQL = """
WITH m AS (
  SELECT DISTINCT upper(replace(regexp_extract(column_name, '^p_(.+)_s([0-9]+)$', 1), '_', '.')) AS model
  FROM information_schema.columns WHERE table_name = 'pred_exports' AND regexp_full_match(column_name, '^p_(.+)_s([0-9]+)$')
)
SELECT m.model, CAST(c.catalogue_order AS INTEGER) AS catalogue_order,
  CAST(nullif(list_position(['DT20', 'DT25', 'DT30', 'RF50', 'RF100', 'RF150'], m.model), 0) AS INTEGER) AS shortlist_order,
  CAST(row_number() OVER (ORDER BY CAST(m.model AS BLOB)) AS INTEGER) AS name_order
FROM m LEFT JOIN model_catalog c ON c.model = m.model
"""


def target_errors(spark: SparkSession, root: str) -> DataFrame:
    """General-study errors per model and target, for models scored on all eight targets."""
    return reports.join_target_errors(errors(spark, root))


JOIN_TARGET_ERRORS_SQL = f"""
WITH {EXPORTS_LONG_CTE}, gen AS (SELECT * FROM errors WHERE study = 'general-evaluation' AND cohort = 'all')
SELECT model, target, error FROM gen
WHERE model IN (SELECT model FROM gen GROUP BY model HAVING count(DISTINCT target) = 8)
"""


def errors_with_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Cohort errors beside the rounded all-runs error of the same target and model."""
    return reports.join_baseline(errors(spark, root))


JOIN_BASELINE_SQL = f"""
WITH {EXPORTS_LONG_CTE}
SELECT e.study, e.cohort, e.target, e.model, e.error, round_even(g.error * 100, 0) / 100 AS baseline
FROM errors e JOIN errors g ON g.study = 'general-evaluation' AND g.cohort = 'all' AND g.target = e.target AND g.model = e.model
WHERE e.study IN ('task-reduction', 'platform-reduction')
"""


def error_gain(spark: SparkSession, root: str) -> DataFrame:
    """How much each cohort changes a model's error against using all runs."""
    return reports.cohort_error_gain(errors(spark, root))


COHORT_ERROR_GAIN_SQL = f"""
WITH {EXPORTS_LONG_CTE}
SELECT e.study, e.cohort, e.target, e.model, e.error AS cohort_error, g.error AS generic_error, g.error - e.error AS gain
FROM errors e JOIN errors g ON g.study = 'general-evaluation' AND g.cohort = 'all' AND g.target = e.target AND g.model = e.model
WHERE e.study IN ('task-reduction', 'platform-reduction')
"""


def summary(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Model by target matrix of rounded general-study errors; also written as an
    '&'-separated text file with a header, rows in catalogue order."""
    df = reports.report_summary(errors(spark, root), tables.catalog(spark, root))
    path = out_path or f"{work_dir(spark, 'summary')}/summary"
    sinks.write_summary(df, path)
    return df


REPORT_SUMMARY_SQL = f"""
WITH {EXPORTS_LONG_CTE}, gen AS (SELECT * FROM errors WHERE study = 'general-evaluation' AND cohort = 'all'),
complete AS (SELECT model FROM gen GROUP BY model HAVING count(DISTINCT target) = 8)
SELECT g.model, CAST(c.catalogue_order AS INTEGER) AS model_order,
  {", ".join(f"round_even(max(g.error) FILTER (WHERE g.target = '{t.upper()}') * 100, 0) / 100 AS {t}" for t in reports.SUMMARY_TARGET_ORDER)}
FROM gen g JOIN complete USING (model) LEFT JOIN model_catalog c ON c.model = g.model
GROUP BY g.model, c.catalogue_order
"""


def _comparison_sql(study: str, cohorts: list[tuple[str, str]], targets: list[str], base: str) -> str:
    cols = ", ".join(f"max(e.error) FILTER (WHERE e.cohort = '{c}') AS {label}" for c, label in cohorts)
    labels = [label for _, label in cohorts]
    tg = ", ".join(f"'{t.upper()}'" for t in targets)
    return f"""
WITH {EXPORTS_LONG_CTE},
base AS (SELECT target, model, round_even(error * 100, 0) / 100 AS {base} FROM errors
         WHERE study = 'general-evaluation' AND cohort = 'all'),
wide AS (SELECT target, model, {cols} FROM errors e WHERE study = '{study}' GROUP BY target, model)
SELECT b.target, b.model,
  CAST(list_position(['DT20', 'DT25', 'DT30', 'RF50', 'RF100', 'RF150'], b.model) AS INTEGER) AS model_order,
  b.{base}, {", ".join(f"w.{label}" for label in labels)}
FROM base b JOIN wide w USING (target, model)
WHERE b.target IN ({tg}) AND b.model IN ('DT20', 'DT25', 'DT30', 'RF50', 'RF100', 'RF150')
  AND {" AND ".join(f"w.{label} IS NOT NULL" for label in labels)} AND b.{base} IS NOT NULL
"""


def task_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per target, shortlisted models on all runs against the three task cohorts."""
    return reports.report_task_comparison(errors(spark, root))


REPORT_TASK_COMPARISON_SQL = _comparison_sql(
    "task-reduction",
    [("100", "reduced_task_generic"), ("face-landmarks-detection", "face_landmarks_detection"), ("bodypose-estimation", "bodypose_estimation")],
    list(reports.TARGETS),
    "task_generic",
)


def platform_comparison_cpu(spark: SparkSession, root: str) -> DataFrame:
    """For the CPU targets, shortlisted models on all runs against four board cohorts."""
    return reports.report_platform_comparison_cpu(errors(spark, root))


REPORT_PLATFORM_COMPARISON_CPU_SQL = _comparison_sql(
    "platform-reduction",
    [("cpu-only", "cpu_platform_generic"), ("300", "reduced_platform_generic"), ("jetson-nano2", "jetson_nano2"), ("jetson-xav-agx", "jetson_xav_agx")],
    list(reports.CPU_TARGETS),
    "platform_generic",
)


def platform_comparison_other(spark: SparkSession, root: str) -> DataFrame:
    """For power and the GPU targets, shortlisted models on all runs against three board cohorts."""
    return reports.report_platform_comparison_other(errors(spark, root))


REPORT_PLATFORM_COMPARISON_OTHER_SQL = _comparison_sql(
    "platform-reduction",
    [("300", "reduced_platform_generic"), ("jetson-nano2", "jetson_nano2"), ("jetson-xav-agx", "jetson_xav_agx")],
    list(reports.OTHER_TARGETS),
    "platform_generic",
)


def performance_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Seed-averaged held-out errors per experiment and model, recomputed from the exports
    and written partitioned by study, cohort and target (only those partitions replaced)."""
    perf = metrics.performance(long_predictions(spark, root))
    path = out_dir or f"{work_dir(spark, 'performance')}/performance"
    sinks.write_performance(perf, path)
    return perf


PERFORMANCE_FROM_EXPORTS_SQL = f"""
WITH {EXPORTS_LONG_CTE}, s AS (
  SELECT study, cohort, target, model, seed, avg((y_pred - y_true) * (y_pred - y_true)) AS mse_test,
    avg(abs(y_pred - y_true)) AS mae_test, avg(abs(y_pred - y_true) / greatest(abs(y_true), pow(2, -52))) AS mape_test
  FROM usable_test GROUP BY ALL
)
SELECT study, cohort, target, model, avg(mse_test) AS mse_test, avg(mae_test) AS mae_test, avg(mape_test) AS mape_test
FROM s GROUP BY ALL
"""


def best_models(spark: SparkSession, root: str) -> DataFrame:
    """The best regressor of every exported experiment by held-out error."""
    perf = metrics.performance(long_predictions(spark, root))
    return metrics.best_model(perf, tables.catalog(spark, root))


BEST_MODEL_PER_EXPERIMENT_SQL = f"""
WITH {EXPORTS_LONG_CTE}, s AS (
  SELECT study, cohort, target, model, seed, avg(abs(y_pred - y_true)) AS mae_test,
    avg(abs(y_pred - y_true) / greatest(abs(y_true), pow(2, -52))) AS mape_test
  FROM usable_test GROUP BY ALL
), p AS (
  SELECT study, cohort, target, model, avg(mae_test) AS mae_test, avg(mape_test) AS mape_test FROM s GROUP BY ALL
), r AS (
  SELECT p.*, row_number() OVER (PARTITION BY study, cohort, target
    ORDER BY CASE WHEN target = 'GPU_LOAD' THEN mae_test ELSE mape_test END, coalesce(c.catalogue_order, 2147483647), p.model) AS rk
  FROM p LEFT JOIN model_catalog c USING (model)
)
SELECT study, cohort, target, model, mae_test, mape_test FROM r WHERE rk = 1
"""


def seed_spreads(spark: SparkSession, root: str) -> DataFrame:
    """How much each model's held-out error varies across its seeds."""
    return metrics.seed_spread(long_predictions(spark, root))


SEED_SPREAD_SQL = f"""
WITH {EXPORTS_LONG_CTE}
SELECT study, cohort, target, model, count(*) AS n_seeds, min(mean_ape) AS min_ape, max(mean_ape) AS max_ape,
  max(mean_ape) - min(mean_ape) AS spread
FROM by_seed GROUP BY ALL
"""


def depth_cap(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment and seed: do the unlimited tree and the depth-30 tree predict alike?

    Reads the two tree columns of each seed straight from the wide exports.
    """
    wide = tables.exports(spark, root)
    present = set(wide.columns)
    target, cohort = reshape.experiment_of_file(F.col("source_file"))
    parts = []
    for s in sorted(int(m[1]) for c in present if (m := re.fullmatch(r"p_dt_s(\d+)", c))):
        a, b = reshape.model_column_name("DT", s), reshape.model_column_name("DT30", s)
        if b in present:
            parts.append(F.struct(F.lit(s).alias("seed"), F.col(a).alias("a"), F.col(b).alias("b")))
    pairs = wide.select(
        F.col("source_dir").alias("study"), cohort.alias("cohort"), target.alias("target"), "split",
        F.explode(F.array(*parts)).alias("p"),
    ).select("study", "cohort", "target", "split", "p.seed", "p.a", "p.b")
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    scored = both & usable("a") & usable("b") & (F.col("split") == "Test")
    out = pairs.groupBy("study", "cohort", "target", "seed").agg(
        F.count(F.when(both, 1)).alias("n_rows"),
        F.count(F.when(both & usable("a") & usable("b") & (F.col("a") == F.col("b")), 1)).alias("n_equal"),
        F.avg(F.when(scored, F.abs(F.col("a") - F.col("b")))).alias("mae_gap"),
    )
    return out.select(
        "study", "cohort", "target", F.col("seed").cast("int").alias("seed"), "n_rows", "n_equal",
        ((F.col("n_rows") > 0) & (F.col("n_equal") == F.col("n_rows"))).alias("all_equal"), "mae_gap",
    ).where(F.col("n_rows") > 0)


DEPTH_CAP_CHECK_SQL = f"""
WITH pairs AS (
  {" UNION ALL ".join(f"SELECT source_dir, source_file, split, {s} AS seed, p_dt_s{s} AS a, p_dt30_s{s} AS b FROM pred_exports" for s in (0, 5, 10))}
), e AS (
  SELECT source_dir AS study,
    coalesce(nullif(regexp_extract(source_file, '{_FILE_PATTERN}', 2), ''), 'all') AS cohort,
    regexp_extract(source_file, '{_FILE_PATTERN}', 1) AS target, seed, split, a, b,
    a IS NOT NULL AND b IS NOT NULL AS both_set
  FROM pairs
)
SELECT study, cohort, target, CAST(seed AS INTEGER) AS seed, count(*) FILTER (WHERE both_set) AS n_rows,
  count(*) FILTER (WHERE both_set AND NOT isnan(a) AND NOT isnan(b) AND a = b) AS n_equal,
  count(*) FILTER (WHERE both_set) > 0 AND count(*) FILTER (WHERE both_set AND NOT isnan(a) AND NOT isnan(b) AND a = b) = count(*) FILTER (WHERE both_set) AS all_equal,
  avg(abs(a - b)) FILTER (WHERE both_set AND NOT isnan(a) AND NOT isnan(b) AND split = 'Test') AS mae_gap
FROM e GROUP BY ALL HAVING count(*) FILTER (WHERE both_set) > 0
"""


def prediction_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the exported predictions as one wide text file for each experiment; their lines as read back."""
    out = out_dir or work_dir(spark, "prediction-files")
    sinks.write_prediction_files(long_predictions(spark, root), tables.catalog(spark, root), out)
    return delimited.read_prediction_lines(spark, out)
