"""Jobs over the runs export: cleaning, cohorts, counts, features and splits.

Every job takes a session and the folder holding the input tables and returns
a DataFrame. Parameters default to the values of the published study. The
``*_SQL`` constants state each result in DuckDB SQL over the same tables; the
tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecost.functions.parsing import is_feasible, tile_area_strict
from edgecost.operators import cleaning, cohorts, features, profiling, splits, trade_offs
from edgecost.schema import CATEGORICAL, NUMERIC_FEATURES, PLATFORM_STUDY, RAW_COLUMNS
from edgecost.sources import ingest, tables
from edgecost.session import work_dir

# Shared DuckDB building blocks: distinct runs, feasible runs and text-to-number parsing.
_RUNS_CTE = """
runs AS (SELECT DISTINCT * FROM bench_runs),
feasible AS (SELECT * FROM runs WHERE latency IS DISTINCT FROM '/')
"""


def _num(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({t} AS DOUBLE) END)"
    )


def _tile(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]+x[0-9]+') THEN "
        f"CAST(regexp_extract({c}, '^([0-9]+)x([0-9]+)$', 1) AS DOUBLE) * "
        f"CAST(regexp_extract({c}, '^([0-9]+)x([0-9]+)$', 2) AS DOUBLE) END)"
    )


_TARGET_NAMES = (
    "inference_time",
    "power_consumption",
    "cpu_mem",
    "cpu_mem_peak",
    "cpu_load",
    "gpu_mem",
    "gpu_mem_peak",
    "gpu_load",
)


def distinct_runs(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.distinct_runs(tables.runs(spark, root))


# --- cleaning -------------------------------------------------------------------------


def ingest_clean_runs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed, validated runs, one per run_id; broken runs are written to a quarantine."""
    out = out_dir or work_dir(spark, "ingest")
    return ingest.ingest_runs(tables.runs(spark, root), out)


INGEST_RUNS_SQL = f"""
WITH per_run AS (
  SELECT run_id, count(DISTINCT ROW({", ".join(RAW_COLUMNS)})) AS n_versions, any_value(struct_pack({", ".join(f"{c} := {c}" for c in RAW_COLUMNS)})) AS r
  FROM bench_runs GROUP BY run_id
), typed AS (
  SELECT run_id, r.measured_at AS measured_at, r.ai_task AS ai_task, r.network AS network, r.version AS version,
    r.input_tile AS input_tile, r.num_precision AS num_precision, r.platform AS platform, r.engine AS engine,
    r.processor AS processor, r.latency IS DISTINCT FROM '/' AS feasible,
    {_tile("regexp_replace(r.input_tile, '^\\s+|\\s+$', '', 'g')")} AS tile_area,
    {", ".join(f"{_num('r.' + c)} AS {c}" for c in ("n_params", "storage", "gflop", *_TARGET_NAMES))},
    n_versions
  FROM per_run
)
SELECT run_id, measured_at, ai_task, network, version, input_tile, num_precision, platform, engine, processor,
  feasible, tile_area, n_params, storage, gflop, {", ".join(_TARGET_NAMES)}
FROM typed
WHERE n_versions = 1 AND NOT (feasible AND (ai_task IS NULL OR tile_area IS NULL OR
  {" OR ".join(f"{c} IS NULL" for c in ("n_params", "storage", "gflop", *_TARGET_NAMES))}))
"""


def feasible_runs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct completed runs: run_id, ai_task, platform, engine."""
    return cleaning.filter_feasible(distinct_runs(spark, root)).select("run_id", "ai_task", "platform", "engine")


FILTER_FEASIBLE_SQL = f"""
WITH {_RUNS_CTE}
SELECT run_id, ai_task, platform, engine FROM feasible
"""


def numeric_features(spark: SparkSession, root: str) -> DataFrame:
    """Distinct completed runs with n_params, storage, gflop and tile area as numbers."""
    df = cleaning.filter_feasible(distinct_runs(spark, root))
    return cleaning.cast_numeric_features(df).select("run_id", "n_params", "storage", "gflop", "tile_area")


CAST_NUMERIC_FEATURES_SQL = f"""
WITH {_RUNS_CTE}
SELECT run_id, {_num("n_params")} AS n_params, {_num("storage")} AS storage, {_num("gflop")} AS gflop,
  {_tile("input_tile")} AS tile_area
FROM feasible
"""


def typed_targets(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct run with its eight targets as numbers, failures as null."""
    return cleaning.cast_targets(distinct_runs(spark, root))


CAST_TARGETS_SQL = f"""
WITH {_RUNS_CTE}
SELECT run_id, {", ".join(f"{_num(t)} AS {t}" for t in _TARGET_NAMES)} FROM runs
"""


def labels_by_target(spark: SparkSession, root: str) -> DataFrame:
    """One row per completed run and target name: run_id, target, label."""
    return cleaning.select_target(cleaning.filter_feasible(distinct_runs(spark, root)))


SELECT_TARGET_SQL = f"""
WITH {_RUNS_CTE}
{" UNION ALL ".join(f"SELECT run_id, '{t.upper()}' AS target, {_num(t)} AS label FROM feasible" for t in _TARGET_NAMES)}
"""


_REDUCED_COHORTS = [c for c in cohorts.GRID_COHORTS if c.prunes_columns]


def kept_columns(spark: SparkSession, root: str) -> DataFrame:
    """For each reduced cohort and raw column, whether pruning constant columns keeps it.

    Copies of a run don't change that, so only the thresholds need distinct runs.
    """
    runs = tables.runs(spark, root)
    counted = cleaning.distinct_runs(runs.select("run_id", "ai_task", "platform"))
    members = cohorts.membership(runs, _REDUCED_COHORTS, counted)
    return cleaning.kept_columns_long(members.drop("study"), RAW_COLUMNS)


def _cohort_sql_conditions() -> str:
    return """
  SELECT r.*, c.cohort FROM runs r JOIN (VALUES
    ('bodypose-estimation'), ('face-landmarks-detection'), ('100'), ('jetson-xav-agx'), ('jetson-nano2'),
    ('300'), ('cpu-only'), ('all')) AS c(cohort) ON
    (c.cohort = 'all') OR
    (c.cohort IN ('bodypose-estimation', 'face-landmarks-detection') AND r.ai_task = c.cohort) OR
    (c.cohort IN ('jetson-xav-agx', 'jetson-nano2') AND r.platform = c.cohort) OR
    (c.cohort = '100' AND r.ai_task IN (SELECT ai_task FROM runs WHERE ai_task IS NOT NULL GROUP BY ai_task HAVING count(*) >= 100)) OR
    (c.cohort = '300' AND r.platform IN (SELECT platform FROM runs WHERE platform IS NOT NULL GROUP BY platform HAVING count(*) >= 300)) OR
    (c.cohort = 'cpu-only' AND r.platform IN ('rpi4', 'rpi3', 'imx8m-nano', 'stm32mp1') AND r.engine IS DISTINCT FROM 'ncnn')
"""


DROP_CONSTANT_COLUMNS_SQL = f"""
WITH {_RUNS_CTE}, members AS ({_cohort_sql_conditions()}),
flags AS (
  SELECT cohort, {", ".join(f"NOT (count({c}) = count(*) AND min({c}) = max({c})) AS {c}" for c in RAW_COLUMNS)}
  FROM members WHERE cohort <> 'all' GROUP BY cohort
)
{" UNION ALL ".join(f"SELECT cohort, '{c}' AS column_name, {c} AS kept FROM flags" for c in RAW_COLUMNS)}
"""


COHORT_MEMBERSHIP_SQL = f"""
WITH {_RUNS_CTE}, members AS ({_cohort_sql_conditions()})
SELECT run_id,
  CASE WHEN cohort = 'all' THEN 'general-evaluation'
       WHEN cohort IN ('100', 'bodypose-estimation', 'face-landmarks-detection') THEN 'task-reduction'
       ELSE 'platform-reduction' END AS study,
  cohort
FROM members WHERE latency IS DISTINCT FROM '/'
"""


def cohort_membership(spark: SparkSession, root: str) -> DataFrame:
    """Every completed run with each of the eight study cohorts containing it."""
    runs = cleaning.distinct_runs(tables.runs(spark, root))
    members = cohorts.membership(runs.select("run_id", "ai_task", "platform", "engine", "latency"))
    return members.where(is_feasible("latency")).select("run_id", "study", "cohort")


# --- cohorts --------------------------------------------------------------------------

_COHORT_COLUMNS = ("run_id", "ai_task", "platform", "engine")

# Re-sent copies of a run are identical rows, so a predicate on row values gives
# the same runs before or after deduplication; applying it first lets the scan
# skip row groups and shrinks the shuffle of the deduplication.


def task_cohort(spark: SparkSession, root: str, task: str = "bodypose-estimation") -> DataFrame:
    """Distinct runs of one task, failed ones included."""
    return cleaning.distinct_runs(cohorts.cohort_task(tables.runs(spark, root), task)).select(*_COHORT_COLUMNS)


COHORT_TASK_SQL = f"""
WITH {_RUNS_CTE}
SELECT run_id, ai_task, platform, engine FROM runs WHERE ai_task = 'bodypose-estimation'
"""


def platform_cohort(spark: SparkSession, root: str, platform: str = "jetson-nano2") -> DataFrame:
    """Distinct runs of one board, failed ones included."""
    return cleaning.distinct_runs(cohorts.cohort_platform(tables.runs(spark, root), platform)).select(*_COHORT_COLUMNS)


COHORT_PLATFORM_SQL = f"""
WITH {_RUNS_CTE}
SELECT run_id, ai_task, platform, engine FROM runs WHERE platform = 'jetson-nano2'
"""


def cpu_only_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Distinct runs on CPU-only boards, without the ncnn engine."""
    return cleaning.distinct_runs(cohorts.cohort_cpu_only(tables.runs(spark, root))).select(*_COHORT_COLUMNS)


COHORT_CPU_ONLY_SQL = f"""
WITH {_RUNS_CTE}
SELECT run_id, ai_task, platform, engine FROM runs
WHERE platform IN ('rpi4', 'rpi3', 'imx8m-nano', 'stm32mp1') AND engine IS DISTINCT FROM 'ncnn'
"""


def frequent_tasks_cohort(spark: SparkSession, root: str, min_rows: int = 100) -> DataFrame:
    """Distinct runs of tasks carried by at least ``min_rows`` runs (failed included)."""
    return cohorts.cohort_frequent_tasks(distinct_runs(spark, root), min_rows).select(*_COHORT_COLUMNS)


COHORT_FREQUENT_TASKS_SQL = f"""
WITH {_RUNS_CTE}
SELECT run_id, ai_task, platform, engine FROM runs
WHERE ai_task IN (SELECT ai_task FROM runs WHERE ai_task IS NOT NULL GROUP BY ai_task HAVING count(*) >= 100)
"""


def frequent_platforms_cohort(spark: SparkSession, root: str, min_rows: int = 300) -> DataFrame:
    """Distinct runs of boards carrying at least ``min_rows`` runs (failed included)."""
    return cohorts.cohort_frequent_platforms(distinct_runs(spark, root), min_rows).select(*_COHORT_COLUMNS)


COHORT_FREQUENT_PLATFORMS_SQL = f"""
WITH {_RUNS_CTE}
SELECT run_id, ai_task, platform, engine FROM runs
WHERE platform IN (SELECT platform FROM runs WHERE platform IS NOT NULL GROUP BY platform HAVING count(*) >= 300)
"""


def task_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct runs and completed runs per non-null task."""
    return profiling.run_counts(distinct_runs(spark, root), "ai_task", drop_null_key=True)


TASK_RUN_COUNTS_SQL = f"""
WITH {_RUNS_CTE}
SELECT ai_task, count(*) AS n_runs, count(*) FILTER (WHERE latency IS DISTINCT FROM '/') AS n_feasible
FROM runs WHERE ai_task IS NOT NULL GROUP BY ai_task
"""


def platform_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct runs and completed runs per board."""
    return profiling.run_counts(distinct_runs(spark, root), "platform", drop_null_key=False)


PLATFORM_RUN_COUNTS_SQL = f"""
WITH {_RUNS_CTE}
SELECT platform, count(*) AS n_runs, count(*) FILTER (WHERE latency IS DISTINCT FROM '/') AS n_feasible
FROM runs GROUP BY platform
"""


# --- features -------------------------------------------------------------------------


def tile_areas(spark: SparkSession, root: str) -> DataFrame:
    """Each tile text used by completed runs and its area; a malformed one fails the job."""
    df = cleaning.filter_feasible(tables.runs(spark, root)).where(F.col("input_tile").isNotNull())
    return df.select("input_tile").distinct().select("input_tile", tile_area_strict("input_tile").alias("tile_area"))


TILE_AREA_SQL = f"""
SELECT DISTINCT input_tile, {_tile("input_tile")} AS tile_area
FROM bench_runs WHERE latency IS DISTINCT FROM '/' AND input_tile IS NOT NULL
"""


def categorical_levels(spark: SparkSession, root: str) -> DataFrame:
    """The indicator each completed run sets per categorical column: run_id, column_name, level."""
    return cleaning.categorical_long(cleaning.filter_feasible(distinct_runs(spark, root)))


ONE_HOT_ENCODE_SQL = f"""
WITH {_RUNS_CTE}
{" UNION ALL ".join(f"SELECT run_id, '{c}' AS column_name, {c} AS level FROM feasible WHERE {c} IS NOT NULL" for c in CATEGORICAL)}
"""


def _general_feature_frame(spark: SparkSession, root: str) -> DataFrame:
    return features.typed_features(cleaning.filter_feasible(distinct_runs(spark, root)))


def scaled_numeric_features(spark: SparkSession, root: str) -> DataFrame:
    """The four numeric features of completed runs, min-max scaled over them."""
    return features.min_max_scaled(_general_feature_frame(spark, root), NUMERIC_FEATURES)


MIN_MAX_SCALE_SQL = f"""
WITH {_RUNS_CTE},
x AS (SELECT run_id, {_tile("input_tile")} AS tile_area, {_num("n_params")} AS n_params,
        {_num("storage")} AS storage, {_num("gflop")} AS gflop FROM feasible),
s AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in NUMERIC_FEATURES)} FROM x)
SELECT run_id, {", ".join(f"CASE WHEN hi_{c} > lo_{c} THEN ({c} - lo_{c}) / (hi_{c} - lo_{c}) ELSE 0.0 END AS {c}" for c in NUMERIC_FEATURES)}
FROM x, s
"""


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each completed run's full feature vector as an array, in feature order."""
    frame = _general_feature_frame(spark, root)
    model = features.fit_featurizer(frame)
    return features.feature_arrays(model, frame, ["run_id"])


# --- splits ---------------------------------------------------------------------------


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Completed runs with their split: a fifth of every task, rounded up, held out."""
    df = cleaning.filter_feasible(distinct_runs(spark, root)).select("run_id", "ai_task")
    return splits.split_stratified(df, ["ai_task"]).select("run_id", "ai_task", "split")


_SPLIT_RANK = "row_number() OVER (PARTITION BY {p} ORDER BY md5('10:' || CAST(run_id AS VARCHAR)), run_id)"

SPLIT_STRATIFIED_SQL = f"""
WITH {_RUNS_CTE}
SELECT run_id, ai_task, CASE WHEN (rn - 1) * 5 < n THEN 'Test' ELSE 'Train' END AS split
FROM (SELECT run_id, ai_task, count(*) OVER (PARTITION BY ai_task) AS n, {_SPLIT_RANK.format(p="ai_task")} AS rn FROM feasible)
"""


def singleton_safe_split(spark: SparkSession, root: str, platform: str = "jetson-nano2") -> DataFrame:
    """One board's completed runs, split per task; a task with one run stays in training."""
    df = cohorts.cohort_platform(cleaning.filter_feasible(distinct_runs(spark, root)), platform)
    return splits.split_singleton_safe(df.select("run_id", "ai_task"), ["ai_task"]).select("run_id", "ai_task", "split")


SPLIT_SINGLETON_SAFE_SQL = f"""
WITH {_RUNS_CTE}
SELECT run_id, ai_task, CASE WHEN n > 1 AND (rn - 1) * 5 < n THEN 'Test' ELSE 'Train' END AS split
FROM (SELECT run_id, ai_task, count(*) OVER (PARTITION BY ai_task) AS n, {_SPLIT_RANK.format(p="ai_task")} AS rn
      FROM feasible WHERE platform = 'jetson-nano2')
"""


def holdout_split(spark: SparkSession, root: str, task: str = "bodypose-estimation") -> DataFrame:
    """One task's completed runs, a fifth held out without stratifying."""
    df = cohorts.cohort_task(cleaning.filter_feasible(distinct_runs(spark, root)), task)
    return splits.split_holdout(df.select("run_id", "ai_task")).select("run_id", "ai_task", "split")


SPLIT_HOLDOUT_SQL = f"""
WITH {_RUNS_CTE}
SELECT run_id, ai_task, CASE WHEN (rn - 1) * 5 < n THEN 'Test' ELSE 'Train' END AS split
FROM (SELECT run_id, ai_task, count(*) OVER () AS n,
        row_number() OVER (ORDER BY md5('10:' || CAST(run_id AS VARCHAR)), run_id) AS rn
      FROM feasible WHERE ai_task = 'bodypose-estimation')
"""


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment of the grid: cohort runs, completed runs and held-out runs."""
    runs = cleaning.distinct_runs(tables.runs(spark, root)).select("run_id", "ai_task", "platform", "engine", "latency")
    spec = tables.specs(spark, root)
    grid = [cohorts.cohort_from_spec(r.study, r.cohort, r.cohort_kind, r.min_rows) for r in
            spec.select("study", "cohort", "cohort_kind", "min_rows").distinct().collect()]
    members = cohorts.membership(runs, grid)
    feasible = F.when(is_feasible("latency"), 1)
    strata = members.groupBy("study", "cohort", "ai_task").agg(
        F.count(F.lit(1)).alias("n_all"), F.count(feasible).alias("n_ok")
    )
    singleton_train = F.col("study") == F.lit(PLATFORM_STUDY)
    for c in grid:
        if c.kind == "min_rows" and c.singleton_strata_to_train:
            singleton_train = singleton_train | ((F.col("study") == F.lit(c.study)) & (F.col("cohort") == F.lit(c.name)))
    n_test = F.when((F.col("n_ok") == 1) & singleton_train, F.lit(0)).otherwise(
        F.floor((F.col("n_ok") + 4) / 5)
    )
    sizes = strata.groupBy("study", "cohort").agg(
        F.sum("n_all").alias("n_cohort"), F.sum("n_ok").alias("n_feasible"), F.sum(n_test).cast("long").alias("n_test")
    )
    return spec.join(sizes, ["study", "cohort"], "left").select(
        F.col("experiment_id").cast("int").alias("experiment_id"),
        "study",
        "cohort",
        "target",
        F.coalesce("n_cohort", F.lit(0)).cast("long").alias("n_cohort"),
        F.coalesce("n_feasible", F.lit(0)).cast("long").alias("n_feasible"),
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
    )


COHORT_SIZES_SQL = f"""
WITH {_RUNS_CTE}, members AS ({_cohort_sql_conditions()}),
strata AS (
  SELECT cohort, ai_task, count(*) AS n_all, count(*) FILTER (WHERE latency IS DISTINCT FROM '/') AS n_ok
  FROM members GROUP BY cohort, ai_task
), sizes AS (
  SELECT cohort, sum(n_all) AS n_cohort, sum(n_ok) AS n_feasible,
    sum(CASE WHEN n_ok = 1 AND cohort IN ('cpu-only', '300', 'jetson-nano2', 'jetson-xav-agx', '100') THEN 0
             ELSE (n_ok + 4) // 5 END) AS n_test
  FROM strata GROUP BY cohort
)
SELECT CAST(e.experiment_id AS INTEGER) AS experiment_id, e.study, e.cohort, e.target,
  CAST(coalesce(s.n_cohort, 0) AS BIGINT) AS n_cohort, CAST(coalesce(s.n_feasible, 0) AS BIGINT) AS n_feasible,
  CAST(coalesce(s.n_test, 0) AS BIGINT) AS n_test
FROM experiment_specs e LEFT JOIN sizes s ON s.cohort = e.cohort
"""


# --- profiles -------------------------------------------------------------------------


def failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of failed runs per board, engine and precision."""
    return profiling.failure_rate_by_config(distinct_runs(spark, root))


FAILURE_RATE_BY_CONFIG_SQL = f"""
WITH {_RUNS_CTE}
SELECT platform, engine, num_precision, count(*) AS n_runs, count(*) FILTER (WHERE latency = '/') AS n_failed,
  count(*) FILTER (WHERE latency = '/') / count(*) AS failure_rate
FROM runs GROUP BY platform, engine, num_precision
"""


def mean_costs_by_board(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each target per board and network over completed runs."""
    return profiling.mean_targets_by_board(distinct_runs(spark, root))


MEAN_TARGETS_BY_BOARD_SQL = f"""
WITH {_RUNS_CTE}
SELECT platform, network, count(*) AS n_feasible, {", ".join(f"avg({_num(t)}) AS avg_{t}" for t in _TARGET_NAMES)}
FROM feasible GROUP BY platform, network
"""


def inference_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of inference time per board and network."""
    return profiling.target_quantiles_approx(distinct_runs(spark, root))


def configuration_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct runs and approximate distinct configurations per board."""
    return profiling.distinct_configs_approx(distinct_runs(spark, root))


def resent_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs uploaded more than once, with their copy count and whether the copies agree."""
    return profiling.resent_run_report(tables.runs(spark, root))


RESENT_RUN_REPORT_SQL = f"""
SELECT run_id, count(*) AS n_copies, count(DISTINCT ROW({", ".join(RAW_COLUMNS)})) = 1 AS identical
FROM bench_runs GROUP BY run_id HAVING count(*) > 1
"""


def task_trade_offs(spark: SparkSession, root: str) -> DataFrame:
    """Per AI task, the configurations that no other beats in speed, power and accuracy together."""
    return trade_offs.trade_off_front(trade_offs.configuration_medians(distinct_runs(spark, root)))


def _lower_median(column: str) -> str:
    return f"list_sort(list({column}) FILTER ({column} IS NOT NULL))[(count({column}) + 1) // 2]"


TASK_TRADE_OFFS_SQL = f"""
WITH {_RUNS_CTE},
typed AS (
  SELECT {", ".join(trade_offs.CONFIGURATION)},
         {_num("inference_time")} AS t, {_num("power_consumption")} AS p, {_num("quality")} AS q
  FROM feasible WHERE ai_task IS NOT NULL
),
rated AS (
  SELECT {", ".join(trade_offs.CONFIGURATION)}, count(*) AS n_runs, {_lower_median("t")} AS inference_time,
         {_lower_median("p")} AS power_consumption, {_lower_median("q")} AS quality
  FROM typed WHERE t IS NOT NULL AND p IS NOT NULL GROUP BY ALL HAVING count(q) > 0
)
SELECT * FROM rated a WHERE NOT EXISTS (
  SELECT 1 FROM rated b
  WHERE b.ai_task = a.ai_task AND b.inference_time <= a.inference_time
    AND b.power_consumption <= a.power_consumption AND b.quality >= a.quality
    AND (b.inference_time < a.inference_time OR b.power_consumption < a.power_consumption OR b.quality > a.quality)
)
"""
