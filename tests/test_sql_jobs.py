"""Every job that has a DuckDB statement of its result matches it, on the small
tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows

from edgecost.jobs import exports, runs

PAIRS = [
    (runs.ingest_clean_runs, runs.INGEST_RUNS_SQL),
    (runs.feasible_runs, runs.FILTER_FEASIBLE_SQL),
    (runs.numeric_features, runs.CAST_NUMERIC_FEATURES_SQL),
    (runs.typed_targets, runs.CAST_TARGETS_SQL),
    (runs.labels_by_target, runs.SELECT_TARGET_SQL),
    (runs.kept_columns, runs.DROP_CONSTANT_COLUMNS_SQL),
    (runs.cohort_membership, runs.COHORT_MEMBERSHIP_SQL),
    (runs.task_cohort, runs.COHORT_TASK_SQL),
    (runs.platform_cohort, runs.COHORT_PLATFORM_SQL),
    (runs.cpu_only_cohort, runs.COHORT_CPU_ONLY_SQL),
    (runs.frequent_tasks_cohort, runs.COHORT_FREQUENT_TASKS_SQL),
    (runs.frequent_platforms_cohort, runs.COHORT_FREQUENT_PLATFORMS_SQL),
    (runs.task_run_counts, runs.TASK_RUN_COUNTS_SQL),
    (runs.platform_run_counts, runs.PLATFORM_RUN_COUNTS_SQL),
    (runs.tile_areas, runs.TILE_AREA_SQL),
    (runs.categorical_levels, runs.ONE_HOT_ENCODE_SQL),
    (runs.scaled_numeric_features, runs.MIN_MAX_SCALE_SQL),
    (runs.stratified_split, runs.SPLIT_STRATIFIED_SQL),
    (runs.singleton_safe_split, runs.SPLIT_SINGLETON_SAFE_SQL),
    (runs.holdout_split, runs.SPLIT_HOLDOUT_SQL),
    (runs.cohort_sizes, runs.COHORT_SIZES_SQL),
    (runs.failure_rates, runs.FAILURE_RATE_BY_CONFIG_SQL),
    (runs.mean_costs_by_board, runs.MEAN_TARGETS_BY_BOARD_SQL),
    (runs.resent_runs, runs.RESENT_RUN_REPORT_SQL),
    (runs.task_trade_offs, runs.TASK_TRADE_OFFS_SQL),
    (exports.long_predictions, exports.PREDICTIONS_LONG_SQL),
    (exports.model_keys, exports.PARSE_MODEL_KEY_SQL),
    (exports.test_rows, exports.FILTER_TEST_ROWS_SQL),
    (exports.shortlisted_predictions, exports.FILTER_SELECTED_MODELS_SQL),
    (exports.models_in_exports, exports.DISTINCT_MODELS_IN_EXPORTS_SQL),
    (exports.held_out_ape, exports.APE_ROWS_SQL),
    (exports.metrics_by_seed, exports.TEST_METRICS_BY_SEED_SQL),
    (exports.ape_by_seed, exports.MEAN_APE_BY_SEED_SQL),
    (exports.errors, exports.MEAN_APE_BY_MODEL_SQL),
    (exports.rounded_errors, exports.ROUND_METRICS_SQL),
    (exports.model_orders, exports.ORDER_MODELS_SQL),
    (exports.target_errors, exports.JOIN_TARGET_ERRORS_SQL),
    (exports.errors_with_baseline, exports.JOIN_BASELINE_SQL),
    (exports.error_gain, exports.COHORT_ERROR_GAIN_SQL),
    (exports.summary, exports.REPORT_SUMMARY_SQL),
    (exports.task_comparison, exports.REPORT_TASK_COMPARISON_SQL),
    (exports.platform_comparison_cpu, exports.REPORT_PLATFORM_COMPARISON_CPU_SQL),
    (exports.platform_comparison_other, exports.REPORT_PLATFORM_COMPARISON_OTHER_SQL),
    (exports.performance_tables, exports.PERFORMANCE_FROM_EXPORTS_SQL),
    (exports.best_models, exports.BEST_MODEL_PER_EXPERIMENT_SQL),
    (exports.seed_spreads, exports.SEED_SPREAD_SQL),
    (exports.depth_cap, exports.DEPTH_CAP_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    try:
        result = job(spark, root)
    except Exception as exc:
        # A job may refuse input its rules call broken (a malformed tile on a
        # feasible run); the SQL statement must then fail as well.
        from oracle import duckdb_frame

        with pytest.raises(Exception):
            duckdb_frame(sql, root)
        pytest.skip(f"both refuse this input: {type(exc).__name__}")
    assert_same_rows(result, sql, root, rel=1e-9)
