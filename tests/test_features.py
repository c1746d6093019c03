"""The encoded feature vector, on runs made up for the test."""

from __future__ import annotations

from edgecost.jobs import runs
from edgecost.operators import features

SCHEMA = "run_id long, board string, engine string, note string, size double, flat double"


def test_vector_of_levels_and_scaled_numbers(spark):
    cohort = spark.createDataFrame(
        [(1, "b", "CPU", None, 10.0, 3.0), (2, "a", "cpu", None, 30.0, 3.0), (3, None, "cpu", None, 20.0, 3.0), (4, "é", None, None, None, 3.0)], SCHEMA
    )
    model = features.fit_featurizer(cohort, ["board", "engine", "note"], ["size", "flat"])
    later = spark.createDataFrame([(5, "new", "cpu", "new", 50.0, 4.0)], SCHEMA)
    found = {r["run_id"]: r["features"] for r in features.feature_arrays(model, cohort.unionByName(later)).collect()}
    # a, b, é, CPU, cpu, size, flat: nulls and levels not seen before set no indicator, and a constant gives 0
    assert found == {
        1: [0, 1, 0, 1, 0, 0.0, 0],
        2: [1, 0, 0, 0, 1, 1.0, 0],
        3: [0, 0, 0, 0, 1, 0.5, 0],
        4: [0, 0, 1, 0, 0, 0.0, 0],
        5: [0, 0, 0, 0, 1, 2.0, 0],
    }


def test_constant_columns_are_found_without_sorting_runs(spark, small):
    plan = runs.kept_columns(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[cohort#" in plan and "SortAggregate(key=[cohort#" not in plan
