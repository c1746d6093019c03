"""The exact split: its sizes, its order and how little of the input it moves."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from edgecost.operators import splits


def test_only_runs_at_the_edge_of_the_test_set_are_moved(spark):
    runs = spark.range(20_000, numPartitions=5).select(F.col("id").alias("run_id"), F.lit("t").alias("ai_task"))
    split = splits.split_stratified(runs.withColumn("before", F.spark_partition_id()))
    moved = split.where(F.col("before") != F.spark_partition_id()).count()
    assert moved < 100
    assert split.where("split = 'Test'").count() == 4_000


@pytest.mark.parametrize("singletons", ["test", "train"])
def test_test_runs_are_the_first_by_hash(spark, singletons):
    tasks = {None: 7, "one": 1, "five": 5, "many": 501}
    rows = [(1_000 * i + k, task) for i, (task, n) in enumerate(tasks.items()) for k in range(n)]
    split = splits.split_stratified(spark.createDataFrame(rows, "run_id long, ai_task string"), singletons=singletons).collect()
    expected = defaultdict(list)
    for run, task in rows:
        expected[task].append((hashlib.md5(f"10:{run}".encode()).hexdigest(), run))
    held = {run for of in expected.values() if singletons == "test" or len(of) > 1 for _, run in sorted(of)[: math.ceil(len(of) / 5)]}
    assert len(split) == len(rows)
    assert {r["run_id"] for r in split if r["split"] == "Test"} == held


def test_runs_with_one_id_or_none_count_one_by_one(spark):
    rows = spark.createDataFrame([(7,)] * 10 + [(None,)] * 10, "run_id long")
    assert splits.split_holdout(rows).where("split = 'Test'").count() == 4
    assert splits.split_holdout(rows.limit(0)).count() == 0
