"""Names and fixed values of the device-benchmark data model.

A run is one measured inference of a neural network on an embedded board. The
raw export keeps every measured column as text; the names below are the ones
used throughout the library.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight measured costs a regressor can be asked to predict, in export order.
TARGETS = (
    "inference_time",
    "power_consumption",
    "cpu_mem",
    "cpu_mem_peak",
    "cpu_load",
    "gpu_mem",
    "gpu_mem_peak",
    "gpu_load",
)

# Column order of the model-by-target summary report.
SUMMARY_TARGET_ORDER = (
    "inference_time",
    "power_consumption",
    "cpu_load",
    "gpu_load",
    "cpu_mem",
    "gpu_mem",
    "cpu_mem_peak",
    "gpu_mem_peak",
)

# Targets of the two platform comparison reports.
CPU_TARGETS = ("inference_time", "cpu_mem", "cpu_mem_peak", "cpu_load")
OTHER_TARGETS = ("power_consumption", "gpu_load", "gpu_mem", "gpu_mem_peak")

# Categorical configuration columns, in feature order.
CATEGORICAL = ("ai_task", "network", "version", "num_precision", "platform", "engine", "processor")

# Numeric configuration columns stored as text.
NUMERIC_TEXT = ("n_params", "storage", "gflop")

# Numeric features in feature order: the tile area first, then the three above.
NUMERIC_FEATURES = ("tile_area", "n_params", "storage", "gflop")

# Marker of a failed run in the latency column (and in the targets of failed runs).
FAILED = "/"

# Boards without a usable accelerator, and the engine left out of that cohort.
CPU_ONLY_BOARDS = ("rpi4", "rpi3", "imx8m-nano", "stm32mp1")
CPU_ONLY_EXCLUDED_ENGINE = "ncnn"

# Models compared across cohorts in the comparison reports, in report order.
SHORTLIST = ("DT20", "DT25", "DT30", "RF50", "RF100", "RF150")

# Random states each model is fitted with, and the seed of the train/test split.
MODEL_SEEDS = (0, 5, 10)
SPLIT_SEED = 10

# Held-out share of every stratum, as a fraction (numerator, denominator).
TEST_FRACTION = (1, 5)

# Study folders and their cohort labels.
GENERAL = "general-evaluation"
TASK_STUDY = "task-reduction"
PLATFORM_STUDY = "platform-reduction"
STUDIES = (GENERAL, TASK_STUDY, PLATFORM_STUDY)

# Floor of the denominator of the relative error written to performance tables.
EPSILON_FLOOR = 2.0 ** -52

# Every column of the raw export, in file order.
RAW_COLUMNS = (
    "run_id",
    "measured_at",
    "ai_task",
    "network",
    "version",
    "input_tile",
    "n_params",
    "storage",
    "gflop",
    "num_precision",
    "platform",
    "engine",
    "processor",
    "latency",
    *TARGETS,
    "quality",
    "notes",
)

RUNS_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("measured_at", T.TimestampType(), False),
        *[T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[2:]],
    ]
)

# Columns that identify a run inside the curated tables.
RUN_KEY = "run_id"

# Partition columns of every experiment output.
EXPERIMENT_KEYS = ("study", "cohort", "target")
