"""Reports comparing regressors across targets and cohorts.

All reports start from the per-file error of a model: the mean over seeds of
the per-seed mean zero-safe relative error on held-out rows. Baselines (the
all-runs errors) are rounded to two decimals before they are set beside the
unrounded cohort errors, as the printed tables show them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.functions.errors import round_2dp
from edgecost.operators.metrics import mean_ape_by_model
from edgecost.schema import CPU_TARGETS, GENERAL, OTHER_TARGETS, PLATFORM_STUDY, SHORTLIST, SUMMARY_TARGET_ORDER, TARGETS, TASK_STUDY


def _upper(ts: Sequence[str]) -> list[str]:
    return [t.upper() for t in ts]


def rounded_errors(long: DataFrame) -> DataFrame:
    """Per experiment and model, the error rounded to two decimals."""
    return mean_ape_by_model(long).select("study", "cohort", "target", "model", round_2dp("error").alias("error_2dp"))


def general_errors(errors: DataFrame) -> DataFrame:
    return errors.where((F.col("study") == GENERAL) & (F.col("cohort") == "all"))


def join_target_errors(errors: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """General-study errors, long, for the models scored on every one of ``targets``."""
    tg = _upper(targets)
    gen = general_errors(errors).where(F.col("target").isin(*tg))
    complete = gen.groupBy("model").agg(F.countDistinct("target").alias("_n")).where(F.col("_n") == len(tg))
    return gen.join(complete, "model", "left_semi").select("model", "target", "error")


def model_target_matrix(errors: DataFrame, targets: Sequence[str] = SUMMARY_TARGET_ORDER) -> DataFrame:
    """A column per target (lower case) holding the unrounded error; complete models only.

    The pivot is over the explicit target list, so there is no extra job to
    discover the pivot values.
    """
    long = join_target_errors(errors, targets)
    return long.groupBy("model").pivot("target", _upper(targets)).agg(F.first("error")).select(
        "model", *[F.col(t.upper()).alias(t) for t in targets]
    )


def report_summary(errors: DataFrame, catalog: DataFrame, targets: Sequence[str] = SUMMARY_TARGET_ORDER) -> DataFrame:
    """Model by target matrix of rounded general-study errors, with catalogue order."""
    matrix = model_target_matrix(errors, targets)
    order = catalog.select("model", F.col("catalogue_order").cast("int").alias("model_order"))
    return matrix.join(order, "model", "left").select(
        "model", "model_order", *[round_2dp(t).alias(t) for t in targets]
    )


def join_baseline(errors: DataFrame) -> DataFrame:
    """Cohort errors of the task and platform studies beside the rounded all-runs error."""
    base = general_errors(errors).select("target", "model", round_2dp("error").alias("baseline"))
    cohorts = errors.where(F.col("study").isin(TASK_STUDY, PLATFORM_STUDY))
    return cohorts.join(base, ["target", "model"], "inner").select(
        "study", "cohort", "target", "model", "error", "baseline"
    )


def cohort_error_gain(errors: DataFrame) -> DataFrame:
    """Unrounded cohort error against the all-runs error of the same target and model."""
    base = general_errors(errors).select("target", "model", F.col("error").alias("generic_error"))
    cohorts = errors.where(F.col("study").isin(TASK_STUDY, PLATFORM_STUDY))
    return cohorts.join(base, ["target", "model"], "inner").select(
        "study",
        "cohort",
        "target",
        "model",
        F.col("error").alias("cohort_error"),
        "generic_error",
        (F.col("generic_error") - F.col("error")).alias("gain"),
    )


def _column_name(cohort: str) -> str:
    return cohort.replace("-", "_")


def comparison(
    errors: DataFrame,
    study: str,
    cohorts: Sequence[tuple[str, str]],
    targets: Sequence[str],
    baseline_name: str,
    models: Sequence[str] = SHORTLIST,
) -> DataFrame:
    """Per target and shortlisted model: the rounded all-runs error and the unrounded
    errors of the named cohorts, one column each. A model lacking any value is absent.

    ``cohorts`` pairs a cohort name with its report column name.
    """
    tg = _upper(targets)
    names = [c for c, _ in cohorts]
    shortlist = F.array(*[F.lit(m) for m in models])
    base = general_errors(errors).where(F.col("target").isin(*tg) & F.col("model").isin(*models)).select(
        "target", "model", round_2dp("error").alias(baseline_name)
    )
    wide = (
        errors.where((F.col("study") == study) & F.col("cohort").isin(*names) & F.col("target").isin(*tg))
        .where(F.col("model").isin(*models))
        .groupBy("target", "model")
        .pivot("cohort", names)
        .agg(F.first("error"))
    )
    cols = [F.col(f"`{c}`").alias(label) for c, label in cohorts]
    out = base.join(wide, ["target", "model"], "inner").select(
        "target",
        "model",
        F.array_position(shortlist, F.col("model")).cast("int").alias("model_order"),
        baseline_name,
        *cols,
    )
    return out.dropna(subset=[baseline_name, *[label for _, label in cohorts]])


def report_task_comparison(errors: DataFrame) -> DataFrame:
    return comparison(
        errors,
        TASK_STUDY,
        [("100", "reduced_task_generic"), ("face-landmarks-detection", "face_landmarks_detection"), ("bodypose-estimation", "bodypose_estimation")],
        TARGETS,
        "task_generic",
    )


def report_platform_comparison_cpu(errors: DataFrame) -> DataFrame:
    return comparison(
        errors,
        PLATFORM_STUDY,
        [("cpu-only", "cpu_platform_generic"), ("300", "reduced_platform_generic"), ("jetson-nano2", "jetson_nano2"), ("jetson-xav-agx", "jetson_xav_agx")],
        CPU_TARGETS,
        "platform_generic",
    )


def report_platform_comparison_other(errors: DataFrame) -> DataFrame:
    return comparison(
        errors,
        PLATFORM_STUDY,
        [("300", "reduced_platform_generic"), ("jetson-nano2", "jetson_nano2"), ("jetson-xav-agx", "jetson_xav_agx")],
        OTHER_TARGETS,
        "platform_generic",
    )


def order_models(models: DataFrame, catalog: DataFrame, shortlist: Sequence[str] = SHORTLIST) -> DataFrame:
    """Each model with its catalogue order, shortlist position and code-point name order."""
    sl = F.array(*[F.lit(m) for m in shortlist])
    pos = F.array_position(sl, F.col("model")).cast("int")
    from pyspark.sql import Window

    return (
        models.select("model")
        .distinct()
        .join(catalog.select("model", F.col("catalogue_order").cast("int").alias("catalogue_order")), "model", "left")
        .select(
            "model",
            "catalogue_order",
            F.when(pos > 0, pos).alias("shortlist_order"),
            F.row_number().over(Window.orderBy(F.col("model").cast("binary"))).cast("int").alias("name_order"),
        )
    )
