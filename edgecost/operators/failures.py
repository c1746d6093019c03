"""How likely a configuration is to fail on a board, learned from finished and failed runs."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.functions.parsing import is_feasible
from edgecost.operators import features, splits, trees

#: What is known of a run before it starts. Failed runs fill the other columns differently,
#: which would give the answer away.
KNOWN_BEFORE = ("network", "version", "num_precision", "platform", "engine", "processor")
FOLDS = 5


def failure_probabilities(runs: DataFrame, n_trees: int = 50, depth: int = 12) -> DataFrame:
    """run_id, split, failed and p_failed for each of the distinct runs, failed ones included.

    A fifth of the failed and of the finished runs is held out. Forests learn the share of
    failures from the others, each leaving out one of five folds; what they say of the fold
    that they have not seen gives, by isotonic regression, the share of failures behind each
    forecast. p_failed is that share for the mean forecast, so it depends on the
    configuration alone. A missing value counts as one of its own.
    """
    typed = runs.select("run_id", *KNOWN_BEFORE, (~is_feasible("latency")).alias("failed"))
    encoder = features.fit_featurizer(typed, KNOWN_BEFORE, [])
    fold = F.pmod(F.xxhash64("run_id"), F.lit(FOLDS)).cast("int")
    frame = encoder.transform(splits.split_stratified(typed, ["failed"])).select("run_id", "split", "failed", fold.alias("fold"), "features")
    labels = {f"without_{k}": F.when(F.col("fold") != k, F.col("failed").cast("double")) for k in range(FOLDS)}
    frame = frame.withColumns(labels).checkpoint(eager=True)

    name = f"rf_{n_trees}_s0"
    found = trees.fitted(frame, list(labels), sizes=[n_trees], seeds=[0], depth=depth)
    by_fold = found.groupBy("cell").agg(F.array(*[F.max(F.when(F.col("target") == k, F.col(name))) for k in range(FOLDS)]).alias("p"))
    mean = F.aggregate("p", F.lit(0.0), lambda a, b: a + b) / FOLDS
    scored = trees.with_cell(frame).join(by_fold, "cell").select(
        "run_id", "split", "failed", F.get("p", F.col("fold")).alias("unseen"), array_to_vector(F.array(mean)).alias("forecast")
    )
    scored = scored.checkpoint(eager=True)
    shares = scored.where("split = 'Train'").groupBy("unseen").agg(F.avg(F.col("failed").cast("double")).alias("share"), F.count("*").cast("double").alias("n"))
    model = IsotonicRegression(featuresCol="unseen", labelCol="share", weightCol="n", predictionCol="p_failed").fit(
        shares.withColumn("unseen", array_to_vector(F.array("unseen")))
    )
    p = F.least(F.greatest("p_failed", F.lit(0.0)), F.lit(1.0))
    return model.setFeaturesCol("forecast").transform(scored).select("run_id", "split", "failed", p.alias("p_failed"))
