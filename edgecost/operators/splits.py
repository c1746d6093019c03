"""Exact-size, deterministic train/test splits.

Every stratum of n runs gets exactly ceil(n * p / q) test runs for a held-out
fraction p/q. Runs are ranked by md5('<seed>:' || run_id), then run_id, so the
split depends only on the seed and the run ids: not on partitioning, row
order, model, model seed or target.

Ranking a stratum with one window would send the whole stratum to one task.
Instead the leading hex digits of the hash form buckets. A small table of counts
per (stratum, bucket) tells in which bucket a stratum's test runs end: all runs
before it are test runs and all after it are not, so only the runs of that one
bucket are ranked. The result is that of a single window, but hardly any run is
moved or sorted, however wide its row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgecost.schema import SPLIT_SEED, TEST_FRACTION


def split_hash(key: str = "run_id", seed: int = SPLIT_SEED):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The rows of `left` with those of `right`, a small table with one row for each value of `cols`."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(F.broadcast(r), cond, "inner").drop(*[f"_r_{c}" for c in cols])


def split_stratified(
    runs: DataFrame,
    strata: Sequence[str] = ("ai_task",),
    fraction: tuple[int, int] = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    singletons: str = "test",
    key: str = "run_id",
    hex_digits: int = 3,
) -> DataFrame:
    """The runs with a ``split`` column, 'Test' or 'Train'.

    singletons says what happens to a stratum of one run: 'test' applies the
    rule as is (ceil gives one test run), 'train' keeps it in training and
    'error' fails the job. ``strata`` may be empty: the whole input is one
    stratum, still ranked bucket by bucket.
    """
    p, q = fraction
    strata = list(strata)
    bucket = F.coalesce(F.conv(F.substring("_h", 1, hex_digits), 16, 10).cast("int"), F.lit(-1))
    d = runs.withColumn("_h", split_hash(key, seed)).withColumn("_b", bucket)
    counts = d.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    by_stratum = Window.partitionBy(*strata) if strata else Window.partitionBy(F.lit(0))
    up_to = F.sum("_nb").over(by_stratum.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    sized = counts.select(*strata, "_b", (up_to - F.col("_nb")).alias("_off"), up_to.alias("_end"), F.sum("_nb").over(by_stratum).alias("_n"))
    n_test = F.ceil(F.col("_n") * p / q)
    if singletons == "train":
        n_test = F.when(F.col("_n") > 1, n_test).otherwise(0)
    elif singletons == "error":
        n_test = F.when(F.col("_n") > 1, n_test).otherwise(
            F.raise_error(F.lit("a stratum holds a single run and cannot be split")).cast("long")
        )
    elif singletons != "test":
        raise ValueError(f"singletons must be 'test', 'train' or 'error', not {singletons!r}")
    sized = sized.withColumn("_test", n_test)
    last = (F.col("_off") < F.col("_test")) & (F.col("_test") <= F.col("_end"))
    ends = sized.groupBy(*strata).agg(
        F.coalesce(F.max(F.when(last, F.col("_b"))), F.lit(-2)).alias("_last"),
        F.max(F.when(last, F.col("_test") - F.col("_off"))).alias("_left"),
    )
    joined = _null_safe_join(d, ends, strata)
    rank = F.row_number().over(Window.partitionBy(*strata, "_b").orderBy("_h", key))
    known = joined.where("_b != _last").withColumn("split", label_split(F.col("_b") < F.col("_last")))
    ranked = joined.where("_b = _last").withColumn("split", label_split(rank <= F.col("_left")))
    return known.unionByName(ranked).drop("_h", "_b", "_last", "_left")


def split_singleton_safe(runs: DataFrame, strata: Sequence[str] = ("ai_task",), **kw) -> DataFrame:
    """Stratified split where a one-run stratum stays in training."""
    return split_stratified(runs, strata, singletons="train", **kw)


def split_holdout(runs: DataFrame, **kw) -> DataFrame:
    """Unstratified split: the whole input is one stratum."""
    return split_stratified(runs, (), **kw)


def label_split(is_test) -> F.Column:
    """'Test' when the flag holds, else 'Train'."""
    return F.when(is_test, F.lit("Test")).otherwise(F.lit("Train"))
