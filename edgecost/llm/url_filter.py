"""Verdicts on page addresses from rules and, where no rule fits, from a tree of path templates."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgecost.llm.tables import stored

#: host, path, verdict; a rule fits its host and all subdomains.
Rule = tuple[str, str, str]

#: Levels of the tree after which its rows are stored, so that deep paths don't make one long plan.
LEVELS_AT_ONCE = 4


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host, in lower case, and the path; both empty without a `://`."""
    pattern, text = r"(?s)^.*?://([^/?#]*)([^?#]*)", F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def matching_rule(rules: list[Rule], part: int) -> Column:
    """The text (0) or verdict (1) of the longest rule that fits the columns host and path, else null."""
    found = F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.lit((host + path, verdict)[part])).otherwise(found)
    return found


def with_templates(rows: DataFrame, share: float, support: int) -> DataFrame:
    """The rows with `template`, their path with variable segments as `*`.

    Level by level, a segment stays literal where it holds at least `share` of
    the pages below its parent template and `support` pages; the others become
    one wildcard branch. Below the depth that `support` pages of a host reach no
    segment can stay literal, so there all are wildcards at once.
    """
    rows = rows.withColumn("_parts", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn("template", F.lit(""))
    levels = _common_depth(rows.select("host", F.size("_parts").alias("depth")), support)
    for level in range(levels):
        if level and level % LEVELS_AT_ONCE == 0:
            rows = stored(rows, "url-levels")
        rows = rows.withColumn("_part", F.get("_parts", F.lit(level)))
        counts = rows.where(F.col("_part").isNotNull()).groupBy("host", "template", "_part").agg(F.count("*").alias("_n"))
        totals = counts.groupBy("host", "template").agg(F.sum("_n").alias("_total"))
        literal = (
            counts.where(F.col("_n") >= support)
            .join(totals, ["host", "template"])
            .where(F.col("_n") >= share * F.col("_total"))
            .select("host", "template", "_part", F.col("_part").alias("_literal"))
        )
        branch = F.when(F.col("_part").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("_literal", F.lit("*"))))
        rows = (
            rows.join(literal, ["host", "template", "_part"], "left")
            .withColumn("template", F.concat("template", branch))
            .drop("_literal", "_part")
        )
    deeper = F.repeat(F.lit("/*"), F.greatest(F.size("_parts") - levels, F.lit(0)))
    return rows.withColumn("template", F.concat("template", deeper)).drop("_parts")


def _common_depth(paths: DataFrame, support: int) -> int:
    """The greatest depth that at least `support` pages of one host reach."""
    deeper = Window.partitionBy("host").orderBy(F.desc("depth"))
    reached = paths.where("depth > 0").groupBy("host", "depth").count().withColumn("pages", F.sum("count").over(deeper))
    return reached.where(F.col("pages") >= support).agg(F.max("depth")).first()[0] or 0


def template_purity(rows: DataFrame, weight: float) -> DataFrame:
    """For each host and template the smoothed share of blocked pages among those that a rule labels.

    Sibling templates whose shares don't differ significantly (two standard
    errors) are merged and share their counts. A merged branch leans towards its
    host's share, and that towards the share of all pages, a half at most, by
    `weight` pages.
    """
    blocked, labelled = F.col("label") == "block", F.col("label").isNotNull()
    leaves = rows.groupBy("host", "template").agg(
        F.count_if(labelled).alias("n"), F.count_if(blocked).alias("bad")
    )
    # hosts without labelled pages aren't blocked for what others do
    overall = leaves.agg(F.least(F.lit(0.5), F.sum("bad") / F.greatest(F.sum("n"), F.lit(1))).alias("overall"))
    hosts = (
        leaves.groupBy("host")
        .agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
        .join(F.broadcast(overall))
        .select("host", ((F.col("host_bad") + weight * F.col("overall")) / (F.col("host_n") + weight)).alias("host_share"))
    )
    parent = F.regexp_replace("template", "/[^/]*$", "")
    siblings = Window.partitionBy("host", "parent", F.col("n") > 0).orderBy("rate", "template")
    rate_before, n_before = F.lag("rate").over(siblings), F.lag("n").over(siblings)
    pooled = (F.col("rate") * F.col("n") + rate_before * n_before) / (F.col("n") + n_before)
    error = F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(0.0)) * (1 / F.col("n") + 1 / n_before))
    differs = F.when((F.col("n") > 0) & (F.col("rate") - rate_before > 2 * error), 1).otherwise(0)
    merged = Window.partitionBy("host", "parent", F.col("n") > 0, "branch")
    return (
        leaves.withColumn("parent", parent)
        .withColumn("rate", F.when(F.col("n") > 0, F.col("bad") / F.col("n")))
        .withColumn("differs", differs)
        .withColumn("branch", F.sum("differs").over(siblings))
        .withColumn("branch_n", F.sum("n").over(merged))
        .withColumn("branch_bad", F.sum("bad").over(merged))
        .join(hosts, "host")
        .select(
            "host",
            "template",
            ((F.col("branch_bad") + weight * F.col("host_share")) / (F.col("branch_n") + weight)).alias("purity"),
        )
    )


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    block_from: float = 0.8,
    share: float = 0.02,
    support: int = 5,
    weight: float = 5.0,
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, template and purity.

    The longest fitting rule decides. Pages that rules label teach the tree,
    which blocks other pages if their template's smoothed share of blocked pages
    reaches `block_from`. A null url has an empty host and path and is judged
    like any other. Repeated rows are judged alike, each on its own row. An
    empty table gives an empty result. Other columns are ignored.
    """
    host, path = host_and_path("url")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = stored(rows.withColumn("rule", matching_rule(rules, 0)).withColumn("label", matching_rule(rules, 1)), "urls")
    rows = stored(with_templates(rows, share, support), "url-templates")
    learned = F.when(F.col("purity") >= block_from, "block").otherwise("allow")
    return rows.join(template_purity(rows, weight), ["host", "template"]).select(
        "page_id", "host", "path", "rule", F.coalesce("label", learned).alias("verdict"), "template", "purity"
    )
