"""Personal data in texts: fixed forms first, then identifiers that stand where those stand.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgecost.llm.tables import stored

#: The kinds in their order, each with its pattern. Possessive quantifiers keep the search linear; they
#: match what greedy ones would. An email may begin inside a run of its characters only after another match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this character has no match.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
#: Words with a digit, the places where an unseen identifier may stand.
MENTION = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
KINDS = (*PATTERNS, "mention")
#: A long quoted string that mixes letters and digits, as keys and access tokens do: a seed without a fixed form.
SECRET = r"""["'](?=[^"']*[0-9])(?=[^"']*[A-Za-z])[A-Za-z0-9_+/=-]{32,}["']"""
#: A run of 16 letters and digits or more that has both.
MIXED = r"(?<![\p{L}0-9])(?=[0-9]*\p{L})(?=\p{L}*[0-9])[\p{L}0-9]{16,}"
#: Characters beside a match in which its neighbouring words are looked for; a word that goes beyond them is none.
NEAR = 80


def is_valid(kind: Column, found: Column) -> Column:
    """Whether a match of the pattern is of its kind: parts, digits and check digit."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    parts = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    bytes_only = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    reversed_digits = F.split(F.reverse(digits), "")
    luhn = F.aggregate(
        F.transform(
            F.filter(reversed_digits, lambda d: d != ""),
            lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
        ),
        F.lit(0),
        lambda total, d: total + d,
    )
    return (
        F.when(kind == "ip", bytes_only)
        .when(kind == "card", F.length(digits).between(14, 19) & F.when(F.length(digits) < 20, luhn % 10 == 0))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def matches(docs: DataFrame) -> DataFrame:
    """Every match of every kind: doc_id, kind, start, end, value and the words before and after.

    A text is split at the matches; a match starts where the pieces and matches
    before it end.
    """
    kinds = []
    for kind in KINDS:
        pattern = F.lit(PATTERNS.get(kind, MENTION))
        may = F.col("text").contains(NEEDED[kind]) if NEEDED.get(kind) else F.lit(True)
        found, pieces = F.regexp_extract_all("text", pattern, F.lit(0)), F.split("text", PATTERNS.get(kind, MENTION))
        rows = F.arrays_zip(
            found.alias("value"),
            F.transform(pieces, lambda p: F.length(p)).alias("gap"),
            F.transform(pieces, lambda p: F.right(p, F.lit(NEAR))).alias("before"),
            F.transform(F.slice(pieces, 2, 2**31 - 1), lambda p: F.left(p, F.lit(NEAR))).alias("after"),
        )
        kinds.append(F.when(may, F.transform(rows, lambda r: F.struct(F.lit(kind).alias("kind"), r.alias("match")))))
    with_digit_or_at = docs.where(F.col("text").rlike("[0-9@]"))
    each = [with_digit_or_at.select("doc_id", F.posexplode(k).alias("nth", "m")).select("doc_id", "nth", "m.*") for k in kinds]
    rows = each[0]
    for more in each[1:]:
        rows = rows.unionByName(more)
    rows = stored(rows.select("doc_id", "kind", "nth", "match.*").where("value is not null"), "matches")
    so_far = Window.partitionBy("doc_id", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return (
        rows.dropDuplicates(["doc_id", "kind", "nth"])
        .withColumn("end", end.cast("long"))
        .withColumn("start", F.col("end") - F.length("value"))
        .select("doc_id", "kind", "start", "end", "value", "before", "after")
    )


def contexts(mentions: DataFrame) -> DataFrame:
    """The lexical patterns around each mention: the words beside it, with its shape.

    The shape has 9 for digits and a for letters, runs of four or more counted
    as one, so that a pattern speaks of one form of identifier. Long mixtures of
    both, in which no two are alike, share one shape.
    """
    left = F.when(F.length("before") < NEAR, F.col("before")).otherwise(F.regexp_replace("before", r"^\S+", ""))
    right = F.when(F.length("after") < NEAR, F.col("after")).otherwise(F.regexp_replace("after", r"(?<!\S)\S+$", ""))
    before = F.lower(F.regexp_extract(left, r"(\S+)\s*$", 1))
    two_before = F.lower(F.regexp_extract(left, r"(\S+\s+\S+)\s*$", 1))
    after = F.lower(F.regexp_extract(right, r"^\s*(\S+)", 1))
    shape = F.when(F.length("core") < 16, F.col("core")).otherwise(F.regexp_replace("core", MIXED, "*"))
    shape = F.regexp_replace(F.regexp_replace(shape, "[0-9]", "9"), r"\p{L}", "a")
    shape = F.regexp_replace(F.regexp_replace(shape, "9{4,}", "9+"), "a{4,}", "a+")
    sides = F.array(F.concat(F.lit("< "), before), F.concat(F.lit("<< "), two_before), F.concat(F.lit("> "), after))
    named = F.filter(sides, lambda s: F.length(F.regexp_replace(s, "^[<> ]+", "")) > 0)
    return mentions.withColumn("pattern", F.explode(named)).withColumn("pattern", F.concat_ws(" | ", "pattern", shape))


def discovered(mentions: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame:
    """Identifiers that trusted patterns point to: instance and kind.

    `mentions` holds the instance, its pattern and, for known personal data, its
    kind. A pattern scores the mean score of its instances, leaning to 0 by one
    instance; an instance the mean of its patterns. Known ones keep the score 1.
    In each round instances found so far strengthen their patterns.
    """
    graph = stored(mentions.groupBy("pattern", "instance").agg(F.max("kind").alias("kind")), "pattern-graph")
    known = graph.where("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= support)
    graph = stored(graph.withColumnRenamed("kind", "own").join(known, "pattern"), "supported-graph")
    scores = graph.where("own = kind").select("instance", "kind", F.lit(1.0).alias("score")).distinct()
    for _ in range(rounds):
        patterns = (
            graph.join(scores, ["instance", "kind"], "left")
            .groupBy("pattern", "kind")
            .agg((F.sum(F.coalesce("score", F.lit(0.0))) / (F.count("*") + 1)).alias("trust"))
        )
        scores = (
            graph.join(patterns, ["pattern", "kind"])
            .groupBy("instance", "kind")
            .agg(F.max(F.col("own").eqNullSafe(F.col("kind"))).alias("seed"), F.avg("trust").alias("mean"))
            .select("instance", "kind", F.when(F.col("seed"), 1.0).when(F.col("mean") >= confidence, F.col("mean")).alias("score"))
            .where("score is not null")
        )
        scores = stored(scores, "instance-scores")
    best = F.max_by("kind", F.struct("score", "kind")).alias("kind")
    return scores.groupBy("instance").agg(best)


def find_personal_data(
    docs: DataFrame, rounds: int = 3, confidence: float = 0.7, support: int = 3
) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    Matches of the fixed forms are seeds, and so are long quoted strings that mix
    letters and digits, of kind `secret`. The words around them become patterns,
    which are scored against the identifiers that they meet, in turn with these;
    identifiers that trusted patterns point to are added to `spans` as the kind
    of the seeds. A secret counts only in a context that several have. Counts and
    base_sha256 cover the fixed forms alone. A span is
    kind:start:end in characters, the end exclusive, ordered by start and kind.

    Null texts count as empty. Rows that repeat an id count as one document and
    get its result; documents without an id have no spans. An empty table gives
    an empty result. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stored(matches(texts.where("doc_id is not null")), "located")
    base = stored(found.where("kind != 'mention'").where(is_valid(F.col("kind"), F.col("value"))).select("doc_id", "kind", "start", "end"), "base-spans")

    core = F.regexp_extract("value", r"[\p{L}0-9](?:.*[\p{L}0-9])?", 0)
    lead = F.length(F.regexp_extract("value", r"^[^\p{L}0-9]*", 0))
    mentions = (
        found.where("kind = 'mention'")
        .withColumn("core", core)
        .withColumn("secret", F.when((F.length("value") > 32) & F.col("value").rlike(SECRET), "secret"))
        .select("doc_id", (F.col("start") + lead).alias("start"), "core", "before", "after", "secret")
        .withColumn("end", F.col("start") + F.length("core"))
    )
    # a mention is known where a span covers its first character
    spans = base.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "kind")).alias("spans"))
    covering = F.get(F.filter("spans", lambda s: (s.start <= F.col("start")) & (s.end > F.col("start"))), F.lit(0))
    touching = F.exists("spans", lambda s: (s.start < F.col("end")) & (s.end > F.col("start")))
    mentions = stored(
        mentions.join(spans, "doc_id", "left")
        .withColumn("kind", F.coalesce(covering["kind"], "secret"))
        .withColumn("free", ~F.coalesce(touching, F.lit(False)))
        .drop("spans", "secret")
        .withColumn("instance", F.xxhash64("core")),
        "mentions",
    )
    unseen = discovered(contexts(mentions).select("instance", "pattern", "kind"), rounds, confidence, support)
    added = mentions.where("free").drop("kind").join(unseen, "instance").select("doc_id", "kind", "start", "end", F.lit(False).alias("base"))

    order = F.array_position(F.array(*[F.lit(k) for k in (*PATTERNS, "secret")]), F.col("kind"))
    every = base.withColumn("base", F.lit(True)).unionByName(added)
    entry = F.struct("start", order.alias("order"), "end", "kind", "base")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = [F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in PATTERNS]
    by_doc = every.groupBy("doc_id").agg(F.sort_array(F.collect_list(entry)).alias("all"), *counts)
    result = texts.select("doc_id").join(by_doc, "doc_id", "left")
    spans = F.coalesce("all", F.array().cast(by_doc.schema["all"].dataType))
    return result.select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(written(F.filter(spans, lambda s: s.base)), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )
