"""Large ids, clashing names, deep paths and split benchmarks, on small rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from edgecost.llm.decontamination import contaminated
from edgecost.llm.packing import pack_documents
from edgecost.llm.quality import score_quality
from edgecost.llm.tables import stored
from edgecost.llm.tokens import tokenizer_path
from edgecost.llm.url_filter import judge_urls

LARGE = (1 << 60) + 1  # no double holds it


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.mark.parametrize("name", ["quality", "packing"])
def test_large_ids_stay_exact_beside_a_null(spark, name):
    docs = spark.createDataFrame([(None, "a b"), (LARGE, "c d"), (LARGE + 1, None)], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(i, 1) for i in (LARGE, LARGE + 1)], "doc_id long, quality int")
    found = score_quality(docs, labels) if name == "quality" else pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 2)
    assert {r["doc_id"] for r in found.collect()} == {None, LARGE, LARGE + 1}


def test_templates_reach_below_the_fourth_segment(spark):
    rules = [("deep.com", "/a/b/c/d/e/ads/1", "block"), ("deep.com", "/a/b/c/d/e/news/1", "allow")]
    urls = [f"http://deep.com/a/b/c/d/e/{s}/1{i}" for s in ("ads", "news") for i in range(90)]
    urls += ["http://deep.com/a/b/c/d/e/ads/77", "http://deep.com/a/b/c/d/e/news/77", "http://deep.com/" + "x/" * 50]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    last = {r["page_id"]: (r["verdict"], r["template"]) for r in found.where("page_id >= 180").collect()}
    assert last[180] == ("block", "/a/b/c/d/e/ads/*") and last[181] == ("allow", "/a/b/c/d/e/news/*")
    assert last[182] == ("allow", "/*" * 50)


def test_leaks_score_alike_however_many_items_are_indexed_at_once(spark):
    rng = random.Random(12)
    items = [words(rng, n) + "\n" + words(rng, 3) for n in (12, 25, 40)]
    texts = [" ".join([words(rng, 90), i, words(rng, 120)]) for i in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    whole, split = (
        {(r["doc_id"], r["item_id"]): r["score"] for r in contaminated(docs, benchmark, items_at_once=n).select("doc_id", "item_id", F.round("score", 9).alias("score")).collect()}
        for n in (3, 1)
    )
    assert set(whole) == {(0, 0), (1, 1), (2, 2)} and whole == split


def test_stored_tables_are_compressed_well(spark):
    table = stored(spark.range(10), "compressed")
    assert table.count() == 10 and all(".zstd." in name for name in table.inputFiles())
