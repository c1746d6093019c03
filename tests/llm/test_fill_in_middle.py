"""Rearranged texts against plain string slicing; all texts are made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from edgecost.llm.fill_in_middle import fill_in_middle, restored


def _sliced(i, text):
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    text = text or ""
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_by_characters_and_restored(spark):
    odd = [None, "", "x", "é", "日本語テキスト" * 50, "a😀b" * 40, "holds <S> already", "<P", "line\nbreak\r\n\x00" * 9, "long 文 " * 200_000, "<<>P>" * 20]
    docs = [(i, odd[i % len(odd)]) for i in range(220)] + [(None, "no id, 文字"), (2**60 + 1, "great id " * 3)]
    frame = spark.createDataFrame([(i, t, "mine") for i, t in docs], "doc_id long, text string, output string").repartition(4)
    found = fill_in_middle(frame).withColumn("back", restored(F.col("output"), F.col("form")))
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(docs)
    for i, text in docs:
        r = got[i]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == _sliced(i, text)
        assert r["back"] == (text or "")
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}


def test_own_markers_and_empty_table(spark):
    docs = spark.createDataFrame([(i, f"text <P> {i}") for i in range(50)], "doc_id int, text string")
    markers = ("|p|", "|s|", "|m|")
    found = fill_in_middle(docs, rate=100, suffix_first=100, markers=markers)
    assert found.where("form = 'spm'").count() == 50
    back = found.select("doc_id", restored(F.col("output"), F.col("form"), markers).alias("text"))
    assert sorted(back.collect()) == sorted(docs.collect())
    assert fill_in_middle(docs.limit(0)).count() == 0
