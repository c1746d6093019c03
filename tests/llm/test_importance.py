"""Importance draws against a word-by-word version in plain Python; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from edgecost.llm import importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def _drawn(docs, target, percent, longest, buckets, min_words):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    found = [(i, *_features(text, longest)) for i, text in docs]
    raw = Counter(bucket(f) for _, _, features in found for f in features)
    wanted = Counter(bucket(f) for text in target for f in _features(text, longest)[1])
    s, t = raw.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((raw[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for i, n_words, features in found:
        weight = sum(gain[bucket(f)] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(features), weight, score, n_words])
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = able[: len(able) * percent // 100]
    rank = {id(r): k for k, r in enumerate(drawn, 1)}
    return sorted((tuple(r[:4]) + (rank.get(id(r)),) for r in rows), key=str)


def _texts(n, seed=1):
    rng = np.random.default_rng(seed)
    words = ["Motor", "é", "the", "THE", "a1", "straße", "x-y", "日本", "tail\n", "!!", "of"]
    return [" ".join(rng.choice(words, rng.integers(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_equal_a_word_by_word_version(spark, longest):
    docs = list(enumerate([*_texts(300), None, "", "word " * 5000, "x" * 5000])) + [(None, "the of " * 12), (2**60 + 1, "The of " * 12), (5, "again " * 30)]
    target = ["the motor of a1", None, "THE é"]
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, rank int").repartition(5)
    got = importance.draw_like_target(frame, spark.createDataFrame([(t,) for t in target], "text string"), 25, longest, 97, 20)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == _drawn(docs, target, 25, longest, 97, 20)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_like_target(nothing, nothing).count() == 0
    some = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert importance.draw_like_target(some, nothing, 100).first()["rank"] == 1


def test_documents_like_the_target_are_drawn_more_often(spark):
    docs = [(i, ("engine torque valve " if i % 5 == 0 else "garden flower river ") * 10) for i in range(1000)]
    got = importance.draw_like_target(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([("engine valve torque " * 50,)], "text string"))
    drawn = [r["doc_id"] for r in got.where("rank is not null").collect()]
    assert len(drawn) == 100 and sum(i % 5 == 0 for i in drawn) > 60


def test_joined_checksums():
    for left, right in [(b"", b""), (b"a", b""), (b"", b"bc"), (b"some words", b"x" * 70_000)]:
        joined = importance.joined_crc(np.array([zlib.crc32(left)]), np.array([zlib.crc32(right)]), np.array([len(right)]))
        assert joined[0] == zlib.crc32(left + right)
