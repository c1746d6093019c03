"""Text quality scores learned from trusted good documents and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgecost.llm.tables import stored
from edgecost.llm.words import utf8_parts, word_hashes

#: Kinds of bytes: other, lower case, upper case, digit, space, line end, comma and full stop, quotes and brackets, marks, beyond ASCII.
KINDS = 10
_kind = np.zeros(256, np.int64)
for _n, _chars in enumerate(
    ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,", "\"'()[]{}:;?-", "!#$%&*+/<=>@\\^_`|~"), 1
):
    _kind[[ord(c) for c in _chars]] = _n
_kind[128:] = 9
FEATURES = KINDS * KINDS + 4
HISTOGRAM = 200


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of neighbouring byte kinds, then measures of its words.

    The last four are the share of distinct words, the share of words equal to
    the one before, the mean word length and the log of the word count.
    """
    out = np.zeros((len(texts), FEATURES), np.float32)
    for first, data, at in utf8_parts(texts):
        n = len(at) - 1
        if not len(data):
            continue
        kinds, doc = _kind[data], np.repeat(np.arange(n), np.diff(at))
        pair = kinds[:-1] * KINDS + kinds[1:]
        same = doc[:-1] == doc[1:]
        pairs = np.bincount(doc[:-1][same] * KINDS**2 + pair[same], minlength=n * KINDS**2).reshape(n, -1)
        rows = out[first : first + n]
        rows[:, : KINDS**2] = np.sqrt(pairs / np.maximum(pairs.sum(1, keepdims=True), 1))
        words, start = word_hashes(data, at)
        counts = np.diff(start)
        of = np.repeat(np.arange(n), counts)
        order = np.lexsort((words, of))
        new = np.ones(len(words), bool)
        new[1:] = (words[order][1:] != words[order][:-1]) | (of[order][1:] != of[order][:-1])
        again = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
        some = np.maximum(counts, 1)
        rows[:, -4] = np.bincount(of[order][new], minlength=n) / some
        rows[:, -3] = np.bincount(of[1:][again], minlength=n) / some
        rows[:, -2] = np.minimum(np.diff(at) / some, 50) / 10
        rows[:, -1] = np.log1p(counts) / 10
    return out


@dataclass
class LinearScore:
    """A logistic score of scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights + self.bias

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features), -30, 30)))


def fit_non_negative(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 1500, penalty: float = 1e-4) -> LinearScore:
    """Minimise the non-negative unbiased risk of telling good texts from bad ones.

    With logistic loss l and the share `prior` of good texts among the mixed
    ones, the risk is prior * l(good, good) + max(0, l(mixed, bad) - prior *
    l(good, bad)). Where the second part is negative, a step raises it instead.
    """
    mean, scale = mixed.mean(0), mixed.std(0) + 1e-3
    p, u = (good - mean) / scale, (mixed - mean) / scale
    w, b = np.zeros(p.shape[1]), 0.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        zp, zu = p @ w + b, u @ w + b
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        bad = np.append(su @ u / len(u) - prior * (sp @ p) / len(p), su.mean() - prior * sp.mean())
        if bad_risk >= 0:
            g = bad + prior * np.append((sp - 1) @ p / len(p), (sp - 1).mean())
        else:
            g = -bad
        g[:-1] += penalty * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return LinearScore(mean, scale, w, b)


def estimated_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts among the mixed ones, from counts by score of both.

    Above a high score bad texts are rare, so the mixed ones' share there over
    the good ones' comes close to it from above; the least such ratio is taken
    among cuts that keep a fifth of the good texts or more.
    """
    above_good = np.cumsum(good[::-1]) / max(good.sum(), 1)
    above_mixed = np.cumsum(mixed[::-1]) / max(mixed.sum(), 1)
    kept = above_good >= 0.2
    return float(np.clip((above_mixed[kept] / above_good[kept]).min(), 0.01, 0.99)) if kept.any() else 0.5


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never learned from: a third, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from 0.5).

    Trusted good documents are those labelled 1 outside the held-out third; all
    other documents count as unlabelled, bad labels included. The model is
    fitted on at most about `most_rows` documents of each, picked by hash; the
    share of good documents is counted over all. Only the text makes the score.
    Null texts score as empty ones; repeated rows score alike. Without good
    labels, or without documents, every score is 0.5. Other columns are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_features(batch["text"])
            values = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * FEATURES, found.ravel())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "features"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    features = stored(texts.mapInArrow(measure, "doc_id long, features array<float>"), "quality-features")
    learned = labels.where((F.col("quality") == 1) & ~held_out()).select("doc_id").distinct()

    def sample(frame: DataFrame) -> DataFrame:
        share = min(1.0, most_rows / max(frame.count(), 1))
        return frame.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))

    def matrix(frame: DataFrame) -> np.ndarray:
        rows = frame.orderBy("doc_id").select("features").toPandas()["features"]
        return np.array(rows.tolist(), np.float64).reshape(-1, FEATURES)

    good = matrix(features.join(F.broadcast(sample(learned)), "doc_id"))
    mixed = matrix(sample(features.where(~held_out())))
    if not len(good) or not len(mixed):
        return features.select("doc_id", held_out().alias("held_out"), F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))

    first = fit_non_negative(good, mixed, 0.5)
    place = F.least(F.floor(F.col("score") * HISTOGRAM), F.lit(HISTOGRAM - 1)).cast("int").alias("place")
    places = _scored(features, first).where(~held_out()).select("doc_id", place)
    every, trusted = np.zeros(HISTOGRAM), np.zeros(HISTOGRAM)
    known = learned.withColumn("known", F.lit(1))
    for row in places.join(known, "doc_id", "left").groupBy("place").agg(F.count("*").alias("n"), F.count("known").alias("k")).collect():
        every[row["place"]], trusted[row["place"]] = row["n"], row["k"]
    model = fit_non_negative(good, mixed, estimated_prior(trusted, every))
    scored = _scored(features, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _scored(features: DataFrame, model: LinearScore) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy().astype(np.float64).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model(values))], ["doc_id", "score"])

    return features.mapInArrow(score, "doc_id long, score double")
