"""Draw documents that resemble a target collection, by hashed n-gram importance weights.

Words are found by an Aho-Corasick automaton whose entries are bounded by spaces
and carry the word's CRC-32 and length. The checksum of a run of words follows from
those of its parts, so no n-gram is ever built as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from edgecost.llm.tables import stored
from edgecost.llm.words import utf8_parts

#: Words that one task's automaton holds at most; others are looked up one by one.
MOST_WORDS = 100_000

# ASCII capitals become small letters; all other ASCII but digits and small letters becomes a space.
_plain = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class WordDictionary:
    """Checksums of the words of texts; learns the words that it meets.

    New words enter the automaton once there are half as many as it holds, so
    building it costs little in all.
    """

    def __init__(self) -> None:
        from ahocorasick import Automaton

        self.automaton, self.size = Automaton(), 0
        self.new: dict[bytes, int] = {}

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End, checksum and length of each word of a text that is folded and bounded by spaces."""
        inside = np.frombuffer(text, np.uint8) != 32
        turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = turns[::2], turns[1::2]
        payload = np.full(len(ends), -1, np.int64)
        if self.size:
            found = np.fromiter(chain.from_iterable(self.automaton.iter(text.decode("latin-1"))), np.int64).reshape(-1, 2)
            payload[np.searchsorted(ends, found[:, 0])] = found[:, 1]
        for i in np.flatnonzero(payload < 0).tolist():
            payload[i] = self._learned(text[starts[i] : ends[i]])
        if len(self.new) > max(1000, self.size // 2):
            self._grow()
        return ends, payload & 0xFFFFFFFF, payload >> 32

    def _learned(self, word: bytes) -> int:
        known = self.new.get(word)
        if known is None:
            known = len(word) << 32 | zlib.crc32(word)
            if self.size + len(self.new) < MOST_WORDS and len(word) < 64:
                self.new[word] = known
        return known

    def _grow(self) -> None:
        for word, payload in self.new.items():
            self.automaton.add_word(f" {word.decode('latin-1')} ", payload)
        self.automaton.make_automaton()
        self.size += len(self.new)
        self.new = {}


def _zeros_appended() -> np.ndarray:
    """What appending 1, 2, 4, ... bytes does to each bit of a CRC-32, as rows of 32 values."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        bits = (bits >> np.uint32(1)) ^ np.where(bits & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    rows = [bits]
    for _ in range(31):
        rows.append(_applied(rows[-1], rows[-1]))
    return np.array(rows)


def _applied(effect: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = np.zeros_like(crc)
    for bit in range(32):
        out ^= effect[bit] * ((crc >> np.uint32(bit)) & np.uint32(1))
    return out


_effects = _zeros_appended()


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two joined pieces, from the checksum of each and the right one's length in bytes."""
    left, length = left.astype(np.uint32), np.broadcast_to(length, left.shape)
    for k in range(int(length.max(initial=0)).bit_length()):
        left = np.where(length >> k & 1, _applied(_effects[k], left), left)
    return left ^ right.astype(np.uint32)


def features(texts: pa.Array, known: WordDictionary, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, number of words of each text, checksum and row of each run of 1 to `longest` words."""
    space = np.uint32(zlib.crc32(b" "))
    for first, data, at in utf8_parts(texts):
        raw = data.tobytes()
        text = b" ".join([b"", *(raw[a:b] for a, b in pairwise(at.tolist())), b""]).translate(_plain)
        ends, crc, length = known.scan(text)
        last = np.searchsorted(ends, at[1:] + np.arange(1, len(at)), "right")
        words = np.diff(last, prepend=0)
        row, until = np.repeat(np.arange(len(words)), words), np.repeat(last, words)
        grams, rows, place, run = [crc], [row], np.arange(len(crc)), crc
        for size in range(2, longest + 1):
            fits = place + size - 1 < until[place]
            place, run = place[fits], run[fits]
            following = place + size - 1
            run = joined_crc(joined_crc(run, space, np.int64(1)), crc[following], length[following])
            grams.append(run)
            rows.append(row[place])
        yield first, words, np.concatenate(grams).astype(np.int64), np.concatenate(rows)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall in each bucket; only these counts reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = WordDictionary(), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, crc, _ in features(batch["text"], known, longest):
                total += np.bincount(crc % buckets, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy(int)] = found["n"].to_numpy(int)
    return out


def log_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the raw texts: thousandths of the log ratio, rounded down."""
    size, s, t = len(raw), raw.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank.

    Features are runs of 1 to `longest` words, hashed into buckets. A bucket's gain
    compares its share in the target with that in all documents, and a document's
    weight is the mean gain of its features. The score adds noise drawn from `seed`
    and the id, which makes the highest scores a random draw without replacement in
    proportion to the weights' exponentials. `percent` of the documents with at least
    `min_words` words are drawn; rank counts them from 1 and is null for the others.

    Null texts have no features and weight 0. Equal scores rank by id, a missing id last
    (its noise is that of an empty id). Each repeated row is drawn for itself. Empty
    tables give an empty result or, as targets, count as texts without words. Other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = log_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordDictionary()
        for batch in batches:
            n, words, weight = (np.zeros(len(batch), np.int64) for _ in range(3))
            for first, count, crc, row in features(batch["text"], known, longest):
                some = np.bincount(row, minlength=len(count))
                sums = np.zeros(len(count), np.int64)
                np.add.at(sums, row, gains[crc % buckets])
                rows = slice(first, first + len(count))
                n[rows], words[rows], weight[rows] = some, count, sums // np.maximum(some, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (n, words, weight))], ["doc_id", "n_features", "words", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = docs.mapInArrow(weigh, "doc_id long, n_features long, words long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scores")
    return _ranked(scored, F.col("words") >= min_words, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """Rank the highest scores without sorting all documents.

    Scores are whole numbers within some 100,000 of each other, however many documents
    there are, so their counts fit the driver. They tell where each score's ranks begin.
    """
    counts = sorted((r["score"], r["count"]) for r in scored.where(eligible).groupBy("score").count().collect())[::-1]
    drawn = sum(n for _, n in counts) * percent // 100
    before, starts = 0, []
    for score, n in counts:
        if before >= drawn:
            break
        starts.append((score, before))
        before += n
    spark = scored.sparkSession
    least = starts[-1][0] if starts else math.inf
    first = F.broadcast(spark.createDataFrame(starts, "score long, before long"))
    chosen = eligible & (F.col("score") >= F.lit(float(least)))
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = scored.where(chosen).join(first, "score").withColumn("rank", F.col("before") + place)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.drop("before").unionByName(scored.where(~chosen).withColumn("rank", F.lit(None).cast("long")))
