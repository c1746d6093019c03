"""Documents that contain benchmark items, found through a BM25 index of the items."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.llm.tables import stored
from edgecost.llm.words import shingle_hashes, utf8_parts, word_hashes

K1, B = 1.2, 0.75
#: Items indexed at once; a larger benchmark is searched part by part.
ITEMS_AT_ONCE = 20_000
#: Blocks into which an index divides its items, at most.
BLOCKS = 64
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def words_of(texts: list[str]) -> list[np.ndarray]:
    """The word hashes of each text."""
    out: list[np.ndarray] = []
    for _, data, at in utf8_parts(pa.array([t.lower() for t in texts], pa.large_string())):
        words, start = word_hashes(data, at)
        out += np.split(words, start[1:-1])
    return out


@dataclass
class ItemCounts:
    """Counts over all items of a benchmark, however few of them an index holds."""

    items: int
    mean_words: float
    longest: int
    #: Word hashes in order, and the number of items that have each.
    words: np.ndarray
    items_with: np.ndarray


class ItemIndex:
    """Inverted lists of benchmark items with BM25 weights, in blocks of items of similar length.

    Weights are divided by the score that an item's own text has, so a passage
    scores 1 on an item when it holds all its words. `bounds` has, for each word
    and block, the largest weight in that block. How rare a word is, and how long
    items are, is told by `counts`, which cover the whole benchmark.
    """

    def __init__(self, items: list[tuple[int, str]], counts: ItemCounts) -> None:
        parts = [question_and_answer(t) for _, t in items]
        words = words_of([t for _, t in items])
        order = [k for k in sorted(range(len(items)), key=lambda k: len(words[k])) if len(words[k])]
        self.ids = [items[k][0] for k in order]
        self.questions = [parts[k][0] for k in order]
        self.answers = [parts[k][1] for k in order]
        lengths = np.array([len(words[k]) for k in order], float)
        self.longest = counts.longest
        self.block_size = max(1, -(-len(order) // BLOCKS))
        item = np.repeat(np.arange(len(order)), lengths.astype(int))
        pairs, times = np.unique(
            np.stack([np.concatenate([words[k] for k in order] or [np.zeros(0, np.uint64)]), item.astype(np.uint64)]), axis=1, return_counts=True
        )
        self.words, word = np.unique(pairs[0], return_inverse=True)
        frequency = counts.items_with[np.searchsorted(counts.words, self.words)]
        self.item = pairs[1].astype(np.int64)
        idf = np.maximum(np.log((counts.items - frequency + 0.5) / (frequency + 0.5)), 0.01)
        weight = idf[word] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[self.item] / counts.mean_words))
        self.weight = weight / np.bincount(self.item, weight)[self.item] if len(weight) else weight
        self.starts = np.searchsorted(word, np.arange(len(self.words) + 1))
        blocks = -(-len(order) // self.block_size) if order else 1
        self.bounds = np.zeros((len(self.words) + 1, blocks), np.float32)  # the last row is for words of no item
        np.maximum.at(self.bounds, (word, self.item // self.block_size), self.weight)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.words >> np.uint64(44)] = True

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word in the index; those of no item get the number after the last."""
        out = np.full(len(words), len(self.words))
        maybe = np.flatnonzero(self.filter[words >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.words, words[maybe]), max(len(self.words) - 1, 0))
        same = self.words[at] == words[maybe] if len(self.words) else np.zeros(0, bool)
        out[maybe[same]] = at[same]
        return out

    def search(self, passage: np.ndarray, block: int, threshold: float) -> Iterator[tuple[int, float]]:
        """All items of a block that a passage's word numbers score at least `threshold` on (WAND).

        The lists are kept in order of their next item. Items before the pivot,
        where the sum of the lists' bounds first reaches the threshold, are skipped.
        """
        first, end = block * self.block_size, (block + 1) * self.block_size
        distinct = np.unique(passage)
        bounds = self.bounds[distinct, block]
        if bounds.sum() < threshold - 1e-4:
            return
        lists = []
        for word in distinct[bounds > 0].tolist():
            low, high = self.starts[word], self.starts[word + 1]
            low, high = low + np.searchsorted(self.item[low:high], (first, end))
            if low < high:
                lists.append([int(self.item[low]), int(low), int(high), float(self.bounds[word, block])])
        while lists:
            lists.sort()
            total, pivot = 0.0, None
            for item, _, _, bound in lists:
                total += bound
                if total >= threshold - 1e-6:
                    pivot = item
                    break
            if pivot is None:
                return
            if lists[0][0] == pivot:
                score = sum(self.weight[at] for item, at, _, _ in lists if item == pivot)
                if score >= threshold:
                    yield pivot, float(score)
                pivot += 1
            for entry in lists:
                if entry[0] < pivot:
                    entry[1] += int(np.searchsorted(self.item[entry[1] : entry[2]], pivot))
                    entry[0] = int(self.item[entry[1]]) if entry[1] < entry[2] else end
            lists = [x for x in lists if x[1] < x[2]]


def question_and_answer(text: str) -> list[np.ndarray]:
    """The words of an item's question and of its answer, the last of several lines."""
    question, _, answer = text.strip().rpartition("\n")
    return words_of([question or answer, answer if question else ""])


def overlap(wanted: np.ndarray, passage: np.ndarray) -> float:
    """Share of the wanted words' runs of three that the passage has; 1 where no words are wanted.

    Fewer than three words are one run.
    """
    size = min(3, len(wanted))
    if not size:
        return 1.0
    runs, there = (shingle_hashes(w, np.array([0, len(w)]), size)[0] for w in (wanted, passage))
    return float(np.isin(runs, there).mean())


def with_words(items: DataFrame) -> DataFrame:
    """The items that have words, with their number and the hashes of the distinct ones."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = words_of(batch["text"].to_pylist())
            distinct = pa.array([np.unique(w).view(np.int64) for w in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], batch["text"], pa.array([len(w) for w in found], pa.int64()), distinct],
                ["item_id", "text", "n_words", "words"],
            )

    return items.mapInArrow(split, "item_id long, text string, n_words long, words array<long>").where("n_words > 0")


def contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, share: float = 0.6, items_at_once: int = ITEMS_AT_ONCE
) -> DataFrame:
    """One row per document and benchmark item that it contains, with the scores of its best passage.

    Every text is cut into passages that overlap by half and are long enough to
    hold any item. Each passage is a query to the BM25 index of the items; all
    items that it scores at least `threshold` on are retrieved. They count where
    the passage has at least `share` of the three-word runs of the question and of
    the answer. An item without a second line is all question.

    `items_at_once` items are indexed together; scores don't depend on it, since
    word counts and lengths are taken over the whole benchmark.

    Null and empty texts and items match nothing. A repeated document row gives
    one result; an item given twice is reported once. Empty tables give an empty
    result. Other columns are ignored.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    items = stored(with_words(items), "benchmark-words")
    n_items, mean_words, longest = items.agg(F.count("*"), F.avg("n_words"), F.max("n_words")).first()
    items_with = stored(items.select(F.explode("words").alias("word")).groupBy("word").count(), "benchmark-word-counts")
    parts = max(1, -(-n_items // items_at_once))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")).dropna()
    found = None
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        known = items_with.join(some.select(F.explode("words").alias("word")), "word", "left_semi").toPandas()
        hashes = known["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        counts = ItemCounts(n_items, mean_words or 1.0, longest or 1, hashes[order], known["count"].to_numpy(np.int64)[order])
        texts_of_items = sorted((r[0], r[1]) for r in some.select("item_id", "text").collect())
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(texts_of_items, counts))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names = [c.split()[0] for c in FOUND.split(", ")]
            for batch in batches:
                rows = [r for first, data, at in utf8_parts(batch["text"]) for r in _passages(batch["doc_id"], first, data, at, shared.value, threshold, share)]
                frame = pd.DataFrame(rows, columns=names).astype({"doc_id": "int64", "item_id": "int64", "score": float, "question_overlap": float, "answer_overlap": float})
                yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

        matches = texts.mapInArrow(search, FOUND)
        found = matches if found is None else found.unionByName(matches)
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _passages(ids: pa.Array, first: int, data: np.ndarray, at: np.ndarray, index: ItemIndex, threshold: float, share: float) -> Iterator[tuple]:
    """Matches of a run of texts. A passage is two neighbouring pieces, each as long as the longest item."""
    words, start = word_hashes(data, at)
    if not len(words):
        return
    counts = np.diff(start)
    pieces = -(-counts // index.longest)
    doc = np.repeat(np.arange(len(counts)), pieces)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = start[doc] + nth * index.longest
    numbers = index.numbers(words)
    bound = np.add.reduceat(index.bounds[numbers], begin)
    follows = np.flatnonzero(doc[1:] == doc[:-1])
    bound[follows] += bound[follows + 1]
    for piece, block in np.argwhere(bound >= threshold - 1e-4):
        end = min(begin[piece] + 2 * index.longest, start[doc[piece] + 1])
        passage = words[begin[piece] : end]
        for item, score in index.search(numbers[begin[piece] : end], int(block), threshold):
            question, answer = overlap(index.questions[item], passage), overlap(index.answers[item], passage)
            if min(question, answer) >= share:
                yield ids[first + doc[piece]].as_py(), index.ids[item], score, question, answer
