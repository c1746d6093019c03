"""Shards of near-equal size from indivisible groups, by best-fit-decreasing packing."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from edgecost.llm.tables import stored

#: Groups smaller than this fraction of a shard are packed in bundles, which bounds the items.
BUNDLES_PER_SHARD = 256
ROWS_PER_BLOCK = 100_000


class CapacityTree:
    """Bins ordered by remaining capacity in a treap, a tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self.root: list | None = None
        self.random = random.Random(0)

    def add(self, remaining: int, bin_id: int) -> None:
        below, above = self._split(self.root, (remaining, bin_id))
        node = [(remaining, bin_id), self.random.random(), None, None]
        self.root = self._merge(self._merge(below, node), above)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin whose remaining capacity exceeds the size least, or None."""
        below, above = self._split(self.root, (size, -1))
        if above is None:
            self.root = below
            return None
        parent, node = None, above
        while node[2] is not None:
            parent, node = node, node[2]
        if parent is None:
            above = node[3]
        else:
            parent[2] = node[3]
        self.root = self._merge(below, above)
        return node[0]

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], above = self._split(node[3], key)
            return node, above
        below, node[2] = self._split(node[2], key)
        return below, node

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> tuple[list[int], int]:
    """Bin of each size, given in falling order, and the number of bins of that capacity opened.

    Each size enters the bin it fills tightest; a size above the capacity opens a bin of its own.
    """
    tree, bins, opened = CapacityTree(), [], 0
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            found = (max(capacity, size), opened)
            opened += 1
        bins.append(found[1])
        tree.add(found[0] - size, found[1])
    return bins, opened


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Bins 0..shards-1 for sizes in falling order, at the least capacity that needs no more bins.

    A size that fills more than an equal share keeps a bin to itself, so that it
    doesn't raise the capacity of the others.
    """
    alone, total = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) > total:
        total -= sizes[alone]
        alone += 1
    rest, left = sizes[alone:], shards - alone
    low, high = -(-total // left), -(-total // left) + max(rest, default=0)
    bins, _ = best_fit_decreasing(rest, high)
    while high - low > max(1, low // 20_000):
        middle = (low + high) // 2
        tried, opened = best_fit_decreasing(rest, middle)
        if opened <= left:
            bins, high = tried, middle
        else:
            low = middle
    return [*range(alone), *(alone + b for b in bins)]


def shard_by_size(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    The size is the text's UTF-8 bytes plus the overhead. Equal texts form a
    group that stays in one shard. Groups below a small fraction of a shard are
    bundled by hash, so that the packing on the driver sees a bounded number of
    items however many documents there are. Slots number each shard's documents
    from 0 without gaps; they are counted in blocks, so no task orders a whole
    shard. A null text counts as empty. A repeated row is one more document. An
    empty table gives an empty result. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("h1"),
            F.xxhash64(text, F.lit(1)).alias("h2"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("h1", "h2").agg(F.sum("size").alias("size"))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    bundles = shards * BUNDLES_PER_SHARD
    large = F.col("size") > total // bundles
    bundle = F.pmod("h1", F.lit(bundles))
    items = (
        groups.select(
            F.when(large, F.col("h1")).otherwise(bundle).alias("a"),
            F.when(large, F.col("h2")).alias("b"),
            "size",
        )
        .groupBy("a", "b")
        .agg(F.sum("size").alias("size"))
        .orderBy(F.desc("size"), "a", "b")
        .collect()
    )
    placed = pack_into([i["size"] for i in items], shards)
    schema = StructType(
        [StructField("a", LongType()), StructField("b", LongType()), StructField("shard", IntegerType())]
    )
    spark = docs.sparkSession
    # at most two items for each bundle: larger groups than a bundle's share are fewer than bundles
    to_shard = spark.createDataFrame([(i["a"], i["b"], s) for i, s in zip(items, placed, strict=True)], schema)
    whole = to_shard.where("b is not null").select(F.col("a").alias("h1"), F.col("b").alias("h2"), F.col("shard").alias("own"))
    mixed = to_shard.where("b is null").select(F.col("a").alias("bundle"), F.col("shard").alias("shared"))
    found = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(whole), ["h1", "h2"], "left")
        .join(F.broadcast(mixed), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"))
    )
    return numbered(found, "shard", "doc_id", count)


def numbered(rows: DataFrame, key: str, order: str, count: int) -> DataFrame:
    """The rows with `slot`, a number from 0 without gaps within each key.

    Rows are numbered within blocks dealt by hash and moved up by the sizes of
    the key's earlier blocks, a table with one row for each key and block.
    """
    blocks = max(1, count // ROWS_PER_BLOCK)
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(key, "_block").agg(F.count("*").alias("_n"))
    starts = sizes.select(key, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(key, "_block").orderBy(order))
    return (
        rows.withColumn("_at", within)
        .join(starts, [key, "_block"])
        .withColumn("slot", (F.col("_start") + F.col("_at") - 1).cast("long"))
        .drop("_block", "_at", "_start")
    )
