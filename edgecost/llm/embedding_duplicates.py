"""Near-equal embeddings, found by cross-polytope hashing and verified by cosine.

A hash names the axis to which a randomly rotated vector is nearest, with its sign.
Rotations are sign flips and fast Hadamard transforms. Several hashes make the bucket
of a table; each vector also enters the next likeliest bucket, so few tables do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.llm.components import connected_components
from edgecost.llm.tables import stored
from edgecost.llm.words import mix

#: Vectors of one bucket that a task compares at once, at most twice as many.
TILE = 1024
#: Vectors rotated together, and pairs whose other buckets are looked up together.
ROWS = 4096
PAIRS = 100_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(rows, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        step *= 2
    return x


def table_buckets(x: np.ndarray, table: int, hashes: int) -> np.ndarray:
    """Home bucket and next likeliest bucket of each row in one table."""
    width = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rows = np.arange(len(x))
    home, other, gap = (np.zeros((hashes, len(x)), t) for t in (np.int64, np.int64, np.float32))
    for k in range(hashes):
        turned = x
        for signs in np.random.default_rng([width, table, k]).choice(np.float32([-1, 1]), (3, width)):
            turned = hadamard(turned * signs)
        size = np.abs(turned)
        for found in (home, other):
            axis = size.argmax(1)
            found[k] = 2 * axis + (turned[rows, axis] < 0)
            gap[k] = size[rows, axis] - gap[k] if found is home else gap[k] - size[rows, axis]
            size[rows, axis] = -1
    nearest = gap.argmin(0)
    probe = home.copy()
    probe[nearest, rows] = other[nearest, rows]
    out = np.full((len(x), 2), np.uint64(table * 64 + hashes) + np.uint64(width) * np.uint64(1 << 32))
    for k in range(hashes):
        out = mix(out + np.stack([home[k], probe[k]], axis=1).astype(np.uint64) + np.uint64(1))
    return out


def tables_needed(width: int, similarity: float, recall: float, hashes: int) -> int:
    """Tables that bring a pair of exactly this cosine together with the target recall.

    The chance of one table is measured on drawn pairs.
    """
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(2, ROWS, max(width, 2)))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y = similarity * x + math.sqrt(1 - similarity**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    a, b = (table_buckets(v.astype(np.float32), 0, hashes) for v in (x, y))
    missed = 1 - (a[:, :, None] == b[:, None, :]).any((1, 2)).mean()
    return max(1, math.ceil(math.log(1 - recall) / math.log(min(max(missed, 1e-9), 1 - 1e-3))))


def units(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The components of all vectors in turn, where each begins, and which can be compared.

    Null, empty and zero vectors and those with null or non-finite components can't.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    length = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    at = np.concatenate([[0], np.cumsum(length)])
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    good = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    some = np.concatenate([[0], np.cumsum(values != 0)])
    return values, at, (good[at[1:]] == good[at[:-1]]) & (some[at[1:]] > some[at[:-1]])


def normalised(x: np.ndarray) -> np.ndarray:
    """Rows of length one, safe for very large and very small components."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hash(batches: Iterator[pa.RecordBatch], tables: int, hashes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, at, usable = units(batch["embedding"])
        usable &= batch["label"].is_valid().to_numpy(zero_copy_only=False) & batch["vec_id"].is_valid().to_numpy(zero_copy_only=False)
        length = np.diff(at)
        buckets = np.zeros((len(batch), 2 * tables), np.uint64)
        group = mix(batch["group"].to_numpy().view(np.uint64))
        for width in np.unique(length[usable]).tolist():
            alike = np.flatnonzero(usable & (length == width))
            for rows in np.array_split(alike, math.ceil(len(alike) / ROWS)):
                x = normalised(values[at[rows][:, None] + np.arange(width)]).astype(np.float32)
                found = [table_buckets(x, t, hashes) for t in range(tables)]
                buckets[rows] = mix(np.concatenate(found, axis=1) + group[rows, None] + np.uint64(width))
        offsets = np.concatenate([[0], np.cumsum(usable * 2 * tables)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, buckets[usable].ravel().view(np.int64))
        unusable = pa.array(~usable)
        keys = [pa.array(batch[h].to_numpy(), mask=unusable.to_numpy(zero_copy_only=False)) for h in ("h1", "h2")]
        yield pa.RecordBatch.from_arrays([batch["vec_id"], *keys, lists], ["vec_id", "h1", "h2", "buckets"])


def _linked(tile: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links within buckets: for each vector the copies that it links with and the least vector it reaches.

    A pair that shares several buckets counts in the least of them only.
    """
    tile = tile.drop_duplicates(["bucket", "node"]).sort_values(["bucket", "node"], ignore_index=True)
    bucket = tile["bucket"].to_numpy()
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    starts = np.unique(first[np.searchsorted(first, np.arange(0, len(tile), TILE), "right") - 1])
    found = [_compared(tile[i:j], similarity) for i, j in pairwise([*starts.tolist(), len(tile)])]
    return pd.concat(found, ignore_index=True)


def _compared(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    length = rows["embedding"].map(len).to_numpy()
    x = np.zeros((len(rows), length.max()))  # shorter vectors end in zeros; they meet none of another length
    x[np.arange(x.shape[1]) < length[:, None]] = np.concatenate(rows["embedding"].to_numpy())
    x = normalised(x)
    node, bucket, part, copies = (rows[c].to_numpy() for c in ("node", "bucket", "part", "copies"))
    linked = (x @ x.T >= similarity) & (bucket[:, None] == bucket)
    np.fill_diagonal(linked, False)
    some = np.flatnonzero(linked.any(1))
    linked, node, bucket, part, copies = linked[np.ix_(some, some)], node[some], bucket[some], part[some], copies[some]
    root = np.arange(len(some))
    while len(some):  # the least linked vector, again and again
        least = np.minimum(root, np.where(linked, root, len(some)).min(1))
        least = least[least]
        if (least == root).all():
            break
        root = least
    i, j = np.nonzero(np.triu(linked))
    if rows["a"].iloc[0] != rows["b"].iloc[0]:
        i, j = i[part[i] != part[j]], j[part[i] != part[j]]
    lower = [b[b < own] for b, own in zip(rows["buckets"].iloc[some], bucket, strict=True)]
    left = np.full((len(some), max(map(len, lower), default=0)), -1)
    for row, own in zip(left, lower, strict=True):
        row[: len(own)] = own
    right = np.where(left == -1, -2, left)
    links = np.zeros(len(some))
    for k in range(0, len(i), PAIRS):
        a, b = i[k : k + PAIRS], j[k : k + PAIRS]
        elsewhere = np.zeros(len(a), bool)
        for column in range(left.shape[1]):
            elsewhere |= (left[a, column, None] == right[b]).any(1)
        a, b = a[~elsewhere], b[~elsewhere]
        links += np.bincount(a, copies[b], len(some)) + np.bincount(b, copies[a], len(some))
    return pd.DataFrame({"node": node, "root": node[root], "links": links.astype(np.int64)})


def near_equal_vectors(vectors: DataFrame, similarity: float = 0.98, recall: float = 0.999) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Two vectors of the same label and length are linked if their cosine reaches
    `similarity`; `recall` is the share of pairs at just this cosine that the search
    finds, nearer ones more surely. component_id is the least id that links lead to, and
    kept marks the vector that bears it. Equal vectors are copies, searched for once.
    Buckets grow narrower with the number of vectors and their tables more numerous, so
    chance meetings stay rare. Vectors of a large bucket are compared in tiles of bounded
    size, in which a pair is counted once though it may share several buckets.

    A vector without id or label, a null, empty or zero one, and one with null or
    non-finite components link with nothing. A repeated row counts as a further copy.
    An empty table gives an empty result. Other columns are ignored.
    """
    group = F.xxhash64("label")
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "label",
        "embedding",
        group.alias("group"),
        F.xxhash64("label", "embedding").alias("h1"),
        F.xxhash64("embedding", F.lit(1), "label").alias("h2"),
    )
    total, width = rows.agg(F.count("label"), F.max(F.size("embedding"))).first()
    width = max(width or 2, 2)
    hashes = max(2, math.ceil(math.log(max(total, 2)) / math.log(2 * width)))
    tables = tables_needed(width, similarity, recall, hashes)

    found = rows.mapInArrow(lambda b: _hash(b, tables, hashes), "vec_id long, h1 long, h2 long, buckets array<long>")
    hashed = stored(found, "vector-buckets")
    copies = hashed.where("h1 is not null").groupBy("h1", "h2")
    copies = copies.agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("buckets").alias("buckets"))
    copies = stored(copies.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    entries = copies.select("node", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    # buckets that hold the same vectors are compared once
    shared = sizes.where(F.col("first") < F.col("last")).groupBy("first", "last", "size", "members").agg(F.min("bucket").alias("bucket"))
    shared = stored(shared.select("bucket", "size", F.ceil(F.col("size") / TILE).cast("int").alias("parts")), "shared-buckets")
    batches = math.ceil((shared.where("parts = 1").agg(F.sum("size")).first()[0] or 1) / TILE)
    joined = entries.join(shared, "bucket").groupBy("node").agg(F.collect_list(F.struct("bucket", "parts")).alias("shared"))
    candidates = copies.drop("buckets").join(joined, "node").withColumnRenamed("least", "vec_id")
    tiled = (
        rows.select("vec_id", "h1", "h2", "embedding")
        .join(candidates, ["vec_id", "h1", "h2"])
        .select("node", "copies", "embedding", F.col("shared.bucket").alias("buckets"), F.explode("shared").alias("in"))
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("in.parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("in.parts") - 1)))
        .select(
            # small buckets are compared many at a time
            F.when(F.col("in.parts") == 1, F.pmod("in.bucket", F.lit(batches))).otherwise(F.col("in.bucket")).alias("tile"),
            F.col("in.bucket").alias("bucket"),
            F.least("part", "other").alias("a"),
            F.greatest("part", "other").alias("b"),
            *("node", "copies", "part", "buckets", "embedding"),
        )
    )
    compared = tiled.groupBy("tile", "a", "b").applyInPandas(lambda t: _linked(t, similarity), "node long, root long, links long")
    links = stored(compared, "vector-links")

    component = connected_components(links, "node", "root")
    near = copies.select("node", "h1", "h2", "least", "copies")
    near = near.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(component, "node", "left")
    near = near.withColumn("component", F.coalesce("component", "node"))
    names = near.groupBy("component").agg(F.min("least").alias("component_id"))
    near = near.join(names, "component").select(
        "h1", "h2", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return hashed.join(near, ["h1", "h2"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(True)).alias("kept"),
    )
