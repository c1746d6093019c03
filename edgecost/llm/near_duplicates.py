"""Documents whose word shingles overlap, found by MinHash banding and verified on the full sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.llm.components import connected_components
from edgecost.llm.tables import stored
from edgecost.llm.words import BASE, mix, powers, shingle_hashes, utf8_parts, word_hashes

#: Texts of one candidate group that a task compares at once, at most twice as many.
TILE = 256


def band_shape(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find a pair of this similarity with the target recall.

    The most rows that need no more than `most_hashes` hashes are taken, since
    longer bands bring fewer false candidates.
    """
    found = 1, 1
    for rows in range(1, most_hashes):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > most_hashes:
            break
        found = bands, rows
    return found


def signatures(texts: pa.Array, shingle: int, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text two hashes of its word sequence and the hashes of its bands (none without words)."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
    exact, out, filled = np.zeros((2, len(texts)), np.uint64), np.zeros((len(texts), bands), np.uint64), np.zeros(len(texts), bool)
    for first, data, at in utf8_parts(texts):
        words, start = word_hashes(data, at)
        some = np.flatnonzero(np.diff(start))
        if not len(some):
            continue
        place = np.arange(len(words)) - np.repeat(start[:-1], np.diff(start))
        weight = powers(BASE, int(place.max()) + 1)[place]
        exact[0, first + some] = np.add.reduceat(words * weight, start[some])
        exact[1, first + some] = np.add.reduceat(mix(words + weight), start[some])
        shingles, to = shingle_hashes(words, start, shingle)
        band = np.zeros((len(some), bands), np.uint64)
        for k, seed in enumerate(seeds):
            least = np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), to[some])
            band[:, k // rows] = mix(band[:, k // rows] + least)
        out[first + some] = mix(band + np.arange(bands, dtype=np.uint64))
        filled[first + some] = True
    return exact, out, filled


def compare_tile(texts: pd.Series, similarity: float, shingle: int) -> np.ndarray:
    """A square matrix that tells which texts have word-shingle sets of this Jaccard similarity."""
    values, owners = [], []
    for first, data, at in utf8_parts(pa.array(texts, pa.large_string())):
        hashes, to = shingle_hashes(*word_hashes(data, at), shingle)
        values.append(hashes)
        owners.append(np.repeat(np.arange(first, first + len(to) - 1), np.diff(to)))
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((owner, value))
    value, owner = value[order], owner[order]
    distinct = np.ones(len(value), bool)
    distinct[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[distinct], owner[distinct]
    n = len(texts)
    sizes = np.bincount(owner, minlength=n)
    number = np.cumsum(np.concatenate([[0], value[1:] != value[:-1]]))
    shared = np.bincount(number)[number] > 1  # a shingle of one text alone adds to no intersection
    number, owner = np.unique(number[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(number.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(number, (low, low + 4096)))
        has = np.zeros((n, min(4096, int(number[-1]) + 1 - low)), np.float32)
        has[owner[part], number[part] - low] = 1
        common += has @ has.T
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-3


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    Two documents are linked if the Jaccard similarity of their sets of word
    shingles reaches `similarity`. A class is a connected set of documents,
    named by its least id; n_links counts a document's linked documents, copies
    included. Texts with the same words in the same order are copies; one of
    them stands for all in the search. Texts that share a band form candidate
    groups, which are compared in tiles of bounded size, so that one large group
    is spread over many tasks and no list of its pairs is written.

    Null texts count as empty, and texts without words are copies of each other.
    Texts shorter than a shingle have one shingle of all their words. A repeated
    row counts as a further copy. A document without an id links to others, but
    names no class. An empty table gives an empty result. Other columns are ignored.
    """
    bands, rows = band_shape(similarity, recall)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, band, filled = signatures(batch["text"], shingle, bands, rows)
            offsets = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, band[filled].ravel().view(np.int64))
            columns = [batch["doc_id"], *(pa.array(x.view(np.int64)) for x in exact), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "h1", "h2", "bands"])

    signed = stored(texts.mapInArrow(sign, "doc_id long, h1 long, h2 long, bands array<long>"), "signatures")
    copies = stored(signed.groupBy("h1", "h2").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "copies")
    bucket = (
        signed.join(copies.select("rep"), F.col("doc_id") == F.col("rep"), "left_semi")
        .select("doc_id", F.posexplode("bands").alias("band", "hash"))
        .select("doc_id", F.xxhash64("band", "hash").alias("bucket"))
    )
    shared = bucket.groupBy("bucket").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    shared = shared.where(F.col("least") < F.col("most")).select("bucket", "least")
    candidates = connected_components(bucket.join(shared, "bucket").select("doc_id", "least"), "doc_id", "least")

    sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / TILE).cast("int")
    members = (
        candidates.join(sizes, "component")
        .join(copies.select(F.col("rep").alias("node"), "copies"), "node")
        .select("node", "component", "copies", parts.alias("parts"), F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"))
    )
    tiled = (
        members.join(texts, F.col("node") == F.col("doc_id"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("component", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "node", "part", "copies", "text")
    )

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("node").sort_values("node", ignore_index=True)
        linked = compare_tile(tile["text"], similarity, shingle)
        np.fill_diagonal(linked, False)
        root = np.arange(len(tile))
        while True:  # the least linked text, again and again
            least = np.minimum(root, np.where(linked, root, len(tile)).min(1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        part = tile["part"].to_numpy()
        if tile["a"][0] != tile["b"][0]:
            linked &= part[:, None] != part
        return pd.DataFrame({"node": tile["node"], "root": tile["node"].to_numpy()[root], "links": linked @ tile["copies"].to_numpy()})

    found = stored(tiled.groupBy("component", "a", "b").applyInPandas(compare, "node long, root long, links long"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(found, "node", "root").join(links, "node", "left").withColumnRenamed("node", "rep")
    class_of = copies.join(classes, "rep", "left").select(
        "h1",
        "h2",
        F.coalesce("component", "rep").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return signed.select("doc_id", "h1", "h2").join(class_of, ["h1", "h2"]).select("doc_id", "class_id", "n_links")
