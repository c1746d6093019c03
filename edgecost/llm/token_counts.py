"""Token counts of documents, kept in a cache keyed by content and tokenizer digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from edgecost.llm.tokens import encoder

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
TEXTS_AT_ONCE = 256


def tokenizer_digest(path: str) -> str:
    """Identifies a tokenizer file's version by its bytes."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def read_cache(spark: SparkSession, cache: str) -> DataFrame:
    """The stored counts, or an empty table where none were stored yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (more than `limit` tokens).

    Documents whose content digest is in the cache for this tokenizer version
    take the stored count. Of the others each distinct content is encoded once,
    and its count is appended to the cache. Counts exclude added begin and end
    tokens; nothing is truncated. A null text counts as empty, and a repeated row
    gets the same count again. Other columns are ignored.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("content"))
    known = read_cache(spark, cache).where(F.col("tokenizer") == version)
    misses = rows.select("content", "text").join(known, "content", "left_anti").dropDuplicates(["content"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_with = encoder(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[first : first + TEXTS_AT_ONCE]
                counts = encode_with.counts(part["text"].tolist())
                yield pd.DataFrame({"content": part["content"], "tokenizer": version, "n_tokens": counts})

    misses.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    # two runs may append the same content; its counts are equal
    counts = read_cache(spark, cache).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    narrow = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return narrow.join(counts, "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
