"""The text operators as jobs over a folder of tables.

Each job takes a session and the folder, runs its operator over the whole
table and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgecost.llm.decontamination import contaminated
from edgecost.llm.embedding_duplicates import near_equal_vectors
from edgecost.llm.fill_in_middle import fill_in_middle, restored
from edgecost.llm.fingerprints import compare_with_edited
from edgecost.llm.importance import draw_like_target
from edgecost.llm.line_dedup import without_repeated_lines
from edgecost.llm.near_duplicates import near_duplicates
from edgecost.llm.packing import pack_documents
from edgecost.llm.personal_data import find_personal_data
from edgecost.llm.quality import score_quality
from edgecost.llm.sharding import shard_by_size
from edgecost.llm.token_counts import count_tokens
from edgecost.llm.tokens import tokenizer_path
from edgecost.llm.url_filter import judge_urls
from edgecost.session import work_dir

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER, PACKING_END = "word_bpe_49k.json", 2
SHARDS = 40
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    return find_personal_data(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    return score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    return without_repeated_lines(table(spark, root, "documents")).select("doc_id", "text", "n_removed")


def shards(spark: SparkSession, root: str) -> DataFrame:
    return shard_by_size(table(spark, root, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Counts are kept in `cache` between runs, or in a new folder of this run."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER)
    return count_tokens(table(spark, root, "documents"), tokenizer, cache or work_dir(spark, "token-counts"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return compare_with_edited(table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return judge_urls(table(spark, root, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    return pack_documents(table(spark, root, "documents"), tokenizer_path(PACKING_TOKENIZER), PACKING_END)


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(table(spark, root, "documents"))


def near_equal_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return near_equal_vectors(table(spark, root, "embeddings"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, favouring those that read like the benchmark."""
    return draw_like_target(table(spark, root, "documents"), table(spark, root, "benchmark"))


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the rearranged texts and of the originals restored from them."""
    found = fill_in_middle(table(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
