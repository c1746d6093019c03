"""Order MinHash fingerprints of documents, sensitive to edits and to the order of a text.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgecost.llm.tables import stored

SKETCHES = 64
#: k-mers that a long text offers to each sketch, of which the two least are taken.
OFFERED = 6
#: A word of at most 12 characters, or one character of a script that writes no spaces between words.
WORD = r"[^\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]{1,12}|\S"
#: Bits of a packed k-mer: 6 for its sketch, 33 for its rank there, 24 for its place in the text.
PLACE_BITS, RANK_BITS = 24, 33


def fingerprint(text: Column) -> Column:
    """SKETCHES numbers, each the hash of two k-mers in the order in which the text has them.

    A k-mer is a word and its successor, numbered among its equals, so that
    repetitions count. A hash deals the numbered k-mers to the sketches and ranks
    them there; the two of least rank make the number. It is 0 for a sketch
    without k-mers.
    """
    return let(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)), _of_words)


def let(value: Column, expression: Callable[[Column], Column]) -> Column:
    """The expression of a value that is computed once however often the expression uses it."""
    return F.get(F.transform(F.array(value), expression), F.lit(0))


def _of_words(words: Column) -> Column:
    places = (1 << PLACE_BITS) - 1
    following = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    kmers = F.transform(
        F.zip_with(words, following, lambda a, b: F.xxhash64(a, b)),
        lambda h, i: h.bitwiseAND(F.lit(~places)).bitwiseOR(i.cast("long").bitwiseAND(F.lit(places))),
    )
    share = F.least(F.lit(1.0), F.lit(float(SKETCHES * OFFERED)) / F.greatest(F.size(words), F.lit(1)))
    most = (share * (1 << RANK_BITS)).cast("long")

    def number(state: Column, kmer: Column) -> Column:
        """Counts equal k-mers, which are neighbours here, and keeps those of low rank."""
        key = kmer.bitwiseAND(F.lit(~places))
        nth = F.when(state.key == key, state.nth + 1).otherwise(F.lit(0))
        drawn = F.shiftrightunsigned(F.xxhash64(key, nth), PLACE_BITS + 1)
        rank = drawn.bitwiseAND(F.lit((1 << RANK_BITS) - 1))
        packed = F.shiftleft(drawn, PLACE_BITS).bitwiseOR(kmer.bitwiseAND(F.lit(places)))
        kept = F.when(rank < state.most, F.concat(state.kept, F.array(packed))).otherwise(state.kept)
        return F.struct(key.alias("key"), nth.alias("nth"), state.most.alias("most"), kept.alias("kept"))

    start = F.struct(
        F.lit(0).cast("long").alias("key"), F.lit(-1).alias("nth"), most.alias("most"), F.array().cast("array<long>").alias("kept")
    )
    return F.aggregate(F.sort_array(kmers), start, number, lambda state: let(F.sort_array(state.kept), _numbers))


def _numbers(kept: Column) -> Column:
    """The sketches' numbers from packed k-mers in order, so that each sketch's come together by rank."""
    sketch_bits = PLACE_BITS + RANK_BITS

    def tuple_hash(packed: Column, i: Column) -> Column:
        second = F.get(kept, i + 1)
        alone = second.isNull() | (F.shiftright(second, sketch_bits) != F.shiftright(packed, sketch_bits))
        place, next_place = (c.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) for c in (packed, second))
        a, b = F.shiftright(packed, PLACE_BITS), F.shiftright(second, PLACE_BITS)
        return F.when(alone, F.hash(a)).when(place < next_place, F.hash(a, b)).otherwise(F.hash(b, a))

    leads = F.filter(
        F.transform(
            kept,
            lambda packed, i: F.when(
                (i == 0) | (F.shiftright(F.get(kept, i - 1), sketch_bits) != F.shiftright(packed, sketch_bits)),
                F.struct(F.shiftright(packed, sketch_bits).cast("int").alias("sketch"), tuple_hash(packed, i).alias("number")),
            ),
        ),
        lambda lead: lead.isNotNull(),
    )
    sketches = F.sequence(F.lit(0), F.lit(SKETCHES - 1))
    return let(F.map_from_entries(leads), lambda found: F.transform(sketches, lambda s: F.coalesce(F.try_element_at(found, s), F.lit(0))))


def likeness(a: str, b: str) -> Column:
    """Share of equal numbers among the sketches that either text fills; 1 if neither fills any."""
    filled = F.aggregate(F.zip_with(a, b, lambda x, y: ((x != 0) | (y != 0)).cast("int")), F.lit(0), lambda n, x: n + x)
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: ((x == y) & (x != 0)).cast("int")), F.lit(0), lambda n, x: n + x)
    return F.when(filled == 0, 1.0).otherwise(equal / filled)


def as_text(numbers: str) -> Column:
    """Eight hexadecimal digits for each number."""
    return F.array_join(F.transform(numbers, lambda n: F.lpad(F.right(F.hex(n.cast("long")), F.lit(8)), 8, "0")), "")


def in_id_order(ids: DataFrame) -> DataFrame:
    """The rows with next_id, the next lower doc_id; after the last comes the first.

    Rows are ordered within ranges of ids. Where a range ends, the next id is the
    highest of the range below, from a table with one row for each range.
    """
    ranged = stored(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "id-ranges")
    ends = ranged.groupBy("range").agg(F.max("doc_id").alias("highest"))
    below = Window.partitionBy(F.lit(0)).orderBy("range")
    top = ends.agg(F.max("highest").alias("top"))
    ends = ends.withColumn("below", F.lag("highest").over(below)).crossJoin(F.broadcast(top))
    within = F.lag("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return (
        ranged.withColumn("_within", within)
        .join(F.broadcast(ends), "range")
        .withColumn("next_id", F.coalesce("_within", "below", "top"))
        .drop("range", "_within", "highest", "below", "top")
    )


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """One row per document with the fingerprints of its text and of an edited text, and their likeness.

    The edited text has its last third replaced by as many characters from the
    start of the next document in falling order of doc_id, or by all it has.
    near_edited compares the document with its edited text, near_next with the
    next document.

    Null texts count as empty. Documents without an id have no place in the
    order and are left out; rows that repeat an id count as one document. A sole
    document is its own successor. An empty table gives an empty result. Other
    columns are ignored.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = stored(
        texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), fingerprint(F.col("text")).alias("sketch")),
        "fingerprints",
    )
    ordered = stored(in_id_order(signed.select("doc_id", "n_chars").dropDuplicates(["doc_id"])), "id-order")
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    lenders = ordered.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("borrower"), cut.alias("n"))
    lent = texts.join(lenders, "doc_id").select(F.col("borrower").alias("doc_id"), F.left("text", F.col("n")).alias("end"))
    own = texts.join(ordered, "doc_id").select("doc_id", "n_chars", "next_id", F.left("text", F.col("n_chars").cast("int") - cut).alias("start"))
    edited = (
        own.join(lent, "doc_id")
        .select("doc_id", "n_chars", "next_id", F.concat("start", "end").alias("edited"))
        .select("doc_id", "n_chars", "next_id", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_sketch"))
    )
    following = signed.select(F.col("doc_id").alias("next_id"), F.col("sketch").alias("next_sketch"))
    return (
        edited.join(signed.select("doc_id", "sketch"), "doc_id")
        .join(following, "next_id")
        .dropDuplicates(["doc_id"])
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text("sketch").alias("fingerprint"),
            as_text("edited_sketch").alias("edited_fingerprint"),
            likeness("sketch", "edited_sketch").alias("near_edited"),
            likeness("sketch", "next_sketch").alias("near_next"),
        )
    )
