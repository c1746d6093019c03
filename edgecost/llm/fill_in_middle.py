"""Fill-in-the-middle training texts: a span of each document moves to its end, behind markers.

Cuts are drawn in characters but made in UTF-8 bytes. An index holds only the
multibyte characters, with their position and excess bytes; a binary search in
it turns one count into the other, and plain ASCII needs nothing but a sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgecost.llm.words import utf8_parts

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


class CharacterIndex:
    """Converts positions in a piece of UTF-8 between characters and bytes.

    `at_byte` and `at_char` are the positions of the multibyte characters and
    `excess` the bytes beyond one a character that come before each, then the total.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])
        self.at_char = self.at_byte - self.excess[:-1]

    def to_chars(self, at: np.ndarray) -> np.ndarray:
        return at - self.excess[np.searchsorted(self.at_byte, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        return at + self.excess[np.searchsorted(self.at_char, at)]


def _draws(seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from the hash of seed and document id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20, markers: Sequence[str] = MARKERS
) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars and output.

    Two cuts drawn from `seed` and the id part a text of n characters into prefix,
    middle and suffix, any of which may be empty. `rate` percent of the texts are
    rearranged: `suffix_first` percent of these as form spm (suffix, prefix, middle),
    the others as psm (prefix, suffix, middle), each part behind its marker. The rest
    are plain, and so are empty texts and those that hold a marker, since they could
    not be restored.

    Null texts count as empty. A missing id is drawn for as an empty one, equal rows
    give equal results, and other columns are ignored.
    """
    prefix, suffix, middle = (m.encode() for m in markers)
    text = F.coalesce(F.col("text"), F.lit(""))
    first, second, whether, which = _draws(seed)
    plain = (text == "") | (whether % 100 >= rate)
    for marker in markers:
        plain = plain | text.contains(marker)
    form = F.when(plain, "plain").when(which % 100 < suffix_first, "spm").otherwise("psm")
    drawn = docs.select("doc_id", text.alias("text"), form.alias("form"), first.alias("first"), second.alias("second"))
    id_type = drawn.schema["doc_id"].dataType.simpleString()

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = np.stack([batch[c].to_numpy() for c in ("first", "second")])
            for row, data, at in utf8_parts(batch["text"]):
                rows = slice(row, row + len(at) - 1)
                index = CharacterIndex(data)
                start = index.to_chars(at)
                n = np.diff(start)
                cut = np.sort(cuts[:, rows] % (n + 1), axis=0)
                a, b = index.to_bytes(start[:-1] + cut)
                forms = batch["form"][rows].to_pylist()
                raw = data.tobytes()
                out = []
                for f, i, j, k, end in zip(forms, at[:-1].tolist(), a.tolist(), b.tolist(), at[1:].tolist(), strict=True):
                    if f == "plain":
                        out.append(raw[i:end])
                    elif f == "psm":
                        out.append(b"".join([prefix, raw[i:j], suffix, raw[k:end], middle, raw[j:k]]))
                    else:
                        out.append(b"".join([suffix, raw[k:end], prefix, raw[i:j], middle, raw[j:k]]))
                unset = np.array([f == "plain" for f in forms])
                chars = [pa.array(c, pa.int64(), mask=unset) for c in (cut[0], cut[1] - cut[0])]
                columns = [batch["doc_id"][rows], pa.array(n), batch["form"][rows], *chars, pa.array(out, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output binary"
    return drawn.mapInArrow(rearrange, schema).withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers), 4)
    whole = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.coalesce(whole, output)
