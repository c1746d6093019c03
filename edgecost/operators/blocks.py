"""Training rows in compact blocks, for fits that pass over them many times.

A block holds some thousand rows: features that are 0 or 1 in all of them as bits, the
other features and the labels as doubles. No value changes, and a pass need not convert
row by row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks run this module's helpers; shipping it by value keeps executors from needing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAMES = ("flags", "bits", "numbers", "labels")


def stored_blocks(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """The feature vectors and labels of the rows as checkpointed blocks, in the partitions and order of the rows."""
    y = F.array(*[F.col(c).cast("double") for c in labels])
    columns = rows.select(vector_to_array("features").alias("x"), y.alias("y"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, y = (batch[c].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) for c in ("x", "y"))
                x, flags = x.T, ((x == 0) | (x == 1)).all(axis=0)
                parts = flags, np.packbits(x[flags] == 1), x[~flags], y.T
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], list(NAMES))

    return columns.mapInArrow(pack, ", ".join(f"{n} binary" for n in NAMES)).checkpoint(eager=True)


def unpacked(blocks: pd.DataFrame, n_labels: int, dtype: type = float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features and labels of each block, each with a row for every feature or label; missing labels are nan."""
    for flags, bits, numbers, labels in zip(*(blocks[n] for n in NAMES), strict=True):
        flags, y = np.frombuffer(flags, bool), np.frombuffer(labels).reshape(n_labels, -1)
        x = np.empty((len(flags), y.shape[1]), dtype)
        x[flags] = np.unpackbits(np.frombuffer(bits, np.uint8), count=y.shape[1] * int(flags.sum())).reshape(-1, y.shape[1])
        x[~flags] = np.frombuffer(numbers).reshape(-1, y.shape[1])
        yield x, y.astype(dtype)
