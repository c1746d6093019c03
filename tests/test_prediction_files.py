"""Wide prediction files hold just what the exports hold."""

from __future__ import annotations

from collections import Counter

import numpy as np

from edgecost.jobs import exports
from edgecost.operators.reshape import parse_model_key, prediction_columns
from edgecost.sources import tables


def test_lines_of_the_written_files_equal_the_exports(spark, small, scratch_dir):
    order = {r["model"]: (r["family"] == "mlp", r["catalogue_order"]) for r in tables.catalog(spark, small).collect()}
    wide = tables.exports(spark, small).toPandas()
    columns = {c: parse_model_key(c) for c in prediction_columns(tables.exports(spark, small))}
    wanted = Counter()
    for (study, file), rows in wide.groupby(["source_dir", "source_file"]):
        own = [c for c in columns if rows[c].notna().any()]
        own.sort(key=lambda c: (order[columns[c][0]][0], columns[c][1], order[columns[c][0]][1]))
        keys = tuple(f"{columns[c][0]}_{columns[c][1]}" for c in own)
        for y, split, p in zip(rows["y_true"], rows["split"], rows[own].to_numpy(), strict=True):
            wanted[study, file, keys, y, split, tuple(None if np.isnan(v) else v for v in p)] += 1
    found = exports.prediction_files(spark, small, scratch_dir).collect()
    assert Counter((r[0], r[1], tuple(r[2]), r[3], r[4], tuple(r[5])) for r in found) == wanted
