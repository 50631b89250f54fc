"""Corpus-wide counts of keys (words, pairs of tokens) brought back to documents.

Documents are handled in blocks of a few megabytes. A block's first row lists the
block's distinct keys with their counts, and every row refers to them by place. So
a key that occurs in all documents crosses the network once per block, not once
per document, and never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def list_column(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """``values`` cut into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def first_row_list(values: pa.Array, rows: int) -> pa.ListArray:
    """A column of ``rows`` rows with all values in the first one; the others are null."""
    return pa.ListArray.from_arrays(pa.array([0, *[None] * (rows - 1), len(values)], pa.int32()), values)


def key_columns(keys: pa.Array, row: np.ndarray, place: np.ndarray, times: np.ndarray, rows: int,
                weight: np.ndarray | None = None) -> list[pa.Array]:
    """The columns ``places, times, keys, counts`` of a block of ``rows`` rows, from
    (row, place of its key, times) in any order. A key's count is the number of rows
    that have it, or the sum of its times in them, each times the row's ``weight``."""
    held, which = np.unique(row * max(len(keys), 1) + place, return_inverse=True)
    total = np.zeros(len(held), np.int64)
    np.add.at(total, which, times)
    row, place = np.divmod(held, max(len(keys), 1))
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, place, 1 if weight is None else total * weight[row])
    sizes = np.bincount(row, minlength=rows)
    return [list_column(place.astype(np.int32), sizes), list_column(total, sizes),
            first_row_list(keys, rows), first_row_list(pa.array(counts), rows)]


def listed_keys(rows: DataFrame) -> DataFrame:
    """``block, place, key, count`` of every block's distinct keys."""
    lists = rows.where(F.col("keys").isNotNull()).select("block", F.posexplode(F.arrays_zip("keys", "counts")).alias("place", "entry"))
    return lists.select("block", "place", F.col("entry.keys").alias("key"), F.col("entry.counts").alias("count"))


def totals_per_row(rows: DataFrame, found: DataFrame, sums: dict[str, tuple[str, Callable[[pd.DataFrame], pd.Series]]]) -> DataFrame:
    """Each row of ``rows`` with sums over its keys.

    ``found`` holds ``block, place`` and what is known of the key there. An entry
    of ``sums`` is a type and a function from that to one number per key, which is
    multiplied by how often the row has the key. A task holds one block at a time.
    """
    kept = rows.drop("block", "places", "times", "keys", "counts").schema

    def add(block: pa.Table, known: pa.Table) -> pa.Table:
        block, known = block.combine_chunks(), known.sort_by("place").to_pandas()
        places, times = (pc.list_flatten(block[c]).to_numpy() for c in ("places", "times"))
        row = pc.list_parent_indices(block["places"]).to_numpy()
        out = {n: block[n] for n in kept.names}
        for name, (_, value) in sums.items():
            worth = value(known).to_numpy()
            total = np.zeros(len(block), worth.dtype)
            np.add.at(total, row, worth[places] * times)
            out[name] = pa.array(total)
        return pa.table(out)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{n}` {t}" for n, (t, _) in sums.items()])
    return rows.drop("keys", "counts").groupBy("block").cogroup(found.withColumnRenamed("block", "of").groupBy("of")).applyInArrow(add, schema)
