"""A reproducible shuffle into shards of equal row counts.

Rows are numbered in the order of their key, and a Feistel network permutes the
numbers. A row's shard and slot follow from its number alone, so any row's place,
or the row at any place, can be computed without the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from logkiln.llm.blocks import mixed, stored

ROUNDS = 6


def permuted(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """A permutation of 0..total-1 applied to ``numbers``. The network covers a
    power of four; values that fall outside ``total`` walk on until they fit."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for r in range(ROUNDS):
            key = np.uint64((seed * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mixed(right + key) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def numbered(df: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``df`` with a gapless ``row_number`` from 0 in the order of the given
    columns (nulls first), and the number of rows. Only one count per partition
    reaches the driver."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "numbered")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = {r.part: r.n for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    begins = np.zeros(max(sizes, default=0) + 2, np.int64)
    for p, n in sizes.items():
        begins[p + 1] = n
    begins = np.cumsum(begins)

    @F.pandas_udf(LongType())
    def begin(p: pd.Series) -> pd.Series:
        return pd.Series(begins[p.to_numpy()])

    return placed.withColumn("row_number", begin(part) + place).drop("at"), int(begins[-1])


def assign_shards(df: DataFrame, order: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in
    each shard). Shard sizes differ by one row at most.

    ``order`` names the columns that number the rows: the same rows get the same
    places whatever the files' layout. Rows equal in all of them may swap places.
    Columns called ``shard``, ``slot``, ``at`` or ``row_number`` are replaced.
    """
    rows, total = numbered(df.drop("shard", "slot", "at", "row_number"), *order)

    @F.pandas_udf(LongType())
    def place(n: pd.Series) -> pd.Series:
        return pd.Series(permuted(n.to_numpy(), total, seed))

    at = "place" + "_" * max(map(len, df.columns))  # no column of the rows is as long
    placed = rows.withColumn(at, place("row_number"))
    return placed.select(*rows.drop("row_number").columns, F.pmod(at, F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col(at) / shards).alias("slot"))
