"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within a distance epsilon. Vectors
are projected onto their leading principal directions and sorted by the cells of
a grid of that width. Runs of the sorted sequence meet in pairs, if any of their
cells are neighbours, and a pair is halved again and again: parts whose bounding
boxes lie further apart than epsilon are provably distant and are skipped.
Neighbouring runs travel together as tiles, so a vector is sent once to each tile that
it meets, not once to each run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from logkiln.llm.blocks import stored
from logkiln.llm.components import components
from logkiln.llm.sharding import numbered

#: Leading directions of the grid, vectors in a run, and in a block multiplied at once.
GRID, RUN, LEAF = 3, 2048, 256
#: Vectors that the principal directions are taken from at most (about). Any
#: directions give right results; good ones skip more.
SAMPLE = 5_000
#: Bytes of vectors in a tile at most, if a single run isn't larger (a task holds two
#: tiles), and the least number of tiles, so that small tables keep many tasks busy.
TILE_BYTES, TILES = 32 << 20, 8
_CELL = 1 << 16


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as a unit vector in double precision with a digest; null for
    vectors that are null, zero, or hold a null or non-finite component."""
    for batch in batches:
        units, digests = [], []
        for vector in batch.column(1):
            values = np.array(vector.values if vector.is_valid else [], np.float64) if not vector.is_valid or not vector.values.null_count else np.zeros(0)
            values = values / top if len(values) and np.isfinite(values).all() and (top := np.abs(values).max()) else values[:0]
            unit = (values / np.linalg.norm(values)).tobytes() if len(values) else None
            units.append(unit)
            digests.append(unit and xxhash.xxh3_128_digest(unit))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(units, pa.binary())],
                                         ["vec_id", "digest", "unit"])


def _matrix(units: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(units), width))
    for i, u in enumerate(units):
        vector = np.frombuffer(u)
        out[i, :len(vector)] = vector
    return out


def linked_blocks(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float) -> np.ndarray:
    """Which rows of x and y have a cosine of at least ``least``."""
    reach = np.sqrt(2 - 2 * least) + 1e-6
    px, py = x @ axes, y @ axes
    linked, todo = np.zeros((len(x), len(y)), bool), [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        gap = np.maximum(0, np.maximum(px[a:b].min(0) - py[c:d].max(0), py[c:d].min(0) - px[a:b].max(0)))
        if (gap ** 2).sum() > reach ** 2:
            continue
        if b - a <= LEAF and d - c <= LEAF:
            linked[a:b, c:d] = x[a:b] @ y[c:d].T >= least
        elif b - a >= d - c:
            todo += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            todo += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]
    return linked


def lowest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids that the links a-b join, and the smallest id each one reaches."""
    ids, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    low = np.arange(len(ids))
    while (low[x] != low[y]).any():
        least = np.minimum(low[x], low[y])
        for side in (low[x], low[y], x, y):
            np.minimum.at(low, side, least)
        low = low[low]
    return ids, ids[low]


def similar_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``least`` in double precision.

    Returns one row per input row: ``vec_id, n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable) and ``kept`` (true for
    that id). Null or zero vectors, vectors with null or non-finite components and
    rows without an id link with nothing. Shorter vectors count as if they went on
    with zeros. Equal vectors are joined once, with their number as a weight, and
    a pair of tiles reports counts and a spanning forest, never all of its links.
    """
    units = stored(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>"))
                   .mapInArrow(_units, "vec_id long, digest binary, unit binary"), "unit-vectors")
    known = units.where("vec_id IS NOT NULL AND unit IS NOT NULL")
    classes = stored(known.groupBy("digest").agg(F.min("vec_id").alias("node"), F.count("*").alias("n"), F.first("unit").alias("unit")), "vector-classes")

    total, width = classes.agg(F.count("*"), F.coalesce(F.max(F.octet_length("unit")), F.lit(8))).first()
    width //= 8
    sample = classes.where(F.pmod(F.xxhash64("digest"), F.lit(max(total, 1))) < SAMPLE).select("unit").toPandas()["unit"]
    _, _, directions = np.linalg.svd(np.concatenate((_matrix(sample, width), np.zeros((1, width)))), full_matrices=True)
    axes, cell = directions[:GRID].T, float(np.sqrt(2 - 2 * least) + 1e-6)

    @F.pandas_udf(ArrayType(LongType()))
    def cells(unit: pd.Series) -> pd.Series:
        return pd.Series(list(np.floor(_matrix(unit, width) @ axes / cell).astype(np.int64)))

    gridded = classes.withColumn("cell", cells("unit")).withColumns({f"g{k}": F.coalesce(F.get("cell", F.lit(k)), F.lit(0)) for k in range(GRID)})
    ordered, _ = numbered(gridded.drop("cell"), *(f"g{k}" for k in range(GRID)), "node", "digest")

    def pack(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("row_number")
        code = sum((run[f"g{k}"] + _CELL // 2) * _CELL ** k for k in range(GRID))
        return pd.DataFrame({"run": [int(run["row_number"].iloc[0]) // RUN], "cells": [np.unique(code)],
                             "nodes": [run["node"].to_numpy(np.int64).tobytes()], "weights": [run["n"].to_numpy(np.int64).tobytes()],
                             "units": [_matrix(run["unit"], width).tobytes()]})

    runs = stored(ordered.withColumn("run", F.floor(F.col("row_number") / RUN)).groupBy("run").applyInPandas(
        pack, "run long, cells array<long>, nodes binary, weights binary, units binary"), "runs")
    at = runs.select("run", F.explode("cells").alias("cell"))
    around = [sum(d * _CELL ** k for k, d in enumerate(ds)) for ds in np.ndindex(*(3,) * GRID)]
    middle = sum(_CELL ** k for k in range(GRID))
    beside = at.select(F.col("run").alias("x"), F.explode(F.array(*(F.col("cell") + (d - middle) for d in around))).alias("cell"))
    pairs = beside.join(at.withColumnRenamed("run", "y"), "cell").where("x <= y").select("x", "y").distinct()
    tile = max(1, min(TILE_BYTES // (RUN * width * 8), total // RUN // TILES))
    tiles = [F.floor(F.col(c) / tile).alias(f"tile_{c}") for c in ("x", "y")]
    met = pairs.select(*tiles, F.col("x").alias("run"), F.col("y").alias("other"))
    met = met.unionByName(pairs.select(*tiles, F.col("y").alias("run"), F.lit(None).cast("long").alias("other")))
    sides = stored(met.groupBy("tile_x", "tile_y", "run").agg(F.collect_set("other").alias("others")), "tile-runs").join(runs.drop("cells"), "run")

    def links_between(x: tuple, y: tuple) -> Iterator[pd.DataFrame]:
        same = x is y
        linked = linked_blocks(x[2], y[2], axes, least)
        if same:
            np.fill_diagonal(linked, False)
        rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        linked = linked[np.ix_(rows, columns)]
        a, b = x[0][rows], y[0][columns]
        root_a, root_b = a.copy(), b.copy()
        none = np.iinfo(np.int64).max
        while len(rows):
            root = np.minimum(root_a, np.where(linked, root_b, none).min(1))
            other = np.minimum(root_b, np.where(linked, root[:, None], none).min(0))
            if (root == root_a).all() and (other == root_b).all():
                break
            root_a, root_b = root, other
        yield pd.DataFrame({"node": a, "links": linked @ y[1][columns], "root": root_a})
        if not same:
            yield pd.DataFrame({"node": b, "links": linked.T @ x[1][rows], "root": root_b})

    def merged(parts: list[pd.DataFrame]) -> pd.DataFrame:
        every = pd.concat(parts)
        nodes, roots = lowest_reachable(every["node"].to_numpy(), every["root"].to_numpy())
        links = every.groupby("node")["links"].sum().reindex(nodes, fill_value=0)
        return pd.DataFrame({"node": nodes, "links": links.to_numpy(np.int64), "root": roots})

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        held = {r.run: (np.frombuffer(r.nodes, np.int64), np.frombuffer(r.weights, np.int64), np.frombuffer(r.units).reshape(-1, width))
                for r in pair.itertuples()}
        out = pd.DataFrame({c: np.empty(0, np.int64) for c in ("node", "links", "root")})
        for run, others in zip(pair["run"], pair["others"]):
            if len(others):
                out = merged([out, *(part for other in others for part in links_between(held[run], held[other]))])
        return out

    found = stored(sides.groupBy("tile_x", "tile_y").applyInPandas(compare, "node long, links long, root long"), "links-found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    final = components(found.select("node", "root"))
    per_class = (classes.select("digest", "node", "n").join(links, "node", "left").join(final, "node", "left")
                 .select("digest", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("root", "node").alias("root")))
    lone = F.col("vec_id").isNull()
    return (units.select("vec_id", "digest").join(per_class, "digest", "left")
            .select("vec_id", F.when(lone, 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
                    F.when(~lone, F.coalesce("root", "vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
