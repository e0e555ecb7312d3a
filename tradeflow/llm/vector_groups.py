"""Near-duplicate vectors: cosine similarity within cells of a spherical k-means.

Every vector belongs to the cell whose centre it is closest to. Two vectors that
are close enough to link may still lie on both sides of a border; one of them
then lies within half their greatest distance of it and visits the cell beyond.
So comparing vectors within cells, guests included, finds every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.storage import stored

_SLACK = 1e-9  # wider than any rounding of a dot product of unit vectors


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of length 1 such that unit ``rows`` point towards the nearest one.
    They start at the first rows; a cell that loses all its rows keeps its place."""
    centres = rows[:cells].copy()
    for _ in range(rounds):
        cell = np.concatenate([(rows[i : i + 1024] @ centres.T).argmax(axis=1) for i in range(0, len(rows), 1024)])
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, rows)
        length = np.sqrt(np.einsum("ij,ij->i", sums, sums))
        centres[length > 0] = sums[length > 0] / length[length > 0, None]
    return np.unique(centres, axis=0)


def cells_of(rows: np.ndarray, centres: np.ndarray, reach: float) -> list[np.ndarray]:
    """Each unit row's own cell, then those whose border is within ``reach``."""
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
    out = []
    for at in range(0, len(rows), 512):
        towards = rows[at : at + 512] @ centres.T
        own = towards.argmax(axis=1)
        border = (towards[np.arange(len(own)), own][:, None] - towards) / apart[own]
        border[np.arange(len(own)), own] = np.inf
        out += [np.r_[o, np.flatnonzero(near)].astype(np.int32) for o, near in zip(own, border <= reach + _SLACK)]
    return out


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links(cell: pd.DataFrame, least: float, block: int = 512) -> pd.DataFrame:
    """Links among the rows of one bucket: ``node, root, links``, one row for each
    row that has any. ``root`` is the first row that links lead to here, and
    ``links`` counts copies of the vectors linked directly."""
    raw = np.stack([np.asarray(v, dtype=np.float64) for v in cell["vector"]])
    rows, copies, tile = unit_rows(cell["vector"]), cell["copies"].to_numpy(), cell["tile"].to_numpy()
    here, homes = int(cell["cell"].iloc[0]), np.array([c[0] for c in cell["cells"]])
    own = homes == here
    # A guest from an earlier cell also meets those rows at home that visit there.
    earlier = [h for h in np.unique(homes) if h < here]
    visits = np.array([np.isin(earlier, c[1:]) for c in cell["cells"]], dtype=bool).reshape(len(cell), len(earlier))
    from_ = np.searchsorted(earlier, homes).clip(max=max(len(earlier) - 1, 0))
    root, links = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
    for at in range(0, len(rows), block):
        part = slice(at, min(at + block, len(rows)))
        cosine = rows[part] @ rows[at:].T
        near = np.triu(cosine >= least - _SLACK, 1)
        near &= own[part, None] | own[None, at:]
        if cell["low"].iloc[0] < cell["high"].iloc[0]:  # pairs within a tile have their own bucket
            near &= tile[part, None] != tile[None, at:]
        a, b = np.nonzero(near & (cosine < least + _SLACK))
        exact = [float(x @ y) / math.sqrt(float(x @ x) * float(y @ y)) >= least for x, y in zip(raw[at + a], raw[at + b])]
        near[a, b] = exact
        if earlier:
            guest = (homes < here)[None, at:] & visits[part][:, from_[at:]]
            host = (homes < here)[part, None] & visits[at:][:, from_[part]].T
            near &= ~(guest | host)
        links[part] += near @ copies[at:]
        links[at:] += copies[part] @ near
        for i in np.flatnonzero(near.any(axis=1)):
            joined = np.unique(root[np.r_[at + i, at + np.flatnonzero(near[i])]])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    held = np.flatnonzero(links)
    node = cell["node"].to_numpy()
    return pd.DataFrame({"node": node[held], "root": node[root[held]], "links": links[held]})


def near_duplicates(vectors: DataFrame, least: float = 0.98, cell_size: int = 4000, most_cells: int = 8192, tile: int = 8192) -> DataFrame:
    """Link the rows of ``vectors(vec_id, embedding, label)`` that have the same
    label and a cosine of ``least`` or more: ``vec_id, n_links, component_id,
    kept``, one row per row.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` is true for the row with that
    id. Vectors link with nothing if they or their label are null, if they are
    empty or zero, or if they hold nulls or values that aren't finite; vectors of
    different lengths don't link. Rows without a vec_id take part; a component of
    such rows alone has a null id and keeps them. Repeated rows are linked like
    any two; an empty table gives no rows; other columns are ignored.

    Equal vectors are compared once. There is a cell for each ``cell_size`` of
    the distinct ones, but no more than ``most_cells``; centres come from a sample
    of at most 32 vectors a cell, which decides how fast links are found, not which.
    A cell with more than ``tile`` vectors of one label is compared tile by tile.
    """
    spark = vectors.sparkSession
    usable = F.when(F.col("label").isNotNull() & _usable(F.col("embedding")), F.col("embedding"))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", usable.alias("vector"))
    distinct = rows.where(F.col("vector").isNotNull()).groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    distinct = stored(distinct.select("*", F.size("vector").alias("width"), F.monotonically_increasing_id().alias("node")), "vectors-distinct")
    reach = math.sqrt(2 - 2 * least) / 2
    centres = _centres(distinct, cell_size, most_cells)
    shared = spark.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = pd.Series([np.zeros(1, np.int32)] * len(batch), index=batch.index, dtype=object)
            fitting = batch.map(len) == shared.value.shape[1]  # others share one cell
            if fitting.any():
                found[fitting] = pd.Series(cells_of(unit_rows(batch[fitting]), shared.value, reach), index=batch.index[fitting])
            yield found

    placed = stored(distinct.withColumn("cells", F.pandas_udf(assign, "array<int>")("vector")), "vectors-placed")
    key = ["label", "width", "cell"]
    met = placed.withColumn("cell", F.explode("cells"))
    tiles = met.groupBy(*key).count().where(F.col("count") > tile).select(*key, F.ceil(F.col("count") / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = (
        met.join(tiles, key, "left").fillna(1, ["tiles"])
        .select("*", own.alias("tile"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select(*key, F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "node", "copies", "cells", "vector")
    )
    found = dealt.groupBy(*key, "low", "high").applyInPandas(lambda cell: _links(cell, least), "node long, root long, links long")
    found = stored(found, "vectors-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = distinct.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(first, "root").select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    known = rows.join(groups, ["label", "vector"], "left").withColumn("component_id", F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")))
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())
    return known.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", kept.alias("kept"))


def _centres(distinct: DataFrame, cell_size: int, most_cells: int) -> np.ndarray:
    """Centres for the vectors of the most frequent length."""
    widths = distinct.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return np.ones((1, 1))
    cells = min(most_cells, widths["count"] // cell_size + 1)
    sample = distinct.where(F.col("width") == widths.width).select("vector").orderBy(F.xxhash64("vector"), "node").limit(32 * cells)
    return spherical_kmeans(unit_rows(sample.toPandas()["vector"]), cells)
