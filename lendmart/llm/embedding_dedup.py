"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are projected on many random directions. Two vectors collide on a
direction when one falls into a window around the other; the width and the
count of collisions that a pair must reach are set so that practically all pairs
at the similarity threshold reach it, and every pair that does is
verified in double precision.

A single window holds a constant share of all vectors. So that work doesn't
grow with the square of their number, windows are only compared within
cells, formed by the signs of a few further projections; several tables of cells
make up for pairs that one table separates. Cells are cut into blocks of
bounded size, and what leaves a block is a count per vector and its links to
the smallest vector it is connected to there, never a list of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.identity import connected_components
from lendmart.operators.skew import join_one_per_key
from lendmart.sources import storage

THRESHOLD = 0.95
RECALL = 0.9995
DIRECTIONS = 16
BLOCK_ROWS = 2048
SEED = 11
_QUERIES = 256
_PAIRS = 1 << 16


def calibrate(threshold: float, directions: int, recall: float) -> tuple[float, int]:
    """Half the window's width, and how many collisions a pair at the threshold reaches with the given recall."""
    distance = math.sqrt(2 - 2 * threshold)
    hit = math.erf(2 / math.sqrt(2))  # a difference within two standard deviations
    reached, needed = 0.0, directions + 1
    while reached < recall and needed > 0:
        needed -= 1
        reached += math.comb(directions, needed) * hit**needed * (1 - hit) ** (directions - needed)
    return 2 * distance, needed


def cell_tables(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Signs per cell, so that cells stay about a block in size, and tables needed for the recall."""
    signs = max(0, math.ceil(math.log2(max(1, rows) / BLOCK_ROWS)))
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, 1 if together == 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    found = np.asarray(flat.flatten(), dtype=np.float64).reshape(len(flat), -1)
    found = found / np.abs(found).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _cells(signs: int, tables: int):
    """Add each vector's cell in every table."""

    def run(batches):
        for batch in batches:
            # Vectors of different length are never compared; each length has directions of its own.
            lengths = np.array([len(v) for v in batch.column(1)])
            cells = np.zeros((len(lengths), tables), np.int64)
            for length in np.unique(lengths):
                of_length = np.flatnonzero(lengths == length)
                planes = np.random.default_rng([SEED, int(length)]).standard_normal((int(length), tables * signs))
                above = (_unit(batch.column(1).take(pa.array(of_length))) @ planes > 0).reshape(len(of_length), tables, signs)
                cells[of_length] = above @ (1 << np.arange(signs))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int64()))], ["id", "vector", "copies", "cells"])

    return run


def _count_links(threshold: float, recall: float):
    """Links within one pair of blocks: how many per vector, and to which smallest vector it is connected."""
    width, needed = calibrate(threshold, DIRECTIONS, recall)

    def run(table: pa.Table) -> pa.Table:
        at, block, left, right = (table[c][0].as_py() for c in ("table", "block", "left", "right"))
        del block
        unit = _unit(table["vector"])
        directions = np.random.default_rng([SEED, 0, unit.shape[1]]).standard_normal((unit.shape[1], DIRECTIONS))
        projected = (unit @ directions).astype(np.float32)
        ids, copies, own = (table[c].to_numpy() for c in ("id", "copies", "block"))
        cells = np.asarray(table["cells"].combine_chunks().flatten()).reshape(len(ids), -1)
        queries, others = np.flatnonzero(own == left), np.flatnonzero(own == right)
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        found = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(queries), _QUERIES):
            ask = queries[start : start + _QUERIES]
            hits = np.zeros((len(ask), len(others)), np.uint8)
            for d in range(DIRECTIONS):
                hits += np.abs(projected[ask, d][:, None] - projected[others, d]) <= width
            a, b = np.nonzero(hits >= needed)
            a, b = ask[a], others[b]
            if left == right:
                a, b = a[a < b], b[a < b]
            for i in range(0, len(a), _PAIRS):
                x, y = a[i : i + _PAIRS], b[i : i + _PAIRS]
                linked = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
                x, y = x[linked], y[linked]
                first = ~(cells[x, :at] == cells[y, :at]).any(axis=1)  # counted in the first table where they meet
                np.add.at(links, x[first], copies[y[first]])
                np.add.at(links, y[first], copies[x[first]])
                found.append(np.stack((x[first], y[first])))
        a, b = np.concatenate(found, axis=1)
        rank = np.argsort(np.argsort(ids))
        roots, before = rank.copy(), None
        while before is None or (roots != before).any():
            before = roots.copy()
            np.minimum.at(roots, a, before[b])
            np.minimum.at(roots, b, before[a])
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "root": np.sort(ids)[roots[some]]})

    return run


def embedding_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold``, and the groups they form.

    Returns one row per row of ``vectors``: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether that is the
    row itself). Vectors that are NULL, empty, zero or hold NULL or non-finite components,
    and rows without an id, link with nothing; nor do vectors of different length. Equal vectors are
    compared once and counted as often as they occur. Ids are whole numbers; other columns are ignored.
    """
    parts = F.col("vector")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.coalesce(finite & F.exists(parts, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.withColumn("usable", usable)
    used = rows.where("usable").select("id", "vector")
    distinct = storage.checkpointed(used.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    signs, tables = cell_tables(distinct.count(), threshold, recall)
    placed = storage.checkpointed(
        distinct.select("id", "vector", "copies").mapInArrow(_cells(signs, tables), "id long, vector array<double>, copies long, cells array<long>")
    )
    spread = placed.select("*", F.posexplode("cells").alias("table", "cell")).withColumn(
        "place", F.xxhash64(F.size("vector"), "table", "cell")
    )
    blocks = spread.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = join_one_per_key(spread, blocks, "place").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "vector", "copies", "cells", "table", "place", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    )
    found = storage.checkpointed(
        paired.groupBy("place", "left", "right").applyInArrow(_count_links(threshold, recall), "id long, links long, root long")
    )
    components = connected_components(found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = (
        distinct.join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    linked = join_one_per_key(used, grouped, "vector").select("id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
