"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree splits space by planes between two random points of a bounded sample.  A query
walks all trees with one priority queue, which yields the leaf nearest to a boundary next,
until the leaves seen hold ``SEARCH_SHARE`` times the sample, rows in several trees
counted each time.  Every vector is filed under a
leaf of each tree; those in a query's leaves are ranked by their exact distance.

Queries pass over the vectors in blocks of bounded size, each written before the next is
read, so neither side is held whole, not even by the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidforge.plans.workspace import materialize, work_dir

N_TREES = 20
SAMPLE_ROWS = 8_000
LEAF_ROWS = 16
SEARCH_SHARE = 0.8
#: Leaves with at least this many rows are read, counted likewise, so that small tables are searched well too.
LEAST_ROWS = 5_000
QUERY_BLOCK = 2_000
RESULT = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class Tree:
    """Node i sends x to child ``x @ planes[i] > offsets[i]``; a child below 0 is leaf ``-child - 1``."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaf_rows: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), np.int64)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            at[inner] = self.children[node, (np.einsum("ij,ij->i", x[inner], self.planes[node]) > self.offsets[node]).astype(int)]
        return -at - 1


def grow_tree(sample: np.ndarray, seed: int) -> Tree:
    """Split the sample until a part has at most ``LEAF_ROWS`` rows or cannot be split."""
    rng = np.random.default_rng(seed)
    planes, offsets, children, leaf_rows = [np.zeros(sample.shape[1])], [0.0], [[-1, -1]], []
    todo = [(np.arange(len(sample)), 0, 0)]  # rows, parent, side
    while todo:
        rows, parent, side = todo.pop()
        right = np.zeros(len(rows), bool)
        if len(rows) > LEAF_ROWS:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            plane = b - a
            along = sample[rows] @ plane
            offset = float(np.median(along))
            right = along > offset
        if right.any():
            node = len(planes)
            planes.append(plane)
            offsets.append(offset)
            children.append([-1, -1])
            todo += [(rows[~right], node, 0), (rows[right], node, 1)]
        else:
            node = -len(leaf_rows) - 1
            leaf_rows.append(len(rows))
        children[parent][side] = node
        if parent == side == 0 and len(planes) <= 2:
            children[0][1] = node
    return Tree(np.array(planes), np.array(offsets), np.array(children), np.array(leaf_rows))


def search_forest(forest: list[Tree], query: np.ndarray, share: float) -> np.ndarray:
    """For each tree, a row with True for the leaves to read."""
    wanted = np.zeros((len(forest), max(len(t.leaf_rows) for t in forest)), bool)
    queue = [(0.0, i, 0) for i in range(len(forest))]
    left = max(LEAST_ROWS, share * forest[0].leaf_rows.sum())
    margins = [t.planes @ query - t.offsets for t in forest]
    sizes = [np.maximum(np.linalg.norm(t.planes, axis=1), 1e-12) for t in forest]
    while queue and left > 0:
        far, i, node = heapq.heappop(queue)
        tree = forest[i]
        while node >= 0:
            side = int(margins[i][node] > 0)
            other = tree.children[node, 1 - side]
            if node:  # node 0 only leads to the root
                heapq.heappush(queue, (max(far, abs(margins[i][node]) / sizes[i][node]), i, int(other)))
            node = int(tree.children[node, side])
        if not wanted[i, -node - 1]:
            wanted[i, -node - 1] = True
            left -= tree.leaf_rows[-node - 1]
    return wanted


def nearest(vectors: DataFrame, queries: Column, k: int = 10, search_share: float = SEARCH_SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each row that the condition ``queries`` selects.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller vec_id, and a
    row is never its own neighbour.  With ``k`` candidates or fewer, all are returned.

    Rows whose vec_id or embedding is null, whose embedding is zero, holds a null or non-finite
    number or has another length than most, take no part.  Rows that share a vec_id count once,
    with the smallest embedding.  An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    clean = vectors.where(F.col("vec_id").isNotNull() & sound).groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding"))
    folder = work_dir(spark, "nearest")
    clean = materialize(clean, f"{folder}/vectors")
    sizes = clean.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], RESULT)
    clean = clean.where(F.size("embedding") == sizes["n"])
    sample = np.array([r[0] for r in clean.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(SAMPLE_ROWS).collect()])
    forest = [grow_tree(sample, i) for i in range(N_TREES)]
    dims = sample.shape[1]

    def rows_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, dims)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = np.stack([t.leaves(rows_of(batch)[1]) for t in forest], axis=1).astype(np.int16)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([r.tobytes() for r in leaves], pa.binary())], ["vec_id", "embedding", "leaves"])

    index = materialize(clean.mapInArrow(file, "vec_id long, embedding array<double>, leaves binary"), f"{folder}/index")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [np.packbits(search_forest(forest, p, search_share)).tobytes() for p in rows_of(batch)[1]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.binary())], ["vec_id", "embedding", "wanted"])

    asked = materialize(clean.where(queries).mapInArrow(search, "vec_id long, embedding array<double>, wanted binary"), f"{folder}/queries")
    shape = (-1, len(forest), max(len(t.leaf_rows) for t in forest))
    n_blocks = -(-asked.count() // QUERY_BLOCK)
    if not n_blocks:
        return spark.createDataFrame([], RESULT)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    for i in range(n_blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == i).toArrow()
        ids = block["vec_id"].to_numpy()
        points = block["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
        packed = np.frombuffer(b"".join(block["wanted"].to_pylist()), np.uint8).reshape(len(ids), -(-shape[1] * shape[2] // 8))

        def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = np.unpackbits(packed, axis=1, count=shape[1] * shape[2]).astype(bool).reshape(shape)
            best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in ids]
            for batch in batches:
                own, x = rows_of(batch)
                leaves = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int16).reshape(len(own), -1)
                squares = (x**2).sum(axis=1)
                for a in range(0, len(ids), 256):
                    part = slice(a, a + 256)
                    seen = np.zeros((len(ids[part]), len(own)), bool)
                    for t in range(len(forest)):
                        seen |= wanted[part, t][:, leaves[:, t]]
                    seen &= ids[part, None] != own[None]
                    rough = np.where(seen, squares - 2 * points[part] @ x.T, np.inf)
                    bound = np.partition(rough, min(k, len(own)) - 1, axis=1)[:, min(k, len(own)) - 1]
                    for j, limit in enumerate(bound):
                        near = np.flatnonzero(seen[j] & (rough[j] <= limit + 1e-9 * (1 + abs(limit))))
                        score = np.concatenate([best[a + j][0], np.sqrt(((x[near] - points[a + j]) ** 2).sum(axis=1))])
                        names = np.concatenate([best[a + j][1], own[near]])
                        order = np.lexsort((names, score))[:k]
                        best[a + j] = score[order], names[order]
            counts = [len(b[0]) for b in best]
            score, names = (np.concatenate([*(b[i] for b in best), np.zeros(0, kind)]) for i, kind in ((0, float), (1, np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, counts)), pa.array(names), pa.array(score)], ["query_id", "vec_id", "score"])

        found = index.mapInArrow(rank, "query_id long, vec_id long, score double").withColumn("rank", place)
        found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/nearest/{i}")
    return spark.read.schema(RESULT).parquet(f"{folder}/nearest/*")
