"""Approximate nearest neighbours by largest inner product.

Vectors are projected to a few dimensions with Gaussian (stable) weights and
indexed there by kd-trees, one per block of the table.  A query visits leaves by
growing projected distance and verifies their vectors exactly; it stops when, by
the chi-square law that projected distances follow, a closer vector would by now
have been met with the chosen probability.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PROJECTED = 6
LEAF = 64
BLOCK_ROWS = 16_384
QUERY_ROWS = 65_536
LEAVES_AT_ONCE = 16
NO_ID = np.iinfo(np.int64).max


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function of the chi-square law with ``PROJECTED`` (even) degrees of freedom."""
    half = np.minimum(np.maximum(x, 0), 1e4) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(PROJECTED // 2))


class ProjectedTree:
    """A kd-tree over projected vectors, split at medians into leaves of equal size or one less."""

    def __init__(self, vectors: np.ndarray):
        # With one more coordinate all vectors get the same length, and the
        # largest inner product becomes the smallest distance.
        squares = (vectors**2).sum(axis=1)
        self.square = float(squares.max())
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.square - squares, 0))])
        self.weights = np.random.default_rng(0).standard_normal((lifted.shape[1], PROJECTED))
        points = lifted @ self.weights
        leaves = [np.arange(len(vectors))]
        while len(leaves[0]) > LEAF:
            halves = []
            for rows in leaves:
                axis = int(np.argmax(np.ptp(points[rows], axis=0)))
                order = np.argpartition(points[rows, axis], len(rows) // 2)
                halves += [rows[order[len(rows) // 2 :]], rows[order[: len(rows) // 2]]]
            leaves = halves
        self.leaves = leaves
        self.low = np.array([points[rows].min(axis=0) for rows in leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in leaves])

    def leaf_distances(self, queries: np.ndarray) -> np.ndarray:
        """Squared projected distance from each query, scaled to the common length, to each leaf's box."""
        scaled = queries * np.sqrt(self.square / (queries**2).sum(axis=1))[:, None]
        points = scaled @ self.weights[:-1]
        total = np.zeros((len(queries), len(self.leaves)))
        for axis in range(PROJECTED):
            x = points[:, axis][:, None]
            total += np.maximum(np.maximum(self.low[:, axis] - x, x - self.high[:, axis]), 0) ** 2
        return total


class EqualVectors:
    """The distinct vectors of a table and the ids that share each, smallest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        _, first, group = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        order = np.lexsort((ids, group.ravel()))
        self.ids = ids[order]
        self.vectors = vectors[first]
        self.sizes = np.bincount(group.ravel(), minlength=len(first))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.copies = int(np.unique(ids, return_counts=True)[1].max())
        self.smallest = self.ids[self.starts]
        others = np.where(self.ids == np.repeat(self.smallest, self.sizes), NO_ID, self.ids)
        self.second = np.minimum.reduceat(others, self.starts)

    def smallest_but(self, own: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The smallest id of each vector other than ``own``, NO_ID if there is none."""
        return np.where(self.smallest[rows] == own, self.second[rows], self.smallest[rows])


def search(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, certainty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, inner product) of the neighbours of each query, its own id left out.

    There are ``k`` or a few more for each query if the table has as many; of
    equally near ones those with the smallest ids are among them.
    """
    table = EqualVectors(ids, vectors)
    vectors = table.vectors
    tree = ProjectedTree(vectors)
    bounds = tree.leaf_distances(queries)
    order = np.argsort(bounds, axis=1, kind="stable")
    lengths = np.sqrt((queries**2).sum(axis=1) * tree.square)
    best = np.full((len(queries), k), -np.inf)
    rows = np.zeros((len(queries), k), np.int64)
    active = np.arange(len(queries))
    for start in range(0, len(tree.leaves), LEAVES_AT_ONCE):
        visited = order[active, start : start + LEAVES_AT_ONCE]
        width = visited.shape[1]
        score = np.full((len(active), k + width * LEAF), -np.inf)
        found = np.zeros(score.shape, np.int64)
        score[:, :k], found[:, :k] = best[active], rows[active]
        which, slot = np.divmod(np.argsort(visited, axis=None, kind="stable"), width)
        cuts = np.searchsorted(visited[which, slot], np.arange(len(tree.leaves) + 1))
        for leaf, members in enumerate(tree.leaves):
            who, at = which[cuts[leaf] : cuts[leaf + 1]], slot[cuts[leaf] : cuts[leaf + 1]]
            if len(who):
                products = queries[active[who]] @ vectors[members].T
                products[table.smallest_but(query_ids[active[who]][:, None], members) == NO_ID] = -np.inf
                columns = k + at[:, None] * LEAF + np.arange(len(members))
                score[who[:, None], columns], found[who[:, None], columns] = products, members
        top = np.argpartition(-score, k - 1, axis=1)[:, :k]
        kth = np.take_along_axis(score, top, axis=1).min(axis=1)
        tied = np.flatnonzero(np.isfinite(kth) & ((score >= kth[:, None]).sum(axis=1) > k))
        if len(tied):
            names = table.smallest_but(query_ids[active[tied]][:, None], found[tied])
            top[tied] = np.lexsort((names, -score[tied]), axis=1)[:, :k]
        best[active] = np.take_along_axis(score, top, axis=1)
        rows[active] = np.take_along_axis(found, top, axis=1)
        following = start + LEAVES_AT_ONCE
        if following >= len(tree.leaves):
            break
        reach = bounds[active, order[active, following]]
        # Squared distance of the k-th best, with all vectors scaled to the common length.
        kth = 2 * tree.square * (1 - best[active].min(axis=1) / lengths[active])
        done = np.isfinite(kth) & (chi_square(reach / np.maximum(kth, 1e-12)) >= certainty)
        active = active[~done]
        if not len(active):
            break
    known = np.isfinite(best)
    for place in range(k):  # summed in one order, so that equal vectors score the same in every block
        best[:, place] = np.where(known[:, place], (queries * vectors[rows[:, place]]).sum(axis=1), -np.inf)
    order = np.argsort(-best, axis=1, kind="stable")
    best, rows = np.take_along_axis(best, order, axis=1), np.take_along_axis(rows, order, axis=1)
    sizes = np.where(np.isfinite(best), table.sizes[rows], 0)
    nearer = np.cumsum(sizes, axis=1) - sizes
    equal = np.zeros(best.shape, bool)
    equal[:, 1:] = best[:, 1:] == best[:, :-1]
    nearer = np.maximum.accumulate(np.where(equal, 0, nearer), axis=1)
    taken = np.clip(k + table.copies - nearer, 0, sizes).ravel()
    query = np.repeat(np.arange(len(queries)), taken.reshape(best.shape).sum(axis=1))
    step = np.arange(len(query)) - np.repeat(np.cumsum(taken) - taken, taken)
    neighbour = table.ids[np.repeat(table.starts[rows].ravel(), taken) + step]
    other = neighbour != query_ids[query]
    return query[other], neighbour[other], np.repeat(best.ravel(), taken)[other]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that can take part, with ``width``, the number of components."""
    x = F.col("embedding").cast("array<double>")
    proper = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(x, lambda v: v != 0)
    return vectors.where(F.col("vec_id").isNotNull() & proper).select(
        F.col("vec_id").cast("long"), x.alias("embedding"), F.size("embedding").alias("width")
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, certainty: float = 0.95) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, nearest first.

    Both tables have vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score, ties to the smaller vec_id; a query has fewer rows when
    there are fewer candidates.  Rows with the query's own id are no candidates.
    Vectors that are null, zero or hold null or non-finite components take no
    part, and only vectors with as many components are compared.  ``certainty``
    is the probability of having met a closer vector before a search stops.

    Vectors and queries are dealt into blocks of bounded size by a hash, and
    each pair of blocks is searched as one group.
    """
    base, asked = usable(vectors), usable(queries)
    blocks = max(1, math.ceil(base.count() / BLOCK_ROWS))
    query_blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return df.withColumn(own, place).withColumn(other, every).repartition(blocks * query_blocks, "block", "query_block", "width")

    def matrix(table: pa.Table, width: int) -> np.ndarray:
        return table.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, width)

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
        width = left.column("width")[0].as_py()
        ids, query_ids = (t.column("vec_id").to_numpy() for t in (left, right))
        query, neighbour, score = search(ids, matrix(left, width), query_ids, matrix(right, width), k, certainty)
        return pa.table([query_ids[query], neighbour, score], names=names)

    keys = ["block", "query_block", "width"]
    found = (
        dealt(base, "block", blocks, "query_block", query_blocks)
        .groupBy(*keys)
        .cogroup(dealt(asked, "query_block", query_blocks, "block", blocks).groupBy(*keys))
        .applyInArrow(match, "query_id long, vec_id long, score double")
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
