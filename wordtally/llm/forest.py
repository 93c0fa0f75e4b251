"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree halves the space again and again: at each node vectors are
projected onto a random direction and split at the median. A query walks all
trees at once through one priority queue, which always opens the most
promising unopened half of any tree. The stored vectors in the leaves that it
reaches are then compared with the query exactly.

Trees are grown from a bounded sample, and every vector is filed under its
leaf in each. How many leaves a query opens is measured on that sample: as many
as it takes to find ``recall`` of the sample's true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TREES = 3
SAMPLE_ROWS = 20_000
"""Most vectors that the trees are grown from; the driver holds them."""
SAMPLE_VALUES = 4_000_000
"""Most components in that sample, so that it has fewer rows if vectors are long."""
LEAF_ROWS = 64
"""Sampled vectors that a leaf holds at least."""
PROBES = 200
"""Sampled vectors whose true neighbours tell how many leaves to open."""
BLOCK_ROWS = 20_000
"""Stored vectors, or queries, of one leaf that a task holds at a time."""

SOUND = """vector IS NOT NULL AND exists(vector, v -> v <> 0)
    AND forall(vector, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('inf'))"""


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of one matrix of doubles; shorter ones are filled with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Forest:
    """Complete binary trees, each node with a direction and the value that parts its halves."""

    def __init__(self, sample: np.ndarray, trees: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.depth = max(0, int(np.log2(max(1, len(sample) / LEAF_ROWS))))
        self.inner = 2**self.depth - 1
        self.directions = np.zeros((trees, self.inner, sample.shape[1]))
        self.middles = np.zeros((trees, self.inner))
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(self.inner):
                here = members.pop(node)
                # Of several random directions the one along which the vectors spread most.
                choices = rng.normal(size=(32, sample.shape[1]))
                choices /= np.linalg.norm(choices, axis=1)[:, None]
                spread = sample[here] @ choices.T
                best = spread.var(axis=0).argmax() if len(here) else 0
                middle = np.median(spread[:, best]) if len(here) else 0.0
                self.directions[tree, node], self.middles[tree, node] = choices[best], middle
                above = spread[:, best] > middle
                members[2 * node + 1], members[2 * node + 2] = here[~above], here[above]
        self.sizes = np.bincount(self.leaves(sample).ravel(), minlength=trees * (self.inner + 1))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree, numbered through all trees."""
        found = np.zeros((len(vectors), len(self.directions)), np.int32)
        for tree, (directions, middles) in enumerate(zip(self.directions, self.middles, strict=True)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, directions[node]) > middles[node])
            found[:, tree] = tree * (self.inner + 1) + node - self.inner
        return found

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Leaves of all trees, from the most to the least promising.

        A half that a query is not in costs the square of its distance to
        the border, on top of what the halves around it cost.
        """
        margins = (self.directions @ query - self.middles).tolist()
        queue = [(0.0, tree, 0) for tree in range(len(margins))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < self.inner:
                margin = margins[tree][node]
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, 4 * node + 3 - near))
                node = near
            yield tree * (self.inner + 1) + node - self.inner

    def open_leaves(self, query: np.ndarray, count: int, k: int) -> list[int]:
        """The ``count`` most promising leaves, and more while they may hold fewer than ``k`` other vectors."""
        found, vectors = [], 0
        for leaf in self.nearest_leaves(query):
            if len(found) >= count and vectors > k * len(self.directions):
                break
            found.append(leaf)
            vectors += self.sizes[leaf] - (self.sizes[leaf] > 0)
        return found


def leaves_to_open(forest: Forest, sample: np.ndarray, k: int, recall: float) -> int:
    """Leaves that queries must open to find ``recall`` of their ``k`` nearest sampled vectors."""
    filed = forest.leaves(sample)
    needed = []
    for row in range(0, len(sample), max(1, len(sample) // PROBES)):
        away = ((sample - sample[row]) ** 2).sum(axis=1)
        away[row] = np.inf
        nearest = np.argsort(away, kind="stable")[: min(k, len(sample) - 1)]
        turn = np.zeros(len(forest.directions) * (forest.inner + 1), np.int64)
        turn[list(forest.nearest_leaves(sample[row]))] = np.arange(1, len(turn) + 1)
        needed.append(turn[filed[nearest]].min(axis=1))
    needed = np.sort(np.concatenate(needed))
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1


def nearest_in_leaf(stored: pa.Table, queries: pa.Table, k: int, width: int) -> pa.Table:
    """Up to ``k`` nearest stored vectors of each query, with their exact distances."""
    ids, own = stored["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    x, q = _matrix(stored["vector"], width), _matrix(queries["query"], width)
    lengths = (x**2).sum(axis=1)
    repeated = len(np.unique(ids)) < len(ids)
    rows = []
    for i, query in enumerate(q):
        # The quick formula finds all that can be among the nearest, and rounding can't lose one.
        size = query @ query
        rough = lengths - 2 * (x @ query) + size
        rough[ids == own[i]] = np.inf
        last = np.partition(rough, k - 1)[k - 1] if len(rough) > k and not repeated else np.inf
        near = np.flatnonzero((rough <= last + 1e-9 * (size + lengths)) & (rough < np.inf))
        away = np.sqrt(((x[near] - query) ** 2).sum(axis=1))
        order = np.lexsort((ids[near], away))
        best = order[np.sort(np.unique(ids[near][order], return_index=True)[1])[:k]]
        rows.append((np.full(len(best), own[i]), ids[near[best]], away[best]))
    columns = (np.concatenate(c) for c in zip(*rows, strict=True))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95, trees: int = TREES, seed: int = 0
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the ``k`` nearest vectors of each query, nearest first.

    Both tables have ``vec_id`` and ``vector``, an array of numbers. ``score``
    is the Euclidean distance in double precision, exact for every vector
    listed; ties go to the smaller ``vec_id``. A query never finds rows with
    its own id, and a repeated row is found once. With ``k`` other vectors or
    fewer all are returned. Vectors that are null or zero, or hold null,
    infinite or NaN components, take no part, nor do rows without an id. Of
    two lengths the shorter is filled with zeros. Other columns are ignored.

    Every vector is copied once for each tree, and a query goes to the leaves
    it opens. A leaf with many vectors or queries, such as one that holds many
    copies of a vector, is dealt over several tasks in blocks.
    """
    spark = vectors.sparkSession
    vectors, queries = (
        t.where("vec_id IS NOT NULL").where(SOUND).select("vec_id", "vector") for t in (vectors, queries)
    )
    result = "query_id bigint, vec_id bigint, score double"
    total, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked_width = queries.agg(F.max(F.size("vector"))).first()[0]
    if not total or not asked_width:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = max(width, asked_width)
    wanted = max(1, min(SAMPLE_ROWS, SAMPLE_VALUES // width))
    lot = F.pmod(F.xxhash64(F.lit(seed), "vec_id", "vector"), F.lit(1 << 40)) / (1 << 40)
    sampled = vectors.where(lot < wanted / total) if total > wanted else vectors
    sample = _matrix(sampled.select("vector").limit(2 * wanted).toArrow()["vector"], width)
    forest = Forest(sample, trees, seed)
    count = leaves_to_open(forest, sample, k, recall)
    shared = spark.sparkContext.broadcast(forest)

    @F.arrow_udf("array<int>")
    def filed_under(column: pa.Array) -> pa.Array:
        return pa.array(list(shared.value.leaves(_matrix(column, width))), pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def opened_by(column: pa.Array) -> pa.Array:
        return pa.array([shared.value.open_leaves(q, count, k) for q in _matrix(column, width)], pa.list_(pa.int32()))

    stored = vectors.withColumn("leaf", F.explode(filed_under("vector")))
    asked = queries.select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.explode(opened_by("vector")).alias("leaf")
    ).checkpoint()
    # One row for each leaf of the forest.
    sizes = (
        stored.groupBy("leaf")
        .agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        .join(asked.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("sets")), "leaf")
        .checkpoint()
    )
    stored = (
        stored.join(F.broadcast(sizes), "leaf")
        .withColumn("block", F.pmod(F.xxhash64("vec_id", F.spark_partition_id()), "blocks"))
        .withColumn("set", F.explode(F.sequence(F.lit(0), F.col("sets") - 1)))
    )
    asked = (
        asked.join(F.broadcast(sizes), "leaf")
        .withColumn("set", F.pmod(F.xxhash64("query_id", F.spark_partition_id()), "sets"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            none = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            return pa.table({name: pa.array([], kind) for name, kind in none.items()})
        return nearest_in_leaf(left, right, k, width)

    keys = ("leaf", "block", "set")
    found = (
        stored.select(*keys, "vec_id", "vector")
        .groupBy(*keys)
        .cogroup(asked.select(*keys, "query_id", "query").groupBy(*keys))
        .applyInArrow(compare, result)
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
