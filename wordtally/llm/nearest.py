"""Exact top-k search by inner product over a pivot-distance index.

Adding one coordinate to every stored vector gives them all the same length,
and then the largest inner product is the smallest distance. Each stored
vector is kept under its nearest pivot, with its distance to it. For a query
at distance ``D`` from a pivot, the triangle inequality says that a vector at
distance ``r`` from that pivot is at least ``|D - r|`` away. So once a query
has ``k`` results, every ring of vectors whose bound is worse can be skipped
without loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PIVOTS = 32
BLOCK_ROWS = 20_000
"""Stored vectors, or queries, that one task holds at a time."""
RING_ROWS = 512

INDEX = "vec_id bigint, vector array<double>, pivot int, distance double"


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _matrix(rows: list, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled with zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def nearest_in_block(stored: pd.DataFrame, queries: pd.DataFrame, k: int, width: int, length2: float) -> pd.DataFrame:
    """Up to ``k`` best stored vectors for each query, among one block of one pivot's vectors.

    Rings of vectors sorted by distance to the pivot are visited outwards
    from the queries. A query skips the rings that can't hold a better score
    than its k-th so far.
    """
    stored = stored.sort_values(["distance", "vec_id"])
    ids, r = stored["vec_id"].to_numpy(), stored["distance"].to_numpy()
    x, q = _matrix(stored["vector"].tolist(), width), _matrix(queries["vector"].tolist(), width)
    own, at = queries["query_id"].to_numpy(), queries["at"].to_numpy()
    norm2 = (q**2).sum(1)
    # Scores are whole numbers, so results with half a point less can't be missed by rounding.
    floor = queries["floor"].to_numpy(float, copy=True)
    scores = np.full((len(q), k), -np.inf)
    found = np.full((len(q), k), np.iinfo(np.int64).max)
    starts = range(0, len(r), RING_ROWS)
    for start in sorted(starts, key=lambda s: abs(r[s] - np.median(at))):
        ring = slice(start, start + RING_ROWS)
        gap = np.maximum(0, np.maximum(r[ring][0] - at, at - r[ring][-1]) - 1e-6 * (1 + at))
        best_possible = (norm2 + length2 - gap**2) / 2 * (1 + 1e-9) + 0.5
        todo = np.flatnonzero(best_possible >= np.maximum(floor, scores[:, -1]))
        if not len(todo):
            continue
        product = q[todo] @ x[ring].T
        product[own[todo][:, None] == ids[ring]] = -np.inf
        every = np.concatenate([scores[todo], product], axis=1)
        names = np.concatenate([found[todo], np.broadcast_to(ids[ring], product.shape)], axis=1)
        order = np.lexsort((names, -every), axis=1)[:, :k]
        scores[todo] = np.take_along_axis(every, order, 1)
        found[todo] = np.take_along_axis(names, order, 1)
    row, col = np.nonzero(np.isfinite(scores))
    return pd.DataFrame({"query_id": own[row], "vec_id": found[row, col], "score": scores[row, col].astype(np.int64)})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query, exactly.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers
    held as doubles; a query never finds the row with its own id. Ties go to
    the smaller ``vec_id``. Null vectors and vectors with null, infinite or
    NaN components take no part; of two lengths, the shorter is filled with
    zeros. With fewer than ``k`` other rows all are returned.

    ``PIVOTS`` sampled rows serve as pivots, which only affects how much is
    skipped. A pivot with many vectors is split into blocks of about
    ``BLOCK_ROWS``, and so are the queries, so no task holds a whole group.
    """
    sound = "vector IS NOT NULL AND forall(vector, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('inf'))"
    vectors, queries = (t.where(sound).select("vec_id", "vector") for t in (vectors, queries))
    length2, width = (
        vectors.agg(
            F.max(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)), F.max(F.size("vector"))
        ).first()
    )
    width = max(width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample = vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(PIVOTS).collect()
    result = "query_id bigint, vec_id bigint, score bigint"
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    pivots = _matrix([r.vector for r in sample], width)

    def lifted(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(length2 - (x**2).sum(1), 0))])

    pivots = lifted(pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _distances(lifted(_matrix(batch["vector"].to_pylist(), width)), pivots)
            nearest = distances.argmin(1) if len(distances) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"],
                    batch["vector"],
                    pa.array(nearest.astype(np.int32)),
                    pa.array(distances[np.arange(len(nearest)), nearest]),
                ],
                ["vec_id", "vector", "pivot", "distance"],
            )

    @F.arrow_udf("array<double>")
    def to_pivots(column: pa.Array) -> pa.Array:
        q = _matrix(column.to_pylist(), width)
        return pa.array(list(_distances(np.column_stack([q, np.zeros(len(q))]), pivots)), pa.list_(pa.float64()))

    index = vectors.mapInArrow(place, INDEX).checkpoint()
    queries = queries.withColumn("away", to_pivots("vector")).checkpoint()
    cells = index.groupBy("pivot").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"),
        F.min("distance").alias("near"),
        F.max("distance").alias("far"),
    )
    sets = 1 + queries.count() // BLOCK_ROWS
    stored = (
        index.join(F.broadcast(cells.select("pivot", "blocks")), "pivot")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(sets - 1))))
    )
    asked = queries.select(
        F.col("vec_id").alias("query_id"),
        "vector",
        "away",
        F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(sets)).cast("int").alias("set"),
    )

    def search(wanted: DataFrame) -> DataFrame:
        def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            if left.empty or right.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
            return nearest_in_block(left, right, k, width, length2)

        keys = ("pivot", "block", "set")
        return stored.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInPandas(run, result)

    # First the block nearest to each query: its k-th score is a floor for all others.
    nearest = F.array_position("away", F.array_min("away")).cast("int") - 1
    home = (
        asked.withColumn("pivot", nearest)
        .join(F.broadcast(cells), "pivot")
        .withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks").cast("int"))
        .select("query_id", "vector", "pivot", "block", "set", F.get("away", "pivot").alias("at"))
        .withColumn("floor", F.lit(float("-inf")))
    )
    floors = (
        search(home).groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    )
    norm2 = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    gap = F.greatest(F.col("near") - F.col("at"), F.col("at") - F.col("far"), F.lit(0.0)) - 1e-6 * (1 + F.col("at"))
    reachable = (norm2 + length2 - F.pow(F.greatest(gap, F.lit(0.0)), 2)) / 2 * (1 + 1e-9) + 0.5
    wanted = (
        asked.join(floors, "query_id", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
        .select("*", F.posexplode("away").alias("pivot", "at"))
        .join(F.broadcast(cells), "pivot")
        .where(reachable >= F.col("floor"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("query_id", "vector", "pivot", "block", "set", "at", "floor")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        search(wanted)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
