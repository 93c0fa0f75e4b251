"""Approximate nearest neighbours against comparing all vectors."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from wordtally.llm import queries
from wordtally.llm.forest import nearest_neighbours

SCHEMA = "vec_id bigint, vector array<float>, label string"


def nearest(ids: np.ndarray, x: np.ndarray, own: int, k: int) -> list[tuple[int, float]]:
    away = np.sqrt(((x - x[ids == own][0]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, away)) if ids[i] != own][:k]
    return [(int(ids[i]), float(away[i])) for i in order]


def test_finds_nine_in_ten_of_stored_neighbours(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = defaultdict(dict)
    for r in queries.similar_vectors(spark, folder).collect():
        found[r.query_id][r.rank] = (r.vec_id, r.score)
    hits = total = 0
    for own in ids[ids % 100 == 0].tolist():
        want = dict(nearest(ids, x, own, 10))
        got = [found[own][rank] for rank in range(1, 11)]
        assert got == sorted(got, key=lambda r: (r[1], r[0]))
        for i, score in got:
            assert score == pytest.approx(np.sqrt(((x[ids == i][0] - x[ids == own][0]) ** 2).sum()), rel=1e-12)
        hits, total = hits + len(want.keys() & dict(got).keys()), total + len(want)
    assert hits >= 0.9 * total


def test_common_vectors_repeated_rows_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist(), "x") for i in range(300)]
    rows += [(i, [1.0] * 8, None) for i in range(1000, 1400)]
    rows += [(7000, [1.0] * 8, "again")] * 30
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 8, [1.0, None], [nan] * 8, [inf] * 8]
    unusable = [(9000 + i, v, "x") for i, v in enumerate(odd)] + [(None, [1.0] * 8, "x")]
    table = spark.createDataFrame(rows + unusable, SCHEMA)
    got = defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id IN (1000, 7000, 5, 9001, 9003)"), 4).collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    assert sorted(got[1000]) == [(rank, 1000 + rank, 0.0) for rank in range(1, 5)]
    assert sorted(got[7000]) == [(rank, 999 + rank, 0.0) for rank in range(1, 5)]
    assert len({i for _, i, _ in got[5]}) == 4
    assert set(got) == {1000, 7000, 5}


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0][: 1 + i % 2], "x") for i in range(1, 5)], SCHEMA)
    got = sorted(tuple(r) for r in nearest_neighbours(table, table.where("vec_id = 1")).collect())
    assert got == [(1, 1, 2, 2**0.5), (1, 2, 3, 2.0), (1, 3, 4, 10**0.5)]
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table, table.limit(0)).count() == 0
    one = table.where("vec_id = 3")
    assert nearest_neighbours(one, one).count() == 0
