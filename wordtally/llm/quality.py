"""Document quality learned from preferences between pairs of documents.

Under the Bradley-Terry model the chance that document i is preferred to j
is ``sigmoid(u_i - u_j)``, where the utility ``u`` is a weighted sum of the
document's features. Labelled documents give the preferences: every good one
over every bad one. The weights minimise the mean logistic loss of all these
pairs. A document passes if its utility is above a quantile of the training
documents' utilities: the share of bad ones among them.

Pairs are never listed. How strongly a document pulls at the weights depends
only on its utility and on how the utilities of the other kind are spread, so
each step reads the documents twice: for that spread, and for the sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.texts import byte_texts

PASS_SCORE = 0.7
"""The score at the cut: documents at or above it pass."""

CLASSES = 10


def _byte_classes() -> np.ndarray:
    """Class of each byte: lower, upper, digit, space, line end, stop, quote, other mark, non-ASCII."""
    table = np.full(256, 7, np.uint8)
    table[128:] = 8
    for group, members in enumerate(
        (range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r\x0b\f", b".,;:?", b"'\"()-", b"!")
    ):
        table[list(members)] = group if group < 7 else 9
    return table


BYTE_CLASSES = _byte_classes()
FEATURES = CLASSES * CLASSES + CLASSES + 5


def features(text: bytes) -> np.ndarray:
    """Shape of a whole text, whatever its language.

    How often one class of character follows another, how often each occurs,
    the length, the mean word length, and the share of words and lines that
    differ from all others. An empty text has all features 0 but the constant.
    """
    out = np.zeros(FEATURES)
    out[-1] = 1.0
    words = text.split()
    if not words:
        return out
    classes = BYTE_CLASSES[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(classes[:-1] * np.uint8(CLASSES) + classes[1:], minlength=CLASSES**2)
    out[: CLASSES**2] = np.sqrt(pairs / len(text))
    out[CLASSES**2 : -5] = np.sqrt(np.bincount(classes, minlength=CLASSES) / len(text))
    lines = text.split(b"\n")
    out[-5:-1] = (
        np.log1p(len(words)) / 10,
        min(2.0, len(text) / len(words) / 10),
        len(set(words)) / len(words),
        len(set(lines)) / len(lines),
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Utility weights, the utility at the cut, and the spread that scales scores."""

    weights: np.ndarray
    cut: float
    spread: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Scores from 0 to 1; ``PASS_SCORE`` at the cut."""
        utility = np.array([features(t) @ self.weights for t in texts])
        odds = np.log(PASS_SCORE / (1 - PASS_SCORE)) + (utility - self.cut) / self.spread
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


GRID = np.linspace(-30, 30, 1921)
"""Utilities, less their mean, at which their spread is kept; those beyond count as the ends."""

COARSE = GRID[::16]
"""Utilities at which the loss's curvature is taken. It sets the length of steps, not where they end."""


def _summed(table: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part(features, is good)`` over all rows of ``table``; a task sends one vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
            found = part(x, batch.column("quality").to_numpy(zero_copy_only=False) == 1)
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    tasks = 2 * table.sparkSession.sparkContext.defaultParallelism
    return sum(np.frombuffer(r.total) for r in table.coalesce(tasks).mapInArrow(run, "total binary").collect())


def _spread(utility: np.ndarray) -> np.ndarray:
    """How many utilities lie at each point of the grid; one between two points is shared by them."""
    place = (np.clip(utility, GRID[0], GRID[-1]) - GRID[0]) / (GRID[1] - GRID[0])
    left = np.minimum(place.astype(int), len(GRID) - 2)
    return np.bincount(left, left + 1 - place, len(GRID)) + np.bincount(left + 1, place - left, len(GRID))


def _nearest(utility: np.ndarray) -> np.ndarray:
    """Index of the nearest coarse point."""
    return np.rint((np.clip(utility, COARSE[0], COARSE[-1]) - COARSE[0]) / (COARSE[1] - COARSE[0])).astype(int)


def _miss(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Chance that the bad one is preferred, for each good and each bad utility."""
    return 1 / (1 + np.exp(np.clip(good[:, None] - bad[None, :], -30, 30)))


def fit_preferences(table: DataFrame, penalty: float) -> np.ndarray:
    """Weights that minimise the mean logistic loss over all pairs of a good and a bad row.

    ``table`` has features ``x`` and ``quality``, with rows of both kinds.
    """
    n_good, n_bad, *sums = _summed(table, lambda x, good: np.array([good.sum(), (~good).sum(), *x.sum(axis=0)], float))
    mean = np.array(sums) / (n_good + n_bad)
    weights, miss, n = np.zeros(FEATURES), _miss(GRID, GRID), len(COARSE)
    coarse = _miss(COARSE, COARSE)
    bend = coarse * (1 - coarse)
    for _ in range(25):

        def spread(x: np.ndarray, good: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            utility = (x - mean) @ weights
            near = _nearest(utility)
            return np.concatenate(
                [_spread(utility[good]), _spread(utility[~good]), np.bincount(near[good], minlength=n), np.bincount(near[~good], minlength=n)]
            )

        goods, bads, near_goods, near_bads = np.split(_summed(table, spread), np.cumsum([len(GRID), len(GRID), n]))
        pull_good, pull_bad = miss @ bads / n_bad, goods @ miss / n_good
        bend_good, bend_bad = bend @ near_bads / n_bad, near_goods @ bend / n_good

        def sums(
            x: np.ndarray, good: np.ndarray, weights=weights, pulls=(pull_good, pull_bad), bends=(bend_good, bend_bad)
        ) -> np.ndarray:
            x = x - mean
            utility, out = x @ weights, []
            for kind, pull, curve, count in ((good, pulls[0], bends[0], n_good), (~good, pulls[1], bends[1], n_bad)):
                rows, near = x[kind], _nearest(utility[kind])
                at = np.zeros((n, FEATURES))
                np.add.at(at, near, rows)
                curved = (rows * curve[near][:, None]).T @ rows
                out += [np.interp(utility[kind], GRID, pull) @ rows / count, curved.ravel() / count, at.ravel() / count]
            return np.concatenate(out)

        sizes = [FEATURES, FEATURES**2, n * FEATURES]
        up, curve_good, at_good, down, curve_bad, at_bad = np.split(_summed(table, sums), np.cumsum(sizes * 2)[:-1])
        across = at_good.reshape(n, -1).T @ bend @ at_bad.reshape(n, -1)
        curve = (curve_good + curve_bad).reshape(FEATURES, -1) - across - across.T + penalty * np.eye(FEATURES)
        step = np.linalg.solve(curve, penalty * weights - up + down)
        weights = weights - step
        if np.abs(step).max() < 1e-3 * max(1.0, np.abs(weights).max()):
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame | None = None, penalty: float = 1e-4) -> QualityModel:
    """Learn from all rows of ``docs`` with a ``text`` and a ``quality`` (1 good, 0 bad).

    ``labels`` holds ``doc_id`` and ``quality`` if they are a table of their own. They
    are joined to the features, so that no text is shuffled.
    Rows with a null label are left out. Features are computed once and kept on
    the executors' disks while the model is fitted; only sums come to the driver.
    Without labels of both kinds nothing can be compared: then every document passes.
    """

    @F.arrow_udf("array<double>")
    def shape(texts: pa.Array) -> pa.Array:
        return pa.array([features(t) for t in byte_texts(texts)], pa.list_(pa.float64()))

    if labels is None:
        table = docs.where("quality IN (0, 1)").select(shape("text").alias("x"), "quality")
    else:
        table = docs.select("doc_id", shape("text").alias("x")).join(labels.where("quality IN (0, 1)"), "doc_id")
    table = table.select("x", F.col("quality").cast("int").alias("quality")).persist(StorageLevel.DISK_ONLY)
    try:
        kinds = {r.quality: r["count"] for r in table.groupBy("quality").count().collect()}
        if len(kinds) < 2:
            return QualityModel(np.zeros(FEATURES), -1.0, 1.0)
        weights = fit_preferences(table, penalty)

        @F.arrow_udf("double")
        def utility(x: pa.Array) -> pa.Array:
            return pa.array(x.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES) @ weights)

        # Equal utilities are told apart, so that those of many copies are sorted by several tasks.
        utilities = table.select(utility("x").alias("utility"), F.monotonically_increasing_id().alias("nth"))
        spread = utilities.agg(F.stddev_pop("utility")).first()[0]
        n_bad = kinds[0]
        ranked = utilities.orderBy("utility", "nth").rdd.zipWithIndex()
        around = ranked.filter(lambda r: n_bad - 1 <= r[1] <= n_bad).map(lambda r: r[0].utility).collect()
        return QualityModel(weights, float(np.mean(around)), spread / 4 or 1.0)
    finally:
        table.unpersist()


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` plus ``score``: 0 to 1, higher for better texts; null and empty texts are scored too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(byte_texts(texts)))

    return docs.withColumn("score", score("text"))


def is_held_out(doc_id) -> object:
    """Rows kept out of training: CRC-32 of the id, as text, leaves 2 when divided by 4."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
