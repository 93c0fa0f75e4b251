"""Quality weights against all pairs of a good and a bad document, listed one by one."""

from __future__ import annotations

import numpy as np

from wordtally.llm.quality import FEATURES, features, fit_quality


def test_weights_come_from_every_pair(spark):
    chosen = np.random.default_rng(5)
    # Texts and labels are made up for the test; the labels follow the texts only in part.
    marks = np.array(list("abcdefgh  ,.!XYZ19"))
    texts = ["".join(chosen.choice(marks[: 8 + i % 11], 60)) for i in range(90)]
    labels = [int(i % 11 + chosen.normal(0, 6) < 7) for i in range(90)]
    rows = [(i, text, label) for i, (text, label) in enumerate(zip(texts, labels))]
    model = fit_quality(spark.createDataFrame(rows, "doc_id long, text string, quality int"))

    x, good = np.array([features(t.encode()) for t in texts]), np.array(labels) == 1
    pairs = (x[good][:, None] - x[~good][None]).reshape(-1, FEATURES)
    miss = 1 / (1 + np.exp(pairs @ model.weights))
    slope = 1e-4 * model.weights - pairs.T @ miss / len(pairs)
    assert miss.mean() > 0.01 and np.abs(slope).max() < 2e-5
    utility = x @ model.weights
    assert (utility < model.cut).sum() == (~good).sum()
