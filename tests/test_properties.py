"""Laws of the counts: model agreement, invariance to layout, exact round trips."""

from __future__ import annotations

import collections
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from wordtally.operators.counting import merge_partials, partial_counts, word_counts

from .test_text import model_lines, model_tokens

pieces = st.sampled_from(["a", "b", "A", "é", "\t", '"', " ", "  ", "\n", "\r\n", "\r", "x,", "中"])
texts = st.lists(st.one_of(st.none(), st.lists(pieces, max_size=10).map("".join)), min_size=1, max_size=15)
slow = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def model_counts(values):
    return collections.Counter(
        w for v in values for line in model_lines(v) for w in model_tokens(line)
    )


@slow
@given(texts, st.integers(1, 4), st.integers(1, 5))
def test_counts_match_model_and_ignore_layout(spark, values, chunks, parts):
    rows = [(i % chunks, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "chunk int, line string")
    expected = model_counts(values)
    direct = {r.word: r.cnt for r in word_counts(df.repartition(parts)).collect()}
    merged = {r.word: r.cnt for r in merge_partials(partial_counts(df, ("chunk",))).collect()}
    assert direct == dict(expected) == merged
    assert sum(direct.values()) == sum(expected.values())


words = st.lists(st.text(alphabet=st.sampled_from("ab\t\" é中😀"), max_size=5), unique=True, min_size=1, max_size=25)
