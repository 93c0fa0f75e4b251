"""The flow from membership patterns to sources against trying every mix."""

from __future__ import annotations

import random
import time
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from wordtally.llm.mixing import route_words

PATTERNS = [("a",), ("a", "b"), ("b",)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=3, max_size=3), st.integers(0, 7), st.integers(0, 7))
def test_flow_is_as_large_and_as_cheap_as_any(words, a, b):
    def cost(supply: int, taken: int) -> int:
        return sum(1 + i // supply for i in range(taken))

    mixes = []
    for only_a, shared_a, shared_b, only_b in product(range(3 * words[0] + 1), *[range(3 * words[1] + 1)] * 2, range(3 * words[2] + 1)):
        if shared_a + shared_b <= 3 * words[1] and only_a + shared_a <= a and only_b + shared_b <= b:
            taken = (only_a, shared_a + shared_b, only_b)
            mixes.append((-sum(taken), sum(map(cost, words, taken))))
    flow = route_words(dict(zip(PATTERNS, words, strict=True)), {"a": a, "b": b}, 3)
    taken = [flow[p] for p in PATTERNS]
    assert (-sum(taken), sum(map(cost, words, taken))) == min(mixes)


def test_ten_thousand_combinations_take_seconds():
    rng = random.Random(5)
    supply = {tuple(sorted(rng.sample(range(200), rng.randint(1, 6)))): rng.randint(1, 10_000) for _ in range(10_000)}
    total = sum(supply.values())
    targets = {s: total * (1 + s % 3) / 400 for s in range(200)}
    start = time.monotonic()
    flow = route_words(supply, targets, 3)
    assert time.monotonic() - start < 60
    assert sum(flow.values()) == sum(map(round, targets.values()))
