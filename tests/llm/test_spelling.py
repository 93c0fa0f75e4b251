"""Spelling variants against comparing all words one by one."""

from __future__ import annotations

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from wordtally.llm.spelling import letter_runs, one_edit_apart, spelling_variants


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected(counts: dict[str, int], times: int) -> set[tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and edits(v, w) == 1] for w in counts}
    best = {w: min(others, key=lambda v: (-counts[v], v)) for w, others in near.items() if others}
    forms = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=12, unique=True))
def test_each_pair_is_found_on_one_side_and_at_one_size(words):
    for size in range(1, 9):
        fitting = [w for w in words if len(w) in (size - 1, size)]
        if fitting:
            both = one_edit_apart(fitting, fitting, size, "first").astype(int)
            both += one_edit_apart(fitting, fitting, size, "last")
            want = [[max(len(a), len(b)) == size and edits(a, b) == 1 for b in fitting] for a in fitting]
            assert both.tolist() == want


def test_words_with_a_common_half_fill_many_blocks(spark):
    # 625 words begin alike and 625 end alike; some are far more frequent.
    tails = ["".join(t) for t in product("abcde", repeat=4)]
    counts = {f"same{t}": 1 + 40 * (i % 97 == 0) for i, t in enumerate(tails)}
    counts |= {f"{t}ends": 2 + 7 * (i % 31 == 0) for i, t in enumerate(tails)}
    counts |= {"x" * 5000: 3, "x" * 5001: 15, "x" * 5002: 75, "größere": 1, "grössere": 1, "großere": 9}
    rows = [(w, i) for w, n in counts.items() for i in range(n)]
    words = spark.createDataFrame([*rows, (None, 0), ("", 0), ("no", 0)], "word string, n int")
    got = {tuple(r) for r in spelling_variants(words, min_length=5, min_count=1).collect()}
    small = {w: n for w, n in counts.items() if len(w) < 100}
    long = {("x" * 5000, "x" * 5001, "x" * 5002, 3, 1, 15), ("x" * 5001, "x" * 5002, "x" * 5002, 15, 2, 75)}
    long |= {("x" * 5002, None, "x" * 5002, 75, 1, None)}
    assert got == expected(small, 5) | long


def test_rare_and_short_words_are_left_out(spark):
    words = spark.createDataFrame([("letters",)] * 5 + [("leters",)] * 4 + [("word",)] * 9, "word string")
    assert [tuple(r) for r in spelling_variants(words).collect()] == [("letters", None, "letters", 5, 0, None)]
    assert spelling_variants(words.limit(0)).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Don't ÉCOLE-école x2"), (2, None), (3, ""), (None, "A")], "doc_id bigint, text string")
    got = [tuple(r) for r in letter_runs(docs).collect()]
    assert got == [(1, "don"), (1, "t"), (1, "École"), (1, "école"), (1, "x"), (None, "a")]
