"""Line splitting, tokenizing and byte hashing against fixed cases and a plain-Python model."""

from __future__ import annotations

import collections
import re
import unicodedata

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordtally.functions.text import byte_hash, shard_of, text_lines, tokenize
from wordtally.plans import corpus


def model_tokens(line: str) -> list[str]:
    """One-argument String.split(" "): trailing empty tokens dropped, others kept."""
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def model_lines(text: str | None) -> list[str]:
    if not text:
        return []
    return re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text))


def model_hash(word: str) -> int:
    h = 1
    for b in word.encode("utf-8"):
        signed = b - 256 if b > 127 else b
        h = (31 * h + signed) % 2**31
    return h


TOKEN_CASES = [
    ("", [""]),
    (" ", []),
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    (" a  b ", ["", "a", "", "b"]),
    ("a\tb", ["a\tb"]),
    ("a　b", ["a　b"]),
    ("A a a,", ["A", "a", "a,"]),
]

LINE_CASES = [
    (None, []),
    ("", []),
    ("\n", [""]),
    ("a\n", ["a"]),
    ("a\n\n", ["a", ""]),
    ("a b\r\nc\rd\n\ne", ["a b", "c", "d", "", "e"]),
]

HASH_CASES = [
    ("", 1, 1),
    ("A", 96, 0),
    ("Hello", 98238801, 0),
    ("a", 128, 2),
    ("b", 129, 0),
    ("c", 130, 1),
    ("the", 144592, 1),
    ("é", 2147482631, 2),
    ("中文", 16892895, 0),
    ("～", 11279, 2),
    ("\U0001f600", 350296, 1),
]


def test_tokenize_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TOKEN_CASES)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", tokenize("s").alias("t")).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i]


def test_text_lines_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(LINE_CASES)], "i int, s string")
    got = {r.i: r.l for r in df.select("i", text_lines("s").alias("l")).collect()}
    for i, (_, expected) in enumerate(LINE_CASES):
        assert got[i] == expected, LINE_CASES[i]


def test_byte_hash_and_shards(spark):
    df = spark.createDataFrame([(w,) for w, _, _ in HASH_CASES], "w string")
    got = {r.w: (r.h, r.s) for r in df.select("w", byte_hash("w").alias("h"), shard_of("w", 3).alias("s")).collect()}
    for w, h, s in HASH_CASES:
        assert got[w] == (h, s), w
        assert model_hash(w) == h


def test_shard_count_must_be_positive():
    with pytest.raises(ValueError):
        shard_of("w", 0)


pieces = st.sampled_from(["a", "b", " ", "  ", "\t", "\n", "\r", "\r\n", "é", "　", "x y", ""])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(pieces, max_size=8).map("".join), min_size=1, max_size=12))
def test_split_and_tokenize_match_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", F.transform(text_lines("t"), tokenize).alias("toks"), text_lines("t").alias("ls")).collect()
    for r in rows:
        text = texts[r.i]
        assert r.ls == model_lines(text)
        assert r.toks == [model_tokens(ln) for ln in model_lines(text)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=6), min_size=1, max_size=20))
def test_byte_hash_matches_model(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    for r in df.select("w", byte_hash("w").alias("h")).collect():
        assert r.h == model_hash(r.w)


def test_word_forms_match_python(spark, odd):
    def base(word):
        lower = unicodedata.normalize("NFC", unicodedata.normalize("NFC", word).lower())
        return regex.sub(r"\A[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+\Z", "", lower) or lower

    groups = collections.defaultdict(list)
    for r in corpus.corpus_counts(spark, odd).collect():
        groups[base(r.word)].append((-r.cnt, r.word.encode()))
    expected = {b: (len(g), -sum(n for n, _ in g), min(g)[1].decode()) for b, g in groups.items()}
    got = {r.base: (r.n_forms, r.cnt, r.top_form) for r in corpus.word_forms(spark, odd).collect()}
    assert got == expected
    assert len(got) < sum(n for n, *_ in got.values())
