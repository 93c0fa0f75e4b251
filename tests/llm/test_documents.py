"""Operators on document texts against plain-Python versions of their rules."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordtally.llm import queries
from wordtally.llm.components import connected_components
from wordtally.llm.repeated_lines import drop_repeated_lines
from wordtally.llm.simhash import block_masks, near_duplicates
from wordtally.llm.substrings import LONG_WORD, WINDOW, Words, cut_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 977}" for i in range(30_000))
PASSAGE = " ".join(f"passage{i}" for i in range(WINDOW))
# Made-up texts with copies, repeats, control characters and odd spacing.
TEXTS = [
    (7, "One two three four five six seven eight nine ten.\nA shared closing line\n"),
    (3, "one TWO three four five six seven eight nine ten.\n  a SHARED closing line \t\nend"),
    (9, None),
    (2, ""),
    (11, " \t \n\x0b"),
    (5, f"start {PASSAGE} end"),
    (4, f"other words before {PASSAGE}\nand after"),
    (6, f"{PASSAGE} {PASSAGE} x y z"),
    (8, "a a a a a a a a a a a a a a a a a a a a"),
    (10, "b a a a a a a a a a a a a a a a c"),
    (12, LONG),
    (13, "prefix " + LONG),
    (14, "no break space \x1c unit É É É\nÉtude in the key of C\nétude in the key of C"),
    (15, "Étude in the key of C\nshort\nshort"),
    (16, "short\na shared closing line\na shared closing line"),
    (16, "short\na shared closing line\na shared closing line"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1, f"c{i}") for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, name string, known int, component_id string")


def stored_texts(spark, folder: str) -> list[tuple[int, str]]:
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def simhash(text: str | None) -> int:
    words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    owner = {i: i for i in prints}

    def find(i: int) -> int:
        while owner[i] != i:
            i = owner[i]
        return i

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low, high = sorted((find(a), find(b)))
                owner[high] = low
    return {i: find(i) for i in ids}


def test_near_duplicates_match_all_pairs(spark, docs, data_root):
    stored = stored_texts(spark, f"{data_root}/sf0.001")
    for table, texts in ((docs, TEXTS), (None, stored)):
        table = table or spark.createDataFrame(stored, "doc_id bigint, text string")
        got = {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicates(table).collect()}
        prints = {i: simhash(t) for i, t in texts}
        component = groups(prints, 4)
        assert got == {(i, prints[i], component[i]) for i in prints}


def test_fingerprint_is_sixteen_hex_digits(spark, data_root):
    rows = queries.near_duplicate_documents(spark, f"{data_root}/odd").collect()
    assert rows and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in rows)


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=4), st.integers(6, 9))
def test_close_fingerprints_share_a_block_choice(value, flips, blocks):
    other = value ^ sum(1 << b for b in flips)
    assert any((value ^ other) & m == 0 for m in block_masks(4, blocks))


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(1, 1), (None, 3)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {(i, 100) for i in range(100, 161)} | {(i, 5) for i in range(5, 40)}


def cut_passages(texts: list[tuple[int, str]]) -> set[tuple]:
    first: dict = {}
    for i, text in texts:
        words = WORD.findall(text or "")
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at : at + WINDOW])
            first[window] = min(i, first.get(window, i))
    out = set()
    for i, text in texts:
        words = WORD.findall(text or "")
        gone: set = set()
        for at in range(len(words) - WINDOW + 1):
            if first[tuple(words[at : at + WINDOW])] < i:
                gone.update(range(at, at + WINDOW))
        out.add((i, " ".join(w for at, w in enumerate(words) if at not in gone), len(words), len(gone)))
    return out


def test_repeated_passages_match_comparing_every_window(spark, docs, data_root):
    assert {tuple(r) for r in cut_repeated_passages(docs).collect()} == cut_passages(TEXTS)
    stored = stored_texts(spark, f"{data_root}/sf0.01")
    table = spark.createDataFrame(stored, "doc_id bigint, text string").repartition(7)
    want = cut_passages(stored)
    assert {tuple(r) for r in cut_repeated_passages(table).collect()} == want
    assert any(removed for *_, removed in want)


def test_words_are_named_by_all_their_bytes_wherever_they_stand():
    ends = [b"", b"\0", b"\0\0", b"a", b"b", "é".encode(), b"\xe2\x80\x83"]
    words = sorted({b"x" * n + end for n in range(2 * LONG_WORD) for end in ends} - {b""})
    texts = [b" ".join(words), b"", b" \t", b"\r\n".join(reversed(words)) + b" ", words[0]]
    found = Words(texts)
    names = np.split(found.names(), found.edges[1:-1])
    assert [len(n) for n in names] == [len(words), 0, 0, len(words), 1]
    assert len(set(names[0])) == len(words)
    assert list(names[0]) == list(names[3][::-1]) and names[4][0] == names[0][0]
    assert found.joined(np.ones(len(found.owner), bool)) == [b" ".join(t.split()) for t in texts]


def test_passages_of_long_words_are_cut(spark):
    passage = " ".join("語" * (LONG_WORD // 3 + i % 3) + str(i) for i in range(WINDOW))
    texts = [(1, f"a {passage} b"), (2, f"{passage}\u2003c d"), (3, f"\x0b{passage}\x0b"), (4, passage[:-1])]
    table = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert {tuple(r) for r in cut_repeated_passages(table).collect()} == cut_passages(texts)


def drop_lines(texts: list[tuple[int, str]]) -> dict[int, tuple]:
    def key(line: str) -> str:
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_repeated_lines_match_counting_all_lines(spark, docs, data_root):
    got = drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    want = drop_lines(TEXTS)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == want
    assert got.count() == len(TEXTS)
    many = [(i, "\n".join(f"line number {n}" for n in range(i % 3, 300, i))) for i in range(1, 40)]
    table = spark.createDataFrame(many, "doc_id bigint, text string")
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(table).collect()} == drop_lines(many)
    folder = f"{data_root}/sf0.01"
    digest = {i: hashlib.sha256(t.encode()).hexdigest() for i, (t, _, _) in drop_lines(stored_texts(spark, folder)).items()}
    assert {r.doc_id: r.kept_sha256 for r in queries.repeated_lines(spark, folder).collect()} == digest


def test_a_line_in_very_many_documents_stays_in_the_first(spark):
    rows = [(i // 2, f"shared by everyone\nonly in {i} of them\nin a few of all {i % 200}") for i in range(3, 900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = drop_repeated_lines(table.repartition(7)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if "shared by everyone" in r.text} == {1}
    few = {}
    for i, text in rows:
        few.setdefault(text.split("\n")[2], i)
    assert {(r.doc_id, line) for r in got for line in r.text.split("\n") if "few" in line} == {(i, x) for x, i in few.items()}


def test_extra_columns_with_working_names_pass_through_line_removal(spark):
    names = ["_id", "id", "dropped", "others", "first", "h1", "part"]
    row = spark.createDataFrame([(1, "the same line"), (2, "the same line")], "doc_id bigint, text string")
    for n in names:
        row = row.withColumn(n, F.concat(F.lit(n), "doc_id"))
    got = drop_repeated_lines(row.withColumn("n_lines", F.lit("old"))).orderBy("doc_id").collect()
    assert [[r[n] for n in names] for r in got] == [[f"{n}{i}" for n in names] for i in (1, 2)]
    assert [(r.text, r.n_lines, r.n_dropped) for r in got] == [("the same line", 1, 0), ("", 1, 1)]


def test_line_operator_uses_no_python_workers(docs):
    plan = drop_repeated_lines(docs)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("operator", [near_duplicates, cut_repeated_passages, drop_repeated_lines])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0
