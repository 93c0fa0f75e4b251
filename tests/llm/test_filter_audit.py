"""The filter audit against running every order of the filters in plain Python."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from wordtally.llm.filter_audit import audit_filters

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def expected(docs: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    """``docs`` holds (doc_id, text, source), one row per id."""
    smallest = {}
    for i, text, _ in docs:
        smallest[text or ""] = min(i, smallest.get(text or "", i))
    fails, parts, marks = {}, {}, {}
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": smallest[text] < i,
        }
        parts.setdefault(source or "", []).append(i)
        marks[i] = labels.get(i, (None, None))
    rows, shapley = [], Counter()
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, name in enumerate(order, 1):
                failing = [i for i in ids if fails[i][name]]
                removed = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                shapley[part, name] += len(removed)
                only = sum(sum(fails[i].values()) == 1 for i in failing)
                good, toxic = (sum(marks[i][k] == 1 for i in removed) for k in (0, 1))
                counts = (len(left), len(removed), len(failing) - len(removed), only, good, toxic)
                rows.append((part, "".join(order), step, *counts, name))
    return {(*row[:-1], shapley[row[0], row[-1]]) for row in rows}


def test_later_files_with_smaller_ids_take_documents_back(spark, tmp_path):
    words = " ".join(f"w{i}" for i in range(60))
    texts = [words, words.upper(), "a b " * 40, "100% " + words, "", None, "short", "SHORT #", "é x " * 60]
    docs = [(i, texts[i * 7 % len(texts)], (None, "", "web", "news")[i * 5 % 4], i) for i in range(120)]
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 120, 2)} | {500: (1, 1)}
    schema = "doc_id bigint, text string, source string, failed int"
    for start in (80, 0, 40):
        frame = spark.createDataFrame(docs[start : start + 40], schema)
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    got = audit_filters(spark, str(tmp_path / "docs"), table)
    assert got.columns == COLUMNS
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == expected([d[:3] for d in docs], labels)
    assert len(rows) == 3 * 600


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_documents(spark, data_root, size):
    folder = f"{data_root}/{size}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    known = {r.doc_id: (r.quality, r.toxic) for r in labels.collect()}
    got = audit_filters(spark, f"{folder}/documents.parquet", labels).collect()
    assert {tuple(r) for r in got} == expected([tuple(d) for d in docs], known)


def test_repeated_rows_missing_ids_and_no_rows(spark, tmp_path):
    rows = [(None, "x", "s"), (4, "x", "s"), (4, "x", "s"), (None, "y", "s")]
    labels = spark.createDataFrame([(4, 1, None), (4, None, 0), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    table.write.parquet(str(tmp_path / "some"))
    got = audit_filters(spark, str(tmp_path / "some"), labels)
    first = got.where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (2, 2, 1, 0)
    table.limit(0).write.parquet(str(tmp_path / "none"))
    assert audit_filters(spark, str(tmp_path / "none"), labels.limit(0)).count() == 0
