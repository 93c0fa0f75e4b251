"""Surrogates when texts are hostile or when nearly all numbers of a form occur. All data is made up."""

from __future__ import annotations

import re

from wordtally.llm.surrogates import replace_personal_data, surrogate_table


def test_crowded_numbers_still_get_distinct_surrogates(spark):
    names = [f"phone:999{i:04}" for i in range(6000)] + [f"email:{a}@{b}.de" for a in "abcdefghijklmnopqrstuvwxyz" for b in "klmnopqrstuvwxyz"]
    table = spark.createDataFrame([(n,) for n in names], "name string")
    found = {r.name: r.surrogate for r in surrogate_table(table, "key").collect()}
    assert set(found) == set(names)
    assert len(set(found.values())) == len(names)
    assert not {f"{n.split(':')[0]}:{s}" for n, s in found.items()} & set(names)
    assert all(re.fullmatch(r"\d{7}", s) for n, s in found.items() if n.startswith("phone"))


REPEATED = ["x@a" + ".b" * 5000, "1.", "+1 2", "Mr A-", "Mr John ", "(0", "0 ", "token=", "password: \"", "a.b@", "'s Mr O'", "call 1 ", "9" * 9]


def test_a_megabyte_of_anything_passes(spark):
    texts = [part * (1_000_000 // len(part)) for part in REPEATED]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {len(r.text) > 0 for r in replace_personal_data(docs, "key").collect()} == {True}
