"""Stages of the corpus pipeline on repeated rows and rows without an id."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

WORDS = {x: " ".join(f"{x}{i}" for i in range(40)) for x in "abcdef"}
ROWS = [
    (1, WORDS["a"]), (1, WORDS["a"]), (1, WORDS["a"]), (2, WORDS["a"]), (3, WORDS["b"]), (3, WORDS["c"]),
    (None, WORDS["a"]), (None, WORDS["d"]), (None, WORDS["d"]), (None, WORDS["e"]),
]


def documents(spark, rows: list):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return spark.createDataFrame([(i, text, "en", None if i == 3 else "web", len(text)) for i, text in rows], schema)


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, ROWS)
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(1, "a"), (3, "b"), (3, "c"), (None, "d"), (None, "e")]
    assert Counter((r.doc_id, r.text[0]) for r in kept.collect()) == Counter(want)


def test_mix_keeps_the_number_of_rows(spark):
    docs = documents(spark, ROWS)
    mixed = pipeline.mix(spark, docs, "").collect()
    before, after = (Counter((r.doc_id, r.text) for r in rows) for rows in (docs.collect(), mixed))
    assert after and all(after[row] == before[row] for row in after)
    assert any(i is None for i, _ in after)


def test_benchmark_items_are_found_without_an_id(spark, tmp_path):
    spark.createDataFrame([(1, WORDS["f"])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [*ROWS, (None, f"x {WORDS['f']} y"), (9, WORDS["f"])])
    kept = pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(ROWS)


def test_first_stages_keep_rows_without_an_id(spark, data_root):
    docs = documents(spark, ROWS)
    assert pipeline.drop_lines(spark, docs, "").count() == len(ROWS)


def test_all_stages_take_columns_of_any_name(spark, tmp_path):
    names = ["quality", "score", "size", "copies", "_id", "found", "others", "n_dropped", "place"]
    docs = documents(spark, [(i, f"{WORDS[x]}\n{x} says so") for i, x in enumerate("abcde")])
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, WORDS["a"])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = pipeline.run(spark, str(tmp_path)).collect()
    # The source without a name should give 115 of 172 words and has one document; the other gives 57.
    copies = {r.doc_id: r.copies for r in rows}
    assert copies.pop(3) == 3
    assert list(copies.values()) == [1] and set(copies) < {1, 2, 4}
    for r in rows:
        assert r.size == 43
        assert all(r[n] == f"{n}{r.doc_id}" for n in names if n not in ("size", "copies"))
