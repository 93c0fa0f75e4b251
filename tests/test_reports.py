"""Shard layouts, sketches, chunk upserts, measurements and plan shapes."""

from __future__ import annotations

import collections
import json
import os
import sys

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordtally.operators import shards as shard_ops
from wordtally.operators.counting import word_counts
from wordtally.operators.lines import text_words
from wordtally.operators.sketches import distinct_estimate, frequent_words
from wordtally.operators.tasks import phase_times
from wordtally.plans import chunks, corpus, runs
from wordtally.sources.tables import corpus_lines


@pytest.fixture(scope="module")
def exact_counts(spark, sf001):
    return {r.word: r.cnt for r in corpus.corpus_counts(spark, sf001).collect()}


def test_combine_gain_fixture(spark):
    lines = spark.createDataFrame([("x", "a b a"), ("y", "b c")], "source string, line string")
    partials = word_counts(lines, by=("source",))
    size = F.octet_length("word") + 4
    got = partials.groupBy("source").agg(
        F.sum("cnt"), F.count(F.lit(1)), F.sum(F.col("cnt") * size), F.sum(size)
    )
    assert sorted(tuple(r) for r in got.collect()) == [("x", 3, 2, 15, 10), ("y", 2, 2, 10, 10)]


def test_phase_times_fixture(spark):
    tasks = spark.createDataFrame(
        [("r", "map", "SUCCEEDED", 0, 100, 100), ("r", "map", "SUCCEEDED", 0, 120, 120),
         ("r", "reduce", "SUCCEEDED", 120, 170, 50), ("r", "map", "FAILED", 0, 999, 999)],
        "run_id string, phase string, status string, launch_ms long, finish_ms long, run_ms long",
    )
    assert [tuple(r) for r in phase_times(tasks).collect()] == [("r", 220, 50, 170)]


def test_sort_shards_ranks(spark, sf001, exact_counts):
    got = shard_ops.sort_shards(corpus.corpus_counts(spark, sf001), 3).collect()
    by_shard = collections.defaultdict(list)
    for r in got:
        by_shard[r.shard].append((r.pos, r.word))
    for rows in by_shard.values():
        rows.sort()
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        words = [w.encode() for _, w in rows]
        assert words == sorted(words)


@pytest.mark.parametrize("r", [1, 4, 9])
def test_range_shard_bounds_cover_words_in_order(spark, sf001, exact_counts, r):
    got = sorted(tuple(x) for x in shard_ops.range_shard_bounds(corpus.corpus_counts(spark, sf001), r).collect())
    assert [g[0] for g in got] == list(range(r))
    words = sorted(exact_counts, key=str.encode)
    n = sum(exact_counts.values())
    big = max(exact_counts.values())
    start = 0
    for shard, first, last, n_words, n_tokens in got:
        chunk = words[start:start + n_words]
        assert chunk[0] == first and chunk[-1] == last
        assert sum(exact_counts[w] for w in chunk) == n_tokens
        assert abs(n_tokens - n / r) <= 0.02 * n + big
        start += n_words
    assert start == len(words)


def test_range_shard_bounds_with_a_giant_word(spark):
    rows = [("m", 900)] + [(f"w{i:02d}", 1) for i in range(20)]
    df = spark.createDataFrame(rows, "word string, cnt long")
    got = sorted(tuple(x) for x in shard_ops.range_shard_bounds(df, 4).collect())
    assert len(got) == 4 and all(g[3] >= 1 for g in got)
    assert sum(g[4] for g in got) == 920


def test_approx_top_words_error_bound(spark, sf001, exact_counts):
    n = sum(exact_counts.values())
    est = {r.word: r.est_cnt for r in corpus.approx_top_words(spark, sf001).collect()}
    assert len(est) == 100
    assert all(abs(exact_counts[w] - e) <= n / 1000 for w, e in est.items())
    kth = sorted(exact_counts.values(), reverse=True)[99]
    assert {w for w, c in exact_counts.items() if c > kth + 0.002 * n} <= set(est)


def test_frequent_words_of_a_small_vocabulary(spark):
    # odd lines made up for the test: spaces only, empty, tabs, doubled spaces
    lines = ["", " ", "   ", "a  b ", " a", "a\tb", "x x x", "é é"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.word: r.est_cnt for r in frequent_words(text_words(df), 50).collect()}
    assert got == {r.word: r.cnt for r in word_counts(df).collect()}


def test_distinct_estimate_counts_the_empty_word(spark):
    words = spark.createDataFrame([("",), ("a",), ("b",), ("",)], "word string")
    assert round(distinct_estimate(words).first()["n_words_est"]) == 3
    assert round(distinct_estimate(words.where("word <> ''")).first()["n_words_est"]) == 2
    assert distinct_estimate(words.limit(0)).first()["n_words_est"] == 0


def test_distinct_estimate_within_two_percent(spark, sf001, exact_counts):
    words = text_words(corpus_lines(spark, sf001, "line"))
    est = distinct_estimate(words).first()["n_words_est"]
    assert abs(est - len(exact_counts)) <= 0.02 * len(exact_counts)


def brute_greedy(counts: dict[str, int], r: int) -> dict[str, int]:
    loads = [0] * r
    out = {}
    for w, c in sorted(counts.items(), key=lambda t: (-t[1], t[0].encode())):
        j = min(range(r), key=lambda j: (loads[j], j))
        out[w] = j
        loads[j] += c
    return out


@pytest.mark.parametrize("r", [1, 2, 5])
def test_balanced_shards_match_sequential_greedy(spark, r):
    rng = np.random.default_rng(7)
    # made-up skewed counts: one hot word and many small ones
    counts = {f"w{i}": int(c) for i, c in enumerate(rng.choice([1, 1, 2, 3, 7, 50, 400], 2000))}
    counts["hot"] = 100_000
    df = spark.createDataFrame(list(counts.items()), "word string, cnt long")
    got = {x.word: x.shard for x in shard_ops.balanced_shards(df, r).collect()}
    assert got == brute_greedy(counts, r)


def test_upsert_is_idempotent_and_order_free(spark, tmp_path):
    rows = [
        ("c1", 1, "a", 5), ("c1", 1, "b", 2), ("c2", 1, "a", 1),
        ("c1", 2, "a", 6), ("c1", 2, "a", 6), ("c2", 3, "z", None), ("c2", 3, "y", 4),
    ]
    schema = "chunk_id string, batch_id long, word string, cnt long"
    batches = {b: spark.createDataFrame([x for x in rows if x[1] == b], schema) for b in (1, 2, 3)}
    table = str(tmp_path / "t")
    for b in (1, 2, 3):
        result = chunks.upsert_deliveries(spark, table, batches[b])
    expected = [("c1", "a", 6, 2), ("c2", "y", 4, 3)]
    assert sorted(tuple(x) for x in result.collect()) == expected
    again = chunks.upsert_deliveries(spark, table, batches[1])
    assert sorted(tuple(x) for x in again.collect()) == expected
    # a newest delivery without usable counts empties the chunk, and stays newest
    gone = spark.createDataFrame([("c1", 9, "a", None), ("c2", 9, "y", None)], schema)
    for delivery in (gone, batches[1], batches[2]):
        assert chunks.upsert_deliveries(spark, table, delivery, buckets=3).count() == 0
    other = str(tmp_path / "u")
    for b in (3, 1, 2):
        result = chunks.upsert_deliveries(spark, other, batches[b])
    assert sorted(tuple(x) for x in result.collect()) == expected


def test_runtime_model_leaves_out_runs_without_logarithm(spark):
    rows = [("single", "base", 10, 1, 1, 5), ("single", "base", 0, 1, 1, 5), ("single", "base", 10, 1, 0, 5)]
    schema = "deploy string, variant string, input_bytes long, launched_maps int, launched_reduces int, elapsed_ms long"
    assert runs._model_design(spark.createDataFrame(rows, schema)).count() == 1


def test_runtime_model_matches_least_squares(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {(r.deploy, r.term): r.coef for r in runs.runtime_model(spark, folder).collect()}
    con = duckdb.connect()
    df = con.execute(
        f"""SELECT deploy, variant, input_bytes, launched_maps, launched_reduces,
                   (epoch_us(finish_time) - epoch_us(submit_time)) // 1000 AS ms
            FROM (SELECT DISTINCT * FROM '{folder}/job_runs.parquet')
            WHERE status = 'SUCCEEDED' AND launched_maps IS NOT NULL
              AND launched_reduces IS NOT NULL"""
    ).df()
    for deploy, g in df.groupby("deploy"):
        x = np.column_stack([
            np.ones(len(g)), np.log(g.input_bytes), np.log(g.launched_maps),
            np.log(g.launched_reduces), g.variant.isin(["base", "combine"]).astype(float),
            (g.variant == "compress").astype(float),
        ])
        if np.linalg.matrix_rank(x) < 6:
            assert not any(k[0] == deploy for k in got)
            continue
        coef = np.linalg.lstsq(x, np.log(g.ms.astype(float)), rcond=None)[0]
        for term, c in zip(runs.MODEL_TERMS, coef):
            assert got[(deploy, term)] == pytest.approx(c, rel=1e-6, abs=1e-6)


def test_sweep_sensitivity_names_one_factor_per_deploy(spark, sf001):
    got = runs.sweep_sensitivity(spark, sf001).collect()
    per_deploy = collections.Counter(r.deploy for r in got if r.more_sensitive)
    assert all(v >= 1 for v in per_deploy.values())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_is_partial_then_final_without_python(spark, sf001):
    plan = _plan(corpus.corpus_counts(spark, sf001))
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = json.dumps(plan)
    assert "ReadSchema: struct<line_id:bigint,line:string>" in scan


def _corpus(spark, folder, lines, files) -> str:
    lines = spark.createDataFrame(lines, "line_id bigint, file_id bigint, line string")
    lines.write.parquet(f"{folder}/corpus_lines.parquet")
    spark.createDataFrame(files, "file_id bigint, source string").write.parquet(f"{folder}/corpus_files.parquet")
    return str(folder)


def test_counts_per_source_shuffle_words_once(spark, sf001):
    plan = _plan(corpus.source_counts(spark, sf001))
    assert plan.count("Exchange hashpartitioning(") == 2  # one for repeated lines, one for words
    assert "partial_count" in plan


def test_counts_per_source_of_odd_rows(spark, tmp_path):
    lines = [
        (1, 1, "a b a"), (1, 1, "a b a"),  # delivered twice
        (2, 2, "a"), (3, 3, "a"), (4, 4, "a\n\nc"), (5, 9, "a"), (6, None, "a b"), (7, 1, None), (8, 1, ""), (9, 1, "  "),
    ]
    files = [(1, "x"), (2, "x"), (3, None), (4, "y"), (4, "y"), (5, "empty")]
    counts = corpus.source_counts(spark, _corpus(spark, tmp_path, lines, files))
    assert counts.dtypes == [("source", "string"), ("word", "string"), ("cnt", "bigint")]
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(
        # File 4 is listed twice, so its words count twice.
        [("x", "a", 3), ("x", "b", 1), ("y", "a", 2), ("y", "", 2), ("y", "c", 2), (None, "a", 3), (None, "b", 1)],
        key=str,
    )


def test_keywords_sum_words_per_source_once(spark, sf001):
    keywords = corpus.source_keywords(spark, sf001)
    keywords.collect()
    final = _plan(keywords).split("Initial Plan")[0]
    assert "ReusedExchange" in final and final.count("functions=[count(1)]") == 1


def test_keywords_of_lines_without_source(spark, tmp_path):
    lines = [(1, 1, "a a b"), (1, 1, "a a b"), (2, 2, "b c"), (3, 9, "c"), (4, None, None), (5, 3, "")]
    folder = _corpus(spark, tmp_path, lines, [(1, "x"), (2, None), (3, "empty")])
    rows = sorted(map(tuple, corpus.source_keywords(spark, folder).collect()), key=str)
    assert [r[:4] for r in rows] == [("x", 1, "a", 2), (None, 1, "c", 2)]
    assert [r[4] for r in rows] == pytest.approx([4 * np.log(2)] * 2)


def test_dedupe_combines_copies_before_its_exchange(spark, sf001):
    plan = _plan(corpus_lines(spark, sf001, "line"))
    below_exchange = plan.split("Exchange", 1)[1]
    assert "HashAggregate" in below_exchange and "FileScan parquet" in below_exchange


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=6),
    st.integers(1, 9),
    st.integers(1, 40),
)
def test_run_closed_form_matches_step_by_step_greedy(loads, c, k):
    plan = shard_ops.run_plan(loads, c)
    current = list(loads)
    for i in range(k):
        j = min(range(len(current)), key=lambda s: (current[s], s))
        _, p, active = shard_ops._locate(plan, i)
        assert active[p] == j
        current[j] += c
    assert shard_ops.after_run(loads, c, k) == current


def test_layouts_need_no_forced_broadcast(spark, sf001):
    from wordtally.plans import tasks

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    want = [sorted(map(tuple, q(spark, sf001).collect())) for q in (tasks.task_concurrency, corpus.balanced_shards)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for query, rows in zip((tasks.task_concurrency, corpus.balanced_shards), want, strict=True):
            df = query(spark, sf001)
            assert sorted(map(tuple, df.collect())) == rows
            assert "Broadcast" not in df._jdf.queryExecution().toString()
        assert "Broadcast" not in corpus.source_counts(spark, sf001)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
