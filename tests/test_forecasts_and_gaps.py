"""Combine forecasts, exact top words of stored counts, and missing text, each against a plainer way."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordtally.operators.lines import text_words
from wordtally.plans import chunks, corpus
from wordtally.plans.forecast import combine_forecast, combined_records, line_frequencies
from wordtally.plans.gaps import missing_ranges, missing_text
from wordtally.plans.stored_top import top_stored_words, top_words_of_chunks
from wordtally.sources.tables import corpus_lines

QUICK = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_forecast_is_near_what_random_splits_send(spark, sf001):
    totals = corpus.record_counts(spark, sf001).first()
    got = {r.maps: r for r in combine_forecast(spark, sf001, (1, 4, 12, 35, 10**9)).collect()}
    assert {r.n_tokens for r in got.values()} == {totals.n_tokens}
    assert got[1].records_expected == totals.n_words
    expected = [got[m].records_expected for m in sorted(got)]
    assert expected == sorted(expected) and expected[-1] <= totals.n_tokens
    lines = corpus_lines(spark, sf001, "line").select("line_id", F.explode(F.split("line", "\r\n|\r|\n")).alias("line"))
    lines = lines.withColumn("lot", F.xxhash64("line_id", "line", F.monotonically_increasing_id())).checkpoint()
    for maps in (4, 12, 35):
        split = lines.withColumn("map", F.pmod("lot", F.lit(maps)))
        sent = text_words(split, keep=("map",)).distinct().count()
        assert got[maps].records_expected == pytest.approx(sent, rel=0.05)


def test_forecast_of_small_cases(spark):
    lines = spark.createDataFrame([("a a b",), ("a",), ("  ",), (None,)], "line string")
    rows = {r.maps: (r.n_tokens, r.records_expected) for r in combined_records(line_frequencies(lines), [1, 2]).collect()}
    assert rows == {1: (4, 2.0), 2: (4, pytest.approx(2.5))}
    none = combined_records(line_frequencies(lines.limit(0)), [3]).first()
    assert tuple(none) == (3, 0, 0.0)
    with pytest.raises(ValueError):
        combined_records(line_frequencies(lines), [0])


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_top_stored_words_are_the_first_of_a_full_merge(spark, data_root, size):
    folder = f"{data_root}/{size}"
    merged = chunks.merge_chunk_counts(spark, folder).collect()
    want = sorted(((r.word, r.cnt) for r in merged), key=lambda r: (-r[1], r[0].encode()))[:100]
    got = top_stored_words(spark, folder).collect()
    assert [tuple(r) for r in sorted(got)] == [(i, *r) for i, r in enumerate(want, 1)]


@QUICK
@given(st.lists(st.tuples(st.sampled_from("xyz"), st.integers(1, 2), st.text("abc", max_size=3), st.integers(0, 9)), max_size=60))
def test_top_words_of_any_chunks(spark, rows):
    counts = {row[:3]: row[3] or None for row in rows}
    newest, totals = {}, defaultdict(int)
    for chunk, batch, _ in counts:
        newest[chunk] = max(batch, newest.get(chunk, 0))
    for (chunk, batch, word), n in counts.items():
        if batch == newest[chunk] and n is not None:
            totals[word] += n
    table = [(*key, n) for key, n in counts.items()] * 2
    got = top_words_of_chunks(spark.createDataFrame(table, "chunk_id string, batch_id int, word string, cnt bigint"), 3)
    want = sorted(totals.items(), key=lambda r: (-r[1], r[0]))[:3]
    assert [tuple(r) for r in sorted(got.collect())] == [(i, *r) for i, r in enumerate(want, 1)]


def gaps_of(rows: list[tuple]) -> set[tuple]:
    """Missing ranges by marking every byte."""
    covered, known, lost = defaultdict(set), defaultdict(int), defaultdict(list)
    for file_id, at, line in rows:
        if line is None:
            lost[file_id].append(at)
            known[file_id] = max(known[file_id], at + 1)
        else:
            covered[file_id] |= set(range(at, at + len(line.encode()) + 1))
            known[file_id] = max(known[file_id], at + len(line.encode()) + 1)
    found = set()
    for file_id, size in known.items():
        start = None
        for byte in range(size + 1):
            missing = byte < size and byte not in covered[file_id]
            if missing and start is None:
                start = byte
            elif not missing and start is not None:
                found.add((file_id, start, byte - start, sum(start <= p < byte for p in lost[file_id])))
                start = None
    return found


@QUICK
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 40), st.sampled_from([None, None, "", "ab", "é", "abcdefgh"])), max_size=14))
def test_missing_ranges(spark, rows):
    table = spark.createDataFrame(rows, "file_id bigint, byte_offset bigint, line string")
    assert {tuple(r) for r in missing_ranges(table).collect()} == gaps_of(rows)


def test_gaps_across_spans(spark, data_root):
    far = 1 << 28
    rows = [(1, 0, "ab"), (1, far, None), (1, 2 * far, "c"), (1, far // 2, None)]
    table = spark.createDataFrame(rows, "file_id bigint, byte_offset bigint, line string")
    assert [tuple(r) for r in missing_ranges(table).collect()] == [(1, 3, 2 * far - 3, 2)]
    found = missing_text(spark, f"{data_root}/odd")
    assert found.count() == found.select("file_id", "start_byte").distinct().count()
