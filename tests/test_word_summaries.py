"""Stored word summaries against exact counts, for fixed and for chosen sources and days."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from wordtally.operators.counting import word_counts
from wordtally.plans import summaries
from wordtally.plans.corpus import utc_date
from wordtally.sources.tables import corpus_files, corpus_lines


def exact(spark, folder: str) -> dict[tuple, Counter]:
    """Word counts by source and day."""
    lines = corpus_lines(spark, folder, "file_id", "line", "event_time").withColumn("day", utc_date("event_time"))
    lines = lines.join(corpus_files(spark, folder, "file_id", "source"), "file_id", "left")
    out = defaultdict(Counter)
    for r in word_counts(lines, by=("source", "day")).collect():
        out[r.source, r.day][r.word] += r.cnt
    return out


def check(row, counts: Counter, k: int) -> None:
    n = counts.total()
    assert row.n_tokens == n
    assert abs(row.n_words_est - len(counts)) <= 0.02 * len(counts)
    top = {t.word: t.est_cnt for t in row.top_words}
    assert len(top) == len(row.top_words) == min(k, len(counts))
    assert [t.est_cnt for t in row.top_words] == sorted(top.values(), reverse=True)
    assert all(abs(cnt - counts[word]) <= 0.001 * n for word, cnt in top.items())
    last = sorted(counts.values(), reverse=True)[:k][-1]
    assert all(word in top for word, cnt in counts.items() if cnt > last + 0.002 * n)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_summaries_stay_within_their_bounds(spark, data_root, size):
    folder = f"{data_root}/{size}"
    want = defaultdict(Counter)
    for (source, day), counts in exact(spark, folder).items():
        for group in (("source", source), ("month", day and f"{day:%Y-%m}"), ("all", None)):
            want[group].update(counts)
    got = summaries.word_summaries(spark, folder)
    assert got.columns == ["grouped_by", "value", "n_tokens", "n_words_est", "top_words"]
    rows = {(r.grouped_by, r.value): r for r in got.collect()}
    assert rows.keys() == want.keys()
    for group, counts in want.items():
        check(rows[group], counts, 100)


def test_any_choice_of_sources_and_days(spark, sf001, tmp_path):
    stored = summaries.store_word_summaries(spark, sf001, f"{tmp_path}/summaries")
    counts = exact(spark, sf001)
    names = sorted({s for s, _ in counts if s is not None})
    days = (date(2026, 3, 10), date(2026, 4, 20))
    for sources in ([names[0], None], names[1:], [None]):
        chosen = Counter()
        for (source, day), some in counts.items():
            if source in sources and day and days[0] <= day <= days[1]:
                chosen.update(some)
        got = summaries.merged_summaries(stored, F.lit("x"), 20, sources, days).collect()
        assert len(got) == bool(chosen)
        for row in got:
            check(row, chosen, 20)
