"""Streaming totals and windowed counts over made-up arrivals, with restarts."""

from __future__ import annotations

import collections
import datetime as dt
import os
import shutil

from wordtally.streaming import word_totals as stream

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def arrivals():
    """Made-up lines in three arrivals; line 2 is redelivered, line 5 is late."""
    h = dt.timedelta(hours=1)
    first = [
        (1, 1, 0, "a b a", T0 + 10 * h, T0 + 10 * h),
        (2, 1, 6, "b  c\n\n", T0 + 10 * h, T0 + 10 * h),
        (3, 1, 12, None, T0 + 11 * h, T0 + 11 * h),
    ]
    second = [
        (2, 1, 6, "b  c\n\n", T0 + 10 * h, T0 + 12 * h),
        (4, 2, 0, "a\r\nz ", T0 + 12 * h, T0 + 12 * h),
        (5, 2, 5, "late words", T0 + 2 * h, T0 + 12 * h),
    ]
    third = [(6, 3, 0, "   ", T0 + 13 * h, T0 + 13 * h), (7, 3, 4, "c", T0 + 12 * h, T0 + 13 * h)]
    # a day later: moves the watermark past the earlier windows
    fourth = [(8, 4, 0, "q", T0 + 40 * h, T0 + 40 * h)]
    return [first, second, third, fourth]


def write_arrival(spark, rows, staging, source, i):
    df = spark.createDataFrame(rows, stream.LINE_SCHEMA)
    df.coalesce(1).write.parquet(f"{staging}/{i}")
    part = [n for n in os.listdir(f"{staging}/{i}") if n.startswith("part-")][0]
    os.makedirs(source, exist_ok=True)
    shutil.move(f"{staging}/{i}/{part}", f"{source}/arrival-{i}.parquet")


def test_totals_and_windows_survive_restarts(spark, tmp_path):
    source, staging = str(tmp_path / "source"), str(tmp_path / "staging")
    for i, rows in enumerate(arrivals()):
        write_arrival(spark, rows, staging, source, i)
        stream.start_word_totals(
            stream.line_stream(spark, source), str(tmp_path / "totals"), str(tmp_path / "ck1")
        ).awaitTermination()
        for q in stream.start_windowed_counts(
            stream.line_stream(spark, source), str(tmp_path / "win"), str(tmp_path / "ck2")
        ):
            q.awaitTermination()
    totals = {r.word: r.cnt for r in stream.word_totals(spark, str(tmp_path / "totals")).collect()}
    assert totals == {"a": 3, "b": 2, "": 2, "c": 2, "z": 1, "late": 1, "words": 1, "q": 1}
    windows = collections.Counter()
    for r in stream.windowed_counts(spark, str(tmp_path / "win")).collect():
        windows[(r.window_start.hour, r.word)] = r.cnt
    early = {
        (10, "a"): 2, (10, "b"): 2, (10, ""): 2, (10, "c"): 1,
        (12, "a"): 1, (12, "z"): 1, (12, "c"): 1,
    }
    assert windows == {**early, (16, "q"): 1}
    closed = collections.Counter()
    for r in stream.closed_windows(spark, str(tmp_path / "win")).collect():
        assert (r.window_start.hour, r.word) not in closed
        closed[(r.window_start.hour, r.word)] = r.cnt
    assert closed == early
    late = [r.line_id for r in stream.late_lines(spark, str(tmp_path / "win")).collect()]
    assert late == [5]


def test_totals_with_a_redelivery_horizon(spark, tmp_path):
    source, staging = str(tmp_path / "source"), str(tmp_path / "staging")
    for i, rows in enumerate(arrivals()):
        write_arrival(spark, rows, staging, source, i)
        stream.start_word_totals(
            stream.line_stream(spark, source),
            str(tmp_path / "totals"),
            str(tmp_path / "ck"),
            redelivery_horizon="30 days",
        ).awaitTermination()
    totals = {r.word: r.cnt for r in stream.word_totals(spark, str(tmp_path / "totals")).collect()}
    assert totals == {"a": 3, "b": 2, "": 2, "c": 2, "z": 1, "late": 1, "words": 1, "q": 1}


def test_totals_read_few_batches_however_many_there_are(spark, tmp_path):
    log = stream.BatchLog(str(tmp_path / "totals"), ("word",))
    for batch in range(23):
        rows = [("every", batch), (f"only {batch}", 1)]
        log.write(spark.createDataFrame(rows, "word string, cnt bigint").coalesce(1), batch)
        # A replayed batch changes nothing.
        log.write(spark.createDataFrame([("every", -1)], "word string, cnt bigint"), batch)
    assert len(log.committed_paths(spark)) == 4
    totals = {r.word: r.cnt for r in stream.word_totals(spark, log.root).collect()}
    assert totals == {"every": 22} | {f"only {batch}": 1 for batch in range(23)}
