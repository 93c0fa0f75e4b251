"""Partitioned outputs: reruns change nothing, a recounted day replaces only itself."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from wordtally.plans import corpus, tasks


def listing(root: str) -> set[str]:
    out = set()
    for dirpath, _, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                out.add(os.path.relpath(dirpath, root))
    return out


def test_ingest_twice_changes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    first = sorted(tuple(r) for r in corpus.ingest_lines(spark, sf001, out).collect())
    dirs = listing(out)
    second = sorted(tuple(r) for r in corpus.ingest_lines(spark, sf001, out).collect())
    assert first == second and listing(out) == dirs
    stored = spark.read.parquet(out)
    assert stored.where("status = 'quarantine'").count() > 0
    assert stored.where("status = 'good' AND line IS NULL").count() == 0
    assert "ingest_day" in stored.columns


def test_recounting_a_day_replaces_only_that_day(spark, sf001, tmp_path):
    out = str(tmp_path / "by_day")
    full = corpus.word_count_by_day(spark, sf001, out)
    days = sorted({r.day for r in full.select("day").distinct().collect()})
    kept = full.where(full.day != days[0]).count()
    first_day = sorted(tuple(r) for r in full.where(full.day == days[0]).collect())
    again = corpus.word_count_by_day(spark, sf001, out, days=days[:1])
    assert again.where(again.day != days[0]).count() == kept
    assert sorted(tuple(r) for r in again.where(again.day == days[0]).collect()) == first_day


def test_late_lines_recount_only_their_days(spark, tmp_path):
    def at(day: int, hour: int = 0) -> datetime:
        return datetime(2026, 3, day, hour, tzinfo=timezone.utc)

    shape = "line_id bigint, line string, event_time timestamp"
    old = spark.createDataFrame([(1, "a b a", at(1)), (2, "c", at(2)), (3, None, at(3))], shape)
    late = spark.createDataFrame([(4, "b d", at(1, 23)), (5, "", at(3)), (6, "e", at(4))], shape)
    table = str(tmp_path / "by_day")
    corpus.store_day_counts(corpus.day_counts(old), table)
    untouched = set((tmp_path / "by_day" / "day=2026-03-02").iterdir())

    def recount(**chosen) -> list:
        return sorted(tuple(r)[1:] for r in corpus.recount_days(old.union(late), late, table, **chosen).collect())

    assert recount(days=[at(4).date()]) == [(1, 0, 1, 1)]
    assert recount() == [(1, 0, 0, 0), (1, 1, 1, 0), (1, 3, 5, 1)]
    assert recount() == [(1, 0, 0, 0), (1, 1, 1, 0), (1, 5, 5, 0)]
    stored = sorted(tuple(r) for r in corpus.read_day_counts(spark, table).collect())
    assert stored == sorted(tuple(r) for r in corpus.day_counts(old.union(late)).collect())
    assert set((tmp_path / "by_day" / "day=2026-03-02").iterdir()) == untouched
    assert corpus.recount_days(old, old.limit(0), table).count() == 0


def test_a_line_whose_file_is_listed_later_appears_once(spark, odd, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "ingest")
    spark.read.parquet(f"{odd}/corpus_lines.parquet").write.parquet(f"{folder}/corpus_lines.parquet")
    files = spark.read.parquet(f"{odd}/corpus_files.parquet")
    files.where("file_id <> 1").write.parquet(f"{folder}/corpus_files.parquet")
    before = corpus.ingest_lines(spark, folder, out)
    n, bad = before.count(), before.where("reason = 'unknown_file'").count()
    files.where("file_id = 1").write.mode("append").parquet(f"{folder}/corpus_files.parquet")
    after = corpus.ingest_lines(spark, folder, out)
    assert after.count() == after.select("line_id").distinct().count() == n
    assert after.where("reason = 'unknown_file'").count() < bad


def test_empty_corpus_gives_empty_tables(spark, odd, tmp_path):
    folder = str(tmp_path)
    for name in ("corpus_lines", "corpus_files"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus.ingest_lines(spark, folder).count() == 0
    assert corpus.word_count_by_day(spark, folder).count() == 0


def test_audit_keeps_the_sound_runs(spark, sf001, tmp_path):
    out = str(tmp_path / "sound")
    flawed = {r.run_id for r in tasks.job_history_audit(spark, sf001, out).collect()}
    sound = [r.run_id for r in spark.read.parquet(out).collect()]
    every = {r.run_id for r in spark.read.parquet(f"{sf001}/job_runs.parquet").select("run_id").collect()}
    assert sound and len(sound) == len(set(sound)) and set(sound) == every - flawed
