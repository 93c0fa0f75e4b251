"""Registered queries against their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from wordtally.plans import chunks, chunks_sql, corpus, corpus_sql, runs, runs_sql, tasks, tasks_sql

TABLES = ["corpus_lines", "corpus_files", "job_runs", "task_attempts", "run_counters", "chunk_counts", "task_spills", "setting_trials"]

CASES = [
    (corpus.word_count, corpus_sql.WORD_TOTALS_SQL),
    (corpus.word_count_combined, corpus_sql.WORD_TOTALS_SQL),
    (corpus.word_count_compressed, corpus_sql.WORD_TOTALS_SQL),
    (corpus.word_count_parallel, corpus_sql.WORD_COUNT_PARALLEL_SQL),
    (corpus.word_count_restart, corpus_sql.WORD_TOTALS_SQL),
    (corpus.write_counts_text, corpus_sql.WRITE_COUNTS_TEXT_SQL),
    (corpus.write_counts_bzip2, corpus_sql.WRITE_COUNTS_TEXT_SQL),
    (corpus.split_lines, corpus_sql.SPLIT_LINES_SQL),
    (corpus.tokenize_lines, corpus_sql.TOKENIZE_LINES_SQL),
    (corpus.emit_pairs, corpus_sql.EMIT_PAIRS_SQL),
    (corpus.partial_counts, corpus_sql.PARTIAL_COUNTS_SQL),
    (corpus.word_count_by_file, corpus_sql.WORD_COUNT_BY_FILE_SQL),
    (corpus.word_count_by_day, corpus_sql.WORD_COUNT_BY_DAY_SQL),
    (corpus.record_counts, corpus_sql.RECORD_COUNTS_SQL),
    (corpus.combine_gain, corpus_sql.COMBINE_GAIN_SQL),
    (corpus.hot_word_share, corpus_sql.HOT_WORD_SHARE_SQL),
    (corpus.assign_shards, corpus_sql.ASSIGN_SHARDS_SQL),
    (corpus.sort_shards, corpus_sql.SORT_SHARDS_SQL),
    (corpus.shard_load, corpus_sql.SHARD_LOAD_SQL),
    (corpus.top_words, corpus_sql.TOP_WORDS_SQL),
    (corpus.vocabulary_growth, corpus_sql.VOCABULARY_GROWTH_SQL),
    (corpus.ingest_lines, corpus_sql.INGEST_LINES_SQL),
    (runs.run_summary, runs_sql.RUN_SUMMARY_SQL),
    (runs.counter_pivot, runs_sql.COUNTER_PIVOT_SQL),
    (runs.shuffle_volume_comparison, runs_sql.SHUFFLE_VOLUME_COMPARISON_SQL),
    (runs.variant_comparison, runs_sql.VARIANT_COMPARISON_SQL),
    (runs.cluster_speedup, runs_sql.CLUSTER_SPEEDUP_SQL),
    (runs.sweep_grid, runs_sql.SWEEP_GRID_SQL),
    (runs.best_task_counts, runs_sql.BEST_TASK_COUNTS_SQL),
    (runs.validate_runs, runs_sql.VALIDATE_RUNS_SQL),
    (runs.rerun_outcome, runs_sql.RERUN_OUTCOME_SQL),
    (runs.combiner_reduction, runs_sql.COMBINER_REDUCTION_SQL),
    (tasks.phase_times, tasks_sql.PHASE_TIMES_SQL),
    (tasks.straggler_tasks, tasks_sql.STRAGGLER_TASKS_SQL),
    (tasks.task_retries, tasks_sql.TASK_RETRIES_SQL),
    (tasks.host_load, tasks_sql.HOST_LOAD_SQL),
    (tasks.task_concurrency, tasks_sql.TASK_CONCURRENCY_SQL),
    (tasks.counter_task_check, tasks_sql.COUNTER_TASK_CHECK_SQL),
    (tasks.late_task_reports, tasks_sql.LATE_TASK_REPORTS_SQL),
    (chunks.sum_chunk_counts, chunks_sql.SUM_CHUNK_COUNTS_SQL),
    (chunks.merge_chunk_counts, chunks_sql.MERGE_CHUNK_COUNTS_SQL),
    (corpus.word_pairs, corpus_sql.WORD_PAIRS_SQL),
    (tasks.hot_word_skew, tasks_sql.HOT_WORD_SKEW_SQL),
    (chunks.delivery_changes, chunks_sql.DELIVERY_CHANGES_SQL),
    (tasks.run_time_breakdown, tasks_sql.RUN_TIME_BREAKDOWN_SQL),
    (tasks.combiner_io_savings, tasks_sql.COMBINER_IO_SAVINGS_SQL),
    (tasks.job_history_audit, tasks_sql.JOB_HISTORY_AUDIT_SQL),
    (runs.factor_effects, runs_sql.FACTOR_EFFECTS_SQL),
    (corpus.source_keywords, corpus_sql.SOURCE_KEYWORDS_SQL),
    (chunks.upsert_chunk_counts, chunks_sql.UPSERT_CHUNK_COUNTS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, tables, query, sql):
    folder, con = tables
    df = query(spark, folder)
    res = con.execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert rows(tuple(r) for r in df.collect()) == rows(res.fetchall())
