"""Runs that are measured and recorded: their laws, and the history reports over them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from wordtally.plans import corpus, tasks
from wordtally.plans.history import count_and_record, record_run
from wordtally.session import fresh_dir
from wordtally.sources.tables import read_table


@pytest.fixture(scope="module")
def totals(spark, sf001):
    return corpus.record_counts(spark, sf001).first()


def test_recorded_runs_pass_the_history_reports(spark, sf001, totals):
    history = fresh_dir(spark, "history")
    for maps in (3, 5):
        rows = {r.phase: r for r in record_run(spark, sf001, history, maps, 4).collect()}
        assert (rows["map"].n_tasks, rows["reduce"].n_tasks) == (maps, 4)
        assert (rows["map"].input_records, rows["map"].output_records) == (totals.n_lines, totals.n_tokens)
        assert (rows["reduce"].input_records, rows["reduce"].output_records) == (totals.n_tokens, totals.n_words)
    assert read_table(spark, history, "job_runs").count() == 2
    assert tasks.job_history_audit(spark, history).count() == 0
    assert [r.matches for r in tasks.counter_task_check(spark, history).collect()] == [True, True]


def test_a_failed_run_is_recorded(spark, sf001):
    history = fresh_dir(spark, "history")
    lines = spark.range(4).select(F.raise_error(F.lit("broken line")).cast("string").alias("line"))
    with pytest.raises(Exception, match="broken line"):
        count_and_record(lines, fresh_dir(spark, "failed"), history, 2, 2, f"{sf001}/corpus_lines.parquet")
    run = read_table(spark, history, "job_runs").first()
    assert (run.status, run.wall_ms) == ("FAILED", None)
    assert tasks.job_history_audit(spark, history).count() == 0
