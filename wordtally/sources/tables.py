"""Readers for the stored tables the jobs work on.

Each reader takes the folder holding the Parquet tables and selects only the
columns its callers need, so the scan reads no other column. Delivery
repeats are removed by key: rows equal in their key are exact copies, so
one row per key is the true content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *cols: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*cols) if cols else df


def unique_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Keep one row of each group of exact copies that share ``key``.

    Rows equal in the key are copies, so a distinct over the selected
    columns keeps one per key. Spark runs it as a partial hash aggregate in
    every map task, then an exchange, then the final aggregate: copies in
    the same task collapse before anything moves, so even a key repeated
    for a third of all rows sends at most one row per map task.
    """
    return df.distinct()


def corpus_lines(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``corpus_lines`` with redelivered copies removed (one row per line_id)."""
    cols = cols or ("line_id", "file_id", "byte_offset", "line", "event_time", "ingest_time")
    if "line_id" not in cols:
        cols = ("line_id", *cols)
    df = read_table(spark, folder, "corpus_lines", *cols)
    return unique_by_key(df, "line_id")


def corpus_files(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``corpus_files``; file_id is unique in it."""
    return read_table(spark, folder, "corpus_files", *cols)


def job_runs(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``job_runs`` with repeated rows removed (one row per run_id)."""
    if cols and "run_id" not in cols:
        cols = ("run_id", *cols)
    return unique_by_key(read_table(spark, folder, "job_runs", *cols), "run_id")


def task_attempts(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``task_attempts`` with repeated reports removed (one row per attempt_id)."""
    if cols and "attempt_id" not in cols:
        cols = ("attempt_id", *cols)
    return unique_by_key(read_table(spark, folder, "task_attempts", *cols), "attempt_id")


def run_counters(spark: SparkSession, folder: str) -> DataFrame:
    """``run_counters`` in long form, repeats included.

    Rows equal in ``(run_id, counter_group, counter_name)`` are copies with
    the same value, so readers that pick a counter with a conditional
    ``max`` need no separate de-duplication (and no extra shuffle).
    """
    return read_table(spark, folder, "run_counters", "run_id", "counter_group", "counter_name", "value")


def chunk_counts(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``chunk_counts`` as stored, repeats included."""
    return read_table(spark, folder, "chunk_counts", *cols)


def task_spills(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``task_spills`` with repeated reports removed (one row per attempt_id)."""
    return unique_by_key(read_table(spark, folder, "task_spills", "attempt_id", *cols), "attempt_id")


def setting_trials(spark: SparkSession, folder: str) -> DataFrame:
    """``setting_trials`` with repeated rows removed (one row per trial_id)."""
    return unique_by_key(read_table(spark, folder, "setting_trials"), "trial_id")
