"""Records the engine's own word counts in the job history.

The history is a folder with the tables ``job_runs``, ``task_attempts`` and
``run_counters``, so every report on past runs covers these runs as well.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import text_lines
from wordtally.operators.sinks import write_counts
from wordtally.plans.jobs import check_task_counts, uncombined_counts
from wordtally.plans.measured import fixed_session
from wordtally.session import fresh_dir
from wordtally.sources import fs
from wordtally.sources.eventlog import labelled, labelled_tasks, recorded
from wordtally.sources.tables import corpus_lines, read_table, table_path

RUN = """
    run_id string, variant string, deploy string, args string, input_path string, output_path string,
    input_bytes bigint, launched_maps int, launched_reduces int, submit_time timestamp, finish_time timestamp,
    status string, wall_ms bigint
"""


def _attempts(spark: SparkSession, log: str, job: str) -> DataFrame:
    """The run's map and reduce tasks, as ``task_attempts`` has them."""
    # The job's last stage sums and writes words; the one before it splits lines into tokens.
    tasks = labelled_tasks(spark, log).where("stages_after < 2")
    is_map, done = F.col("stages_after") == 1, F.col("status") == "SUCCEEDED"
    nth = F.row_number().over(Window.partitionBy("stages_after", "task_index").orderBy("launch_ms", "attempt"))
    moved = F.when(is_map, F.col("bytes_sent")).otherwise(F.col("bytes_fetched"))
    return (
        tasks.withColumn("attempt", nth - 1)
        .withColumn("phase", F.when(is_map, "map").otherwise("reduce"))
        .select(
            F.format_string(f"attempt_{job}_%s_%06d_%d", F.left("phase", F.lit(1)), "task_index", "attempt").alias("attempt_id"),
            F.lit(f"job_{job}").alias("run_id"),
            "phase",
            "task_index",
            "attempt",
            "host",
            "status",
            "launch_ms",
            "finish_ms",
            "run_ms",
            F.when(done, F.col("records_in")).alias("input_records"),
            F.when(done, F.col("records_out")).alias("output_records"),
            F.when(done, moved).alias("shuffle_bytes"),
            F.timestamp_millis("finish_ms").alias("reported_time"),
        )
    )


def _counters(attempts: DataFrame) -> DataFrame:
    """The run's counters, in long form; they add up its successful tasks."""
    done = F.col("status") == "SUCCEEDED"

    def total(phase: str, column: str) -> F.Column:
        return F.coalesce(F.sum(F.when(done & (F.col("phase") == phase), F.col(column))), F.lit(0))

    def launched(phase: str) -> F.Column:
        return F.count_distinct(F.when(F.col("phase") == phase, F.col("task_index")))

    values = {
        ("TaskCounter", "MAP_INPUT_RECORDS"): total("map", "input_records"),
        ("TaskCounter", "MAP_OUTPUT_RECORDS"): total("map", "output_records"),
        ("TaskCounter", "REDUCE_INPUT_RECORDS"): total("reduce", "input_records"),
        ("TaskCounter", "REDUCE_OUTPUT_RECORDS"): total("reduce", "output_records"),
        ("TaskCounter", "REDUCE_SHUFFLE_BYTES"): total("reduce", "shuffle_bytes"),
        ("JobCounter", "TOTAL_LAUNCHED_MAPS"): launched("map"),
        ("JobCounter", "TOTAL_LAUNCHED_REDUCES"): launched("reduce"),
        ("MAP_PHASE", "Time"): total("map", "run_ms"),
        ("REDUCE_PHASE", "Time"): total("reduce", "run_ms"),
    }
    rows = [
        F.struct(F.lit(group).alias("counter_group"), F.lit(name).alias("counter_name"), value.cast("bigint").alias("value"))
        for (group, name), value in values.items()
    ]
    return attempts.groupBy("run_id").agg(F.array(*rows).alias("counters")).select("run_id", F.inline("counters"))


def count_and_record(lines: DataFrame, out: str, history: str, maps: int, reduces: int, source: str) -> str:
    """Count ``lines`` in M splits into R shards under ``out`` and add the run to ``history``; returns its id.

    ``lines`` has one line per row and belongs to a session that keeps to its
    plans (:func:`wordtally.plans.measured.fixed_session`). ``source`` is where they come
    from. A run that fails is recorded with the tasks that it ran and status
    ``FAILED``, and its error is raised again. The run itself is listed last, so
    a run that is listed is complete.
    """
    m, r = check_task_counts(maps, reduces)
    spark = lines.sparkSession.newSession()
    start = time.time()
    job = f"{round(start * 1000)}_{uuid.uuid4().hex[:8]}"
    counts = uncombined_counts(lines.repartition(m), r, multiline=False)
    status, error = "SUCCEEDED", None
    with recorded(spark, f"{history}/logs/{job}") as log:
        try:
            with labelled(spark, job):
                write_counts(counts.select("word", "cnt"), out)
        except Exception as e:
            status, error = "FAILED", e
    end = time.time()
    attempts = _attempts(spark, log, job)
    attempts.coalesce(1).write.mode("append").parquet(table_path(history, "task_attempts"))
    attempts = read_table(spark, history, "task_attempts").where(F.col("run_id") == f"job_{job}")
    started = not attempts.isEmpty()
    counters = _counters(attempts)
    counters.coalesce(1).write.mode("append").parquet(table_path(history, "run_counters"))
    launched = {c.counter_name: c.value for c in counters.where("counter_group = 'JobCounter'").collect()}
    run = (
        f"job_{job}",
        "number",
        "single" if spark.sparkContext.master.startswith("local") else "cluster",
        f"{source} {out} {m} {r}",
        source,
        out,
        fs.size_bytes(spark, source),
        launched["TOTAL_LAUNCHED_MAPS"] if started else None,
        launched["TOTAL_LAUNCHED_REDUCES"] if started else None,
        start,
        end,
        status,
        round(1000 * (end - start)) if error is None else None,
    )
    times = {name: F.timestamp_micros((F.col(name) * 1_000_000).cast("bigint")) for name in ("submit_time", "finish_time")}
    spark.createDataFrame([run], RUN.replace("timestamp", "double")).withColumns(times).write.mode("append").parquet(
        table_path(history, "job_runs")
    )
    if error is not None:
        raise error
    return f"job_{job}"


def record_run(
    spark: SparkSession, folder: str, history: str | None = None, maps: object = 10, reduces: object = 10
) -> DataFrame:
    """Count the corpus, record the run in ``history`` and return its phases as recorded.

    ``(phase, n_tasks, input_records, output_records, run_ms)``. Map tasks take in
    lines and put out tokens, reduce tasks take in tokens and put out words.
    """
    m, r = check_task_counts(maps, reduces)
    history = history or fresh_dir(spark, "history")
    source = table_path(folder, "corpus_lines")
    texts = corpus_lines(fixed_session(spark, source, m), folder, "line")
    lines = texts.select(F.explode(text_lines("line")).alias("line"))
    run_id = count_and_record(lines, fresh_dir(spark, "recorded_count"), history, m, r, source)
    tasks = read_table(spark, history, "task_attempts").where((F.col("run_id") == run_id) & (F.col("status") == "SUCCEEDED"))
    once = tasks.dropDuplicates(["phase", "task_index"])
    return once.groupBy("phase").agg(
        F.count("*").alias("n_tasks"), *(F.sum(c).alias(c) for c in ("input_records", "output_records", "run_ms"))
    )
