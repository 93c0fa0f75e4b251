"""Reports over recorded task attempts (``task_attempts``) of word-count jobs.

Attempts are de-duplicated by ``attempt_id`` before use. Reports group by
run, phase, host or day with aggregates that combine map-side, and the
per-run time sweep uses range partitions, so no report needs one run's
attempts in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators import tasks as task_ops
from wordtally.operators.ranking import ranked
from wordtally.operators.slots import phase_lengths
from wordtally.plans.runs import counter_value
from wordtally.session import fresh_dir
from wordtally.sources.tables import job_runs, run_counters, task_attempts, task_spills

HOUR_MICROS = 3_600_000_000
DAY_MS = 86_400_000


def phase_times(spark: SparkSession, folder: str) -> DataFrame:
    """``(run_id, map_ms, reduce_ms, span_ms)`` over successful attempts."""
    attempts = task_attempts(
        spark, folder, "run_id", "phase", "status", "launch_ms", "finish_ms", "run_ms"
    )
    return task_ops.phase_times(attempts)


def straggler_tasks(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    """Successful attempts that ran more than ``factor`` times their run and phase median.

    Only (run, phase) groups with at least 3 timed successful attempts are
    judged. The median is exact (the mean of the two middle values for an
    even count). It comes from the ``percentile`` aggregate, whose partial
    buffers count distinct run times, so even a run holding a large share of
    all attempts is combined map-side; the per-group table is joined back.
    """
    ok = task_attempts(spark, folder, "run_id", "phase", "task_index", "status", "run_ms").where(
        (F.col("status") == "SUCCEEDED") & F.col("run_ms").isNotNull()
    )
    medians = (
        ok.groupBy("run_id", "phase")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile(F.col("run_ms").cast("double"), F.lit(0.5)).alias("median_ms"),
        )
        .where(F.col("n") >= 3)
    )
    return (
        ok.join(medians, ["run_id", "phase"])
        .where(F.col("run_ms") > F.lit(factor) * F.col("median_ms"))
        .select(
            "attempt_id",
            "run_id",
            "phase",
            "task_index",
            "run_ms",
            "median_ms",
            (F.col("run_ms") / F.col("median_ms")).alias("ratio"),
        )
    )


def task_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: tasks, attempts, failed and killed attempts, and retried tasks."""
    attempts = task_attempts(spark, folder, "run_id", "phase", "task_index", "status")
    per_task = attempts.groupBy("run_id", "phase", "task_index").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum((F.col("status") == "FAILED").cast("long")).alias("failed"),
        F.sum((F.col("status") == "KILLED").cast("long")).alias("killed"),
    )
    return per_task.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.sum("attempts").cast("long").alias("n_attempts"),
        F.sum("failed").cast("long").alias("n_failed"),
        F.sum("killed").cast("long").alias("n_killed"),
        F.sum((F.col("attempts") > 1).cast("long")).alias("n_retried"),
    )


def host_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per (host, UTC day of launch): attempts and busy milliseconds."""
    attempts = task_attempts(spark, folder, "host", "launch_ms", "run_ms")
    day = F.date_from_unix_date(F.floor(F.col("launch_ms") / F.lit(DAY_MS)).cast("int"))
    return attempts.groupBy("host", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.coalesce(F.sum("run_ms"), F.lit(0)).cast("long").alias("busy_ms"),
    )


def task_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the most attempts running at once and the first instant of that peak.

    Each attempt runs over ``[launch_ms, finish_ms)``. Launches add one and
    finishes remove one; at equal times finishes come first, so the running
    sum after each event never exceeds the true count at that instant. The
    running sum is computed by range partitions over ``(run, time)`` with
    per-partition offsets, so a run with a very large share of all attempts
    is still spread over many tasks.
    """
    attempts = task_attempts(spark, folder, "run_id", "launch_ms", "finish_ms").where(
        F.col("finish_ms").isNotNull()
    )
    events = attempts.select(
        "run_id",
        "attempt_id",
        F.explode(
            F.array(
                F.struct(F.col("launch_ms").alias("t"), F.lit(1).alias("d")),
                F.struct(F.col("finish_ms").alias("t"), F.lit(-1).alias("d")),
            )
        ).alias("e"),
    ).select("run_id", "attempt_id", "e.t", "e.d")
    swept = ranked(events, ["t", "d", "attempt_id"], group="run_id", weight="d")
    running = swept.select("run_id", "t", (F.col("weight_before") + F.col("d")).alias("running"))
    # Two hash aggregates: the peak per run, then its earliest instant.
    peaks = running.groupBy(F.col("run_id").alias("peak_run")).agg(
        F.max("running").alias("peak_running")
    )
    at_peak = running.join(
        peaks, (F.col("run_id") == F.col("peak_run")) & (F.col("running") == F.col("peak_running"))
    )
    return at_peak.groupBy("run_id", "peak_running").agg(F.min("t").alias("peak_at_ms")).select(
        "run_id",
        F.col("peak_running").cast("int").alias("peak_running"),
        F.col("peak_at_ms").cast("long").alias("peak_at_ms"),
    )


def counter_task_check(spark: SparkSession, folder: str) -> DataFrame:
    """Phase-time counters of timed runs against the summed task reports."""
    counters = run_counters(spark, folder)
    phase_counters = (
        counters.groupBy("run_id")
        .agg(
            counter_value("MAP_PHASE", "Time").alias("counter_map_ms"),
            counter_value("REDUCE_PHASE", "Time").alias("counter_reduce_ms"),
        )
        .where(F.col("counter_map_ms").isNotNull())
    )
    attempts = task_attempts(
        spark, folder, "run_id", "phase", "status", "launch_ms", "finish_ms", "run_ms"
    )
    sums = task_ops.phase_times(attempts).select(
        "run_id", F.col("map_ms").alias("task_map_ms"), F.col("reduce_ms").alias("task_reduce_ms")
    )
    joined = phase_counters.join(sums, "run_id", "left").select(
        "run_id",
        F.col("counter_map_ms").cast("long"),
        F.coalesce("task_map_ms", F.lit(0)).cast("long").alias("task_map_ms"),
        F.col("counter_reduce_ms").cast("long"),
        F.coalesce("task_reduce_ms", F.lit(0)).cast("long").alias("task_reduce_ms"),
    )
    matches = (F.col("counter_map_ms") == F.col("task_map_ms")) & (
        F.col("counter_reduce_ms").isNull() | (F.col("counter_reduce_ms") == F.col("task_reduce_ms"))
    )
    return joined.withColumn("matches", matches)


def late_task_reports(spark: SparkSession, folder: str, late_after_micros: int = HOUR_MICROS) -> DataFrame:
    """Attempts reported more than an hour after their run finished."""
    attempts = task_attempts(spark, folder, "run_id", "reported_time")
    runs = job_runs(spark, folder, "finish_time")
    delay_us = F.unix_micros("reported_time") - F.unix_micros("finish_time")
    return (
        attempts.join(runs, "run_id")
        .where(delay_us > F.lit(late_after_micros))
        .select("attempt_id", "run_id", F.expr("(unix_micros(reported_time) - unix_micros(finish_time)) div 1000").alias("delay_ms"))
    )


def hot_word_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, how much more the largest reduce task read than the median one.

    A large ``skew`` hints at a hot word sent whole to one reducer. Only
    successful reduce attempts with known input count; a task tried several
    times counts with its largest input.
    """
    tasks = (
        task_attempts(spark, folder, "run_id", "phase", "task_index", "status", "input_records")
        .where("phase = 'reduce' AND status = 'SUCCEEDED' AND input_records IS NOT NULL")
        .groupBy("run_id", "task_index")
        .agg(F.max("input_records").alias("records"))
    )
    hottest = F.min(F.struct((-F.col("records")).alias("records"), "task_index"))
    return (
        tasks.groupBy("run_id")
        .agg(
            F.count("*").alias("n_tasks"),
            hottest["task_index"].alias("hot_task"),
            F.max("records").alias("max_records"),
            F.percentile(F.col("records").cast("double"), F.lit(0.5)).alias("median_records"),
        )
        .withColumn("skew", F.expr("max_records / nullif(median_records, 0)"))
    )


def run_time_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Where each successful run's time went: ``(run_id, start_ms, map_ms, handover_ms, reduce_ms, end_ms)``.

    The five parts sum to the run's elapsed time. ``handover_ms`` is negative
    if reduce tasks started before the last map task ended. Runs without a
    finished map or reduce task are left out.
    """
    attempts = task_attempts(spark, folder, "run_id", "phase", "status", "launch_ms", "finish_ms").where(
        "status = 'SUCCEEDED' AND finish_ms IS NOT NULL"
    )
    spans = attempts.groupBy("run_id").agg(
        *(
            pick(F.when(F.col("phase") == phase, F.col(f"{event}_ms"))).alias(f"{phase}_{event}")
            for phase in ("map", "reduce")
            for event, pick in (("launch", F.min), ("finish", F.max))
        )
    )
    runs = job_runs(spark, folder, "status", "submit_time", "finish_time").where("status = 'SUCCEEDED'")
    return (
        runs.join(spans, "run_id")
        .where("map_launch IS NOT NULL AND reduce_launch IS NOT NULL")
        .select(
            "run_id",
            (F.col("map_launch") - F.unix_millis("submit_time")).alias("start_ms"),
            (F.col("map_finish") - F.col("map_launch")).alias("map_ms"),
            (F.col("reduce_launch") - F.col("map_finish")).alias("handover_ms"),
            (F.col("reduce_finish") - F.col("reduce_launch")).alias("reduce_ms"),
            (F.unix_millis("finish_time") - F.col("reduce_finish")).alias("end_ms"),
        )
    )


def combiner_io_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Spilled and shuffled bytes per byte of input, with and without a combiner, per deployment.

    Runs that compress their shuffle are left out. Shuffled bytes are those
    the reduce tasks received; nulls and missing reports add nothing.
    """
    runs = job_runs(spark, folder, "deploy", "variant", "status", "input_bytes").where(
        "status = 'SUCCEEDED' AND variant IN ('base', 'combine', 'number')"
    )
    attempts = task_attempts(spark, folder, "run_id", "phase", "status", "shuffle_bytes").where("status = 'SUCCEEDED'")
    moved = (
        attempts.join(task_spills(spark, folder, "spilled_bytes"), "attempt_id", "left")
        .groupBy("run_id")
        .agg(
            F.sum("spilled_bytes").alias("spilled"),
            F.sum(F.when(F.col("phase") == "reduce", F.col("shuffle_bytes"))).alias("shuffled"),
        )
    )
    none = F.lit(0).cast("long")
    return (
        runs.join(moved, "run_id", "left")
        .groupBy("deploy", (F.col("variant") != "number").alias("combiner"))
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("input_bytes").alias("input_bytes"),
            F.coalesce(F.sum("spilled"), none).alias("spilled_bytes"),
            F.coalesce(F.sum("shuffled"), none).alias("shuffle_bytes"),
        )
        .withColumn("spill_per_byte", F.expr("spilled_bytes / nullif(input_bytes, 0)"))
        .withColumn("shuffle_per_byte", F.expr("shuffle_bytes / nullif(input_bytes, 0)"))
    )


def job_history_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``(run_id, issue, n)``: what is missing or contradictory in the job history.

    ``unknown_run``: task reports or counters of a run that isn't listed;
    ``missing_task``: tasks of a successful run without a successful attempt;
    ``missing_counters``: a run that started but has no counters;
    ``launch_mismatch``: task numbers that differ between run and counters.
    Runs without any issue are written to ``out``, for comparisons to use.
    """
    runs = job_runs(spark, folder)
    attempts = task_attempts(spark, folder, "run_id", "phase", "task_index", "status")
    counters = run_counters(spark, folder).distinct()
    launched = F.when(F.col("phase") == "map", F.col("launched_maps")).otherwise(F.col("launched_reduces"))
    done = (
        attempts.where("status = 'SUCCEEDED'")
        .select("run_id", "phase", "task_index")
        .distinct()
        .join(runs.select("run_id", "launched_maps", "launched_reduces"), "run_id")
        .where((F.col("task_index") >= 0) & (F.col("task_index") < launched))
        .groupBy("run_id")
        .agg(F.count("*").alias("done"))
    )
    reported = attempts.groupBy("run_id").agg(F.count("*").alias("n_attempts"))
    counted = counters.groupBy("run_id").agg(
        F.count("*").alias("n_counters"),
        counter_value("JobCounter", "TOTAL_LAUNCHED_MAPS").alias("counted_maps"),
        counter_value("JobCounter", "TOTAL_LAUNCHED_REDUCES").alias("counted_reduces"),
    )
    none = F.lit(0).cast("long")
    known = F.col("status").isNotNull()
    expected = F.coalesce("launched_maps", none) + F.coalesce("launched_reduces", none)
    differ = sum(
        (F.col(f"counted_{kind}").isNotNull() & ~F.col(f"counted_{kind}").eqNullSafe(F.col(f"launched_{kind}"))).cast("long")
        for kind in ("maps", "reduces")
    )
    issues = {
        "unknown_run": F.when(~known, F.coalesce("n_attempts", none) + F.coalesce("n_counters", none)),
        "missing_task": F.when(F.col("status") == "SUCCEEDED", expected - F.coalesce("done", none)),
        "missing_counters": F.when(
            known & F.col("launched_maps").isNotNull() & F.col("n_counters").isNull(), F.lit(1).cast("long")
        ),
        "launch_mismatch": F.when(known, differ),
    }
    found = F.array(*(F.struct(F.lit(name).alias("issue"), n.alias("n")) for name, n in issues.items()))
    audited = (
        runs.join(reported, "run_id", "full")
        .join(counted, "run_id", "full")
        .join(done, "run_id", "left")
        .withColumn("issues", F.filter(found, lambda issue: issue["n"] > 0))
    )
    stored = fresh_dir(spark, "job_history")
    audited.select(*runs.columns, "issues").write.parquet(stored)
    audited = spark.read.parquet(stored)
    audited.where(F.size("issues") == 0).drop("issues").write.parquet(out or fresh_dir(spark, "sound_runs"))
    return audited.select("run_id", F.inline("issues"))


def slot_forecast(
    spark: SparkSession, folder: str, slots: tuple[int, ...] = (1, 2, 4, 8, 16, 32)
) -> DataFrame:
    """``(run_id, slots, est_ms)``: how long each successful run would take with other numbers of task slots.

    Reduce tasks start when all map tasks have ended. A task takes as long as its
    fastest successful attempt; runs without a timed task in both phases are left out.
    """
    runs = job_runs(spark, folder, "status").where("status = 'SUCCEEDED'")
    tasks = (
        task_attempts(spark, folder, "run_id", "phase", "task_index", "status", "run_ms")
        .where("status = 'SUCCEEDED' AND run_ms IS NOT NULL AND phase IN ('map', 'reduce')")
        .groupBy("run_id", "phase", "task_index")
        .agg(F.min("run_ms").alias("run_ms"))
        .join(runs, "run_id", "left_semi")
    )
    return (
        phase_lengths(tasks, slots)
        .groupBy("run_id", "slots")
        .agg(F.sum("ms").alias("est_ms"), F.count("*").alias("phases"))
        .where("phases = 2")
        .drop("phases")
    )
