"""Reports over recorded word-count job runs (``job_runs``, ``run_counters``).

They answer the questions of the performance study: how long each variant
takes on one machine and on the cluster, how much it shuffles, how the
task-count sweep behaves and how run time depends on its settings. Runs
are de-duplicated by ``run_id`` and counters by their key before use.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.session import fresh_dir
from wordtally.sources.tables import job_runs, run_counters, setting_trials

# The study's benchmark input; comparisons use only runs over it.
BENCH_INPUT = "input/bulk.train"

# (column, counter group, counter name) of the counters the study compares.
PIVOT_COUNTERS = [
    ("map_input_records", "TaskCounter", "MAP_INPUT_RECORDS"),
    ("map_output_records", "TaskCounter", "MAP_OUTPUT_RECORDS"),
    ("combine_input_records", "TaskCounter", "COMBINE_INPUT_RECORDS"),
    ("combine_output_records", "TaskCounter", "COMBINE_OUTPUT_RECORDS"),
    ("reduce_shuffle_bytes", "TaskCounter", "REDUCE_SHUFFLE_BYTES"),
    ("reduce_output_records", "TaskCounter", "REDUCE_OUTPUT_RECORDS"),
    ("spilled_records", "TaskCounter", "SPILLED_RECORDS"),
    ("hdfs_bytes_read", "FileSystemCounter", "HDFS_BYTES_READ"),
    ("map_phase_ms", "MAP_PHASE", "Time"),
    ("reduce_phase_ms", "REDUCE_PHASE", "Time"),
]

# Terms of the run-time model, in the order they are reported.
MODEL_TERMS = ["intercept", "ln_input_bytes", "ln_maps", "ln_reduces", "combiner", "compress"]

INT_MAX = 2147483647


def elapsed_ms() -> F.Column:
    """``finish_time - submit_time`` in whole milliseconds, truncated."""
    return F.expr("(unix_micros(finish_time) - unix_micros(submit_time)) div 1000")


def runs_with_elapsed(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Distinct runs with ``elapsed_ms``, reading only ``cols`` and the times.

    Rows equal in ``run_id`` are copies, so de-duplicating a subset of
    columns that holds ``run_id`` is exact, and the scan reads no other
    column.
    """
    needed = dict.fromkeys(("run_id", *cols, "submit_time", "finish_time"))
    return job_runs(spark, folder, *needed).withColumn("elapsed_ms", elapsed_ms())


def bench_successes(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Successful runs over the benchmark input."""
    return runs_with_elapsed(spark, folder, "status", "input_path", *cols).where(
        (F.col("status") == "SUCCEEDED") & (F.col("input_path") == BENCH_INPUT)
    )


def counter_value(group: str, name: str) -> F.Column:
    """Aggregate picking one counter out of long-form rows (copies agree)."""
    hit = (F.col("counter_group") == group) & (F.col("counter_name") == name)
    return F.max(F.when(hit, F.col("value")))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run with setting, outcome, elapsed time and MB/s for successes."""
    runs = runs_with_elapsed(
        spark, folder, "variant", "deploy", "status", "launched_maps", "launched_reduces",
        "input_bytes", "wall_ms",
    )
    mbps = F.when(
        F.col("status") == "SUCCEEDED",
        F.try_divide(F.col("input_bytes") / F.lit(1e6), F.col("elapsed_ms") / F.lit(1000.0)),
    )
    return runs.select(
        "run_id",
        "variant",
        "deploy",
        "status",
        "launched_maps",
        "launched_reduces",
        "input_bytes",
        "elapsed_ms",
        "wall_ms",
        mbps.cast("double").alias("mb_per_s"),
    )


def counter_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per run with the compared counters (null when missing).

    A single aggregation with one conditional ``max`` per counter; repeated
    counter rows are copies, so they need no separate de-duplication.
    """
    counters = run_counters(spark, folder)
    return counters.groupBy("run_id").agg(
        *[counter_value(g, n).cast("long").alias(col) for col, g, n in PIVOT_COUNTERS]
    )


def _ratio_to_base(df: DataFrame, value: str) -> DataFrame:
    """Add ``ratio_to_base``: ``value`` over the same deploy's base value."""
    per_deploy = Window.partitionBy("deploy")
    base = F.max(F.when(F.col("variant") == "base", F.col(value))).over(per_deploy)
    return df.withColumn("ratio_to_base", F.try_divide(F.col(value), base))


def shuffle_volume_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reduce-shuffle bytes per (deploy, variant) and ratio to base."""
    shuffle = (
        run_counters(spark, folder)
        .groupBy("run_id")
        .agg(counter_value("TaskCounter", "REDUCE_SHUFFLE_BYTES").alias("shuffle_bytes"))
        .where(F.col("shuffle_bytes").isNotNull())
    )
    runs = bench_successes(spark, folder, "deploy", "variant").select("run_id", "deploy", "variant")
    per_cell = (
        runs.join(shuffle, "run_id")
        .groupBy("deploy", "variant")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.avg(F.col("shuffle_bytes").cast("double")).alias("avg_shuffle_bytes"),
        )
    )
    return _ratio_to_base(per_cell, "avg_shuffle_bytes")


def variant_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Mean elapsed seconds per (deploy, variant) and ratio to base."""
    per_cell = (
        bench_successes(spark, folder, "deploy", "variant")
        .groupBy("deploy", "variant")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.avg(F.col("elapsed_ms") / F.lit(1000.0)).alias("avg_elapsed_s"),
        )
    )
    return _ratio_to_base(per_cell, "avg_elapsed_s")


def cluster_speedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per variant: mean seconds on one machine and on the cluster, and their ratio."""
    secs = F.col("elapsed_ms") / F.lit(1000.0)
    per_variant = bench_successes(spark, folder, "deploy", "variant").groupBy("variant").agg(
        F.avg(F.when(F.col("deploy") == "single", secs)).alias("single_avg_s"),
        F.avg(F.when(F.col("deploy") == "cluster", secs)).alias("cluster_avg_s"),
    )
    return per_variant.withColumn(
        "ratio", F.try_divide(F.col("cluster_avg_s"), F.col("single_avg_s"))
    )


def args_fields() -> F.Column:
    """The raw argument string, trimmed and split at runs of whitespace."""
    trimmed = F.regexp_replace(F.col("args"), r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\s+", -1)
    )


def _task_count(field: F.Column) -> F.Column:
    """A field as int when it is all decimal digits and fits an int, else null."""
    digits = field.rlike(r"^[0-9]+$")
    # Strip leading zeros before the length test so the cast cannot overflow.
    core = F.regexp_replace(field, r"^0+(?=[0-9])", "")
    fits = (F.length(core) < 10) | ((F.length(core) == 10) & (core <= F.lit(str(INT_MAX))))
    return F.when(digits & fits, core.cast("int"))


def sweep_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Successful timed runs over the benchmark input with valid M and R."""
    runs = bench_successes(spark, folder, "deploy", "variant", "wall_ms", "args").where(
        (F.col("variant") == "number") & F.col("wall_ms").isNotNull()
    )
    fields = args_fields()
    with_counts = runs.withColumn("_f", fields).where(F.size("_f") == 4).select(
        "*",
        _task_count(F.col("_f")[2]).alias("maps"),
        _task_count(F.col("_f")[3]).alias("reduces"),
    )
    return with_counts.where((F.col("maps") >= 1) & (F.col("reduces") >= 1)).drop("_f")


def sweep_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Mean wall time per (deploy, maps, reduces), the data of the heat maps."""
    cells = sweep_runs(spark, folder).groupBy("deploy", "maps", "reduces").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg(F.col("wall_ms").cast("double")).alias("avg_wall_ms"),
    )
    return cells.withColumn("inv_time", F.lit(1000.0) / F.col("avg_wall_ms"))


def best_task_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per deploy, the (maps, reduces) cell with the smallest mean wall time."""
    cells = sweep_grid(spark, folder)
    best_first = Window.partitionBy("deploy").orderBy("avg_wall_ms", "maps", "reduces")
    return (
        cells.withColumn("_r", F.row_number().over(best_first))
        .where(F.col("_r") == 1)
        .select("deploy", "maps", "reduces", "n_runs", "avg_wall_ms")
    )


def sweep_sensitivity(spark: SparkSession, folder: str, max_tasks: int = 10) -> DataFrame:
    """Whether run time reacts more to the number of maps or of reduces.

    Uses the fine sweep: cells with both counts in ``1..max_tasks``. For
    each factor the mean wall time is taken per level of that factor
    (averaging over the other); ``spread`` is the largest level mean over
    the smallest. One row per (deploy, factor); ``more_sensitive`` marks
    the factor with the larger spread in its deploy.
    """
    cells = sweep_grid(spark, folder).where(
        (F.col("maps") <= max_tasks) & (F.col("reduces") <= max_tasks)
    )
    per_factor = None
    for factor in ("maps", "reduces"):
        levels = cells.groupBy("deploy", factor).agg(F.avg("avg_wall_ms").alias("level_ms"))
        summary = levels.groupBy("deploy").agg(
            F.count(F.lit(1)).alias("n_levels"),
            F.min("level_ms").alias("min_level_ms"),
            F.max("level_ms").alias("max_level_ms"),
        ).withColumn("factor", F.lit(factor))
        per_factor = summary if per_factor is None else per_factor.unionByName(summary)
    spread = F.col("max_level_ms") / F.col("min_level_ms")
    out = per_factor.withColumn("spread", spread)
    top = F.max("spread").over(Window.partitionBy("deploy"))
    return out.withColumn("more_sensitive", (F.col("spread") == top) & (F.col("n_levels") > 1)).select(
        "deploy", "factor", "n_levels", "min_level_ms", "max_level_ms", "spread", "more_sensitive"
    )


def validate_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check each run's arguments against its variant; quarantine malformed runs.

    ``number`` needs ``in out maps reduces`` with maps and reduces decimal
    integers of at least 1 that fit an int; other variants need ``in out``.
    Invalid runs are written with their reason to ``<out>/quarantine``.
    """
    runs = job_runs(spark, folder, "run_id", "variant", "args")
    f = args_fields()
    is_number = F.col("variant") == "number"
    n_fields = F.size(f)
    maps, reduces = _task_count(f[2]), _task_count(f[3])
    reason = (
        F.when(is_number & (n_fields != 4), "field_count")
        .when(~is_number & (n_fields != 2), "field_count")
        .when(is_number & (maps.isNull() | reduces.isNull()), "not_integer")
        .when(is_number & ((maps < 1) | (reduces < 1)), "not_positive")
    )
    checked = runs.select("run_id", "variant", reason.alias("reason"), maps.alias("_m"), reduces.alias("_r"))
    valid = F.col("reason").isNull()
    result = checked.select(
        "run_id",
        "variant",
        valid.alias("valid"),
        F.when(valid & is_number, F.col("_m")).alias("maps"),
        F.when(valid & is_number, F.col("_r")).alias("reduces"),
        "reason",
    )
    target = out or fresh_dir(spark, "validate_runs")
    invalid = result.where(~F.col("valid")).join(
        job_runs(spark, folder, "variant", "deploy", "args", "submit_time"), ["run_id", "variant"]
    )
    invalid.write.mode("overwrite").parquet(f"{target}/quarantine")
    return result


def rerun_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Per output folder: submissions, first submit, last run and whether it recovered."""
    runs = job_runs(spark, folder, "output_path", "submit_time", "status")
    last = F.max(F.struct("submit_time", "run_id", "status"))
    per_path = runs.groupBy("output_path").agg(
        F.count(F.lit(1)).alias("n_submissions"),
        F.min("submit_time").alias("first_submit"),
        last.alias("_last"),
    )
    return per_path.select(
        "output_path",
        "n_submissions",
        "first_submit",
        F.col("_last.run_id").alias("last_run_id"),
        F.col("_last.status").alias("last_status"),
        ((F.col("n_submissions") > 1) & (F.col("_last.status") == "SUCCEEDED")).alias("recovered"),
    )


def combiner_reduction(spark: SparkSession, folder: str) -> DataFrame:
    """Per run with combine counters: records in and out and the share removed."""
    counters = run_counters(spark, folder)
    per_run = counters.groupBy("run_id").agg(
        counter_value("TaskCounter", "COMBINE_INPUT_RECORDS").alias("combine_in"),
        counter_value("TaskCounter", "COMBINE_OUTPUT_RECORDS").alias("combine_out"),
    )
    return per_run.where((F.col("combine_in") > 0) & F.col("combine_out").isNotNull()).select(
        F.col("run_id"),
        F.col("combine_in").cast("long"),
        F.col("combine_out").cast("long"),
        (F.lit(1.0) - F.col("combine_out") / F.col("combine_in")).alias("reduction"),
    )


def _model_design(runs: DataFrame) -> DataFrame:
    """One row per run; runs with a size, task count or time of 0 have no logarithm and are left out."""
    variant = F.col("variant")
    return runs.select(
        "deploy",
        F.lit(1.0).alias("intercept"),
        F.ln(F.col("input_bytes").cast("double")).alias("ln_input_bytes"),
        F.ln(F.col("launched_maps").cast("double")).alias("ln_maps"),
        F.ln(F.col("launched_reduces").cast("double")).alias("ln_reduces"),
        variant.isin("base", "combine").cast("double").alias("combiner"),
        (variant == "compress").cast("double").alias("compress"),
        F.ln(F.col("elapsed_ms").cast("double")).alias("y"),
    ).dropna()


def _normal_equation_solver(terms: list[str]):
    """OLS from the summed normal equations of one deploy, shipped by value."""
    k = len(terms)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        row = pdf.iloc[0]
        xtx = np.array([[row[f"xx_{i}_{j}"] for j in range(k)] for i in range(k)], dtype=float)
        xty = np.array([row[f"xy_{i}"] for i in range(k)], dtype=float)
        if np.linalg.matrix_rank(xtx) < k:
            return pd.DataFrame(
                {
                    "deploy": pd.Series([], dtype=object),
                    "term": pd.Series([], dtype=object),
                    "coef": pd.Series([], dtype="float64"),
                }
            )
        coef = np.linalg.solve(xtx, xty)
        return pd.DataFrame({"deploy": [row["deploy"]] * k, "term": list(terms), "coef": coef})

    return solve


def runtime_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-linear model of run time per deploy, fitted by least squares.

    ``ln(elapsed_ms) = intercept + ln_input_bytes*ln(input_bytes)
    + ln_maps*ln(maps) + ln_reduces*ln(reduces) + combiner*[base or combine]
    + compress*[compress]``. The sums of ``x x'`` and ``x y`` are computed
    by one distributed aggregation, so only a 6 x 6 system per deploy is
    solved. A deploy without full column rank gives no rows.
    """
    runs = runs_with_elapsed(
        spark, folder, "deploy", "variant", "status", "input_bytes", "launched_maps", "launched_reduces"
    ).where(
        (F.col("status") == "SUCCEEDED")
        & F.col("launched_maps").isNotNull()
        & F.col("launched_reduces").isNotNull()
    )
    x = _model_design(runs)
    k = len(MODEL_TERMS)
    sums = [
        F.sum(F.col(MODEL_TERMS[i]) * F.col(MODEL_TERMS[j])).alias(f"xx_{i}_{j}")
        for i in range(k)
        for j in range(k)
    ] + [F.sum(F.col(MODEL_TERMS[i]) * F.col("y")).alias(f"xy_{i}") for i in range(k)]
    normal = x.groupBy("deploy").agg(*sums)
    return normal.groupBy("deploy").applyInPandas(
        _normal_equation_solver(list(MODEL_TERMS)), schema="deploy string, term string, coef double"
    )


def factor_effects(spark: SparkSession, folder: str) -> DataFrame:
    """``(deploy, factor, level, n_pairs, time_ratio, shuffle_ratio)``: what each setting does by itself.

    Successful trials are averaged per combination of settings. A level of a
    factor (a combiner, or a codec for shuffle or output) is compared with
    the same combination without it. The ratios are geometric means over
    these pairs; combinations without a partner are left out.
    """
    trials = setting_trials(spark, folder).dropna().where("status = 'SUCCEEDED' AND elapsed_ms > 0 AND shuffle_bytes > 0")
    same = ["deploy", "input_path", "maps", "reduces"]
    factors = {"combiner": "false", "shuffle_codec": "none", "output_codec": "none"}
    cells = trials.groupBy(*same, *factors).agg(F.avg("elapsed_ms").alias("time"), F.avg("shuffle_bytes").alias("shuffle"))
    sides = F.array(
        *(
            F.struct(
                F.lit(factor).alias("factor"),
                F.col(factor).cast("string").alias("level"),
                (F.col(factor).cast("string") == off).alias("off"),
                F.struct(*(F.col(f).cast("string") for f in factors if f != factor)).cast("struct<a:string,b:string>").alias("others"),
            )
            for factor, off in factors.items()
        )
    )
    # A comparison holds one row per level of its factor.
    comparison = Window.partitionBy(*same, "factor", "others")
    pairs = cells.select(*same, "time", "shuffle", F.inline(sides))
    for value in ("time", "shuffle"):
        pairs = pairs.withColumn(f"{value}_off", F.max(F.when(F.col("off"), F.col(value))).over(comparison))
    return (
        pairs.where("NOT off AND time_off IS NOT NULL")
        .groupBy("deploy", "factor", "level")
        .agg(
            F.count("*").alias("n_pairs"),
            F.exp(F.avg(F.ln(F.col("time") / F.col("time_off")))).alias("time_ratio"),
            F.exp(F.avg(F.ln(F.col("shuffle") / F.col("shuffle_off")))).alias("shuffle_ratio"),
        )
    )
