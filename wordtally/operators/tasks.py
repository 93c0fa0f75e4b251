"""Task-time measures over a task table ``(run_id, phase, status, launch_ms, finish_ms, run_ms)``.

The table can be recorded task attempts or tasks read from a Spark event
log (:mod:`wordtally.sources.eventlog`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def phase_times(tasks: DataFrame) -> DataFrame:
    """``(run_id, map_ms, reduce_ms, span_ms)`` over successful tasks.

    ``map_ms`` and ``reduce_ms`` add up task run time per phase (a null run
    time adds 0), as the timed job's phase counters do; they may exceed the
    span because tasks overlap. ``span_ms`` is the last finish minus the
    first launch.
    """
    ok = tasks.where(F.col("status") == "SUCCEEDED")
    run = F.coalesce(F.col("run_ms"), F.lit(0))
    return ok.groupBy("run_id").agg(
        F.sum(F.when(F.col("phase") == "map", run).otherwise(0)).cast("long").alias("map_ms"),
        F.sum(F.when(F.col("phase") == "reduce", run).otherwise(0)).cast("long").alias("reduce_ms"),
        (F.max("finish_ms") - F.min("launch_ms")).cast("long").alias("span_ms"),
    )
