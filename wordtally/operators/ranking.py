"""Global ranks and running totals over a sorted vocabulary, computed in parallel.

A window with ``orderBy`` but no (or a coarse) ``partitionBy`` sorts every
row of a group in one task. Instead the rows are range-partitioned on the
sort key into many balanced partitions and checkpointed, so partition
numbers are fixed. Each partition is ranked by a window that covers only
that partition, and a small table of per-partition sizes (one row per
partition and group, bounded by the partition count times the group count)
turns local ranks and sums into global ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per range partition when the width is derived from the data.
ROWS_PER_PARTITION = 2_000_000


def ranked(
    df: DataFrame,
    order: list[str],
    group: str | None = None,
    weight: str | None = None,
    partitions: int | None = None,
    stable: bool = False,
) -> DataFrame:
    """Add ``pos`` (1-based rank by ``order`` within ``group``) and, given
    ``weight``, ``weight_before`` (sum of ``weight`` over earlier rows).

    ``order`` (with ``group``) must identify rows uniquely so ranks are
    deterministic. The input is checkpointed first (unless ``stable`` says
    it already reads from stored files) and counted, and the number of range
    partitions grows with it: at most about :data:`ROWS_PER_PARTITION`
    rows each, never fewer than ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    base = df if stable else df.checkpoint(eager=True)
    if partitions:
        n_parts = partitions
    else:
        default = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_parts = max(default, math.ceil(base.count() / ROWS_PER_PARTITION))
    gcols = [group] if group else []
    laid = (
        base.repartitionByRange(n_parts, *gcols, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w_local = Window.partitionBy("_part", *gcols).orderBy(*order)
    local = laid.withColumn("_rn", F.row_number().over(w_local))
    size_aggs = [F.count(F.lit(1)).alias("_n")]
    if weight:
        local = local.withColumn(
            "_wl",
            F.sum(weight).over(w_local.rowsBetween(Window.unboundedPreceding, -1)),
        )
        size_aggs.append(F.sum(weight).alias("_w"))
    sizes = laid.groupBy("_part", *gcols).agg(*size_aggs)
    earlier = (
        Window.partitionBy(*gcols).orderBy("_part")
        if gcols
        else Window.orderBy("_part")
    ).rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")]
    if weight:
        offset_cols.append(F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_woff"))
    offsets = sizes.select("_part", *gcols, *offset_cols)
    out = local.join(offsets, ["_part", *gcols])
    out = out.withColumn("pos", (F.col("_off") + F.col("_rn")).cast("long"))
    drop = ["_part", "_rn", "_off"]
    if weight:
        out = out.withColumn(
            "weight_before", (F.col("_woff") + F.coalesce(F.col("_wl"), F.lit(0))).cast("long")
        )
        drop += ["_wl", "_woff"]
    return out.drop(*drop)
