"""Distributed row positions: 1-based ranks without a single-task window.

A window ``row_number()`` with no ``partitionBy`` moves every row into one
task. Here each partition numbers its own rows and a small table of
per-partition row counts (one row per partition, so its size is bounded by
the partition count, not the data) turns local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in the frame's current order.

    The order is partition by partition, row by row, so ``df`` must be
    deterministic in how its rows are laid out: a file scan (as when a
    written file is read back), or a frame checkpointed after sorting.
    """
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))
    )
    # One row per partition: bounded by the partition count, not the data.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    joined = tagged.join(F.broadcast(offsets), "_part")
    pos = F.col("_off") + F.col("_local") + 1
    return joined.withColumn(name, pos.cast("long")).drop("_part", "_local", "_off")
