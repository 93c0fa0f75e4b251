"""Byte ranges of corpus files that no delivered line covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.sources.tables import corpus_lines

SPAN_BYTES = 1 << 26
"""Files are searched in spans of this size, so that many tasks share a large one."""


def missing_ranges(lines: DataFrame) -> DataFrame:
    """``(file_id, start_byte, n_bytes, n_lost)``: the longest ranges of bytes that no line covers.

    ``lines`` has ``file_id, byte_offset, line``, one row per line. A line covers its
    bytes and one for its line end. A null line is lost: it covers nothing, but
    shows that the file reaches that far. ``n_lost`` counts those in the range.
    """
    start = F.col("byte_offset")
    # What matters of a line is where it starts and ends, so texts aren't shuffled.
    marks = lines.select(
        "file_id",
        start.alias("start"),
        F.when(F.col("line").isNull(), start).otherwise(start + F.octet_length("line") + 1).alias("end"),
        F.col("line").isNull().alias("lost"),
    ).withColumn("span", F.floor(F.col("start") / SPAN_BYTES))
    # How far the lines of earlier spans reach: one row for each span of a file.
    earlier = Window.partitionBy("file_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = marks.groupBy("file_id", "span").agg(F.max(F.when(~F.col("lost"), F.col("end"))).alias("end"))
    reached = spans.select("file_id", "span", F.coalesce(F.max("end").over(earlier), F.lit(0)).alias("reached"))
    # At the same byte a line comes before a lost one, which it covers.
    before = Window.partitionBy("file_id", "span").orderBy("start", "lost").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max(F.when(~F.col("lost"), F.col("end"))).over(before)
    placed = marks.join(reached, ["file_id", "span"]).select(
        "file_id", "start", "lost", F.greatest("reached", F.coalesce(covered, F.lit(0))).alias("from")
    )
    # A line after a gap ends it; lost lines in the gap, or after the last line, share its start.
    gaps = placed.where((F.col("start") > F.col("from")) | (F.col("lost") & (F.col("start") == F.col("from"))))
    return (
        gaps.groupBy("file_id", F.col("from").alias("start_byte"))
        .agg(
            (F.max(F.col("start") + F.col("lost").cast("int")) - F.col("from")).alias("n_bytes"),
            F.count_if("lost").alias("n_lost"),
        )
        .where("n_bytes > 0")
        .select("file_id", "start_byte", "n_bytes", "n_lost")
    )


def missing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Missing byte ranges of every corpus file, listed or not."""
    return missing_ranges(corpus_lines(spark, folder, "file_id", "byte_offset", "line"))
