"""Word totals from which whole files can be withdrawn without a recount.

The stored table is a sum of parts: the totals as first counted, and for each
withdrawn file its counts with a minus sign, in a partition named by the file.
Withdrawing a file again replaces its partition by an equal one, so a job that was
stopped can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counting import word_counts


def _write(parts: DataFrame, table: str) -> None:
    (
        parts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("withdrawn_file")
        .parquet(table)
    )


def _read(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema("word string, cnt bigint, withdrawn_file bigint").parquet(table)


def store_totals(counts: DataFrame, table: str) -> None:
    """Store ``(word, cnt)`` so that files can be withdrawn later."""
    _write(counts.select("word", "cnt", F.lit(None).cast("bigint").alias("withdrawn_file")), table)


def stored_totals(spark: SparkSession, table: str) -> DataFrame:
    """``(word, cnt)`` of what is left; words that occur in withdrawn files only are gone."""
    return _read(spark, table).groupBy("word").agg(F.sum("cnt").alias("cnt")).where("cnt > 0")


def withdraw_files(lines: DataFrame, table: str, file_ids: list[int]) -> DataFrame:
    """Take files out of the stored totals; ``(word, cnt_before, cnt_after)`` of every word in them.

    ``lines`` has ``file_id, line``, one row per line; only those of the given
    files are read. The files must be part of the totals.
    """
    gone = word_counts(lines.where(F.col("file_id").isin(file_ids)), by=("file_id",))
    _write(
        gone.select("word", (-F.col("cnt")).alias("cnt"), F.col("file_id").alias("withdrawn_file"))
        # A large file is written by many tasks, and a task writes few files.
        .repartitionByRange("withdrawn_file", "word"),
        table,
    )
    now = F.coalesce(F.col("withdrawn_file").isin(file_ids), F.lit(False))
    return (
        _read(lines.sparkSession, table)
        .groupBy("word")
        .agg(
            F.sum(F.when(now, 0).otherwise(F.col("cnt"))).alias("cnt_before"),
            F.sum("cnt").alias("cnt_after"),
            F.max(now).alias("held"),
        )
        .where("held")
        .drop("held")
    )
