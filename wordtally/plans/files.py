"""Queries over landed text files stored as a table (``raw_files``).

Each row of ``raw_files`` is one file: its path in the landing folder, its
stored bytes and its codec. The queries read them the way a text-file scan
reads a folder (see :mod:`wordtally.sources.files`), without copying the
bytes out to a file system first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counting import word_counts
from wordtally.operators.sinks import read_counts, write_counts
from wordtally.session import fresh_dir
from wordtally.sources.files import compression_stats, left_out, scan_files, scanned_lines
from wordtally.sources.tables import read_table


def raw_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_files", "blob_id", "path", "content")


def _scanned(spark: SparkSession, folder: str) -> DataFrame:
    """The files with their text and status, decompressed once and stored."""
    stored = fresh_dir(spark, "scanned_files")
    scan_files(raw_files(spark, folder), keep=("blob_id",)).write.parquet(stored)
    return spark.read.parquet(stored)


def scan_lines(spark: SparkSession, folder: str, report_out: str | None = None) -> DataFrame:
    """``(blob_id, path, line_no, line)`` for every line of every readable, visible file.

    Skipped (hidden) and unreadable (incomplete stream) files are written
    with their reason to ``report_out``.
    """
    files = _scanned(spark, folder)
    left_out(files, keep=("blob_id",)).write.mode("errorifexists").parquet(
        report_out or fresh_dir(spark, "scan_report")
    )
    return scanned_lines(files, keep=("blob_id",))


def word_count_from_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Word totals over all readable, visible files, written as ``word<TAB>cnt`` text.

    The unreadable files are listed with their paths in ``<out>/../unreadable``.
    """
    files = _scanned(spark, folder)
    base = out or fresh_dir(spark, "word_count_from_files")
    (
        left_out(files)
        .where(F.col("reason") == "incomplete")
        .write.mode("errorifexists")
        .parquet(f"{base}/unreadable")
    )
    write_counts(word_counts(scanned_lines(files), "line", multiline=False), f"{base}/counts")
    return read_counts(spark, f"{base}/counts")


def compression_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Per codec (gzip, bzip2): complete files, stored and plain bytes, stored/plain."""
    return compression_stats(raw_files(spark, folder)).select(
        "codec", "n_files", "stored_bytes", "plain_bytes", "ratio"
    )
