"""Writes stored corpus lines back as text files, so that jobs on files can run on them.

Every file is rebuilt from its lines in the order of their byte offsets. Lines
are range-partitioned by file and offset, so a large file is written by many
tasks, each its own consecutive part, and no task holds a whole file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import text_lines
from wordtally.session import fresh_dir
from wordtally.sources import fs
from wordtally.sources.tables import corpus_files, corpus_lines

CODECS = ("none", "gzip", "bzip2")


def _place(spark: SparkSession, written: str, target: str) -> None:
    """Move a file's parts to its path: one part becomes the file, several stay in a folder of that name."""
    parts = fs.list_names(spark, written)
    fs.mkdirs(spark, target.rsplit("/", 1)[0])
    if not fs.rename(spark, f"{written}/{parts[0]}" if len(parts) == 1 else written, target):
        raise FileExistsError(f"{target} is in the way of a file with that path")


def export_files(lines: DataFrame, files: DataFrame, out: str) -> DataFrame:
    """``(file_id, path, n_lines, text_bytes)`` of every listed file; those with lines are written under ``out``.

    ``lines`` has ``line_id, file_id, byte_offset, line`` and ``files`` has ``file_id,
    path, codec``. Every line of a value is followed by LF; null and empty
    values have none. Files that share a path follow each other in it by id, in
    the codec of the first. ``out`` must not exist, and appears only when
    complete.
    """
    spark = lines.sparkSession
    if fs.exists(spark, out):
        raise FileExistsError(f"{out} already exists")
    # Listed files are metadata: one row for thousands of lines.
    first = files.groupBy(F.col("path").alias("_path")).agg(
        F.min("file_id").alias("place"), F.min_by("codec", "file_id").alias("codec")
    )
    if not first.where("exists(split(_path, '/'), name -> name = '..')").isEmpty():
        raise ValueError("a listed path leads out of the output folder")
    if not first.where(~F.col("codec").isin(*CODECS)).isEmpty():
        raise ValueError(f"codecs must be among {CODECS}")
    placed = files.select("file_id", "path").join(first, F.col("path") == F.col("_path")).select("file_id", "place", "codec")
    order = ("place", "file_id", "byte_offset", "line_id")
    texts = (
        lines.select("line_id", "file_id", "byte_offset", text_lines("line").alias("lines"))
        .where(F.size("lines") > 0)
        .join(placed, "file_id")
        .select(*order, "codec", F.size("lines").alias("n"), F.array_join("lines", "\n").alias("text"))
        .repartitionByRange(*order)
        .checkpoint()
    )
    staging = f"{out}.attempt-{uuid.uuid4().hex}"
    try:
        fs.mkdirs(spark, f"{staging}/files")
        for codec in CODECS:
            # The writer keeps the order of rows that come sorted by folder.
            part = texts.where(F.col("codec") == codec).sortWithinPartitions(*order).select("place", "text")
            part.write.partitionBy("place").option("compression", codec).text(f"{staging}/{codec}")
        filled = texts.select("place", "codec").distinct().join(first.select("place", "_path"), "place")
        for row in filled.toLocalIterator():
            _place(spark, f"{staging}/{row.codec}/place={row.place}", f"{staging}/files/{row._path.strip('/')}")
        if not fs.rename(spark, f"{staging}/files", out):
            raise FileExistsError(f"{out} was written by another run")
    finally:
        fs.remove_own(spark, staging)
    sizes = texts.groupBy("file_id").agg(
        F.sum("n").alias("n_lines"), F.sum(F.octet_length("text").cast("bigint") + 1).alias("text_bytes")
    )
    return files.select("file_id", "path").join(sizes, "file_id", "left").fillna(0, ["n_lines", "text_bytes"])


def export_corpus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every listed corpus file that has lines; how many lines and bytes each one got."""
    lines = corpus_lines(spark, folder, "file_id", "byte_offset", "line")
    files = corpus_files(spark, folder, "file_id", "path", "codec")
    return export_files(lines, files, out or fresh_dir(spark, "corpus_files"))
