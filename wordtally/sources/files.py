"""Text files as lines: folder scans and tables of stored file bytes.

Two ways in:

* :func:`read_lines` scans a folder with Spark's text source. It splits
  large plain and bzip2 files across tasks, decompresses ``.gz`` and
  ``.bz2`` by suffix, drops a leading byte-order mark and skips names
  starting with ``_`` or ``.``. A truncated compressed file fails the scan.
* :func:`file_lines` works on a table of files, one row per file with its
  path and stored bytes (a landing table, or ``binaryFile`` rows from
  :func:`read_file_table`). It applies the same rules, and it sets aside
  hidden files and compressed files whose stream is incomplete instead of
  failing, listing them in :func:`file_report`.

Decompression is the only step that runs in Python: a vectorized UDF calls
the standard library's gzip and bzip2 decoders on whole files. Plain files
never leave the JVM. Decoding, line splitting and numbering are built-in
expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.functions.text import text_lines

# A path component starting with one of these marks a hidden or marker file.
HIDDEN_COMPONENT = r"(^|/)[_.][^/]*$|(^|/)[_.][^/]*/"

_BOM = "EFBBBF"


def read_lines(spark: SparkSession, path: str | list[str], recursive: bool = True) -> DataFrame:
    """One ``line`` row per line of the text files under ``path`` (a file, folder or glob).

    The text source keeps a line's raw bytes; each malformed byte is made
    U+FFFD here, as a UTF-8 decoder would, so lines compare and group as
    valid text.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    paths = [path] if isinstance(path, str) else list(path)
    return reader.text(paths).select(F.make_valid_utf8("value").alias("line"))


def read_file_table(spark: SparkSession, path: str) -> DataFrame:
    """Files under a folder as ``(path, content)`` rows, subfolders included.

    Spark's listing already leaves out names starting with ``_`` or ``.``.
    Each file is one row, so this suits landing folders of many small files.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )


def codec_of(path: F.Column) -> F.Column:
    """Codec chosen by file suffix, as the text source chooses it."""
    return (
        F.when(path.endswith(".gz"), F.lit("gzip"))
        .when(path.endswith(".bz2"), F.lit("bzip2"))
        .otherwise(F.lit("none"))
    )


def is_hidden(path: F.Column) -> F.Column:
    """True when the file's name or any folder in its path starts with ``_`` or ``.``."""
    return path.rlike(HIDDEN_COMPONENT)


def _inflate_udf():
    """The decompression UDF, built so that it is shipped by value.

    Everything the workers run is defined inside this function, so they do
    not need this package installed.
    """

    def inflate_files(content: pd.Series, codec: pd.Series) -> pd.Series:
        import bz2
        import gzip
        import zlib

        def one(data, kind):
            if data is None:
                return None
            try:
                if kind == "gzip":
                    return gzip.decompress(data)
                if kind == "bzip2":
                    return bz2.decompress(data)
            except (EOFError, OSError, ValueError, zlib.error):
                return None
            return data

        return pd.Series([one(d, c) for d, c in zip(content, codec)], dtype=object)

    return F.pandas_udf(inflate_files, T.BinaryType())


def inflate(content: F.Column, codec: F.Column) -> F.Column:
    """Whole-file decompression; null when the compressed stream is incomplete."""
    return _inflate_udf()(content, codec)


def inflated(files: DataFrame) -> DataFrame:
    """Add ``codec`` and ``plain`` (decompressed bytes, null if unreadable).

    Plain files bypass the Python UDF entirely; only compressed rows are
    sent to it.
    """
    with_codec = files.withColumn("codec", codec_of(F.col("path")))
    plain = with_codec.where(F.col("codec") == "none").withColumn("plain", F.col("content"))
    packed = with_codec.where(F.col("codec") != "none").withColumn(
        "plain", inflate(F.col("content"), F.col("codec"))
    )
    return plain.unionByName(packed)


def decode_text(raw: F.Column) -> F.Column:
    """Bytes to text: drop a leading UTF-8 byte-order mark, malformed bytes become U+FFFD."""
    has_bom = F.substring(raw, 1, 3) == F.unhex(F.lit(_BOM))
    body = F.when(has_bom, raw.substr(F.lit(4), F.octet_length(raw))).otherwise(raw)
    return F.make_valid_utf8(body.cast("string"))


def scan_files(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, path, status, text)`` for every file of ``files``.

    ``files`` has ``path`` and ``content`` (stored bytes). ``status`` is
    ``read``, ``hidden`` or ``incomplete``; only read files have a text. Store
    the result to use both its lines and its report, so that files are
    decompressed once.
    """
    hidden = files.where(is_hidden(F.col("path"))).select(
        *keep, "path", F.lit("hidden").alias("status"), F.lit(None).cast("string").alias("text")
    )
    visible = inflated(files.where(~is_hidden(F.col("path")))).select(
        *keep,
        "path",
        F.when(F.col("plain").isNull(), "incomplete").otherwise("read").alias("status"),
        decode_text(F.col("plain")).alias("text"),
    )
    return hidden.unionByName(visible)


def scanned_lines(scanned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, path, line_no, line)`` for every line of the files that were read.

    Lines end at LF, CR or CRLF; a final line end adds no line and an empty
    file has none.
    """
    lines = scanned.select(*keep, "path", F.posexplode(text_lines("text")).alias("_i", "line"))
    return lines.select(*keep, "path", (F.col("_i") + 1).cast("long").alias("line_no"), "line")


def file_lines(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`scanned_lines` of a table of files, for use without a report."""
    return scanned_lines(scan_files(files, keep), keep)


def file_report(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`left_out` of a table of files, for use without their lines."""
    return left_out(scan_files(files, keep), keep)


def left_out(scanned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, path, reason)`` for files left out: ``hidden`` or ``incomplete``."""
    return scanned.where("status <> 'read'").select(*keep, "path", F.col("status").alias("reason"))


def compression_stats(files: DataFrame) -> DataFrame:
    """Per codec: files that decompress completely, stored and plain bytes, ratio."""
    packed = inflated(files).where((F.col("codec") != "none") & F.col("plain").isNotNull())
    per_codec = packed.groupBy("codec").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.octet_length("content")).cast("long").alias("stored_bytes"),
        F.sum(F.octet_length("plain")).cast("long").alias("plain_bytes"),
    )
    return per_codec.withColumn(
        "ratio",
        F.when(F.col("plain_bytes") != 0, F.col("stored_bytes") / F.col("plain_bytes")),
    )
