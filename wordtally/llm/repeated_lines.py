"""Lines that repeat across documents, removed everywhere but in the first one.

A line is known by a 128-bit hash of its trimmed, lower-cased text. The hashes
are range-partitioned, with a secondary sort by document and position, and each
partition streams its sorted rows: the first one of a hash is the line's first
occurrence. A line that makes up a good part of all lines is dealt over several
ranges by document; its few first occurrences, one a range, are compared at the
end. Only hashes and positions move; what comes back to a document is a bitmap
of the lines it loses, 64 lines to a number. The hashes are checkpointed, so the
texts are read once for them.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.columns import brought_back, set_apart

BLANKS = " \t\n\x0b\f\r"
SAMPLED = 1_000_000
COMMON = 200
"""A line is common if about a million lines hold this many of it, or the whole table if it has fewer lines."""
RANGES = 64
"""Ranges over which the documents of a common line are dealt."""


def line_key(line: Column) -> Column:
    """What makes two lines equal: the text without outer blanks, A-Z in lower case."""
    text = F.btrim(line, F.lit(BLANKS))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _common(lines: DataFrame) -> list[int]:
    """Hashes of the common lines, about ``SAMPLED / COMMON`` at most. They only decide where rows go."""
    share = min(1.0, SAMPLED / max(1, lines.count()))
    some = lines if share == 1 else lines.sample(share, seed=0)
    return [r.h1 for r in some.groupBy("h1").count().where(F.col("count") >= COMMON).collect()]


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``(doc_id, text_hash, dropped, n_dropped)`` of the documents that lose lines.

    A line goes if its key has at least ``min_chars`` characters and also
    occurs in a document with a smaller ``doc_id``. Bit ``i % 64`` of
    ``dropped[i div 64]`` is set if line ``i`` goes. The hash tells apart the
    texts of rows that share a ``doc_id``.
    """
    key = F.col("key")
    lines = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
        .checkpoint()
    )
    # With an empty list ``part`` would be a constant, and the window would need another exchange.
    part = F.when(F.col("h1").isin(0, *_common(lines)), F.pmod(F.xxhash64("doc_id"), F.lit(RANGES))).otherwise(-1)
    in_order = Window.partitionBy("h1", "h2", "part").orderBy("doc_id", "pos")
    # The window needs no further exchange: it streams each range in the order of the secondary sort.
    seen = (
        lines.withColumn("part", part)
        .repartitionByRange("h1", "h2", "part")
        .withColumn("first", F.first("doc_id").over(in_order))
        .where("part >= 0 OR doc_id > first")
        .checkpoint()
    )
    # One row for each common line, so few whatever the input.
    common = seen.where("part >= 0").groupBy("h1", "h2").agg(F.min("first").alias("first_of_all"))
    repeated = seen.join(F.broadcast(common), ["h1", "h2"], "left").where(
        F.col("doc_id") > F.coalesce("first_of_all", "first")
    )
    words = (
        repeated.groupBy("doc_id", "text_hash", F.expr("pos div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, pos % 64))").alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"),
            F.max("word").alias("last"),
            F.sum(F.bit_count("bits")).alias("n_dropped"),
        )
    )
    dense = F.transform(
        F.sequence(F.lit(0).cast("bigint"), "last"),
        lambda w: F.coalesce(F.try_element_at("bits", w), F.lit(0).cast("bigint")),
    )
    return words.select("doc_id", "text_hash", dense.alias("dropped"), "n_dropped")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before dropping. A null or empty text is one
    empty line and comes back empty; a document that loses all its lines is
    kept with an empty text. Rows that share a ``doc_id`` count as one
    document, and rows without one keep all their lines. Other columns pass
    through unchanged, except that ``n_lines`` and ``n_dropped`` are replaced.
    """
    used = ("doc_id", "text")
    marks = repeated_line_bitmaps(docs, min_chars).withColumnRenamed("doc_id", "id")

    def stays(_: Column, i: Column) -> Column:
        bits = F.get("dropped", F.floor(i / 64).cast("int"))
        return F.coalesce(F.getbit(bits, i % 64), F.lit(0)) == 0

    lines = _lines(F.col("text"))
    kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.filter(lines, stays), "\n")
    )
    added = {"n_lines": F.size(lines).cast("bigint"), "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("bigint")}
    columns = [c for c in docs.columns if c not in added]
    return (
        set_apart(docs.select(*columns), *used)
        .join(marks, (F.col("doc_id") == F.col("id")) & (F.xxhash64("text") == F.col("text_hash")), "left")
        .withColumns({**added, "text": kept})
        .select(*brought_back(columns, *used), *added)
    )
