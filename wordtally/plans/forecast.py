"""What a combined shuffle would send for any number of map tasks, worked out from one count."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import text_lines, tokenize
from wordtally.sources.tables import corpus_lines

STUDIED_MAPS = (*range(1, 11), 15, 20, 25, 30, 35)


def line_frequencies(lines: DataFrame) -> DataFrame:
    """``(n_lines, n_words, n_tokens)``: how many words are in so many lines.

    ``lines`` has text values in ``line``. The tokens of a line are added to one of
    its words, so only their sum means anything. Words in equally many lines
    are one row, so the result is far smaller than the vocabulary.
    """
    words = lines.select(F.explode(text_lines("line")).alias("line")).select(tokenize("line").alias("words"))
    once = words.select(F.size("words").alias("n"), F.posexplode(F.array_distinct("words")).alias("place", "word"))
    return (
        once.groupBy("word")
        .agg(F.count("*").alias("n_lines"), F.sum(F.when(F.col("place") == 0, F.col("n")).otherwise(0)).alias("n_tokens"))
        .groupBy("n_lines")
        .agg(F.count("*").alias("n_words"), F.sum("n_tokens").alias("n_tokens"))
    )


def combined_records(frequencies: DataFrame, maps: Iterable[int]) -> DataFrame:
    """``(maps, n_tokens, records_expected)`` for lines dealt at random over each number of map tasks.

    A task misses all of a word's d lines with probability (1 - 1/M)^d; each
    of the others sends one record for the word.
    """
    maps = sorted(set(maps))
    if not maps or maps[0] < 1:
        raise ValueError("maps must be at least 1")
    m, lines = F.col("maps"), F.col("n_lines")
    # For many tasks and few lines 1 - (1 - 1/M)^d loses digits; expm1 and log1p don't.
    sent = F.when(m == 1, 1.0).otherwise(-m * F.expm1(lines * F.log1p(-1 / m)))
    known = frequencies.select("*", F.explode(F.lit(maps)).alias("maps")).groupBy("maps").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_words") * sent).alias("records_expected")
    )
    every = frequencies.sparkSession.createDataFrame([(i,) for i in maps], "maps int")
    return every.join(known, "maps", "left").fillna(0)


def combine_forecast(spark: SparkSession, folder: str, maps: Iterable[int] = STUDIED_MAPS) -> DataFrame:
    """Records that a combined shuffle of the corpus is expected to send, for each number of map tasks."""
    return combined_records(line_frequencies(corpus_lines(spark, folder, "line")), maps)
