"""Keyed sums: word totals, partial counts per chunk and their merge.

Spark plans ``groupBy(...).agg(sum)`` as a partial hash aggregate before the
exchange and a final one after it, so a hot word (one word can be a third of
all tokens) is collapsed to one row per map task before anything moves.
That map-side combine is what makes these sums safe under skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.operators.lines import text_words


def sum_by_key(df: DataFrame, key: str | list[str] = "word", value: str = "cnt") -> DataFrame:
    """Sum ``value`` per key as a 64-bit integer; null values add nothing.

    A key whose values are all null does not appear.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.sum(F.col(value).cast("long")).alias(value))
    )


def count_words(words: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per ``(*by, word)`` of a one-row-per-token frame."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_counts(
    lines: DataFrame, text_col: str = "line", by: tuple[str, ...] = (), multiline: bool = True
) -> DataFrame:
    """Token frequencies of a text column: ``(*by, word, cnt)``.

    Values are split into lines (unless ``multiline`` is False, for rows
    that are single lines already), tokenized, one row is generated per
    token and the rows are counted with a map-side partial aggregate.
    """
    return count_words(text_words(lines, text_col, keep=by, multiline=multiline), by)


def partial_counts(
    lines: DataFrame, by: tuple[str, ...], text_col: str = "line", multiline: bool = True
) -> DataFrame:
    """Counts per chunk, where a chunk is a value of the ``by`` columns.

    The result can be stored and merged later with :func:`merge_partials`.
    """
    return word_counts(lines, text_col, by, multiline)


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge stored partial counts into totals per word."""
    return sum_by_key(partials.select("word", "cnt"), "word", "cnt")
