"""Line and token generators: one row per line, per token or per pair.

These are the map side of a word count. Each is a single ``posexplode`` or
``explode`` over an array built from built-in expressions, so the whole
chain stays inside one whole-stage-codegen span with no Python in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import text_lines, tokenize


def split_lines(df: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of ``text_col``: ``(*keep, line_no, line)``.

    ``line_no`` is 1-based within the value. Null and empty values give no
    rows; ``posexplode`` (not the ``_outer`` form) drops them.
    """
    return df.select(
        *keep,
        F.posexplode(text_lines(text_col)).alias("line_pos", "line"),
    ).select(*keep, (F.col("line_pos") + 1).cast("int").alias("line_no"), "line")


def tokenize_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line with its ordered tokens and their number.

    Lines without tokens (spaces only) stay, with an empty list.
    """
    toks = tokenize(line_col)
    return lines.select(*keep, toks.alias("tokens"), F.size(toks).cast("int").alias("n_tokens"))


def emit_pairs(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``(*keep, pos, word, cnt=1)`` row per token occurrence of each line."""
    return lines.select(
        *keep,
        F.posexplode(tokenize(line_col)).alias("tok_pos", "word"),
    ).select(
        *keep,
        (F.col("tok_pos") + 1).cast("int").alias("pos"),
        "word",
        F.lit(1).cast("long").alias("cnt"),
    )


def text_words(
    df: DataFrame, text_col: str = "line", keep: tuple[str, ...] = (), multiline: bool = True
) -> DataFrame:
    """One ``(*keep, word)`` row per token of a text column.

    With ``multiline`` (stored text values) each value is split into lines
    first. Without it each value is already one line, as rows of a
    text-file scan are, so an empty value is an empty line with one empty
    token. Two plain ``explode`` steps measured faster than one explode of
    a flattened ``transform``: higher-order functions fall back to
    interpreted evaluation inside the generated code.
    """
    if multiline:
        df = df.select(*keep, F.explode(text_lines(text_col)).alias("_line"))
        text_col = "_line"
    return df.select(*keep, F.explode(tokenize(text_col)).alias("word"))
