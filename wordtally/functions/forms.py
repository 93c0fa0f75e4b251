"""What words that differ in form only have in common."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

OUTER_MARKS = r"\A[^\p{L}\p{M}\p{N}]++|(?<=[\p{L}\p{M}\p{N}])[^\p{L}\p{M}\p{N}]++\z"


def _composed_lower(words: Column) -> Column:
    """Lower case in Unicode form NFC, which Spark has no function for."""

    def convert(words: pd.Series) -> pd.Series:
        from unicodedata import normalize

        return words.map(lambda w: normalize("NFC", normalize("NFC", w).lower()), na_action="ignore")

    return F.pandas_udf(convert, "string")(words)


def word_base(word: str) -> Column:
    """A word in lower case and Unicode form NFC, without outer characters that aren't letters, marks or numbers.

    A word without any such character keeps them all. Only words with other
    characters than ASCII pass through Python.
    """
    ascii_only = F.octet_length(word) == F.char_length(word)
    lower = F.coalesce(_composed_lower(F.when(~ascii_only, F.col(word))), F.lower(word))
    bare = F.regexp_replace(lower, OUTER_MARKS, "")
    return F.when(bare == "", lower).otherwise(bare)
