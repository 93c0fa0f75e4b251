"""Groups the spellings of a word: rare words that are one edit away from a much more frequent one.

One edit inserts, deletes or replaces one character. Two words are one edit
apart exactly if their common prefix and common suffix together reach the
longer word's length less one. Then one of the two alone covers half of it, so
words are sorted by their first half, and again by their last half, and cut
into blocks. Within a block, and between blocks that share a half, all words
are compared at once: as matrices of code points, padded to one width.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
"""A word: a run of Latin letters, accented ones included."""

BLOCK_WORDS = 256
BLOCK_CHARACTERS = 1 << 20
"""Most cells of a block's matrix, so that blocks of very long words have fewer of them."""

BLOCKS = "size int, side string, first string, last string, words array<string>, counts array<bigint>"
NEAR = "word string, n_near bigint, near_n bigint, near string"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of letters, A-Z in lower case; a null text has none."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTER_RUN), F.lit(0))).alias("word"))


def _code_points(words: list[str], width: int, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of code points, once aligned at their starts and once at their ends.

    Code points are raised by two, which leaves 0 and 1 for padding.
    """
    left = np.array(words, f"<U{width}").view("<u4").reshape(len(words), width) + 2
    lengths = np.array([len(w) for w in words])
    at = np.arange(width) - (width - lengths)[:, None]
    right = np.where(at >= 0, np.take_along_axis(left, np.maximum(at, 0), 1), pad)
    return np.where(np.arange(width) < lengths[:, None], left, pad), right


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Leading columns that each row of ``a`` has in common with each row of ``b``."""
    alike = np.ones((len(a), len(b)), bool)
    count = np.zeros(alike.shape, np.min_scalar_type(a.shape[1]))
    for x, y in zip(a.T, b.T, strict=True):
        alike &= x[:, None] == y
        if not alike.any():
            break
        count += alike
    return count


def one_edit_apart(a: list[str], b: list[str], size: int, side: str) -> np.ndarray:
    """Which words of ``a`` and ``b`` are one edit apart, the longer one having ``size`` characters.

    For side ``first`` only words with the same first half, for side ``last``
    only those with nothing but the last half in common. So a pair is found
    on one side only.
    """
    (a_left, a_right), (b_left, b_right) = _code_points(a, size, 0), _code_points(b, size, 1)
    kind = np.min_scalar_type(max(a_left.max(), b_left.max()))
    prefix = _shared(a_left.astype(kind), b_left.astype(kind)).astype(int)
    suffix = _shared(a_right[:, ::-1].astype(kind), b_right[:, ::-1].astype(kind)).astype(int)
    longest = np.maximum(np.array([len(w) for w in a])[:, None], [len(w) for w in b])
    same_half = prefix >= size // 2 if side == "first" else (suffix >= size // 2) & (prefix < size // 2)
    return same_half & (longest == size) & (prefix + suffix >= size - 1) & (prefix < size)


def _near_words(words: list[str], near: np.ndarray, others: list[str], counts: list[int]) -> Iterator[tuple]:
    """For each word with near ones: how many, and the most frequent of them with its count."""
    order = sorted(range(len(others)), key=lambda i: (-counts[i], others[i]))
    ranked = near[:, order]
    for i in np.flatnonzero(near.any(axis=1)):
        best = order[ranked[i].argmax()]
        yield words[i], int(near[i].sum()), counts[best], others[best]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows sorted by size, side and half into blocks of one size and side."""
    kind, halves, words, counts = None, [], [], []

    def block() -> pa.RecordBatch:
        values = ([kind[0]], [kind[1]], [halves[0]], [halves[-1]], [words], [counts])
        types = (pa.int32(), pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()))
        names = ("size", "side", "first", "last", "words", "counts")
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names)

    for batch in batches:
        for size, side, half, word, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            full = len(words) >= BLOCK_WORDS or (len(words) + 1) * size > BLOCK_CHARACTERS
            if words and (full or kind != (size, side)):
                yield block()
                halves, words, counts = [], [], []
            kind = size, side
            halves.append(half)
            words.append(word)
            counts.append(n)
    if words:
        yield block()


def _near_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())
    names = ("word", "n_near", "near_n", "near")
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _within_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            near = one_edit_apart(row["words"], row["words"], row["size"], row["side"])
            yield _near_batch(list(_near_words(row["words"], near, row["words"], row["counts"])))


def _between_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            near = one_edit_apart(row["words"], row["others"], row["size"], row["side"])
            found = list(_near_words(row["words"], near, row["others"], row["other_counts"]))
            yield _near_batch(found + list(_near_words(row["others"], near.T, row["words"], row["counts"])))


def near_words(counted: DataFrame) -> DataFrame:
    """``(word, n_near, near_n, near)``: words one edit away, how many and the most frequent one.

    ``counted`` has one row ``(word, n)`` per word and is read twice. Of equally
    frequent near words the one with the smallest code points is taken. Words
    without near ones are absent.
    """
    # A word meets longer ones, and those as long as itself, among the words of that size.
    sizes = F.array(F.char_length("word"), F.char_length("word") + 1)
    sides = F.array(
        F.struct(F.lit("first").alias("side"), F.expr("left(word, size div 2)").alias("half")),
        F.struct(F.lit("last").alias("side"), F.expr("right(word, size div 2)").alias("half")),
    )
    keyed = (
        counted.select("word", "n", F.explode(sizes).alias("size"))
        .select("size", F.inline(sides), "word", "n")
        .select("size", "side", "half", "word", "n")
    )
    order = ("size", "side", "half", "word")
    blocks = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks, BLOCKS).checkpoint()
    later = blocks.select(
        "size", "side", F.col("first").alias("last"), F.col("words").alias("others"), F.col("counts").alias("other_counts")
    )
    # A half shared by very many words fills many blocks; their pairs are dealt over all tasks.
    pairs = (
        blocks.join(later, ["size", "side", "last"])
        .where((F.col("first") < F.col("last")) | (F.get("words", F.lit(0)) < F.get("others", F.lit(0))))
        .repartition(F.get("words", F.lit(0)), F.get("others", F.lit(0)), "size", "side")
    )
    found = blocks.mapInArrow(_within_blocks, NEAR).unionByName(pairs.mapInArrow(_between_blocks, NEAR))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", (-F.col("best.n")).alias("near_n"), "best.near")
    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the end of the chain of forms that starts at each word.

    Each round doubles the steps taken, and a form is always more frequent
    than its word, so chains are short and end.
    """
    reached = forms.withColumn("root", F.col("form")).checkpoint()
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = reached.join(ahead, "root", "left").checkpoint()
        if longer.where("further IS NOT NULL").isEmpty():
            return reached
        reached = longer.withColumn("root", F.coalesce("further", "root")).drop("further")


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``: for each word, the word that it is likely a variant of.

    ``words`` has one row per occurrence in its column ``word``. Words with
    fewer than ``min_length`` characters or ``min_count`` occurrences are left
    out, and so are nulls. ``form`` is the most frequent word one edit away, if
    it is at least ``times`` as frequent, else null; ``root`` is where forms
    lead in the end, the word itself if it has none. ``n`` and ``form_n`` are
    occurrences, ``n_near`` counts the words one edit away. Equally frequent
    forms are told apart by code points. Other columns are ignored.
    """
    counted = (
        words.where(F.char_length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
        .checkpoint()
    )
    known = counted.join(near_words(counted), "word", "left").checkpoint()
    forms = known.where(F.col("near_n") >= times * F.col("n")).select(
        "word", F.col("near").alias("form"), F.col("near_n").alias("form_n")
    )
    return known.join(_with_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
