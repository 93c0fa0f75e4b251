"""Passages that repeat across documents, found by naming their windows and cut out.

A passage is repeated if a window of ``WINDOW`` consecutive words also starts
in a document with a smaller id. Comparing every window of a corpus would move
more data than the corpus holds, so most are ruled out first:

1. Every gap between two words is named by a hash of the words next to it, and
   ranked by whether it would outlast two rounds of merging runs and pairs of
   equal words. Both depend only on the few words around the gap, so equal
   passages have the same names and ranks in all documents.
2. Each window is represented by the best-ranked gap inside it. Windows share
   representatives with their neighbours, so there is about one for every five
   words.
3. Names held by one document only rule out all their windows. The windows of
   shared names are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordtally.llm.texts import byte_texts

WINDOW = 13
REACH = 3
"""Words on either side of a gap that its name covers; two rounds look no further than two."""

BYTES_AT_ONCE = 1 << 20
"""Text of consecutive documents that is handled together, to bound memory."""

FACTOR = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(WINDOW, FACTOR), dtype=np.uint64)
HOLDERS = "name bigint, doc_id bigint, known tinyint, apart bigint"

BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
LONG_WORD = 64
"""Words of more bytes are hashed one by one."""
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each number with every bit depending on all its bits; different numbers stay different."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ x >> np.uint64(33)) * np.uint64(factor)
    return x ^ x >> np.uint64(33)


class Words:
    """The words of some texts, as places in the joined bytes.

    The words of text ``i`` are those from ``edges[i]`` up to ``edges[i + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        # Blanks around each text, and enough at the end to read eight bytes from the start of any word.
        self.data = np.frombuffer(b"\n".join([b"", *texts, b"\n" * 8]), np.uint8)
        blank = BLANK[self.data]
        turns = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        self.starts, self.ends = turns[::2], turns[1::2]
        self.edges = np.searchsorted(self.starts, np.cumsum([1, *(len(text) + 1 for text in texts)]))
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.edges))
        self.inside = self.owner[: 1 - WINDOW] == self.owner[WINDOW - 1 :]
        """Whether the window from each word on lies in one text."""

    def names(self) -> np.ndarray:
        """Hash of each word, taken eight bytes at a time over all words."""
        sizes = self.ends - self.starts
        names = sizes.astype(np.uint64) * FACTOR
        eights = np.lib.stride_tricks.sliding_window_view(self.data, 8)
        for done in range(0, LONG_WORD, 8):
            at = np.flatnonzero(sizes > done)
            piece = eights[self.starts[at] + done].view("<u8")[:, 0]
            names[at] = _mixed(names[at] ^ piece & FIRST_BYTES[np.minimum(sizes[at] - done, 8)])
        for i in np.flatnonzero(sizes > LONG_WORD):
            names[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return names

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Where each text's part of the sum over all words begins, and where the last one ends."""
        return np.append(0, np.cumsum(values))[self.edges]

    def joined(self, kept: np.ndarray) -> list[bytes]:
        """The kept words of each text, with one space between them."""
        data, step = self.data.copy(), np.zeros(len(self.data), np.int8)
        data[self.ends] = ord(" ")
        step[self.starts[kept]] += 1
        step[self.ends[kept] + 1] -= 1
        text = data[np.cumsum(step, dtype=np.int8).view(bool)].tobytes()
        bounds = self.per_text(np.where(kept, self.ends - self.starts + 1, 0)).tolist()
        return [text[a : max(a, b - 1)] for a, b in pairwise(bounds)]


def sequence_names(names: np.ndarray, length: int) -> np.ndarray:
    """One name for each run of ``length`` consecutive names."""
    n = max(0, len(names) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out += names[i : i + n] * POWERS[i]
    return out ^ (out >> np.uint64(31))


def _merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether neighbours become one symbol: a run of equals, or a left name before a right one."""
    pair = (left >> np.uint64(40) & np.uint64(1)) < (right >> np.uint64(40) & np.uint64(1))
    return pair | (left == right)


def window_anchors(names: np.ndarray) -> np.ndarray:
    """The representative of each window of ``WINDOW`` words."""
    if len(names) < WINDOW:
        return np.zeros(0, np.uint64)
    merged = _merge(names[:-1], names[1:])
    pairs = sequence_names(names, 2)
    # Gaps from REACH on; the symbol on either side is a pair if round one made one there.
    gaps = np.arange(REACH, len(names) - REACH + 1)
    left = np.where(merged[gaps - 2], pairs[gaps - 2], names[gaps - 1])
    right = np.where(merged[gaps], pairs[gaps], names[gaps])
    lost = np.where(merged[gaps - 1], 2, _merge(left, right)).astype(np.uint64)
    best = lost << np.uint64(62) | sequence_names(names, 2 * REACH) >> np.uint64(2)
    for step in (1, 2, 4):
        best = np.minimum(best[:-step], best[step:])
    return best


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Consecutive documents of a batch, and their words."""
    texts, start, held = byte_texts(batch["text"]), 0, 0
    for end, text in enumerate(texts, 1):
        held += len(text)
        if held >= BYTES_AT_ONCE or end == len(texts):
            yield batch.slice(start, end - start), Words(texts[start:end])
            start, held = end, 0


def _among(names: np.ndarray, owner: np.ndarray, listed: pa.ListArray) -> np.ndarray:
    """Whether each name is in the list of the text that holds it."""
    lengths = pc.fill_null(pc.list_value_length(listed), 0).to_numpy()
    theirs = np.repeat(np.arange(len(listed)), lengths)
    wanted = listed.flatten().to_numpy().view(np.uint64) + theirs.astype(np.uint64) * FACTOR
    return pc.is_in(pa.array(names + owner.astype(np.uint64) * FACTOR), pa.array(wanted)).to_numpy(zero_copy_only=False)


def _holders(names: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """One row per name and document. ``known``: 1 if a larger id here shares the name, 2 if a smaller one does.

    Only the smallest holder needs to meet other tasks' rows; the others are
    set ``apart``, so that a name in very many documents doesn't crowd one task.
    """
    order = np.lexsort((docs, names))
    names, docs = names[order], docs[order]
    fresh = np.ones(len(names), bool)
    fresh[1:] = (names[1:] != names[:-1]) | (docs[1:] != docs[:-1])
    names, docs = names[fresh], docs[fresh]
    again = np.zeros(len(names) + 1, bool)
    again[1:-1] = names[1:] == names[:-1]
    known = np.where(again[:-1], 2, again[1:]).astype(np.int8)
    apart = np.where(known == 2, docs, -1)
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (names.view(np.int64), docs, known, apart)], ["name", "doc_id", "known", "apart"]
    )


def _emit(choose: Callable) -> Callable:
    """A task that names the words of documents and returns the holders of what ``choose`` picks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in _parts(batch):
                picked, at = choose(part, words)
                yield _holders(picked, part["doc_id"].to_numpy()[words.owner[at]])

    return run


def _pick_anchors(_: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(words.inside)
    anchors = window_anchors(words.names())[at]
    # Neighbouring windows mostly share their representative.
    change = np.ones(len(at), bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | (words.owner[at[1:]] != words.owner[at[:-1]])
    return anchors[change], at[change]


def _pick_windows(part: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Windows whose representative is among the shared names of their document."""
    names, owner = words.names(), words.owner[: len(words.inside)]
    at = np.flatnonzero(words.inside & _among(window_anchors(names), owner, part["names"]))
    return sequence_names(names, WINDOW)[at], at


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words covered by repeated windows out of each text."""
    for batch in batches:
        for part, words in _parts(batch):
            windows, owner = sequence_names(words.names(), WINDOW), words.owner[: len(words.inside)]
            hit = (words.inside & _among(windows, owner, part["names"])).astype(np.int8)
            ends = np.zeros(len(words.owner) + 1, np.int8)
            ends[: len(hit)] += hit
            ends[WINDOW : WINDOW + len(hit)] -= hit
            covered = np.cumsum(ends[:-1]) > 0
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array(words.joined(~covered), pa.binary()).cast(pa.string()),
                    pa.array(np.diff(words.edges), pa.int64()),
                    pa.array(np.diff(words.per_text(covered)), pa.int64()),
                ],
                ["doc_id", "text", "n_words", "n_removed"],
            )


def _by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list("name").alias("names"))


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: texts without passages that an earlier document has.

    Every word covered by a window of ``WINDOW`` words that also starts in a
    document with a smaller ``doc_id`` goes; the kept words are joined by one
    space. Windows are judged on the input, so the smallest holder of a
    passage keeps it whole. Null texts count as empty, shorter texts than a
    window stay as they are, and repeats within one document stay. Rows that
    share a ``doc_id`` are one document to this rule. Rows without a
    ``doc_id`` have no place in the order and are left out. Other columns are
    ignored.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    together = Window.partitionBy("name", "apart").orderBy("doc_id")
    anchors = docs.mapInArrow(_emit(_pick_anchors), HOLDERS)
    neighbour = F.coalesce(F.lag("doc_id").over(together), F.lead("doc_id").over(together))
    shared = anchors.withColumn("other", neighbour).where("known > 0 OR other IS NOT NULL")
    windows = docs.join(_by_document(shared), "doc_id", "left").mapInArrow(_emit(_pick_windows), HOLDERS)
    first = F.min("doc_id").over(together)
    repeated = windows.withColumn("first", first).where("known = 2 OR first < doc_id")
    return docs.join(_by_document(repeated), "doc_id", "left").mapInArrow(
        _cut, "doc_id bigint, text string, n_words bigint, n_removed bigint"
    )
