"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint that changes in few bits when the text
changes a little. Fingerprints that differ in at most ``max_bits`` bits are
linked, and linked documents form a group.

Close fingerprints are found by the pigeonhole principle: cut into more
blocks than the bits that may differ, two close fingerprints agree on all
but ``max_bits`` of the blocks. So fingerprints are joined on every choice of
that many blocks, and the join keeps the pairs whose distance is small enough.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.components import connected_components
from wordtally.llm.texts import byte_texts

BITS = 64
HASHED_AT_ONCE = 1 << 16
"""Shingles whose bits are unpacked together, to bound memory on long texts."""


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's lower-cased word shingles, as an unsigned integer.

    Shingles are hashed with XXH64 (seed 42), repeats included; a bit is set
    if it is set in more than half of the hashes. A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, HASHED_AT_ONCE):
        stop = min(n, start + HASHED_AT_ONCE)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(start, stop)),
            "<u8",
            stop - start,
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed bigint."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(t, shingle_words) for t in byte_texts(texts)], np.uint64)
        return pa.array(prints.view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks of every choice of ``blocks - max_bits`` blocks, as signed 64-bit integers."""
    edges = [round(BITS * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    chosen = (sum(c) for c in combinations(masks, blocks - max_bits))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in chosen]


def blocks_for(fingerprints: int, max_bits: int) -> int:
    """The fewest blocks whose shared bits outnumber those that count the fingerprints.

    Unrelated fingerprints then rarely share a key, so the join's work stays
    in proportion to the corpus. The links found are the same for any number.
    """
    blocks = max_bits + 2
    while blocks < 2 * max_bits + 2 and BITS * (blocks - max_bits) // blocks < math.log2(fingerprints + 1):
        blocks += 1
    return blocks


def close_pairs(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """``(a, b)``: ids of the distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row ``(fingerprint, id)`` per distinct fingerprint.
    """
    masks = block_masks(max_bits, blocks)
    keyed = prints.select(
        "fingerprint",
        "id",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("choice", "key"),
    )
    near = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits
    return (
        keyed.alias("x")
        .join(keyed.alias("y"), ["choice", "key"])
        .where((F.col("x.id") < F.col("y.id")) & near)
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per document.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links, its own included. Documents with equal fingerprints, texts that
    are null, empty or without words among them, are always linked; they
    collapse to one row before the search, so copies never multiply. Other
    columns of ``docs`` are ignored. A row without a ``doc_id`` takes part
    through its text, and an empty table gives an empty result.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL")
    blocks = blocks_for(distinct.count(), max_bits)
    groups = connected_components(close_pairs(distinct, max_bits, blocks))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
