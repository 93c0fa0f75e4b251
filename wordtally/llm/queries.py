"""Preparation steps run over the stored tables ``documents``, ``embeddings``, ``benchmark`` and ``labels``.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.contamination import contaminated
from wordtally.llm.filter_audit import audit_filters
from wordtally.llm.forest import nearest_neighbours
from wordtally.llm.mixing import mix_sources, word_count
from wordtally.llm.nearest import top_k
from wordtally.llm.piece_counts import count_pieces, read_ranks
from wordtally.llm.quality import PASS_SCORE, fit_quality, is_held_out, score_quality
from wordtally.llm.repeated_lines import drop_repeated_lines
from wordtally.llm.simhash import near_duplicates
from wordtally.llm.substrings import cut_repeated_passages
from wordtally.llm.surrogates import replace_personal_data
from wordtally.sources.tables import read_table, table_path

QUERY_STEP = 50
"""Every vector whose id is divisible by this is a query of the exact search."""
NEIGHBOUR_STEP = 100
"""The same for the approximate search."""


def _kept_sha256() -> Column:
    return F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents: fingerprint and smallest document of each group."""
    prints = near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))
    return prints.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages that an earlier document has: words before, words removed, digest of what is left."""
    cut = cut_repeated_passages(read_table(spark, folder, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", _kept_sha256())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that each source gets its share of words."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "source")
    sized = docs.select("doc_id", word_count(F.col("text")).alias("size"), F.array("source").alias("sources"))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer inner products for every ``QUERY_STEP``-th vector."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding").select(
        "vec_id",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"),
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))).alias("sound"),
    )
    vectors = vectors.where("sound").select("vec_id", "vector")
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the ten nearest vectors for every ``NEIGHBOUR_STEP``-th vector."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % NEIGHBOUR_STEP == 0))


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by surrogates.

    The key comes from the environment variable SURROGATE_KEY; without it,
    surrogates are reproducible by anyone and protect test data only.
    """
    docs = read_table(spark, folder, "documents")
    return replace_personal_data(docs, os.environ.get("SURROGATE_KEY", "test"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, learned from the labelled ones outside the held-out part."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "quality").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= PASS_SCORE).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that an earlier document has: lines before, lines dropped, digest of what is left."""
    docs = drop_repeated_lines(read_table(spark, folder, "documents", "doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", _kept_sha256())


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, whole or slightly edited."""
    return contaminated(
        read_table(spark, folder, "documents", "doc_id", "text"), read_table(spark, folder, "benchmark")
    )


def token_counts(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Words and word pieces of every document.

    ``ranks`` is a tiktoken rank file with the vocabulary, by default
    ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_pieces(read_table(spark, folder, "documents", "doc_id", "text"), read_ranks(ranks))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, for every order in which they can run."""
    return audit_filters(spark, table_path(folder, "documents"), read_table(spark, folder, "labels"))
