"""The exact most frequent words of stored partial counts, without merging every word.

Words are first dealt over a moderate number of buckets, and only the buckets'
sums are merged. No word can have more than its bucket. The exact totals of a few
likely words tell what it takes to be among the top, and then only words in
buckets that reach so much are fetched and merged.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.operators.counting import sum_by_key
from wordtally.sources.tables import chunk_counts

MOST_BUCKETS = 1 << 20
LIKELY = 4
"""Words whose totals are looked up first, for each word wanted."""


def top_words_of_chunks(rows: DataFrame, k: int) -> DataFrame:
    """``(rank, word, cnt)``: the ``k`` words with the largest totals, ties by word bytes.

    ``rows`` has ``chunk_id, batch_id, word, cnt`` and is read several times. Of each
    chunk only the delivery with the largest ``batch_id`` counts; repeated rows
    count once and null counts not at all.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    latest = rows.groupBy("chunk_id").agg(F.max("batch_id").alias("batch_id"))
    current = rows.join(latest, ["chunk_id", "batch_id"], "left_semi").where("cnt IS NOT NULL")
    order = (F.desc("cnt"), F.asc("word"))

    def totals(some: DataFrame) -> DataFrame:
        return sum_by_key(some.groupBy("chunk_id", "word").agg(F.max("cnt").alias("cnt"))).orderBy(*order).limit(k)

    likely = current.orderBy(F.desc("cnt")).limit(LIKELY * k).select("word").distinct()
    enough = totals(current.join(F.broadcast(likely), "word", "left_semi")).agg(F.count("*"), F.min("cnt")).first()
    if enough[0] == k:
        buckets = min(MOST_BUCKETS, 1 + 8 * isqrt(rows.count()))
        current = current.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)))
        # Repeated rows count twice here, which only makes a bucket look larger.
        most = current.groupBy("bucket").agg(F.sum(F.greatest("cnt", F.lit(0))).alias("most"))
        reaching = most.where(F.col("most") >= enough[1]).select("bucket")
        current = current.join(F.broadcast(reaching), "bucket", "left_semi")
    rank = F.row_number().over(Window.orderBy(*order))
    return totals(current).select(rank.alias("rank"), "word", "cnt")


def top_stored_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The most frequent words of ``chunk_counts``, with exact totals."""
    return top_words_of_chunks(chunk_counts(spark, folder, "chunk_id", "batch_id", "word", "cnt"), k)
