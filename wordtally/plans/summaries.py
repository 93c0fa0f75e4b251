"""Small word summaries per source and day, merged to answer for any choice of both.

A summary holds the exact number of tokens, a HyperLogLog sketch of the distinct
words and a sketch of the most frequent ones. Its size is bounded, whatever the
text's. Once summaries are stored, questions about any sources and days read them
and no text.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.lines import text_words
from wordtally.plans.corpus import TOP_K, utc_date
from wordtally.session import fresh_dir
from wordtally.sources.tables import corpus_files, corpus_lines

COUNTERS = 10_000
"""Words that a summary of frequent words tracks; a count is off by under 4 tokens in as many."""
LG_BUCKETS = 16
"""Two to this power is the number of buckets for distinct words; the standard error is 0.4%."""


def summarise_words(lines: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``(*by, n_tokens, has_empty, distinct_words, frequent_words)`` of the tokens in ``line``."""
    return text_words(lines, "line", keep=by).groupBy(*by).agg(
        F.count("*").alias("n_tokens"),
        # The sketch of distinct words skips the empty word.
        F.max(F.col("word") == "").alias("has_empty"),
        F.hll_sketch_agg("word", LG_BUCKETS).alias("distinct_words"),
        F.expr(f"approx_top_k_accumulate(word, {COUNTERS})").alias("frequent_words"),
    )


def merged_summaries(
    summaries: DataFrame,
    by: Column,
    k: int = TOP_K,
    sources: list[str | None] | None = None,
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """``(value, n_tokens, n_words_est, top_words)`` for each value of ``by``, from stored summaries alone.

    ``sources`` (None stands for unlisted files) and ``days`` (first and last)
    choose what is merged; without them everything is. Groups without
    tokens don't appear.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if sources is not None:
        named = F.col("source").isin([s for s in sources if s is not None])
        summaries = summaries.where(F.when(F.col("source").isNull(), None in sources).otherwise(named))
    if days is not None:
        summaries = summaries.where(F.col("day").between(*days))
    distinct = F.hll_sketch_estimate(F.hll_union_agg("distinct_words")) + F.max(F.col("has_empty").cast("int"))
    top = f"approx_top_k_estimate(approx_top_k_combine(frequent_words, {COUNTERS}), {int(k)})"
    return summaries.groupBy(by.alias("value")).agg(
        F.sum("n_tokens").alias("n_tokens"),
        distinct.cast("double").alias("n_words_est"),
        F.expr(f"transform({top}, t -> struct(t.item AS word, t.count AS est_cnt))").alias("top_words"),
    )


def store_word_summaries(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write one summary for each source and UTC day of the corpus to ``out``; returns the stored table."""
    lines = corpus_lines(spark, folder, "file_id", "line", "event_time").withColumn("day", utc_date("event_time"))
    files = corpus_files(spark, folder, "file_id", "source")
    summarise_words(lines.join(files, "file_id", "left"), ("source", "day")).write.parquet(out)
    return spark.read.parquet(out)


def word_summaries(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Distinct and most frequent words by source, by month and of the whole corpus."""
    stored = store_word_summaries(spark, folder, fresh_dir(spark, "word_summaries"))
    groups = {
        "source": F.col("source"),
        "month": F.date_format("day", "yyyy-MM"),
        "all": F.lit(None).cast("string"),
    }
    first, *others = (
        merged_summaries(stored, by, k).select(F.lit(name).alias("grouped_by"), "*") for name, by in groups.items()
    )
    for other in others:
        first = first.unionByName(other)
    return first
