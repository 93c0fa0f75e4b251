"""Queries over the corpus tables (``corpus_lines``, ``corpus_files``).

Each public function takes a session and the folder holding the tables and
returns a DataFrame. Lines are de-duplicated by ``line_id`` first (a
redelivered line counts once), then split into lines and tokens by the
rules in :mod:`wordtally.functions.text`. Functions that must leave files
behind (sinks, jobs) write them into fresh folders under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.forms import word_base
from wordtally.functions.text import text_lines, tokenize
from wordtally.operators import shards as shard_ops
from wordtally.operators.counting import count_words, word_counts
from wordtally.operators.lines import emit_pairs as emit_pairs_op
from wordtally.operators.lines import split_lines as split_lines_op
from wordtally.operators.lines import text_words
from wordtally.operators.lines import tokenize_lines as tokenize_lines_op
from wordtally.operators.position import with_position
from wordtally.operators.sinks import read_counts, write_counts
from wordtally.operators.sketches import distinct_estimate, frequent_words
from wordtally.plans import jobs
from wordtally.session import fresh_dir
from wordtally.sources.tables import corpus_files, corpus_lines, read_table, table_path

# Shard count used by the shard reports unless a caller passes another.
DEFAULT_SHARDS = 4
# Length of the top-word lists.
TOP_K = 100


def utc_date(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, word, cnt)``: counts per source, null source for unlisted files.

    Lines get their source before they are counted. A task then sends each
    word once per source, not once per file, and words are shuffled once.
    """
    lines = corpus_lines(spark, folder, "file_id", "line")
    files = corpus_files(spark, folder, "file_id", "source")
    return word_counts(lines.join(files, "file_id", "left"), by=("source",))


def corpus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, cnt)`` over all distinct lines of ``corpus_lines``."""
    return word_counts(corpus_lines(spark, folder, "line"))


# --- jobs -----------------------------------------------------------------


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals written as ``word<TAB>cnt`` text, read back from the output."""
    return jobs.run_word_count(corpus_lines(spark, folder, "line"), fresh_dir(spark, "word_count"))


def word_count_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Partial counts per source stored as a table, then merged into totals."""
    base = fresh_dir(spark, "word_count_combined")
    return jobs.store_and_merge_partials(
        source_counts(spark, folder), f"{base}/totals", f"{base}/partials"
    )


def word_count_compressed(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals written as bzip2 part files, each sorted by word bytes."""
    return jobs.run_word_count_compressed(
        corpus_lines(spark, folder, "line"), fresh_dir(spark, "word_count_compressed")
    )


def word_count_parallel(
    spark: SparkSession, folder: str, maps: int = 10, reduces: int = 10
) -> DataFrame:
    """``(word, cnt, shard)`` from a count run with M map tasks and R shard files."""
    m, r = jobs.check_task_counts(maps, reduces)
    sized = jobs.session_with_splits(spark, table_path(folder, "corpus_lines"), m)
    lines = corpus_lines(sized, folder, "line")
    run = jobs.run_word_count_parallel(
        lines, fresh_dir(spark, "word_count_parallel"), m, r, spread=False, input_shuffles=1
    )
    return run.counts


def word_count_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Restartable word count: a second start after success rewrites nothing."""
    out = fresh_dir(spark, "word_count_restart")
    lines = corpus_lines(spark, folder, "line")
    jobs.run_word_count_restartable(lines, out)
    return jobs.run_word_count_restartable(lines, out)


def write_counts_text(spark: SparkSession, folder: str) -> DataFrame:
    """Counts written into one plain shard, read back as ``(pos, line)`` in file order."""
    out = fresh_dir(spark, "write_counts_text")
    write_counts(corpus_counts(spark, folder), out, shards=1)
    return with_position(spark.read.text(out)).select("pos", F.col("value").alias("line"))


def write_counts_bzip2(spark: SparkSession, folder: str) -> DataFrame:
    """Counts written into one bzip2 shard, read back as ``(pos, line)`` in file order."""
    out = fresh_dir(spark, "write_counts_bzip2")
    write_counts(corpus_counts(spark, folder), out, compression="bzip2", shards=1)
    return with_position(spark.read.text(out)).select("pos", F.col("value").alias("line"))


# --- generators and sums --------------------------------------------------


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, line_no, line)``: each stored value split into its lines."""
    return split_lines_op(corpus_lines(spark, folder, "line"), "line", keep=("line_id",))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, line_no, tokens, n_tokens)`` for every line, token-less ones included."""
    lines = split_lines(spark, folder)
    return tokenize_lines_op(lines, "line", keep=("line_id", "line_no"))


def emit_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, line_no, pos, word, cnt=1)``: one row per token occurrence."""
    return emit_pairs_op(split_lines(spark, folder), "line", keep=("line_id", "line_no"))


def partial_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, word, cnt)``: counts per source chunk (null source for unlisted files)."""
    return source_counts(spark, folder)


def word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``(first_word, second_word, cnt)``: how often a word directly follows another within a line."""
    lines = corpus_lines(spark, folder, "line").select(F.explode(text_lines("line")).alias("line"))
    words = lines.select(tokenize("line").alias("words")).where(F.size("words") > 1)
    following = F.arrays_zip(
        F.slice("words", F.lit(1), F.size("words") - 1).alias("first_word"),
        F.slice("words", F.lit(2), F.size("words") - 1).alias("second_word"),
    )
    return words.select(F.inline(following)).groupBy("first_word", "second_word").agg(F.count("*").alias("cnt"))


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_id, word, cnt)``: counts per corpus file, listed or not."""
    return word_counts(corpus_lines(spark, folder, "file_id", "line"), by=("file_id",))


def on_days(lines: DataFrame, days: list[date]) -> DataFrame:
    """The lines written on some UTC days, chosen by ranges of ``event_time`` that reach the scan."""
    starts = [(d - date(1970, 1, 1)).days * 86_400_000_000 for d in days]
    moments = [(F.timestamp_micros(F.lit(s)), F.timestamp_micros(F.lit(s + 86_400_000_000))) for s in starts]
    within = [(F.col("event_time") >= a) & (F.col("event_time") < b) for a, b in moments]
    return lines.where(reduce(Column.__or__, within, F.lit(False)))


def day_counts(lines: DataFrame) -> DataFrame:
    """``(day, word, cnt)`` per UTC day of ``event_time``."""
    return word_counts(lines.withColumn("day", utc_date("event_time")), by=("day",))


def store_day_counts(counts: DataFrame, table: str) -> DataFrame:
    """Replace the days that ``counts`` holds in a table with one partition per day; returns the table.

    Range partitioning on (day, word): each task writes one or two day
    folders, and a day with a large share of the data spans many tasks.
    """
    (
        counts.repartitionByRange("day", "word")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )
    return read_day_counts(counts.sparkSession, table)


def read_day_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema("word string, cnt bigint, day date").parquet(table).select("day", "word", "cnt")


def word_count_by_day(
    spark: SparkSession, folder: str, out: str | None = None, days: list[date] | None = None
) -> DataFrame:
    """``(day, word, cnt)`` per UTC day of ``event_time``, stored one partition per day.

    Writing uses dynamic partition overwrite, so recounting some ``days`` into
    the same table reads only their lines and replaces only their partitions.
    """
    lines = corpus_lines(spark, folder, "line", "event_time")
    if days is not None:
        lines = on_days(lines, days)
    return store_day_counts(day_counts(lines), out or fresh_dir(spark, "word_count_by_day"))


def recount_days(lines: DataFrame, arrived: DataFrame, table: str, days: list[date] | None = None) -> DataFrame:
    """Bring a table of :func:`word_count_by_day` up to date after late lines; one row per recounted day.

    ``lines`` holds all lines (``line_id, line, event_time``), ``arrived``
    those that came since the table was written. Only ``days`` are counted
    anew, by default every day that received a line. Returns ``(day,
    new_lines, tokens_before, tokens_after, new_words)``. The new counts are
    stored apart first, so a run that stops before the table is replaced
    leaves it as it was, and running again changes nothing.
    """
    spark = lines.sparkSession
    came = arrived.select(utc_date("event_time").alias("day"), "line_id").distinct()
    came = came.groupBy("day").agg(F.count("*").alias("new_lines")).checkpoint()
    if days is None:
        days = sorted(r.day for r in came.select("day").collect())  # one row per calendar day
    staged = store_day_counts(day_counts(on_days(lines, days)), fresh_dir(spark, "recounted_days"))
    stored = read_day_counts(spark, table).where(F.col("day").isin(days))
    none = F.lit(0).cast("bigint")
    both = stored.select("day", "word", F.col("cnt").alias("before"), none.alias("after")).unionByName(
        staged.select("day", "word", none.alias("before"), F.col("cnt").alias("after"))
    )
    change = (
        both.groupBy("day", "word")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .groupBy("day")
        .agg(
            F.sum("before").alias("tokens_before"),
            F.sum("after").alias("tokens_after"),
            F.count_if((F.col("before") == 0) & (F.col("after") > 0)).alias("new_words"),
        )
    )
    # The report compares with counts that are about to be replaced, so it is stored first.
    report = (
        spark.createDataFrame([(d,) for d in days], "day date")
        .join(came, "day", "left")
        .join(change, "day", "left")
        .fillna(0)
        .checkpoint()
    )
    store_day_counts(staged, table)
    return report


# --- reports --------------------------------------------------------------


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: ``n_lines``, ``n_tokens`` and ``n_words`` (distinct), as job counters.

    One pass: every line contributes its tokens plus one null marker, all
    counted by one keyed aggregate. The null key's count is the number of
    lines (tokens are never null), the other keys are the distinct words.
    """
    lines = corpus_lines(spark, folder, "line").select(F.explode(text_lines("line")).alias("l"))
    marked = lines.select(
        F.explode(F.concat(tokenize("l"), F.array(F.lit(None).cast("string")))).alias("word")
    )
    per_key = count_words(marked)
    is_line = F.col("word").isNull()
    return per_key.agg(
        F.coalesce(F.sum(F.when(is_line, F.col("cnt"))), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum(F.when(~is_line, F.col("cnt"))), F.lit(0)).cast("long").alias("n_tokens"),
        F.count(F.when(~is_line, F.lit(1))).alias("n_words"),
    )


def combine_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: records and bytes before and after map-side combining.

    A record's payload is the word's UTF-8 bytes plus 4 bytes for its count.
    """
    partials = partial_counts(spark, folder)
    size = F.octet_length("word") + 4
    return partials.groupBy("source").agg(
        F.sum("cnt").cast("long").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
        F.sum(F.col("cnt") * size).cast("long").alias("bytes_in"),
        F.sum(size).cast("long").alias("bytes_out"),
    )


def hot_word_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: its most frequent word, that word's count, the source's
    tokens and the word's share of them (ties go to the smaller word bytes).

    A large share marks a chunk whose uncombined shuffle would send most of
    its pairs to one reducer, where map-side combining or salting matters.
    Per-source totals and maxima are hash aggregates; only the words that
    reach their source's maximum (a handful) are compared by bytes.
    """
    partials = source_counts(spark, folder)
    per_source = partials.groupBy(F.col("source").alias("src")).agg(
        F.sum("cnt").cast("long").alias("n_tokens"), F.max("cnt").alias("top_cnt")
    )
    # One row per source, joined back to find the words at the top; Spark
    # broadcasts it when its measured size allows.
    at_top = partials.join(
        per_source,
        F.col("source").eqNullSafe(F.col("src")) & (F.col("cnt") == F.col("top_cnt")),
    ).select("source", "word", "top_cnt", "n_tokens")
    return at_top.groupBy("source", "top_cnt", "n_tokens").agg(F.min("word").alias("top_word")).select(
        "source",
        "top_word",
        F.col("top_cnt").cast("long").alias("top_cnt"),
        "n_tokens",
        (F.col("top_cnt") / F.col("n_tokens")).alias("share"),
    )


def word_forms(spark: SparkSession, folder: str) -> DataFrame:
    """``(base, n_forms, cnt, top_form)``: words that differ only in case, outer punctuation or Unicode form."""
    forms = corpus_counts(spark, folder).withColumn("base", word_base("word"))
    most = F.min(F.struct((-F.col("cnt")).alias("cnt"), "word"))
    return forms.groupBy("base").agg(
        F.count("*").alias("n_forms"), F.sum("cnt").alias("cnt"), most["word"].alias("top_form")
    )


def source_keywords(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """``(source, rank, word, cnt, score)``: the words that most set a source apart from all others.

    The score is the log-likelihood ratio of a word's counts inside and
    outside the source; only words more frequent inside take part.
    """
    # The sums per word and per source both read this one shuffle of summed counts.
    counts = source_counts(spark, folder).repartition("word")
    # A word has one row per source at most.
    everywhere = F.sum("cnt").over(Window.partitionBy("word"))
    totals = counts.groupBy(F.col("source").alias("_source")).agg(F.sum("cnt").alias("n"))
    totals = totals.withColumn("m", F.sum("n").over(Window.partitionBy()) - F.col("n"))
    inside, outside = F.col("cnt"), F.col("b")
    p = (inside + outside) / (F.col("n") + F.col("m"))
    score = 2 * (
        inside * F.ln(inside / (F.col("n") * p))
        + F.when(outside > 0, outside * F.ln(outside / (F.col("m") * p))).otherwise(0.0)
    )
    wide = "decimal(19,0)"
    best = Window.partitionBy("source").orderBy(F.desc("score"), "word")
    return (
        counts.withColumn("b", everywhere - inside)
        .join(totals, F.col("source").eqNullSafe(F.col("_source")))
        .where(inside.cast(wide) * F.col("m").cast(wide) > outside.cast(wide) * F.col("n").cast(wide))
        .withColumn("score", score)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("source", "rank", "word", "cnt", "score")
    )


def assign_shards(spark: SparkSession, folder: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """``(word, cnt, shard)`` by the byte hash."""
    return shard_ops.assign_shards(corpus_counts(spark, folder), shards)


def sort_shards(spark: SparkSession, folder: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """``(shard, pos, word, cnt)``: place of each word in the file written for its shard."""
    out = fresh_dir(spark, "sort_shards")
    write_counts(corpus_counts(spark, folder), out, shards=shards)
    return shard_ops.sort_shards(read_counts(spark, out), shards)


def shard_load(spark: SparkSession, folder: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """``(shard, n_words, n_tokens)`` for hash shards."""
    return shard_ops.shard_load(corpus_counts(spark, folder), shards)


def range_shard_bounds(spark: SparkSession, folder: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """``(shard, first_word, last_word, n_words, n_tokens)`` for equal-volume word ranges."""
    return shard_ops.range_shard_bounds(corpus_counts(spark, folder), shards)


def balanced_shards(spark: SparkSession, folder: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """``(word, cnt, shard)``: greedy placement by descending count for even token load."""
    return shard_ops.balanced_shards(corpus_counts(spark, folder), shards)


def top_words(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """``(rank, word, cnt)`` for the k most frequent words, ties by word bytes.

    ``orderBy(...).limit(k)`` runs as a distributed top-k: each task keeps
    only its k best rows.
    """
    top = corpus_counts(spark, folder).orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("cnt").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "cnt")


def approx_top_words(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """``(word, est_cnt)`` for about the k most frequent words, in one pass."""
    return frequent_words(text_words(corpus_lines(spark, folder, "line")), k)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row, ``n_words_est``: estimated number of distinct words."""
    return distinct_estimate(text_words(corpus_lines(spark, folder, "line")))


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """``(day, new_words, cum_words)`` per UTC day of ``ingest_time``.

    A word is new on the day of its earliest arrival. Days on which rows
    arrived but brought no new word (or no tokens) still appear.
    """
    lines = corpus_lines(spark, folder, "line", "ingest_time").withColumn(
        "day", utc_date("ingest_time")
    )
    first_day = text_words(lines, keep=("day",)).groupBy("word").agg(F.min("day").alias("day"))
    new_per_day = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("new_words"))
    # Redeliveries bring no new day, so the days need no dedupe of the text.
    arrivals = read_table(spark, folder, "corpus_lines", "ingest_time")
    days = arrivals.select(utc_date("ingest_time").alias("day")).distinct()
    # One row per day: a small, bounded table for the running sum.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(new_per_day, "day", "left")
        .select("day", F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words"))
        .withColumn("cum_words", F.sum("new_words").over(running).cast("long"))
    )


def ingest_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate delivered lines, write clean and quarantined rows, return both.

    Bad rows have a null ``line`` (``null_line``) or a ``file_id`` missing
    from ``corpus_files`` (``unknown_file``). The table under ``out`` has one
    partition per UTC ingest day with both kinds, told apart by ``status``
    (``good`` or ``quarantine``). A run replaces the days it covers whole, so
    a line that changes from bad to good after its file was listed never
    appears twice. Days are spread over several tasks by a hash of the line
    id, so a day with a large share of lines is written by many.
    """
    lines = corpus_lines(spark, folder, "file_id", "line", "event_time", "ingest_time")
    files = corpus_files(spark, folder, "file_id", "source").withColumn("_listed", F.lit(True))
    reason = (
        F.when(F.col("line").isNull(), "null_line")
        .when(F.col("_listed").isNull(), "unknown_file")
    )
    checked = lines.join(files, "file_id", "left").select(
        "line_id",
        "file_id",
        "source",
        "line",
        "event_time",
        "ingest_time",
        reason.alias("reason"),
        F.when(reason.isNull(), "good").otherwise("quarantine").alias("status"),
        utc_date("ingest_time").alias("ingest_day"),
    )
    target = out or fresh_dir(spark, "ingest_lines")
    tasks_a_day = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
    (
        checked.repartition("ingest_day", F.pmod(F.xxhash64("line_id"), F.lit(tasks_a_day)))
        .sortWithinPartitions("ingest_day", "status")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_day")
        .parquet(target)
    )
    cols = ["line_id", "file_id", "source", "line", "event_time", "ingest_time", "reason"]
    return spark.read.schema(checked.schema).parquet(target).select(*cols)
