"""How quality filters interact: what each one removes, in whatever order they run.

Documents arrive as a stream of files. Each gets the letters of the filters
that it fails. Four filters look at the text alone; the fifth fails a text that
a document with a smaller id has too. Which document that is can change with
every file, so the stream keeps the smallest id of every text as state. When a
smaller one arrives, the earlier document is taken out of the counts and comes
back as a copy.

The counts say how many documents of a part fail which filters, at most 32 rows
for each part. Every order of the filters is worked out from them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import permutations
from math import ceil, factorial
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wordtally.llm.texts import WORD_PATTERN
from wordtally.session import fresh_dir
from wordtally.sources import fs
from wordtally.streaming.word_totals import BatchLog

FILTERS = "ABCDE"
COPY = "E"
BATCHES = 4
"""Micro-batches that the files waiting at the start are dealt over."""
BUCKET_BYTES = 1 << 20
"""Stored documents that share one row of state."""
PARTITION_BYTES = 1 << 30
"""Stored documents that one state partition serves."""
TEXTS_AT_ONCE = 50_000
"""Texts that a task remembers while it looks for copies before the shuffle."""

DOCUMENT = ["digest", "doc_id", "part", "failed", "good", "toxic"]
ROWS = "bucket bigint, digest binary, doc_id bigint, part string, failed string, good boolean, toxic boolean, n bigint"
COUNTS = "part string, failed string, good boolean, toxic boolean, n bigint"


def failed_filters(text: Column) -> Column:
    """Letters of the filters that a text fails by itself.

    A: fewer than 50 words. B: under 65% of its words are different. C: over
    5% of its characters are capitals A-Z. D: it has one of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return F.concat(
        F.when(F.size(words) < 50, "A").otherwise(""),
        F.when(100 * F.size(F.array_distinct(words)) < 65 * F.size(words), "B").otherwise(""),
        F.when(100 * capitals > 5 * F.char_length(text), "C").otherwise(""),
        F.when(text.rlike("[#$%&*|]"), "D").otherwise(""),
    )


def _collapse_copies(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pass on one document of each text; the others are copies for good and are only counted.

    So a text that a third of all documents share moves once for each task.
    """
    names = ("bucket", *DOCUMENT, "n")
    types = (pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.bool_(), pa.int64())

    def rows(first: dict[bytes, tuple], copies: Counter) -> pa.RecordBatch:
        found = [(int.from_bytes(d[:7]) % buckets, d, *document, 1) for d, document in first.items()]
        found += [(crc32(kind[0].encode()) % buckets, None, None, *kind, n) for kind, n in copies.items()]
        columns = list(zip(*found, strict=True)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, copies = {}, Counter()
        for batch in batches:
            for digest, *document in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                document = tuple(document)
                held = first.get(digest, document)
                if digest in first:
                    _, part, failed, *marks = max(held, document)
                    copies[part, failed + COPY, *marks] += 1
                first[digest] = min(held, document)
            if len(first) + len(copies) > TEXTS_AT_ONCE:
                yield rows(first, copies)
                first, copies = {}, Counter()
        yield rows(first, copies)

    return collapse


def _keep_first(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counts as documents arrive; the state holds the first document by id of each text."""
    arrived = pd.concat(frames)
    copies, arrived = arrived[arrived["digest"].isna()], arrived[arrived["digest"].notna()]
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else arrived[DOCUMENT].iloc[:0]
    both = pd.concat([held.assign(n=-1), arrived[[*DOCUMENT, "n"]]]).sort_values(DOCUMENT, kind="stable")
    is_first, is_new = ~both.duplicated("digest"), both["n"] > 0
    if (is_first & is_new).any():
        table = pa.Table.from_pandas(both.loc[is_first.to_numpy(), DOCUMENT], preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        state.update((sink.getvalue().to_pybytes(),))
    later = both[~is_first]
    changes = pd.concat(
        [both[is_first & is_new], later[later["n"] < 0], later.assign(failed=later["failed"] + COPY, n=1), copies]
    )
    yield changes.groupby(["part", "failed", "good", "toxic"], as_index=False)["n"].sum()


def count_failures(docs: DataFrame, labels: DataFrame, buckets: int) -> DataFrame:
    """``(part, failed, good, toxic, n)``: documents by the filters they fail and by their labels.

    ``docs`` is a stream of ``doc_id``, ``text`` and ``source``; all that has
    arrived is counted. The state has about a hundred bytes for each text, so
    choose the state store provider that uses RocksDB for large corpora.
    """
    spark = docs.sparkSession
    root = fresh_dir(spark, "filter_audit")
    # A document labelled more than once is good, or toxic, if any label says so.
    labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    ).write.parquet(f"{root}/labels")
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        F.coalesce("source", F.lit("")).alias("part"),
        failed_filters(text).alias("failed"),
    )
    labelled = judged.join(spark.read.parquet(f"{root}/labels"), "doc_id", "left").select(
        "digest",
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"),
        "part",
        "failed",
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )
    changes = (
        labelled.mapInArrow(_collapse_copies(buckets), ROWS)
        .groupBy("bucket")
        .applyInPandasWithState(_keep_first, COUNTS, "first binary", "update", GroupStateTimeout.NoTimeout)
    )
    log = BatchLog(f"{root}/changes")
    keys = ("part", "failed", "good", "toxic")

    def store(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.groupBy(*keys).agg(F.sum("n").alias("n")), batch_id)

    query = (
        changes.writeStream.foreachBatch(store)
        .outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log.read(spark, COUNTS).groupBy(*keys).agg(F.sum("n").alias("n")).where("n > 0")


def compare_orders(counts: DataFrame) -> DataFrame:
    """What every filter does at every place in every order, one row for each part, order and step.

    ``kept`` documents are left after the step, ``removed`` ones go in it, and
    ``redundant`` ones fail its filter but went before. ``unique_fails`` fail
    no other filter. ``good_lost`` and ``toxic_lost`` are removed documents with
    that label. ``shapley`` adds up what the filter removes over all orders: it
    is the first to catch a document in an equal share of the orders with
    the other filters that the document fails.
    """
    orders = " ".join("".join(order) for order in permutations(FILTERS))
    n, good, toxic = F.col("n"), F.col("good"), F.col("toxic")
    failing = counts.groupBy("part", "failed").agg(
        F.sum(n).alias("n"), F.sum(F.when(good, n)).alias("good"), F.sum(F.when(toxic, n)).alias("toxic")
    )
    steps = (
        failing.withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("gone", F.expr("translate(failed, left(filter_order, step - 1), '') <> failed"))
        .withColumn("fails", F.contains("failed", "letter"))
    )
    fails, gone = F.col("fails"), F.col("gone")

    def total(which: Column, count: Column = n) -> Column:
        return F.coalesce(F.sum(F.when(which, count)), F.lit(0)).cast("bigint")

    first_of_those_failed = n * F.lit(factorial(len(FILTERS))) / F.char_length("failed")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(fails & (F.char_length("failed") == 1)).alias("unique_fails"),
        total(fails & ~gone, good).alias("good_lost"),
        total(fails & ~gone, toxic).alias("toxic_lost"),
        total(fails, first_of_those_failed).alias("shapley"),
    )


def audit_filters(spark: SparkSession, path: str, labels: DataFrame) -> DataFrame:
    """:func:`compare_orders` of the documents in the Parquet files at ``path``.

    They have ``doc_id``, ``text`` and ``source``, and ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; unlabelled documents are neither good nor toxic. A
    part is a value of ``source``, null counting as the empty string. A null
    text is an empty one. A document without an id comes after all others, and
    of rows that repeat an id and a text all but one are copies. Other columns
    are ignored. Without documents there are no rows.

    The files are taken in :data:`BATCHES` micro-batches by a session of its own,
    whose state is dealt over as many partitions as their size calls for.
    """
    stored = spark.read.parquet(path)
    session, size = spark.newSession(), fs.size_bytes(spark, path)
    partitions = max(spark.sparkContext.defaultParallelism, ceil(size / PARTITION_BYTES))
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    files = len(stored._jdf.inputFiles())
    reader = session.readStream.schema(stored.schema).option("maxFilesPerTrigger", max(1, ceil(files / BATCHES)))
    if fs.is_file(spark, path):
        # Streams read folders only.
        path, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    buckets = max(partitions, ceil(size / BUCKET_BYTES))
    return compare_orders(count_failures(reader.parquet(path), labels, buckets))
