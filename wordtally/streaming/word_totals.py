"""Structured Streaming word counts over arriving corpus lines.

* :func:`start_word_totals` keeps running totals per word. Redelivered
  ``line_id`` values are dropped by streaming de-duplication state, and the
  totals live in the aggregation state; both are kept in the checkpoint, so
  a restarted query resumes exactly where the last committed batch ended.
* :func:`start_windowed_counts` counts words per hour of event time. Lines
  whose event time is more than the allowed lateness before their ingest
  time go to a side output; a watermark on event time bounds the state,
  so closed windows are dropped from memory.

Each micro-batch's output rows are written by ``foreachBatch`` into an
append-only folder per batch (:class:`BatchLog`). A batch that is replayed
after a restart finds its committed folder and writes nothing, which makes
the sink exactly-once. Readers take, per key, the row of the newest batch:
in update mode that row holds the key's latest value. Every tenth batch is
stored merged with the ones before it, and readers start there.

State size: de-duplication keeps every seen ``line_id`` (a long per line)
and the totals keep one row per distinct word. On a cluster use the
RocksDB state store provider so state lives on local disk, not the heap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wordtally.operators.lines import text_words
from wordtally.sources import fs

LINE_SCHEMA = (
    "line_id bigint, file_id bigint, byte_offset bigint, line string, "
    "event_time timestamp, ingest_time timestamp"
)


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Corpus lines arriving as Parquet files in ``source_dir``, as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


class BatchLog:
    """Append-only per-batch output folders under ``root``.

    Batch ``n`` is written to ``root/batch_id=n/attempt=<uuid>``; an attempt
    counts once Spark's committer has written its ``_SUCCESS``. Nothing is
    ever overwritten or deleted.

    Given ``key``, the rows hold the latest value of each key, and every
    ``MERGE_EVERY``-th batch is written merged with all before it. Readers
    start at the newest merged batch, so they never open more than
    ``MERGE_EVERY`` folders, however long the stream has run.
    """

    MERGE_EVERY = 10

    def __init__(self, root: str, key: tuple[str, ...] = ()):
        self.root, self.key = root.rstrip("/"), key

    def _attempts(self, spark: SparkSession, batch_id: int) -> list[str]:
        folder = f"{self.root}/batch_id={batch_id}"
        return sorted(
            name
            for name in fs.list_names(spark, folder)
            if name.startswith("attempt=") and fs.exists(spark, f"{folder}/{name}/_SUCCESS")
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if self._attempts(spark, batch_id):
            return  # replay of a committed batch
        if self._is_merged(batch_id):
            before = self.read(spark, df.schema)
            rows = before.unionByName(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
            df = _latest(rows, list(self.key), "cnt").select(*df.columns)
        df.write.parquet(f"{self.root}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    def _is_merged(self, batch_id: int) -> bool:
        return bool(self.key) and batch_id % self.MERGE_EVERY == self.MERGE_EVERY - 1

    def committed_paths(self, spark: SparkSession) -> list[str]:
        """One committed attempt folder per batch, newest first, back to the last merged batch."""
        batches = sorted(
            (
                int(name.split("=", 1)[1])
                for name in fs.list_names(spark, self.root)
                if name.startswith("batch_id=")
            ),
            reverse=True,
        )
        paths = []
        for b in batches:
            done = self._attempts(spark, b)
            if done:
                paths.append(f"{self.root}/batch_id={b}/{done[0]}")
                if self._is_merged(b):
                    break
        return paths

    def read(self, spark: SparkSession, schema: str | StructType) -> DataFrame:
        """The committed rows with their ``batch_id``; with a key, at least the latest row of each."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        schema = StructType(list(fields)).add("batch_id", "long")
        paths = self.committed_paths(spark)
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.root).parquet(*paths).drop("attempt")


def _latest(rows: DataFrame, key: list[str], value: str) -> DataFrame:
    """Per key, ``value`` from the row of the newest batch."""
    return rows.groupBy(*key).agg(F.max_by(value, "batch_id").alias(value))


def start_word_totals(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    redelivery_horizon: str | None = None,
) -> StreamingQuery:
    """Start the running-totals query; ``table`` receives per-batch updates.

    With ``available_now`` the query processes what has arrived and stops,
    which is how a scheduled restartable job runs it. By default every seen
    ``line_id`` stays in state, so a redelivery however late adds nothing.
    Given ``redelivery_horizon`` (e.g. ``"30 days"`` of ingest time), ids
    leave the state once the ingest-time watermark passes that horizon,
    which bounds the state; a copy arriving later than that would count
    again.
    """
    log = BatchLog(table, ("word",))
    if redelivery_horizon:
        deduped = (
            lines.select("line_id", "line", "ingest_time")
            .withWatermark("ingest_time", redelivery_horizon)
            .dropDuplicatesWithinWatermark(["line_id"])
        )
    else:
        deduped = lines.select("line_id", "line").dropDuplicates(["line_id"])
    totals = text_words(deduped, "line").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def word_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current ``(word, cnt)`` totals from a totals table."""
    rows = BatchLog(table, ("word",)).read(spark, "word string, cnt bigint")
    return _latest(rows, ["word"], "cnt")


def start_windowed_counts(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    lateness: str = "6 hours",
    disorder: str = "1 hour",
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start hourly per-word counts of on-time lines, closed windows and late lines.

    Three queries share the source:

    * ``<out>/windows`` gets update-mode rows after every batch, so it always
      holds the current count of every window, open or closed;
    * ``<out>/closed`` gets each window once, in append mode, as soon as
      the watermark has passed its end and it can no longer change
      (Spark's Parquet file sink, exactly-once through its metadata log);
    * ``<out>/late`` gets the late lines.

    A line is late when its event time is more than ``lateness`` before its
    ingest time; that rule is applied to each row exactly. The watermark
    (``lateness`` plus ``disorder``, the tolerated disorder of arrival) only
    decides when a window is closed and its state can be dropped.
    """
    windows_log = BatchLog(f"{out}/windows", ("window_start", "word"))
    late_log = BatchLog(f"{out}/late")
    is_late = F.col("event_time") < (F.col("ingest_time") - F.expr(f"INTERVAL {lateness}"))
    # The rule is applied before any watermark, so a late line reaches the
    # side output even when it is older than the watermark. Copies share
    # their times, so a line and its redeliveries fall on the same side.
    on_time = (
        lines.where(~is_late)
        .withWatermark("event_time", _add_intervals(lateness, disorder))
        .dropDuplicates(["line_id", "event_time"])
    )
    counts = (
        text_words(on_time, "line", keep=("event_time",))
        .groupBy(F.window("event_time", "1 hour").alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("w.start").alias("window_start"), "word", "cnt")
    )
    # Late lines are few; their de-duplication state holds only their ids.
    late = lines.where(is_late).dropDuplicates(["line_id"])

    def write_batch(df: DataFrame, batch_id: int) -> None:
        windows_log.write(df, batch_id)

    def write_late(df: DataFrame, batch_id: int) -> None:
        late_log.write(df, batch_id)

    q_counts = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{checkpoint}/windows")
    )
    q_closed = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/closed")
        .option("checkpointLocation", f"{checkpoint}/closed")
    )
    q_late = (
        late.writeStream.outputMode("append")
        .foreachBatch(write_late)
        .option("checkpointLocation", f"{checkpoint}/late")
    )
    writers = [q_counts, q_closed, q_late]
    if available_now:
        writers = [w.trigger(availableNow=True) for w in writers]
    return [w.start() for w in writers]


def _add_intervals(a: str, b: str) -> str:
    """Sum of two ``"<n> hours"`` style intervals as a watermark delay string."""
    def minutes(s: str) -> int:
        n, unit = s.split()
        factor = {"minute": 1, "minutes": 1, "hour": 60, "hours": 60, "day": 1440, "days": 1440}
        return int(n) * factor[unit]

    return f"{minutes(a) + minutes(b)} minutes"


def windowed_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current ``(window_start, word, cnt)`` from a windowed-counts output."""
    rows = BatchLog(f"{out}/windows", ("window_start", "word")).read(spark, "window_start timestamp, word string, cnt bigint")
    return _latest(rows, ["window_start", "word"], "cnt").where(F.col("cnt") > 0)


def closed_windows(spark: SparkSession, out: str) -> DataFrame:
    """``(window_start, word, cnt)`` of windows closed so far, each written once."""
    if not fs.exists(spark, f"{out}/closed/_spark_metadata"):
        return spark.createDataFrame([], "window_start timestamp, word string, cnt bigint")
    return spark.read.parquet(f"{out}/closed").select("window_start", "word", "cnt")


def late_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines set aside as late, as delivered."""
    return BatchLog(f"{out}/late").read(spark, LINE_SCHEMA).drop("batch_id")
