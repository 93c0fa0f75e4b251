"""Stored partial word counts (``chunk_counts``): sums, merges and upserts.

A chunk (``source/day/shard``) may be delivered again with corrected
counts; the delivery with the larger ``batch_id`` replaces the earlier one.
Rows equal in ``(chunk_id, batch_id, word)`` are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordtally.operators.counting import sum_by_key
from wordtally.session import fresh_dir
from wordtally.sources import fs
from wordtally.sources.tables import chunk_counts

BUCKET_BYTES = 64_000_000
"""Target tables are bucketed by chunk so one delivery rewrites few files; a new table's buckets are about this large."""


def sum_chunk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, cnt)``: every stored row summed as given, repeats included."""
    return sum_by_key(chunk_counts(spark, folder, "word", "cnt"))


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """Rows of each chunk's latest delivery, one per ``(chunk_id, word)``, null counts dropped.

    The latest ``batch_id`` per chunk is a small table (one row per chunk);
    Spark broadcasts it when its measured size allows and otherwise
    shuffles both sides, splitting a skewed chunk adaptively. Copies are
    collapsed by a keyed aggregation (copies agree, so ``max`` is exact).
    """
    latest = rows.groupBy("chunk_id").agg(F.max("batch_id").alias("batch_id"))
    current = rows.join(latest, ["chunk_id", "batch_id"], "left_semi")
    return (
        current.groupBy("chunk_id", "word")
        .agg(F.max("cnt").alias("cnt"), F.max("batch_id").alias("batch_id"))
        .where(F.col("cnt").isNotNull())
    )


def merge_chunk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, cnt)`` totals over each chunk's latest delivery."""
    rows = chunk_counts(spark, folder, "chunk_id", "batch_id", "word", "cnt")
    return sum_by_key(latest_deliveries(rows).select("word", "cnt"))


def _bucket(chunk: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(chunk), F.lit(buckets)).cast("int")


def upsert_deliveries(
    spark: SparkSession, table: str, deliveries: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Merge deliveries into the keyed table at ``table``; return the table.

    The table holds ``(chunk_id, word, cnt, batch_id)`` partitioned by a
    hash bucket of ``chunk_id``. For every chunk the newest delivery among
    the stored rows and the new ones wins, so words missing from a newer
    delivery disappear, and re-applying an old or the same delivery changes
    nothing. Each chunk also has one row without a word that names its newest
    delivery, so a delivery without usable counts still replaces the older
    one. Only buckets touched by the deliveries are rewritten, by dynamic
    partition overwrite. A new table gets ``buckets`` of them, by default as
    many as its size calls for, and keeps that number.
    """
    rows = deliveries.select("chunk_id", "word", "cnt", "batch_id")
    marks = rows.select("chunk_id", F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("cnt"), "batch_id")
    rows = rows.unionByName(marks.distinct())
    # A dynamic partition overwrite leaves no root marker: look for buckets.
    if any(name.startswith("bucket=") for name in fs.list_names(spark, table)):
        stored = spark.read.parquet(table)
        buckets = stored.select("buckets").first()["buckets"]
        touched = rows.select(_bucket(F.col("chunk_id"), buckets).alias("bucket")).distinct()
        rows = stored.join(touched, "bucket", "left_semi").select(*rows.columns).unionByName(rows)
    # The new contents are staged first: a table cannot be overwritten
    # while the same job still reads it.
    staged, merged = fresh_dir(spark, "upsert_stage"), latest_deliveries(rows)
    merged.write.parquet(staged)
    buckets = buckets or 1 + fs.size_bytes(spark, staged) // BUCKET_BYTES
    merged = spark.read.schema(merged.schema).parquet(staged).withColumns(
        {"buckets": F.lit(buckets), "bucket": _bucket(F.col("chunk_id"), buckets)}
    )
    (
        merged.repartitionByRange("bucket", "chunk_id", "word")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table)
    )
    return (
        spark.read.schema(merged.schema).parquet(table)
        .where("word IS NOT NULL")
        .select("chunk_id", "word", "cnt", "batch_id")
    )


def upsert_chunk_counts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Apply the deliveries of ``chunk_counts`` to a keyed table.

    All of them go into one merge, which reads them once. The table is the
    same as if they were applied batch by batch, since the newest delivery of
    a chunk always wins.
    """
    rows = chunk_counts(spark, folder, "chunk_id", "batch_id", "word", "cnt")
    return upsert_deliveries(spark, table or fresh_dir(spark, "chunk_table"), rows)


def delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each redelivery of a chunk changed against the one before it.

    ``(chunk_id, batch_id, prev_batch_id, n_added, n_removed, n_changed,
    cnt_delta)``. A row with a null count is as good as absent, but its
    delivery still counts as one. Each delivered word is sent to its own
    delivery and to the next, so one keyed sum compares the two.
    """
    rows = chunk_counts(spark, folder, "chunk_id", "batch_id", "word", "cnt").distinct()
    order = Window.partitionBy("chunk_id").orderBy("batch_id")
    deliveries = rows.select("chunk_id", "batch_id").distinct().select(
        "chunk_id",
        "batch_id",
        F.lag("batch_id").over(order).alias("prev_batch_id"),
        F.lead("batch_id").over(order).alias("next_batch_id"),
    )
    sides = F.array(
        F.struct(F.col("batch_id").alias("batch_id"), F.col("cnt").alias("new"), F.lit(None).cast("long").alias("old")),
        F.struct(F.col("next_batch_id").alias("batch_id"), F.lit(None).cast("long").alias("new"), F.col("cnt").alias("old")),
    )
    words = (
        rows.where("cnt IS NOT NULL")
        .join(deliveries, ["chunk_id", "batch_id"])
        .select("chunk_id", "word", F.inline(sides))
        .groupBy("chunk_id", "batch_id", "word")
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
    )
    changes = words.groupBy("chunk_id", "batch_id").agg(
        F.count_if(F.col("old").isNull()).alias("n_added"),
        F.count_if(F.col("new").isNull()).alias("n_removed"),
        F.count_if(F.col("new") != F.col("old")).alias("n_changed"),
        F.sum(F.coalesce("new", F.lit(0)) - F.coalesce("old", F.lit(0))).alias("cnt_delta"),
    )
    none = F.lit(0).cast("long")
    return (
        deliveries.where("prev_batch_id IS NOT NULL")
        .join(changes, ["chunk_id", "batch_id"], "left")
        .select(
            "chunk_id",
            "batch_id",
            "prev_batch_id",
            *(F.coalesce(c, none).alias(c) for c in ("n_added", "n_removed", "n_changed", "cnt_delta")),
        )
    )
