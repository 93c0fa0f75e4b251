"""Running word totals over a landing folder: every new file is counted once.

An intake reads the files that the ledger doesn't hold yet, however many days
they cover. It stores two tables in a new folder ``intake-<n>``: ``ledger``,
one row per file taken in, and ``totals``, every word's running total with
the first day that brought it. The folder gets its name only when both are
complete, so an intake that was stopped leaves nothing that a later one
would read, and its files are taken in then.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import tokenize
from wordtally.operators.counting import word_counts
from wordtally.plans.corpus import utc_date
from wordtally.session import fresh_dir
from wordtally.sources import fs
from wordtally.sources.files import scan_files, scanned_lines
from wordtally.sources.tables import read_table

LEDGER = "blob_id bigint, path string, day date, status string, n_lines bigint, n_tokens bigint"
TOTALS = "word string, cnt bigint, first_day date"


def finished_intakes(spark: SparkSession, store: str) -> list[int]:
    names = (re.fullmatch(r"intake-(\d+)", name) for name in fs.list_names(spark, store))
    return sorted(int(m[1]) for m in names if m)


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """All files taken in so far, with day and status (``read``, ``hidden`` or ``incomplete``)."""
    parts = [f"{store}/intake-{n}/ledger" for n in finished_intakes(spark, store)]
    return spark.read.schema(LEDGER).parquet(*parts) if parts else spark.createDataFrame([], LEDGER)


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """Running total of every word, with the first day that brought it."""
    done = finished_intakes(spark, store)
    if not done:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(f"{store}/intake-{done[-1]}/totals")


def take_in(files: DataFrame, store: str) -> None:
    """Add the files that are not in the ledger of ``store`` to its totals.

    ``files`` has ``blob_id, path, content, modified_time``. A file belongs
    to the UTC date of its ``modified_time``. Two intakes at the same time
    can't both finish: the later one fails and can be run again.
    """
    spark = files.sparkSession
    new = files.join(read_ledger(spark, store).select("blob_id"), "blob_id", "left_anti")
    if new.select("blob_id").isEmpty():
        return
    number = max(finished_intakes(spark, store), default=0) + 1
    # Decompressed once; both tables are made from the stored texts.
    texts = fresh_dir(spark, "landed_texts")
    scan_files(new.withColumn("day", utc_date("modified_time")), keep=("blob_id", "day")).write.parquet(texts)
    scanned = spark.read.parquet(texts)
    lines = scanned_lines(scanned, keep=("blob_id", "day"))
    sizes = lines.groupBy("blob_id").agg(
        F.count("*").alias("n_lines"), F.sum(F.size(tokenize("line")).cast("bigint")).alias("n_tokens")
    )
    ledger = scanned.drop("text").join(sizes, "blob_id", "left").fillna(0, ["n_lines", "n_tokens"])
    words = word_counts(lines, by=("day",), multiline=False).select("word", "cnt", F.col("day").alias("first_day"))
    totals = (
        words.unionByName(read_totals(spark, store))
        .groupBy("word")
        .agg(F.sum("cnt").alias("cnt"), F.min("first_day").alias("first_day"))
    )
    fs.mkdirs(spark, store)
    staging = f"{store}/staging-{uuid.uuid4().hex}"
    try:
        ledger.write.parquet(f"{staging}/ledger")
        totals.write.parquet(f"{staging}/totals")
        if not fs.rename(spark, staging, f"{store}/intake-{number}"):
            raise RuntimeError(f"intake {number} of {store} was finished by another run")
    except Exception:
        fs.remove_own(spark, staging)
        raise


def intake_report(spark: SparkSession, store: str) -> DataFrame:
    """Per day: files by status, lines and tokens read, and words that no earlier day had."""
    days = read_ledger(spark, store).groupBy("day").agg(
        F.count_if(F.col("status") == "read").alias("n_read"),
        F.count_if(F.col("status") == "hidden").alias("n_hidden"),
        F.count_if(F.col("status") == "incomplete").alias("n_unreadable"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    fresh = read_totals(spark, store).groupBy(F.col("first_day").alias("day")).agg(F.count("*").alias("n_new_words"))
    return days.join(fresh, "day", "left").fillna(0, ["n_new_words"])


def landing_intake(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Take in the files of ``raw_files`` that ``store`` doesn't have yet; what every day brought."""
    store = store or fresh_dir(spark, "landing_intake")
    take_in(read_table(spark, folder, "raw_files", "blob_id", "path", "content", "modified_time"), store)
    return intake_report(spark, store)
