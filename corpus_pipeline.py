"""From raw documents to a training mix, in five stages.

Each stage takes a session, the documents that the stage before kept, and the
folder of the stored tables. It returns documents with the same columns; the
last one adds how often each document goes into the mix.

Documents may share a ``doc_id`` or have none. One without an id is told from
others by its text. Further columns may have any name; only those that the last
stage adds replace columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.columns import brought_back, set_apart
from wordtally.llm.contamination import contaminated
from wordtally.llm.mixing import mix_sources, word_count
from wordtally.llm.quality import PASS_SCORE, fit_quality, is_held_out, score_quality
from wordtally.llm.repeated_lines import drop_repeated_lines
from wordtally.llm.simhash import near_duplicates
from wordtally.session import fresh_dir
from wordtally.sources.tables import read_table


USED = ("doc_id", "text")


def _known_as() -> Column:
    """A document's id, or a hash of its text if it has none."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, folder, "labels", "doc_id", "quality").where(~is_held_out(F.col("doc_id")))
    rows = set_apart(docs, *USED)
    model = fit_quality(rows, labels)
    return score_quality(rows, model).where(F.col("score") >= PASS_SCORE).select(*brought_back(docs.columns, *USED))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document has; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(set_apart(docs, *USED)).select(*brought_back(docs.columns, *USED))
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, those without an id last."""
    place = F.struct(F.col("doc_id").isNull().alias("lost"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text"))
    placed = set_apart(docs, *USED).withColumn("place", place)
    groups = near_duplicates(placed.select(F.col("place").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("place")).count().checkpoint()
    kept = placed.join(first.where("count = 1"), "place", "left_semi")
    repeated = first.where("count > 1")
    if not repeated.isEmpty():
        kept = kept.unionByName(placed.join(repeated, "place", "left_semi").dropDuplicates(["place"]))
    return kept.select(*brought_back(docs.columns, *USED))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    known = docs.select(_known_as().alias("doc_id"), "text")
    found = contaminated(known, read_table(spark, folder, "benchmark")).select(F.col("doc_id").alias("found")).distinct()
    kept = set_apart(docs, *USED).join(found, _known_as() == F.col("found"), "left_anti")
    return kept.select(*brought_back(docs.columns, *USED))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Say how often each document goes into a mix with the target share of every source."""
    used = (*USED, "source")
    sized = set_apart(docs, *used).withColumns({"known_as": _known_as(), "size": word_count(F.col("text"))})
    plan = mix_sources(sized.select(F.col("known_as").alias("doc_id"), "size", F.array("source").alias("sources")))
    # Rows alike in id, size and source have the same plan, so one of each is enough to find it.
    added = ["source_size", "target", "copies", "taken"]
    plan = plan.where("copies > 0").select(
        F.col("doc_id").alias("plan_id"), F.col("size").alias("plan_size"), F.col("sources")[0].alias("plan_source"), *added
    ).distinct()
    same = (F.col("known_as") == F.col("plan_id")) & (F.col("size") == F.col("plan_size"))
    columns = zip(docs.columns, brought_back(docs.columns, *used))
    return sized.join(plan, same & F.col("source").eqNullSafe(F.col("plan_source"))).select(
        *(column for name, column in columns if name not in ("size", *added)), "size", *added
    )


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; what each one keeps is stored before the next starts."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
