"""How counted words are laid out over R output shards.

* :func:`assign_shards` - hash sharding by the words' bytes, the layout of
  a Hadoop word count's R reducer files;
* :func:`sort_shards` - each word's rank within its shard in byte order;
* :func:`shard_load` - words and tokens per shard, to see imbalance;
* :func:`range_shard_bounds` - R contiguous word ranges of about equal token
  volume, so shard files concatenate into one sorted output;
* :func:`balanced_shards` - greedy placement by descending count.

All of them work on the vocabulary (one row per counted word), never on
token rows, so their cost grows with the number of distinct words.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import shard_of
from wordtally.operators.ranking import ranked
from wordtally.session import fresh_dir

RUNS_AT_ONCE = 20_000
"""Runs of equal counts whose placement is held on the driver at a time."""


def _check_shards(shards: int) -> None:
    if not isinstance(shards, int) or shards < 1:
        raise ValueError("shards must be an integer of at least 1")


def assign_shards(counts: DataFrame, shards: int) -> DataFrame:
    """``(word, cnt, shard)`` with ``shard = byte_hash(word) % shards``."""
    _check_shards(shards)
    return counts.select("word", "cnt", shard_of("word", shards).alias("shard"))


def sort_shards(counts: DataFrame, shards: int) -> DataFrame:
    """``(shard, pos, word, cnt)``: ``pos`` is the 1-based rank of the word
    within its shard in ascending UTF-8 byte order (Spark's string order).

    Ranking is spread over range partitions of ``(shard, word)``, so one
    large shard is still ranked by many tasks.
    """
    with_shard = assign_shards(counts, shards)
    return ranked(with_shard, ["word"], group="shard").select("shard", "pos", "word", "cnt")


def shard_load(counts: DataFrame, shards: int) -> DataFrame:
    """``(shard, n_words, n_tokens)`` for every shard holding words."""
    return (
        assign_shards(counts, shards)
        .groupBy("shard")
        .agg(F.count(F.lit(1)).alias("n_words"), F.sum("cnt").cast("long").alias("n_tokens"))
    )


def range_cut_positions(n_words: int, starts: list[int | None], shards: int) -> list[int]:
    """Make shard start positions strictly increasing and leave room for later shards.

    ``starts[k-1]`` is the first word position (1-based) whose preceding
    tokens reach ``k * N / shards``, or None when no word does. The result
    holds ``shards - 1`` positions in ``2..n_words`` so that every range
    holds at least one word; it needs ``n_words >= shards``.
    """
    cuts: list[int] = []
    prev = 1
    for k, start in enumerate(starts, start=1):
        c = n_words + 1 if start is None else start
        c = max(c, prev + 1)
        c = min(c, n_words - (shards - 1 - k))
        cuts.append(c)
        prev = c
    return cuts


def range_shard_bounds(counts: DataFrame, shards: int) -> DataFrame:
    """``(shard, first_word, last_word, n_words, n_tokens)`` for R contiguous ranges.

    Words in byte order are cut where the running token total passes each
    multiple of N / R, so each range holds about N / R tokens (off by at
    most the largest single count). Cuts are moved apart when one word
    spans several targets, so all R ranges are non-empty whenever there are
    at least R words; with fewer words there is one range per word.
    """
    _check_shards(shards)
    # Ranks are used three times: for totals, cuts and ranges.
    r = ranked(counts.select("word", "cnt"), ["word"], weight="cnt").checkpoint()
    totals = r.agg(F.count(F.lit(1)).alias("w"), F.sum("cnt").alias("n")).first()
    n_words, n_tokens = int(totals["w"]), int(totals["n"] or 0)
    parts = min(shards, n_words)
    if parts == 0:
        return r.select(
            F.lit(0).alias("shard"),
            F.col("word").alias("first_word"),
            F.col("word").alias("last_word"),
            F.lit(0).cast("long").alias("n_words"),
            F.lit(0).cast("long").alias("n_tokens"),
        ).limit(0)
    # How many multiples of N / R lie before each word; R rows at most.
    passed = F.expr(f"weight_before * {parts} div {n_tokens}")
    first_at = {p.passed: p.pos for p in r.groupBy(passed.alias("passed")).agg(F.min("pos").alias("pos")).collect()}
    starts = [min((pos for passed, pos in first_at.items() if passed >= k), default=None) for k in range(1, parts)]
    cuts = F.lit(range_cut_positions(n_words, starts, parts)).cast("array<bigint>")
    return (
        r.withColumn("shard", F.size(F.filter(cuts, lambda c: c <= F.col("pos"))))
        .groupBy("shard")
        .agg(
            F.min("word").alias("first_word"),
            F.max("word").alias("last_word"),
            F.count(F.lit(1)).alias("n_words"),
            F.sum("cnt").cast("long").alias("n_tokens"),
        )
    )


def run_plan(loads: list[int], c: int) -> dict[str, list[int]]:
    """Where greedy placement puts a run of words of count ``c``.

    Greedy placement sends the i-th word of the run (0-based) to the shard
    owning the i-th smallest element of the sequences ``L_j + m*c``
    (``m >= 0``), ties by shard number. Writing ``L_j - min(L)`` as
    ``q_j*c + r_j``, element ``(j, m)`` sits at level ``q_j + m`` and the
    order is (level, ``r_j``, ``j``). Levels below ``lam`` hold
    ``sum(max(0, lam - q_j))`` elements, which gives the level of the i-th
    element in closed form from the sorted ``q`` (``S``: prefix sums, ``E``:
    elements below each breakpoint), and its place within the level from
    the shards ordered by ``(r_j, j)``.
    """
    low = min(loads)
    q = [(x - low) // c for x in loads]
    r = [(x - low) % c for x in loads]
    qs = sorted(q)
    prefix = list(accumulate(qs))
    below = [(k + 1) * qs[k + 1] - prefix[k] for k in range(len(qs) - 1)]
    order = sorted(range(len(loads)), key=lambda j: (r[j], j))
    return {
        "q": q,
        "S": prefix,
        "E": below,
        "order_q": [q[j] for j in order],
        "order_j": order,
    }


def _locate(plan: dict[str, list[int]], i: int) -> tuple[int, int, list[int]]:
    """Level, place within the level, and the level's shards for element ``i``."""
    k = 1 + sum(1 for e in plan["E"] if e <= i)
    lam = (i + plan["S"][k - 1]) // k
    before = sum(max(0, lam - qj) for qj in plan["q"])
    active = [j for qj, j in zip(plan["order_q"], plan["order_j"]) if qj <= lam]
    return lam, i - before, active


def after_run(loads: list[int], c: int, k_words: int) -> list[int]:
    """Shard loads after greedy placement of the first ``k_words`` words of a run."""
    plan = run_plan(loads, c)
    lam, p, active = _locate(plan, k_words - 1)
    placed = [max(0, lam - qj) for qj in plan["q"]]
    for j in active[: p + 1]:
        placed[j] += 1
    return [x + c * n for x, n in zip(loads, placed)]


def _placed_shard(i: F.Column) -> F.Column:
    """The shard of word ``i`` of its run, from the run's plan columns (JVM only)."""
    k = F.size(F.filter("E", lambda e: e <= i)) + 1
    lam = F.floor((i + F.element_at("S", k)) / k).cast("long")
    before = F.aggregate("q", F.lit(0).cast("long"), lambda acc, x: acc + F.greatest(lam - x, F.lit(0)))
    active = F.filter(F.arrays_zip("order_q", "order_j"), lambda e: e["order_q"] <= lam)
    return F.element_at(active, (i - before + 1).cast("int"))["order_j"].cast("int")


def balanced_shards(counts: DataFrame, shards: int) -> DataFrame:
    """``(word, cnt, shard)`` by greedy placement in descending count order.

    Words are taken by count descending, ties by word bytes ascending, and
    each goes to the shard with the smallest token total so far (ties to
    the lowest shard number). The greedy order is only sequential between
    runs of equal counts: a small table of (count, run length) - at most
    about sqrt(2N) rows for N tokens - gives each run's starting loads, and
    every word's shard then follows from its rank within its run by a
    closed form (:func:`run_plan`), evaluated in parallel by built-in
    expressions.
    """
    _check_shards(shards)
    spark = counts.sparkSession
    # The vocabulary is used twice (run table and ranks): compute it once.
    counts = counts.select("word", "cnt").checkpoint(eager=True)
    runs = counts.groupBy("cnt").agg(F.count(F.lit(1)).alias("k")).orderBy(F.col("cnt").desc())
    # Each run starts from the loads the one before it left, so the table of
    # runs is walked in order: streamed in, and stored in pieces.
    schema = "cnt long, q array<long>, S array<long>, E array<long>, order_q array<long>, order_j array<int>"
    stored = fresh_dir(spark, "shard_runs")
    spark.createDataFrame([], schema).write.parquet(stored)
    loads, plans = [0] * shards, []
    for row in runs.toLocalIterator():
        c, k = int(row["cnt"]), int(row["k"])
        plan = run_plan(loads, c)
        plans.append((c, plan["q"], plan["S"], plan["E"], plan["order_q"], plan["order_j"]))
        loads = after_run(loads, c, k)
        if len(plans) == RUNS_AT_ONCE:
            spark.createDataFrame(plans, schema).write.mode("append").parquet(stored)
            plans = []
    if plans:
        spark.createDataFrame(plans, schema).write.mode("append").parquet(stored)
    run_plans = spark.read.schema(schema).parquet(stored)
    ranked_words = ranked(counts, ["word"], group="cnt", stable=True)
    return ranked_words.join(run_plans, "cnt").select(
        "word", "cnt", _placed_shard(F.col("pos") - 1).alias("shard")
    )
