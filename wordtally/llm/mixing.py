"""A training mix that takes a target number of words from every source.

Documents may belong to several sources. They are first summed by membership
pattern (the set of their sources), of which there are few. Words then flow
from patterns to sources at least cost: the first copy of a word is cheaper
than the second, the second cheaper than the third, so repetition is spread
as evenly as the targets allow. Last, each pattern's flow is turned into
whole documents: all of them as often as it divides, and one copy more of
those that come first in a seeded order.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordtally.llm.texts import WORD_PATTERN

BROADCAST_PATTERNS = 100_000
"""Most membership patterns whose plan is broadcast to the documents; a larger one is joined by shuffle."""

SLICES = 4096
"""Slices of the seeded order in which a pattern's words are summed."""


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def capped_shares(sizes: dict, weights: dict, max_repeats: int) -> dict:
    """Share the total size by weight, with no share above ``max_repeats`` times its own size.

    What a full source can't take is shared among the others by weight
    again, until no share is above its limit.
    """
    left, open_sources, shares = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > max_repeats * sizes[s]}
        if not full:
            return shares | {s: left * weights[s] / weight for s in open_sources}
        for s in full:
            shares[s] = float(max_repeats * sizes[s])
        left -= sum(shares[s] for s in full)
        open_sources -= full
    return shares


def route_words(supply: dict[tuple, int], targets: dict, max_repeats: int) -> dict[tuple, int]:
    """Words to take of each membership pattern: a min-cost flow from patterns to sources.

    ``supply`` holds the words of each pattern, a tuple of sources;
    ``targets`` the words each source should get. The k-th copy of a word
    costs k, so the cheapest flow repeats as little as it can. Each round finds
    the cheapest way from the patterns to the sources that are not full, and
    fills all paths that are as cheap and as short at once; a later path may
    take words back from a source and give it another pattern's instead.
    """
    start, end = 0, 1
    patterns = {pattern: 2 + i for i, pattern in enumerate(supply)}
    sources = {source: 2 + len(supply) + i for i, source in enumerate(targets)}
    ways: list[list[int]] = [[] for _ in range(2 + len(supply) + len(targets))]
    ends: list[int] = []
    left: list[int] = []
    lengths: list[int] = []
    longest = 2 * len(ways)  # costs outweigh the number of steps

    def connect(a: int, b: int, capacity: int, cost: int) -> None:
        """Add a way and, next to it, the way back."""
        for origin, target, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            ways[origin].append(len(ends))
            ends.append(target)
            left.append(room)
            lengths.append(price * longest + 1)

    copies = {pattern: range(2 * max_repeats * i, 2 * max_repeats * (i + 1), 2) for i, pattern in enumerate(supply)}
    for pattern, words in supply.items():
        for copy in range(1, max_repeats + 1):
            connect(start, patterns[pattern], words, copy)
    for pattern, words in supply.items():
        for source in set(pattern):
            connect(patterns[pattern], sources[source], max_repeats * words, 0)
    for source, words in targets.items():
        connect(sources[source], end, round(words), 0)
    while True:
        away, queue = {start: 0}, deque([start])
        while queue:
            a = queue.popleft()
            for way in ways[a]:
                if left[way] > 0 and away[a] + lengths[way] < away.get(ends[way], float("inf")):
                    away[ends[way]] = away[a] + lengths[way]
                    queue.append(ends[way])
        if end not in away:
            return {p: sum(left[way + 1] for way in copies[p]) for p in supply}
        tried, path, here = [0] * len(ways), [], start
        while True:
            if here == end:
                words = min(left[way] for way in path)
                for way in path:
                    left[way] -= words
                    left[way ^ 1] += words
                path, here = [], start
            while tried[here] < len(ways[here]):
                way = ways[here][tried[here]]
                if left[way] > 0 and away.get(ends[way]) == away[here] + lengths[way]:
                    path.append(way)
                    here = ends[way]
                    break
                tried[here] += 1
            else:
                if not path:
                    break
                here = ends[path.pop() ^ 1]
                tried[here] += 1


def source_weights(sources: list) -> dict:
    """Weights 1, 2, 3, repeating, over sources by code point, the null source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: 1 + i % 3 for i, s in enumerate(ordered)}


def mix_sources(docs: DataFrame, weigh=source_weights, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` has ``doc_id``, ``size`` (words) and ``sources``, an array of
    the sources a document belongs to. ``weigh`` maps the list of sources to
    their weights. The mix is as large as all documents together. Returns
    ``doc_id, size, sources, source_size, target, copies, taken``; the first
    source of a document names ``source_size`` and ``target``.

    Reruns with the same seed agree. Documents without words have size 0 and
    are not taken. Rows that share a ``doc_id`` are taken or left together.
    A document without a source (null or empty array) belongs to the null
    source.
    """
    spark = docs.sparkSession
    own = F.when(F.size("sources") > 0, F.array_sort(F.array_distinct("sources"))).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    slice_of = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLICES))
    docs = docs.select("doc_id", F.coalesce("size", F.lit(0)).alias("size"), own.alias("sources"))
    docs = docs.withColumn("slice", slice_of).checkpoint()
    sums = docs.groupBy("sources").agg(F.sum("size").alias("words"))
    supply = {tuple(r.sources): r.words for r in sums.toLocalIterator()}

    def shared(plan: DataFrame) -> DataFrame:
        return F.broadcast(plan) if len(supply) <= BROADCAST_PATTERNS else plan

    sizes: dict = defaultdict(int)
    for pattern, words in supply.items():
        for source in pattern:
            sizes[source] += words
    total = sum(supply.values())
    shares = capped_shares(dict(sizes), weigh(list(sizes)), max_repeats)
    excess = sum(sizes.values()) / total if total else 1.0
    targets = {s: share / excess for s, share in shares.items()}
    flow = route_words(supply, targets, max_repeats)
    plan = spark.createDataFrame(
        [
            (list(p), sizes[p[0]], targets[p[0]], flow[p] // words if words else 0, flow[p] % words if words else 0)
            for p, words in supply.items()
        ],
        "sources array<string>, source_size bigint, target double, copies bigint, rest bigint",
    )
    # Words before each slice of a pattern's seeded order; the slice in which
    # the rest runs out is the only one whose documents need an order.
    before = F.sum("words").over(Window.partitionBy("sources").orderBy("slice")) - F.col("words")
    cut = (
        docs.groupBy("sources", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", before)
        .join(shared(plan.select("sources", "rest")), "sources")
        .where("before <= rest")
        .groupBy("sources")
        .agg(F.max_by("before", "slice").alias("before"), F.max("slice").alias("cut"))
    )
    planned = docs.join(shared(plan.join(cut, "sources")), "sources")
    order = Window.partitionBy("sources").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
    running = F.col("before") + F.sum("size").over(order)
    at_cut = planned.where("slice = cut").withColumn("more", running - F.col("size") / 2 <= F.col("rest"))
    others = planned.where("slice <> cut").withColumn("more", F.col("slice") < F.col("cut"))
    copies = F.when(F.col("size") > 0, F.col("copies") + (F.col("more") & (F.col("rest") > 0)).cast("bigint"))
    return (
        others.unionByName(at_cut)
        .withColumn("copies", F.coalesce(copies, F.lit(0)))
        .select(
            "doc_id", "size", "sources", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )
