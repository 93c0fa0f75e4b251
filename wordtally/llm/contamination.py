"""Documents that contain benchmark items, whole or slightly edited.

An item occurs in a text if some passage differs from it by at most
``max_error_rate`` of its length in single-character edits. Cut into one more
piece than the edits allowed, an edited copy still holds one piece exactly.
So an Aho-Corasick automaton finds all pieces in one pass over the text, and
only the places it points at are measured with Myers' bit-parallel edit
distance. Short pieces also occur by chance; such places are ruled out by
measuring the piece with its neighbour first, then ever larger parts.

Items of under ``SHORT_ITEM`` characters, such as "Yes", occur in most texts.
They only count where they are a whole line.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.texts import byte_texts

ITEM_CHARS_AT_ONCE = 20_000_000
"""Characters of benchmark items searched for in one pass; more items take more passes."""
SHORT_ITEM = 25
"""Characters, normalised, from which on an item is searched for within lines."""

OTHER_THAN_WORDS = re.compile(r"[\W_]+")


def normalised(text: str) -> str:
    """Lower-case letters and digits, everything between them one space."""
    return OTHER_THAN_WORDS.sub(" ", text.lower()).strip()


class Pattern:
    """A text to be searched for with up to ``budget`` edits."""

    def __init__(self, text: str, budget: int) -> None:
        self.length, self.budget = len(text), budget
        self.places: dict[str, int] = {}
        for i, char in enumerate(text):
            self.places[char] = self.places.get(char, 0) | 1 << i

    def nearest(self, text: str) -> tuple[int, int]:
        """Fewest edits between the item and any passage of ``text``, and where that passage ends."""
        every, last = (1 << self.length) - 1, 1 << (self.length - 1)
        up, down, edits = every, 0, self.length
        best = (edits, 0)
        places = self.places
        for end, char in enumerate(text, 1):
            same = places.get(char, 0)
            across = (((same & up) + up) ^ up) | same
            more, less = down | (every & ~(across | up)), up & across
            if more & last:
                edits += 1
            elif less & last:
                edits -= 1
                if edits < best[0]:
                    best = (edits, end)
            more, less = more << 1 & every, less << 1 & every
            up, down = less | (every & ~(same | down | more)), more & (same | down)
        return best


class Item(Pattern):
    """A benchmark item, cut into one more piece than its budget.

    ``parts[i]`` are the parts around piece i, from small to large: halves of
    halves of the item, as ``(start, pattern)``. A part of n pieces may have
    n - 1 edits. If the item is within its budget, so is one of its halves,
    and so on down to one exact piece.
    """

    def __init__(self, item_id: int, text: str, max_error_rate: float) -> None:
        super().__init__(text, int(len(text) * max_error_rate))
        self.item_id = item_id
        edges = [len(text) * i // (self.budget + 1) for i in range(self.budget + 2)]
        self.pieces = [(a, text[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
        self.parts: list[list[tuple[int, Pattern]]] = [[] for _ in self.pieces]
        halves = [(0, len(self.pieces))]
        while halves:
            a, b = halves.pop()
            if b - a < 2:
                continue
            if b - a < len(self.pieces):
                part = edges[a], Pattern(text[edges[a] : edges[b]], b - a - 1)
                for around in self.parts[a:b]:
                    around.insert(0, part)
            halves += [(a, (a + b) // 2), ((a + b) // 2, b)]

    def may_start(self, text: str, start: int, piece: int) -> bool:
        """Whether all parts around an exact piece are within their budgets, if the item starts at ``start``."""
        for offset, part in self.parts[piece]:
            low = max(0, start + offset - part.budget)
            if part.nearest(text[low : start + offset + part.length + part.budget])[0] > part.budget:
                return False
        return True


class Benchmark:
    """All pieces of a set of items in one automaton, but for items of under ``short_item`` characters."""

    def __init__(self, items: list[tuple[int, str]], max_error_rate: float, short_item: int = 0) -> None:
        texts = [(i, normalised(t or "")) for i, t in items]
        self.items = [Item(i, t, max_error_rate) for i, t in texts if len(t) >= max(1, short_item)]
        self.short: dict[str, list[int]] = defaultdict(list)
        for item_id, text in texts:
            if 0 < len(text) < short_item:
                self.short[text].append(item_id)
        owners: dict[str, list[tuple[int, int, int]]] = defaultdict(list)
        for n, item in enumerate(self.items):
            for i, (start, piece) in enumerate(item.pieces):
                owners[piece].append((n, i, start))
        self.automaton = ahocorasick.Automaton()
        for piece, found in owners.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def whole_lines(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``(item_id, 0, end)`` of each short item that is a line of a text as it stands, at its first place."""
        if not self.short:
            return
        found, start = set(), 0
        for line in text.splitlines(keepends=True):
            start += len(line)
            for item_id in self.short.get(normalised(line), ()):
                if item_id not in found:
                    found.add(item_id)
                    yield item_id, 0, len(normalised(text[:start]))

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``(item_id, edits, end)`` of each item that occurs in a normalised text, at its best place."""
        if not self.items or not text:
            return
        starts: dict[int, set[int]] = defaultdict(set)
        for at, (length, owners) in self.automaton.iter(text):
            for n, piece, offset in owners:
                start = at + 1 - length - offset
                if start not in starts[n] and self.items[n].may_start(text, start, piece):
                    starts[n].add(start)
        for n, found in starts.items():
            item = self.items[n]
            best, low, high = (item.budget + 1, 0), None, -1
            # Places that overlap are measured together, each character once.
            for start in [*sorted(found), None]:
                if low is not None and (start is None or start - item.budget > high):
                    edits, end = item.nearest(text[low:high])
                    best, low = min(best, (edits, low + end)), None
                if start is not None:
                    low = max(0, start - item.budget) if low is None else low
                    high = start + item.length + item.budget
            if best[0] <= item.budget:
                yield item.item_id, *best


def contaminated(docs: DataFrame, items: DataFrame, max_error_rate: float = 0.1) -> DataFrame:
    """``(doc_id, item_id, edits, end)``: one row per document and item that occurs in it.

    ``items`` has ``item_id`` and ``text``. ``end`` is the character of the
    normalised document after the best match. Case, punctuation and spacing
    make no difference. Null or empty texts, and items without a letter or
    digit, match nothing. Items go to the executors in sets of bounded size;
    a larger benchmark takes several passes over the documents.
    """
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + total // ITEM_CHARS_AT_ONCE
    found = None
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n)
        texts = [(r.item_id, r.text) for r in part.select("item_id", "text").collect()]
        benchmark = Benchmark(texts, max_error_rate, SHORT_ITEM)

        def search(batches: Iterator[pa.RecordBatch], benchmark=benchmark) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = (text.decode("utf-8", "replace") for text in byte_texts(batch["text"]))
                rows = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), texts, strict=True)
                    for match in chain(benchmark.matches(normalised(text)), benchmark.whole_lines(text))
                ]
                columns = zip(*rows, strict=True) if rows else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits", "end"]
                )

        hits = docs.select("doc_id", "text").mapInArrow(search, "doc_id bigint, item_id bigint, edits bigint, end bigint")
        found = hits if found is None else found.unionByName(hits)
    return found
