"""Token counts of texts under greedy longest-match word pieces.

A word is cut by taking the longest vocabulary entry at its start, again and
again. The automaton does this in one pass over the word: it walks a trie of
the vocabulary, and where the walk can't go on, a failure link leads to the
node for what is left after the pieces that are certain by then. Each link
knows how many pieces that are, so they are counted but never built.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How a text is cut into words before they are cut into pieces."""

ROOT = 0
NOWHERE = -1


class PieceCounter(dict):
    """Number of pieces of a word. Counts are remembered while there are fewer than ``limit``."""

    limit = 500_000

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        self.next: dict[tuple[int, int], int] = {}
        pieces, size = set(), 1
        for piece in vocabulary:
            node = ROOT
            for byte in piece:
                child = self.next.get((node, byte))
                if child is None:
                    child = self.next[node, byte] = size
                    size += 1
                node = child
            pieces.add(node)
        self.fail, self.popped = [NOWHERE] * size, [0] * size
        children: dict[int, list] = {}
        for (node, byte), child in self.next.items():
            children.setdefault(node, []).append((byte, child))
        queue = deque([ROOT])
        while queue:
            node = queue.popleft()
            for byte, child in children.get(node, ()):
                queue.append(child)
                if child in pieces:
                    self.fail[child], self.popped[child] = ROOT, 1
                    continue
                back, count = self.fail[node], self.popped[node]
                while back != NOWHERE and (back, byte) not in self.next:
                    back, count = self.fail[back], count + self.popped[back]
                if back != NOWHERE:
                    self.fail[child], self.popped[child] = self.next[back, byte], count

    def pieces(self, word: bytes) -> int:
        """Pieces of one word; a word that the vocabulary can't spell counts as one."""
        node = count = 0
        for byte in word:
            while (child := self.next.get((node, byte))) is None:
                count += self.popped[node]
                node = self.fail[node]
                if node == NOWHERE:
                    return 1
            node = child
        while node != ROOT:
            count += self.popped[node]
            node = self.fail[node]
            if node == NOWHERE:
                return 1
        return count

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        count = self[word] = self.pieces(word.encode("utf-8", "replace"))
        return count

    def __reduce__(self) -> tuple:
        return _restore, (self.next, self.fail, self.popped)


def _restore(next_: dict, fail: list, popped: list) -> PieceCounter:
    counter = PieceCounter(())
    counter.next, counter.fail, counter.popped = next_, fail, popped
    return counter


def read_ranks(path: str) -> list[bytes]:
    """Vocabulary entries of a tiktoken rank file (Base64 entry and rank per line)."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_pieces(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row; null and empty texts have none.

    The vocabulary is read by the caller and sent to the executors once; its
    size doesn't depend on the corpus. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, words = shared.value, regex.compile(WORDS)
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch["text"]:
                found = tokens = 0
                for word in words.finditer(text.as_py() or ""):
                    found += 1
                    tokens += counter[word[0]]
                n_words.append(found)
                n_tokens.append(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, "doc_id bigint, n_words bigint, n_tokens bigint"
    )
