"""Benchmark texts found in documents: multi-pattern search by block shifts (Wu and Manber) over words.

Patterns are windows of consecutive words of the benchmark items.  A table tells for the last two
words of a search window how far the window can move on without missing a pattern; only where it
cannot move, the patterns with those last words are looked up and compared word by word.  A batch
is searched from many places at once, so each step is one numpy operation for all of them.
Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from tidewater.llm.texts import PLAIN_WORDS, gram_hashes, map_texts, stored, word_hashes
from tidewater.sources.tables import read_table

WINDOW_WORDS = 10
#: Benchmark text searched for in one pass over the documents; a larger benchmark takes several passes.
PASS_BYTES = 8 << 20
_SHIFT_BITS = 20
_STREAMS = 2048
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


class Windows:
    """Search tables for patterns that all have ``length`` words, given as positions in ``words``."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int):
        self.words, self.length, self.block = words, length, min(2, length)
        # A window that several items share is one pattern; its items lie side by side.
        _, first, pattern = np.unique(gram_hashes(words, length)[starts], return_index=True, return_inverse=True)
        starts = starts[first]
        ends = self._block(words, starts + length - 1)
        order = np.argsort(ends, kind="stable")
        self.starts, self.ends = starts[order], ends[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        owners = np.unique(np.stack([place[pattern], items]), axis=1)
        self.items, self.borders = owners[1], np.searchsorted(owners[0], np.arange(len(order) + 1))
        self.shifts = np.full(1 << _SHIFT_BITS, length - self.block + 1, dtype=np.int64)
        for last in range(self.block - 1, length):
            slot = self._slot(self._block(words, starts + last))
            self.shifts[slot] = np.minimum(self.shifts[slot], length - 1 - last)

    def _block(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        return words[last] if self.block == 1 else words[last - 1] * _FACTOR + words[last]

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return blocks >> np.uint64(64 - _SHIFT_BITS)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern of every occurrence in ``words``."""
        borders = np.linspace(self.length - 1, max(self.length - 1, len(words)), _STREAMS + 1).astype(np.int64)
        at, stop, stuck = borders[:-1], borders[1:], []
        while len(at := at[live := at < stop]):
            stop = stop[live]
            shift = self.shifts[self._slot(self._block(words, at))]
            stuck.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
        last = np.concatenate(stuck) if stuck else np.empty(0, np.int64)
        blocks = self._block(words, last)
        low, high = np.searchsorted(self.ends, blocks, "left"), np.searchsorted(self.ends, blocks, "right")
        count = high - low
        first = np.repeat(last - self.length + 1, count)
        pattern = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        same = np.ones(len(first), dtype=bool)
        for i in range(self.length):
            same &= words[first + i] == self.words[self.starts[pattern] + i]
        return first[same], pattern[same]

    def owners(self, documents: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and the items that they hold a pattern of."""
        held = np.unique(documents * len(self.starts) + patterns)
        documents, patterns = held // len(self.starts), held % len(self.starts)
        count = self.borders[patterns + 1] - self.borders[patterns]
        at = np.repeat(self.borders[patterns] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(documents, count), self.items[at]


def tables(texts: list[str], window: int) -> list[Windows]:
    """One search table for the full windows and one for each length of the shorter texts."""
    words, first, _, _ = word_hashes(pa.array(texts, pa.string()), PLAIN_WORDS)
    by_length: dict[int, tuple[list, list]] = {}
    for item, (start, stop) in enumerate(zip(first, first[1:])):
        length = min(window, int(stop - start))
        if length:
            starts, items = by_length.setdefault(length, ([], []))
            starts.append(np.arange(start, stop - length + 1))
            items.append(np.full(stop - start - length + 1, item))
    return [Windows(words, np.concatenate(s), np.concatenate(i), length) for length, (s, i) in by_length.items()]


def searcher(rows: list[tuple[str | None, str]], window: int) -> Callable[[pa.Array], list[pa.Array]]:
    names = np.array([name for name, _ in rows], dtype=object)
    found = tables([text for _, text in rows], window)

    def search(texts: pa.Array) -> list[pa.Array]:
        words, first, _, _ = word_hashes(texts, PLAIN_WORDS)
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        changes = np.zeros(len(words) + 1, dtype=np.int64)
        for table in found:
            start, pattern = table.search(words)
            document = np.searchsorted(first, start, "right") - 1
            whole = start + table.length <= first[document + 1]
            np.add.at(changes, start[whole], 1)
            np.add.at(changes, start[whole] + table.length, -1)
            hits.append(table.owners(document[whole], pattern[whole]))
        hit = np.flatnonzero(np.cumsum(changes[:-1]) > 0)
        borders = np.searchsorted(hit, first)
        positions = [hit[a:b] - w for a, b, w in zip(borders, borders[1:], first)]
        items: list[set[str]] = [set() for _ in positions]
        for document, item in zip(*map(np.concatenate, zip(*hits))):
            if names[item] is not None:
                items[document].add(names[item])
        return [pa.array(np.diff(first)), pa.array(positions, pa.list_(pa.int32())), pa.array([sorted(i) for i in items], pa.list_(pa.string()))]

    return search


def find_items(docs: DataFrame, benchmark: DataFrame, carry: list[str], text: str = "text", window: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``row`` (the ``carry`` columns), ``n_words``, ``hits`` (positions of words in an occurrence) and ``items`` found.

    ``benchmark`` has ``item_id`` and ``text``.  Words are runs of letters and digits with A-Z
    taken as a-z.  An item with fewer than ``window`` words is searched as a whole; one without
    words is never found.  Items without an id mark words but are not listed; a null document has
    no words.
    """
    texts = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    fields = [StructField("n_words", LongType()), StructField("new_hits", ArrayType(IntegerType())), StructField("new_items", ArrayType(StringType()))]
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
        F.col(f"`{text}`").alias("text"),
        F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for number in range(passes):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        last = number == passes - 1
        kept = ["row", "hits", "items"] + ["text"] * (not last)
        found = map_texts(found, "text", fields, searcher([tuple(r) for r in rows], window), kept).select(
            *[F.col(f"row.{c}") for c in kept if c in ("row", "text")],
            "n_words",
            F.array_union("row.hits", "new_hits").alias("hits"),
            F.array_union("row.items", "new_items").alias("items"),
        )
        found = found if last else stored(found, "benchmark_pass")
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain any window of a benchmark item."""
    return find_items(docs, benchmark, docs.columns).where(F.size("hits") == 0).select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: how many of its words lie in benchmark passages, and which items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
