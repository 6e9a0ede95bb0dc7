"""Passages that repeat across documents, found with a sparse suffix array.

Every window of 50 words is filed under one suffix: the one that starts at its minimiser, the word
position whose 8-gram has the smallest hash among the window's first 16.  Two copies of a window
have the same minimiser, so their suffixes agree for at least 35 words and meet when all suffixes
are sorted by these.  Among suffixes that begin alike, equal windows are found by their hashes,
whatever else stands between them in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import SPACED_WORDS, gram_hashes, slices, stored, word_hashes
from tidewater.sources.tables import read_table

MIN_WORDS = 50
GRAM = 8
SPAN = 16
SURE = MIN_WORDS - SPAN + 1

SUFFIXES = "key long, windows binary, doc_id long, word int"
MATCHES = "window long, doc_id long, start int, stop int, other_doc_id long"


def minimisers(grams: np.ndarray) -> np.ndarray:
    """For each position, the first place of the smallest hash among the ``SPAN`` that start there."""
    least, step = np.arange(len(grams)), 1
    while step < SPAN:
        left, right = least[:-step], least[step:]
        least, step = np.where(grams[right] < grams[left], right, left), 2 * step
    return least


def suffixes(docs: DataFrame) -> DataFrame:
    """The kept suffixes of all documents: hash of their first words, and hashes of the windows they stand for, the first of which starts at ``word``."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                words, first, _, _ = word_hashes(part.column(1), SPACED_WORDS)
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                windows = gram_hashes(words, MIN_WORDS)
                at = np.flatnonzero(text[: len(windows)] == text[MIN_WORDS - 1 :]) if len(windows) else np.empty(0, np.int64)
                if not len(at):
                    continue
                least = minimisers(gram_hashes(words, GRAM))[at]
                # Neighbouring windows mostly share their suffix, and those that do are consecutive.
                opens = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                offsets = (np.append(opens, len(at)) * 8).astype(np.int32)
                hashes = pa.Array.from_buffers(pa.binary(), len(opens), [None, pa.py_buffer(offsets), pa.py_buffer(windows[at])])
                owner = text[at[opens]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(gram_hashes(words, SURE)[least[opens]].view(np.int64)),
                        hashes,
                        part.column(0).take(pa.array(owner)),
                        pa.array((at[opens] - first[owner]).astype(np.int32)),
                    ],
                    names=["key", "windows", "doc_id", "word"],
                )

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(kept, SUFFIXES)


def window_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of windows that another document in the same batch of sorted suffixes has too.

    The suffixes that begin like the first or last one of a batch may have equals in other batches.
    Of their windows, each one without a match comes out as well, and one of those that match.
    """
    for batch in batches:
        key, doc, word = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2, 3))
        if not len(key):
            continue
        same = key[1:] == key[:-1]
        border = (key == key[0]) | (key == key[-1])
        rows = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False) | border)
        packed = batch.column(1).take(pa.array(rows)).to_pylist()
        sizes = np.array([len(x) // 8 for x in packed])
        window = np.frombuffer(b"".join(packed), dtype=np.int64)
        row = np.repeat(rows, sizes)
        start = word[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = np.lexsort((doc[row], window))
        ranked, owner = window[order], doc[row][order]
        opens = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        counts = np.diff(np.append(opens, len(order)))
        low, high = np.repeat(owner[opens], counts), np.repeat(owner[opens + counts - 1], counts)
        other = np.empty_like(owner)
        other[order] = np.where(owner == low, high, low)
        shared = np.empty(len(order), dtype=bool)
        shared[order] = low != high
        representative = np.zeros(len(order), dtype=bool)
        representative[order[opens]] = True
        # Consecutive shared windows of a suffix are one stretch.
        joined = shared[1:] & shared[:-1] & (row[1:] == row[:-1])
        begins, ends = np.flatnonzero(shared & ~np.insert(joined, 0, False)), np.flatnonzero(shared & ~np.append(joined, False))
        sent = np.flatnonzero(border[row] & (~shared | representative))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([np.zeros(len(begins), np.int64), window[sent]]), mask=np.arange(len(begins) + len(sent)) < len(begins)),
                pa.array(doc[row[np.concatenate([begins, sent])]]),
                pa.array(start[np.concatenate([begins, sent])].astype(np.int32)),
                pa.array((start[np.concatenate([ends, sent])] + MIN_WORDS).astype(np.int32)),
                pa.array(np.concatenate([other[begins], np.zeros(len(sent), np.int64)]), mask=np.arange(len(begins) + len(sent)) >= len(begins)),
            ],
            names=["window", "doc_id", "start", "stop", "other_doc_id"],
        )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Each passage of ``docs`` (``doc_id``, ``text``) that another document has too.

    ``start_word`` and ``stop_word`` count white-space separated words from 0, the latter
    exclusive; overlapping matches are joined into one passage.  ``other_doc_id`` is one document
    that shares a part of it.  Documents without repeats, without an id, or of fewer than 50
    words give no row; repeats within one document only do not count.
    """
    # Ordering by every column lets any number of equal suffixes spread over partitions.
    order = ["key", "windows", "doc_id", "word"]
    found = suffixes(docs).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(window_matches, MATCHES)
    found = stored(found, "suffix_matches")
    # Windows whose equals may be in another batch: few, unless very many suffixes begin alike.
    apart = found.where("window is not null").drop("other_doc_id")
    owners = apart.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    other = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    across = apart.join(owners, "window").select("doc_id", "start", "stop", other.alias("other_doc_id"))
    matches = found.where("window is null").select("doc_id", "start", "stop", "other_doc_id").unionByName(across)
    by_start = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opened = matches.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
    passages = opened.withColumn("passage", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        passages.groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start_word"), F.max("stop").alias("stop_word"), F.min("other_doc_id").alias("other_doc_id"))
        .drop("passage")
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share, over the whole corpus."""
    return repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
