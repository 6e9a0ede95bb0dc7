"""How far the sources of a language differ in their words, from stripes that tasks build in memory.

Each task folds whole documents into one stripe for each term: the number of documents that hold it, and its
occurrences by source (the "stripes" of Lin and Dyer, "Data-Intensive Text Processing with MapReduce").
Full tables of stripes are handed on, dealt by term and merged.  The merged stripe of a term
tells its share in every source, so the differences are summed up from the stripes at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import slices, stored
from tidewater.sources.tables import read_table

#: Letters of any script; all characters beyond ASCII count as letters.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
GAP = re.compile(r"[\x00-\x40\x5B-\x60\x7B-\x7F]")
#: Characters of a long text that are read at a time.
TEXT_PART = 1 << 20
#: Terms that a task holds before it hands its stripes on.
HELD_TERMS = 400_000
#: Terms times sources that are compared in one piece.
PIECE_CELLS = 4_000_000
UNIT = 1_000_000_000
SMOOTHING = 5

NAMES = ["lang", "term", "documents", "sources", "counts"]
STRIPES = "lang string, term string, documents long, sources array<string>, counts array<long>"


def terms_of(text: str) -> Counter[str]:
    """Occurrences of each term in ``text``, which is read a part at a time."""
    found, start = Counter(), 0
    while start < len(text):
        gap = GAP.search(text, start + TEXT_PART)
        end = gap.start() if gap else len(text)
        found.update(TERM.findall(text, start, end))
        start = end
    return found


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the terms in batches of ``lang``, ``source`` and ``text``; a term has one in each table handed on."""
    # By language and term: the documents that hold the term (under None) and its occurrences by source.
    stripes: dict[str, dict[str, dict[str | None, int]]] = {}
    held = 0

    def table() -> pa.RecordBatch:
        rows = [(lang, term, stripe.pop(None), list(stripe), list(stripe.values())) for lang, own in stripes.items() for term, stripe in own.items()]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=NAMES)

    for batch in batches:
        for part in slices(batch, 2):
            for lang, source, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), pc.ascii_lower(part.column(2)).to_pylist()):
                own = stripes.setdefault(lang, {})
                for term, n in terms_of(text).items():
                    stripe = own.get(term)
                    if stripe is None:
                        own[term] = {None: 1, source: n}
                        held += 1
                    else:
                        stripe[None] += 1
                        stripe[source] = stripe.get(source, 0) + n
                if held >= HELD_TERMS:
                    yield table()
                    stripes.clear()
                    held = 0
    if held:
        yield table()


def merged(table: pa.Table, starts: np.ndarray, least: int) -> pa.RecordBatch:
    """One stripe for each run of rows that begins at ``starts``, if its documents are ``least`` or more."""
    documents = np.add.reduceat(table["documents"].to_numpy(), starts) if len(starts) else np.empty(0, np.int64)
    kept = documents >= least
    rows = pa.array(np.repeat(kept, np.diff(np.append(starts, len(table)))))
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(table))))
    sources = table["sources"].filter(rows).combine_chunks()
    owner = run[np.flatnonzero(rows)][pc.list_parent_indices(sources).to_numpy()]
    names = sources.flatten().dictionary_encode()
    width = max(1, len(names.dictionary))
    cells, place = np.unique(owner * width + names.indices.to_numpy(), return_inverse=True)
    total = np.zeros(len(cells), dtype=np.int64)
    np.add.at(total, place, table["counts"].filter(rows).combine_chunks().flatten().to_numpy())
    offsets = pa.array(np.searchsorted(cells // width, np.append(np.flatnonzero(kept), len(starts))).astype(np.int32))
    first = pa.array(starts[kept])
    lists = [pa.ListArray.from_arrays(offsets, values) for values in (names.dictionary.take(pa.array(cells % width)), pa.array(total))]
    columns = [table[c].take(first).combine_chunks() for c in ("lang", "term")]
    return pa.RecordBatch.from_arrays([*columns, pa.array(documents[kept]), *lists], names=NAMES)


def merged_stripes(docs: DataFrame, least: int) -> DataFrame:
    """One stripe for each language and term that ``least`` documents of the language hold."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows of a term follow each other; those of the last one wait for the next batch.
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([*waiting, batch]).combine_chunks()
                new = [pc.not_equal(table[c][1:], table[c][:-1]).to_numpy() for c in ("lang", "term")]
                starts = np.append(0, np.flatnonzero(new[0] | new[1]) + 1)
                waiting = table[int(starts[-1]) :].to_batches()
                yield merged(table[: int(starts[-1])], starts[:-1], least)
        if waiting:
            yield merged(pa.Table.from_batches(waiting), np.zeros(1, dtype=np.int64), least)

    dealt = docs.select("lang", "source", "text").mapInArrow(fold, STRIPES).repartition("lang", "term").sortWithinPartitions("lang", "term")
    return stored(dealt.mapInArrow(merge, STRIPES), "term_stripes")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * counts / totals)`` by long division, three digits at a time, so that no product exceeds 64 bits."""
    rest, share = counts, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // totals
        rest = rest % totals
    return share + 1


def compared(top: int):
    """A function from some terms' stripes and all sources of a language to its part of the differences."""

    def compare(stripes: pa.Table, groups: pa.Table) -> pa.Table:
        terms = len(stripes)
        lang, n_terms = groups["lang"][0].as_py(), groups["terms"][0].as_py()
        sources = groups["source"].to_pylist()
        totals = groups["n"].to_numpy()
        totals = np.append(totals, totals.sum()) + SMOOTHING * n_terms
        lists = stripes["sources"].combine_chunks()
        row = pc.list_parent_indices(lists).to_numpy()
        column = pc.index_in(lists.flatten(), pa.array(sources, pa.string())).to_numpy(zero_copy_only=False)
        counts = np.zeros((terms, len(sources) + 1), dtype=np.int64)
        counts[row, column] = stripes["counts"].combine_chunks().flatten().to_numpy()
        counts[:, -1] = counts.sum(axis=1)
        # Shares of a language without terms are never used, but its totals are zero.
        share = shares(counts + SMOOTHING, np.maximum(totals, 1))
        named = stripes["term"].to_pylist()
        order = np.array(sorted(range(terms), key=named.__getitem__), dtype=np.int64)
        rows: list[tuple[str, str, str, int]] = []
        for i, source in enumerate(sources):
            apart = np.abs(share[:, :-1] - share[:, i : i + 1]).sum(axis=0)
            rows += [(source, "pair", other, int(value)) for other, value in zip(sources, apart) if other != source]
            more = share[order, i] - share[order, -1]
            used = np.flatnonzero((counts[order, i] > 0) & (more > 0))
            first = used[np.argsort(-more[used], kind="stable")[:top]]
            rows += [(source, "term", named[order[k]], int(more[k])) for k in first]
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
        arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
        return pa.Table.from_arrays([pa.array([lang] * len(rows), pa.string()), *arrays], names=["lang", "source", "part", "item", "value"])

    return compare


def source_divergence(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """Every source of ``docs`` (``lang``, ``source``, ``text``) against the other sources of its language, and its telling terms.

    Null counts as empty text.  A term counts if ``least`` documents of the language hold it.  Its share in
    a source, in billionths, is smoothed by five occurrences.  Rows of part ``pair`` give the sum of the
    differences between all shares of ``source`` and of the source in ``item``.  Rows of part ``term`` give
    the ``top`` terms that ``source`` uses more than its language does.  ``rank`` counts from 1 within a source and part;
    ties go to the smaller item.  A source without terms is compared as well.  No documents: no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stripes = merged_stripes(docs, least)
    counted = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("one")).groupBy("lang", F.col("one.sources").alias("source")).agg(F.sum("one.counts").alias("n"))
    groups = docs.select("lang", "source").distinct().join(counted, ["lang", "source"], "left").fillna(0, "n")
    terms = stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    langs = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("width")).join(terms, "lang", "left").fillna(0, "terms")
    langs = stored(langs.withColumn("pieces", F.greatest(F.ceil(F.col("width") * F.col("terms") / PIECE_CELLS), F.lit(1)).cast("int")), "language_sizes")
    left = stripes.join(langs.select("lang", "pieces"), "lang").withColumn("piece", F.pmod(F.xxhash64("term"), F.col("pieces")).cast("int")).drop("pieces")
    right = groups.join(langs, "lang").select("lang", "source", "n", "terms", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    found = left.groupBy("lang", "piece").cogroup(right.groupBy("lang", "piece")).applyInArrow(compared(top), "lang string, source string, part string, item string, value long")
    # A pair has a part of its value in every piece, a term is in one piece only.
    value = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return value.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all documents, and their 50 most telling terms."""
    return source_divergence(read_table(spark, folder, "documents"))
