"""Near-duplicate texts: a MinHash forest proposes pairs, exact Jaccard similarity of word shingles decides.

Each text gets the smallest hashes of its five-word shingles under many hash functions, dealt to
trees.  Sorting a tree's signatures lays out its prefix trie: texts below one trie node follow each
other.  Each text is compared with the first one below the deepest node that they share, so its
prefix is shortened only as far as it must be, and never beyond the length at which the chance to
miss a similar pair meets the target.  At that length, texts that are still in different groups are
compared with the text that shares most prefixes, and then wherever they share a rare shingle.
The similar pairs within each group are counted at the end, block by block, and never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField

from tidewater.llm.components import components, joined_components
from tidewater.llm.texts import PLAIN_WORDS, gram_hashes, map_texts, mixed, slices, stored, text_bytes, word_hashes
from tidewater.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
TREES = 16
LONG_PREFIX = 8
FILTER_BITS = 23
#: Sets, and bytes of their hashes, that a block of a group holds on average at most.
BLOCK_SETS, BLOCK_BYTES = 512, 1 << 20
COLUMNS = 4096
#: Bytes that a trie path holds for each level, after one for the tree.
LEVEL_BYTES = 3


def prefix_length(similarity: float, recall: float, trees: int, longest: int) -> int:
    """The longest prefix that still finds a pair of the given similarity with the wanted chance in some tree."""
    for length in range(longest, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Distinct shingle hashes of each text; a text of fewer than five words is one shingle, one without words has none."""
    words, first, _, _ = word_hashes(texts, PLAIN_WORDS)
    grams = gram_hashes(words, SHINGLE_WORDS)
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(grams[a : b - SHINGLE_WORDS + 1]))
        else:
            sets.append(gram_hashes(words[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return sets


def signatures(docs: DataFrame, short: int) -> DataFrame:
    """``doc_id``, a 128-bit ``set_id`` of the shingle set, and per tree its path in the trie and a key of its short prefix."""
    random = np.random.default_rng(20_240_101)
    factors = random.integers(0, 1 << 63, TREES * LONG_PREFIX, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    salts = mixed(np.arange(1, TREES + 1, dtype=np.uint64))

    def prefix(least: np.ndarray, length: int) -> np.ndarray:
        key = np.broadcast_to(salts, least.shape[:2])
        for i in range(length):
            key = mixed(key + least[:, :, i])
        return key.view(np.int64)

    def paths(least: np.ndarray) -> pa.Array:
        levels = mixed(least).view(np.uint8).reshape(*least.shape, 8)[..., :LEVEL_BYTES].reshape(-1, TREES, LONG_PREFIX * LEVEL_BYTES)
        trees = np.broadcast_to(np.arange(TREES, dtype=np.uint8)[:, None], (len(levels), TREES, 1))
        packed = np.concatenate([trees, levels], axis=2)
        ends = np.arange(len(levels) * TREES + 1, dtype=np.int32) * packed.shape[2]
        return pa.Array.from_buffers(pa.binary(), len(levels) * TREES, [None, pa.py_buffer(ends), pa.py_buffer(packed.tobytes())])

    def keys(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts)
        sizes = np.array([len(s) for s in sets])
        filled = np.flatnonzero(sizes)
        every = np.concatenate([np.empty(0, np.uint64), *sets])
        starts = (np.cumsum(sizes) - sizes)[filled]
        least = np.empty((len(filled), TREES * LONG_PREFIX), dtype=np.uint64)
        ids = np.zeros((len(sets), 2), dtype=np.int64)
        if len(filled):
            for i, factor in enumerate(factors):
                least[:, i] = np.minimum.reduceat(every * factor, starts)
            ids[filled, 0] = np.add.reduceat(mixed(every), starts).view(np.int64)
            ids[filled, 1] = np.add.reduceat(mixed(every ^ factors[0]), starts).view(np.int64)
        least = least.reshape(len(filled), TREES, LONG_PREFIX)
        offsets = np.concatenate([[0], np.cumsum((sizes > 0) * TREES)]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(offsets), values) for values in (paths(least), pa.array(prefix(least, short).reshape(-1)))]
        pair = pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * len(sets) + 1, 2, dtype=np.int32)), pa.array(ids.reshape(-1)))
        return [pair, *lists]

    fields = [StructField("set_id", ArrayType(LongType())), StructField("paths", ArrayType(BinaryType())), StructField("short_keys", ArrayType(LongType()))]
    return map_texts(docs, "text", fields, keys, ["doc_id"]).select("row.doc_id", "set_id", "paths", "short_keys")


def trie_pairs(nodes: DataFrame, short: int) -> DataFrame:
    """Each node (``node``, ``paths``) with the first one below the deepest trie node that they share, as pairs ``a`` < ``b``.

    The first text below a trie node goes on to the next shorter prefix, down to ``short`` levels.
    Sorted paths are cut into ranges wherever it suits, so any number of texts may share a path;
    a trie node that lies in two ranges has a first text in each.
    """

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, heads = None, np.zeros(LONG_PREFIX + 1, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            path = text_bytes(batch.column(0))[0].reshape(batch.num_rows, -1)
            node = batch.column(1).to_numpy()
            before = np.concatenate([~path[:1] if last is None else last, path[:-1]])
            shared = np.logical_and.accumulate(path == before, axis=1)
            other = node
            for length in range(short, LONG_PREFIX + 1):
                opened = np.maximum.accumulate(np.where(shared[:, length * LEVEL_BYTES], -1, np.arange(len(node))))
                head = np.where(opened < 0, heads[length], node[opened])
                heads[length] = head[-1]
                other = np.where(head == node, other, head)
            last = path[-1:].copy()
            found = np.flatnonzero(other != node)
            pair = np.sort(np.stack([node[found], other[found]]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], names=["a", "b"])

    order = ["path", "node"]
    sorted_paths = nodes.select(F.explode("paths").alias("path"), "node").repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_paths.mapInArrow(descend, "a long, b long").distinct()


def candidate_sets(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents in ``candidates`` (and of a few more).

    A bit map of fixed size, whatever the number of candidates, keeps other texts out of the
    shuffles; a text let through by chance is dropped by the later join.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << FILTER_BITS))
    marks = candidates.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
    rows = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    wanted = np.zeros((1 << FILTER_BITS) // 8 + 8192, dtype=np.uint8)
    for bucket, bits in rows:
        # Buckets count from 1, bucket 0 holds position 0 only.
        wanted[4096 * bucket : 4096 * (bucket + 1)] = np.frombuffer(bits, dtype=np.uint8)
    packed = docs.sparkSession.sparkContext.broadcast(wanted.tobytes())
    place = F.bitmap_bucket_number(slot) * 32768 + F.bitmap_bit_position(slot)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(packed.value, dtype=np.uint8)
        for batch in batches:
            at = batch.column(2).to_numpy(zero_copy_only=False)
            chosen = batch.filter(pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))
            for part in slices(chosen, 1):
                shingles = pa.array([s.tobytes() for s in shingle_sets(part.column(1))], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), shingles], names=["doc_id", "shingles"])

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text", place.alias("place")).mapInArrow(sets, "doc_id long, shingles binary")


@F.pandas_udf(DoubleType())
def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """Jaccard similarity of two packed sets of sorted hashes."""

    def one(x: bytes, y: bytes) -> float:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return shared / max(1, len(x) + len(y) - shared)

    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype="float64")


@F.arrow_udf(ArrayType(LongType()))
def unpacked(sets: pa.Array) -> pa.Array:
    """The hashes of packed sets."""
    return pa.array([np.frombuffer(one, np.int64) for one in sets.to_pylist()], pa.list_(pa.int64()))


def rarest_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """``key`` (a shingle), ``node``, ``root``, ``size`` and ``rank`` for those shingles of ``sets`` of which similar sets share at least one.

    Two sets with the given similarity have that share of either one in common.  So if a set's
    shingles are ranked from the most common one on, a similar set must hold one of those from
    that share on.  A passage that many texts quote ranks first, so it proposes no pairs by itself.
    """
    every = sets.select("node", "root", (F.octet_length("shingles") / 8).alias("size"), F.explode(unpacked("shingles")).alias("key"))
    shared = every.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "key"))
    # The small term keeps rounding from raising an exact product to the next rank.
    return every.join(shared, "key").withColumn("rank", rank).where(F.col("rank") >= F.ceil(similarity * F.col("size") - 1e-6))


def pairs_across(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of nodes in ``members`` with different roots that can be similar; no pair within a group is ever formed.

    At the rarest shingle that two sets share, the lower rank bounds how many they share in all.
    """
    counts = members.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("key").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    several = members.join(largest.drop("groups"), "key")
    minor = several.where("root <> main").select("key", F.col("node").alias("a"), F.col("root").alias("root_a"), F.col("rank").alias("rank_a"), F.col("size").alias("size_a"))
    every = several.select("key", "main", "rank", "size", F.col("node").alias("b"), F.col("root").alias("root_b"))
    different = (F.col("root_a") != F.col("root_b")) & ((F.col("root_b") == F.col("main")) | (F.col("a") < F.col("b")))
    enough = F.least("rank_a", "rank") * (1 + similarity) >= similarity * (F.col("size_a") + F.col("size")) - 1e-6
    return minor.join(every, "key").where(different & enough).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_pairs(a: list[bytes], b: list[bytes] | None, similarity: float) -> np.ndarray:
    """Which packed sets of ``a`` (rows) and ``b`` (columns) are similar; without ``b``, which other sets of ``a`` are."""
    sides = [[np.frombuffer(x, np.uint64) for x in side] for side in ([a] if b is None else [a, b])]
    sizes = [np.array([len(x) for x in side]) for side in sides]
    values = [np.concatenate(side) for side in sides]
    owners = [np.repeat(np.arange(len(n)), n) for n in sizes]
    if b is None:
        known, n = np.unique(values[0], return_counts=True)
        known = known[n > 1]
    else:
        known = np.intersect1d(*values)
    shared = np.zeros((len(sizes[0]), len(sizes[-1])), np.float32)
    if len(known):
        places = [np.searchsorted(known, v) for v in values]
        held = [known[np.minimum(at, len(known) - 1)] == v for at, v in zip(places, values)]
        # A limited number of hashes at a time keeps the tables small however much the texts differ.
        for start in range(0, len(known), COLUMNS):
            tables = []
            for size, at, owner, ok in zip(sizes, places, owners, held):
                ok = ok & (at >= start) & (at < start + COLUMNS)
                table = np.zeros((len(size), min(COLUMNS, len(known) - start)), np.float32)
                table[owner[ok], at[ok] - start] = 1
                tables.append(table)
            shared += tables[0] @ tables[-1].T
    shared = shared.astype(np.float64)
    found = shared / np.maximum(1, sizes[0][:, None] + sizes[-1][None, :] - shared) >= similarity
    if b is None:
        np.fill_diagonal(found, False)
    return found


def link_counts(members: DataFrame, similarity: float, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``node`` and ``n_links``, the number of similar sets in its group, for ``members`` (``node``, ``root``, ``shingles``).

    Large groups are cut into blocks, and every two blocks are compared in a row of their own.
    Such a row gives one count for each set, so the pairs themselves are never written.
    """
    groups = members.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("shingles")).alias("bytes")).where("n > 1")
    parts = F.ceil(F.greatest(F.col("n") / block_sets, F.least("n", F.col("bytes") / BLOCK_BYTES))).cast("int")
    large = groups.select("root", parts.alias("parts")).where("parts > 1")
    dealt = members.join(F.broadcast(large), "root", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    packed = dealt.groupBy("root", "parts", "block").agg(F.collect_list(F.struct("node", "shingles")).alias("sets"))
    blocks = stored(packed.where("parts > 1 or size(sets) > 1").select("root", "parts", "block", F.col("sets.node").alias("nodes"), F.col("sets.shingles").alias("sets")), "group_blocks")

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [similar_pairs(sets.as_py(), None, similarity).sum(axis=1) for sets in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.list_(pa.int64()))], names=["root", "block", "counts"])

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [similar_pairs(a.as_py(), b.as_py(), similarity) for a, b in zip(batch.column(3), batch.column(4))]
            for side in (0, 1):
                counts = pa.array([f.sum(axis=1 - side) for f in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1 + side), counts], names=["root", "block", "counts"])

    schema = "root long, block int, counts array<long>"
    several = blocks.where("parts > 1")
    left = several.where("block < parts - 1").select("root", F.col("block").alias("a"), F.explode(F.sequence(F.col("block") + 1, F.col("parts") - 1)).alias("b"), F.col("sets").alias("of_a"))
    right = several.where("block > 0").select("root", F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("a"), F.col("block").alias("b"), F.col("sets").alias("of_b"))
    both = left.hint("merge").join(right, ["root", "a", "b"]).select("root", "a", "b", "of_a", "of_b")
    counted = blocks.select("root", "block", "sets").mapInArrow(within, schema).union(both.mapInArrow(between, schema))
    lists = counted.groupBy("root", "block").agg(F.collect_list("counts").alias("lists"))
    total = F.aggregate(F.slice("lists", 2, F.size("lists")), F.col("lists")[0], lambda x, y: F.zip_with(x, y, lambda p, q: p + q))
    named = blocks.select("root", "block", "nodes").join(lists, ["root", "block"])
    return named.select(F.explode(F.arrays_zip("nodes", total.alias("n_links"))).alias("one")).select(F.col("one.nodes").alias("node"), F.col("one.n_links").alias("n_links"))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, count_links: bool = True) -> DataFrame:
    """Each document of ``docs`` (``doc_id``, ``text``) with its group of near duplicates.

    ``class_id`` is the smallest doc_id of the group: documents are in one group when a chain of
    pairs with at least the given similarity connects them.  ``n_links`` counts the different
    shingle sets in the group that are similar to the document's own, ``n_copies`` the other
    documents with the same set.  Without ``count_links``, ``n_links`` is null, which saves
    comparing all texts of a group.  Words are letters and digits without regard to the case of A-Z.
    A text without words, or null, is in a group of its own; so is a document without an id,
    whose ``class_id`` is null.
    """
    short = prefix_length(similarity, recall, TREES, LONG_PREFIX)
    signed = stored(signatures(docs, short), "signatures")
    # Equal shingle sets are one node from here on, named by their smallest doc_id.
    filled = signed.where(F.size("paths") > 0).where("doc_id is not null")
    sets = filled.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n"))
    sets = stored(sets, "shingle_sets")
    nodes = filled.join(sets.select("node"), filled["doc_id"] == sets["node"], "left_semi").dropDuplicates(["doc_id"])

    # Nodes that share a short prefix, with its pivot: the node whose prefixes are shared most, so the likely original of many copies.
    keyed = nodes.select(F.col("doc_id").alias("node"), F.explode("short_keys").alias("key"))
    shared = keyed.join(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key")
    shared = shared.join(shared.groupBy("node").agg(F.sum("n").alias("score")), "node")
    pivots = shared.groupBy("key").agg(F.max(F.struct("score", (-F.col("node")).alias("node"))).alias("top"))
    buckets = stored(shared.select("key", "node").join(pivots.select("key", (-F.col("top.node")).alias("pivot")), "key"), "short_prefixes")
    shingles = stored(candidate_sets(docs, buckets.select(F.col("node").alias("doc_id"))), "candidate_shingles").dropDuplicates(["doc_id"])

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = shingles.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
        right = shingles.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
        # Sets whose sizes differ more cannot be similar enough.
        near = F.least(F.octet_length("of_a"), F.octet_length("of_b")) >= similarity * F.greatest(F.octet_length("of_a"), F.octet_length("of_b"))
        both = pairs.join(left, "a").join(right, "b").where(near)
        return stored(both.where(jaccard("of_a", "of_b") >= similarity).select("a", "b"), "similar_pairs")

    def grouped(rows: DataFrame, roots: DataFrame, column: str = "node", root: str = "root") -> DataFrame:
        """``rows`` with the group of the node in ``column``; a node without links is its own group."""
        named = roots.select(F.col("node").alias(column), F.col("root").alias(root))
        return rows.join(named, column, "left").withColumn(root, F.coalesce(root, column))

    roots = components(confirmed(trie_pairs(nodes.select(F.col("doc_id").alias("node"), "paths"), short)))
    apart = grouped(grouped(buckets, roots), roots, "pivot", "pivot_root").where("root <> pivot_root")
    to_pivot = apart.select(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b")).distinct()
    roots = joined_components(roots, confirmed(to_pivot))
    # What is left in other groups is compared when it shares one of its rarest shingles.
    members = stored(grouped(buckets.select("key", "node"), roots), "grouped_prefixes")
    split = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    left = members.join(split, "key", "left_semi").select("node", "root").distinct()
    rare = stored(rarest_shingles(left.join(shingles.withColumnRenamed("doc_id", "node"), "node"), similarity), "rarest_shingles")
    roots = joined_components(roots, confirmed(pairs_across(rare, similarity)))

    described = grouped(sets, roots)
    if count_links:
        linked = roots.union(roots.select("root", "root")).distinct()
        degree = link_counts(linked.join(shingles.withColumnRenamed("doc_id", "node"), "node"), similarity)
        described = described.join(degree, "node", "left")
    return signed.join(described, "set_id", "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) if count_links else F.lit(None)).cast("long").alias("n_links"),
        F.coalesce(F.col("n") - 1, F.lit(0)).alias("n_copies"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id; rows without an id stay."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), count_links=False)
    dropped = groups.where("class_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group, confirmed links and exact copies of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
