"""Near duplicates by SimHash fingerprints, searched in BK-trees.

A BK-tree (Burkhard and Keller, "Some approaches to best-match file searching") hangs each fingerprint
below another one by the number of bits in which they differ.  By the triangle inequality, a search
within a radius needs to follow only the edges whose number lies within the radius of the distance at hand.

Fingerprints that differ in at most two bits agree in at least one of three blocks of bits.  So every
fingerprint goes to one shard for each block, and only shards that share a block are searched.
A shard's tree is sent to as many tasks as it has searches for.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tidewater.llm.components import components
from tidewater.llm.texts import map_texts, stored
from tidewater.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
#: First bit and width of the blocks; there is one more than bits may differ.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Fingerprints that a shard holds on average, at most in its tree, and that one task searches for.
SHARD_NODES, TREE_NODES, SEARCHES = 1000, 100_000, 4096
#: Pairs of a search and a tree node that are looked at in one step.
STEP = 1 << 18
TEXT_BYTES = 1 << 20
BLANK = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: bytes) -> int:
    """The SimHash of the shingles of ``text``: the bits that more than half of the shingles' hashes have, as a signed integer.

    A long text is read about a megabyte at a time, with the words repeated that the next shingles need.
    """
    ones, total = np.zeros(64, dtype=np.int64), 0

    def add(shingles: list[bytes]) -> None:
        nonlocal ones, total
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(shingles)

    text, start, last = text.lower(), 0, []
    while start < len(text):
        blank = BLANK.search(text, start + TEXT_BYTES)
        end = blank.start() if blank else len(text)
        words = last + text[start:end].split()
        add([b" ".join(some) for some in zip(*[words[i:] for i in range(SHINGLE_WORDS)])])
        start, last = end, words[1 - SHINGLE_WORDS :]
    if last and not total:
        add([b" ".join(last)])
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprinted(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint, of every row of ``docs``."""

    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([fingerprint(one.as_buffer().to_pybytes()) for one in texts], pa.int64())]

    return map_texts(docs, "text", [StructField("bits", LongType())], run, ["doc_id"]).select("row.doc_id", "bits")


def bk_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``points`` in their tree, level by level, and each one's edge: 128 times its parent's place, plus the distance.

    Edges ascend, so the children of a node within a range of distances follow each other.
    """
    order, edges = [np.zeros(1, dtype=np.int64)], [np.array([-1])]
    rest, above, size = np.arange(1, len(points)), np.zeros(len(points) - 1, dtype=np.int64), 1
    parent = np.zeros(len(points) - 1, dtype=np.int64)
    while len(rest):
        distance = np.bitwise_count(points[rest] ^ points[parent]).astype(np.int64)
        known, first, child = np.unique(above * 128 + distance, return_index=True, return_inverse=True)
        order.append(rest[first])
        edges.append(known)
        left = np.ones(len(rest), dtype=bool)
        left[first] = False
        parent, above, rest = rest[first][child[left]], size + child[left], rest[left]
        size += len(known)
    return np.concatenate(order), np.concatenate(edges)


def search(points: np.ndarray, edges: np.ndarray, wanted: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``wanted`` and in the tree's ``points`` whose fingerprints differ in at most ``radius`` bits."""
    open_ = [(np.arange(len(wanted)), np.zeros(len(wanted), dtype=np.int64))]
    while open_:
        asked, node = open_.pop()
        if len(asked) > STEP:
            half = len(asked) // 2
            open_ += [(asked[:half], node[:half]), (asked[half:], node[half:])]
            continue
        distance = np.bitwise_count(wanted[asked] ^ points[node]).astype(np.int64)
        near = distance <= radius
        if near.any():
            yield asked[near], node[near]
        low = np.searchsorted(edges, node * 128 + np.maximum(distance - radius, 0))
        counts = np.searchsorted(edges, node * 128 + distance + radius, side="right") - low
        if counts.any():
            before = np.cumsum(counts) - counts
            open_.append((np.repeat(asked, counts), np.repeat(low - before, counts) + np.arange(counts.sum())))


def least_reachable(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes, the least one that the links between ``a`` and ``b`` reach."""
    least = np.arange(size)
    while True:
        low, now = np.minimum(least[a], least[b]), least.copy()
        np.minimum.at(now, a, low)
        np.minimum.at(now, b, low)
        now = now[now]
        if np.array_equal(now, least):
            return least
        least = now


def tree_links(members: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` of a ``shard`` whose ``bits`` differ in at most ``radius`` places, directly or by others."""
    packed = members.groupBy("shard").agg(F.collect_list("bits").alias("bits"), F.collect_list("node").alias("nodes")).where("size(nodes) > 1")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, bits, nodes in zip(*batch.columns):
                points = bits.values.to_numpy()
                order, edges = bk_tree(points)
                lists = [pa.array([x]) for x in (points[order], edges, nodes.values.to_numpy()[order])]
                yield pa.RecordBatch.from_arrays([pa.array([shard.as_py()]), *lists], names=["shard", "bits", "edges", "nodes"])

    trees = packed.mapInArrow(build, "shard long, bits array<long>, edges array<long>, nodes array<long>")
    share = F.explode(F.sequence(F.lit(0), F.floor((F.size("nodes") - 1) / SEARCHES).cast("int")))
    sent = stored(trees, "shard_trees").select("shard", share.alias("share"), "bits", "edges", "nodes").repartition("shard", "share")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, share, *tree in zip(*batch.columns):
                points, edges, nodes = (x.values.to_numpy() for x in tree)
                start = share.as_py() * SEARCHES
                least = np.arange(len(nodes))
                # The links of a step are folded in at once, because a dense shard has many.
                for asked, node in search(points, edges, points[start : start + SEARCHES], radius):
                    least = least_reachable(np.concatenate([asked + start, np.arange(len(nodes))]), np.concatenate([node, least]), len(nodes))
                linked = np.flatnonzero(least != np.arange(len(nodes)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[least[linked]])], names=["a", "b"])

    return sent.mapInArrow(links, "a long, b long")


def midpoint_links(members: DataFrame) -> DataFrame:
    """The links of ``tree_links`` within two bits for shards of any size.

    Fingerprints differ in at most two bits when changing at most one bit of each can make them equal.
    So every node is tied to the least node that shares such a value, and no pair is formed.
    """
    changed = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("bits").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    near = members.select("node", F.explode(F.concat(F.array("bits"), changed)).alias("near"))
    return near.join(near.groupBy("near").agg(F.min("node").alias("b")), "near").where("node <> b").select(F.col("node").alias("a"), "b").distinct()


def shard_keys(nodes: int, average: int) -> Column:
    """A key for each block: its number and its first bits, as many as spread ``nodes`` fingerprints over shards of about the ``average`` size."""
    bits = max(0, math.ceil(math.log2(max(1, nodes) / average)))
    keys = []
    for i, (first, width) in enumerate(BLOCKS):
        used = min(bits, width)
        keys.append(F.shiftrightunsigned("bits", first + width - used).bitwiseAND(F.lit((1 << used) - 1)) + F.lit(i << 32))
    return F.array(*keys)


def similar_documents(docs: DataFrame, shard_nodes: int = SHARD_NODES, tree_nodes: int = TREE_NODES) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Words are what ASCII blanks separate, without regard to the case of A-Z; a text of one or two
    words is one shingle, and one without words, or null, has fingerprint zero.  Documents whose fingerprints
    differ in at most two bits are linked; ``component_id`` is the smallest doc_id that links reach.
    A row without a doc_id links nothing: it gets the component of its fingerprint, or null if no other row has that.
    Shards with more than ``tree_nodes`` fingerprints, which only masses of similar texts fill, are linked without a tree.
    """
    rows = stored(fingerprinted(docs), "fingerprints")
    # Equal fingerprints are one node, named by their smallest doc_id.
    nodes = stored(rows.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint_nodes")
    members = nodes.select("bits", "node", F.explode(shard_keys(nodes.count(), shard_nodes)).alias("shard"))
    full = members.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tree_nodes)
    links = tree_links(members.join(full, "shard", "left_anti"), RADIUS).union(midpoint_links(members.join(full, "shard", "left_semi").select("bits", "node").distinct()))
    named = nodes.join(components(stored(links, "fingerprint_links")), "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return rows.join(named, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return similar_documents(read_table(spark, folder, "documents"))
