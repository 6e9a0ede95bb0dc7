"""Shards of nearly equal byte size for groups that must stay together, by largest differencing.

The differencing method (Karmarkar and Karp) starts with one partial partition per group and
repeatedly joins the two whose shards differ most, the fullest shard of one with the emptiest of
the other.  Here each task differences a bounded bucket of groups, and the buckets' results, which
are partial partitions themselves, are differenced again until one is left.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import stored
from tidewater.sources.tables import read_table

BUCKET_GROUPS = 10_000


def difference(sums: list[list[int]]) -> tuple[list[list[int]], list[int]]:
    """The final shard of every shard of every partial partition in ``sums``, and the final shards' sums."""
    k = len(sums[0])
    labels: list[list[int]] = [[0] * k for _ in sums]
    order = [sorted(range(k), key=one.__getitem__, reverse=True) for one in sums]
    parts = [[one[i] for i in by] for one, by in zip(sums, order)]
    queue = [(p[-1] - p[0], n) for n, p in enumerate(parts)]
    heapq.heapify(queue)
    joined = []
    while len(queue) > 1:
        (_, a), (_, b) = heapq.heappop(queue), heapq.heappop(queue)
        both = sorted(((x + y, i) for i, (x, y) in enumerate(zip(parts[a], reversed(parts[b])))), reverse=True)
        joined.append((a, b, [i for _, i in both]))
        parts[a] = parts[b] = []
        parts.append([x for x, _ in both])
        heapq.heappush(queue, (both[-1][0] - both[0][0], len(parts) - 1))
    where: list[list[int]] = [[] for _ in parts]
    where[-1] = list(range(k))
    for node, (a, b, by) in zip(range(len(parts) - 1, len(sums) - 1, -1), reversed(joined)):
        where[a], where[b] = [0] * k, [0] * k
        for shard, i in zip(where[node], by):
            where[a][i] = where[b][k - 1 - i] = shard
    for one, by, to in zip(labels, order, where):
        for i, shard in zip(by, to):
            one[i] = shard
    return labels, parts[-1]


def balance(groups: DataFrame, shards: int, bucket_groups: int = BUCKET_GROUPS) -> DataFrame:
    """``node`` and ``shard`` for ``groups`` of ``node`` (string, unique) and ``size``, with near-equal sizes per shard."""
    level = groups.select("node", F.array(F.col("size").cast("long")).alias("sums"))
    found = None

    def solve(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("node")
        sums = [[*map(int, one), *[0] * (shards - len(one))] for one in bucket["sums"]]
        labels, total = difference(sums)
        return pd.DataFrame({"node": bucket["node"], "parent": bucket["parent"], "labels": labels, "sums": [total, *[None] * (len(labels) - 1)]})

    while True:
        level = stored(level, "shard_level")
        buckets = max(1, math.ceil(level.count() / bucket_groups))
        keyed = level.withColumn("parent", F.pmod(F.xxhash64("node"), F.lit(buckets)).cast("string"))
        solved = stored(keyed.groupBy("parent").applyInPandas(solve, "node string, parent string, labels array<int>, sums array<long>"), "shard_labels")
        if found is None:
            found = solved.select("node", "parent", F.col("labels")[0].alias("shard"))
        else:
            above = solved.select(F.col("node").alias("parent"), F.col("parent").alias("next"), "labels")
            found = found.join(above, "parent").select("node", F.col("next").alias("parent"), F.col("labels")[F.col("shard")].alias("shard"))
        if buckets == 1:
            return found.select("node", "shard")
        level = solved.where("sums is not null").select(F.col("parent").alias("node"), "sums")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its shard and its place in the shard.

    ``size`` is the text's bytes plus one; rows of equal text share a shard, and null counts as
    empty text.  ``slot`` runs from 0 without gaps in each shard, in doc_id order.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.md5(text).alias("node"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = stored(rows, "shard_rows")
    chosen = balance(rows.groupBy("node").agg(F.sum("size").alias("size")), shards)
    placed = rows.join(chosen, "node").drop("node").repartitionByRange("shard", "doc_id").sortWithinPartitions("shard", "doc_id")
    placed = stored(placed.withColumn("position", F.monotonically_increasing_id()), "shard_places")
    # A position is the partition's number and the row's place in it: rows of a shard in a partition follow each other.
    part = F.shiftright("position", 33).alias("part")
    runs = placed.groupBy("shard", part).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("shard", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return placed.withColumn("part", part).join(runs, ["shard", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("position") + F.col("shift")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, copies of a text together."""
    found = shard_documents(read_table(spark, folder, "documents").select("doc_id", "text"), 16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
