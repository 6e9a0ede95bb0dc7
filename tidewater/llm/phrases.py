"""Collocations of two to four words, counted by dynamic itemset counting over shards of the corpus.

The corpus is cut into shards that are scanned in turn, over and over (Brin and others, "Dynamic
itemset counting and implication rules").  Words are counted from the first scan on.  A longer phrase
is counted from the scan after both phrases that it holds with one word less turned out frequent,
until it has met every shard once.  So lengths are counted side by side, and phrases that
can't be frequent are never counted.

A phrase with ``least`` occurrences has its share of them in some shard, so a phrase counts as
frequent once one shard holds that share.  Tasks look this up in a bit map of fixed size.  A phrase
that it lets through by chance is counted over a whole cycle like any other, so counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import gram_hashes, mixed, slices, stored, text_bytes, word_hashes
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

LONGEST = 4
SHARDS = 3
BITMAP_BITS = 25
#: Bytes of text whose counts a task holds before it hands them on.
HELD_BYTES = 8 << 20
#: Phrases whose texts are put together at a time.
BATCH_PHRASES = 100_000
#: Parts in which a language's phrases are ranked before the last ranking.
RANKING_PARTS = 64

ENDS = b".,;:!?\n\x0b\x0c\r"
#: Byte classes of words: A-Z as a-z, 0 for blanks and for what ends a piece; NUL takes a code that A-Z leave free.
WORDS = np.arange(256, dtype=np.uint8)
WORDS[0x41:0x5B] += 0x20
WORDS[0] = 0x41
WORDS[[0x20, 0x09, *ENDS]] = 0
IS_END = np.isin(np.arange(256), list(ENDS))
#: Bytes as they stand in a phrase.
SHOWN = np.arange(256, dtype=np.uint8)
SHOWN[0x41:0x5B] += 0x20
SHOWN[0x09] = 0x20


def short_parts(text: bytes, most: int) -> Iterator[bytes]:
    """``text`` in parts of about ``most`` bytes, cut only where a piece ends."""
    start = 0
    while len(text) - start > most:
        cut = max(text.rfind(bytes([end]), start, start + most) for end in ENDS)
        if cut < 0:
            cut = min((at for end in ENDS if (at := text.find(bytes([end]), start + most)) >= 0), default=len(text))
        yield text[start : cut + 1]
        start = cut + 1
    yield text[start:]


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    at = keys >> np.uint64(64 - BITMAP_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Tally:
    """Counts of the active phrases in some texts: those that ``frequent`` lets start and ``counted`` has not seen through."""

    def __init__(self, frequent: np.ndarray, counted: np.ndarray | None):
        self.frequent, self.counted = frequent, counted
        self.clear()

    def clear(self) -> None:
        self.langs: dict[str, int] = {}
        self.raw: list[np.ndarray] = []
        self.found: list[tuple[np.ndarray, ...]] = []
        self.bytes = 0

    def add(self, langs: list[str], texts: pa.Array) -> None:
        hashes, first, starts, ends = word_hashes(texts, WORDS)
        raw, offsets = text_bytes(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        piece = np.concatenate([[0], np.cumsum(IS_END[raw])])[starts + offsets[owner]] + owner
        codes = np.array([self.langs.setdefault(lang, len(self.langs)) for lang in langs])
        salts = np.array([xxhash.xxh64_intdigest(lang) for lang in langs], dtype=np.uint64)
        words = mixed(hashes + salts[owner])
        starts, ends = starts + offsets[owner] + self.bytes, ends + offsets[owner] + self.bytes
        shorter = None
        for n in range(1, LONGEST + 1):
            keys = words if n == 1 else gram_hashes(words, n)
            if n == 1:
                active = np.full(len(keys), self.counted is None)
            else:
                active = (piece[: len(keys)] == piece[n - 1 :]) & self.both(self.frequent, shorter)
                if self.counted is not None:
                    active &= ~self.both(self.counted, shorter)
            at = np.flatnonzero(active)
            known, one, times = np.unique(keys[at], return_index=True, return_counts=True)
            one = at[one]
            self.found.append((known, times, starts[one], ends[one + n - 1], codes[owner[one]]))
            shorter = keys
        self.raw.append(SHOWN[raw])
        self.bytes += len(raw)

    @staticmethod
    def both(bits: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        known = marked(bits, shorter)
        return known[:-1] & known[1:]

    def rows(self) -> Iterator[pa.RecordBatch]:
        """``lang``, ``phrase``, ``slot`` (its bit) and ``n``, once for each phrase held; the tally starts anew."""
        keys, times, starts, ends, codes = (np.concatenate(x) for x in zip(*self.found))
        raw, langs = np.concatenate(self.raw), pa.array(list(self.langs), pa.string())
        self.clear()
        known, one, owner = np.unique(keys, return_index=True, return_inverse=True)
        counts = np.bincount(owner, times, len(known)).astype(np.int64)
        starts, ends, codes = starts[one], ends[one], codes[one]
        del keys, times, one, owner
        for i in range(0, len(known), BATCH_PHRASES):
            part = slice(i, i + BATCH_PHRASES)
            sizes = ends[part] - starts[part]
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            place = np.repeat(starts[part] - offsets[:-1], sizes) + np.arange(offsets[-1])
            phrases = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(raw[place]))
            yield pa.RecordBatch.from_arrays(
                [
                    langs.take(pa.array(codes[part])),
                    pc.replace_substring_regex(phrases, " +", " ").cast(pa.string()),
                    pa.array((known[part] >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)),
                    pa.array(counts[part]),
                ],
                names=["lang", "phrase", "slot", "n"],
            )


def scanned(shard: DataFrame, frequent: np.ndarray, counted: np.ndarray | None) -> DataFrame:
    """Counts of the active phrases in ``shard`` (``lang``, ``text``), one row for each language and phrase."""
    shared = shard.sparkSession.sparkContext.broadcast((frequent, counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(*shared.value)
        for batch in batches:
            for part in slices(batch, 1):
                texts, langs = part.column(1), part.column(0).to_pylist()
                if len(texts) > 1:
                    tally.add(langs, texts)
                else:
                    for piece in short_parts(texts[0].as_buffer().to_pybytes(), 1 << 20):
                        tally.add(langs, pa.array([piece], pa.large_binary()))
                        if tally.bytes >= HELD_BYTES:
                            yield from tally.rows()
                if tally.bytes >= HELD_BYTES:
                    yield from tally.rows()
        if tally.found:
            yield from tally.rows()

    counts = shard.select("lang", "text").mapInArrow(count, "lang string, phrase string, slot long, n long")
    return counts.groupBy("lang", "phrase", "slot").agg(F.sum("n").alias("n"))


def bit_map(slots: DataFrame) -> np.ndarray:
    """A bit map with the bits in column ``slot`` set; its size is fixed, however many rows there are."""
    place = F.col("slot") + 1
    rows = slots.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    parts = np.zeros(((1 << BITMAP_BITS) // 32768, 4096), dtype=np.uint8)
    for bucket, bits in rows.collect():
        parts[bucket - 1] = np.frombuffer(bits, dtype=np.uint8)
    return parts.reshape(-1)


def frequent_phrases(docs: DataFrame, least: int, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase`` and ``f`` of all phrases of up to four words with ``least`` occurrences, and ``lang`` and ``n``, all its words."""
    spark = docs.sparkSession
    path = run_folder(spark, "phrase_shards")
    dealt = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"))
    dealt.write.partitionBy("shard").parquet(path)
    corpus = spark.read.schema(dealt.schema).parquet(path)
    share = -(-least // shards)
    # What was known to be frequent before each scan; in front, what was known before there was any.
    known = [np.zeros((1 << BITMAP_BITS) // 8, dtype=np.uint8)]
    steps = []
    while len(steps) < shards or not np.array_equal(known[-1], known[-1 - shards]):
        step = len(steps)
        counted = known[step - shards] if step >= shards else None
        steps.append(stored(scanned(corpus.where(F.col("shard") == step % shards), known[step], counted), "phrase_counts"))
        known.append(known[-1] | bit_map(steps[-1].where(F.col("n") >= share)))
    every = steps[0]
    for step in steps[1:]:
        every = every.union(step)
    totals = every.where("instr(phrase, ' ') = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    final = spark.sparkContext.broadcast(known[-1])

    def hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy()
            yield batch.filter(pa.array((final.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1))

    counts = every.mapInArrow(hopeful, every.schema).groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
    return stored(counts.where(F.col("f") >= least), "frequent_phrases"), totals


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words occur together rather than apart.

    ``docs`` has ``text`` and ``lang``; a null language counts as ``und``, a null text as empty.  Words
    are what blanks and tabs separate, without regard to the case of A-Z; a phrase never reaches
    across a line end or one of ``.,;:!?``.  A phrase needs ``least`` occurrences, ``a``.  It is cut
    in two where its parts, with ``l`` and ``r`` occurrences, fit it least: ``score`` is
    ``2000000 * a / (l + r)``, rounded down, so at most a million.  A phrase is left out if
    a longer one holds it that has ``inside_percent`` per cent of its occurrences.  ``n`` counts all words of
    the language.  Ranks go by score, then ``a``, then the phrase.  No document, or no frequent phrase: no rows.
    """
    frequent, totals = frequent_phrases(docs, least)
    words = F.split("phrase", " ")
    phrases = frequent.select("lang", "phrase", F.col("f").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    sides = F.array(F.struct(F.lit(True).alias("left"), part(F.lit(1), F.col("k")).alias("part")), F.struct(F.lit(False).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("part")))
    sides = cuts.select("lang", "phrase", "a", "k", F.inline(sides))
    known = frequent.select("lang", F.col("phrase").alias("part"), "f")
    cuts = sides.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a", "k").agg(F.max(F.when(F.col("left"), F.col("f"))).alias("l"), F.max(F.when(~F.col("left"), F.col("f"))).alias("r"))
    # In decimals, because the product may need more than 64 bits.
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000) div (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    within = F.expr("filter(flatten(transform(sequence(1, size), i -> transform(sequence(2, size), n -> if(i + n <= size + 1 and n < size, array_join(slice(words, i, n), ' '), null)))), p -> p is not null)")
    covers = phrases.where("size > 2").select("lang", F.col("a").alias("f"), F.explode(within).alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("f"))
    kept = scored.join(covers, ["lang", "phrase"], "left").where(F.col("f").isNull() | (100 * F.col("f") < inside_percent * F.col("a")))

    # Ranking in parts first leaves few rows for the task that ranks a language.
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    named = kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    return named


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 collocations of every language of the documents."""
    return collocations(read_table(spark, folder, "documents").select("lang", "text"))
