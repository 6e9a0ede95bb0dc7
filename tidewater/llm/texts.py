"""Helpers shared by the text operators: Arrow batches of texts, word and n-gram hashes, written intermediate tables.

Words are found and hashed for a whole batch at once with numpy, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidewater.session import run_folder
from tidewater.sources.tables import write_state

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Byte classes: 0 separates words, any other value stands for the byte itself.
SPACED_WORDS = np.arange(256, dtype=np.uint8)
SPACED_WORDS[[0x20, *range(0x09, 0x0E)]] = 0
#: Letters and digits only, A-Z as a-z; every byte of a non-ASCII character belongs to a word.
PLAIN_WORDS = np.zeros(256, dtype=np.uint8)
PLAIN_WORDS[0x30:0x3A] = np.arange(0x30, 0x3A)
PLAIN_WORDS[0x61:0x7B] = np.arange(0x61, 0x7B)
PLAIN_WORDS[0x41:0x5B] = np.arange(0x61, 0x7B)
PLAIN_WORDS[0x80:] = np.arange(0x80, 0x100)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work area and read back, which cuts its lineage."""
    return write_state(df, run_folder(df.sparkSession, label))


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about a megabyte of text each; a longer text is a part of its own."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    docs: DataFrame,
    text: str,
    fields: list[StructField],
    function: Callable[[pa.Array], list[pa.Array]],
    carry: list[str],
) -> DataFrame:
    """Columns ``row`` (a struct of the ``carry`` columns) and ``fields``, which ``function`` makes from texts.

    ``function`` gets an Arrow array without nulls (a null text arrives as an empty one) and
    returns one array for each field.  Nesting the carried columns keeps their names apart from
    those of the new fields.
    """
    source = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
    )
    schema = StructType([source.schema["row"], *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), *function(part.column(1))], names=names)

    return source.mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (and the end)."""
    narrow = texts.type in (pa.string(), pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32 if narrow else np.int64)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the first word of each text (and the end), and each word's byte start and end in its text.

    A word's hash is a polynomial in its bytes, taken as the difference of two running sums.
    """
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32 if texts.type == pa.string() else np.int64)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    value = classes[raw]
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = value != 0
    before = np.zeros(len(raw) + 1, dtype=bool)
    before[1:] = inside[:-1]
    edges = np.zeros(len(raw) + 1, dtype=bool)
    edges[offsets] = True
    starts = np.flatnonzero(inside & (~before | edges))
    ends = np.flatnonzero(before & (~inside | edges))
    powers = np.full(len(raw) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(value * powers[:-1], dtype=np.uint64, out=sums[1:])
    # Dividing by the power at the start makes equal words equal wherever they stand.
    inverse = np.full(len(raw) + 1, _INVERSE, dtype=np.uint64)
    inverse[0] = 1
    inverse = np.cumprod(inverse, dtype=np.uint64)
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    first = np.searchsorted(starts, offsets)
    shift = np.repeat(offsets[:-1], np.diff(first))
    return hashes, first, starts - shift, ends - shift


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive entries of ``words``, regardless of text borders."""
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    size = len(words) - n + 1
    total = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        total = total * _BASE + words[i : i + size]
    return mixed(total)
