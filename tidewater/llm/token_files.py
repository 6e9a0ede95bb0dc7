"""Token-id files: fixed-size id blocks split into byte planes, each compressed with zstandard, behind a chunk index.

A file set is a folder with two Parquet datasets.  ``chunks`` has one row per chunk of whole
documents in ascending id order: the documents' ids and lengths, and the chunk's token ids in
blocks of ``BLOCK_IDS``, each block as four byte planes (all lowest bytes, all second bytes, ...).
High planes of small ids are nearly constant and take almost no room.  ``index`` has the position
of the first token of each writing task, so that a chunk's absolute position needs no other chunk.
Spark's committer makes the files appear whole or not at all, also when tasks are repeated.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.bpe import byte_symbols
from tidewater.llm.texts import slices
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
CACHED_PIECES = 1_200_000
END_ID = 0

CHUNKS = "part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"
TOKENS = "doc_id long, start long, part int, n_tokens long, ids binary"


class PieceIds(dict):
    """Pieces of text mapped to their token ids as little-endian unsigned 32-bit integers.

    Byte-level vocabularies of this kind never join tokens across a blank followed by a visible
    character, so texts are cut there and each distinct piece is encoded once.  Keys leave the
    piece's first blank out; a text's first piece, which has none, is the only item of a tuple.
    """

    cut = re.compile(r"(?= \S)")
    #: A word and the marks after it, which are always tokens of their own.
    marked = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

    def __init__(self, content: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.symbols = dict(enumerate(byte_symbols()))

    def merged(self, part: str) -> bytes:
        symbols = part.encode().decode("latin-1").translate(self.symbols)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(symbols)]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) > CACHED_PIECES:
            self.clear()
        split = []
        for text in texts:
            # Single blanks are all such places unless two blanks meet.
            pieces = text.split(" ") if "  " not in text else self.cut.sub("\0", text).split("\0 ") if "\0" not in text else [text]
            pieces[0] = (pieces[0],)
            split.append(pieces)
        missing = {p: p[0] if isinstance(p, tuple) else " " + p for p in set(chain.from_iterable(split)) if p not in self}
        parts = {p: m.groups() for p, piece in missing.items() if (m := self.marked.fullmatch(piece))}
        rest = [p for p in missing if p not in parts]
        for p, found in zip(rest, self.tokenizer.encode_batch_fast([missing[p] for p in rest], add_special_tokens=False)):
            self[p] = array("I", found.ids).tobytes()
        # Words and marks need no splitting, so they go straight to the vocabulary's merges.
        for p, (word, marks) in parts.items():
            self[p] = self.merged(word) + (self.merged(marks) if marks else b"")
        return [b"".join(map(self.__getitem__, pieces)) for pieces in split]


@functools.cache
def piece_ids(content: str) -> PieceIds:
    return PieceIds(content)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of each block of ``ids``, four for each block."""
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS))
    return [pack(plane.tobytes()) for block in blocks for plane in block.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(unpack(p), dtype=np.uint8) for p in planes]
    blocks = [np.stack(raw[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, dtype="<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode the whole ``text`` of ``docs`` (``doc_id``, ``text``) and write the ids to ``path`` in ascending doc_id order.

    Every document is closed with ``end_id``; a null text counts as empty.  Documents without an
    id come first.  ``tokenizer`` is the path of a byte-level ``tokenizers`` JSON file.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, known = TaskContext.get().partitionId(), 0, piece_ids(content.value)
        doc_ids, encoded, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            planes = to_planes(np.frombuffer(b"".join(encoded), dtype="<u4"))
            row = [part, start, held // 4, doc_ids, [len(e) // 4 for e in encoded], planes]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=["part", "start", "n_ids", "doc_ids", "lengths", "planes"])

        for batch in batches:
            for piece in slices(batch, 1):
                for doc_id, ids in zip(piece.column(0).to_pylist(), known.encode(piece.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    encoded.append(ids + end)
                    held += len(ids) + 4
                    if held >= 4 * CHUNK_IDS:
                        yield chunk()
                        start, doc_ids, encoded, held = start + held // 4, [], [], 0
        if doc_ids:
            yield chunk()

    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNKS).write.option("compression", "uncompressed").parquet(f"{path}/chunks")
    written = docs.sparkSession.read.schema(CHUNKS).parquet(f"{path}/chunks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    # One row for each writing task, so a single ordered window is small.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    written.select("part", F.coalesce(before, F.lit(0)).alias("first")).write.parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` of each written document.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(row["lengths"], dtype=np.int64)
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                raw = from_planes(row["planes"]).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + offsets[:-1]),
                        pa.array([row["part"]] * len(lengths), pa.int32()),
                        pa.array(lengths),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip(offsets, offsets[1:])], pa.binary()),
                    ],
                    names=["doc_id", "start", "part", "n_tokens", "ids"],
                )

    found = spark.read.schema(CHUNKS).parquet(f"{path}/chunks").mapInArrow(documents, TOKENS)
    index = spark.read.schema("part int, first long").parquet(f"{path}/index")
    return found.join(index, "part").select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token-id files and read back: position, length and checksum of each."""
    path = run_folder(spark, "token_files")
    write_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
