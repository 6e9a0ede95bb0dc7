"""Byte-pair encoding with a vocabulary file: merges by rank over a linked symbol list, and decoding.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: text is composed (NFC),
lower-cased and split into words, each word becomes byte symbols of which the last carries the
word-end suffix, and the adjacent pair of lowest merge rank is joined until no pair has a rank.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from tidewater.llm.texts import map_texts
from tidewater.sources.tables import read_table

CACHED_CHUNKS = 600_000
#: Python counts these four as white space; the vocabulary's patterns do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACES = regex.compile(r"[^\S\x1c-\x1f]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary(dict):
    """White-space-free pieces of text mapped to ``(ids, vocabulary strings)``, each joined by spaces.

    A dictionary, so that a text costs one lookup per piece; a missing piece is encoded and
    remembered.  ``trim`` forgets all pieces once there are too many.
    """

    def __init__(self, content: str):
        super().__init__()
        file = json.loads(content)
        model = file["model"]
        self.ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.strings = {i: s for s, i in {**self.ids, **self.special}.items()}
        splits = file["pre_tokenizer"]["pretokenizers"]
        self.word = regex.compile(next(p["pattern"]["Regex"] for p in splits if p["type"] == "Split"))
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.symbols = byte_symbols()
        self.words: dict[str, list[int]] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word: a queue of ranked pairs over a doubly linked list of symbols.

        An entry is stale, and skipped, when either of its symbols has changed since it was queued.
        """
        parts: list[str | None] = [self.symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        parts[-1] += self.suffix
        after = [*range(1, len(parts)), -1]
        before = list(range(-1, len(parts) - 1))
        ranks = self.ranks
        queue = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue
            parts[i], parts[j] = left + right, None
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                if (rank := ranks.get((parts[i], parts[k]))) is not None:
                    heapq.heappush(queue, (rank, i, parts[i], parts[k]))
            h = before[i]
            if h >= 0 and (rank := ranks.get((parts[h], parts[i]))) is not None:
                heapq.heappush(queue, (rank, h, parts[h], parts[i]))
        return [self.ids[p] for p in parts if p is not None and p in self.ids]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a piece without white space; names of special tokens in it become those tokens."""
        out, start = [], 0
        for special in self.specials.finditer(piece) if "<" in piece else ():
            out += self._plain(piece[start : special.start()])
            out.append(self.special[special[0]])
            start = special.end()
        return out + self._plain(piece[start:])

    def _plain(self, piece: str) -> list[int]:
        out = []
        # Lower-casing goes by character: a sigma at a word's end stays the common one.
        folded = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        for word in self.word.findall(folded):
            ids = self.words.get(word)
            if ids is None:
                ids = self.words[word] = self.merge(word)
            out += ids
        return out

    def __missing__(self, piece: str) -> tuple[str, str]:
        ids = self.encode_piece(piece)
        found = self[piece] = " ".join(map(str, ids)), self.decode(ids)
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """Vocabulary strings joined by spaces, as the file names no decoder that would join them closer."""
        return " ".join(self.strings[i] for i in ids if i in self.strings)

    def encode(self, text: str) -> tuple[str, str]:
        """The ids of a whole text and its decoded form, each joined by single spaces."""
        pieces = text.split() if not any(c in text for c in _SEPARATORS) else [p for p in _SPACES.split(text) if p]
        pairs = [pair for pair in map(self.__getitem__, pieces) if pair[0]]
        return " ".join([p[0] for p in pairs]), " ".join([p[1] for p in pairs])

    def trim(self) -> None:
        if len(self) > CACHED_CHUNKS:
            self.clear()
        if len(self.words) > CACHED_CHUNKS:
            self.words.clear()


@functools.cache
def vocabulary(content: str) -> Vocabulary:
    """One vocabulary per Python worker, with the pieces it has seen."""
    return Vocabulary(content)


def read_vocabulary(path: str | None = None) -> str:
    """Content of a vocabulary file; by default the word-end one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, carry: list[str], text: str = "text", path: str | None = None) -> DataFrame:
    """``row`` (the ``carry`` columns) and ``ids`` of each whole text; a null or empty text has no ids."""
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def ids(texts: pa.Array) -> list[pa.Array]:
        known = vocabulary(content.value)
        known.trim()
        lists = [np.fromstring(known.encode(t)[0], dtype=np.int32, sep=" ") for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(one) for one in lists])]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *lists])))]

    return map_texts(docs, text, [StructField("ids", ArrayType(IntegerType()))], ids, carry)


def decode(encoded: DataFrame, carry: list[str], ids: str = "ids", path: str | None = None) -> DataFrame:
    """The ``carry`` columns and ``decoded``: the vocabulary strings of each id list; null ids give null."""
    content = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    @F.pandas_udf(StringType())
    def strings(lists):
        known = vocabulary(content.value)
        return lists.map(lambda one: None if one is None else known.decode(one))

    return encoded.select(*carry, strings(ids).alias("decoded"))


def token_digests(docs: DataFrame, carry: list[str], text: str = "text", path: str | None = None) -> DataFrame:
    """``row``, the number of tokens, and SHA-256 of the ids and of the decoded text, for comparing encoders.

    Ids are hashed as decimal numbers joined by one space.  Null and empty texts have no tokens
    and the digests of an empty string.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def digests(texts: pa.Array) -> list[pa.Array]:
        known = vocabulary(content.value)
        known.trim()
        counts, ids, decoded = [], [], []
        for text in texts:
            numbers, strings = known.encode(text.as_py())
            counts.append(numbers.count(" ") + 1 if numbers else 0)
            ids.append(hashlib.sha256(numbers.encode()).hexdigest())
            decoded.append(hashlib.sha256(strings.encode("utf-8", "surrogatepass")).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)]

    fields = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
    return map_texts(docs, text, fields, digests, carry)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: token count and digests of both directions."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(docs, ["doc_id"]).select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
