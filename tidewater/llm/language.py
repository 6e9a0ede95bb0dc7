"""Language of a text by its nearest centroid in a space of byte n-grams.

A text becomes a TF-IDF vector over hashed n-grams of one to three bytes.  Each language has a few
centroids, found by clustering labelled texts, since one language holds several kinds of text.
The language of the centroid with the largest cosine is predicted; a text that lies further from it
than the training texts did is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from tidewater.llm.texts import map_texts, stored
from tidewater.sources.tables import read_table

FEATURES = 1 << 13
CLUSTERS = 3
#: Distinct labelled texts that each language is learned from, on average; a language with fewer is learned from all.
SAMPLE_TEXTS = 400
#: Parts in which the texts that hold an n-gram are counted.
COUNTED_PARTS = 64
UNKNOWN = "und"

#: Bytes as n-grams see them: A-Z as a-z, everything in ASCII that is no letter as a blank.
LETTERS = np.full(256, 32, dtype=np.uint32)
LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
LETTERS[0x80:] = np.arange(0x80, 0x100)


@dataclass
class Model:
    """Weights of the n-grams, and for each centroid its vector, language and the least cosine of its own texts."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def counts(texts: list[str]) -> np.ndarray:
    """How often each hashed n-gram occurs in each whole text."""
    found = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for row, text in zip(found, texts):
        value = LETTERS[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)]
        grams = [value]
        for _ in range(2):
            grams.append(grams[-1][:-1] * np.uint32(257) + value[len(grams) :] + np.uint32(1))
        slots = np.concatenate(grams) * np.uint32(2654435761) >> np.uint32(32 - 13)
        row[:] = np.bincount(slots, minlength=FEATURES)
    return found


def vectors(texts: list[str], weights: np.ndarray) -> np.ndarray:
    found = np.log1p(counts(texts)) * weights
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def clusters(points: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors; each start lies furthest from those before it."""
    centres = points.mean(axis=0, keepdims=True)
    while len(centres) < min(k, len(points)):
        centres = np.concatenate([centres, points[[np.argmin((points @ centres.T).max(axis=1))]]])
    for _ in range(10):
        nearest = (points @ centres.T).argmax(axis=1)
        centres = np.stack([points[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)


def fit(labelled: DataFrame) -> Model:
    """Learn from ``labelled`` (``text``, ``lang``); rows with a null, and texts without a letter, are left out.

    Each language is learned from about ``SAMPLE_TEXTS`` distinct whole texts, chosen by their
    hash, so the model's cost grows with the number of languages (about 100 KB for each) but not
    with the corpus.  Repeats of a text count once.
    """
    labelled = labelled.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
    # Copies are chosen together, so the chance depends on the number of different texts.
    texts = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n_texts"))
    # A text's place between 0 and 1, fine enough for any number of texts.
    place = F.xxhash64("text") / F.lit(2.0**64) + 0.5
    chosen = labelled.join(F.broadcast(texts), "lang").where(place * F.col("n_texts") < SAMPLE_TEXTS).groupBy("lang", F.md5("text").alias("id")).agg(F.min("text").alias("text"))
    sample = stored(chosen.select("lang", "text"), "language_sample")

    def spread(group: pd.DataFrame) -> pd.DataFrame:
        found = sum((counts([text]) > 0)[0].astype(np.int64) for text in group["text"])
        return pd.DataFrame({"n": [len(group)], "documents": [found.tolist()]})

    known = sample.groupBy(F.pmod(F.xxhash64("text"), F.lit(COUNTED_PARTS))).applyInPandas(spread, "n long, documents array<long>").toPandas()
    if known.empty:
        return Model(np.ones(FEATURES, np.float32), np.empty((0, FEATURES), np.float32), [], np.empty(0))
    weights = np.log((1 + known["n"].sum()) / (1 + np.sum(np.stack(known["documents"]), axis=0))) + 1
    weights = weights.astype(np.float32)

    def centre(group: pd.DataFrame) -> pd.DataFrame:
        points = vectors(group.sort_values("text")["text"].tolist(), weights)
        centres = clusters(points, CLUSTERS)
        close = points @ centres.T
        own = close.argmax(axis=1)
        least = [float(np.quantile(close[own == i, i], 0.01)) if (own == i).any() else 0.0 for i in range(len(centres))]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": centres.tolist(), "least": least})

    found = sample.groupBy("lang").applyInPandas(centre, "lang string, centre array<float>, least double").toPandas().sort_values(["lang", "least"])
    return Model(weights, np.stack(found["centre"]).astype(np.float32), found["lang"].tolist(), found["least"].to_numpy())


def predict(docs: DataFrame, model: Model, carry: list[str], text: str = "text") -> DataFrame:
    """``row`` (the ``carry`` columns), ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for each whole text.

    Null texts, texts without a letter and all texts under an empty model are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def languages(texts: pa.Array) -> list[pa.Array]:
        known, texts = shared.value, texts.to_pylist()
        if not known.languages:
            return [pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts)), pa.array([True] * len(texts))]
        cosines = vectors(texts, known.weights) @ known.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(texts)), best].astype(np.float64), 0, 1)
        letters = np.array([has_letter(t) for t in texts])
        names = [known.languages[i] if ok else UNKNOWN for i, ok in zip(best, letters)]
        return [pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(~letters | (score < known.least[best]))]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    return map_texts(docs, text, fields, languages, carry)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out).select("text", "lang"))
    return predict(docs, model, ["doc_id"]).select("row.doc_id", "lang_pred", "score", "rejected").select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
