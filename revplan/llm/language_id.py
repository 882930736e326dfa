"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  A letter trigram is the product
of its three vectors, each rotated by its place; a document is the sum of its
trigrams, a language the sum of its documents.  A document gets the language
whose profile has the highest cosine with its own vector.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revplan.llm.texts import code_points, extended, multipliers, mix, slices

DIMENSIONS = 512
#: Most cells of a count matrix held at once.
CELLS = 1 << 22
UNKNOWN = "und"


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """The fixed random +1/-1 vector of each code point; 0 stands for a word's edge."""
    words = mix(letters.astype(np.uint64)[:, None] * multipliers(-(-dimensions // 64), 3) + np.uint64(1))
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=1)[:, :dimensions]
    return bits.astype(np.float32) * 2 - 1


def _trigrams(points: np.ndarray, offsets: np.ndarray):
    """(letters, row of each trigram, trigram as indices of letters): one per letter, edges included."""
    seen = np.flatnonzero(np.bincount(points))
    lower = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in seen], np.int64)
    letters, code = np.unique(np.append(0, lower), return_inverse=True)
    table = np.zeros(int(seen[-1]) + 1 if len(seen) else 1, np.int64)
    table[seen] = code[1:]
    text = table[points]
    before, after = np.append(0, text[:-1]), np.append(text[1:], 0)
    heads = offsets[:-1][offsets[:-1] < len(text)]
    before[heads] = 0
    after[heads[heads > 0] - 1] = 0
    at = np.flatnonzero(text)
    return letters, np.searchsorted(offsets, at, side="right") - 1, (before[at], text[at], after[at])


def _distinct(codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes below ``limit``, and the place of each code among them."""
    if limit > 1 << 23:
        return np.unique(codes, return_inverse=True)
    seen = np.bincount(codes, minlength=limit) > 0
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[codes]


def document_vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    """The vector of each text, of length 1; zero where the text has no letter."""
    out = np.zeros((len(column), dimensions), np.float32)
    for first, _, data, offsets in slices(column):
        letters, row, (a, b, c) = _trigrams(*code_points(data, offsets))
        if not len(row):
            continue
        size = len(letters)
        grams, place = _distinct((a * size + b) * size + c, size**3)
        base = letter_vectors(letters, dimensions)
        rows = np.unique(row)
        step = max(1, CELLS // len(rows))
        local = np.searchsorted(rows, row)
        if step < len(grams):
            order = np.argsort(place, kind="stable")
            local, place = local[order], place[order]
        total = np.zeros((len(rows), dimensions), np.float32)
        for start in range(0, len(grams), step):
            g = grams[start : start + step]
            vectors = np.roll(base, 2, axis=1)[g // size // size] * np.roll(base, 1, axis=1)[g // size % size] * base[g % size]
            lo, hi = np.searchsorted(place, [start, start + step]) if step < len(grams) else (0, len(place))
            counts = np.bincount(local[lo:hi] * len(g) + place[lo:hi] - start, minlength=len(rows) * len(g))
            total += counts.reshape(len(rows), len(g)).astype(np.float32) @ vectors
        norm = np.linalg.norm(total, axis=1, keepdims=True)
        out[first + rows] = total / np.where(norm > 0, norm, 1)
    return out


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS) -> tuple[list[str], np.ndarray]:
    """Language names and their profiles, from every document with a text and a language.

    Each task adds up its documents, so only (tasks x languages) vectors are
    shuffled and only one vector per language reaches the driver.
    """

    def add_up(batches):
        sums: dict = {}
        for batch in batches:
            vectors = document_vectors(batch.column(0), dimensions)
            names = np.array(batch.column(1).to_pylist(), object)
            for name in set(names):
                sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0, dtype=np.float64)
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * dimensions, pa.string()), pa.array(range(dimensions), pa.int32()), pa.array(total)], ["lang", "i", "x"]
            )

    known = docs.select(F.col(text).alias("t"), F.col(lang).cast("string").alias("l")).where("t is not null and l is not null")
    rows = known.mapInArrow(add_up, "lang string, i int, x double").groupBy("lang", "i").agg(F.sum("x").alias("x")).collect()
    names = sorted({r.lang for r in rows})
    profiles = np.zeros((len(names), dimensions))
    for r in rows:
        profiles[names.index(r.lang), r.i] = r.x
    return names, profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-300)


def identify(docs: DataFrame, names: list[str], profiles: np.ndarray, text: str = "text") -> DataFrame:
    """Every document in ``row`` with ``lang_pred`` and ``score``, its cosine with that language's profile (0 to 1).

    A null text, one without letters, and any text when no language was learned
    get ``und`` and score 0; of equal scores the first name in order wins.
    """
    dimensions = profiles.shape[1]

    def predict(column):
        vectors = document_vectors(column(text), dimensions)
        if not names:
            return [UNKNOWN] * len(vectors), [0.0] * len(vectors)
        cosines = vectors.astype(np.float64) @ profiles.T
        best, known = cosines.argmax(axis=1), vectors.any(axis=1)
        scores = np.clip(cosines[np.arange(len(best)), best], 0, 1) * known
        return [names[i] if k else UNKNOWN for i, k in zip(best, known)], scores

    return extended(docs, predict, "lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the other third."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))

    def held_out(doc_id: str):
        return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))

    names, profiles = learn_profiles(docs.where(~held_out("doc_id")))
    found = identify(docs.select("doc_id", "text"), names, profiles)
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
