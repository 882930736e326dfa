"""Pack tokenized documents into sequences of a fixed length.

Documents that are too long are cut into full pieces.  Piece lengths make a
histogram of at most one bin per length.  Patterns of two or three lengths that
fill a sequence exactly are repeated as often as a non-negative least-squares
fit to the histogram says; what rounding leaves over is packed best-fit.  Only
the histogram and the plan are held in one place, and neither grows beyond the
number of lengths and patterns; pieces are placed where they lie.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revplan.llm.texts import written

LENGTH = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "word_bpe_49k.json"
#: Stretches without white space; the tokenizer never joins text across white space.
CHUNK = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Words and what stands between them; these are never joined either, but for contractions such as 's.
WORD = re.compile("[^\\W\\d_]+|(?:[^\\w\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|[\\d_])+")
#: Encoded chunks that a worker remembers at most.
REMEMBERED = 300_000


#: The vocabulary writes bytes as characters: printable ones as themselves, the others from U+0100 on, in order.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}


class _Remembered(dict):
    """Token ids by chunk; what is missing is encoded."""

    def __init__(self, tokenizer):
        self.tokenizer, self.merges = tokenizer, tokenizer.model

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isalpha() and chunk == chunk.lower() and unicodedata.is_normalized("NFC", chunk):
            # Letters are never split before merging, so that the other steps can be left out.
            pieces = self.merges.tokenize(chunk.encode().decode("latin-1").translate(BYTE_CHARACTERS))
            ids = array("I", [piece.id for piece in pieces]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[chunk] = ids
        return ids


def encoder(vocabulary: bytes):
    """A function from text to its token ids, as little-endian unsigned 32-bit bytes.

    The tokenizer ignores case, so that a text is put in lower case first, unless
    that could hide a special token or change a letter by its place in the word.
    """
    from tokenizers import Tokenizer

    known = _Remembered(Tokenizer.from_str(vocabulary.decode("utf-8")))

    def encode(text: str) -> bytes:
        if "<|" in text or "\u03a3" in text or not unicodedata.is_normalized("NFC", text):
            chunks = CHUNK.findall(text)
        else:
            chunks = (CHUNK if "'" in text else WORD).findall(text.lower())
        return b"".join(map(known.__getitem__, chunks))

    return encode


def tokenized_pieces(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per piece: document, number and first token of the piece, its length and the CRC-32 of its ids.

    A document is its token ids and one end-of-document id; null counts as
    empty text, so it makes one piece of length 1.  ``part`` and ``nth`` number
    the pieces of each length within the task that made them.  ``vocabulary`` is
    a local file, shipped to the tasks.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()
    id_type = docs.schema[doc_id].dataType
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "nth"]

    def cut(batches):
        encode, seen = encoder(content), np.zeros(length + 1, np.int64)
        for batch in batches:
            rows = []
            for i, value in enumerate(batch.column(1)):
                ids = encode(value.as_py() or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    n = len(own) // 4
                    rows.append((i, piece, at // 4, n, zlib.crc32(own), seen[n]))
                    seen[n] += 1
                if len(rows) >= 50_000:
                    yield table(batch, rows)
                    rows = []
            if rows:
                yield table(batch, rows)

    def table(batch, rows):
        at, piece, *rest = map(np.array, zip(*rows))
        arrays = [pc.take(batch.column(0), pa.array(at)), pa.array(piece, pa.int32()), *[pa.array(x, pa.int64()) for x in rest]]
        return pa.RecordBatch.from_arrays(arrays, names)

    schema = f"doc_id {id_type.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint, nth bigint"
    return docs.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(cut, schema).withColumn("part", F.spark_partition_id())


def patterns(counts: np.ndarray, length: int) -> np.ndarray:
    """Pairs and triples of occurring lengths that add up to ``length``; rows of three, 0 where a pair has no third.

    Triples take their longest piece from all lengths and their shortest from a
    grid of 32, so their number stays proportional to ``length``.
    """
    have = np.flatnonzero(counts)
    have = have[(have > 0) & (have < length)]
    pairs = [(a, length - a, 0) for a in have if 2 * a >= length and counts[length - a]]
    short = have[np.unique(np.linspace(0, len(have) - 1, 32).astype(int))] if len(have) else have
    triples = [
        (a, length - a - c, c) for a in have for c in short if a >= length - a - c >= c and counts[length - a - c]
    ]
    return np.array(sorted(pairs + triples, reverse=True), np.int64).reshape(-1, 3)


def fit_repeats(counts: np.ndarray, shapes: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to repeat each pattern so that together they come closest to ``counts``: least squares, none negative."""
    if not len(shapes):
        return np.zeros(0)
    target = counts.astype(float).copy()
    target[0] = 0
    scale = max(target.max(), 1.0)
    target = target / scale

    def total(x):
        y = np.zeros(len(target))
        for k in range(3):
            y += np.bincount(shapes[:, k], weights=x, minlength=len(target))
        y[0] = 0
        return y

    # The step is one over a bound on the curvature: three times the most patterns that one length is in.
    rate = 1.0 / (3 * np.bincount(shapes.ravel(), minlength=len(target))[1:].max())
    x = ahead = np.zeros(len(shapes))
    momentum = 1.0
    for _ in range(steps):
        wrong = total(ahead) - target
        wrong[0] = 0
        new = np.maximum(0, ahead - rate * wrong[shapes].sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - x)
        x, momentum = new, faster
    return x * scale


def best_fit(left: np.ndarray, length: int) -> list[tuple[list[int], int]]:
    """Best-fit decreasing over a histogram: (lengths in a sequence, how many such sequences).

    Equal pieces meet equal gaps in bulk, so the work follows the number of
    distinct contents, not the number of pieces.
    """
    gaps: dict[int, dict[tuple, int]] = {}
    for size in np.flatnonzero(left)[::-1]:
        size, rest = int(size), int(left[size])
        while rest:
            room = min((g for g in gaps if g >= size), default=None)
            if room is None:
                per = length // size
                full, odd = divmod(rest, per)
                for n, times in ((per, full), (odd, 1)):
                    if n and times:
                        own = gaps.setdefault(length - n * size, {})
                        own[(size,) * n] = own.get((size,) * n, 0) + times
                break
            inside, times = gaps[room].popitem()
            per = room // size
            used, odd = min(times, rest // per), 0
            if not used:
                used, odd = 1, rest
            n = odd or per
            if times > used:
                gaps[room][inside] = times - used
            if not gaps[room]:
                del gaps[room]
            more = inside + (size,) * n
            own = gaps.setdefault(room - n * size, {})
            own[more] = own.get(more, 0) + used
            rest -= n * used
    return [(list(inside), times) for own in gaps.values() for inside, times in own.items()]


def plan(counts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, count, first sequence, offset), by length and rank.

    The ranks of a length from ``first rank`` on lie at ``offset`` of as many
    consecutive sequences.
    """
    left = counts.astype(np.int64).copy()
    shapes = patterns(counts, length)
    # Rounding running totals keeps every length's share; a pattern never takes more than is left.
    wanted = np.diff(np.floor(np.append(0, np.cumsum(fit_repeats(counts, shapes))) + 1e-9)).astype(np.int64)
    made = []
    for shape, times in zip(shapes[wanted > 0], wanted[wanted > 0]):
        sizes, need = np.unique(shape[shape > 0], return_counts=True)
        times = min(int(times), int((left[sizes] // need).min()))
        if times:
            left[sizes] -= need * times
            made.append(([int(s) for s in shape if s], times))
    made += best_fit(left, length)
    runs, taken, sequence = [], np.zeros(length + 1, np.int64), 0
    for sizes, times in made:
        offset = 0
        for size in sizes:
            runs.append((size, taken[size], times, sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there; offsets of a sequence leave no gap."""
    pieces = written(pieces, "pieces")
    tally = pieces.groupBy("length", "part").count()
    counts = np.zeros(length + 1, np.int64)
    for r in tally.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[r.length] = r.n
    runs = plan(counts, length)
    base = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = pieces.join(tally.select("length", "part", base.alias("base")), ["length", "part"])
    keys = runs[:, 0] * (1 << 44) + runs[:, 1]
    kept = [c for c in pieces.columns if c not in ("part", "nth")]

    def place(batches):
        for batch in batches:
            size, rank = (np.asarray(batch.column(batch.schema.get_field_index(n))) for n in ("length", "rank"))
            run = runs[np.searchsorted(keys, size * (1 << 44) + rank, side="right") - 1]
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            arrays += [pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])]
            yield pa.RecordBatch.from_arrays(arrays, [*kept, "sequence_id", "offset"])

    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept) + ", sequence_id bigint, offset bigint"
    return ranked.select(*kept, (F.col("base") + F.col("nth")).alias("rank")).mapInArrow(place, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; TOKENIZER_DIR names the folder of the vocabulary."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return pack(tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
