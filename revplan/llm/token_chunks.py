"""Encode texts to token ids and back, encoding text that documents share only once.

A rolling hash over the bytes cuts every text into chunks.  Where a chunk ends
depends only on the bytes just before, so text that is copied into another
document, at any place, is cut the same way there and its ids are remembered.
A chunk may end within a word: the ids on both sides of such a join are made
anew from the last white space before it to the first one after it.  Tokens
never cross white space, so the result agrees exactly with encoding the text
in one piece.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from revplan.llm.packing import VOCABULARY, encoder
from revplan.llm.texts import multipliers, slices

#: Bytes that the rolling hash looks at.
LOOK_BACK = 24
#: A chunk ends where this many top bits of the hash are 0: every 512 bytes on average.
CUT_BITS = 9
#: Bytes of chunks and ids that a worker remembers at most; what falls out is encoded again.
REMEMBERED_BYTES = 48 << 20
SPACE = b" \t\n\r"
_BASE = 0x9E3779B97F4A7C15
_LEAP = 1 << 16


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks end in a run of texts; every text ends a chunk.

    The hash is a polynomial of the last ``LOOK_BACK`` bytes.  With running sums of
    byte values times falling powers of an odd base, the sum of any window is a
    difference, and one multiplication makes it independent of the place.
    """
    inverse = pow(_BASE, -1, 1 << 64)
    down = np.cumprod(np.append(np.uint64(1), np.full(_LEAP + LOOK_BACK - 1, inverse, np.uint64)))
    up = np.cumprod(np.append(np.uint64(1), np.full(_LEAP + LOOK_BACK - 1, _BASE, np.uint64)))
    values = multipliers(256, 23)
    ends = [offsets[1:]]
    for start in range(0, len(data), _LEAP):
        first = max(0, start - LOOK_BACK)
        part = values[data[first : start + _LEAP]] * down[: min(start + _LEAP, len(data)) - first]
        sums = np.append(np.uint64(0), np.cumsum(part))
        rolled = (sums[LOOK_BACK:] - sums[:-LOOK_BACK]) * up[: max(0, len(sums) - LOOK_BACK)]
        ends.append(np.flatnonzero(rolled >> np.uint64(64 - CUT_BITS) == 0) + first + LOOK_BACK)
    found = np.unique(np.concatenate(ends))
    # Near its start a text is not cut: the hash would see the text before it.
    start = offsets[np.searchsorted(offsets, found, side="left") - 1]
    return found[(found - start >= LOOK_BACK) | np.isin(found, offsets)]


class ChunkEncoder:
    """Token ids of texts, made from the remembered ids of their chunks."""

    def __init__(self, vocabulary: bytes):
        self.encode = encoder(vocabulary)
        self.known: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        self.size = 0

    def ids(self, text: bytes) -> bytes:
        return self.encode(text.decode("utf-8", "replace")) if text else b""

    def parts(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """Text before the first white space, ids between the first and the last one, text after it; None without any."""
        if chunk in self.known:
            return self.known[chunk]
        found = [i for i in map(chunk.find, (SPACE[k : k + 1] for k in range(4))) if i >= 0]
        made = None
        if found:
            first, last = min(found), max(chunk.rfind(SPACE[k : k + 1]) for k in range(4))
            made = chunk[:first], self.ids(chunk[first:last]), chunk[last + 1 :]
        self.size += 2 * len(chunk) + (len(made[1]) if made else 0) + 300
        if self.size > REMEMBERED_BYTES:
            self.known.clear()
            self.size = 0
        self.known[chunk] = made
        return made

    def text(self, chunks: list[bytes]) -> bytes:
        """The ids of the text that ``chunks`` make up."""
        out, open_end = [], b""
        for chunk in chunks:
            parts = self.parts(chunk)
            if parts is None:
                open_end += chunk
                continue
            out += [self.ids(open_end + parts[0]), parts[1]]
            open_end = parts[2]
        return b"".join([*out, self.ids(open_end)])


def _by_slice(df: DataFrame, column: str, name: str, kind, start) -> DataFrame:
    """``df`` in ``row`` with a column ``name``; ``start()`` gives a function from a slice's bytes and offsets to its values."""
    schema = StructType([StructField("row", df.schema), StructField(name, kind)])

    def run(batches):
        compute = start()
        for batch in batches:
            # Ids are bytes that need not be valid text; a view as text isn't checked.
            for first, stop, data, offsets in slices(pc.struct_field(batch.column(0), column).view(pa.string())):
                made = pa.array(compute(data, offsets), pa.binary() if isinstance(kind, BinaryType) else pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, stop - first), made], schema.names)

    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")).mapInArrow(run, schema)


def encoded(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Every document in ``row`` with its token ``ids``: little-endian unsigned 32-bit numbers, without special tokens around them.

    Null and empty texts have no ids; repeated rows are treated alike; an empty
    table gives an empty one.  ``vocabulary`` is a local file of the tokenizers
    library, shipped to the tasks; it must not join text across white space.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()

    def start():
        chunks = ChunkEncoder(content)

        def compute(data, offsets):
            ends, raw, made = chunk_ends(data, offsets), data.tobytes(), []
            bounds = np.searchsorted(ends, offsets, side="right")
            for a, b, low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                stops = ends[low:high].tolist() if b > a else []
                made.append(chunks.text([raw[x:y] for x, y in zip([a, *stops[:-1]], stops)]))
            return made

        return compute

    return _by_slice(docs, text, "ids", BinaryType(), start)


def decoded(tokens: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Every row of ``tokens`` in ``row`` with the ``text`` that its ids stand for, special tokens included.

    The vocabulary has no decoder, so tokens are written as they stand in it, with
    one space between them.  Numbers that it doesn't hold are left out; null and
    no ids give an empty text.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()

    def start():
        from tokenizers import Tokenizer

        names = {i: token for token, i in Tokenizer.from_str(content.decode("utf-8")).get_vocab(with_added_tokens=True).items()}
        known = [names.get(i) for i in range(max(names) + 1)]

        def compute(data, offsets):
            raw, made = data.tobytes(), []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                numbers = array("I", raw[a:b])
                try:
                    made.append(" ".join(map(known.__getitem__, numbers)))
                except (IndexError, TypeError):
                    made.append(" ".join(names[i] for i in numbers if i in names))
            return made

        return compute

    return _by_slice(tokens, ids, "text", StringType(), start)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and fingerprints of every document's ids and of the text decoded from them; TOKENIZER_DIR names the folder of the vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    tokens = encoded(docs, vocabulary).select("row.doc_id", "ids")
    return decoded(tokens, vocabulary).select(
        "row.doc_id", F.expr("cast(length(row.ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("row.ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
