"""Arrow text columns as flat byte and word arrays, and tables written to the shared folder."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from revplan.session import shared_dir

SLICE_BYTES = 1 << 19
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so later steps never recompute it."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def multipliers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * GOLDEN + np.uint64(seed)) | np.uint64(1)


def slices(column: pa.Array, limit: int = SLICE_BYTES):
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields (first row, last row + 1, bytes, offsets); row ``i`` of a run holds
    ``bytes[offsets[i]:offsets[i + 1]]``.  Null counts as empty.  A longer text
    makes a run of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    raw = column.buffers()
    offsets = np.frombuffer(raw[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(raw[2], np.uint8) if raw[2] is not None and raw[2].size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def byte_values(separators: bytes, seed: int = 7) -> np.ndarray:
    """A random 64-bit value for each byte, A-Z as a-z, and 0 for separators."""
    values = multipliers(256, seed)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


_POWERS = np.cumprod(np.full(4096, 0xD6E8FEB86659FD93, np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every maximal run of non-separator bytes.

    Returns (word hashes, start of each word, index of each row's first word,
    with one entry more than rows).  Words never cross rows.
    """
    v = values[data]
    inside = v != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, bounds
    v, inside = v[starts[0] :], inside[starts[0] :]
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(v)) - np.repeat(starts - starts[0], lengths)
    v = v * _POWERS[place & 4095]
    if lengths.max() > 4096:
        v = v * (2 * (place >> 12) + 1).astype(np.uint64)
    return mix(np.add.reduceat(v, starts - starts[0]) + GOLDEN), starts, bounds


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words per row; fewer words make one shingle, none make none.

    Returns (shingle hashes, index of each row's first shingle).
    """
    counts = np.diff(bounds)
    factors = multipliers(size, 11)
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        if k < len(hashes):
            total[: len(hashes) - k] += hashes[k:] * factors[k]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = bounds[row], bounds[row + 1]
        total[a] = (hashes[a:b] * factors[: b - a]).sum() + np.uint64(b - a)
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    edges = np.concatenate([[0], np.cumsum(made)])
    keep = np.repeat(bounds[:-1] - edges[:-1], made) + np.arange(edges[-1])
    return mix(total[keep]), edges


def extended(df: DataFrame, compute, fields: str) -> DataFrame:
    """``df`` as one column ``row``, with columns that ``compute`` makes from Arrow batches beside it.

    ``compute`` gets a function that returns a column of the batch by name, and
    returns one Arrow array per name in ``fields`` (a DDL list).  Keeping the
    input in ``row`` lets new names coincide with names of the input.
    """
    added = StructType.fromDDL(fields)
    schema = StructType([StructField("row", df.schema), *added])
    types = to_arrow_schema(added).types

    def run(batches):
        for batch in batches:
            row = batch.column(0)
            made = compute(lambda name: pc.struct_field(row, name))
            arrays = [a if isinstance(a, pa.Array) else pa.array(a, t) for a, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays([row, *arrays], schema.names)

    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")).mapInArrow(run, schema)


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A run's texts as code points, with the offsets of its rows in them; invalid bytes become U+FFFD."""
    try:
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        return points, np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    except UnicodeDecodeError:
        rows = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
        return np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32), np.append(0, np.cumsum([len(r) for r in rows]))
