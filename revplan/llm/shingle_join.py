"""Documents whose sets of word shingles are nearly equal, joined with signature trees.

Documents that may be similar are first gathered by shared minima of random
hashes.  Each gathering is joined by a tree whose nodes hold the combined token
bitmap and the range of set sizes of the documents below; two nodes are
followed down only while their largest possible overlap reaches the threshold.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revplan.llm.blocks import block_pairs, tasks
from revplan.llm.components import components
from revplan.llm.texts import byte_values, mix, multipliers, shingles, slices, words, written

WORDS = 5
#: Bytes between words.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Documents meet if BAND minima agree in one of BANDS bands: at a similarity of 0.8 one pair in 10^11 does not.
BANDS, BAND = 64, 5
BLOCK = 256
FANOUT = 4


def shingle_sets(column: pa.Array, size: int = WORDS):
    """(first row, last row + 1, shingle hashes, offsets per row) for each run of a text column; hashes may repeat."""
    values = byte_values(SPACES)
    for first, stop, data, offsets in slices(column):
        hashes, _, bounds = words(data, offsets, values)
        yield first, stop, *shingles(hashes, bounds, size)


def _describe(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Set size, two set hashes and the band keys of each text."""
    count, one, two = (np.zeros(len(column), np.int64) for _ in range(3))
    bands = np.zeros((len(column), BANDS), np.int64)
    factors = multipliers(BANDS * BAND, 17)
    for first, stop, hashes, edges in shingle_sets(column, size):
        # Repeats are dropped so that the size and the sums describe the set.
        row = np.repeat(np.arange(stop - first), np.diff(edges))
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]))[: len(row)]
        row, hashes = row[new], hashes[new]
        some, heads = np.unique(row, return_index=True)
        if not len(some):
            continue
        count[first + some] = np.diff(np.append(heads, len(row)))
        one[first + some] = np.add.reduceat(mix(hashes), heads).view(np.int64)
        two[first + some] = np.add.reduceat(mix(hashes ^ factors[0]), heads).view(np.int64)
        for band in range(BANDS):
            key = np.full(len(some), band, np.uint64)
            for k in range(band * BAND, (band + 1) * BAND):
                key = mix(key ^ np.minimum.reduceat(hashes * factors[k], heads))
            bands[first + some, band] = key.view(np.int64)
    return count, one, two, bands


def _meetings(batches):
    """Links between neighbours with the same band, from rows sorted by band.

    A band may continue in the task before or after, so the outermost bands of a
    task are linked with a node of their own, which joins the parts.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        band, g = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        start = last is None
        if not start:
            band, g = np.append(last[0], band), np.append(last[1], g)
        same = np.flatnonzero(band[1:] == band[:-1])
        pairs = np.unique(np.stack([g[same + 1], g[same]], axis=1), axis=0)
        if start:
            pairs = np.concatenate([pairs, [[g[0], band[0]]]])
        last = band[-1], g[-1]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last[1]]), pa.array([last[0]])], ["a", "b"])


class SignatureTree:
    """Levels of nodes over shingle sets sorted by size.

    Level 0 holds the sets themselves.  A node has the OR of the bitmaps below,
    the smallest and largest set size, and the most shingles that any set has
    beyond the bits it sets.
    """

    def __init__(self, sets: list[np.ndarray], bits: int):
        maps = np.zeros((len(sets), bits // 64), np.uint64)
        for i, s in enumerate(sets):
            at = (s % np.uint64(bits)).astype(np.int64)
            np.bitwise_or.at(maps[i], at >> 6, np.uint64(1) << (at & 63).astype(np.uint64))
        sizes = np.array([len(s) for s in sets])
        slack = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, slack)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, slack = self.levels[-1]
            heads = np.arange(0, len(maps), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(maps, heads, axis=0), np.minimum.reduceat(low, heads),
                np.maximum.reduceat(high, heads), np.maximum.reduceat(slack, heads),
            ))


def _possible(x, i: np.ndarray, y, j: np.ndarray, share: int) -> np.ndarray:
    """Which node pairs may hold a pair of sets with 100 * overlap >= share * union."""
    (xm, xl, xh, xs), (ym, yl, yh, ys) = x, y
    fits = (100 * xh[i] >= share * yl[j]) & (100 * yh[j] >= share * xl[i])
    i, j, out = i[fits], j[fits], np.flatnonzero(fits)
    good = np.zeros(len(i), bool)
    step = max(1, (1 << 21) // xm.shape[1])
    for a in range(0, len(i), step):
        p, q = i[a : a + step], j[a : a + step]
        common = np.bitwise_count(xm[p] & ym[q]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(common + np.minimum(xs[p], ys[q]), np.minimum(xh[p], yh[q]))
        good[a : a + step] = (100 + share) * overlap >= share * (xl[p] + yl[q])
    return out[good]


def join_sets(sets: list[np.ndarray], side: np.ndarray, share: int) -> np.ndarray:
    """The smallest index connected with each set by links 100 * overlap >= share * union.

    ``sets`` are sorted arrays without repeats.  ``side`` is -1 to join all sets
    with each other, or 0 and 1 to join across.  Sets that are connected already
    aren't compared again.
    """
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    bits = 1 << max(10, int(16 * np.median([len(s) for s in sets])).bit_length())
    groups = [np.flatnonzero(side == s) for s in np.unique(side)]
    groups = [g[np.argsort([len(sets[i]) for i in g], kind="stable")] for g in groups]
    left = SignatureTree([sets[i] for i in groups[0]], bits)
    right = left if len(groups) == 1 and side[0] < 0 else SignatureTree([sets[i] for i in groups[-1]], bits) if len(groups) > 1 else None
    if right is None:
        return np.array(root)
    a, b = len(left.levels) - 1, len(right.levels) - 1
    i, j = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while len(i):
        keep = _possible(left.levels[a], i, right.levels[b], j, share)
        i, j = i[keep], j[keep]
        if not a and not b:
            break
        # Go down on the higher side, or on both.
        down_a, down_b = a >= b, b >= a
        i, j = np.repeat(i, FANOUT if down_a else 1), np.repeat(j, FANOUT if down_a else 1)
        if down_a:
            i = i * FANOUT + np.tile(np.arange(FANOUT), len(i) // FANOUT)
            a -= 1
        if down_b:
            i, j = np.repeat(i, FANOUT), np.repeat(j, FANOUT) * FANOUT + np.tile(np.arange(FANOUT), len(j))
            b -= 1
        real = (i < len(left.levels[a][0])) & (j < len(right.levels[b][0]))
        if right is left:
            real &= i <= j
        i, j = i[real], j[real]
    for p, q in zip(groups[0][i], groups[-1][j]):
        x, y = find(p), find(q)
        if x != y:
            overlap = len(np.intersect1d(sets[p], sets[q], assume_unique=True))
            if 100 * overlap >= share * (len(sets[p]) + len(sets[q]) - overlap):
                root[max(x, y)] = min(x, y)
    return np.array([find(i) for i in range(len(sets))])


def similar_documents(
    docs: DataFrame, share: int = 80, size: int = WORDS, doc_id: str = "doc_id", text: str = "text", block: int = BLOCK
) -> DataFrame:
    """One row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    A document's set holds its distinct shingles of ``size`` words, or its whole
    word sequence if that is shorter.  Documents link when their sets share at
    least ``share`` percent of their union.  Null texts and texts without words
    link with nothing.  Equal sets are joined once.  Documents without an id
    take the component of their equals, or null.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    narrow = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))

    def describe(batches):
        for batch in batches:
            count, one, two, bands = _describe(batch.column(1), size)
            arrays = [batch.column(0), pa.array(count), pa.array(one), pa.array(two)]
            bands = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*arrays, bands], ["id", "n", "g", "h", "bands"])

    id_type = narrow.schema["id"].dataType.simpleString()
    described = written(narrow.mapInArrow(describe, f"id {id_type}, n bigint, g bigint, h bigint, bands array<bigint>"), "shingles")
    kinds = written(
        described.where("n > 0").groupBy("g", "h", "n").agg(F.min("id").alias("id"), F.first("bands").alias("bands")).where("id is not null"), "sets"
    )
    met = kinds.select(F.explode("bands").alias("band"), "g").repartitionByRange(parts, "band", "g").sortWithinPartitions("band", "g")
    near = components(met.mapInArrow(_meetings, "a bigint, b bigint"))
    grouped = kinds.select("id", "g").join(near, kinds.g == near.id, "left").select(kinds.id, "g", F.coalesce("component_id", "g").alias("near"))
    wide = block_pairs(grouped, "near", "g", block).join(narrow.where("text is not null"), "id")

    def join(batches):
        for task in tasks(batches):
            get = lambda name: task.column(task.schema.get_field_index(name))
            sets = [np.unique(h[a:b]) for _, _, h, e in shingle_sets(get("text"), size) for a, b in zip(e[:-1], e[1:])]
            # An id may stand for several texts: only the one that was gathered takes part, and only once.
            g, seen, own = np.asarray(get("g")), set(), []
            for i, s in enumerate(sets):
                if g[i] not in seen and np.add.reduce(mix(s)).view(np.int64) == g[i]:
                    seen.add(g[i])
                    own.append(i)
            if len(own) < 2:
                continue
            root = join_sets([sets[i] for i in own], np.asarray(get("side").fill_null(-1))[own], share)
            ids = get("id").take(pa.array(own))
            yield pa.RecordBatch.from_arrays([ids, ids.take(pa.array(root))], ["a", "b"])

    links = wide.repartition(parts, "task").sortWithinPartitions("task").mapInArrow(join, f"a {id_type}, b {id_type}")
    reach = components(links)
    known = kinds.join(reach.withColumnRenamed("id", "node"), F.col("id") == F.col("node"), "left").select(
        "g", "h", "n", F.coalesce("component_id", "id").alias("component")
    )
    return described.join(known, ["g", "h", "n"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def distinct_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest id, with its own columns.

    Repeated rows count once.  Documents without an id, which can't be told
    apart, all stay.
    """
    found = similar_documents(docs, doc_id=doc_id, text=text, **options)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, F.col(doc_id) == F.col("_first")).withColumn("_text", F.xxhash64(text))
    kept = kept.dropDuplicates(["_first", "_text"]).select(*[F.col(f"`{c}`") for c in docs.columns])
    return kept.unionByName(docs.where(F.col(doc_id).isNull()))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")))
