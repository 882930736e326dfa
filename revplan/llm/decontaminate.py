"""Benchmark passages inside training documents, found with suffix arrays.

Every shard of the documents gets a suffix array: its word positions sorted by
the words that follow.  Each suffix of each benchmark item is binary-searched
in it, and neighbouring hits are joined into the longest verbatim matches.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revplan.llm.texts import byte_values, extended, slices, words

#: Bytes that end a word: ASCII that is neither a letter nor a digit.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
LETTERS = bytes(range(65, 91))
WINDOW = 10
#: Text of benchmark items searched in one pass; more items take more passes.
BLOCK_BYTES = 16 << 20


def word_values() -> np.ndarray:
    """Byte values for words of letters, digits and non-ASCII characters, ignoring the case of A-Z."""
    return byte_values(bytes(set(SEPARATORS) - set(LETTERS)))


class Suffixes:
    """The distinct windows of a block of items, ready to be searched in a shard's suffix array.

    ``keys`` holds each window as the ranks of its words in ``vocabulary``;
    ``first``/``items`` list the items that hold window ``i``.
    """

    def __init__(self, texts: list[str], ids: list, window: int):
        self.window, self.ids = window, ids
        column = pa.array(texts, pa.large_string())
        found = [words(data, offsets, word_values()) for _, _, data, offsets in slices(column)]
        self.vocabulary = np.unique(np.concatenate([f[0] for f in found] or [np.zeros(0, np.uint64)]))
        rows, owners, lengths, item = [], [], [], 0
        for hashes, _, bounds in found:
            ranks = (np.searchsorted(self.vocabulary, hashes) + 1).astype(">u4")
            for a, b in zip(bounds[:-1], bounds[1:]):
                size = min(window, b - a)
                if size:
                    block = np.zeros((b - a - size + 1, window), ">u4")
                    for k in range(size):
                        block[:, k] = ranks[a + k : b - size + 1 + k]
                    rows.append(block)
                    owners.append(np.full(len(block), item))
                    lengths.append(np.full(len(block), size))
                item += 1
        keys = np.concatenate(rows or [np.zeros((0, window), ">u4")]).astype(">u4").view(f"S{4 * window}").ravel()
        self.keys, place = np.unique(keys, return_inverse=True)
        owners = np.concatenate(owners or [np.zeros(0, np.int64)])
        pairs = np.unique(np.stack([place, owners], axis=1), axis=0) if len(keys) else np.zeros((0, 2), np.int64)
        self.items, self.first = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.keys) + 1))
        self.lengths = np.zeros(len(self.keys), np.int64)
        self.lengths[place] = np.concatenate(lengths or [np.zeros(0, np.int64)])

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word position, window) of every occurrence in a shard; a window never crosses documents."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(hashes) or not len(self.keys):
            return none
        place = np.searchsorted(self.vocabulary, hashes)
        ranks = np.where(self.vocabulary[np.minimum(place, len(self.vocabulary) - 1)] == hashes, place + 1, 0)
        # Only a suffix that starts with enough benchmark words can match: the others stay out of the array.
        stops = np.union1d(np.flatnonzero(ranks == 0), bounds[1:])
        at = np.arange(len(ranks))
        room = stops[np.searchsorted(stops, at, side="right")] - at if len(stops) and stops[-1] >= len(ranks) else at * 0
        room = np.where(ranks == 0, 0, room)
        starts = np.flatnonzero(room >= self.lengths.min())
        if not len(starts):
            return none
        padded = np.append(ranks, np.zeros(self.window, ranks.dtype))
        block = np.stack([np.where(room[starts] > k, padded[starts + k], 0) for k in range(self.window)], axis=1)
        suffixes = np.ascontiguousarray(block.astype(">u4")).view(f"S{4 * self.window}").ravel()
        order = np.argsort(suffixes, kind="stable")
        array = suffixes[order]
        # All suffixes that begin with a window lie between it and the window followed by the highest words.
        top = np.frombuffer(self.keys.astype(f"S{4 * self.window}").tobytes(), np.uint8).reshape(-1, 4 * self.window).copy()
        top[np.arange(4 * self.window) >= 4 * self.lengths[:, None]] = 255
        low = np.searchsorted(array, self.keys, side="left")
        high = np.searchsorted(array, top.view(f"S{4 * self.window}").ravel(), side="right")
        count = high - low
        window = np.repeat(np.arange(len(self.keys)), count)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return starts[order[inside]], window


def _stretches(positions: np.ndarray, windows: np.ndarray, suffixes: Suffixes) -> list[dict]:
    """Longest verbatim matches of one document: hits of an item at consecutive words, joined."""
    count = suffixes.first[windows + 1] - suffixes.first[windows]
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    item = suffixes.items[np.repeat(suffixes.first[windows], count) + inside]
    start, size = np.repeat(positions, count), np.repeat(suffixes.lengths[windows], count)
    order = np.lexsort((start, item))
    item, start, size = item[order], start[order], size[order]
    new = np.append(True, (item[1:] != item[:-1]) | (start[1:] != start[:-1] + 1))
    heads = np.flatnonzero(new)
    last = np.append(heads[1:], len(item)) - 1
    return [
        {"item_id": suffixes.ids[i], "start": int(a), "n_words": int(b + n - a)}
        for i, a, b, n in zip(item[heads], start[heads], start[last], size[last])
    ]


def _item_blocks(items: DataFrame, item_id: str, text: str, block_bytes: int):
    """The items in blocks of bounded size, one after the other."""
    texts, ids, size = [], [], 0
    for row in items.select(F.col(item_id), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        texts.append(row[1])
        ids.append(row[0])
        size += len(row[1].encode("utf-8", "replace"))
        if size >= block_bytes:
            yield texts, ids
            texts, ids, size = [], [], 0
    if texts:
        yield texts, ids


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Every document with the benchmark passages that it holds.

    A passage is a stretch of at least ``window`` consecutive words of an item
    (the whole item if it is shorter).  Returns the document in ``row``, its
    ``n_words``, and ``matches``: (item_id, start word, n_words) of each longest
    match.  Null and empty texts have no words and no matches; an item without
    words matches nothing; repeated rows are treated alike; without items every
    document comes back clean.
    """
    match = f"array<struct<item_id:{items.schema[item_id].dataType.simpleString()},start:int,n_words:int>>"
    out = docs.select(
        F.struct("*").alias("row"), F.lit(0).cast("bigint").alias("n_words"), F.expr(f"cast(array() as {match})").alias("matches")
    )
    blocks = list(_item_blocks(items, item_id, item_text, block_bytes)) or [([], [])]
    for texts, ids in blocks:
        suffixes = Suffixes(texts, ids, window)

        def search(column, suffixes=suffixes):
            counts, found = [], []
            for first, stop, data, offsets in slices(pc.struct_field(column("row"), text)):
                hashes, _, bounds = words(data, offsets, word_values())
                counts.append(np.diff(bounds))
                rows = [[] for _ in range(stop - first)]
                positions, windows = suffixes.search(hashes, bounds)
                owner = np.searchsorted(bounds, positions, side="right") - 1
                for row in np.unique(owner):
                    own = owner == row
                    rows[row] = _stretches(positions[own] - bounds[row], windows[own], suffixes)
                found += rows
            return np.concatenate(counts or [np.zeros(0, np.int64)]), found

        more = extended(out, search, f"n bigint, m {match}")
        out = more.select("row.row", F.col("n").alias("n_words"), F.concat("row.matches", "m").alias("matches"))
    return out


#: Words covered by at least one match.
N_HIT = """aggregate(array_sort(transform(matches, m -> struct(m.start as a, m.start + m.n_words as b))),
    struct(0 as n, 0 as upto),
    (s, m) -> struct(s.n + greatest(0, m.b - greatest(m.a, s.upto)) as n, greatest(s.upto, m.b) as upto), s -> cast(s.n as bigint))"""


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    return find_passages(docs, items, **options).where("size(matches) = 0").select("row.*")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark item, and in which items."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    items = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    found = find_passages(docs, items).withColumn("n_hit", F.expr(N_HIT))
    ids = "array_sort(array_distinct(transform(matches, m -> cast(m.item_id as string))))"
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.expr(f"cast(size({ids}) as bigint)").alias("n_items"),
        F.expr(f"sha2(concat_ws(',', {ids}), 256)").alias("items_sha256"), F.expr("n_hit > 0").alias("contaminated"), "matches",
    )
