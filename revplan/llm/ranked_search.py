"""The best documents for each query by word statistics, without scoring them all.

A document is a sparse vector of impacts, one coordinate for each query term that
it holds.  Its score for a query is an inner product, which is at most the product
of both lengths.  Every task orders its vectors by length and deals them into
buckets: a bucket too short to reach a query's 20th best score so far is skipped
whole.  In the others the heaviest coordinates are added up, and what the rest can
add at most rules out most vectors.  Survivors are scored exactly, in integers.
"""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revplan.llm.decontaminate import word_values
from revplan.llm.texts import slices, words, written

BEST = 20
#: Queries that are searched for in one pass; more take more passes.
QUERIES = 5000
#: Vectors in a bucket.
BUCKET = 4096
#: Share of a query's squared length in the coordinates that are added up first.
FOCUS = 0.9
NO_ID = np.iinfo(np.int64).max


class Queries:
    """Queries as sparse vectors over the sorted hashes of their words."""

    def __init__(self, texts: list[str | None]):
        found = [words(data, offsets, word_values()) for _, _, data, offsets in slices(pa.array(texts, pa.large_string()))]
        self.vocabulary = np.unique(np.concatenate([f[0] for f in found] or [np.zeros(0, np.uint64)]))
        self.terms = [
            np.unique(np.searchsorted(self.vocabulary, hashes[a:b]), return_counts=True)
            for hashes, _, bounds in found for a, b in zip(bounds[:-1], bounds[1:])
        ]


def term_vectors(docs: DataFrame, vocabulary: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, number of words ``n``, and how often (``counts``) each word of ``vocabulary`` (``terms``) stands in the document."""
    names = ["doc_id", "n", "terms", "counts"]

    def run(batches):
        for batch in batches:
            for first, stop, data, offsets in slices(batch.column(1)):
                hashes, _, bounds = words(data, offsets, word_values())
                rows = np.repeat(np.arange(stop - first), np.diff(bounds))
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[place] == hashes
                keys, counts = np.unique(rows[hit] * len(vocabulary) + place[hit], return_counts=True)
                edges = pa.array(np.searchsorted(keys, np.arange(stop - first + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (keys % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, stop - first), pa.array(np.diff(bounds)), *lists], names)

    chosen = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class Search:
    """Weights of the terms, from statistics of the whole corpus, and the queries under these weights."""

    def __init__(self, queries: Queries, documents: int, total: int, holding: dict[int, int]):
        self.documents, self.total = documents, total
        self.weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(queries.vocabulary))],
            np.int64,
        )
        # The root of a term's weight goes to either side, so that both lengths reflect it.
        self.roots = np.sqrt(self.weights.astype(float))
        self.queries = []
        for terms, repeats in queries.terms:
            order = np.argsort(-self.roots[terms] * repeats, kind="stable")
            terms, repeats = terms[order], repeats[order]
            sizes = self.roots[terms] * repeats
            squares = np.cumsum(sizes**2)
            length = math.sqrt(squares[-1]) if len(squares) else 0.0
            focus = int(np.searchsorted(squares, FOCUS * length**2)) + 1
            rest = math.sqrt(max(0.0, length**2 - squares[min(focus, len(squares)) - 1])) if length else 0.0
            self.queries.append((terms, self.weights[terms] * repeats, sizes, length, focus, rest))

    def impacts(self, batch: pa.RecordBatch) -> tuple:
        """(terms, impacts, weighted impacts, offsets, lengths) of the vectors in a batch."""
        n, terms, counts = (batch.column(k) for k in (1, 2, 3))
        offsets = np.asarray(terms.offsets).astype(np.int64)
        terms, counts = np.asarray(terms.values)[offsets[0] : offsets[-1]], np.asarray(counts.values).astype(np.int64)
        offsets = offsets - offsets[0]
        damping = 75 + 25 * np.asarray(n) * self.documents // self.total
        impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(damping, np.diff(offsets)))
        weighted = self.roots[terms] * impacts
        sums = np.append(0, np.cumsum(weighted**2))
        # A difference of running sums may lose the last digits, so bounds get some room.
        return terms, impacts, weighted, offsets, np.sqrt(np.maximum(sums[offsets[1:]] - sums[offsets[:-1]], 0) + 1e-12 * sums[-1])


class Best:
    """The best documents of each query so far; equal scores go to the smaller id."""

    def __init__(self, thresholds: np.ndarray, keep: int):
        self.keep, self.thresholds = keep, thresholds.copy()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in thresholds]

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = (np.concatenate(pair) for pair in zip(self.found[query], (scores, ids)))
        order = np.lexsort((ids, -scores))[: self.keep]
        self.found[query] = scores[order], ids[order]
        if len(order) == self.keep:
            self.thresholds[query] = max(self.thresholds[query], scores[order[-1]])


def search_bucket(search: Search, best: Best, ids: np.ndarray, vectors: tuple, rows: np.ndarray) -> None:
    """Find documents for all queries among ``rows``, vectors of similar length with the longest first."""
    terms, impacts, weighted, offsets, lengths = vectors
    sizes = offsets[rows + 1] - offsets[rows]
    edges = np.append(0, np.cumsum(sizes))
    entries = np.repeat(offsets[rows] - edges[:-1], sizes) + np.arange(edges[-1])
    own, exact, length = terms[entries], impacts[entries], lengths[rows]
    order = np.argsort(own, kind="stable")
    by_term, holder, value = own[order], np.repeat(np.arange(len(rows)), sizes)[order], weighted[entries][order]
    dense = np.zeros(len(search.weights), np.int64)
    for k, (query, gains, coordinates, size, focus, rest) in enumerate(search.queries):
        if not size or size * length[0] * (1 + 1e-9) + 1 < best.thresholds[k]:
            continue
        part, square = np.zeros(len(rows)), length**2
        low, high = np.searchsorted(by_term, query[:focus]), np.searchsorted(by_term, query[:focus], side="right")
        for a, b, coordinate in zip(low, high, coordinates):
            part[holder[a:b]] += coordinate * value[a:b]
            square[holder[a:b]] -= value[a:b] ** 2
        bound = part + rest * np.sqrt(np.maximum(square, 0) + 1e-9 * length**2)
        left = np.flatnonzero(bound * (1 + 1e-9) + 1 >= best.thresholds[k])
        if not len(left):
            continue
        dense[query] = gains
        counts = sizes[left]
        starts = np.append(0, np.cumsum(counts))
        inside = np.repeat(edges[left] - starts[:-1], counts) + np.arange(starts[-1])
        sums = np.append(0, np.cumsum(dense[own[inside]] * exact[inside]))
        scores = sums[starts[1:]] - sums[starts[:-1]]
        dense[query] = 0
        good = (scores > 0) & (scores >= best.thresholds[k])
        best.add(k, scores[good], ids[rows[left[good]]])


def _found(vectors: DataFrame, search: Search, thresholds: np.ndarray, keep: int, shortest: float = 0.0) -> DataFrame:
    """Each task's best documents by query, among vectors of length ``shortest`` or more that reach the query's threshold."""

    def run(batches):
        best = Best(thresholds, keep)
        for batch in batches:
            if batch.num_rows:
                own = search.impacts(batch)
                order = np.argsort(-own[4], kind="stable")
                order = order[: np.count_nonzero(own[4] >= shortest)]
                ids = np.asarray(batch.column(0).fill_null(NO_ID))
                for start in range(0, len(order), BUCKET):
                    search_bucket(search, best, ids, own, order[start : start + BUCKET])
        query = np.repeat(np.arange(len(best.found)), [len(f[0]) for f in best.found])
        columns = [np.concatenate([f[c] for f in best.found] or [np.zeros(0, np.int64)]) for c in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(query), *map(pa.array, columns)], ["query", "doc_id", "score"])

    place = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = vectors.mapInArrow(run, "query bigint, doc_id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= keep)


def best_documents(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", keep: int = BEST,
) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``keep`` best documents for each item.

    Words are runs of letters, digits and non-ASCII characters; only A-Z ignore
    case.  Rare words weigh more, further occurrences add ever less, and long
    documents count less.  Document ids are integers; equal scores go to the
    smaller id, null last.  Null and empty texts have no words and match nothing;
    repeated documents and items are treated one by one; an item that no document
    shares a weighty word with, and an empty table, give no rows.
    """
    kind = items.schema[item_id].dataType.simpleString()
    result = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    for block in itertools.batched(items.select(item_id, F.col(item_text).cast("string")).toLocalIterator(), QUERIES):
        queries = Queries([row[1] for row in block])
        if not len(queries.vocabulary):
            continue
        vectors = written(term_vectors(docs, queries.vocabulary, doc_id, text), "vectors")
        documents, total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not documents:
            continue
        holding = {r.term: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator()}
        search = Search(queries, documents, total, holding)

        def lengths(batches, search=search):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(search.impacts(batch)[4])], ["length"])

        # The longest vectors of the corpus give every task a threshold to begin with.
        shortest = vectors.mapInArrow(lengths, "length double").agg(F.percentile_approx("length", 0.99, 1000)).first()[0]
        thresholds = np.zeros(len(block), np.int64)
        for row in _found(vectors, search, thresholds, keep, shortest).where(F.col("rank") == keep).collect():
            thresholds[row["query"]] = row.score
        names = docs.sparkSession.createDataFrame([(k, row[0]) for k, row in enumerate(block)], f"query bigint, item_id {kind}")
        found = _found(vectors, search, thresholds, keep).join(names, "query")
        known = F.when(F.col("doc_id") != int(NO_ID), F.col("doc_id")).alias("doc_id")
        result = result.unionByName(found.select("item_id", "rank", known, "score"))
    return result


def benchmark_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return best_documents(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))
