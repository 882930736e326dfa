"""Choose documents that resemble good ones, by importance resampling.

Two generative models over hashed features, one of labelled good documents and
one of the whole corpus, give each document a log ratio.  The ratio becomes an
importance weight, and Gumbel top-k draws as many documents as look good.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revplan.llm.decontaminate import word_values
from revplan.llm.texts import byte_values, extended, mix, slices, words, written

BUCKETS = 1 << 20
#: Labelled documents that the models and the threshold are fitted on, at most.
LABELLED = 50_000
MARKS = bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of the distinct features of each text in a run.

    Features are its words; its punctuation with the power of two that counts
    the words per mark; how varied its words are for their number; and how often
    a word follows itself.
    """
    rows = len(offsets) - 1
    own, _, bounds = words(data, offsets, word_values())
    marks, _, mark_bounds = words(data, offsets, byte_values(bytes(set(range(256)) - set(MARKS)), 13))
    count = np.diff(bounds)
    row, mark_row = np.repeat(np.arange(rows), count), np.repeat(np.arange(rows), np.diff(mark_bounds))

    def bucket(h, group=0):
        return (mix(h.astype(np.uint64) + np.uint64(group << 40)) % np.uint64(BUCKETS)).astype(np.int64)

    word = np.unique(row * BUCKETS + bucket(own))
    mark, times = np.unique(mark_row * BUCKETS + bucket(marks), return_counts=True)
    rate = np.floor(np.log2((count[mark // BUCKETS] + 1) / times)).astype(np.int64) + 64
    variety = np.bincount(word // BUCKETS, minlength=rows) * 20 // np.maximum(count, 1)
    again = np.bincount(row[1:][(own[1:] == own[:-1]) & (row[1:] == row[:-1])], minlength=rows)
    repeats = np.where(again > 0, np.log2((count + 1) / np.maximum(again, 1)).astype(np.int64), 63)
    some = np.flatnonzero(count)
    found = np.concatenate([
        word,
        mark // BUCKETS * BUCKETS + bucket(mark % BUCKETS * 128 + rate, 1),
        some * BUCKETS + bucket(variety * 64 + np.log2(count + 1).astype(np.int64), 2)[some],
        some * BUCKETS + bucket(repeats, 3)[some],
    ])
    return found // BUCKETS, found % BUCKETS


def _labelled(labels: DataFrame, doc_id: str, good: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed ids of the labelled documents, ascending, and whether all labels of each are good."""
    each = labels.where(F.col(doc_id).isNotNull()).groupBy(F.xxhash64(doc_id).alias("key")).agg(F.min(F.expr(good)).alias("good"))
    rows = each.where("good is not null").orderBy("key").limit(limit).collect()
    return np.array([r.key for r in rows], np.int64), np.array([r.good for r in rows], bool)


def log_ratios(
    docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", good: str = "quality = 1 and toxic = 0",
    labelled: int = LABELLED, prior: float = 3.0, errors: float = 2.0,
):
    """A function that adds ``log_ratio`` and ``label`` to a table, beside its rows in ``row``.

    Features that a document has at least once are counted over the corpus and
    over its good documents, each task adding up its own.  A feature's weight is
    the log of its share among good documents over its share in the corpus, with
    ``prior`` documents added to each, moved towards 0 by ``errors`` standard
    errors; thus what was seen too rarely to tell counts nothing.  ``label`` is
    1 for good, 0 for other labelled documents, else null.
    """
    keys, is_good = _labelled(labels, doc_id, good, labelled)

    def known(column) -> np.ndarray:
        if not len(keys):
            return np.full(len(column), -1)
        key = np.asarray(pc.fill_null(column, 0))
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where(keys[at] == key, is_good[at].astype(int), -1)

    def count(batches):
        totals, wanted, n = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64), np.zeros(2, np.int64)
        for batch in batches:
            target = known(batch.column(0)) == 1
            n += len(target), target.sum()
            for first, stop, data, offsets in slices(batch.column(1)):
                row, bucket = features(data, offsets)
                totals += np.bincount(bucket, minlength=BUCKETS)
                wanted += np.bincount(bucket[target[first:stop][row]], minlength=BUCKETS)
        some = np.flatnonzero(totals)
        columns = [np.append(some, -1), np.append(totals[some], n[0]), np.append(wanted[some], n[1])]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["bucket", "n", "good"])

    sums = (
        docs.select(F.xxhash64(doc_id), F.col(text).cast("string")).mapInArrow(count, "bucket bigint, n bigint, good bigint")
        .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    )
    table = sums.toArrow()
    bucket, n, own = (np.asarray(table.column(c)) for c in ("bucket", "n", "good"))
    every = dict(zip(("n", "good"), (int(x[bucket == -1].sum()) for x in (n, own))))
    weights = np.zeros(BUCKETS, np.float32)
    real = bucket >= 0
    expected = n[real] / max(every["n"], 1) * every["good"]
    ratio = np.log((own[real] + prior) / (expected + prior))
    doubt = errors * np.sqrt(1 / (own[real] + prior) + 1 / (expected + prior))
    weights[bucket[real]] = np.sign(ratio) * np.maximum(0, np.abs(ratio) - doubt)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(column):
        ratios = []
        for first, stop, data, offsets in slices(pc.struct_field(column("row"), text)):
            row, bucket = features(data, offsets)
            ratios.append(np.bincount(row, weights=shared.value[bucket], minlength=stop - first))
        label = known(column("key"))
        return np.concatenate(ratios or [np.zeros(0)]), pa.array(label, pa.int32(), mask=label < 0)

    def apply(table: DataFrame) -> DataFrame:
        keyed = table.select(F.struct("*").alias("row"), F.xxhash64(doc_id).alias("key"))
        return extended(keyed, score, "log_ratio double, label int").select("row.row", "log_ratio", "label")

    return apply


def _threshold(ratios: np.ndarray, good: np.ndarray, lost: float) -> float:
    """The log ratio that parts good from other labelled documents best, rejecting at most a share ``lost`` of the good."""
    if good.all() or not good.any():
        return -np.inf
    cuts = np.unique(ratios)
    rejected = lambda x: np.searchsorted(np.sort(x), cuts) / len(x)
    bad, kept = rejected(ratios[~good]), rejected(ratios[good])
    gain = np.where(kept <= lost, bad - kept, -1)
    best = int(gain.argmax())
    return float(cuts[best] + cuts[max(best - 1, 0)]) / 2 if gain[best] > 0 else -np.inf


def _kth_largest(keys: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th largest value of column ``key``, found by counting ever narrower bins."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while high > low:
        width = (high - low) / bins
        if low + width <= low or high - width >= high:
            break
        rows = keys.where(F.col("key").between(low, high)).groupBy(F.floor((F.col("key") - low) / width).alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")
        ).orderBy(F.desc("bin")).collect()
        for r in rows:
            if r.n >= k:
                low, high = r.low, r.high
                break
            k -= r.n
    return low


def resample(
    docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", lost: float = 0.005, sharpness: float = 20.0, **options
) -> DataFrame:
    """Every document in ``row`` with its ``log_ratio``, its sampling ``key`` and whether it is ``accepted``.

    A document at or above the threshold has weight 1; below, its weight falls
    by a factor e for each 1/``sharpness``.  The key is the log weight plus
    Gumbel noise drawn from the text, so copies fare alike; the largest keys are
    accepted, as many as there are documents at or above the threshold.  Texts
    without features (null, empty) have log ratio 0.  Without labels of both
    sorts every document is accepted.
    """
    apply = log_ratios(docs, labels, text, doc_id, **options)
    scored = apply(docs)
    seen = written(apply(docs.select(doc_id, text)).select("log_ratio", "label", F.xxhash64(F.col("row").getField(text)).alias("seed")), "ratios")
    known = seen.where("label is not null").select("log_ratio", "label").toPandas()
    cut = _threshold(known.log_ratio.to_numpy(), known.label.to_numpy() == 1, lost)
    uniform = lambda seed: (F.pmod(seed, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = lambda seed: F.least(F.lit(0.0), (F.col("log_ratio") - cut) * sharpness) - F.log(-F.log(uniform(seed)))
    if np.isinf(cut):
        return scored.select("row", "log_ratio", F.lit(0.0).alias("key"), F.lit(True).alias("accepted"))
    k = seen.where(F.col("log_ratio") >= cut).count()
    least = _kth_largest(seen.select(key(F.col("seed")).alias("key")), k) if k else float("inf")
    return scored.select("row", "log_ratio", key(F.xxhash64(F.col("row").getField(text))).alias("key")).withColumn("accepted", F.col("key") >= least)


def accepted_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The accepted documents, with their own columns."""
    return resample(docs, labels, **options).where("accepted").select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality decision on every document."""
    docs, labels = (spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    return resample(docs.select("doc_id", "text"), labels).select("row.doc_id", "log_ratio", "key", "accepted")
