"""Near-duplicate embeddings, found with lattice hashing.

Random projections take each vector to eight dimensions, where it is decoded to
the nearest point of the E8 lattice.  Vectors that share that point or one of
the next nearest points, in any of several projections, are compared exactly.
"""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revplan.llm.blocks import block_pairs, roots, tasks
from revplan.llm.components import components
from revplan.llm.texts import mix, multipliers, written

TABLES = 6
PROBES = 2
#: Distance of unit vectors that one lattice unit stands for.
SCALE = 0.3
BLOCK = 256


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: steps from a lattice point to its neighbours."""
    two = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    half = [np.array(s) for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(two + half)


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Decode rows of eight numbers to E8: the integer points with an even sum, and those shifted by one half."""

    def even_sum(x):
        near = np.round(x)
        odd = np.flatnonzero(near.sum(axis=1) % 2 != 0)
        # Round the worst coordinate the other way.
        error = x[odd] - near[odd]
        worst = np.abs(error).argmax(axis=1)
        near[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
        return near

    whole, shifted = even_sum(x), even_sum(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - shifted) ** 2).sum(axis=1))[:, None], whole, shifted)


def cells(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """(vectors x tables x probes) hashes of the lattice points next to each unit vector, nearest first."""
    width = unit.shape[1]
    steps, factors = lattice_neighbours(), multipliers(8, 5)
    out = np.zeros((len(unit), tables, probes), np.uint64)
    for table in range(tables):
        draw = np.random.default_rng([table, width]).normal(size=(max(width, 8), 8))
        projected = unit @ np.linalg.qr(draw)[0][:width] / scale
        for a in range(0, len(unit), 4096):
            x = projected[a : a + 4096]
            point = nearest_lattice_point(x)
            # |x - p - v|^2 orders the neighbours as |v|^2 - 2 (x - p) v does, and all v are equally long.
            order = np.argsort(-(x - point) @ steps.T, axis=1, kind="stable")[:, : probes - 1]
            near = np.concatenate([point[:, None, :], point[:, None, :] + steps[order]], axis=1)
            code = (np.round(near * 2).astype(np.int64).astype(np.uint64) * factors).sum(axis=2, dtype=np.uint64)
            out[a : a + 4096, table] = mix(code + np.uint64(table))
    return out


def _units(column: pa.Array) -> list[np.ndarray | None]:
    """Each vector scaled to length 1 in double precision; None if null, empty, zero or not finite."""
    made = []
    for value in column:
        if not value.is_valid or value.values.null_count:
            made.append(None)
            continue
        v = np.asarray(value.values, np.float64)
        top = np.abs(v).max(initial=0)
        v = v / top if np.isfinite(top) and top > 0 else None
        made.append(None if v is None else v / np.sqrt(v @ v))
    return made


def near_duplicates(
    vectors: DataFrame, least: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    tables: int = TABLES, probes: int = PROBES, scale: float = SCALE, block: int = BLOCK,
) -> DataFrame:
    """Every vector in ``row`` with ``n_links``, the vectors linked directly, and ``component_id``, the smallest id within reach.

    Vectors link when their labels are equal and their cosine is at least
    ``least``.  Null labels, and vectors that are null, empty, zero or hold null
    or non-finite numbers, link with nothing; nor do vectors of different
    length.  Equal vectors are compared once and counted each.  Repeated rows
    link with each other; rows that share an id share a component.
    """
    value = F.col(embedding).cast("array<double>")
    key = F.struct(F.xxhash64(label, value).alias("a"), F.xxhash64(value, label, F.lit(1)).alias("b"))
    rows = vectors.select(F.struct("*").alias("row"), F.col(vec_id).alias("id"), F.when(F.col(label).isNotNull(), key).alias("same"))
    kinds = written(
        vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), value.alias("v"), key.alias("same")).where("label is not null")
        .groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("v").alias("v"), F.first("label").alias("label")),
        "vectors",
    )

    def find_cells(batches):
        for batch in batches:
            units = _units(batch.column(2))
            for size in {len(u) for u in units if u is not None}:
                own = np.array([i for i, u in enumerate(units) if u is not None and len(u) == size])
                found = cells(np.stack([units[i] for i in own]), tables, probes, scale)
                labels = np.asarray(batch.column(1)).astype(np.uint64)[own]
                found = mix(found + mix(labels + np.uint64(size))[:, None, None]).view(np.int64).reshape(len(own), -1)
                arrays = [batch.column(0).take(pa.array(own)), pa.array(list(found), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, ["g", "cells"])

    hashed = written(kinds.select("same.a", F.xxhash64("label"), "v").mapInArrow(find_cells, "g bigint, cells array<bigint>"), "cells")
    met = block_pairs(hashed.select("g", F.explode(F.array_distinct("cells")).alias("cell")), "cell", "g", block)
    wide = met.join(kinds.select(F.col("same.a").alias("g"), "id", "n", "v"), "g").join(hashed, "g")

    def compare(batches):
        for task in tasks(batches):
            get = lambda name: task.column(task.schema.get_field_index(name))
            x = np.stack(_units(get("v")))
            side = np.asarray(get("side").fill_null(-1))
            links = x @ x.T >= least
            np.fill_diagonal(links, False)
            links &= (side[:, None] != side[None, :]) | (side[:, None] < 0)
            some = np.flatnonzero(links.any(axis=1))
            if not len(some):
                continue
            # A pair that meets in several cells is counted in the smallest of them.
            a, b = np.nonzero(links)
            own = np.stack([np.asarray(c.values) for c in get("cells")]).reshape(len(x), tables, probes)
            here = get("cell")[0].as_py()
            first = np.ones(len(a), bool)
            for t, i, j in itertools.product(range(tables), range(probes), range(probes)):
                first &= ~((own[a, t, i] == own[b, t, j]) & (own[a, t, i] < here))
            counts = np.bincount(a[first], weights=np.asarray(get("n"))[b[first]], minlength=len(x)).astype(np.int64)
            ids = get("id")
            order = np.argsort(np.asarray(ids.fill_null(np.iinfo(np.int64).max)), kind="stable")
            root = np.empty(len(x), np.int64)
            root[order] = order[roots(links[np.ix_(order, order)])]
            arrays = [get("g").take(pa.array(some)), pa.array(counts[some]), ids.take(pa.array(some)), ids.take(pa.array(root[some]))]
            yield pa.RecordBatch.from_arrays(arrays, ["g", "links", "a", "b"])

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = kinds.schema["id"].dataType.simpleString()
    found = written(
        wide.repartition(parts, "task").sortWithinPartitions("task").mapInArrow(compare, f"g bigint, links bigint, a {id_type}, b {id_type}"),
        "vector-links",
    )
    joined = components(found.select("a", "b"))
    totals = found.groupBy("g").agg(F.sum("links").alias("links"))
    usable = F.expr("exists(v, x -> x <> 0) and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    known = (
        kinds.join(totals, F.col("same.a") == F.col("g"), "left").join(joined.withColumnRenamed("id", "node"), F.col("id") == F.col("node"), "left")
        .select("same", F.coalesce(usable, F.lit(False)).alias("usable"), "n", "links", F.coalesce("component_id", "id").alias("root"))
        .where("usable")
    )
    return rows.join(known, "same", "left").select(
        "row", F.coalesce(F.col("n") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("component_id")
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding; one vector of each component is kept."""
    found = near_duplicates(spark.read.parquet(os.path.join(sf_dir, "embeddings.parquet")))
    return found.select("row.vec_id", "n_links", "component_id", F.expr("row.vec_id <=> component_id").alias("kept"))
