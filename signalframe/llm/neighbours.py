"""Nearest vectors by cosine from pruned neighbour graphs.

Vectors are dealt into shards of a few thousand.  Each shard gets a directed
graph: every vector greedily searches the graph for neighbours, and of those it
meets it keeps near ones that lie in different directions (a neighbour goes if a
kept one is closer to it by a relaxed margin).  A query walks each shard's graph
with a beam of candidates, and the shards' best are merged.  Queries come to an
index in blocks, one after another, so an index is read once for many of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.llm.scratch import batches_of, written

SHARD, LARGEST_SHARD = 4096, 1 << 16
SHARDS = 128
"""Shards grow instead of their number from here on, as each query visits all."""
SHARD_BYTES = 32 << 20
DEGREE, BEAM = 24, 48
QUERY_BEAM = 128
OPENED = 4
RELAXED = (1.0, 1.2)
QUERIES, BLOCKS = 1024, 32
"""Queries that walk a graph together, and blocks of these that share one copy of a shard's index."""


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of unit vectors: each row of ``a`` with its own rows of ``b``."""
    return 2 - 2 * np.einsum("qd,qrd->qr", a, b)


def _once(near: np.ndarray) -> np.ndarray:
    """Each row sorted, with repeats replaced by -1."""
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    return near


def search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query the positions of the ``beam`` nearest vectors met, nearest first; -1 pads.

    All queries take a step at a time: each opens its nearest candidates not yet opened.
    """
    rows, seeds = np.arange(len(queries)), min(8, len(vectors))
    found = np.full((len(queries), max(beam, seeds)), -1)
    found[:, :seeds] = np.linspace(0, len(vectors) - 1, seeds).astype(int)
    far = np.full(found.shape, np.inf, np.float32)
    far[:, :seeds] = _distances(queries, vectors[found[:, :seeds]])
    opened = found < 0
    met = np.zeros((len(queries), len(vectors) + 1), bool)
    met[:, -1] = True  # where the padding points
    met[:, found[0, :seeds]] = True
    while True:
        pick = np.argpartition(np.where(opened, np.float32(np.inf), far), OPENED - 1, axis=1)[:, :OPENED]
        active = ~np.take_along_axis(opened, pick, axis=1)
        if not active.any():
            order = np.argsort(far, axis=1, kind="stable")
            return np.take_along_axis(found, order, axis=1)
        np.put_along_axis(opened, pick, True, axis=1)
        near = np.where(active[:, :, None], graph[np.take_along_axis(found, pick, axis=1)], -1).reshape(len(queries), -1)
        near[met[rows[:, None], near]] = -1
        near = _once(near)
        met[rows[:, None], near] = True
        query, place = np.nonzero(near >= 0)
        gap = np.full(near.shape, np.inf, np.float32)
        gap[query, place] = 2 - 2 * np.einsum("ed,ed->e", queries[query], vectors[near[query, place]])
        found, far = np.append(found, near, axis=1), np.append(far, gap, axis=1)
        opened = np.append(opened, near < 0, axis=1)
        best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
        found, far, opened = (np.take_along_axis(x, best, axis=1) for x in (found, far, opened))


def _pruned(vectors: np.ndarray, own: np.ndarray, near: np.ndarray, relaxed: float) -> np.ndarray:
    """Of candidates ``near`` of the vectors at ``own``, at most ``DEGREE`` each that no kept one stands for."""
    near = _once(near)
    near[near == own[:, None]] = -1
    gap = np.where(near < 0, np.inf, _distances(vectors[own], vectors[near]))
    order = np.argsort(gap, axis=1, kind="stable")
    near, gap = np.take_along_axis(near, order, axis=1), np.take_along_axis(gap, order, axis=1)
    there, rows = vectors[near], np.arange(len(own))
    kept = np.full((len(own), DEGREE), -1)
    for k in range(DEGREE):
        first = np.isfinite(gap).argmax(axis=1)
        some = np.isfinite(gap[rows, first])
        if not some.any():
            break
        kept[:, k] = np.where(some, near[rows, first], -1)
        between = _distances(there[rows, first], there)
        gap[relaxed**2 * between <= gap] = np.inf
        gap[rows, first] = np.inf
    return kept


def build(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """The graph of unit vectors: a row of neighbours each, padded with -1."""
    n = len(vectors)
    graph = np.random.default_rng(seed).integers(0, n, (n, DEGREE))
    for relaxed in RELAXED:
        made = np.empty_like(graph)
        for at in range(0, n, 512):
            own = np.arange(at, min(at + 512, n))
            met = search(vectors, graph, vectors[own])
            made[own] = _pruned(vectors, own, np.append(met, graph[own], axis=1), relaxed)
        source, target = np.repeat(np.arange(n), DEGREE), made.reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("ed,ed->e", vectors[source], vectors[target]), target))
        source, target = source[order], target[order]
        rank = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.full((n, 2 * DEGREE), -1)
        back[target[rank < 2 * DEGREE], rank[rank < 2 * DEGREE]] = source[rank < 2 * DEGREE]
        for at in range(0, n, 512):
            own = np.arange(at, min(at + 512, n))
            graph[own] = _pruned(vectors, own, np.append(made[own], back[own], axis=1), relaxed)
    return graph


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _shard_index(pdf: pd.DataFrame) -> pd.DataFrame:
    """One shard as arrays: ids, distinct vectors, which vector each id has, and the graph over them."""
    pdf = pdf.sort_values("vec_id")
    vectors, which = np.unique(np.array(pdf["vector"].tolist(), np.float64), axis=0, return_inverse=True)
    shuffled = np.random.default_rng(1).permutation(len(vectors))
    place = np.argsort(shuffled)
    vectors, which = vectors[shuffled], place[which.reshape(-1)]
    return pd.DataFrame({
        "size": [pdf["size"].iloc[0]], "shard": [pdf["shard"].iloc[0]], "ids": [pdf["vec_id"].to_numpy(np.int64).tobytes()],
        "which": [which.astype(np.int32).tobytes()], "vectors": [vectors.tobytes()], "graph": [build(_unit(vectors)).astype(np.int32).tobytes()]})


def _walks(batches, k: int):
    """The ``k`` nearest in each shard, whose index comes before the blocks of queries to it."""
    shard = None
    for batch in batches:
        for row in range(batch.num_rows):
            size, number, block = (batch.column(c)[row].as_py() for c in ("size", "shard", "block"))
            if block < 0:
                ids, which, graph, vectors = (np.frombuffer(batch.column(c)[row].as_buffer(), t) for c, t in (
                    ("ids", np.int64), ("which", np.int32), ("graph", np.int32), ("vectors", np.float64)))
                vectors, graph, order = vectors.reshape(-1, size), graph.reshape(-1, DEGREE), np.argsort(which, kind="stable")
                starts = np.searchsorted(which[order], np.arange(len(vectors) + 1))
                units, lengths, shard = _unit(vectors), np.linalg.norm(vectors, axis=1), (size, number)
                beam = max(k + 1, int(QUERY_BEAM * max(1, len(vectors) / SHARD) ** 0.3))
            elif shard == (size, number):  # else it has no vectors of this length
                own, out = batch.column("queries")[row].values, []
                wanted = own.field("vector").flatten().to_numpy().reshape(-1, size)
                for query, vector, met in zip(own.field("vec_id").to_numpy(), wanted, search(units, graph, _unit(wanted), beam)):
                    met = met[met >= 0]
                    score = (vectors[met] * vector).sum(axis=1) / (lengths[met] * np.linalg.norm(vector))
                    if len(met) > k + 1:  # the query itself may be one of them
                        near = score >= np.partition(score, -k - 1)[-k - 1]
                        met, score = met[near], score[near]
                    best = [(-s, i) for s, m in zip(score.tolist(), met) for i in ids[order[starts[m] : starts[m + 1]][: k + 1]].tolist() if i != query]
                    out += [(int(query), i, -s) for s, i in sorted(best)[:k]]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["query_id", "vec_id", "score"])


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` nearest of ``embeddings``: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``score`` is the cosine of the original vectors in double precision; ties go
    to the smaller id.  A vector is no candidate for a query with its own id.
    Vectors that are null, zero, or hold a null or non-finite number take no part,
    and vectors meet only those of equal length.  Of several vectors under one id
    the smallest counts.  Both tables hold ``vec_id`` and ``embedding``.
    """

    def usable(df: DataFrame) -> DataFrame:
        whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        df = df.where(F.col("vec_id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))
        return df.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))

    spark = embeddings.sparkSession
    rows = written(usable(embeddings), "vectors")
    n, numbers = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = max(1, -(-8 * numbers // SHARD_BYTES), -(-n // min(max(SHARD, -(-n // SHARDS)), LARGEST_SHARD)))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).repartition(shards, "size", "shard")
    index = dealt.groupBy("size", "shard").applyInPandas(
        _shard_index, "size int, shard long, ids binary, which binary, vectors binary, graph binary")
    index = written(index, "vector_index")

    asked = usable(queries)
    blocks = -(-asked.count() // QUERIES) or 1
    asked = asked.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    asked = asked.withColumn("part", F.floor(F.col("block") / BLOCKS)).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    parts = -(-blocks // BLOCKS)
    index = index.withColumn("block", F.lit(-1).cast("long")).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    keys = ["size", "shard", "part"]
    visits = index.unionByName(asked, allowMissingColumns=True).repartition(shards * parts, *keys).sortWithinPartitions(*keys, "block")
    with batches_of(spark, 8):
        found = written(visits.mapInArrow(lambda batches: _walks(batches, k), "query_id long, vec_id long, score double"), "nearest")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(embeddings, embeddings.where("vec_id % 50 = 0"))
