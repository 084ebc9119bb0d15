"""The documents that answer a text query best, scored term after term with a limit on accumulators.

1. An index keeps, for each term of a shard, its documents and their counts.
2. One pass over it counts documents, terms and the documents of each query term.
3. In each shard a query takes its terms in turn, the rarest first.  A document
   gets an accumulator when a term meets it, until the terms left could not lift
   a new one to the k-th best score so far; then only those that have one are
   updated, to their exact scores.  A task carries its k-th best score on to its
   next shards, so most of these open few accumulators or none.
4. The best of all tasks are ranked.

A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` over ``N`` documents
with terms; a document of ``n`` terms gains ``weight * (10**9 * tf div (1000 * tf + 12 * m))``
with ``m = 75 + 25 * n * N div L``, ``L`` being all terms.  All but the logarithm is whole numbers.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.llm.postings import Queries, Shard, indexed, looked_up, query_blocks, shards
from signalframe.llm.scratch import written

BEST = 20
_NO_ID = np.iinfo(np.int64).min


def corpus_counts(index: DataFrame) -> tuple[int, int]:
    """Documents with at least one term, and all terms with repeats."""

    def count(batches):
        filled = total = 0
        for batch in batches:
            for sizes in batch.column("sizes"):
                sizes = np.frombuffer(sizes.as_buffer(), np.int32)
                filled, total = filled + int((sizes > 0).sum()), total + int(sizes.sum(dtype=np.int64))
        yield pa.RecordBatch.from_pydict({"filled": [filled], "total": [total]})

    row = index.select("sizes").mapInArrow(count, "filled long, total long").agg(F.sum("filled"), F.sum("total")).first()
    return row[0] or 0, row[1] or 0


def document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of a bounded number of terms; a task adds up its shards first."""
    sent = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        totals = np.zeros(len(sent.value), np.int64)
        for _, shard in shards(batches):
            totals += looked_up(shard, sent.value)[1]
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["term", "documents"])

    rows = index.mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    out = np.zeros(len(terms), np.int64)
    out[rows.column("term").to_numpy()] = rows.column("documents").to_numpy()
    return out


class _Gains:
    """What one occurrence of each query term adds to the documents of a shard, worked out on first use."""

    def __init__(self, shard: Shard, terms: np.ndarray, weights: np.ndarray, filled: int, total: int) -> None:
        self.shard, self.weights = shard, weights
        self.at, self.count = looked_up(shard, terms)
        self.length = 75 + 25 * np.diff(shard.bounds) * filled // max(total, 1)
        self.known: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The documents of a term, what it adds to each, and the most it adds."""
        if term not in self.known:
            a = self.shard.first[self.at[term]]
            rows, times = (x[a : a + self.count[term]] for x in (self.shard.places, self.shard.times))
            gain = self.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * self.length[rows]))
            self.known[term] = rows, gain, int(gain.max(initial=0))
        return self.known[term]


def scored(gains: _Gains, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among the ``k`` best, with exact scores.

    ``terms`` come rarest first; scores under ``least`` are of no use.
    """
    held = [(*gains.of(t), n) for t, n in zip(terms.tolist(), repeats.tolist()) if gains.count[t]]
    left = sum(most * n for _, _, most, n in held)
    score = np.zeros(len(gains.length), np.int64)
    opening = True
    for i, (rows, gain, most, n) in enumerate(held):
        if opening and i and len(score) >= k:
            least = max(least, int(np.partition(score, -k)[-k]))
        opening = opening and left >= least
        if not opening:
            if not i:
                break
            old = score[rows] > 0
            rows, gain = rows[old], gain[old]
        score[rows] += gain * n
        left -= most * n
    found = np.flatnonzero(score >= max(least, 1))
    return found, score[found]


def _best(index: DataFrame, queries: Queries, kind: str, filled: int, total: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task's shards for each query of a block."""
    documents = document_frequencies(index, queries.terms)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * d + 1))) for d in documents.tolist()], np.int64)
    asked = []
    for a, b in zip(queries.bounds[:-1], queries.bounds[1:]):
        terms, repeats = np.unique(queries.words[a:b], return_counts=True)
        order = np.argsort(documents[terms], kind="stable")
        asked.append((terms[order], repeats[order]))
    sent = index.sparkSession.sparkContext.broadcast((queries.terms, weights, asked))

    def search(batches):
        terms, weights, asked = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for _, shard in shards(batches):
            gains = _Gains(shard, terms, weights, filled, total)
            ids = shard.ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for q, (own, repeats) in enumerate(asked):
                before, score = best[q]
                rows, new = scored(gains, own, repeats, k, int(score[-1]) if len(score) == k else 1)
                if len(rows):
                    before, score = np.append(before, ids[rows]), np.append(score, new)
                    order = np.lexsort((before, -score))[:k]
                    best[q] = before[order], score[order]
        query = np.repeat(np.arange(len(asked)), [len(b[0]) for b in best])
        if len(query):
            found, score = (np.concatenate(x) for x in zip(*best))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found, mask=found == _NO_ID), pa.array(score)], ["query", "doc_id", "score"])

    names = index.sparkSession.createDataFrame(list(enumerate(queries.ids)), f"query long, item_id {kind}")
    return index.mapInArrow(search, "query long, doc_id long, score long").join(F.broadcast(names), "query")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each text of ``items``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    rank by ascending ``doc_id``, null first.  Null texts have no terms; each
    repeated document ranks by itself; equal items count once, and different
    texts under one id are ranked apart.
    """
    index = indexed(documents, positions=False)
    filled, total = corpus_counts(index)
    kind = items.schema["item_id"].dataType.simpleString()
    passes = [_best(index, queries, kind, filled, total, k).withColumn("block", F.lit(i)) for i, queries in enumerate(query_blocks(items, "item_id"))]
    if not passes:
        return documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    ranked = written(reduce(DataFrame.unionByName, passes), "ranked").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark, data_dir: str) -> DataFrame:
    """The documents most like each item of ``benchmark``."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
