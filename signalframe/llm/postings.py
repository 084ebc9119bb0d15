"""An inverted index of whole texts, in shards of documents that are searched apart.

A shard holds some megabytes of text: its documents, its distinct terms and,
term after term, where each stands.  Shards are rows of a written table, so
Spark deals them out, a lost executor reads them again, and one index answers
any number of searches.  Terms are runs of ASCII letters, digits and non-ASCII
characters, A-Z lower-cased, and known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.scratch import written
from signalframe.llm.words import ALPHANUMERIC, blocks, text_bytes, words

SHARD_BYTES = 8 << 20
"""Text of one shard; a longer document has its own."""
QUERY_BYTES = 4 << 20
"""Text of queries that is held in memory at a time; more are searched in further passes."""
_COLUMNS = ["ids", "sizes", "terms", "counts", "places", "times"]
_TYPES = [pa.list_(pa.int64())] + [pa.binary()] * 5


class Shard(NamedTuple):
    """``places[first[t]:first[t + 1]]`` are those of ``terms[t]``: word numbers, or document rows with their ``times``."""

    ids: pa.Array
    bounds: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    places: np.ndarray
    times: np.ndarray


class Queries(NamedTuple):
    """Query texts as numbers into their sorted distinct ``terms``, ``bounds`` apart."""

    ids: list
    terms: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


def _packed(values: np.ndarray) -> bytes:
    """Steps between neighbours, lowest bytes first, which compress well."""
    return np.diff(values.astype(np.uint32), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32)[:, 0]
    return np.cumsum(steps, dtype=np.uint32).astype(np.int64)


def indexed(documents: DataFrame, positions: bool) -> DataFrame:
    """Write the index of ``doc_id`` and ``text``; ``positions`` keeps every place, else each document has its count.

    Null texts have no terms; every row is a document of its own.
    """

    def build(batches):
        for batch in batches:
            offsets, data = text_bytes(batch.column("text"))
            for begin, end in blocks(offsets, SHARD_BYTES):
                found = words(offsets[begin : end + 1], data, ALPHANUMERIC)
                sizes = np.bincount(found.row, minlength=end - begin)
                order = np.argsort(found.hash, kind="stable")
                term, place = found.hash[order], order
                times = np.zeros(0, np.int64)
                if not positions:
                    place = found.row[order]
                    start = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (place[1:] != place[:-1]))[: len(term)])
                    times = np.diff(start, append=len(term))
                    term, place = term[start], place[start]
                first = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
                row = ([batch.column("doc_id")[begin:end].to_pylist()], [sizes.astype(np.int32).tobytes()], [term[first].tobytes()],
                       [np.diff(first, append=len(term)).astype(np.int32).tobytes()], [_packed(place)], [_packed(times)])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, _TYPES)], _COLUMNS)

    shards = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        build, "ids array<long>, sizes binary, terms binary, counts binary, places binary, times binary")
    return written(shards.withColumn("shard", F.monotonically_increasing_id()), "postings")


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Shard]]:
    """The shards of index rows, with their numbers."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, sizes, terms, counts, places, times = (batch.column(c)[i] for c in _COLUMNS)
            sizes, counts = (np.frombuffer(x.as_buffer(), np.int32) for x in (sizes, counts))
            yield batch.column("shard")[i].as_py(), Shard(
                ids.values, np.append(0, np.cumsum(sizes, dtype=np.int64)), np.frombuffer(terms.as_buffer(), np.uint64),
                np.append(0, np.cumsum(counts, dtype=np.int64)), _unpacked(places.as_buffer()), _unpacked(times.as_buffer()))


def looked_up(shard: Shard, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of ``terms`` in a shard and how many entries each has there, 0 for those it lacks."""
    if not len(shard.terms):
        return np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64)
    at = np.minimum(np.searchsorted(shard.terms, terms), len(shard.terms) - 1)
    return at, np.where(shard.terms[at] == terms, np.diff(shard.first)[at], 0)


def query_blocks(items: DataFrame, key: str) -> Iterator[Queries]:
    """Query texts in blocks of bounded size; equal rows count once, null and wordless texts not at all."""
    items = written(items.select(key, "text").where(F.length("text") > 0).distinct(), "queries")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // QUERY_BYTES + 1
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("text", F.col(key)), F.lit(count)) == k).toArrow()
        found = words(*text_bytes(rows.column("text")), ALPHANUMERIC)
        if len(found.hash):
            terms, numbers = np.unique(found.hash, return_inverse=True)
            yield Queries(rows.column(key).to_pylist(), terms, numbers, np.searchsorted(found.row, np.arange(rows.num_rows + 1)))
