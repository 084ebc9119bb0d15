"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document is the set of its five-word shingles.  Two documents are linked when
their sets overlap by at least ``percent`` of their union.  The steps are:

1. Sketch every text: set size, a hash of the set, and a signature of 240
   symbols of 16 bits.  Equal sets are one node from here on.
2. Join signatures that differ in at most 23 of their first 60 symbols and in at
   most 60 of all 240 (23 of 48 and 75 where 80 % overlap is asked for).  The first 60 form 12 chunks of 5.  With 23 errors over 12
   chunks one chunk has at most one (pigeonhole), so leaving out each symbol of
   each chunk in turn gives 60 keys of which two such signatures share at least
   one: no pair is missed.  A pair at 85 % overlap differs in 15 % of the symbols
   on average, and passes either bound with a probability of about one in 50,000.
   Chunks get shorter as ``percent`` falls, so that this holds for any value.
3. Confirm pairs on the full shingle sets.

A bucket of many nodes is not expanded into rows for all pairs.  First each node
meets the bucket's smallest node, which joins most copies of a text into one
component.  Only where a bucket still holds several components do its other
members meet, in blocks of bounded size, and only pairs of different components
under the signature distance are written.  No link between components is lost.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.scratch import TEXTS_AT_ONCE, batches_of, discard, give_back, runs, written
from signalframe.llm.words import blocks, mixed, shingles, text_bytes, words
from signalframe.operators.components import connected_components

WORDS = 5
CHUNKS = 12
SYMBOLS = 240
MOST_INDEXED = 2 * CHUNKS - 1
BLOCK = 2048
"""Members of a bucket that one task compares with as many others."""
SETS_AT_ONCE = 1000
"""Rows with full sets that a task holds at a time."""
_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, (2, SYMBOLS)).astype(np.uint64)


def shingle_sets(column: pa.Array):
    """Per row of a text column the sorted hashes of its distinct shingles, in blocks of rows."""
    offsets, data = text_bytes(column)
    for first, last in blocks(offsets):
        hashes, row = shingles(words(offsets[first : last + 1], data), WORDS)
        ends = np.searchsorted(row, np.arange(last - first + 1))
        yield [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of symbols a set; empty sets give zeros."""
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), SYMBOLS), np.uint16)
    if sizes.any():
        full = np.concatenate(sets)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        for k in range(SYMBOLS):
            least = np.minimum.reduceat((full ^ _RANDOM[0, k]) * (_RANDOM[1, k] | np.uint64(1)), starts)
            out[sizes > 0, k] = mixed(least) >> np.uint64(48)
    return out


def sketches(documents: DataFrame) -> DataFrame:
    """Per row its ``doc_id``, a hash of the text, set size, a 64-bit hash of the set and the signature; null text counts as empty."""

    def sketch(batches):
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch.column("text")):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(sets)),
                    batch.column("text_hash").slice(at, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    _set_keys(sets),
                    pa.array([x.tobytes() for x in _signatures(sets)], pa.binary()),
                ], ["doc_id", "text_hash", "n_shingles", "node", "signature"])
                at += len(sets)
        give_back()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sketch, "doc_id long, text_hash long, n_shingles long, node long, signature binary")


def chunk_width(percent: int) -> int:
    """Symbols of a chunk, five at most, so that a pair at ``percent`` has too many errors once in 40,000 times or less."""
    wrong = 1 - percent / 100

    def missed(width: int) -> float:
        n = CHUNKS * width
        return sum(comb(n, k) * wrong**k * (1 - wrong) ** (n - k) for k in range(MOST_INDEXED + 1, n + 1))

    return max((w for w in (3, 4, 5) if missed(w) <= 1 / 40_000), default=2)


def _keys(nodes: DataFrame, width: int) -> DataFrame:
    """Every node once for each chunk and each symbol left out of it."""

    def keys(batches):
        for batch in batches:
            symbols = _symbols(batch.column("signature"))[:, : CHUNKS * width].reshape(-1, CHUNKS, width)
            made = np.empty((len(symbols), CHUNKS, width), np.uint64)
            for out in range(width):
                rest = np.zeros((len(symbols), CHUNKS), np.uint64)
                for k in range(width):
                    if k != out:
                        rest = rest << np.uint64(16) | symbols[:, :, k]
                made[:, :, out] = mixed(rest ^ mixed(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(width) + np.uint64(out + 1)))
            node = np.repeat(batch.column("node").to_numpy(), CHUNKS * width)
            slot = np.tile(np.arange(CHUNKS * width, dtype=np.int8), len(symbols))
            yield pa.RecordBatch.from_arrays(
                [pa.array(made.reshape(-1).view(np.int64)), pa.array(slot), pa.array(node)], ["key", "slot", "node"])

    return nodes.select("node", "signature").mapInArrow(keys, "key long, slot byte, node long")


def _symbols(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def most_errors(percent: int) -> int:
    """Symbols in which signatures may differ: what a pair at ``percent`` expects and 4.3 standard deviations."""
    wrong = 1 - percent / 100
    return int(SYMBOLS * wrong + 4.3 * (SYMBOLS * wrong * (1 - wrong)) ** 0.5 + 0.5)


def _close(a: np.ndarray, b: np.ndarray, most: int, width: int) -> np.ndarray:
    """Which rows of ``b`` are under both distances from ``a``, a row or as many rows."""
    near = (a[..., : CHUNKS * width] != b[:, : CHUNKS * width]).sum(axis=1) <= MOST_INDEXED
    rows = np.flatnonzero(near)
    near[rows] = ((a if a.ndim == 1 else a[rows]) != b[rows]).sum(axis=1) <= most
    return near


def _first_slot(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """The first key that each pair of signatures shares."""
    wrong = (a[:, : CHUNKS * width] != b[:, : CHUNKS * width]).reshape(-1, CHUNKS, width)
    return np.argmax((wrong.sum(axis=2)[:, :, None] - wrong == 0).reshape(len(a), CHUNKS * width), axis=1)


def _across(placed: DataFrame, nodes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between different components within a bucket, each pair tested at its first common key.

    A first pass keeps the members that have a partner under the signature
    distance, a second one compares their full sets.  Neither writes pairs that
    are not links, so the rows stay in proportion to the members.
    """
    apart = placed.where("component != lead_component").select("key").distinct()
    sizes = placed.groupBy("key").agg(F.count(F.lit(1)).alias("m")).join(apart, "key", "left_semi")
    groups = F.ceil(F.col("m") / BLOCK)
    own = F.pmod(F.xxhash64("node"), groups)
    members = placed.join(sizes, "key").join(nodes.select("node", "signature"), "node").select(
        "key", "slot", "node", "component", "signature", own.alias("own"), F.explode(F.sequence(F.lit(0), groups - 1)).alias("other"))
    units = ["key", "low", "high"]
    members = members.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other")

    most, width = most_errors(percent), chunk_width(percent)

    def compare(table: pa.Table):
        """Positions ``i`` of a unit, each with those of its close partners that no earlier key brings together."""
        node, component, own = (table.column(c).to_numpy() for c in ("node", "component", "own"))
        low, high, slot = (table.column(c)[0].as_py() for c in ("low", "high", "slot"))
        symbols = _symbols(table.column("signature"))
        for i in np.flatnonzero(own == low):
            others = np.flatnonzero((own == high) & (component != component[i]) & ((node > node[i]) if low == high else True))
            others = others[_close(symbols[i], symbols[others], most, width)]
            others = others[_first_slot(np.broadcast_to(symbols[i], (len(others), SYMBOLS)), symbols[others], width) == slot]
            if len(others):
                yield i, others

    def partnered(batches):
        for table in runs(batches, units):
            keep = np.zeros(table.num_rows, bool)
            for i, others in compare(table):
                keep[i] = keep[others] = True
            if keep.any():
                yield from table.filter(pa.array(keep)).to_batches()

    def links(batches):
        for table in runs(batches, units):
            node = table.column("node").to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("set")]
            for i, others in compare(table):
                found = [k for k in others if _overlap(sets[i], sets[k], percent)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), node[i])), pa.array(node[found])], ["a", "b"])

    def by_unit(df: DataFrame) -> DataFrame:
        return df.repartition(*units).sortWithinPartitions(*units)

    active = written(by_unit(members).mapInArrow(partnered, members.schema), "partnered_members")
    sets = _full_sets(active.select("node").distinct(), nodes, documents)
    found = written(by_unit(active.join(sets.dropDuplicates(["node"]), "node")).mapInArrow(links, "a long, b long"), "more_links")
    discard(active, sets)
    return found


def _overlap(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _full_sets(wanted: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The shingle sets of some nodes, read again from one document each; where ids repeat, a node may come twice."""

    def read(batches):
        for batch in batches:
            for sets in shingle_sets(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [_set_keys(sets), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "set"])

    ids = nodes.join(wanted, "node", "left_semi").select(F.col("doc_id").alias("id")).distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.join(ids, texts["doc_id"].eqNullSafe(ids["id"]), "left_semi").select("text")
    return written(texts.mapInArrow(read, "node long, set binary"), "shingle_sets")


def _set_keys(sets: list[np.ndarray]) -> pa.Array:
    keys = [int(mixed(s).sum(dtype=np.uint64) + np.uint64(len(s))) for s in sets]
    return pa.array(np.array(keys, np.uint64).view(np.int64))


def _confirmed(near: DataFrame, nodes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets overlap enough."""

    def overlap(batches):
        for batch in batches:
            sets = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(c)] for c in ("sa", "sb"))
            yield batch.select(["a", "b"]).filter(pa.array([_overlap(x, y, percent) for x, y in zip(*sets)], pa.bool_()))

    sets = _full_sets(near.select(F.col("a").alias("node")).union(near.select("b")).distinct(), nodes, documents)
    links = written(_beside(near, sets.dropDuplicates(["node"]), "set").mapInArrow(overlap, "a long, b long"), "links")
    discard(sets)
    return links


def _beside(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Pairs with a value of either end as ``sa`` and ``sb``."""
    a = table.select(F.col("node").alias("a"), F.col(value).alias("sa"))
    b = table.select(F.col("node").alias("b"), F.col(value).alias("sb"))
    return pairs.join(b, "b").join(a, "a").select("a", "b", "sa", "sb")


def _under_distance(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    most, width = most_errors(percent), chunk_width(percent)

    def close(batches):
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(_close(_symbols(batch.column("sa")), _symbols(batch.column("sb")), most, width)))

    return _beside(pairs, nodes, "signature").mapInArrow(close, "a long, b long")


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included; ``kept`` marks the document that bears it.  A text
    without words has no shingles and stands alone.  ``text_hash`` finds the row
    again where ids repeat.  A repeated row is linked
    with its copy like any other; a null ``doc_id`` is ranked after all others.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    with batches_of(documents.sparkSession, TEXTS_AT_ONCE):
        rows = written(sketches(documents), "sketches")
    nodes = written(rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "signatures")
    keys = written(_keys(nodes, chunk_width(percent)), "signature_keys")
    buckets = keys.groupBy("key").agg(F.min("node").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(keys.join(buckets, "key"), "signature_buckets")
    discard(keys)

    first = members.where("node != lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    near = written(_under_distance(first, nodes, percent), "near_pairs")
    with batches_of(documents.sparkSession, SETS_AT_ONCE):
        links = _confirmed(near, nodes, documents, percent)
    groups = connected_components(links, "a", "b")

    of_lead = groups.select(F.col("node").alias("lead"), F.col("component").alias("lead_component"))
    placed = members.where("n > 2 and node != lead").join(groups, "node", "left").join(of_lead, "lead", "left").select(
        "key", "slot", "node", F.coalesce("component", "node").alias("component"),
        F.coalesce("lead_component", "lead").alias("lead_component"))
    placed = written(placed, "placed_members")
    with batches_of(documents.sparkSession, SETS_AT_ONCE):
        more = _across(placed, nodes, documents, percent)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), "a", "b")

    rooted = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = rooted.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(names, "component").select("node", "component_id")
    alone = F.col("n_shingles") == 0
    joined = rows.select("doc_id", "text_hash", "n_shingles", "node").join(named, "node", "left")
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    verdicts = written(joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash"), "near_duplicates")
    discard(rows, nodes, members, near, links, placed, more)
    return verdicts


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share at least 85 % of their shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
