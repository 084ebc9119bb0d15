"""Passages that several documents share, small differences included, by chaining of common word sequences.

1. Seeds: two runs of four words that follow each other, or stand one word apart.
   Both forms of a seed are equal, so texts share one around every changed,
   added or lost word that has four common words on either side.  Every seed of
   a text is used: with each fifth word changed, each change still gives one.
2. Each seed's home is the document with the smallest key among those that hold
   it.  The others match it there, so a passage in a million documents gives a
   million matches, not all pairs.
3. Matches between a document and a home are chained: both positions must rise,
   and gaps cost.  A Fenwick tree finds the best predecessor.  A match may stand
   alone, as its neighbours can have other homes.  Chains go on where those of
   all homes together cover enough adjoining words.  A phrase said many times
   over gives a chain each time; only as many go on as reach all of its words.
4. A chain is extended word by word at both ends and aligned; passages that
   agree in fewer than 80 % of their words are dropped.
5. Overlapping and adjoining passages of a document are merged, as parts of one
   may have different homes, and kept from 40 words on.

The home keeps its copy, so some document always retains the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.llm.scratch import TEXTS_AT_ONCE, batches_of, discard, free_name, give_back, release, whole_groups, written
from signalframe.llm.words import blocks, mixed, text_bytes, words

RUN_WORDS = 4
SEED_WORDS = 2 * RUN_WORDS
BUCKET_BYTES = 16 << 20
"""Text whose seeds one bucket holds; a task has one bucket in memory at a time."""
KEY_SLICES = 4
"""Parts of a bucket's keys that are sorted one after another, to hold less at a time."""
MATCHES = 1 << 18
STRIDE = 8
MOST_GAP = 32
GAP_COST = 0.1
TILE = 128
LEAST_WORDS = 40
LEAST_IDENTITY = 0.8


def row_key() -> F.Column:
    """Names a row by its id and text, so that null and repeated ids do no harm; equal rows share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _seeds(documents: DataFrame, buckets: int) -> DataFrame:
    """All seeds, packed by bucket: ``keys``, the steps from one ``position`` to the next, and rows with their numbers of seeds.

    A bucket keeps four bytes of a key.  In a bucket of five million seeds, one
    in a thousand meets a stranger so; it stands alone and leads to no passage.
    """

    def read(batches):
        for batch in batches:
            rows = batch.column("row").to_numpy()
            offsets, data = text_bytes(batch.column("text"))
            for begin, end in blocks(offsets):
                found = words(offsets[begin : end + 1], data)
                n = len(found.hash)
                if n < SEED_WORDS:
                    continue
                grams = found.hash.copy()
                for k in range(1, RUN_WORDS):
                    grams[: n - k] = mixed(grams[: n - k]) + found.hash[k:]
                keys, places = [], []
                for step in (RUN_WORDS, RUN_WORDS + 1):
                    at = np.arange(max(0, n - step - RUN_WORDS + 1))
                    at = at[found.row[at] == found.row[at + step + RUN_WORDS - 1]]
                    keys.append(mixed(mixed(grams[at]) + grams[at + step]))
                    places.append(at)
                key, place = np.concatenate(keys), np.concatenate(places)
                if not len(key):
                    continue
                bucket = ((key >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort((bucket << 32) | place, kind="stable")
                key, place, bucket = key[order], place[order], bucket[order]
                row = found.row[place]
                position = (place - np.searchsorted(found.row, np.arange(end - begin))[row]).astype(np.uint32)
                edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(key))
                packed = []
                for a, b in zip(edges[:-1], edges[1:]):
                    first = np.flatnonzero(np.diff(row[a:b], prepend=-1))
                    steps = np.diff(position[a:b], prepend=np.uint32(0))
                    packed.append((int(bucket[a]), key[a:b].astype(np.uint32).tobytes(), _planes(steps),
                                   rows[begin:end][row[a:b][first]].tobytes(), _planes(np.diff(first, append=b - a).astype(np.uint32))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*packed), [pa.int64()] + [pa.binary()] * 4)], ["bucket", "keys", "steps", "rows", "counts"])
        give_back()

    return documents.select(row_key().alias("row"), "text").mapInArrow(read, "bucket long, keys binary, steps binary, rows binary, counts binary")


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers as their lowest bytes, then the next ones: small numbers compress well."""
    return values.view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.uint32)[:, 0]


def _matches(batches):
    """Places of seeds in documents other than their homes, from sorted buckets."""
    for cells in _buckets(batches):
        keys = np.concatenate([np.frombuffer(c[0], np.uint32) for c in cells])
        positions = np.concatenate([np.cumsum(_numbers(c[1]), dtype=np.uint32) for c in cells])
        names = np.concatenate([np.frombuffer(c[2], np.int64) for c in cells])
        owners = np.repeat(np.arange(len(names), dtype=np.int32), np.concatenate([_numbers(c[3]) for c in cells]))
        cells.clear()
        for part in range(KEY_SLICES):
            of = np.flatnonzero(keys % KEY_SLICES == part)
            key = keys[of]
            order = np.argsort(key)
            key = key[order]
            same = key[1:] == key[:-1]
            repeated = np.append(same, False) | np.append(False, same)
            of, key = of[order[repeated]], key[repeated]
            if not len(key):
                continue
            row, position = names[owners[of]], positions[of]
            order = np.lexsort((position, row, key))
            key, row, position = key[order], row[order], position[order].astype(np.int32)
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            home = np.repeat(first, np.diff(first, append=len(key)))
            other = np.flatnonzero(row != row[home])
            other = other[np.lexsort((position[other], row[home[other]], row[other]))]  # rows that resemble their neighbours compress well
            for k in range(0, len(other), MATCHES):
                at = other[k : k + MATCHES]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row[at], row[home[at]], position[at], position[home[at]])], ["row", "home", "position", "home_position"])


def _buckets(batches):
    """The packed seeds of one bucket after another."""
    held, number = [], None
    for batch in batches:
        columns = [batch.column(c) for c in ("keys", "steps", "rows", "counts")]
        for i, bucket in enumerate(batch.column("bucket").to_pylist()):
            if bucket != number and held:
                yield held
                held = []
            number = bucket
            held.append([c[i].as_buffer() for c in columns])
    if held:
        yield held
    give_back()


def chain(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Split matches ``(x, y)``, sorted by ``x``, into chains in which both positions rise; returns their indices.

    A match adds ``SEED_WORDS``; a step costs ``GAP_COST`` per word of its gaps.
    The best chains come first, and a match belongs to one chain.
    """
    if (np.diff(x) > 0).all() and (np.diff(y) > 0).all():
        return _without_gaps(x, y, np.arange(len(x)))
    rank = np.unique(y, return_inverse=True)[1] + 1
    tree = [(-np.inf, -1)] * (int(rank.max()) + 1)
    score, parent = np.zeros(len(x)), np.full(len(x), -1)
    done = 0
    for i in range(len(x)):
        while x[done] < x[i]:  # matches at the same place cannot follow each other
            at, value = int(rank[done]), (score[done] + GAP_COST * (x[done] + y[done]), done)
            while at < len(tree):
                tree[at] = max(tree[at], value)
                at += at & -at
            done += 1
        best, at = (-np.inf, -1), int(rank[i]) - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gained = best[0] - GAP_COST * (x[i] + y[i])
        score[i] = SEED_WORDS + max(0.0, gained)
        parent[i] = best[1] if gained > 0 else -1
    used, out = np.zeros(len(x), bool), []
    for i in np.argsort(-score, kind="stable"):
        path = []
        while i >= 0 and not used[i]:
            used[i] = True
            path.append(i)
            i = parent[i]
        if path:
            out += _without_gaps(x, y, np.array(path[::-1]))
    return out


def _without_gaps(x: np.ndarray, y: np.ndarray, path: np.ndarray) -> list[np.ndarray]:
    wide = (np.diff(x[path]) > MOST_GAP) | (np.diff(y[path]) > MOST_GAP)
    return np.split(path, np.flatnonzero(wide) + 1)


def _thinned(row: np.ndarray, home: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Indices of sorted matches without repeats; of a run of adjoining ones, its ends and each eighth."""
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(home) != 0) | (np.diff(x) != 0) | (np.diff(y) != 0)
    kept = np.flatnonzero(new)
    row, home, x, y = row[kept], home[kept], x[kept], y[kept]
    starts = np.ones(len(kept), bool)
    starts[1:] = (np.diff(row) != 0) | (np.diff(home) != 0) | (np.diff(x) != 1) | (np.diff(y) != 1)
    first = np.flatnonzero(starts)
    within = np.arange(len(kept)) - np.repeat(first, np.diff(first, append=len(kept)))
    return kept[(within % STRIDE == 0) | np.append(starts[1:], True)]


def _covering(rows: list[tuple], least_words: int) -> list[tuple]:
    """The chains of one document that, with those they touch, cover enough words."""
    out, island, reach = [], [], -1
    for chained in [*sorted(rows, key=lambda r: r[2]), None]:
        if island and (chained is None or chained[2] > reach + RUN_WORDS):
            if reach + RUN_WORDS - island[0][2] >= least_words:
                out += island
            island = []
        if chained:
            reach = max(reach, chained[3] + RUN_WORDS + 1) if island else chained[3] + RUN_WORDS + 1
            island.append(chained)
    return out


def _sufficient(chains: list[tuple]) -> list[tuple]:
    """Of chains that match one place of a home again and again, enough to reach all their words.

    Those kept start at most ``SEED_WORDS`` apart, which is what each covers, unless the text has a wider gap there.
    """
    series: dict[tuple, list[tuple]] = {}
    for chained in chains:
        row, home, start, end, *place = chained
        series.setdefault((row, home, end - start, *place), []).append(chained)
    out = []
    for same in series.values():
        out.append(same[0])
        for chained, after in zip(same[1:], [*same[2:], None]):
            if after is None or after[2] > out[-1][2] + SEED_WORDS:
                out.append(chained)
    return out


def _chains(batches, least_words: int):
    names = ["row", "home", "start", "end", "home_start", "home_end"]
    for table in whole_groups(batches, "row"):
        columns = [table.column(c).to_numpy() for c in ("row", "home", "position", "home_position")]
        kept = _thinned(*columns)
        row, home, x, y = (c[kept] for c in columns)
        edges = np.concatenate([[0], np.flatnonzero((np.diff(row) != 0) | (np.diff(home) != 0)) + 1, [len(row)]])
        rows, own = [], []
        for a, b in zip(edges[:-1], edges[1:]):
            if own and own[0][0] != row[a]:
                rows += _sufficient(_covering(own, least_words))
                own = []
            for path in chain(x[a:b].astype(np.int64), y[a:b].astype(np.int64)) if b - a > 1 else [[0]]:
                i, j = a + path[0], a + path[-1]
                own.append((row[a], home[a], x[i], x[j] + RUN_WORDS, y[i], y[j] + RUN_WORDS))
        rows += _sufficient(_covering(own, least_words))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def _tiles(documents: DataFrame) -> DataFrame:
    """All texts as runs of 128 words, two bytes of hash a word."""

    def read(batches):
        for batch in batches:
            keys = batch.column("row").to_numpy()
            offsets, data = text_bytes(batch.column("text"))
            for begin, end in blocks(offsets):
                found = words(offsets[begin : end + 1], data)
                codes = found.hash.astype(np.uint16)
                bounds = np.searchsorted(found.row, np.arange(end - begin + 1))
                cuts = [(keys[begin + k], (i - bounds[k]) // TILE, codes[i : min(i + TILE, bounds[k + 1])].tobytes())
                        for k in range(end - begin) for i in range(bounds[k], bounds[k + 1], TILE)]
                if cuts:
                    row, tile, content = zip(*cuts)
                    yield pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(tile, pa.int64()), pa.array(content, pa.binary())], ["row", "tile", "codes"])

    return documents.select(row_key().alias("row"), "text").mapInArrow(read, "row long, tile long, codes binary")


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit for each item of ``a``."""
    places: dict = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | (1 << i)
    full = (1 << len(a)) - 1
    open_bits = full
    for item in b:
        hit = open_bits & places.get(item, 0)
        open_bits = ((open_bits + hit) | (open_bits - hit)) & full
    return len(a) - open_bits.bit_count()


def extend(a: list, b: list, i: int, j: int, step: int) -> tuple[int, int]:
    """Walk from ``a[i]`` and ``b[j]`` while words agree; one changed, added or lost word is passed if four agree behind it."""

    def agree(p: int, q: int, n: int) -> bool:
        return all(0 <= p + step * k < len(a) and 0 <= q + step * k < len(b) and a[p + step * k] == b[q + step * k] for k in range(n))

    while True:
        while 0 <= i < len(a) and 0 <= j < len(b) and a[i] == b[j]:
            i, j = i + step, j + step
        for di, dj in ((1, 1), (1, 0), (0, 1)):
            if agree(i + di * step, j + dj * step, 4):
                i, j = i + di * step, j + dj * step
                break
        else:
            return i, j


def _aligned(batches):
    """The chains of sorted tiles, extended and measured; ``side`` 0 is the document, 1 the home."""
    names = ["row", "home", "start", "end", "identity"]
    for table in whole_groups(batches, "chain"):
        chain_id, side, tile = (table.column(c).to_numpy() for c in ("chain", "side", "tile"))
        edges = np.append(np.flatnonzero(np.diff(chain_id, prepend=~chain_id[0])), len(chain_id))
        codes, rows = table.column("codes"), []
        for p, q in zip(edges[:-1], edges[1:]):
            texts, first = [], []
            for s in (0, 1):
                own = [k for k in range(p, q) if side[k] == s]
                own = [k for n, k in enumerate(own) if not n or tile[k] != tile[own[n - 1]]]  # repeated rows bring tiles twice
                texts.append(np.frombuffer(b"".join(codes[k].as_py() for k in own), np.uint16).tolist())
                first.append(int(tile[own[0]]) * TILE if own else 0)
            row, home, start, end, home_start, home_end = (table.column(c)[int(p)].as_py() for c in ("row", "home", "start", "end", "home_start", "home_end"))
            a, b = texts
            i, j = extend(a, b, start - first[0], home_start - first[1], -1)
            i_end, j_end = extend(a, b, end - first[0] - 1, home_end - first[1] - 1, 1)
            a, b = a[i + 1 : i_end], b[j + 1 : j_end]
            rows.append((row, home, i + 1 + first[0], i_end + first[0], 1.0 if a == b else common_words(a, b) / max(len(a), len(b), 1)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def shared_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages that a document has in common with another one, which keeps them.

    Returns ``doc_id``, ``start_word`` and ``end_word`` (exclusive, words between
    ASCII white space, from 0), ``n_words``, ``source_id`` (the document that
    keeps the longest part), ``identity`` (lowest share of equal words) and
    ``row``, the key of the row.  Null and short texts have no passages; equal
    rows under one id count as one document.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    seeds = _seeds(documents, size // BUCKET_BYTES + 16)
    with batches_of(documents.sparkSession, TEXTS_AT_ONCE):
        matches = written(seeds.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            _matches, "row long, home long, position int, home_position int"), "matches")
    release(documents.sparkSession)
    chains = matches.repartition("row").sortWithinPartitions("row", "home", "position", "home_position").mapInArrow(
        lambda batches: _chains(batches, least_words), "row long, home long, start long, end long, home_start long, home_end long")
    chains = written(chains.withColumn("chain", F.monotonically_increasing_id()), "chains")
    discard(matches)
    release(documents.sparkSession)

    def side(n: int, row: str, start: str, end: str) -> DataFrame:
        low = F.greatest(F.lit(0), F.floor((F.col(start) - MOST_GAP) / TILE))
        return chains.select("*", F.lit(n).alias("side"), F.col(row).alias("of"), F.explode(
            F.sequence(low, F.floor((F.col(end) + MOST_GAP) / TILE))).alias("tile"))

    wanted = side(0, "row", "start", "end").unionByName(side(1, "home", "home_start", "home_end"))
    tiles = _tiles(documents).withColumnRenamed("row", "of")
    aligned = wanted.join(tiles, ["of", "tile"]).repartition("chain").sortWithinPartitions("chain", "side", "tile").mapInArrow(
        _aligned, "row long, home long, start long, end long, identity double")
    aligned = aligned.where(F.col("identity") >= LEAST_IDENTITY)

    by_row = Window.partitionBy("row").orderBy("start", "end", "home")
    reach = F.max("end").over(by_row.rowsBetween(Window.unboundedPreceding, -1))
    islands = aligned.withColumn("fresh", (F.coalesce(reach, F.lit(-1)) < F.col("start") - 1).cast("int")).withColumn(
        "island", F.sum("fresh").over(by_row.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("row", "island").agg(
        F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("identity").alias("identity"),
        F.max_by("home", F.struct(F.col("end") - F.col("start"), "home")).alias("home"))
    with batches_of(documents.sparkSession, TEXTS_AT_ONCE):
        merged = written(merged.where(F.col("end_word") - F.col("start_word") >= least_words), "passages")
    discard(chains)
    ids = documents.select(row_key().alias("row"), "doc_id").join(
        merged.select("row").union(merged.select("home")).distinct(), "row", "left_semi").distinct()
    sources = ids.select(F.col("row").alias("home"), F.col("doc_id").alias("source_id"))
    return merged.join(ids, "row").join(sources, "home").select(
        "doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "source_id", "identity", "row")


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Documents with their shared passages cut out; ``n_chars``, where there is one, follows the text.

    A document of which nothing is left goes; every other row stays, with all its columns.
    """
    cuts = passages.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start_word", "end_word"))).alias("cuts"))

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for value, own in zip(text, spans):
            if own is None or value is None:
                out.append(value)
                continue
            offsets, data = text_bytes(pa.array([value]))
            found = words(offsets, data)
            starts, at, kept = np.append(found.start, len(data)), 0, []
            for span in own:
                kept.append(data[at : starts[span["start_word"]]].tobytes())
                at = starts[span["end_word"]]
            out.append(b"".join([*kept, data[at:].tobytes()]).decode())
        return pd.Series(out, dtype=object)

    row, own = (free_name(n, documents.columns) for n in ("row", "cuts"))
    joined = documents.withColumn(row, row_key()).join(cuts.select(F.col("row").alias(row), F.col("cuts").alias(own)), row, "left")
    touched = F.col(own).isNotNull()
    changed = joined.withColumn("text", F.when(touched, cut("text", own)).otherwise(F.col("text")))
    changed = changed.where(~touched | F.col("text").rlike(r"[^\t-\r ]"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(touched, length).otherwise(F.col("n_chars")))
    return changed.select(*documents.columns)


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """Every passage of ``documents`` that another document keeps."""
    return shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row")
