"""Benchmark passages in training texts, from a positional inverted index.

1. Every word of the training texts goes into the index (``postings``).
2. Every ten consecutive words of a test item are a phrase.  In each shard,
   phrases with a word that the shard lacks are out at once.  For the others,
   the places of their rarest word, less its place in the phrase, are the
   possible starts; those of the next rarest are intersected with them, and so on.
3. A proximity search starts from the same places and lets a few other words
   stand between neighbours.

Test items are held in memory in blocks of bounded size; the index is read once
for each block.  Hits of all blocks are merged per document.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.postings import Queries, Shard, indexed, looked_up, query_blocks, shards
from signalframe.llm.scratch import written

WINDOW = 10
SLACK = 2


def phrases(queries: Queries, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every ``window`` consecutive words as rows of numbers, their lengths and items; shorter items are one phrase, filled up with -1."""
    size = np.diff(queries.bounds)
    count = np.where(size, np.maximum(size - window + 1, 1), 0)
    item = np.repeat(np.arange(len(size)), count)
    start = queries.bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    length = np.minimum(size[item], window)
    at = np.arange(window)
    numbers = np.where(at < length[:, None], queries.words[np.minimum(start[:, None] + at, len(queries.words) - 1)], -1)
    return numbers, length, item


class _Lists:
    """Places of the phrases' words in one shard."""

    def __init__(self, shard: Shard, terms: np.ndarray) -> None:
        self.at, self.count = looked_up(shard, terms)
        self.first, self.places = shard.first, shard.places
        self.keys = (np.repeat(np.arange(len(shard.terms)), np.diff(shard.first)) << 32) | shard.places

    def holds(self, term: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether each term stands at each place."""
        wanted = (self.at[term] << 32) | np.maximum(place, 0)
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return (self.keys[found] == wanted) & (place >= 0)

    def expanded(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of each term, with the number of the term's entry."""
        count = self.count[term]
        which = np.repeat(np.arange(len(term)), count)
        return which, self.places[self.first[self.at[term]][which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)]


def exact_places(lists: _Lists, numbers: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases and starts where all words of the phrase follow each other; ``order`` has their columns, rarest first."""
    which, place = lists.expanded(numbers[np.arange(len(numbers)), order[:, 0]])
    start = place - order[which, 0]
    for k in range(1, numbers.shape[1]):
        column = order[which, k]
        term = numbers[which, column]
        kept = (term < 0) | lists.holds(np.maximum(term, 0), start + column)
        which, start = which[kept], start[kept]
    return which, start


def near_places(lists: _Lists, numbers: np.ndarray, order: np.ndarray, bounds: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases and places of their rarest word from which the others follow in order, up to ``slack`` other words between two."""
    which, place = lists.expanded(numbers[np.arange(len(numbers)), order[:, 0]])
    document = np.searchsorted(bounds, place, "right")
    for side in (1, -1):
        runner, at = np.arange(len(which)), place
        for step in range(1, numbers.shape[1]):
            column = order[which[runner], 0] + side * step
            term = np.where((column >= 0) & (column < numbers.shape[1]), numbers[which[runner], column % numbers.shape[1]], -1)
            going = np.flatnonzero(term >= 0)
            found = [(runner << 32 | at)[term < 0]]
            for gap in range(1, slack + 2):
                there = at[going] + side * gap
                held = lists.holds(term[going], there)
                found.append(runner[going][held] << 32 | there[held])
            reached = np.unique(np.concatenate(found))
            runner, at = reached >> 32, reached & 0xFFFFFFFF
            inside = np.searchsorted(bounds, at, "right") == document[runner]
            runner, at = runner[inside], at[inside]
        left = np.unique(runner)
        which, place, document = which[left], place[left], document[left]
    return which, place


def phrase_hits(index: DataFrame, queries: Queries, window: int, slack: int) -> DataFrame:
    """Per document with hits: its ``shard`` and ``row``, the ``spans`` of words hit, ``items`` found and ``near_items``."""
    numbers, length, item = phrases(queries, window)
    names = np.array([str(i) if i is not None else "" for i in queries.ids], object)
    sent = index.sparkSession.sparkContext.broadcast((queries.terms, numbers, length, item, names))
    schema = pa.schema([("shard", pa.int64()), ("row", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])

    def search(batches):
        terms, numbers, length, item, names = sent.value
        for number, shard in shards(batches):
            lists = _Lists(shard, terms)
            count = np.where(numbers < 0, np.iinfo(np.int64).max, lists.count[numbers])
            alive = np.flatnonzero((count > 0).all(axis=1))
            if not len(alive):
                continue
            order = np.argsort(count[alive], axis=1, kind="stable")
            which, start = exact_places(lists, numbers[alive], order)
            row = np.searchsorted(shard.bounds, start, "right") - 1
            end = start + length[alive][which]
            inside = (start >= 0) & (end <= shard.bounds[np.minimum(row + 1, len(shard.bounds) - 1)])
            which, start, end, row = which[inside], start[inside], end[inside], row[inside]
            near, place = near_places(lists, numbers[alive], order, shard.bounds, slack)
            near_row = np.searchsorted(shard.bounds, place, "right") - 1
            spans, items, near_items = {}, {}, {}
            for i in np.lexsort((end, start)).tolist():
                own = spans.setdefault(int(row[i]), [])
                a, b = (int(x[i] - shard.bounds[row[i]]) for x in (start, end))
                if own and a <= own[-1]["end"]:
                    own[-1]["end"] = max(b, own[-1]["end"])
                else:
                    own.append({"start": a, "end": b})
            for found, rows, of in ((items, row, which), (near_items, near_row, near)):
                for r, i in np.unique(np.stack([rows, item[alive][of]]), axis=1).T.tolist():
                    found.setdefault(r, []).append(names[i])
            rows = sorted(spans.keys() | near_items.keys())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((
                    [number] * len(rows), rows, *([found.get(r, []) for r in rows] for found in (spans, items, near_items))), schema.types)], schema=schema)

    return index.mapInArrow(search, "shard long, row long, spans array<struct<start: long, end: long>>, items array<string>, near_items array<string>")


def contaminated_documents(documents: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """One row per document: which test items stand in it, and how many of its words are theirs.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  ``n_hit`` counts words inside any phrase of ``window`` item words
    (a shorter item is one phrase); ``n_items`` the items with such phrases,
    ``items_sha256`` the hash of their ids, sorted as strings and joined by
    commas.  ``n_near_items`` also counts items with a phrase whose words stand
    in order with up to ``slack`` others between two.  Null texts have no words;
    repeated rows each give a row; a null item id counts as empty text.
    """
    index = indexed(documents, positions=True)
    passes = [phrase_hits(index, queries, window, slack) for queries in query_blocks(items, "item_id")]

    def listed(batches):
        for batch in batches:
            for number, ids, sizes in zip(*(batch.column(c) for c in ("shard", "ids", "sizes"))):
                n = len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, number.as_py())), pa.array(np.arange(n)), ids.values,
                                                  pa.array(np.frombuffer(sizes.as_buffer(), np.int32).astype(np.int64))], ["shard", "row", "doc_id", "n_words"])

    rows = index.select("shard", "ids", "sizes").mapInArrow(listed, "shard long, row long, doc_id long, n_words long")
    nothing = "shard long, row long, spans array<struct<start: long, end: long>>, items array<string>, near_items array<string>"
    hits = reduce(DataFrame.unionByName, passes) if passes else documents.sparkSession.createDataFrame([], nothing)
    hits = written(hits, "hits").groupBy("shard", "row").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["reach"]))).alias("n"), F.greatest(a["reach"], s["end"]).alias("reach")),
        lambda a: a["n"])
    summary = hits.select("shard", "row", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.array_join("items", ",").alias("names"),
                          F.size("near_items").cast("long").alias("n_near_items"))
    zero = F.lit(0).cast("long")
    return rows.join(summary, ["shard", "row"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", zero).alias("n_hit"), F.coalesce("n_items", zero).alias("n_items"),
        F.sha2(F.coalesce("names", F.lit("")), 256).alias("items_sha256"), (F.coalesce("n_hit", zero) > 0).alias("contaminated"),
        F.coalesce("n_near_items", zero).alias("n_near_items"))


def benchmark_contamination(spark, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` in every document."""
    return contaminated_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
