"""Spelling variants among the words of a corpus, by k-d trees over letter counts.

One inserted, lost or replaced letter changes a word's letter counts by two at
most: one letter more, one less.  So the words near a given one lie in a small
box around its counts, among those as long, one longer or one shorter.

1. Words are counted; the rare and the short go.
2. A bounded sample of words gives, for each length, the planes of a k-d tree
   whose leaves hold a bounded number of words each.  The sample only decides
   how evenly the leaves are filled.
3. Every word goes to its own leaf, and visits the others that its box touches.
4. A leaf builds a deeper tree of its words; those in the buckets that a word's
   box touches are compared letter by letter.
5. A word's form is its most frequent near word, if at least twice as frequent;
   forms are followed to their root by doubling steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.scratch import written

#: Latin letters up to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
SAMPLE = 100_000
"""Words that the upper planes are chosen by."""
LEAF_WORDS = 8_192
BUCKET_WORDS = 64
_KINDS = 64
_PAIRS = 1 << 22
_POWERS = np.multiply.accumulate(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))


def words_of(documents: DataFrame) -> DataFrame:
    """Each run of Latin letters in each text, A-Z lower-cased, with its ``doc_id``; null texts have none."""
    run = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    accented = F.col("word").rlike(r"[À-Þ]")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), run.alias("word")).withColumn(
        "word", F.when(accented, F.translate("word", capitals, capitals.lower())).otherwise(F.lower("word")))


def letters(words: pa.Array | np.ndarray, length: int) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words.tolist()).encode("utf-32-le"), np.uint32).reshape(-1, length)


def counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word; rare letters share a place, and 255 stands for more."""
    at = (codes & (_KINDS - 1)) + np.arange(len(codes))[:, None] * _KINDS
    return np.minimum(np.bincount(at.ravel(), minlength=len(codes) * _KINDS), 255).astype(np.uint8).reshape(-1, _KINDS)


def grown(points: np.ndarray, size: int) -> tuple[list[tuple], list[np.ndarray]]:
    """A k-d tree: nodes ``(letter, cut, low, high)``, with letter -1 and the number of the leaf for leaves, and their members.

    A leaf has more than ``size`` members only if their counts are all equal.
    """
    nodes, leaves, todo = [None], [], [(0, np.arange(len(points)))]
    while todo:
        node, own = todo.pop()
        spread = points[own].astype(np.float32).var(axis=0) if len(own) > size else np.zeros(1)
        letter = int(spread.argmax())
        if not spread[letter]:
            nodes[node] = (-1, len(leaves), 0, 0)
            leaves.append(own)
            continue
        values = points[own, letter]
        cut = int(values.mean())
        nodes[node] = (letter, cut, len(nodes), len(nodes) + 1)
        todo += [(len(nodes), own[values <= cut]), (len(nodes) + 1, own[values > cut])]
        nodes += [None, None]
    return nodes, leaves


def touched(nodes: list[tuple], points: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves with the points whose boxes reach them: up to ``more`` letters added and ``less`` taken away, 1 at most."""
    todo = [(0, np.arange(len(points)), np.full(len(points), more, np.int16), np.full(len(points), less, np.int16))]
    while todo:
        node, own, up, down = todo.pop()
        letter, cut, low, high = nodes[node]
        if letter < 0:
            yield cut, own
            continue
        above = points[own, letter].astype(np.int16) - cut
        for child, up_left, down_left in ((low, up, down - np.maximum(above, 0)), (high, up - np.maximum(1 - above, 0), down)):
            inside = (up_left >= 0) & (down_left >= 0)
            if inside.any():
                todo.append((child, own[inside], up_left[inside], down_left[inside]))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b``, row by row, differ by exactly one letter; ``a`` is as long as ``b`` or one longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    wrong, wrong_back = a[:, :-1] != b, (a[:, 1:] != b)[:, ::-1]
    length = b.shape[1]
    ahead, behind = (np.where(w.any(axis=1), w.argmax(axis=1), length) for w in (wrong, wrong_back))
    return ahead + behind >= length


def _halves(codes: np.ndarray, shorter: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a word's beginning and end; two near words, the shorter one of that length, share one of them."""
    half = shorter // 2
    power = np.resize(_POWERS, shorter)
    return codes[:, :half].astype(np.uint64) @ power[:half], codes[:, codes.shape[1] - shorter + half :].astype(np.uint64) @ power[half:shorter]


class Leaf:
    """The words of one leaf, the most frequent first, then in code-point order."""

    def __init__(self, words: pa.Array, n: np.ndarray) -> None:
        order = pc.sort_indices(pa.table({"word": words, "n": n}), [("n", "descending"), ("word", "ascending")])
        self.words, self.n = words.take(order), n[order.to_numpy()]
        self.length = len(words[0].as_py())
        self.codes = letters(self.words, self.length)
        self.nodes, self.buckets = grown(counts(self.codes), BUCKET_WORDS)

    def near(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length: how many of the leaf's are near, and the number of the first of them, or that of none."""
        longer = codes.shape[1] - self.length
        found, first = np.zeros(len(codes), np.int64), np.full(len(codes), len(self.n))
        shorter = min(codes.shape[1], self.length)
        asked, held = _halves(codes, shorter), _halves(self.codes, shorter)
        for bucket, which in touched(self.nodes, counts(codes), more=int(longer <= 0), less=int(longer >= 0)):
            own = self.buckets[bucket]
            step = max(1, _PAIRS // len(own))
            for k in range(0, len(which), step):
                some = which[k : k + step]
                i, j = np.nonzero((asked[0][some][:, None] == held[0][own]) | (asked[1][some][:, None] == held[1][own]))
                i, j = some[i], own[j]
                a, b = codes[i], self.codes[j]
                near = one_edit(a, b) if longer >= 0 else one_edit(b, a)
                i, j = i[near], j[near]
                found += np.bincount(i, minlength=len(found))
                np.minimum.at(first, i, j)
        return found, first


def _visits(planes: dict[int, tuple[int, list[tuple]]]):
    """Sends each word to its own leaf (``guest`` false) and to those its box touches."""

    def send(batches):
        for batch in batches:
            lengths = pc.utf8_length(batch.column("word")).to_numpy()
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                points = counts(letters(batch.column("word").take(rows), length))
                home = np.zeros(len(rows), np.int64)
                for shift, more, less in ((0, 0, 0), (0, 1, 1), (1, 1, 0), (-1, 0, 1)):
                    base, nodes = planes.get(length + shift, (-length - shift, [(-1, 0, 0, 0)]))
                    for leaf, own in touched(nodes, points, more, less):
                        if not (more or less):
                            home[own] = base + leaf
                        elif not shift:
                            own = own[home[own] != base + leaf]
                        part = batch.take(rows[own])
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), base + leaf)), pa.array(np.full(len(own), bool(more or less))), *part.columns],
                                                         ["leaf", "guest", "word", "n"])

    return send


def _neighbours(batches):
    """Near words within sorted leaves; a leaf's own words come first, and guests are answered as they pass."""
    leaf, number, own = None, None, []

    def answer(words: pa.Array, n: np.ndarray, always: bool):
        lengths = pc.utf8_length(words).to_numpy()
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            near, first = leaf.near(letters(words.take(rows), length))
            kept = np.flatnonzero((near > 0) | always)
            best = pa.array(first[kept], mask=near[kept] == 0)
            yield pa.RecordBatch.from_arrays([words.take(rows[kept]), pa.array(n[rows[kept]]), pa.array(near[kept]), leaf.words.take(best), pa.array(leaf.n).take(best)],
                                             ["word", "n", "n_near", "form", "form_n"])

    def settle():
        nonlocal leaf, own
        if own:
            words, n = pa.concat_arrays([w for w, _ in own]), np.concatenate([n for _, n in own])
            leaf, own = Leaf(words, n), []
            yield from answer(words, n, True)

    for batch in batches:
        of, guest, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("leaf", "guest", "n"))
        edges = [0, *(np.flatnonzero((of[1:] != of[:-1]) | (guest[1:] != guest[:-1])) + 1).tolist(), len(of)]
        for a, b in zip(edges[:-1], edges[1:]):
            if a == b:
                continue
            if of[a] != number:
                yield from settle()
                leaf, number = None, of[a]
            words = batch.column("word").slice(a, b - a)
            if not guest[a]:
                own.append((words, n[a:b]))
                continue
            yield from settle()
            if leaf:
                yield from answer(words, n[a:b], False)
    yield from settle()


def _planes(vocabulary: DataFrame, total: int, leaf_words: int) -> dict[int, tuple[int, list[tuple]]]:
    """For each length, the number of its first leaf and the nodes of its upper tree."""
    share = min(1.0, SAMPLE / max(total, 1))
    sample = vocabulary.select("word").sample(share, seed=1).toArrow().column("word").combine_chunks()
    lengths = pc.utf8_length(sample).to_numpy()
    size = max(int(leaf_words * share), 16 if share < 1 else 1)
    out, first = {}, 1
    for length in np.unique(lengths).tolist():
        nodes, leaves = grown(counts(letters(sample.filter(pa.array(lengths == length)), length)), size)
        out[length] = first, nodes
        first += len(leaves)
    return out


def _rooted(forms: DataFrame) -> DataFrame:
    """Each word that has a form, with the last one that its forms lead to; every step doubles the way."""
    at = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("further"))
        at = written(at.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if at.where("moved").isEmpty():
            return at.select("word", "root")
        at = at.select("word", "root")


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, leaf_words: int = LEAF_WORDS) -> DataFrame:
    """One row per distinct ``word`` of enough letters and occurrences, with the word that it is likely a variant of.

    ``n`` counts its occurrences, ``n_near`` the words that differ from it by one
    inserted, lost or replaced letter.  ``form`` is the most frequent of these
    (then the first in code-point order) if at least twice as frequent, with its
    count ``form_n``, else null; ``root`` is where forms lead to, or the word
    itself.  Null words are left out; other columns are ignored.
    """
    vocabulary = words.where(F.length("word") >= max(least_letters, 1)).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = written(vocabulary.where(F.col("n") >= least_count), "vocabulary")
    sent = vocabulary.mapInArrow(_visits(_planes(vocabulary, vocabulary.count(), leaf_words)), "leaf long, guest boolean, word string, n long")
    found = sent.repartition("leaf").sortWithinPartitions("leaf", "guest").mapInArrow(
        _neighbours, "word string, n long, n_near long, form string, form_n long")
    best = found.groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"),
        F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form"))).alias("best"))
    wins = -F.col("best.rank") >= 2 * F.col("n")
    variants = written(best.select("word", "n", "n_near", F.when(wins, F.col("best.form")).alias("form"),
                                   F.when(wins, -F.col("best.rank")).alias("form_n")), "variants")
    return variants.join(_rooted(variants.where(F.col("form").isNotNull())), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
