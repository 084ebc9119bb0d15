"""Packing of tokenised documents into training sequences of a fixed length.

Pieces of equal length are interchangeable, so the plan is made on the number of
pieces of each length, at most ``capacity`` numbers whatever the corpus.  A gap
is closed exactly where one, two or three available lengths add up to it; what
is left is packed best fit, longest first.  The plan then says which ranks
within a length go to which sequences, and every piece looks up its own rank.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.llm.scratch import give_back, written
from signalframe.llm.word_ids import WordIds
from signalframe.llm.words import blocks, text_bytes

CAPACITY = 2048
SEPARATOR = 0
HELD = 1 << 19
"""Tokens that a task gathers, about, before it hands rows on."""
ENCODED = 1 << 13
"""Words given to the tokenizer at once; its results take many times their memory."""
TOKENIZER = "word_bpe_49k.json"
_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() and b != 39 for b in range(256)])


@cache
def _tokenizer(path: str):
    """The tokenizer of a file and a word cache over it, once a Python worker.

    The tokenizer splits at white space and between a letter and a mark other
    than an apostrophe, so a text's ids are those of its parts.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    closing = np.array([str(tokenizer.id_to_token(i)).endswith("</w>") for i in range(tokenizer.get_vocab_size())])

    def encode(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [encode_some(found[i : i + ENCODED]) for i in range(0, len(found), ENCODED)]
        return tuple(np.concatenate(x) for x in zip(*parts))

    def encode_some(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.array([w.isalpha() and w.isascii() for w in found])
        size, parts = np.zeros(len(found), np.int64), [None] * len(found)
        letters = np.flatnonzero(plain)
        if len(letters):  # each is one word to the tokenizer and ends in one closing token
            ids = np.array(tokenizer.encode(" ".join(found[i].decode() for i in letters), add_special_tokens=False).ids, np.uint32)
            for i, part in zip(letters, np.split(ids, np.flatnonzero(closing[ids])[:-1] + 1)):
                parts[i] = part
        others = np.flatnonzero(~plain)
        for i, made in zip(others, tokenizer.encode_batch_fast([found[i].decode() for i in others], add_special_tokens=False)):
            parts[i] = np.array(made.ids, np.uint32)
        size[:] = [len(p) for p in parts]
        return np.concatenate(parts), size

    return tokenizer, WordIds(encode, joints=(_LETTERS, _MARKS))


def token_ids(column: pa.Array, path: str):
    """The ids of each text of a column, in order; null counts as empty."""
    tokenizer, cached = _tokenizer(path)
    offsets, data = text_bytes(column)
    for first, last in blocks(offsets):
        ids, at = cached.rows(offsets[first : last + 1], data)
        special = b"<|" in data[offsets[first] : offsets[last]].tobytes()
        for k in range(last - first):
            if special and b"<|" in (raw := data[offsets[first + k] : offsets[first + k + 1]].tobytes()):
                yield np.array(tokenizer.encode(raw.decode(), add_special_tokens=False).ids, np.uint32)  # may name a special token
            else:
                yield ids[at[k] : at[k + 1]]


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every document's ids and a closing separator, cut into pieces of ``capacity`` where longer.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"] + ["ids"] * with_ids

    def cut(batches):
        part, seen = TaskContext.get().partitionId(), defaultdict(int)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), token_ids(batch.column("text"), tokenizer)):
                ids = np.append(ids, np.uint32(SEPARATOR))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.astype("<u4").tobytes()), part, seen[len(own)], own)[: len(names)])
                    seen[len(own)] += 1
                    held += len(own)
                if held > HELD:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)
        give_back()

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())][: len(names)]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long" + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


class _Plan:
    """Which pieces of each length go where, as runs of consecutive ranks and sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.capacity, self.given, self.sequences, self.runs = capacity, np.zeros(capacity + 1, np.int64), 0, []

    def put(self, length: int, n: int, sequence: int, offset: int) -> None:
        """Place ``n`` pieces of a length at ``offset`` of ``n`` sequences from ``sequence`` on."""
        self.runs.append((length, int(self.given[length]), sequence, offset))
        self.given[length] += n
        self.left[length] -= n

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths, longest first, that add up to ``gap``."""
        if self.left[gap]:
            return (gap,)
        there = np.flatnonzero(self.left[: gap + 1])
        if not len(there):
            return None
        pairs = there[there * 2 >= gap]
        if len(pairs := pairs[self.left[gap - pairs] > (pairs * 2 == gap)]):
            return int(pairs[-1]), gap - int(pairs[-1])
        for a in there[::-1]:
            if a * 3 < gap:
                break
            rest = gap - a
            b = there[(there <= min(a, rest)) & (there * 2 >= rest)]
            c = rest - b
            ok = (self.left[c] > 0) & (self.left[b] > (b == a)) & (self.left[c] > (c == b).astype(int) + (c == a))
            if ok.any():
                return int(a), int(b[ok][-1]), int(c[ok][-1])
        return None

    def exact(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                self.left[length] -= 1  # the piece to be completed is not available to itself
                parts = self.complement(self.capacity - length) if length < self.capacity else ()
                self.left[length] += 1
                if parts is None:
                    break
                wanted = (length, *parts)
                n = min(int(self.left[x]) // wanted.count(x) for x in set(wanted))
                offset = 0
                for x in wanted:
                    self.put(x, n, self.sequences, offset)
                    offset += x
                self.sequences += n

    def best_fit(self) -> None:
        open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space: (first sequence, sequences)
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                free = min((f for f, runs in open_runs.items() if f >= length and runs), default=None)
                if free is None:
                    free = self.capacity
                    new = -(-int(self.left[length]) // (free // length))
                    open_runs[free].append((self.sequences, new))
                    self.sequences += new
                first, many = open_runs[free].pop()
                n = min(many, int(self.left[length]))
                self.put(length, n, first, self.capacity - free)
                open_runs[free - length].append((first, n))
                if many > n:
                    open_runs[free].append((first + n, many - n))


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[pd.DataFrame, int]:
    """Runs ``(length, rank, sequence, offset)`` for a number of pieces of each length, and the sequences used."""
    plan = _Plan(counts, capacity)
    plan.exact()
    plan.best_fit()
    return pd.DataFrame(plan.runs, columns=["length", "rank", "sequence", "offset"], dtype="int64").sort_values(["length", "rank"]), plan.sequences


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that carry ``length``, ``part`` and ``nth``.

    Sequences are filled without gaps from offset 0 and hold at most ``capacity`` tokens.
    """
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs, _ = packing_plan(counts, capacity)
    length, rank, sequence, offset = (runs[c].to_numpy() for c in runs.columns)
    keys = (length << 48) | rank

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(size: pd.Series, own: pd.Series) -> pd.DataFrame:
        k = np.searchsorted(keys, (size.to_numpy() << 48) | own.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[k] + own.to_numpy() - rank[k], "offset": offset[k]})

    placed = pieces.join(ranks, ["length", "part"]).withColumn("_at", place("length", F.col("nth") + F.col("before")))
    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    return placed.select(*kept, "_at.sequence_id", "_at.offset")


def packed_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    Null text counts as empty: its document is a lone separator.  Repeated rows
    and null ids are packed like any other row.  An empty table gives no rows.
    ``with_ids`` adds the token ids themselves.  ``tokenizer`` is a file that
    every executor can read, by default the word-level one in ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(written(token_pieces(documents, path, capacity, with_ids), "token_pieces"), capacity)


def document_packing(spark, data_dir: str) -> DataFrame:
    """Where every piece of every document goes."""
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
