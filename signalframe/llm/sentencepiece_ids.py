"""SentencePiece models run by the ``tokenizers`` library.

The model file is a protobuf message.  Its pieces, scores and normaliser are
read from it and put together again: the character map, the marker for spaces,
a unigram or byte-pair model, and bytes for characters without a piece.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.word_ids import WordIds
from signalframe.llm.words import blocks, byte_codes, text_bytes

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, BYTE = 2, 3, 6
AT_ONCE = 1 << 13
"""Words given to the tokenizer, which uses several threads, at once."""


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    pieces: list[Piece]
    kind: int
    character_map: bytes
    prefix: bool
    squeeze: bool


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and raw values of a protobuf message's fields."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


def parsed(model: bytes) -> PieceModel:
    """Pieces and settings of a SentencePiece model; absent settings have the format's defaults."""
    pieces, trainer, normalizer = [], {}, {}
    for field, value in fields(model):
        if field == 1:
            own = dict(fields(value))
            pieces.append(Piece(own.get(1, b"").decode(), struct.unpack("<f", own[2])[0] if 2 in own else 0.0, own.get(3, 1)))
        elif field == 2:
            trainer = dict(fields(value))
        elif field == 3:
            normalizer = dict(fields(value))
    return PieceModel(pieces, trainer.get(3, UNIGRAM), normalizer.get(2, b""), bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))


def rebuilt(model: PieceModel):
    """A ``tokenizers.Tokenizer`` that gives the same ids and texts as the model."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    vocabulary = {p.text: i for i, p in enumerate(model.pieces)}
    unknown = next((i for i, p in enumerate(model.pieces) if p.kind == UNKNOWN), 0)
    by_bytes = any(p.kind == BYTE for p in model.pieces)
    if model.kind == UNIGRAM:
        core = models.Unigram([(p.text, p.score) for p in model.pieces], unknown, by_bytes)
    elif model.kind == BPE:
        plain = {p.text: i for i, p in enumerate(model.pieces) if p.kind not in (UNKNOWN, CONTROL, BYTE)}
        merges = [(-model.pieces[i].score, plain[t[:k]], plain[t[k:]], t[:k], t[k:])
                  for t, i in plain.items() for k in range(1, len(t)) if t[:k] in plain and t[k:] in plain]
        core = models.BPE(vocabulary, [m[3:] for m in sorted(merges)], unk_token=model.pieces[unknown].text, fuse_unk=True, byte_fallback=by_bytes)
    else:
        raise ValueError("only unigram and byte-pair models are supported")
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.squeeze:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARKER)] * model.prefix + [normalizers.Replace(" ", MARKER)]
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(MARKER in p.text.lstrip(MARKER) for p in model.pieces):  # no piece crosses into the next word
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}+[^{MARKER}]*"), "isolated")
    steps = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(steps + [decoders.Strip(" ", 1, 0)] * model.prefix)
    return tokenizer


@cache
def load(path: str):
    """The rebuilt tokenizer of a model file and, where it treats words apart, a word cache; once a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    with open(path, "rb") as file:
        model = parsed(file.read())
    tokenizer = rebuilt(model)

    def encode(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for i in range(0, len(found), AT_ONCE):
            batch = tokenizer.encode_batch_fast([w.decode() for w in found[i : i + AT_ONCE]], add_special_tokens=False)
            ids += [np.array(e.ids, np.uint32) for e in batch]
        return np.concatenate(ids), np.array([len(i) for i in ids])

    apart = tokenizer.pre_tokenizer is not None and model.prefix and not model.character_map and not model.squeeze
    return tokenizer, WordIds(encode, byte_codes(b" ", fold=False)) if apart else None


def text_ids(column: pa.Array, path: str) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Ids of the texts of a column in groups of rows, each with its first row; null counts as empty.

    Where words stand apart by single spaces, each has the ids it has alone.
    Texts with other runs of spaces, or with the marker itself, are encoded whole.
    """
    tokenizer, cached = load(path)
    offsets, data = text_bytes(column)
    for first, last in blocks(offsets):
        raw = [data[a:b].tobytes() for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1])]
        if cached:
            flat, at = cached.rows(offsets[first : last + 1], data)
            ids = [flat[a:b] for a, b in zip(at[:-1], at[1:])]
            whole = [i for i, t in enumerate(raw) if t[:1] == b" " or t[-1:] == b" " or b"  " in t or MARKER.encode() in t]
        else:
            ids, whole = [None] * len(raw), range(len(raw))
        for i, own in zip(whole, tokenizer.encode_batch_fast([raw[i].decode() for i in whole], add_special_tokens=False)):
            ids[i] = np.array(own.ids, np.uint32)
        yield first, ids


def encoded(documents: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, the ``ids`` of the whole text, ``n_ids`` and ``restored``: whether the ids decode to the text.

    A model may normalise texts, for instance squeeze spaces; such texts are not
    restored in full.  Null text counts as empty and has no ids.  ``model`` is a file
    that every executor can read, by default the one in ``TOKENIZER_DIR``.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def encode(batches):
        tokenizer, _ = load(path)
        for batch in batches:
            column = pc.fill_null(batch.column("text"), "")
            for first, ids in text_ids(column, path):
                texts = tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)
                same = pc.equal(column.slice(first, len(ids)), pa.array(texts, column.type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(ids)), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([len(i) for i in ids], pa.int64()), same], ["doc_id", "ids", "n_ids", "restored"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, n_ids long, restored boolean")


def decoded(encodings: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and the ``text`` that ``ids`` stand for; null ids give an empty text."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def decode(batches):
        for batch in batches:
            texts = load(path)[0].decode_batch([i or [] for i in batch.column("ids").to_pylist()], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encodings.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark, data_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encoded(spark.read.parquet(f"{data_dir}/documents.parquet"))
