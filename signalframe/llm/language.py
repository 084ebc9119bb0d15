"""Language of a text from averaged embeddings of hashed subwords and a linear softmax.

A subword is a word's every three or four consecutive bytes, its edges
included, with ASCII letters in lower case.  Embeddings and output layer are
trained together by stochastic gradient descent.  A temperature, fitted on
examples that took no part in training, makes the score a probability, and a
threshold on it says which predictions to reject.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.words import blocks, text_bytes

BUCKETS, WIDTH = 1 << 15, 12
SIZES = (3, 4)
UNKNOWN = "und"
TRAINING_ROWS = 2500
"""Documents of one language that the model is fitted on, about, at most."""
PARTS, PART = 6, 320
"""Training examples cut from one document at most, and their bytes."""
PRECISION = 0.99
"""Share of right answers among accepted ones that the rejection threshold aims at."""
_LETTERS = np.array([b if chr(b).isalpha() and b < 128 or b > 127 else 32 for b in range(256)], np.uint32)
_LETTERS[65:91] += 32


class Model(NamedTuple):
    """``table`` holds, for each subword, its embedding already multiplied by the output layer."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def _subwords(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the ``size`` bytes from each position on; 0 where they are not of one word and its edges."""
    letters = _LETTERS[data]
    n = len(letters) - size + 1
    code, inner = letters[:n].copy(), np.ones(n, bool)
    for k in range(1, size):
        code = code << np.uint32(8) | letters[k : k + n]
        if k < size - 1:
            inner &= letters[k : k + n] != 32
    inner &= (code & np.uint32(0xFFFF)) != 0x2020
    return np.where(inner, (code * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(17), 0).astype(np.int32)


def _logits(model: Model, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Mean output of all subwords of each row."""
    sums, many = np.zeros((len(offsets) - 1, len(model.languages))), np.zeros(len(offsets) - 1)
    base = int(offsets[0])
    for start in range(base, int(offsets[-1]), 1 << 18):
        part = data[start : min(start + (1 << 18) + max(SIZES) - 1, int(offsets[-1]))]
        for size in SIZES:
            if len(part) < size:
                continue
            bucket = _subwords(part, size)[: 1 << 18]
            edges = np.clip(offsets - start, 0, len(bucket))
            running = np.zeros((len(bucket) + 1, sums.shape[1]))
            np.cumsum(model.table[bucket], axis=0, out=running[1:])
            sums += np.diff(running[edges], axis=0)
            counted = np.append(0, np.cumsum(bucket > 0))
            many += np.diff(counted[edges])
    return sums / np.maximum(many, 1)[:, None] + model.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: list[bytes], languages: list[str], held: list[bool] | None = None, epochs: int = 4, batch: int = 64, seed: int = 3) -> Model:
    """Train on short texts; those ``held`` back, else every eighth, only serve to calibrate.  The same input gives the same model."""
    names = sorted(set(languages))
    if not names:
        return Model([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0, 0.0)
    target = np.searchsorted(names, languages)
    rng = np.random.default_rng(seed)
    features = [np.concatenate([_subwords(np.frombuffer(b" " + t + b" ", np.uint8), s) for s in SIZES]) for t in texts]
    features = [f[f > 0] for f in features]
    used = np.array([i for i, f in enumerate(features) if len(f)], np.int64)
    apart = np.arange(len(texts)) % 8 == 0 if held is None else np.array(held, bool)
    if apart[used].all():
        apart[:] = False
    train, held_back = used[~apart[used]], used[apart[used]]
    embed = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    out, bias = rng.normal(0, 0.1, (WIDTH, len(names))), np.zeros(len(names))
    steps, step = epochs * -(-len(train) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(train)
        for at in range(0, len(order), batch):
            pick = order[at : at + batch]
            flat, size = np.concatenate([features[i] for i in pick]), np.array([len(features[i]) for i in pick])
            mean = np.add.reduceat(embed[flat], np.cumsum(size) - size) / size[:, None]
            error = _softmax(mean @ out + bias)
            error[np.arange(len(pick)), target[pick]] -= 1
            rate = 0.5 * (1 - step / steps)
            slope = np.repeat(error @ out.T / size[:, None], size, axis=0)
            out -= rate * mean.T @ error / len(pick) * 8
            bias -= rate * error.mean(axis=0)
            for d in range(WIDTH):
                embed[:, d] -= rate * 8 * np.bincount(flat, slope[:, d], BUCKETS)
            step += 1
    table = embed @ out
    table[0] = 0
    model = Model(names, table, bias, 1.0, 0.0)
    return _calibrated(model, [texts[i] for i in held_back], target[held_back]) if len(held_back) else model


def _calibrated(model: Model, texts: list[bytes], target: np.ndarray) -> Model:
    logits = _logits(model, np.cumsum([0, *map(len, texts)]), np.frombuffer(b"".join(texts), np.uint8))
    loss = {t: -np.log(_softmax(logits / t)[np.arange(len(target)), target] + 1e-12).mean() for t in np.geomspace(0.05, 5, 40)}
    temperature = min(loss, key=loss.get)
    chance = _softmax(logits / temperature)
    best, right = chance.max(axis=1), chance.argmax(axis=1) == target
    order = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[order]) >= PRECISION * np.arange(1, len(order) + 1))
    return model._replace(temperature=float(temperature), threshold=float(best[order[good[-1]]]) if len(good) else 1.0)


def fit_on(documents: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on about ``rows`` documents of each language at most, chosen by a hash of their id.

    An eighth of the documents, copies of a text together, is held back whole to calibrate.
    The counts are broadcast so that no text is shuffled: they have one row per
    language, as many as the model that every task receives has outputs.
    """
    known = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    chosen = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("n") < F.lit(rows << 20))

    def parts(batches):
        for batch in batches:
            texts, names, apart = [], [], []
            for text, lang, held in zip(batch.column("text"), *(batch.column(c).to_pylist() for c in ("lang", "held"))):
                text = text.as_buffer().to_pybytes()
                starts = sorted({int(i) for i in np.linspace(0, max(0, len(text) - PART), PARTS)})
                texts += [text[i : i + PART] for i in starts]
                names += [lang] * len(starts)
                apart += [held] * len(starts)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(names, pa.string()), pa.array(apart, pa.bool_())], ["text", "lang", "held"])

    held = F.pmod(F.xxhash64("text"), F.lit(8)) == 0
    found = chosen.select("text", "lang", held.alias("held")).mapInArrow(parts, "text binary, lang string, held boolean").toPandas().sort_values(["lang", "text"])
    found = found.sample(frac=1, random_state=1)
    return fit([bytes(t) for t in found["text"]], found["lang"].tolist(), found["held"].tolist())


def with_language(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` with ``lang_pred``, its probability ``score`` and ``accepted``, from the whole text.

    Null texts and texts without a letter are ``und`` with score 0 and never accepted.
    """

    def predict(batches):
        for batch in batches:
            column = batch.column("text")
            offsets, data = text_bytes(column)
            logits = [_logits(model, offsets[a : b + 1], data) for a, b in blocks(offsets)]
            if not logits:
                continue
            chance = _softmax(np.concatenate(logits) / model.temperature)
            letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best = np.where(letters, chance.max(axis=1), 0.0)
            names = np.where(letters, np.array(model.languages, object)[chance.argmax(axis=1)], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(best), pa.array(letters & (best >= model.threshold))],
                ["doc_id", "held_out", "lang_pred", "score", "accepted"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text").mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean")


def held_out() -> F.Column:
    """Documents whose language is never learned from: one in four, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on documents that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_language(documents, fit_on(documents.where(~held_out())))
