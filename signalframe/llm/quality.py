"""Quality of a text as one probability, from a small convolutional network over its bytes.

The bytes of a document are read in chunks of 512 that overlap by half and
cover it from start to end.  Learned filters of 6 bytes slide over each chunk, each
filter keeps its strongest response, and a small dense layer turns the responses
into a chunk score.  One more input says how much of the chunk repeats itself,
which no filter of a few bytes can see.  The mean and the lowest chunk score make the document's
probability.  Training and prediction are plain numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.scratch import give_back
from signalframe.llm.words import blocks, text_bytes

HALF = 256
FILTER, FILTERS, HIDDEN = 6, 16, 12
TRAINING_ROWS = 6000
"""Labelled documents that the network is fitted on at most."""
TRAINING_CHUNKS = 12
"""Chunks of one document that take part in training at most, spread over its length."""
ACCEPT = 0.3


class Network(NamedTuple):
    """Weights: filters by offset and byte, two dense layers, and the document's combination of chunk scores."""

    filters: np.ndarray
    dense: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    combine: np.ndarray


def _halves(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text as rows of 256 bytes and the first bytes of the next row, padded with zeros; rows per text (one at least)."""
    size = np.diff(offsets)
    many = np.maximum(1, -(-size // HALF))
    text = np.repeat(np.arange(len(size)), many)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * HALF
    at = start[:, None] + np.arange(HALF + FILTER - 1)
    there = at < size[text][:, None]
    base = int(offsets[0])
    own = np.append(data[base : int(offsets[-1])], np.uint8(0))
    return np.where(there, own[np.minimum(at + (offsets[:-1][text] - base)[:, None], len(own) - 1)], np.uint8(0)), many


def _responses(filters: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Filter responses of rows of bytes: row, position, filter."""
    out = filters[0].take(rows[:, :HALF], axis=0)
    for k in range(1, FILTER):
        out += filters[k].take(rows[:, k : k + HALF], axis=0)
    return out


def _by_pairs(filters: np.ndarray) -> np.ndarray:
    """The filters by pairs of bytes, which halves the look-ups of a response."""
    return (filters[::2, :, None] + filters[1::2, None]).reshape(FILTER // 2, 1 << 16, FILTERS)


def _strongest(pairs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The strongest response of each filter at any byte of each row."""
    pair = rows[:, :-1].astype(np.uint16) << 8 | rows[:, 1:]
    out = pairs[0].take(pair[:, :HALF], axis=0)
    for k in range(1, len(pairs)):
        out += pairs[k].take(pair[:, 2 * k : 2 * k + HALF], axis=0)
    return out.max(axis=1)


def _pool(pairs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The strongest response of each filter, and the repetition, for each row of bytes."""
    parts = [np.append(_strongest(pairs, part), _repetition(part)[:, None], axis=1)
             for part in (rows[i : i + 64] for i in range(0, len(rows), 64))]
    return np.concatenate(parts)


def _repetition(rows: np.ndarray) -> np.ndarray:
    """The share of a row's four-byte windows that stood in it before, padding aside."""
    wide = rows.astype(np.uint32)
    grams = np.sort(wide[:, :-3] << 24 | wide[:, 1:-2] << 16 | wide[:, 2:-1] << 8 | wide[:, 3:], axis=1)
    again = ((grams[:, 1:] == grams[:, :-1]) & (grams[:, 1:] > 0)).sum(axis=1)
    return (4 * again / ((grams > 0).sum(axis=1) + 16)).astype(np.float32)


def _chunks(pooled: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Strongest responses of overlapping chunks: each row with the next one of its text."""
    last = np.zeros(len(pooled), bool)
    last[np.cumsum(many) - 1] = True
    following = np.where(last[:, None], pooled, np.roll(pooled, -1, axis=0))
    return np.maximum(pooled, following)


def _chunk_scores(net: Network, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(np.maximum(pooled, 0) @ net.dense + net.bias, 0) @ net.out[:-1] + net.out[-1]


def _document_features(scores: np.ndarray, many: np.ndarray) -> np.ndarray:
    first = np.cumsum(many) - many
    return np.stack([np.add.reduceat(scores, first) / many, np.minimum.reduceat(scores, first), np.ones(len(many))], axis=1)


def probabilities(net: Network, column: pa.Array) -> np.ndarray:
    """One probability per text of a column, from its whole length; null counts as empty."""
    offsets, data = text_bytes(column)
    out, pairs = [], _by_pairs(net.filters)
    for first, last in blocks(offsets, 1 << 18):
        rows, many = _halves(offsets[first : last + 1], data)
        pooled = _pool(pairs, rows)
        features = _document_features(_chunk_scores(net, _chunks(pooled, many)), many)
        out.append(1 / (1 + np.exp(-np.clip(features @ net.combine, -30, 30))))
    return np.concatenate(out) if out else np.zeros(0)


def fit(texts: list[bytes], good: np.ndarray, steps: int = 900, batch: int = 96, seed: int = 7) -> Network:
    """Train on texts and their labels (1 good, 0 bad) with Adam; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    shapes = {"filters": (FILTER, 256, FILTERS), "dense": (FILTERS + 1, HIDDEN), "bias": (HIDDEN,), "out": (HIDDEN + 1,)}
    weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
    net = Network(**weights, combine=np.array([1.0, 0.0, 0.0]))
    if not len(texts):
        return net
    rows, many = _halves(np.cumsum([0, *map(len, texts)]), np.frombuffer(b"".join(texts), np.uint8))
    repetition = _repetition(rows)
    label = np.repeat(np.asarray(good, np.float32), many)
    by_class = [np.flatnonzero(label == c) for c in (0, 1) if (label == c).any()]
    moment = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(c, batch // len(by_class)) for c in by_class])
        x, y = rows[pick], label[pick]
        response = _responses(weights["filters"], x)
        best = response.argmax(axis=1)
        strongest = np.take_along_axis(response, best[:, None], axis=1)[:, 0]
        pooled = np.maximum(np.append(strongest, repetition[pick, None], axis=1), 0)
        hidden = np.maximum(pooled @ weights["dense"] + weights["bias"], 0)
        score = hidden @ weights["out"][:-1] + weights["out"][-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) / len(y)
        d_hidden = error[:, None] * weights["out"][:-1] * (hidden > 0)
        d_pooled = ((d_hidden @ weights["dense"].T) * (pooled > 0))[:, :FILTERS]
        d_filters = np.zeros_like(weights["filters"])
        for k in range(FILTER):
            np.add.at(d_filters[k], (np.take_along_axis(x, best + k, axis=1), np.arange(FILTERS)), d_pooled)
        slopes = {"filters": d_filters, "dense": pooled.T @ d_hidden, "bias": d_hidden.sum(axis=0), "out": np.append(hidden.T @ error, error.sum())}
        rate = 0.02 * (1 - step / (steps + 1))
        for k, slope in slopes.items():
            m, v = moment[k]
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            weights[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    net = Network(**weights, combine=net.combine)
    pooled = _pool(_by_pairs(net.filters), rows)
    return net._replace(combine=_logistic(_document_features(_chunk_scores(net, _chunks(pooled, many)), many), np.asarray(good, float)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


def fit_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Fit on ``rows`` labelled documents at most, those with the smallest hash of their id; labels hold ``doc_id`` and ``quality``."""
    chosen = labels.select(F.col("doc_id").alias("id"), "quality").where("id is not null and quality in (0, 1)")
    chosen = chosen.groupBy("id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("id"), "id").limit(rows)

    def parts(batches):
        for batch in batches:
            texts = []
            for x in batch.column("text"):
                x = x.as_buffer().to_pybytes() if x.is_valid else b""
                at = np.linspace(0, max(0, len(x) - HALF), TRAINING_CHUNKS).astype(int)
                texts.append(b"".join(x[i : i + HALF] for i in at) if len(x) > HALF * TRAINING_CHUNKS else x)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.binary()), batch.column("quality")], ["id", "text", "quality"])

    found = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("id", "text", "quality")
    found = found.mapInArrow(parts, "id long, text binary, quality int").toPandas().sort_values(["id", "text"])
    return fit([bytes(t) for t in found["text"]], found["quality"].to_numpy())


def with_quality(documents: DataFrame, net: Network, name: str = "score") -> DataFrame:
    """Documents with a column ``name``, the probability of good quality; every row stays, null text counts as empty."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        out = pa.array(probabilities(net, text), pa.float64())
        give_back()
        return out

    return documents.withColumn(name, score("text"))


def held_out() -> F.Column:
    """Documents whose labels are never learned from: one in five, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark, data_dir: str) -> DataFrame:
    """The quality of every document, by a network fitted on labels of documents that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = with_quality(documents, fit_on(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
