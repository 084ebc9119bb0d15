"""Documents whose texts are equal apart from white space, by an exchange of compressed fingerprints.

Most texts have no copy, so few should move.  Each block of documents sends the
sorted 64-bit fingerprints of its texts, Golomb-coded, to the owners of the
fingerprint ranges.  An owner answers each block with one bit per fingerprint:
seen more than once or not.  Only texts with a set bit are then grouped, by
their bytes; fingerprints that collide end up in different groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm import golomb
from signalframe.llm.scratch import TEXTS_AT_ONCE, batches_of, written

WHITE_SPACE = b"\t\n\v\f\r "
OWNED = 1 << 22
"""Fingerprints that one owner holds at most, about, before more owners are used."""


def _texts(documents: DataFrame, with_text: bool) -> DataFrame:
    """Per row its id, hash of the raw text, code points, digest and fingerprint of the normalised text, perhaps that text."""

    def read(batches):
        for batch in batches:
            column = pc.fill_null(batch.column("text"), "")
            texts = [v.as_buffer().to_pybytes().translate(None, WHITE_SPACE) for v in column]
            digests = [hashlib.sha256(t).digest() for t in texts]
            out = [
                batch.column("doc_id"), batch.column("text_hash"), pc.utf8_length(column).cast(pa.int64()),
                pa.array([d.hex() for d in digests]),
                pa.array(np.frombuffer(b"".join(d[:8] for d in digests), np.int64)),
            ]
            names = ["doc_id", "text_hash", "n_points", "text_sha256", "fingerprint"]
            if with_text:
                out.append(pa.array(texts, pa.binary()))
            yield pa.RecordBatch.from_arrays(out, names + ["normalised"] * with_text)

    schema = "doc_id long, text_hash long, n_points long, text_sha256 string, fingerprint long"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        read, schema + ", normalised binary" * with_text)


def _messages(prints: DataFrame, owners: int) -> DataFrame:
    """What each block of fingerprints sends to each owner."""

    def send(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            values, counts = np.unique(batch.column("fingerprint").to_numpy().view(np.uint64), return_counts=True)
            owner = ((values >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
            edges = np.searchsorted(owner, np.arange(owners + 1))
            rows = []
            for o in np.flatnonzero(np.diff(edges)):
                part = slice(edges[o], edges[o + 1])
                rows.append((int(o), block, int(edges[o + 1] - edges[o]), *_signed(golomb.encode(values[part])),
                             np.packbits(counts[part] > 1).tobytes()))
            block += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = ["owner", "block", "n", "first", "width", "quotients", "remainders", "repeated"]
    return prints.select("fingerprint").mapInArrow(
        send, "owner long, block long, n long, first long, width long, quotients binary, remainders binary, repeated binary")


def _signed(code: tuple) -> tuple:
    return (code[0] - (1 << 64) if code[0] >> 63 else code[0], *code[1:])


def _values(message) -> np.ndarray:
    return golomb.decode(message.n, message.first % (1 << 64), message.width, message.quotients, message.remainders)


def _answers(messages: pd.DataFrame) -> pd.DataFrame:
    """One owner's bitmaps: for each block, which of its fingerprints occur more than once anywhere."""
    sent = list(messages.itertuples())
    values = np.concatenate([_values(m) for m in sent])
    local = np.concatenate([np.unpackbits(np.frombuffer(m.repeated, np.uint8), count=m.n) for m in sent])
    _, which, blocks = np.unique(values, return_inverse=True, return_counts=True)
    often = (np.bincount(which, local) > 0) | (blocks > 1)
    marks = np.split(often[which], np.cumsum([m.n for m in sent])[:-1])
    return pd.DataFrame({"owner": messages["owner"], "block": messages["block"], "marks": [np.packbits(m).tobytes() for m in marks]})


def _marked(batches):
    """The fingerprints whose bit is set in the owner's answer."""
    for pdf in batches:
        found = [_values(m)[np.unpackbits(np.frombuffer(m.marks, np.uint8), count=m.n) > 0] for m in pdf.itertuples()]
        if found:
            yield pd.DataFrame({"fingerprint": np.concatenate(found).view(np.int64)})


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document: which document stays for it, and how many share its text.

    Texts are compared without ASCII white space; null counts as empty.  Of
    equal texts the longest original stays, then the smallest ``doc_id``, a null
    id last.  Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the normalised text) and ``text_hash`` (of the raw text,
    to find the row again where ids repeat).  Repeated rows count each and share
    one verdict.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    with batches_of(spark, TEXTS_AT_ONCE):
        prints = written(_texts(documents, with_text=False), "fingerprints")
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), prints.count() // OWNED + 1)
    messages = written(_messages(prints, owners), "fingerprint_messages")
    answers = messages.groupBy("owner").applyInPandas(_answers, "owner long, block long, marks binary")
    shared = written(
        messages.join(answers, ["owner", "block"]).mapInPandas(_marked, "fingerprint long").distinct(), "shared_fingerprints")

    suspects = _texts(documents, with_text=True).join(shared, "fingerprint", "left_semi")
    equal = suspects.groupBy("text_sha256", "normalised", "n_points").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(-F.col("n_points"), F.col("id").isNull(), F.col("id").alias("id")))
    groups = equal.groupBy("text_sha256", "normalised").agg(best.alias("best"), F.sum("n").alias("n")).select(
        "text_sha256", F.col("best.id").alias("keep_id"), "n")
    with batches_of(spark, TEXTS_AT_ONCE):
        groups = written(groups, "duplicate_groups")
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256", "text_hash")


def exact_duplicates(spark, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
