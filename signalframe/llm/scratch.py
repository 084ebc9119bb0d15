"""Intermediate tables of a job, and reading sorted rows group by group."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from signalframe.session import run_folder
from signalframe.sources import versions

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    The copy is columnar, so later steps read only the columns they use, its
    size is known to the planner, and a lost executor reads it again instead of
    computing it again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` returned, once all that is computed from them has been written too."""
    for table in tables:
        versions.remove(table.sparkSession, _FOLDERS.pop(table))


TEXTS_AT_ONCE = 2000
"""Whole texts that a task hands to Python at a time."""


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send so many rows at a time to Python, for steps planned and run inside, whose rows are large."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with as many underscores before it as make it differ from all column names ``taken``."""
    while name in {c.lower() for c in taken}:
        name = "_" + name
    return name


def give_back() -> None:
    """Return freed memory to the system: a Python worker stays for later tasks, and so would what it has freed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so once the driver's memory no longer refers to them, which it would
    notice only after a long while in a job that needs little memory there.  The
    last query stays referred to until another one has run.
    """
    spark.range(1).collect()
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal integer ``keys``, one table each, also where a run spans batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys], axis=1)
        starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if held and [held[-1].column(k)[-1].as_py() for k in keys] != values[0].tolist():
            yield pa.Table.from_batches(held)
            held = []
        edges = [0, *starts.tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
    give_back()


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted rows in large tables that never part rows with equal ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy()
        if held and held[-1].column(key)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.flatnonzero(values != values[-1])[-1]) + 1 if values[0] != values[-1] else 0
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
    give_back()
