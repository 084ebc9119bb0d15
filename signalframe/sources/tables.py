"""Readers for the raw tables, as batch or file-stream DataFrames."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.sources import schemas


def table_location(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a raw table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_location(data_dir, name))


def stream_location(path: str) -> str:
    """A path a file stream can watch.

    A file stream lists a folder or a glob.  A single landed file is turned into
    a one-file glob so the same job runs over a folder of landed files or one file.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def read_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """File-stream read of a landed table folder (or file) with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_location(path))


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Hash-partition a batch scan by ``keys`` when it yields fewer splits than the session has cores.

    A landed table written as one large row group is read by a single task,
    which then runs every CPU-heavy step (JSON parsing) alone.  Partitioning by
    the table's row key spreads that work and is the distribution a later
    de-duplication on the same key needs, so that step reuses it.  Inputs that
    already split into enough tasks are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def read_messages(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    topic_suffix: str = "/weather",
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """The landed message log, keeping topics that end with ``topic_suffix``.

    Rows pass unchanged, repeats included; payloads are not looked at.  The
    suffix test is case-sensitive.  A batch read that splits into fewer tasks
    than the session has cores is hash-spread by ``(station_id, seq)``; for a
    stream, ``spread_to`` asks for the same explicitly (a stream's splits are
    only known per micro-batch).
    """
    if streaming:
        df = read_stream(spark, path, "messages", max_files_per_trigger)
    else:
        df = spark.read.schema(schemas.MESSAGES).parquet(path)
    if topic_suffix is not None:
        df = df.where(F.col("topic").endswith(topic_suffix))
    if streaming:
        return df.repartition(spread_to, "station_id", "seq") if spread_to else df
    return spread(df, ("station_id", "seq"))
