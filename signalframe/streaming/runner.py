"""Starting streams and idempotent per-batch writes."""

from __future__ import annotations

from queue import Empty, SimpleQueue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

SAVE_EVERY = 60
"""Seconds between two looks at a running stream's counts of late rows."""


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream with a checkpoint; ``trigger`` defaults to processing everything available, then stopping."""
    trigger = trigger or {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_to_end(query: StreamingQuery) -> list[dict]:
    """Wait for an ``availableNow`` stream to finish and return its progress reports."""
    query.awaitTermination()
    return list(query.recentProgress)


class _LateRows(StreamingQueryListener):
    """Queues ``(run, batch, rows dropped as too late)`` of each progress report, and ``(run, None, 0)`` at a run's end."""

    def __init__(self) -> None:
        self.reports: SimpleQueue = SimpleQueue()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        self.reports.put((str(progress.runId), progress.batchId, dropped))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.reports.put((str(event.runId), None, 0))


def run_counting_late_rows(spark: SparkSession, writer: DataStreamWriter, out_dir: str, trigger: dict | None = None) -> dict:
    """Run a stream to its end and count the rows that stateful operators dropped as too late.

    Every progress report is counted as it arrives, since a query remembers only
    its latest ones.  ``{out_dir}/late_rows`` gets ``(batch_id, dropped_late)`` for
    each batch that dropped rows, also while a stream without an end is running.
    """
    listener, totals = _LateRows(), {"batches": 0, "dropped_late": 0}

    def save(run: str, wait: float | None = None) -> None:
        found: dict[int, int] = {}
        while True:
            try:
                owner, batch, dropped = listener.reports.get(block=wait is not None, timeout=wait)
            except Empty:
                break
            if owner != run:
                continue
            if batch is None:
                break
            totals["batches"] += 1
            if dropped:
                found[batch] = found.get(batch, 0) + dropped
        if found:
            totals["dropped_late"] += sum(found.values())
            rows = spark.createDataFrame(list(found.items()), "batch_id bigint, dropped_late bigint")
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out_dir}/late_rows")

    spark.streams.addListener(listener)
    try:
        query = start(writer, f"{out_dir}/_checkpoint", trigger)
        try:
            while not query.awaitTermination(SAVE_EVERY):
                save(str(query.runId))
        finally:
            save(str(query.runId), wait=SAVE_EVERY)
    finally:
        spark.streams.removeListener(listener)
    return totals


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``root`` so that a replay of the batch replaces, never adds.

    Rows carry their ``batch_id``; with dynamic partition overwrite only the
    partitions this batch produces are replaced.
    """
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(root)
    )


def read_if_exists(spark: SparkSession, root: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    try:
        return spark.read.parquet(root)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def new_rows(batch: DataFrame, root: str, keys: list[str], batch_id: int, prune_col: str | None = None,
             span_col: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key was not written by an earlier batch under ``root``.

    With ``prune_col`` (a partition column of the table), only the partitions
    holding this batch's values are read, so the check costs the touched days,
    not the whole history.  With ``span_col`` (a key), only earlier rows between
    the batch's least and greatest value are looked at, so files beyond that
    span are skipped by their statistics.  The earlier keys are first narrowed to those in
    the batch with a semi join against the batch's keys; the batch is then
    anti-joined with that small remainder.  Spark picks the joins by the sizes
    it measures.
    """
    spark = batch.sparkSession
    existing = read_if_exists(spark, root)
    if existing is None:
        return batch
    earlier = existing.where(F.col("batch_id") < batch_id)
    if prune_col is not None:
        values = [r[0] for r in batch.select(prune_col).distinct().collect()]
        earlier = earlier.where(F.col(prune_col).isin(values))
    if span_col is not None:
        earlier = earlier.where(F.col(span_col).between(*batch.agg(F.min(span_col), F.max(span_col)).first()))
    seen = earlier.select(*keys).join(batch.select(*keys).distinct(), keys, "left_semi").distinct()
    return batch.join(seen, keys, "left_anti")


def tap(df: DataFrame, name: str, console: bool = False):
    """Pass rows through unchanged while counting them under ``name``.

    The count is a named observation: for a stream it appears in each
    progress report's ``observedMetrics``; for a batch frame read it from the
    returned :class:`pyspark.sql.Observation` after an action.  With
    ``console``, a streaming frame is also printed by a console sink.
    """
    from pyspark.sql import Observation

    if df.isStreaming:
        observed = df.observe(name, F.count(F.lit(1)).alias("rows"))
        if console:
            observed.writeStream.format("console").queryName(f"{name}_console").start()
        return observed, None
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation
