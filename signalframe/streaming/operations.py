"""Streaming operations logs: per-minute request counts and live target health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.operators import operations as ops
from signalframe.sources.deltas import DeltaTable, newest
from signalframe.sources.tables import read_stream
from signalframe.streaming import runner

COUNT_COLUMNS = ("cluster_id", "service", "minute", "requests", "server_errors")


def stream_request_counts(spark: SparkSession, requests_path: str, out_dir: str, allowed_lateness: str = "10 minutes",
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> dict:
    """Per-minute request counts per cluster and service, appended once a minute is final.

    A row counts as long as its minute is open: lateness is judged by the minute's end.
    """
    stream = read_stream(spark, requests_path, "requests", max_files_per_trigger)
    clients = stream.where(F.col("user_agent") != ops.HEALTH_AGENT).withColumn(
        "minute_end", F.date_trunc("minute", "ts") + F.expr("interval 1 minute")
    ).withWatermark("minute_end", f"{allowed_lateness} 1 minute")
    distinct = clients.dropDuplicatesWithinWatermark(["request_id"]).withColumn("service", ops.route(F.col("path")))
    status = F.col("status")
    counts = distinct.groupBy("cluster_id", "service", "minute_end").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(status.isNull() | (status >= 500)).alias("server_errors")
    ).select("cluster_id", "service", (F.col("minute_end") - F.expr("interval 1 minute")).alias("minute"), "requests", "server_errors")
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/minutes")
    return runner.run_counting_late_rows(spark, writer, out_dir, trigger)


def finalised_minutes(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = runner.read_if_exists(spark, f"{out_dir}/minutes")
    if rows is None:
        return spark.createDataFrame([], "cluster_id bigint, service string, minute timestamp, requests bigint, "
                                         "server_errors bigint")
    return rows.select(*COUNT_COLUMNS)


_SUMMARY = ("lead_ok", "lead", "last_ok", "tail", "runs", "decided")


def probe_chunks(probes: DataFrame, healthy_after: int, unhealthy_after: int) -> DataFrame:
    """What each hour of a target's probes does to its state, whatever that was.

    Only an hour's first run can be the end of an earlier one, and only its last
    run can go on.  So the lengths of both, and the state that the runs between
    them lead to (``decided``, null if none is long enough), say all about an
    hour, and hours are worked out apart from each other.
    """
    chunk = ["target_id", "hour"]
    order = Window.partitionBy(*chunk).orderBy("ts", "request_id")
    turns = F.coalesce(F.col("ok") != F.lag("ok").over(order), F.lit(False)).cast("int")
    numbered = probes.withColumn("hour", F.date_trunc("hour", "ts")).withColumn("_turn", turns).withColumn("run", F.sum("_turn").over(order))
    runs = numbered.groupBy(*chunk, "run").agg(F.first("ok").alias("ok"), F.count("*").alias("n"), F.max(F.struct("ts", "request_id")).alias("last"))
    enough = F.when(F.col("ok"), F.col("n") >= healthy_after).otherwise(F.col("n") >= unhealthy_after)
    return runs.groupBy(*chunk).agg(
        F.min_by("ok", "run").alias("lead_ok"), F.min_by("n", "run").alias("lead"), F.max_by("ok", "run").alias("last_ok"), F.max_by("n", "run").alias("tail"),
        F.count("*").alias("runs"), F.max_by("ok", F.when(enough & (F.col("run") > 0), F.col("run"))).alias("decided"), F.max("last").alias("last"))


def advanced_states(chunks: DataFrame, before: DataFrame, healthy_after: int, unhealthy_after: int) -> DataFrame:
    """Each target's state after its chunks, from the one ``before``: ``target_id, state, ok, run, ts, request_id``."""

    def state(ok: Column) -> Column:
        return F.when(ok, "healthy").otherwise("unhealthy")

    def step(now: Column, chunk: Column) -> Column:
        run = chunk["lead"] + F.when(now["ok"] == chunk["lead_ok"], now["run"]).otherwise(0)
        long_enough = F.when(chunk["lead_ok"], run >= healthy_after).otherwise(run >= unhealthy_after)
        led = F.when(long_enough, state(chunk["lead_ok"])).otherwise(now["state"])
        decided = F.when(chunk["decided"].isNotNull(), state(chunk["decided"])).otherwise(led)
        return F.struct(decided.alias("state"), chunk["last_ok"].alias("ok"), F.when(chunk["runs"] == 1, run).otherwise(chunk["tail"]).alias("run"))

    hours = chunks.groupBy("target_id").agg(F.sort_array(F.collect_list(F.struct("hour", *_SUMMARY))).alias("hours"), F.max("last").alias("last"))
    start = F.struct(F.coalesce("state", F.lit("initial")).alias("state"), F.col("ok"), F.coalesce("run", F.lit(0).cast("long")).alias("run"))
    after = F.aggregate("hours", start, step)
    return hours.join(before.select("target_id", "state", "ok", "run"), "target_id", "left").select("target_id", after.alias("a"), "last").select(
        "target_id", "a.*", "last.*")


STATE_SCHEMA = "target_id bigint, state string, ok boolean, run bigint, ts timestamp, request_id bigint, dropped bigint"


def stream_health_states(spark: SparkSession, requests_path: str, out_dir: str, healthy_after: int = 2,
                         unhealthy_after: int = 3, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> dict:
    """Per-target health state from the probe stream, a few values per target from batch to batch.

    A batch's probes after a target's latest one are applied in order; older
    ones are dropped and counted, unless an earlier batch had the same request.
    """
    table, known = _targets(out_dir), f"{out_dir}/known_probes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = table.read(spark, batch_id - 1)
        before = spark.createDataFrame([], STATE_SCHEMA) if before is None else before.select("target_id", "state", "ok", "run", "ts", "request_id", "dropped")
        ok = F.coalesce((F.col("status") >= 200) & (F.col("status") <= 399), F.lit(False))
        probes = batch.select("target_id", "request_id", "ts", ok.alias("ok"), F.to_date("ts").alias("day")).dropDuplicates(["request_id"])
        latest = before.select("target_id", F.struct("ts", "request_id").alias("latest"))
        probes = probes.join(latest, "target_id", "left").withColumn(
            "late", F.coalesce(F.struct("ts", "request_id") <= F.col("latest"), F.lit(False))).drop("latest").persist()
        late = runner.new_rows(probes.where("late"), known, ["request_id"], batch_id, "day")
        dropped = late.groupBy("target_id").agg(F.count("*").alias("more"))
        applied = advanced_states(probe_chunks(probes.where("not late"), healthy_after, unhealthy_after), before, healthy_after, unhealthy_after)
        changed = applied.join(dropped.select("target_id"), "target_id", "full").select("target_id").join(before, "target_id", "left")
        fresh = applied.select("target_id", F.struct("state", "ok", "run", "ts", "request_id").alias("new"))
        old = F.struct("state", "ok", "run", "ts", "request_id")
        rows = changed.join(fresh, "target_id", "left").join(dropped, "target_id", "left").select(
            "target_id", F.coalesce("new", old).alias("s"), (F.coalesce("dropped", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("dropped"))
        table.write(rows.select("target_id", "s.*", "dropped"), batch_id)
        runner.write_batch(probes.select("request_id", "day"), known, batch_id, ("day",))
        probes.unpersist()

    stream = read_stream(spark, requests_path, "requests", max_files_per_trigger)
    probes = stream.where((F.col("user_agent") == ops.HEALTH_AGENT) & F.col("target_id").isNotNull())
    progress = runner.run_to_end(runner.start(probes.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoint", trigger))
    return {"batches": len(progress)}


def _targets(out_dir: str) -> DeltaTable:
    return DeltaTable(f"{out_dir}/targets", newest("target_id"))


def current_target_states(spark: SparkSession, out_dir: str, with_dropped: bool = False) -> DataFrame:
    rows = _targets(out_dir).read(spark)
    if rows is None:
        rows = spark.createDataFrame([], STATE_SCHEMA)
    return rows.select("target_id", "ts", "state", *["dropped"] * with_dropped)
