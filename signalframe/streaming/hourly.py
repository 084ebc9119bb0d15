"""Periodic replacement of each station's hourly buffer from newly stored responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.functions.text import interval_seconds
from signalframe.operators import hourly
from signalframe.operators.buffer import BUFFER_SIZE
from signalframe.sources import versions
from signalframe.sources.tables import read_stream
from signalframe.streaming import runner

REFRESH_EVERY = {"processingTime": "5 minutes"}


def _refresh_batch(root: str, n: int, wait_seconds: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = int(batch_id) + 1
        prev = versions.latest_version(spark, f"{root}/pending", below=version)
        rows = batch if prev is None else spark.read.parquet(prev[1]).unionByName(batch)
        rows = rows.dropDuplicates(["fetch_id", "feed"]).persist()
        feeds = rows.groupBy("fetch_id").agg(F.count_distinct("feed").alias("_feeds"))
        paired = rows.join(feeds.where(F.col("_feeds") >= 2), "fetch_id", "left_semi")
        newest = rows.agg(F.max("fetched_at")).first()[0]
        waiting = rows.join(feeds.where(F.col("_feeds") < 2), "fetch_id", "left_semi").where(
            F.col("fetched_at") >= F.lit(newest) - F.expr(f"INTERVAL {wait_seconds} SECONDS"))

        candidates = hourly.newest_fetch(hourly.usable_hours(paired))
        newest_first = Window.partitionBy("station_id").orderBy(F.col("hour").desc(), F.col("position").desc())
        ranked = candidates.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= n)
        fresh = ranked.withColumn(
            "position", (F.count(F.lit(1)).over(Window.partitionBy("station_id")) - F.col("_rank")).cast("int")
        ).select(*hourly.BACKFILL_COLUMNS, F.col("fetched_at").alias("_fetched_at"))

        current = versions.latest_version(spark, f"{root}/buffer", below=version)
        if current is None:
            table = fresh
        else:
            old = spark.read.parquet(current[1])
            in_place = old.groupBy("station_id").agg(F.max(F.struct("_fetched_at", "fetch_id")).alias("_old"))
            offered = fresh.groupBy("station_id").agg(F.max(F.struct("_fetched_at", "fetch_id")).alias("_new"))
            replace = offered.join(in_place, "station_id", "left").where(
                F.col("_old").isNull() | (F.col("_new") > F.col("_old"))
            ).select("station_id")
            table = old.join(replace, "station_id", "left_anti").unionByName(fresh.join(replace, "station_id", "left_semi"))
        table.write.mode("overwrite").parquet(f"{root}/buffer/v={version}")
        waiting.write.mode("overwrite").parquet(f"{root}/pending/v={version}")
        rows.unpersist()

    return handle


def refresh_hourly_buffer(spark: SparkSession, responses_path: str, out_dir: str, n: int = BUFFER_SIZE,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None, wait: str = "2 days") -> dict:
    """Replace station buffers from a stream of stored responses, by default every five minutes.

    A fetch replaces a station's buffer only when it is usable and newer than
    the one in place; each micro-batch writes a complete new buffer version, so
    readers switch atomically and a replay rewrites only its own version.  Feed
    rows whose partner has not landed yet wait in a pending table, for ``wait``
    after they were fetched.
    """
    stream = read_stream(spark, responses_path, "responses", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_refresh_batch(out_dir, n, interval_seconds(wait)))
    progress = runner.run_to_end(runner.start(writer, f"{out_dir}/_checkpoint", trigger or REFRESH_EVERY))
    return {"batches": len(progress)}


def current_buffer(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = versions.latest_version(spark, f"{out_dir}/buffer")
    if latest is None:
        return spark.createDataFrame([], "station_id bigint, fetch_id bigint, hour timestamp, local_time string, "
                                         "position int, temperature double, humidity double, pm25 double, "
                                         "pm25_imputed boolean")
    return spark.read.parquet(latest[1]).select(*hourly.BACKFILL_COLUMNS)
