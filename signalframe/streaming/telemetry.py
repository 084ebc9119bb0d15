"""Streaming telemetry: ingest, alert fan-out, live station snapshot and hourly statistics."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from signalframe.functions import conditions as C
from signalframe.operators import alerts, buffer, ingest, reports
from signalframe.sources.deltas import DeltaTable, newest
from signalframe.sources.tables import read_messages, spread
from signalframe.streaming import runner

# ---------------------------------------------------------------------------
# Ingest: exactly one row per distinct message across batches and restarts.
# ---------------------------------------------------------------------------


def _ingest_batch(readings_root: str, quarantine_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch, ("station_id", "seq")).persist()
        classified = ingest.ingest_readings(batch).withColumn("received_day", F.to_date("received_at"))
        keys = ["station_id", "seq"]
        accepted = classified.where(F.col("reject_reason").isNull()).drop("reject_reason")
        rejected = classified.where(F.col("reject_reason").isNotNull())
        runner.write_batch(
            runner.new_rows(accepted, readings_root, keys, batch_id, "received_day"), readings_root, batch_id,
            ("received_day",),
        )
        runner.write_batch(
            runner.new_rows(rejected, quarantine_root, keys, batch_id, "received_day"), quarantine_root, batch_id,
            ("received_day",),
        )
        batch.unpersist()

    return handle


def stream_ingest(spark: SparkSession, messages_path: str, out_dir: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> dict:
    """Ingest the landed message log as a file stream into readings and quarantine tables.

    Each micro-batch keeps only messages not written by an earlier batch (the
    check reads just the receipt days the batch touches), and writes into its
    own batch partition, so a replay after a failure replaces its own rows.
    """
    weather = read_messages(spark, messages_path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    writer = weather.writeStream.foreachBatch(_ingest_batch(f"{out_dir}/readings", f"{out_dir}/quarantine"))
    progress = runner.run_to_end(runner.start(writer, f"{out_dir}/_checkpoint", trigger))
    return {"batches": len(progress)}


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted and rejected rows written by :func:`stream_ingest`."""
    parts = []
    readings = runner.read_if_exists(spark, f"{out_dir}/readings")
    if readings is not None:
        parts.append(readings.withColumn("reject_reason", F.lit(None).cast("string")))
    rejected = runner.read_if_exists(spark, f"{out_dir}/quarantine")
    if rejected is not None:
        parts.append(rejected)
    if not parts:
        return spark.createDataFrame([], ", ".join(
            ["station_id bigint", "seq bigint", "ts timestamp", "received_at timestamp", "temperature double",
             "humidity double", "pm25 double", "reject_reason string"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*ingest.INGEST_COLUMNS)


def stream_alerts(messages: DataFrame) -> DataFrame:
    """Stateless alert events on a message stream (append mode); no debounce."""
    return alerts.alert_events(
        ingest.classify_messages(messages).where(F.col("reject_reason").isNull()).select(*ingest.READING_COLUMNS)
    )


# ---------------------------------------------------------------------------
# Alert fan-out: a raw channel with every message and an alert channel.
# ---------------------------------------------------------------------------


def _fanout_batch(out_dir: str, taps: DeltaTable | None):
    raw_root, alert_root, counts_root = f"{out_dir}/raw", f"{out_dir}/alerts", f"{out_dir}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, keys = batch.sparkSession, ["station_id", "seq"]
        batch = spread(batch, ("station_id", "seq")).persist()
        if taps:
            new_messages = runner.new_rows(batch.select(*keys).distinct(), raw_root, keys, batch_id, span_col="seq")
        raw, raw_count = runner.tap(batch.select("station_id", "seq", "received_at", "payload"), "raw")
        runner.write_batch(raw, raw_root, batch_id)
        events = alerts.alert_events(ingest.accepted_readings(batch)).withColumn("day", F.to_date("ts")).persist()
        new_events = runner.new_rows(events, alert_root, keys, batch_id, "day")
        fresh, alert_count = runner.tap(new_events, "alerts")
        runner.write_batch(fresh, alert_root, batch_id, ("day",))
        if taps:
            flows = [flow_totals("raw", new_messages), flow_totals("alerts", new_events)]
            totals = flows[0].unionByName(flows[1]).persist()
            taps.write(tapped(batch, events, totals), batch_id)
            totals.unpersist()
        counts = spark.createDataFrame(
            [(int(batch_id), int(raw_count.get["rows"]), int(alert_count.get["rows"]))], "batch bigint, raw bigint, alerts bigint"
        )
        runner.write_batch(counts, counts_root, batch_id)
        events.unpersist()
        batch.unpersist()

    return handle


def stream_alerts_fanout(spark: SparkSession, messages_path: str, out_dir: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None, with_taps: bool = False) -> dict:
    """Stateless alerting on the message stream, writing a raw and an alert channel per micro-batch.

    ``with_taps`` also keeps, per station, what passed on either channel (see :func:`flow_taps`).
    """
    weather = read_messages(spark, messages_path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    handler = _fanout_batch(out_dir, _taps(out_dir) if with_taps else None)
    progress = runner.run_to_end(runner.start(weather.writeStream.foreachBatch(handler), f"{out_dir}/_checkpoint", trigger))
    return {"batches": len(progress)}


def flow_totals(flow: str, new: DataFrame) -> DataFrame:
    """Per station, how many messages a batch newly passed on a flow, and the greatest ``seq`` among them."""
    return new.groupBy(F.lit(flow).alias("flow"), "station_id").agg(F.count(F.lit(1)).alias("messages"), F.max("seq").alias("seq"))


def tapped(messages: DataFrame, events: DataFrame, totals: DataFrame) -> DataFrame:
    """Totals of both flows with what each station's newest message said.

    Totals are one short row for each station and flow.  They are counted first,
    so Spark knows their size and can bring them to the messages, which then stay in place.
    """
    totals.count()
    said = messages.join(totals, ["station_id", "seq"]).select("flow", "station_id", "messages", "seq", "payload").dropDuplicates(["flow", "station_id"])
    alerted = events.join(totals.where("flow = 'alerts'"), ["station_id", "seq"]).select("flow", "station_id", "alerts")
    return said.join(alerted, ["flow", "station_id"], "left").select(
        "flow", "station_id", "messages", F.struct("seq", "payload", "alerts").alias("newest"))


def _taps(out_dir: str) -> DeltaTable:
    """Each batch counts only messages that no earlier one had, and is read once: by itself or in a merged folder."""
    return DeltaTable(f"{out_dir}/taps", lambda rows: rows.groupBy("flow", "station_id").agg(
        F.sum("messages").alias("messages"), F.max_by("newest", "newest.seq").alias("newest"), F.max("batch_id").alias("batch_id")))


def flow_taps(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per flow and station: how many messages passed, and the newest one."""
    rows = _taps(out_dir).read(spark)
    if rows is None:
        return spark.createDataFrame([], "flow string, station_id bigint, messages bigint, last_seq bigint, last_payload string, "
                                         "last_alerts array<struct<level:string,metric:string,message:string>>")
    return rows.select("flow", "station_id", "messages", F.col("newest.seq").alias("last_seq"), F.col("newest.payload").alias("last_payload"),
                       F.col("newest.alerts").alias("last_alerts"))


def alert_channel(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = runner.read_if_exists(spark, f"{out_dir}/alerts")
    if rows is None:
        return spark.createDataFrame([], "station_id bigint, seq bigint, ts timestamp, aqi int, "
                                         "alerts array<struct<level:string,metric:string,message:string>>")
    return rows.select(*alerts.ALERT_COLUMNS)


# ---------------------------------------------------------------------------
# Live snapshot: per-station state of at most n readings.
# ---------------------------------------------------------------------------

_BUFFER_FIELDS = ("seq", "ts_us", "temperature", "humidity", "pm25")
BUFFER_STATE = T.StructType(
    [
        T.StructField("seq", T.ArrayType(T.LongType())),
        T.StructField("ts_us", T.ArrayType(T.LongType())),
        T.StructField("temperature", T.ArrayType(T.DoubleType())),
        T.StructField("humidity", T.ArrayType(T.DoubleType())),
        T.StructField("pm25", T.ArrayType(T.DoubleType())),
    ]
)
BUFFER_SUMMARY = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("n_points", T.IntegerType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("baseline_ts_us", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pm25", T.DoubleType()),
        T.StructField("base_temperature", T.DoubleType()),
        T.StructField("base_humidity", T.DoubleType()),
    ]
)


def _newest(frame: pd.DataFrame, n: int) -> pd.DataFrame:
    """The newest n distinct readings of one station's rows, oldest first."""
    frame = frame.drop_duplicates(subset=["seq"])
    return frame.sort_values(["ts_us", "seq"]).tail(n)


def _trim_partition(n: int):
    """Per input partition, keep each station's newest n readings before the shuffle."""

    def trim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: pd.DataFrame | None = None
        for pdf in batches:
            pdf = pdf[pdf["accepted"].astype(bool)]
            merged = pdf if kept is None else pd.concat([kept, pdf], ignore_index=True)
            merged = merged.drop_duplicates(subset=["station_id", "seq"])
            kept = merged.sort_values(["station_id", "ts_us", "seq"]).groupby("station_id", sort=False).tail(n)
        if kept is not None and len(kept):
            yield kept

    return trim


def _update_buffer(n: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (station_id,) = key
        parts = [b[list(_BUFFER_FIELDS)] for b in batches]
        if state.exists:
            arrays = state.get
            parts.insert(0, pd.DataFrame({f: list(arrays[i]) for i, f in enumerate(_BUFFER_FIELDS)}))
        frame = _newest(pd.concat(parts, ignore_index=True), n)
        state.update(tuple(frame[f].tolist() for f in _BUFFER_FIELDS))
        cur, base = frame.iloc[-1], frame.iloc[0]
        yield pd.DataFrame(
            {
                "station_id": [int(station_id)], "n_points": [len(frame)],
                "ts_us": [int(cur["ts_us"])], "baseline_ts_us": [int(base["ts_us"])],
                "temperature": [float(cur["temperature"])], "humidity": [float(cur["humidity"])],
                "pm25": [float(cur["pm25"])], "base_temperature": [float(base["temperature"])],
                "base_humidity": [float(base["humidity"])],
            }
        )

    return update


def live_buffer_summaries(readings: DataFrame, n: int = buffer.BUFFER_SIZE) -> DataFrame:
    """Streaming per-station buffer summaries (update mode): one row per touched station and batch.

    State per station is at most ``n`` readings.  Each input partition first
    keeps only its newest ``n`` accepted readings per station, so a hot station
    ships a bounded number of rows to its state task.  An ``accepted`` column,
    if present, marks the rows to use.
    """
    flag = F.col("accepted") if "accepted" in readings.columns else F.lit(True)
    staged = readings.select(
        "station_id", "seq", F.unix_micros("ts").alias("ts_us"), "temperature", "humidity", "pm25", flag.alias("accepted")
    )
    trimmed = staged.mapInPandas(_trim_partition(n), staged.schema).drop("accepted")
    return trimmed.groupBy("station_id").applyInPandasWithState(
        _update_buffer(n), BUFFER_SUMMARY, BUFFER_STATE, "update", GroupStateTimeout.NoTimeout
    )


def snapshot_from_summaries(summaries: DataFrame) -> DataFrame:
    """Dashboard rows from buffer summaries; derived columns are plain Spark expressions."""
    flat = summaries.select(
        "station_id", "n_points", F.timestamp_micros("ts_us").alias("ts"),
        F.timestamp_micros("baseline_ts_us").alias("baseline_ts"), "temperature", "humidity", "pm25",
        (F.col("temperature") - F.col("base_temperature")).alias("temp_change"),
        (F.col("humidity") - F.col("base_humidity")).alias("hum_change"),
    )
    return buffer.with_conditions(flat).select(*buffer.SNAPSHOT_COLUMNS)


def stream_station_snapshot(spark: SparkSession, messages_path: str, out_dir: str, n: int = buffer.BUFFER_SIZE,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None,
                            spread_to: int | None = None) -> dict:
    """Keep every station's dashboard row current from the message stream (update output)."""
    weather = read_messages(spark, messages_path, streaming=True, max_files_per_trigger=max_files_per_trigger,
                            spread_to=spread_to)
    rows = snapshot_from_summaries(live_buffer_summaries(ingest.flagged_readings(weather), n))
    progress = runner.run_to_end(runner.start(rows.writeStream.outputMode("update").foreachBatch(_snapshots(out_dir).write),
                                              f"{out_dir}/_checkpoint", trigger))
    return {"batches": len(progress)}


SNAPSHOT_SCHEMA = (
    "station_id bigint, n_points int, ts timestamp, baseline_ts timestamp, temperature double, humidity double, "
    "pm25 double, temp_change double, hum_change double, aqi int, aqi_label string, severity string, "
    "feels_like double, comfort string"
)


def _snapshots(out_dir: str) -> DeltaTable:
    return DeltaTable(f"{out_dir}/snapshots", newest("station_id"))


def current_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest emitted dashboard row per station."""
    rows = _snapshots(out_dir).read(spark)
    return spark.createDataFrame([], SNAPSHOT_SCHEMA) if rows is None else rows.select(*buffer.SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------------------
# Hourly statistics finalised after a lateness allowance.
# ---------------------------------------------------------------------------


def stream_hourly_station_stats(spark: SparkSession, messages_path: str, out_dir: str,
                                allowed_lateness: str = "3 days", trigger: dict | None = None,
                                max_files_per_trigger: int | None = None, spread_to: int | None = None) -> dict:
    """Hourly station summaries appended once the watermark (max ts minus the allowance) passes the hour.

    Lateness is judged by the end of a reading's hour, so a reading counts as
    long as its hour is open.  The watermark runs on these ends, which lie up to
    an hour after the newest reading; the extra hour of allowance makes up for it.
    Repeats are dropped within the watermark; readings for an hour that is
    already final are dropped by Spark and counted from the progress reports.
    Rejected messages carry null measures, which the aggregates skip, so no
    filter on the derived acceptance test sits below the aggregation.
    """
    weather = read_messages(spark, messages_path, streaming=True, max_files_per_trigger=max_files_per_trigger,
                            spread_to=spread_to)
    readings = ingest.classify_messages(weather).select(*ingest.READING_COLUMNS)
    ends = readings.withColumn("hour_end", F.date_trunc("hour", "ts") + F.expr("interval 1 hour"))
    deduped = ends.withWatermark("hour_end", f"{allowed_lateness} 1 hour").dropDuplicatesWithinWatermark(["station_id", "seq"])
    stats = (
        deduped.withColumn("aqi", C.aqi("pm25"))
        .groupBy("station_id", "hour_end")
        .agg(*reports.hourly_stats_aggregates())
        .where(F.col("n") > 0)
        .select("station_id", (F.col("hour_end") - F.expr("interval 1 hour")).alias("hour"), *[c for c in reports.HOURLY_STATS_COLUMNS[2:]])
    )
    writer = stats.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/hours")
    return runner.run_counting_late_rows(spark, writer, out_dir, trigger)


def finalised_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = runner.read_if_exists(spark, f"{out_dir}/hours")
    if rows is None:
        return spark.createDataFrame([], ", ".join(f"{c} double" for c in reports.HOURLY_STATS_COLUMNS))
    return rows.select(*reports.HOURLY_STATS_COLUMNS)
