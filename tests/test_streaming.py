"""Streams equal their batch versions, across several landed files and a restart from the checkpoint."""

import datetime as dt
import tempfile

import pyspark.sql.functions as F

from signalframe.operators import buffer, hourly, ingest, operations
from signalframe.sources import schemas
from signalframe.sources.tables import read_messages, read_table, table_location
from signalframe.streaming import catalog as scat
from signalframe.streaming import hourly as shourly
from signalframe.streaming import operations as sops
from signalframe.streaming import telemetry as stel

from helpers import same_rows


def _land(df, order_col, parts=4):
    """Write a table as several landed files, in order of ``order_col``, into a new folder."""
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    bounds = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)], 1000)).first()[0]
    edges = [None] + list(bounds) + [None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) < edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return folder


def _files(folder):
    return f"{folder}/part*/*.parquet"


def _twice(run, source_glob, out):
    """Run a stream over the first files only, then restart it over all of them from the checkpoint."""
    run(source_glob.replace("part*", "part[01]"), out)
    run(source_glob, out)


def _out():
    return tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")


def test_stream_ingest_equals_batch(spark, sf001):
    msgs = read_table(spark, sf001, "messages")
    folder = _land(msgs.unionByName(msgs.limit(500)), "received_at")
    out = _out()
    _twice(lambda src, o: stel.stream_ingest(spark, src, o, max_files_per_trigger=1), _files(folder), out)
    batch = ingest.ingest_readings(read_messages(spark, table_location(sf001, "messages")))
    same_rows(stel.ingested_rows(spark, out), batch)


def test_stream_snapshot_equals_batch(spark, sf001):
    folder = _land(read_table(spark, sf001, "messages"), "seq")
    out = _out()
    _twice(lambda src, o: stel.stream_station_snapshot(spark, src, o, max_files_per_trigger=1), _files(folder), out)
    batch = buffer.station_snapshot(ingest.accepted_readings(read_messages(spark, table_location(sf001, "messages"))))
    same_rows(stel.current_snapshots(spark, out), batch)


def test_stream_alerts_equal_batch(spark, sf001):
    folder = _land(read_table(spark, sf001, "messages"), "received_at")
    out = _out()
    _twice(lambda src, o: stel.stream_alerts_fanout(spark, src, o, max_files_per_trigger=1), _files(folder), out)
    from signalframe.operators import alerts

    weather = read_messages(spark, table_location(sf001, "messages"))
    same_rows(stel.alert_channel(spark, out), alerts.alert_events(ingest.accepted_readings(weather)))
    assert spark.read.parquet(f"{out}/raw").count() == weather.count()


def test_stream_health_equals_batch_when_in_order(spark, sf001):
    req = read_table(spark, sf001, "requests")
    folder = _land(req, "ts")
    out = _out()
    _twice(lambda src, o: sops.stream_health_states(spark, src, o, max_files_per_trigger=1), _files(folder), out)
    states = operations.health_states(operations.probes(req))
    last = states.groupBy("target_id").agg(F.max_by(F.struct("ts", "state"), F.struct("ts", "request_id")).alias("r"))
    same_rows(sops.current_target_states(spark, out), last.select("target_id", "r.ts", "r.state"))


def test_stream_dedupe_emits_each_event_once(spark, sf001):
    log = read_table(spark, sf001, "changes")
    folder = _land(log, "received_at")
    out = _out()
    _twice(lambda src, o: scat.stream_dedupe_changes(spark, src, o, max_files_per_trigger=1), _files(folder), out)
    got = scat.deduped_events(spark, out)
    assert got.count() == log.select("event_id").distinct().count() == got.select("event_id").distinct().count()


def test_refresh_equals_backfill(spark, sf001):
    resp = read_table(spark, sf001, "responses")
    folder = _land(resp, "fetched_at")
    out = _out()
    _twice(lambda src, o: shourly.refresh_hourly_buffer(spark, src, o, trigger={"availableNow": True},
                                                        max_files_per_trigger=1), _files(folder), out)
    as_of = resp.agg(F.max("fetched_at")).first()[0]
    same_rows(shourly.current_buffer(spark, out), hourly.hourly_backfill(resp, as_of))


def test_stream_hourly_stats_equal_batch_when_landed_in_time_order(spark, sf001):
    from signalframe.operators import reports

    msgs = read_table(spark, sf001, "messages")
    stamped = ingest.classify_messages(msgs).select("station_id", "seq", F.col("ts").alias("_ts"))
    ordered = msgs.join(stamped.dropDuplicates(["station_id", "seq"]), ["station_id", "seq"]).withColumn(
        "_order", F.unix_micros("_ts"))
    folder = _land(ordered, "_order")
    for i in range(4):
        spark.read.parquet(f"{folder}/part{i}").drop("_ts", "_order").coalesce(1).write.parquet(f"{folder}/clean{i}")
    out = _out()
    src = f"{folder}/clean*/*.parquet"
    stel.stream_hourly_station_stats(spark, src.replace("clean*", "clean[01]"), out, max_files_per_trigger=1)
    result = stel.stream_hourly_station_stats(spark, src, out, max_files_per_trigger=1)
    got = stel.finalised_hours(spark, out)
    batch = reports.hourly_station_stats(ingest.accepted_readings(read_messages(spark, table_location(sf001, "messages"))))
    assert got.count() > 0 and result["dropped_late"] == 0
    same_rows(got, batch.join(got.select("station_id", "hour"), ["station_id", "hour"], "left_semi"))


def test_stream_request_counts_equal_batch_when_landed_in_time_order(spark, sf001):
    req = read_table(spark, sf001, "requests")
    folder = _land(req, "ts")
    out = _out()
    _twice(lambda src, o: sops.stream_request_counts(spark, src, o, max_files_per_trigger=1), _files(folder), out)
    got = sops.finalised_minutes(spark, out).fillna({"service": "-"})
    routed = operations.route_requests(req).fillna({"service": "-"})
    batch = routed.groupBy("cluster_id", "service", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").isNull() | (F.col("status") >= 500)).alias("server_errors"),
    )
    assert got.count() > 0
    same_rows(got, batch.join(got.select("cluster_id", "service", "minute"), ["cluster_id", "service", "minute"],
                              "left_semi"))
    assert batch.join(got, ["cluster_id", "service", "minute"], "left_anti").where(
        F.col("minute") < F.lit("2026-02-25").cast("timestamp")).count() == 0


def test_stream_dedupe_keeps_the_earliest_receipt_within_a_batch(spark, sf001):
    log = read_table(spark, sf001, "changes")
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    later_first = log.orderBy(F.col("received_at").desc())
    later_first.repartition(3).write.parquet(f"{folder}/part0")
    out = _out()
    scat.stream_dedupe_changes(spark, f"{folder}/part*/*.parquet", out)
    got = scat.deduped_events(spark, out)
    first = log.groupBy("event_id").agg(F.min("received_at").alias("first"))
    assert got.count() == first.count()
    assert got.join(first, "event_id").where(F.col("received_at") != F.col("first")).count() == 0


def test_late_rows_are_counted_beyond_the_remembered_progress_reports(spark):
    # made-up requests, one file each; the fourth and fifth come long after their minute is final
    folder, out = tempfile.mkdtemp(prefix="landed-", dir="/tmp"), _out()
    for i, hour in enumerate([8, 10, 12, 8, 9, 13, 14]):
        row = (i, 1, dt.datetime(2026, 3, 1, hour), None, "GET", "/listings", 200, 1.0, 1, "browser")
        spark.createDataFrame([row], schemas.REQUESTS).coalesce(1).write.parquet(f"{folder}/part{i}")
    key = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        result = sops.stream_request_counts(spark, _files(folder), out, max_files_per_trigger=1)
    finally:
        spark.conf.set(key, before)
    assert result["dropped_late"] == 2 and result["batches"] >= 7
    saved = spark.read.parquet(f"{out}/late_rows").collect()
    assert len(saved) == 2 and all(r.dropped_late == 1 for r in saved)
