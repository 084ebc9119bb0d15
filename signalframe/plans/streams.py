"""Streaming jobs run once over everything landed so far, returning the table each one maintains.

Each run uses a fresh folder below the shared checkpoint root for its
checkpoint and output, and the ``availableNow`` trigger, which processes the
files present at start and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.session import run_folder
from signalframe.sources.tables import read_table, table_location
from signalframe.streaming import catalog as scat
from signalframe.streaming import hourly as shourly
from signalframe.streaming import operations as sops
from signalframe.streaming import telemetry as stel

ONCE = {"availableNow": True}


def _spread_for(spark: SparkSession, path: str) -> int | None:
    """Ask a stream over one large landed file to spread its rows over the session's cores."""
    import os

    return spark.sparkContext.defaultParallelism if os.path.isfile(path) else None


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_ingest")
    stel.stream_ingest(spark, table_location(data_dir, "messages"), out, ONCE)
    return stel.ingested_rows(spark, out)


def stream_alerts_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_alerts")
    stel.stream_alerts_fanout(spark, table_location(data_dir, "messages"), out, ONCE)
    return stel.alert_channel(spark, out)


def stream_flow_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_taps")
    stel.stream_alerts_fanout(spark, table_location(data_dir, "messages"), out, ONCE, with_taps=True)
    return stel.flow_taps(spark, out)


def stream_station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_snapshot")
    path = table_location(data_dir, "messages")
    stel.stream_station_snapshot(spark, path, out, trigger=ONCE, spread_to=_spread_for(spark, path))
    return stel.current_snapshots(spark, out)


def stream_hourly_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_hourly_stats")
    path = table_location(data_dir, "messages")
    stel.stream_hourly_station_stats(spark, path, out, trigger=ONCE, spread_to=_spread_for(spark, path))
    return stel.finalised_hours(spark, out)


def stream_dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_dedupe_changes")
    scat.stream_dedupe_changes(spark, table_location(data_dir, "changes"), out, trigger=ONCE)
    return scat.deduped_events(spark, out)


def stream_apply_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_listings")
    listings = read_table(spark, data_dir, "listings")
    scat.stream_apply_listing_changes(spark, listings, table_location(data_dir, "changes"), out, trigger=ONCE)
    return scat.current_listings(spark, out)


def stream_refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_catalog")
    listings, photos = (read_table(spark, data_dir, t) for t in ("listings", "photos"))
    scat.stream_refresh_catalog(spark, listings, photos, table_location(data_dir, "changes"), out, trigger=ONCE)
    return scat.live_catalog(spark, out)


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_request_counts")
    sops.stream_request_counts(spark, table_location(data_dir, "requests"), out, trigger=ONCE)
    return sops.finalised_minutes(spark, out)


def stream_health_states(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_health")
    sops.stream_health_states(spark, table_location(data_dir, "requests"), out, trigger=ONCE)
    return sops.current_target_states(spark, out)


def refresh_hourly_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "hourly_refresh")
    shourly.refresh_hourly_buffer(spark, table_location(data_dir, "responses"), out, trigger=ONCE)
    return shourly.current_buffer(spark, out)
