"""Each job against its expected-result SQL, run by DuckDB over the same tables."""

import datetime
import decimal
import os

import duckdb
import pytest

from signalframe.plans import (
    catalog,
    catalog_sql,
    graph,
    graph_sql,
    hourly,
    hourly_sql,
    operations,
    operations_sql,
    streams,
    telemetry,
    telemetry_sql,
)

TABLES = ("messages", "stations", "responses", "components", "links", "traces", "listings", "photos", "bookings",
          "changes", "requests", "metrics")

TELEMETRY = ["ingest_readings", "with_aqi", "with_aqi_category", "with_feels_like", "with_comfort", "interpolate_bands",
             "latest_reading", "last_n", "trend_series", "station_snapshot", "window_delta", "hourly_station_stats",
             "message_quality_report", "late_message_report", "alert_events", "station_reporting_gaps",
             "approx_active_stations", "alert_episodes", "sample_ticks", "station_interval_drift", "station_uptime", "reading_anomalies",
             "daily_aqi_exceedance", "read_messages", "normalize_readings", "valid_readings"]
FEED_VS_SENSOR = ["sensor_feed_bias", "hourly_feed_coverage"]
GRAPH = ["edges_on_path", "path_nodes", "resolve_edges", "describe_nodes", "incident_edges", "neighbors",
         "unconnected_nodes", "trace_hops", "match_hops", "trace_path_validity", "slow_hops", "reachable_nodes", "downstream_impact",
         "graph_components"]
CATALOG = ["dedupe_change_events", "dead_letters", "filter_catalog", "available_listings", "availability_calendar", "storage_tiers",
           "listing_occupancy", "city_price_summary", "booking_revenue_by_city", "double_bookings", "faceted_search", "facet_counts", "apply_listing_changes", "build_search_index",
           "listing_documents", "require_listing_fields"]
OPERATIONS = ["route_requests", "request_error_rates", "approx_top_paths", "capacity_report", "health_states",
              "target_availability"]

HOURLY = ["explode_hourly", "complete_hours", "observed_until", "last_per_hour", "align_hourly", "fill_pm25",
          "hourly_backfill", "hourly_snapshot", "append_live"]

CASES = ([(telemetry, telemetry_sql, n) for n in TELEMETRY] + [(hourly, hourly_sql, n) for n in HOURLY]
         + [(telemetry, hourly_sql, n) for n in FEED_VS_SENSOR] + [(graph, graph_sql, n) for n in GRAPH]
         + [(catalog, catalog_sql, n) for n in CATALOG] + [(operations, operations_sql, n) for n in OPERATIONS])


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


# Streams that, run over a whole table, end equal to a batch statement: (stream, module, statement).
STREAM_CASES = [
    ("stream_ingest_readings", telemetry_sql, "INGEST_READINGS_SQL"),
    ("stream_alerts_fanout", telemetry_sql, "ALERT_EVENTS_SQL"),
    ("stream_station_snapshot", telemetry_sql, "STATION_SNAPSHOT_SQL"),
    ("stream_dedupe_changes", catalog_sql, "STREAM_DEDUPE_CHANGES_SQL"),
    ("stream_apply_listing_changes", catalog_sql, "APPLY_LISTING_CHANGES_SQL"),
    ("stream_health_states", operations_sql, "STREAM_HEALTH_STATES_SQL"),
    ("refresh_hourly_buffer", hourly_sql, "HOURLY_BACKFILL_SQL"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_job_equals_expected_sql(spark, folder, module, sql_module, name):
    df = getattr(module, name)(spark, folder)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=str)
    rel = _duck(folder).sql(getattr(sql_module, f"{name.upper()}_SQL"))
    assert rel.columns == df.columns
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=str)
    assert got == want


@pytest.mark.parametrize("name,sql_module,statement", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_ends_equal_to_batch_sql(spark, folder, name, sql_module, statement):
    df = getattr(streams, name)(spark, folder)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=str)
    rel = _duck(folder).sql(getattr(sql_module, statement))
    assert rel.columns == df.columns
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=str)
    assert got == want
