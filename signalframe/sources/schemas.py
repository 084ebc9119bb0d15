"""Declared schemas of the raw tables; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGES = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("interval_s", T.IntegerType()),
        T.StructField("firmware", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

COMPONENTS = T.StructType(
    [
        T.StructField("node_id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("responsibility", T.StringType()),
        T.StructField("scaling", T.ArrayType(T.StringType())),
        T.StructField("tech", T.ArrayType(T.StringType())),
    ]
)

LINKS = T.StructType(
    [
        T.StructField("edge_id", T.LongType()),
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)

TRACES = T.StructType(
    [
        T.StructField("trace_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

PRICE = T.DecimalType(12, 2)

LISTINGS = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("amenities", T.ArrayType(T.StringType())),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PHOTOS = T.StructType(
    [
        T.StructField("photo_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

BOOKINGS = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("guest_id", T.LongType()),
        T.StructField("check_in", T.DateType()),
        T.StructField("check_out", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("total", PRICE),
    ]
)

CHANGE_AFTER = T.StructType(
    [
        T.StructField("host_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("amenities", T.ArrayType(T.StringType())),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

CHANGES = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("after", CHANGE_AFTER),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("cluster_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

METRICS = T.StructType(
    [
        T.StructField("cluster_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("tasks", T.IntegerType()),
        T.StructField("cpu_pct", T.DoubleType()),
        T.StructField("mem_pct", T.DoubleType()),
        T.StructField("queue_depth", T.LongType()),
    ]
)

TABLES = {
    "messages": MESSAGES,
    "stations": STATIONS,
    "responses": RESPONSES,
    "components": COMPONENTS,
    "links": LINKS,
    "traces": TRACES,
    "listings": LISTINGS,
    "photos": PHOTOS,
    "bookings": BOOKINGS,
    "changes": CHANGES,
    "requests": REQUESTS,
    "metrics": METRICS,
}
