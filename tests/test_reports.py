"""Reports without expected-result SQL: round trips, held-out accuracy, rank tolerances and brute force."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from signalframe.operators import buffer, forecast, geo, ingest, operations, reports
from signalframe.plans import telemetry
from signalframe.sources import schemas
from signalframe.sources.tables import read_messages, read_table, table_location

from helpers import same_rows


def test_publish_round_trip(spark, sf001):
    readings = ingest.accepted_readings(read_messages(spark, table_location(sf001, "messages")))
    published = telemetry.publish_payloads(readings)
    as_messages = published.select(
        "station_id", "seq", "topic", F.lit(dt.datetime(2026, 3, 1)).cast("timestamp").alias("received_at"), "payload"
    )
    back = ingest.accepted_readings(as_messages)
    want = readings.select("station_id", "seq", F.date_trunc("second", "ts").alias("ts"), "temperature", "humidity", "pm25")
    assert back.count() == readings.count()
    same_rows(back, want)
    assert published.where(F.col("payload").rlike("null")).count() == 0
    first = published.first().payload
    assert first.startswith('{"temperature":') and '"humidity":' in first and first.index("pm25") < first.index('"ts"')


def test_forecast_beats_persistence_on_held_out_hours(spark, sf001):
    stats = reports.hourly_station_stats(ingest.accepted_readings(read_messages(spark, table_location(sf001, "messages"))))
    pred = forecast.pm25_forecast(stats)
    pairs = forecast.hourly_pairs(stats).select("station_id", "hour", "previous")
    joined = pred.join(pairs, ["station_id", "hour"])
    row = joined.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("previous") - F.col("actual"))).alias("persistence"),
        F.count(F.lit(1)).alias("n"), F.min("predicted").alias("lowest"),
    ).first()
    assert row.n == pred.count() > 0
    assert row.model <= row.persistence and row.lowest >= 0


def test_forecast_leans_on_all_stations_where_one_has_few_hours(spark):
    first = dt.datetime(2026, 1, 1)
    history = {1: [10.0, 14.0] * 120, 2: [None] * 200 + [50.0 + i % 7 for i in range(40)], 3: [None] * 67 + [30.0, 36.0, 33.0] + [None] * 100 + [31.0] * 70}
    rows = [(s, first + dt.timedelta(hours=h), v) for s, values in history.items() for h, v in enumerate(values) if v is not None]
    got = forecast.pm25_forecast(spark.createDataFrame(rows, "station_id long, hour timestamp, pm25_mean double")).collect()
    split = 240 - 7 * 24
    pairs = {s: [(a, b) for h, (a, b) in enumerate(zip(v, v[1:])) if h + 1 < split and None not in (a, b)] for s, v in history.items()}
    assert [len(pairs[s]) for s in (1, 2, 3)] == [split - 1, 0, 2]

    def sums(of):
        return np.array([len(of), sum(x for x, _ in of), sum(y for _, y in of), sum(x * x for x, _ in of), sum(x * y for x, y in of)])

    pooled = sums([p for own in pairs.values() for p in own])
    assert {r.station_id for r in got} == {1, 2, 3}
    for r in got:
        n, sx, sy, sxx, sxy = sums(pairs[r.station_id]) + forecast.PRIOR_PAIRS * pooled / pooled[0]
        slope = min(1.0, max(0.0, (sxy - sx * sy / n) / (sxx - sx * sx / n)))
        before = history[r.station_id][int((r.hour - first).total_seconds()) // 3600 - 1]
        assert math.isclose(r.predicted, max(0.0, (sy - slope * sx) / n + slope * before), rel_tol=1e-9)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_pm25_quantiles_within_rank_tolerance(spark, sf001):
    readings = ingest.accepted_readings(read_messages(spark, table_location(sf001, "messages")))
    groups = {}
    for r in readings.select("station_id", F.to_date("ts").alias("day"), "pm25").collect():
        groups.setdefault((r.station_id, r.day), []).append(r.pm25)
    for r in reports.approx_pm25_quantiles(readings).collect():
        vals = groups[(r.station_id, r.day)]
        assert r.n == len(vals)
        assert all(_rank_ok(vals, q, got) for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)))


def test_latency_percentiles_within_rank_tolerance(spark, sf001):
    routed = operations.route_requests(read_table(spark, sf001, "requests"))
    groups = {}
    for r in routed.where(F.col("latency_ms").isNotNull()).select("service", F.to_date("ts").alias("day"), "latency_ms").collect():
        groups.setdefault((r.service, r.day), []).append(r.latency_ms)
    for r in operations.latency_percentiles(routed).collect():
        vals = groups[(r.service, r.day)]
        assert r.n == len(vals)
        assert all(_rank_ok(vals, q, got) for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)))


def test_top_paths_equal_exact_counts(spark, sf001):
    req = read_table(spark, sf001, "requests")
    exact = {}
    for r in req.dropDuplicates(["request_id"]).collect():
        t = __import__("re").sub(r"[0-9]+", "{n}", (r.path or "").split("?", 1)[0])
        exact[t] = exact.get(t, 0) + 1
    got = {r.template: r.hits for r in operations.top_paths(req).collect()}
    assert all(exact[t] == h for t, h in got.items())
    cutoff = sorted(exact.values(), reverse=True)[:20][-1]
    assert all(t in got for t, c in exact.items() if c > cutoff)


def test_nearby_stations_on_the_registry(spark, data_root):
    stations = read_table(spark, f"{data_root}/sf0.1", "stations")
    pts = [(r.station_id, r.lat, r.lon) for r in stations.collect() if r.lat is not None and r.lon is not None]
    want = set()
    for i, (a, la, oa) in enumerate(pts):
        for b, lb, ob in pts[i + 1:]:
            p1, p2 = math.radians(la), math.radians(lb)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(ob - oa) / 2) ** 2
            if 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h))) < 1000.0:
                want.add((min(a, b), max(a, b)))
    got = {(r.station_a, r.station_b) for r in geo.nearby_stations(stations, 1000.0).collect()}
    assert got == want and len(want) > 0


def test_format_strings(spark):
    snap = spark.createDataFrame(
        [(1, dt.datetime(2026, 2, 1, 23, 30), 26.25, 61.45, 18.0, 26.848, -0.35, 1.45)],
        "station_id bigint, ts timestamp, temperature double, humidity double, pm25 double, feels_like double, "
        "temp_change double, hum_change double",
    )
    stations = spark.createDataFrame([(1, "s", "Asia/Kathmandu", None, None, None, 3, "1")], schemas.STATIONS)
    r = buffer.format_readings(snap, stations).first()
    assert (r.temp_text, r.hum_text, r.pm_text, r.feels_text) == ("26.3", "61.5", "18.0", "26.8")
    assert (r.temp_delta_text, r.hum_delta_text, r.time_label) == ("↓ 0.3 °C", "↑ 1.4 %", "05:15")
