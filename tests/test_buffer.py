"""The 48-reading buffer: last_n, window deltas, trend points, ticks and the snapshot."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from signalframe.operators import buffer, ingest
from signalframe.sources.tables import read_messages, table_location

from helpers import same_rows

BASE = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)


def _series(spark, temps, station=1, step_minutes=30):
    rows = [(station, i + 1, BASE + dt.timedelta(minutes=step_minutes * i), float(t), 50.0 + i % 3, 10.0)
            for i, t in enumerate(temps)]
    return spark.createDataFrame(rows, "station_id bigint, seq bigint, ts timestamp, temperature double, "
                                       "humidity double, pm25 double")


def test_last_n_keeps_third_to_fiftieth(spark):
    kept = buffer.last_n(_series(spark, range(1, 51))).orderBy("position").collect()
    assert [r.temperature for r in kept] == [float(t) for t in range(3, 51)]
    assert [r.position for r in kept] == list(range(48))


def test_window_delta_sequence(spark):
    deltas = buffer.window_delta(_series(spark, range(1, 51))).orderBy("seq").collect()
    assert [r.temp_delta for r in deltas] == [float(min(i, 47)) for i in range(50)]
    assert all(r.temp_up for r in deltas)


def test_window_delta_equals_a_plain_window(spark, sf001):
    readings = ingest.accepted_readings(read_messages(spark, table_location(sf001, "messages")))
    w = Window.partitionBy("station_id").orderBy("ts", "seq").rowsBetween(-47, 0)
    plain = readings.select(
        "station_id", "seq", "ts",
        (F.col("temperature") - F.first("temperature").over(w)).alias("temp_delta"),
        (F.col("humidity") - F.first("humidity").over(w)).alias("hum_delta"),
    ).withColumn("temp_up", F.col("temp_delta") >= 0)
    same_rows(buffer.window_delta(readings), plain)


def test_trend_scaling(spark):
    df = _series(spark, [20, 45, -5])
    pts = buffer.trend_series(buffer.last_n(df)).orderBy("position").collect()
    assert [r.y_temp for r in pts] == [0.5, 1.0, 0.0]
    assert pts[1].x == 1 / 47


def test_sample_ticks(spark):
    full = buffer.sample_ticks(buffer.last_n(_series(spark, range(48)))).orderBy("j").collect()
    assert [r.position for r in full] == [0, 9, 19, 28, 38, 47]
    three = buffer.sample_ticks(buffer.last_n(_series(spark, range(3)))).orderBy("j").collect()
    assert [r.position for r in three] == [0, 0, 1, 1, 2, 2]
    assert buffer.sample_ticks(buffer.last_n(_series(spark, [1]))).count() == 0


def test_snapshot_row(spark):
    snap = buffer.station_snapshot(_series(spark, range(1, 51))).first()
    assert snap.n_points == 48 and snap.temperature == 50.0 and snap.temp_change == 47.0
    assert snap.baseline_ts == (BASE + dt.timedelta(minutes=30 * 2)).replace(tzinfo=None)


def test_latest_reading_ignores_late_arrivals(spark):
    df = _series(spark, [1, 2, 3])
    late = spark.createDataFrame([(1, 99, BASE - dt.timedelta(days=1), 9.0, 9.0, 9.0)], df.schema)
    assert buffer.latest_reading(df.unionByName(late)).first().seq == 3


def test_last_n_plans_a_partial_limit_before_the_shuffle(spark):
    plan = buffer.last_n(_series(spark, range(100)))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_last_n_counts_exact_repeats_once(spark):
    df = _series(spark, range(1, 51))
    with_repeats = df.unionByName(df.where("seq > 45")).unionByName(df.where("seq = 50"))
    kept = buffer.last_n(with_repeats).orderBy("position").collect()
    assert [r.temperature for r in kept] == [float(t) for t in range(3, 51)]
    assert [r.position for r in kept] == list(range(48))
    same_rows(buffer.station_snapshot(with_repeats), buffer.station_snapshot(df))


def test_ordered_queries_count_exact_repeats_once(spark):
    from signalframe.operators import alerts

    df = _series(spark, [30 + (i % 5) for i in range(120)], step_minutes=7)
    with_repeats = df.unionByName(df.where("seq % 9 = 0"))
    same_rows(buffer.window_delta(with_repeats), buffer.window_delta(df))
    same_rows(alerts.alert_episodes(with_repeats), alerts.alert_episodes(df))
