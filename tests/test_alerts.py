"""Alert rules: user rules as SQL text, table-driven bands and episodes."""

import datetime as dt
import math

from pyspark.sql import functions as F

from signalframe.functions import conditions as C
from signalframe.operators import alerts, buffer, ingest
from signalframe.sources.tables import read_messages, table_location

from helpers import same_rows


def _readings(spark, sf001):
    return ingest.accepted_readings(read_messages(spark, table_location(sf001, "messages")))


def test_station_rules_as_sql_text_equal_the_built_in_rules(spark, sf001):
    readings = _readings(spark, sf001)
    same_rows(alerts.apply_rules(readings, alerts.STATION_RULES), alerts.alert_events(readings))


def test_user_rule_list(spark):
    df = spark.createDataFrame([(1, 1, dt.datetime(2026, 2, 1), 20.0, 50.0, 160.0)],
                               "station_id bigint, seq bigint, ts timestamp, temperature double, humidity double, "
                               "pm25 double")
    rules = [("critical", "air", "pm25 > 150", "concat('PM2.5 spike ', cast(pm25 as string))")]
    row = alerts.apply_rules(df, rules).first()
    assert [(a.level, a.message) for a in row.alerts] == [("critical", "PM2.5 spike 160.0")]


def test_band_table_equals_the_index(spark, sf001):
    bands = spark.createDataFrame(list(C.PM25_BANDS), "c_lo double, c_hi double, i_lo int, i_hi int")
    readings = _readings(spark, sf001)
    got = alerts.interpolate_bands(readings, "pm25", bands, 250).select("station_id", "seq", "result")
    want = readings.select("station_id", "seq", C.aqi("pm25").alias("result"))
    same_rows(got, want)


def test_active_alerts_wording(spark):
    df = spark.createDataFrame([(1, 1, dt.datetime(2026, 2, 1), 32.45, 39.5, 500.0)],
                               "station_id bigint, seq bigint, ts timestamp, temperature double, humidity double, "
                               "pm25 double")
    rows = alerts.active_alerts(buffer.latest_reading(df)).orderBy("rank").collect()
    assert [(r.rank, r.title, r.message) for r in rows] == [
        (1, "High temperature", "32.5°C exceeds 31°C threshold"),
        (2, "Air quality degrading", "AQI 250 — Unhealthy"),
        (3, "Low humidity", "40% below comfort range"),
    ]


def test_episodes_split_on_a_quiet_reading(spark):
    temps = [32, 33, 30, 31, 31, 20]
    df = spark.createDataFrame(
        [(1, i, dt.datetime(2026, 2, 1) + dt.timedelta(minutes=i), float(t), 50.0, 5.0) for i, t in enumerate(temps)],
        "station_id bigint, seq bigint, ts timestamp, temperature double, humidity double, pm25 double",
    )
    eps = alerts.alert_episodes(df).where(F.col("metric") == "temperature").orderBy("start_seq").collect()
    assert [(e.start_seq, e.n, e.peak) for e in eps] == [(0, 2, 33.0), (3, 2, 31.0)]


def test_band_table_of_any_size(spark):
    bands = [(i * 2.0, i * 2.0 + 1.5, i * 10, i * 10 + 9) for i in range(3000)]
    values = [-5.0, 0.0, 1.5, 1.7, 2.0, 777.25, 5999.5, 5999.6, None]
    df = spark.createDataFrame([(v,) for v in values], "pm25 double")
    table = spark.createDataFrame(bands, "c_lo double, c_hi double, i_lo int, i_hi int")
    got = {r["value"]: r["result"] for r in alerts.interpolate_bands(df, "pm25", table, -1).collect()}
    want = {None: None}
    for v in values[:-1]:
        band = next((b for b in bands if v <= b[1]), None)
        want[v] = math.floor((band[3] - band[2]) / (band[1] - band[0]) * (v - band[0]) + band[2] + 0.5) if band else -1
    assert got == want
