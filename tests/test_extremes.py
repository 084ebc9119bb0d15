"""Extreme but finite values pass through every derived column, and open windows keep their late rows."""

import datetime as dt

from pyspark.sql import functions as F

from signalframe.functions import conditions as C
from signalframe.functions import text
from signalframe.operators import alerts
from signalframe.sources import schemas
from signalframe.streaming import telemetry as live

UTC = dt.timezone.utc


def test_air_quality_saturates(spark):
    row = spark.createDataFrame([(-1e10,), (1e300,)], "pm25 double").select(C.aqi("pm25").alias("aqi")).collect()
    assert [r["aqi"] for r in row] == [-(2**31), 250]


def test_number_texts(spark):
    values = [(12345678.0, "12345678"), (0.0005, "0.0005"), (26.4, "26.4"), (31.0, "31"), (-0.0, "0"), (-2e7, "-20000000")]
    df = spark.createDataFrame([(v,) for v, _ in values], "x double")
    assert [r[0] for r in df.select(text.number_text(F.col("x"))).collect()] == [t for _, t in values]
    large = spark.createDataFrame([(1e300,), (-1e18,)], "x double")
    made = large.select(text.fixed(F.col("x"), 1), text.fixed(F.col("x"), 0)).collect()
    assert made[0][0].startswith("1") and len(made[0][1]) == 301
    assert tuple(made[1]) == ("-1000000000000000000.0", "-1000000000000000000")


def test_rules_as_text_write_numbers_like_the_built_in_ones(spark):
    rows = [(1, 1, dt.datetime(2026, 3, 1), 12345678.0, 0.0005, 5.0), (1, 2, dt.datetime(2026, 3, 2), 31.0, -0.0, 60.0)]
    readings = spark.createDataFrame(rows, "station_id long, seq long, ts timestamp, temperature double, humidity double, pm25 double")
    got = alerts.apply_rules(readings).orderBy("seq").collect()
    assert got == alerts.alert_events(readings).orderBy("seq").collect()
    assert [a.message for a in got[0].alerts] == ["12345678C exceeds 31C threshold", "0.0005% below comfort range"]


def test_late_reading_counts_while_its_hour_is_open(spark, tmp_path):
    def land(seq, hour, minute):
        at = dt.datetime(2026, 2, 10, hour, minute, tzinfo=UTC)
        payload = '{"t": 20, "h": 50, "p": 5, "ts": %d}' % at.timestamp()
        spark.createDataFrame([(1, seq, "stations/1/weather", at, payload)], schemas.MESSAGES).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "messages"))
        live.stream_hourly_station_stats(spark, str(tmp_path / "messages"), str(tmp_path / "out"), allowed_lateness="1 hour")

    land(1, 10, 20)
    land(2, 11, 30)  # progress reaches 10:30, the 10:00 hour is open
    land(3, 10, 10)
    land(4, 13, 5)  # the 10:00 hour is final
    land(5, 10, 40)
    land(6, 13, 6)
    hours = {r["hour"].hour: r["n"] for r in live.finalised_hours(spark, str(tmp_path / "out")).collect()}
    assert hours == {10: 2, 11: 1}


def test_number_texts_read_back_as_the_same_double(spark):
    values = [0.00012345678901234567, 1e-12, -1.5e-7, 1.2345678901234567e19, 123456789.125, 1e300, 5e-324]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(text.number_text(F.col("x"))).collect()]
    assert [float(t) for t in got] == values and not any("E" in t or t.endswith(".0") for t in got)
    assert got[:5] == ["0.00012345678901234567", "0.000000000001", "-0.00000015", "12345678901234567000", "123456789.125"]
