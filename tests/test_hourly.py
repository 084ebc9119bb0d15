"""The hourly backfill on a hand-built pair of stored responses."""

import datetime as dt
import json

from signalframe.operators import hourly
from signalframe.sources import schemas

FETCHED = dt.datetime(2024, 1, 1, 5, 0, tzinfo=dt.timezone.utc)

BOTH_FETCHED = FETCHED + dt.timedelta(seconds=1)


def _responses(spark, weather_body, air_body, zone="UTC", fetch_id=1, station=7, status=(200, 200)):
    rows = [
        (fetch_id, station, "weather", zone, FETCHED, status[0], weather_body),
        (fetch_id, station, "air", zone, FETCHED + dt.timedelta(seconds=1), status[1], air_body),
    ]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def _fixture(spark):
    times = [f"2024-01-01T0{h}:00" for h in range(7)]
    weather = {"hourly": {"time": [t for i, t in enumerate(times) if i != 4],
                          "temperature_2m": [20, None, 21, 22, 23, 24],
                          "relative_humidity_2m": [60, 60, 61, 62, 58, 57]}}
    air_times = [times[0], times[1], times[3], times[3], times[4], times[5], times[5], times[6]]
    air = {"hourly": {"time": air_times, "pm2_5": [0, 8, 7, None, 9, 7, 9, 9]}}
    return _responses(spark, json.dumps(weather), json.dumps(air))


def test_backfill_fixture(spark):
    buf = hourly.hourly_backfill(_fixture(spark), BOTH_FETCHED).orderBy("position").collect()
    assert [r.local_time[-5:] for r in buf] == ["00:00", "02:00", "03:00", "05:00"]
    assert [(r.pm25, r.pm25_imputed) for r in buf] == [(0.0, False), (10.0, True), (10.0, True), (9.0, False)]
    assert hourly.hourly_backfill(_fixture(spark), FETCHED).count() == 0  # the air response is not there yet
    snap = hourly.hourly_snapshot(hourly.hourly_backfill(_fixture(spark), BOTH_FETCHED)).first()
    assert snap.n_points == 4 and snap.temp_change == 3.0 and snap.hum_change == -2.0


def test_short_value_array_gives_nulls(spark):
    body = json.dumps({"hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "temperature_2m": [1.0],
                                  "relative_humidity_2m": [2.0, 3.0, 4.0]}})
    rows = hourly.explode_hourly(_responses(spark, body, "{}")).where("feed = 'weather'").orderBy("position").collect()
    assert [(r.value1, r.value2) for r in rows] == [(1.0, 2.0), (None, 3.0)]


def test_zone_offsets_convert_to_utc(spark):
    body = json.dumps({"hourly": {"time": ["2024-01-01T10:00"], "temperature_2m": [1.0], "relative_humidity_2m": [2.0]}})
    r = hourly.explode_hourly(_responses(spark, body, "{}", zone="Asia/Kathmandu")).first()
    assert r.hour == dt.datetime(2024, 1, 1, 4, 15)


def test_failed_or_single_feed_fetch_is_not_usable(spark):
    bad = _fixture(spark).where("feed = 'weather'")
    assert hourly.hourly_backfill(bad, FETCHED).count() == 0
    failed = _responses(spark, _fixture(spark).first().body, '{"error": true}', status=(200, 500))
    assert hourly.hourly_backfill(failed, FETCHED).count() == 0


def test_append_live_orders_hourly_before_live(spark):
    buf = hourly.hourly_backfill(_fixture(spark), BOTH_FETCHED)
    live = spark.createDataFrame(
        [(7, 1, dt.datetime(2024, 1, 1, 5, 0), 1.0, 2.0, 3.0)],
        "station_id bigint, seq bigint, ts timestamp, temperature double, humidity double, pm25 double",
    )
    rows = hourly.append_live(buf, live).orderBy("position").collect()
    assert [r.source for r in rows] == ["hourly"] * 4 + ["live"]


def test_feed_coverage_counts_observed_hours(spark):
    from signalframe.operators import reports

    feed = hourly.usable_hours(_fixture(spark))
    stats = spark.createDataFrame(
        [(7, dt.datetime(2024, 1, 1, 0, 0)), (7, dt.datetime(2024, 1, 1, 1, 0)), (7, dt.datetime(2024, 1, 1, 2, 0))],
        "station_id bigint, hour timestamp",
    )
    row = reports.hourly_feed_coverage(stats, feed).first()
    assert (row.sensor_hours, row.covered_hours) == (3, 2)


def test_history_prefers_the_sensor_and_never_mixes(spark):
    stats = spark.sql("select 1L station_id, timestamp'2026-02-01 10:00' hour, 20D temp_mean, 50D hum_mean, 5D pm25_mean")
    feed = spark.sql("""
        select 1L station_id, f fetch_id, to_timestamp(f_at) fetched_at, to_timestamp(h) hour, p position, t temperature, 40D humidity, 15D pm25, true pm25_imputed
        from values (1L, '2026-02-02', '2026-02-01 10:00', 0, 1D), (1L, '2026-02-02', '2026-02-01 11:30', 1, 2D),
                    (2L, '2026-02-03', '2026-02-01 11:00', 0, 3D), (2L, '2026-02-03', '2026-02-01 11:30', 1, 4D) as v(f, f_at, h, p, t)""")
    rows = [(r.hour.hour, r.source, r.temperature, r.pm25_imputed) for r in hourly.hourly_history(stats, feed).orderBy("hour").collect()]
    assert [r[1:] for r in rows] == [("sensor", 20.0, False), ("feed", 4.0, True)]
