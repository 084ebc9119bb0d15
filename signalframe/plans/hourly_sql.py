"""Expected-result SQL (DuckDB dialect) stating what the hourly-feed jobs return, used as test oracles."""

from signalframe.plans.telemetry_sql import ACCEPTED, _aqi, _comfort, _feels, _label, _severity

EXPLODED = """
WITH parsed AS (
  SELECT fetch_id, station_id, feed, zone, fetched_at, status,
         CASE WHEN json_valid(body) THEN TRY_CAST(body AS JSON) END AS doc
  FROM responses
), arrays AS (
  SELECT *, TRY_CAST(json_extract(doc, '$.hourly.time') AS VARCHAR[]) AS times,
         TRY_CAST(json_extract(doc, '$.hourly.temperature_2m') AS DOUBLE[]) AS t,
         TRY_CAST(json_extract(doc, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS h,
         TRY_CAST(json_extract(doc, '$.hourly.pm2_5') AS DOUBLE[]) AS p
  FROM parsed
), exploded AS (
  SELECT fetch_id, station_id, feed, zone, fetched_at, status, CAST(i - 1 AS INTEGER) AS position,
         times[i] AS local_time,
         timezone(zone, strptime(times[i], '%Y-%m-%dT%H:%M')) AS hour,
         CASE WHEN feed = 'weather' THEN t[i] ELSE p[i] END AS value1,
         CASE WHEN feed = 'weather' THEN h[i] END AS value2
  FROM arrays, range(1, len(times) + 1) r(i)
  WHERE times IS NOT NULL
)"""

EXPLODE_HOURLY_SQL = EXPLODED + """
SELECT fetch_id, station_id, feed, position, local_time, hour, value1, value2 FROM exploded"""

_COMPLETE = EXPLODED + """, complete AS (
  SELECT fetch_id, station_id, position, local_time, hour, value1 AS temperature, value2 AS humidity, fetched_at, status
  FROM exploded WHERE feed = 'weather' AND value1 IS NOT NULL AND value2 IS NOT NULL
), observed AS (SELECT * FROM complete WHERE hour <= fetched_at),
air AS (
  SELECT fetch_id, local_time, any_value(station_id) AS station_id, arg_max(value1, position) AS pm25
  FROM exploded WHERE feed = 'air' GROUP BY fetch_id, local_time
)"""

COMPLETE_HOURS_SQL = _COMPLETE + """
SELECT fetch_id, station_id, position, local_time, hour, temperature, humidity FROM complete"""

OBSERVED_UNTIL_SQL = _COMPLETE + """
SELECT fetch_id, station_id, position, local_time, hour, temperature, humidity FROM observed"""

LAST_PER_HOUR_SQL = _COMPLETE + "\nSELECT fetch_id, station_id, local_time, pm25 FROM air"

ALIGN_HOURLY_SQL = _COMPLETE + """
SELECT o.fetch_id, o.station_id, o.local_time, o.hour, o.temperature, o.humidity, a.pm25
FROM observed o LEFT JOIN air a USING (fetch_id, local_time)"""

FILL_PM25_SQL = _COMPLETE + """
SELECT o.fetch_id, o.station_id, o.local_time, o.hour, o.temperature, o.humidity, coalesce(a.pm25, 10e0) AS pm25,
       a.pm25 IS NULL AS pm25_imputed
FROM observed o LEFT JOIN air a USING (fetch_id, local_time)"""

_BACKFILL = EXPLODED + """, good AS (
  SELECT fetch_id FROM exploded WHERE status = 200 GROUP BY fetch_id
  HAVING count(DISTINCT feed) FILTER (WHERE feed IN ('weather', 'air')) = 2
), ex AS (SELECT e.* FROM exploded e JOIN good USING (fetch_id) WHERE e.status = 200),
weather AS (
  SELECT * FROM ex WHERE feed = 'weather' AND value1 IS NOT NULL AND value2 IS NOT NULL AND hour <= fetched_at
    AND fetched_at <= (SELECT max(fetched_at) FROM responses)
), air AS (
  SELECT fetch_id, local_time, arg_max(value1, position) AS pm25 FROM ex WHERE feed = 'air' GROUP BY 1, 2
), filled AS (
  SELECT w.station_id, w.fetch_id, w.hour, w.local_time, w.position, w.value1 AS temperature, w.value2 AS humidity,
         coalesce(a.pm25, 10e0) AS pm25, a.pm25 IS NULL AS pm25_imputed, w.fetched_at
  FROM weather w LEFT JOIN air a USING (fetch_id, local_time)
), newest AS (
  SELECT station_id, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM filled GROUP BY station_id
), kept AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.station_id ORDER BY f.hour DESC, f.position DESC) AS rn,
         count(*) OVER (PARTITION BY f.station_id) AS cnt
  FROM filled f JOIN newest USING (station_id, fetch_id)
), buf AS (
  SELECT station_id, fetch_id, hour, local_time, CAST(least(cnt, 48) - rn AS INTEGER) AS position, temperature,
         humidity, pm25, pm25_imputed
  FROM kept WHERE rn <= 48
)"""

HOURLY_BACKFILL_SQL = _BACKFILL + "\nSELECT * FROM buf"

HOURLY_SNAPSHOT_SQL = _BACKFILL + f""", ends AS (
  SELECT station_id, CAST(count(*) AS INTEGER) AS n_points, max(position) AS top FROM buf GROUP BY station_id
), cur AS (
  SELECT e.station_id, e.n_points, c.hour AS ts, b.hour AS baseline_ts, c.temperature, c.humidity, c.pm25,
         c.temperature - b.temperature AS temp_change, c.humidity - b.humidity AS hum_change
  FROM ends e JOIN buf c ON c.station_id = e.station_id AND c.position = e.top
  JOIN buf b ON b.station_id = e.station_id AND b.position = 0
)
SELECT station_id, n_points, ts, baseline_ts, temperature, humidity, pm25, temp_change, hum_change,
       {_aqi('pm25')} AS aqi, {_label(_aqi('pm25'))} AS aqi_label, {_severity(_aqi('pm25'))} AS severity,
       {_feels('temperature', 'humidity')} AS feels_like, {_comfort('temperature', 'humidity')} AS comfort
FROM cur"""

APPEND_LIVE_SQL = ACCEPTED + ", " + _BACKFILL.strip()[len("WITH "):] + """, live AS (
  SELECT station_id, seq, any_value(ts) AS ts, any_value(temperature) AS temperature, any_value(humidity) AS humidity,
         any_value(pm25) AS pm25
  FROM accepted GROUP BY station_id, seq
), both_sources AS (
  SELECT station_id, 'hourly' AS source, CAST(NULL AS BIGINT) AS seq, hour AS ts, temperature, humidity, pm25, 0 AS src
  FROM buf
  UNION ALL
  SELECT station_id, 'live', seq, ts, temperature, humidity, pm25, 1 FROM live
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, src DESC, seq DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY station_id) AS cnt
  FROM both_sources
)
SELECT station_id, CAST(least(cnt, 48) - rn AS INTEGER) AS position, source, seq, ts, temperature, humidity, pm25
FROM ranked WHERE rn <= 48"""

_FEED = EXPLODED + """, good AS (
  SELECT fetch_id FROM exploded WHERE status = 200 GROUP BY fetch_id
  HAVING count(DISTINCT feed) FILTER (WHERE feed IN ('weather', 'air')) = 2
), ex AS (SELECT e.* FROM exploded e JOIN good USING (fetch_id) WHERE e.status = 200),
fw AS (
  SELECT * FROM ex WHERE feed = 'weather' AND value1 IS NOT NULL AND value2 IS NOT NULL AND hour <= fetched_at
), fa AS (
  SELECT fetch_id, local_time, arg_max(value1, position) AS pm25 FROM ex WHERE feed = 'air' GROUP BY 1, 2
), feed AS (
  SELECT w.station_id, w.hour, w.fetch_id, w.fetched_at, w.value1 AS temperature, w.value2 AS humidity,
         coalesce(a.pm25, 10e0) AS pm25, a.pm25 IS NULL AS imputed
  FROM fw w LEFT JOIN fa a USING (fetch_id, local_time)
), newest AS (
  SELECT station_id, hour, arg_max(temperature, (fetched_at, fetch_id)) AS f_t, arg_max(humidity, (fetched_at, fetch_id)) AS f_h,
         arg_max(pm25, (fetched_at, fetch_id)) AS f_p, arg_max(imputed, (fetched_at, fetch_id)) AS f_imp
  FROM feed GROUP BY station_id, hour
)"""


SENSOR_FEED_BIAS_SQL = ACCEPTED + ", " + _FEED.strip()[len("WITH "):] + """, sensor AS (
  SELECT station_id, date_trunc('hour', ts) AS hour, avg(temperature) AS t, avg(humidity) AS h, avg(pm25) AS p
  FROM accepted GROUP BY 1, 2
)
SELECT s.station_id, count(*) AS matched_hours, avg(s.t - n.f_t) AS temp_bias, avg(s.h - n.f_h) AS hum_bias,
       avg(CASE WHEN NOT n.f_imp THEN s.p - n.f_p END) AS pm25_bias
FROM sensor s JOIN newest n USING (station_id, hour) GROUP BY s.station_id"""

HOURLY_FEED_COVERAGE_SQL = ACCEPTED + ", " + _FEED.strip()[len("WITH "):] + """, sensor AS (
  SELECT DISTINCT station_id, date_trunc('hour', ts) AS hour FROM accepted
)
SELECT s.station_id, count(*) AS sensor_hours, count(n.hour) AS covered_hours, count(n.hour) / count(*) AS coverage
FROM sensor s LEFT JOIN newest n USING (station_id, hour) GROUP BY s.station_id"""
