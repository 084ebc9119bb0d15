"""Expected-result SQL (DuckDB dialect) stating what the telemetry jobs return, used as test oracles.

Each constant is one SELECT over views named like the raw tables.  They share
the ``ACCEPTED`` definition of clean readings, written independently of the
Spark code: the last of a repeated JSON key is found by searching the
payload's key list from the end.
"""

# Text of a value that counts as a plain decimal number.
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _last(key: str) -> str:
    """JSON text of the last occurrence of ``key`` in the payload, null when absent or JSON null."""
    return (f"nullif(rv[list_position(rk, '{key}')]::VARCHAR, 'null')")


def _number(raw: str) -> str:
    s = f"regexp_replace(json_extract_string({raw}::JSON, '$'), '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN {raw} IS NULL THEN NULL "
        f"WHEN json_type({raw}::JSON) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST({raw} AS DOUBLE) "
        f"WHEN json_type({raw}::JSON) = 'VARCHAR' AND regexp_full_match({s}, '{_DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) "
        "END"
    )


def _finite(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND NOT isinf({x}))"


_RAW = {
    "temperature": f"coalesce({_last('temperature')}, {_last('temp')}, {_last('t')})",
    "humidity": f"coalesce({_last('humidity')}, {_last('hum')}, {_last('h')})",
    "pm25": f"coalesce({_last('pm25')}, {_last('pm')}, {_last('p')})",
}

CLASSIFIED = f"""
WITH w AS (
  SELECT station_id, seq, any_value(received_at) AS received_at, any_value(payload) AS payload
  FROM messages WHERE suffix(topic, '/weather') GROUP BY station_id, seq
), j AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
                 THEN TRY_CAST(payload AS JSON) END AS doc
  FROM w
), kv AS (
  SELECT *, list_reverse(json_keys(doc)) AS rk, list_reverse(json_extract(doc, '$.*')) AS rv FROM j
), raw AS (
  SELECT station_id, seq, received_at, doc IS NOT NULL AS is_object,
         {_RAW['temperature']} AS r_t, {_RAW['humidity']} AS r_h, {_RAW['pm25']} AS r_p, {_last('ts')} AS r_ts
  FROM kv
), num AS (
  SELECT *, {_number('r_t')} AS v_t, {_number('r_h')} AS v_h, {_number('r_p')} AS v_p, {_number('r_ts')} AS v_ts
  FROM raw
), classified AS (
  SELECT station_id, seq, received_at,
         CASE WHEN {_finite('v_ts')} AND v_ts = floor(v_ts) AND abs(v_ts) <= 253402300799
              THEN to_timestamp(v_ts) ELSE received_at END AS ts,
         ({_finite('v_ts')} AND v_ts = floor(v_ts) AND abs(v_ts) <= 253402300799) AS ts_from_payload,
         CASE WHEN NOT is_object THEN 'not_json'
              WHEN r_t IS NULL OR r_h IS NULL OR r_p IS NULL THEN 'missing_field'
              WHEN NOT ({_finite('v_t')} AND {_finite('v_h')} AND {_finite('v_p')}) THEN 'bad_number' END AS reject_reason,
         v_t, v_h, v_p
  FROM num
)"""

ACCEPTED = CLASSIFIED + """, accepted AS (
  SELECT station_id, seq, ts, received_at, ts_from_payload, v_t AS temperature, v_h AS humidity, v_p AS pm25
  FROM classified WHERE reject_reason IS NULL
)"""


def _aqi(x: str) -> str:
    bands = ((0.0, 12.0, 0, 50), (12.1, 35.4, 51, 100), (35.5, 55.4, 101, 150), (55.5, 150.4, 151, 200))
    parts = " ".join(
        f"WHEN {x} <= {hi}e0 THEN CAST(floor(({ihi - ilo}e0 / ({hi}e0 - {lo}e0)) * ({x} - {lo}e0) + {ilo}e0 + 0.5e0) AS INTEGER)"
        for lo, hi, ilo, ihi in bands
    )
    return f"(CASE WHEN {x} IS NULL THEN NULL {parts} ELSE 250 END)"


def _label(a: str) -> str:
    return (f"(CASE WHEN {a} <= 50 THEN 'Good' WHEN {a} <= 100 THEN 'Moderate' "
            f"WHEN {a} <= 150 THEN 'Unhealthy (SG)' ELSE 'Unhealthy' END)")


def _severity(a: str) -> str:
    return f"(CASE WHEN {a} <= 50 THEN 'green' WHEN {a} <= 100 THEN 'amber' ELSE 'red' END)"


def _feels(t: str, h: str) -> str:
    return f"(CASE WHEN {t} > 27 THEN {t} + ({h} - 50e0) * 0.04e0 + ({t} - 27e0) * 0.18e0 ELSE {t} + ({h} - 50e0) * 0.04e0 END)"


def _comfort(t: str, h: str) -> str:
    return (f"(CASE WHEN {t} >= 30 OR {h} >= 72 THEN 'Warm / Humid' WHEN {t} <= 20 THEN 'Cool' "
            f"WHEN {h} < 40 THEN 'Dry' ELSE 'Comfortable' END)")


INGEST_READINGS_SQL = CLASSIFIED + """
SELECT station_id, seq, ts, received_at,
       CASE WHEN reject_reason IS NULL THEN v_t END AS temperature,
       CASE WHEN reject_reason IS NULL THEN v_h END AS humidity,
       CASE WHEN reject_reason IS NULL THEN v_p END AS pm25,
       reject_reason
FROM classified"""

WITH_AQI_SQL = ACCEPTED + f"\nSELECT station_id, seq, pm25, {_aqi('pm25')} AS aqi FROM accepted"

WITH_AQI_CATEGORY_SQL = ACCEPTED + f"""
SELECT station_id, seq, aqi, {_label('aqi')} AS aqi_label, {_severity('aqi')} AS severity
FROM (SELECT station_id, seq, {_aqi('pm25')} AS aqi FROM accepted)"""

WITH_FEELS_LIKE_SQL = ACCEPTED + f"""
SELECT station_id, seq, temperature, humidity, {_feels('temperature', 'humidity')} AS feels_like FROM accepted"""

WITH_COMFORT_SQL = ACCEPTED + f"\nSELECT station_id, seq, {_comfort('temperature', 'humidity')} AS comfort FROM accepted"

INTERPOLATE_BANDS_SQL = ACCEPTED + f"\nSELECT station_id, seq, pm25 AS value, {_aqi('pm25')} AS result FROM accepted"

LATEST_READING_SQL = ACCEPTED + """
SELECT station_id, seq, ts, temperature, humidity, pm25 FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, seq DESC) AS rn FROM accepted
) WHERE rn = 1"""

_BUFFER = ACCEPTED + """, buf AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, seq DESC) AS rn,
              count(*) OVER (PARTITION BY station_id) AS cnt FROM accepted
  ) WHERE rn <= 48
), pos AS (
  SELECT *, CAST(least(cnt, 48) - rn AS INTEGER) AS position FROM buf
)"""

LAST_N_SQL = _BUFFER + "\nSELECT station_id, seq, position, ts, temperature, humidity, pm25 FROM pos"

TREND_SERIES_SQL = _BUFFER + """
SELECT station_id, position, position / 47e0 AS x,
       least(40e0, greatest(0e0, temperature)) / 40e0 AS y_temp,
       least(100e0, greatest(0e0, humidity)) / 100e0 AS y_hum,
       least(60e0, greatest(0e0, pm25)) / 60e0 AS y_pm
FROM pos"""

STATION_SNAPSHOT_SQL = _BUFFER + f""", cur AS (
  SELECT p.station_id, p.n_points, c.ts, b.ts AS baseline_ts, c.temperature, c.humidity, c.pm25,
         c.temperature - b.temperature AS temp_change, c.humidity - b.humidity AS hum_change
  FROM (SELECT station_id, CAST(count(*) AS INTEGER) AS n_points FROM pos GROUP BY station_id) p
  JOIN pos c ON c.station_id = p.station_id AND c.position = p.n_points - 1
  JOIN pos b ON b.station_id = p.station_id AND b.position = 0
)
SELECT station_id, n_points, ts, baseline_ts, temperature, humidity, pm25, temp_change, hum_change,
       {_aqi('pm25')} AS aqi, {_label(_aqi('pm25'))} AS aqi_label, {_severity(_aqi('pm25'))} AS severity,
       {_feels('temperature', 'humidity')} AS feels_like, {_comfort('temperature', 'humidity')} AS comfort
FROM cur"""

WINDOW_DELTA_SQL = ACCEPTED + """
SELECT station_id, seq, ts, temperature - first_value(temperature) OVER w AS temp_delta,
       humidity - first_value(humidity) OVER w AS hum_delta,
       temperature - first_value(temperature) OVER w >= 0 AS temp_up
FROM accepted
WINDOW w AS (PARTITION BY station_id ORDER BY ts, seq ROWS BETWEEN 47 PRECEDING AND CURRENT ROW)"""

HOURLY_STATION_STATS_SQL = ACCEPTED + f"""
SELECT station_id, date_trunc('hour', ts) AS hour, count(*) AS n,
       avg(temperature) AS temp_mean, min(temperature) AS temp_min, max(temperature) AS temp_max,
       avg(humidity) AS hum_mean, min(humidity) AS hum_min, max(humidity) AS hum_max,
       avg(pm25) AS pm25_mean, min(pm25) AS pm25_min, max(pm25) AS pm25_max,
       avg({_aqi('pm25')}) AS aqi_mean, max({_aqi('pm25')}) AS aqi_max
FROM accepted GROUP BY 1, 2"""

MESSAGE_QUALITY_REPORT_SQL = CLASSIFIED + """, received AS (
  SELECT station_id, CAST(received_at AS DATE) AS day, count(*) AS "rows"
  FROM messages WHERE suffix(topic, '/weather') GROUP BY 1, 2
), outcome AS (
  SELECT station_id, CAST(received_at AS DATE) AS day, count(*) AS distinct_rows,
         count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
         count(*) FILTER (WHERE reject_reason = 'not_json') AS not_json,
         count(*) FILTER (WHERE reject_reason = 'missing_field') AS missing_field,
         count(*) FILTER (WHERE reject_reason = 'bad_number') AS bad_number,
         count(*) FILTER (WHERE reject_reason IS NULL AND (v_t < -40 OR v_t > 60 OR v_h < 0 OR v_h > 100
                                                            OR v_p < 0 OR v_p > 1000)) AS out_of_range
  FROM classified GROUP BY 1, 2
)
SELECT r.station_id, r.day, r."rows", r."rows" - o.distinct_rows AS repeats, o.accepted, o.not_json,
       o.missing_field, o.bad_number, o.out_of_range
FROM received r JOIN outcome o USING (station_id, day)"""

LATE_MESSAGE_REPORT_SQL = ACCEPTED + """
SELECT station_id, count(*) AS n, count(*) FILTER (WHERE lateness > 600) AS late, max(lateness) AS max_lateness_s,
       count(*) FILTER (WHERE lateness < 0) AS early, count(*) FILTER (WHERE lateness > 600) / count(*) AS late_share
FROM (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6::DOUBLE AS lateness FROM accepted WHERE ts_from_payload)
GROUP BY station_id"""

ALERT_EVENTS_SQL = ACCEPTED + f""", scored AS (SELECT *, {_aqi('pm25')} AS aqi FROM accepted), fired AS (
  SELECT station_id, seq, ts, aqi, list_filter([
    CASE WHEN temperature >= 31 THEN {{'level': 'critical', 'metric': 'temperature',
         'message': regexp_replace(CAST(temperature AS VARCHAR), '\\.0$', '') || 'C exceeds 31C threshold'}} END,
    CASE WHEN aqi > 50 THEN {{'level': 'warning', 'metric': 'air', 'message': 'AQI ' || CAST(aqi AS VARCHAR) || ' degrading'}} END,
    CASE WHEN humidity < 40 THEN {{'level': 'info', 'metric': 'humidity',
         'message': regexp_replace(CAST(humidity AS VARCHAR), '\\.0$', '') || '% below comfort range'}} END
  ], lambda x: x IS NOT NULL) AS alerts
  FROM scored
)
SELECT * FROM fired WHERE len(alerts) > 0"""

STATION_REPORTING_GAPS_SQL = """
WITH m AS (
  SELECT station_id, seq, any_value(received_at) AS received_at FROM messages GROUP BY station_id, seq
), pairs AS (
  SELECT station_id, received_at AS gap_start,
         lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at, seq) AS gap_end
  FROM m
)
SELECT p.station_id, p.gap_start, p.gap_end, (epoch_us(p.gap_end) - epoch_us(p.gap_start)) / 1e6::DOUBLE AS gap_seconds
FROM pairs p LEFT JOIN stations s USING (station_id)
WHERE p.gap_end IS NOT NULL
  AND (epoch_us(p.gap_end) - epoch_us(p.gap_start)) / 1e6::DOUBLE > coalesce(s.interval_s * 10e0, 30e0)"""

APPROX_ACTIVE_STATIONS_SQL = ACCEPTED + """
SELECT date_trunc('hour', ts) AS hour, count(DISTINCT station_id) AS stations, count(*) AS readings
FROM accepted GROUP BY 1"""

ALERT_EPISODES_SQL = ACCEPTED + f""", flagged AS (
  SELECT station_id, seq, ts, temperature, humidity, {_aqi('pm25')} AS aqi,
         row_number() OVER (PARTITION BY station_id ORDER BY ts, seq) AS g
  FROM accepted
), fires AS (
  SELECT station_id, seq, ts, g, 'temperature' AS metric, temperature AS value FROM flagged WHERE temperature >= 31
  UNION ALL SELECT station_id, seq, ts, g, 'air', CAST(aqi AS DOUBLE) FROM flagged WHERE aqi > 50
  UNION ALL SELECT station_id, seq, ts, g, 'humidity', humidity FROM flagged WHERE humidity < 40
), islands AS (
  SELECT *, g - row_number() OVER (PARTITION BY station_id, metric ORDER BY g) AS island FROM fires
)
SELECT station_id, metric, arg_min(seq, g) AS start_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n,
       CASE WHEN metric = 'humidity' THEN min(value) ELSE max(value) END AS peak
FROM islands GROUP BY station_id, metric, island"""

SAMPLE_TICKS_SQL = _BUFFER + """, sizes AS (
  SELECT station_id, count(*) AS len FROM pos GROUP BY station_id HAVING count(*) > 1
), picks AS (
  SELECT station_id, CAST(j AS INTEGER) AS j, CAST(floor(j * (len - 1) / 5e0 + 0.5e0) AS INTEGER) AS position
  FROM sizes, range(6) t(j)
)
SELECT p.station_id, p.j, p.position, b.ts FROM picks p JOIN pos b USING (station_id, position)"""

STATION_INTERVAL_DRIFT_SQL = """
WITH m AS (
  SELECT station_id, seq, any_value(received_at) AS received_at FROM messages GROUP BY station_id, seq
), gaps AS (
  SELECT station_id, (epoch_us(lead(received_at) OVER w) - epoch_us(received_at)) / 1e6::DOUBLE AS gap
  FROM m WINDOW w AS (PARTITION BY station_id ORDER BY received_at, seq)
), s AS (
  SELECT station_id, count(*) + 1 AS messages, quantile_disc(gap, 0.5) AS median_gap_s
  FROM gaps WHERE gap IS NOT NULL GROUP BY station_id
)
SELECT s.station_id, st.interval_s, s.messages, s.median_gap_s, s.median_gap_s / st.interval_s AS drift_ratio
FROM s LEFT JOIN stations st USING (station_id)"""

READING_ANOMALIES_SQL = ACCEPTED + """, stacked AS (
  SELECT station_id, seq, hour(ts) AS hod, 'temperature' AS measure, temperature AS value FROM accepted
  UNION ALL SELECT station_id, seq, hour(ts), 'humidity', humidity FROM accepted
  UNION ALL SELECT station_id, seq, hour(ts), 'pm25', pm25 FROM accepted
), med AS (
  SELECT station_id, measure, hod, quantile_disc(value, 0.5) AS m FROM stacked
  GROUP BY 1, 2, 3 HAVING count(*) >= 20
), dev AS (
  SELECT s.*, d.m, abs(s.value - d.m) AS dv FROM stacked s JOIN med d USING (station_id, measure, hod)
), spread AS (
  SELECT station_id, measure, hod, quantile_disc(dv, 0.5) AS sp FROM dev GROUP BY 1, 2, 3
)
SELECT d.station_id, d.seq, d.measure, d.value, d.m AS median, d.dv / s.sp AS score
FROM dev d JOIN spread s USING (station_id, measure, hod)
WHERE s.sp > 0 AND d.dv > 5 * s.sp"""

DAILY_AQI_EXCEEDANCE_SQL = ACCEPTED + f""", stats AS (
  SELECT station_id, date_trunc('hour', ts) AS hour, avg(aqi) AS aqi_mean, max(aqi) AS aqi_max
  FROM (SELECT *, {_aqi('pm25')} AS aqi FROM accepted) GROUP BY 1, 2
), zones AS (
  SELECT station_id, CASE WHEN zone IN (SELECT name FROM pg_timezone_names()) THEN zone ELSE 'UTC' END AS zone
  FROM stations
), local AS (
  SELECT s.*, CAST(timezone(coalesce(z.zone, 'UTC'), s.hour) AS DATE) AS day
  FROM stats s LEFT JOIN zones z USING (station_id)
)
SELECT station_id, day, CAST(count(*) AS INTEGER) AS hours,
       CAST(count(*) FILTER (WHERE aqi_mean > 50) AS INTEGER) AS exceed_hours, max(aqi_max) AS worst_aqi,
       {_label('max(aqi_max)')} AS worst_label
FROM local GROUP BY station_id, day"""

READ_MESSAGES_SQL = """
SELECT station_id, seq, topic, received_at, payload FROM messages WHERE suffix(topic, '/weather')"""

_NORMALIZED = f"""
WITH j AS (
  SELECT station_id, seq, received_at, payload,
         CASE WHEN json_valid(payload) AND json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
              THEN TRY_CAST(payload AS JSON) END AS doc
  FROM messages WHERE suffix(topic, '/weather')
), kv AS (
  SELECT *, list_reverse(json_keys(doc)) AS rk, list_reverse(json_extract(doc, '$.*')) AS rv FROM j WHERE doc IS NOT NULL
), raw AS (
  SELECT station_id, seq, received_at, {_RAW['temperature']} AS r_t, {_RAW['humidity']} AS r_h, {_RAW['pm25']} AS r_p,
         {_last('ts')} AS r_ts
  FROM kv
), norm AS (
  SELECT station_id, seq,
         CASE WHEN {_finite(_number('r_ts'))} AND {_number('r_ts')} = floor({_number('r_ts')})
                   AND abs({_number('r_ts')}) <= 253402300799 THEN to_timestamp({_number('r_ts')})
              ELSE received_at END AS ts,
         {_number('r_t')} AS temperature, {_number('r_h')} AS humidity, {_number('r_p')} AS pm25
  FROM raw
)"""

NORMALIZE_READINGS_SQL = _NORMALIZED + "\nSELECT * FROM norm"

VALID_READINGS_SQL = _NORMALIZED + f"""
SELECT * FROM norm WHERE {_finite('temperature')} AND {_finite('humidity')} AND {_finite('pm25')}"""

STATION_UPTIME_SQL = """
WITH s AS (SELECT station_id, min(CASE WHEN interval_s >= 1 THEN interval_s ELSE 3 END) AS i, CAST(min(installed_at) AS DATE) AS d
           FROM stations GROUP BY 1),
m AS (SELECT station_id, CAST(received_at AS DATE) AS day, epoch(date_trunc('second', received_at) - date_trunc('day', received_at)) AS sec
      FROM messages WHERE received_at IS NOT NULL),
f AS (SELECT station_id, day, count(DISTINCT floor(sec / coalesce(i, 3))) AS filled FROM m LEFT JOIN s USING (station_id) GROUP BY 1, 2),
g AS (SELECT station_id, coalesce(i, 3) AS i, least(d, first) AS start
      FROM s FULL JOIN (SELECT station_id, min(day) AS first FROM f GROUP BY 1) USING (station_id))
SELECT station_id, day, CAST(ceil(86400.0 / i) AS INTEGER) AS slots, CAST(coalesce(filled, 0) AS INTEGER) AS filled,
       coalesce(filled, 0) / ceil(86400.0 / i) AS uptime
FROM g JOIN (SELECT DISTINCT day FROM m) days ON start IS NULL OR day >= start LEFT JOIN f USING (station_id, day)"""
