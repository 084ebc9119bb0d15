"""Expected-result SQL (DuckDB dialect) stating what the operations-log jobs return, used as test oracles."""

_ROUTED = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM requests
                 WHERE user_agent <> 'ELB-HealthChecker/2.0') WHERE rn = 1
), routed AS (
  SELECT *, CASE WHEN starts_with(split_part(coalesce(path, ''), '?', 1), '/guests/') THEN 'guest'
                 WHEN starts_with(split_part(coalesce(path, ''), '?', 1), '/host/') THEN 'host'
                 WHEN starts_with(split_part(coalesce(path, ''), '?', 1), '/payments/') THEN 'payment'
                 WHEN starts_with(split_part(coalesce(path, ''), '?', 1), '/search/') THEN 'search'
                 WHEN starts_with(split_part(coalesce(path, ''), '?', 1), '/listings/') THEN 'view' END AS service
  FROM r
)"""

ROUTE_REQUESTS_SQL = _ROUTED + """
SELECT request_id, cluster_id, ts, path, service, CASE WHEN service IS NULL THEN 404 END AS routed_status FROM routed"""

REQUEST_ERROR_RATES_SQL = _ROUTED + """
SELECT cluster_id, service, date_trunc('hour', ts) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status IS NULL OR status >= 500) AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status IS NULL OR status >= 500) / count(*) AS error_rate
FROM routed GROUP BY 1, 2, 3"""

APPROX_TOP_PATHS_SQL = """
SELECT template, hits FROM (
  SELECT regexp_replace(split_part(coalesce(path, ''), '?', 1), '[0-9]+', '{n}', 'g') AS template, count(*) AS hits
  FROM (SELECT request_id, any_value(path) AS path FROM requests GROUP BY request_id) GROUP BY 1
) ORDER BY hits DESC, template LIMIT 20"""

CAPACITY_REPORT_SQL = """
WITH m AS (
  SELECT cluster_id, lower(service) AS service, date_trunc('hour', ts) AS period,
         CASE WHEN lower(service) = 'update' THEN CAST(queue_depth AS DOUBLE) ELSE tasks * cpu_pct END AS load
  FROM metrics
  WHERE CASE WHEN lower(service) = 'update' THEN queue_depth IS NOT NULL ELSE cpu_pct IS NOT NULL AND NOT isnan(cpu_pct) END
), d AS (
  SELECT * FROM (VALUES ('view', 3), ('guest', 3), ('payment', 2), ('search', 4), ('host', 2), ('update', 2))
    AS t(service, desired_count)
)
SELECT cluster_id, service, period, count(*) AS samples, any_value(desired_count) AS desired_count,
       CAST(least(any_value(desired_count) * 4, greatest(any_value(desired_count),
            ceil(avg(load) / CASE WHEN service = 'update' THEN 100e0 ELSE 65e0 END))) AS INTEGER) AS needed_tasks
FROM m JOIN d USING (service) GROUP BY 1, 2, 3"""

_STATES = """
WITH p AS (
  SELECT target_id, request_id, any_value(ts) AS ts,
         coalesce(any_value(status) BETWEEN 200 AND 399, false) AS ok
  FROM requests WHERE user_agent = 'ELB-HealthChecker/2.0' AND target_id IS NOT NULL GROUP BY target_id, request_id
), runs AS (
  SELECT *, sum(CASE WHEN ok IS DISTINCT FROM prev_ok THEN 1 ELSE 0 END)
              OVER (PARTITION BY target_id ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS run
  FROM (SELECT *, lag(ok) OVER (PARTITION BY target_id ORDER BY ts, request_id) AS prev_ok FROM p)
), pos AS (
  SELECT *, row_number() OVER (PARTITION BY target_id, run ORDER BY ts, request_id) AS k FROM runs
), decided AS (
  SELECT *, CASE WHEN ok AND k >= 2 THEN 'healthy' WHEN NOT ok AND k >= 3 THEN 'unhealthy' END AS d FROM pos
), states AS (
  SELECT target_id, request_id, ts, ok,
         coalesce(last_value(d IGNORE NULLS) OVER (PARTITION BY target_id ORDER BY ts, request_id
                                                   ROWS UNBOUNDED PRECEDING), 'initial') AS state
  FROM decided
)"""

HEALTH_STATES_SQL = _STATES + "\nSELECT * FROM states"

TARGET_AVAILABILITY_SQL = _STATES + """
SELECT target_id, CAST(ts AS DATE) AS day, count(*) AS probes, count(*) FILTER (WHERE state = 'healthy') AS healthy,
       count(*) FILTER (WHERE state = 'healthy') / count(*) AS healthy_share,
       sum(CASE WHEN state <> coalesce(prev, 'initial') THEN 1 ELSE 0 END) AS flips
FROM (SELECT *, lag(state) OVER (PARTITION BY target_id ORDER BY ts, request_id) AS prev FROM states)
GROUP BY 1, 2"""

STREAM_HEALTH_STATES_SQL = _STATES + """
SELECT target_id, arg_max(ts, (ts, request_id)) AS ts, arg_max(state, (ts, request_id)) AS state
FROM states GROUP BY target_id"""
