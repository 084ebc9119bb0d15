"""Expected-result SQL (DuckDB dialect) stating what the graph jobs return, used as test oracles."""

EDGES_ON_PATH_SQL = """
SELECT edge_id, src, dst, lower(trim(path)) AS label FROM links WHERE lower(trim(path)) IN ('read', 'both')"""

PATH_NODES_SQL = """
SELECT DISTINCT node_id FROM (
  SELECT src AS node_id FROM links WHERE lower(trim(path)) IN ('read', 'both')
  UNION ALL SELECT dst FROM links WHERE lower(trim(path)) IN ('read', 'both')
) WHERE node_id IS NOT NULL"""

RESOLVE_EDGES_SQL = """
SELECT l.edge_id, l.src, l.dst, l.path, lower(s.cat) AS src_cat, s.name AS src_name, lower(d.cat) AS dst_cat,
       d.name AS dst_name
FROM links l JOIN components s ON s.node_id = l.src JOIN components d ON d.node_id = l.dst"""

DESCRIBE_NODES_SQL = """
SELECT node_id, lower(cat) AS cat,
       CASE lower(cat) WHEN 'net' THEN 'Networking & Delivery' WHEN 'compute' THEN 'Compute' WHEN 'storage' THEN 'Storage'
            WHEN 'db' THEN 'Database' WHEN 'intg' THEN 'App Integration' WHEN 'search' THEN 'Search & Analytics'
            WHEN 'actor' THEN 'Actor' WHEN 'misc' THEN 'Domain' END AS cat_name,
       name, service, responsibility, scaling, tech
FROM components"""

INCIDENT_EDGES_SQL = """
SELECT edge_id, src, dst, path,
       CASE WHEN src = 'global.dns' AND dst = 'global.dns' THEN 'both' WHEN src = 'global.dns' THEN 'src' ELSE 'dst' END
         AS touches
FROM links WHERE src = 'global.dns' OR dst = 'global.dns'"""

NEIGHBORS_SQL = """
WITH e AS (
  SELECT src AS a, dst AS b, 1 AS fwd FROM links UNION ALL SELECT dst, src, 0 FROM links
)
SELECT a AS node_id, b AS neighbor_id, count(*) FILTER (WHERE fwd = 1) AS out_edges,
       count(*) FILTER (WHERE fwd = 0) AS in_edges
FROM e WHERE a <> b AND a IN (SELECT node_id FROM components) AND b IN (SELECT node_id FROM components)
GROUP BY a, b"""

UNCONNECTED_NODES_SQL = """
SELECT node_id FROM components WHERE node_id <> 'global.dns' AND node_id NOT IN (
  SELECT dst FROM links WHERE src = 'global.dns' AND dst IS NOT NULL
  UNION SELECT src FROM links WHERE dst = 'global.dns' AND src IS NOT NULL)"""

_HOPS = """
WITH v AS (SELECT DISTINCT trace_id, step, node_id FROM traces WHERE node_id IS NOT NULL),
hops AS (
  SELECT trace_id, step, lag(node_id) OVER (PARTITION BY trace_id ORDER BY step) AS prev_node, node_id FROM v
)"""

TRACE_HOPS_SQL = _HOPS + "\nSELECT trace_id, step, prev_node, node_id FROM hops WHERE prev_node IS NOT NULL"

_MATCHED = _HOPS + """, m AS (
  SELECT h.trace_id, h.step, h.prev_node, h.node_id,
         (SELECT min(edge_id) FROM links l WHERE l.src = h.prev_node AND l.dst = h.node_id) AS fwd,
         (SELECT min(edge_id) FROM links l WHERE l.src = h.node_id AND l.dst = h.prev_node) AS rev
  FROM hops h WHERE h.prev_node IS NOT NULL
), matched AS (
  SELECT trace_id, step, prev_node, node_id, coalesce(fwd, rev) AS edge_id,
         CASE WHEN fwd IS NOT NULL THEN 'forward' WHEN rev IS NOT NULL THEN 'reverse' ELSE 'none' END AS direction
  FROM m
)"""

MATCH_HOPS_SQL = _MATCHED + "\nSELECT * FROM matched"

TRACE_PATH_VALIDITY_SQL = _MATCHED + """
SELECT t.trace_id, coalesce(c.hops, 0) AS hops, coalesce(c.forward, 0) AS forward, coalesce(c.reverse, 0) AS reverse,
       coalesce(c.missing, 0) AS missing, coalesce(c.missing, 0) = 0 AS valid, t.duration_s
FROM (SELECT trace_id, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6::DOUBLE AS duration_s FROM traces GROUP BY trace_id) t
LEFT JOIN (
  SELECT trace_id, count(*) AS hops, count(*) FILTER (WHERE direction = 'forward') AS forward,
         count(*) FILTER (WHERE direction = 'reverse') AS reverse, count(*) FILTER (WHERE direction = 'none') AS missing
  FROM matched GROUP BY trace_id
) c USING (trace_id)"""

REACHABLE_NODES_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT src, dst FROM links
  WHERE lower(trim(path)) IN ('write', 'both') AND src IS NOT NULL AND dst IS NOT NULL
), walk(source, node_id, hops) AS (
  SELECT node_id, node_id, 0 FROM components WHERE lower(cat) = 'actor'
  UNION
  SELECT w.source, e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.node_id WHERE w.hops < 64
)
SELECT source, node_id, CAST(min(hops) AS INTEGER) AS hops FROM walk WHERE node_id <> source GROUP BY 1, 2"""

DOWNSTREAM_IMPACT_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
), walk(source, node_id, hops) AS (
  SELECT node_id, node_id, 0 FROM components
  UNION
  SELECT w.source, e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.node_id WHERE w.hops < 64
), best AS (
  SELECT source, node_id, min(hops) AS hops FROM walk WHERE node_id <> source GROUP BY 1, 2
)
SELECT c.node_id, coalesce(count(b.node_id), 0) AS downstream, CAST(coalesce(max(b.hops), 0) AS INTEGER) AS max_depth
FROM components c LEFT JOIN best b ON b.source = c.node_id GROUP BY c.node_id"""

GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT node_id FROM components
  UNION SELECT src FROM links WHERE src IS NOT NULL
  UNION SELECT dst FROM links WHERE dst IS NOT NULL
), e AS (
  SELECT src AS a, dst AS b FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION SELECT dst, src FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
), walk(start, node) AS (
  SELECT node_id, node_id FROM nodes
  UNION
  SELECT w.start, e.b FROM walk w JOIN e ON e.a = w.node
)
SELECT start AS node_id, min(node) AS component, count(*) AS size FROM walk GROUP BY start"""

SLOW_HOPS_SQL = """
WITH v AS (SELECT DISTINCT trace_id, step, node_id, ts FROM traces WHERE node_id IS NOT NULL),
h AS (
  SELECT lag(node_id) OVER w AS prev_node, node_id, epoch_us(ts) - lag(epoch_us(ts)) OVER w AS us
  FROM v WINDOW w AS (PARTITION BY trace_id ORDER BY step)
)
SELECT prev_node, node_id, count(*) AS hops, quantile_disc(us, 0.5) / 1000 AS median_ms, quantile_disc(us, 0.95) / 1000 AS p95_ms,
       sum(us) / 1000 AS total_ms
FROM h WHERE prev_node IS NOT NULL GROUP BY prev_node, node_id"""
