"""Reference SQL (DuckDB) for queries of the catalogue, used as test oracles.

Each statement restates a query's definition over views named like the
input tables; numbers are formed with the same operations as the Spark code
so that doubles compare exactly.
"""

# Lines split into trimmed fields, one final empty field dropped.
_FIELDS = r"""
WITH base AS (
  SELECT line_id, batch, file, value,
         list_transform(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ','),
                        lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS raw
  FROM track_lines
), fields AS (
  SELECT line_id, batch, file, value,
         CASE WHEN len(raw) > 0 AND raw[len(raw)] = '' THEN raw[1:len(raw) - 1] ELSE raw END AS f
  FROM base
), shaped AS (
  SELECT *, len(f) > 1 AND f[1] <> '' AND (len(f) - 1) % 3 = 0 AS shape_ok FROM fields
), pts AS (
  SELECT line_id, batch, f[1] AS traj_id, i AS seq,
         f[3 * i - 1] AS xs, f[3 * i] AS ys, f[3 * i + 1] AS ts
  FROM (SELECT *, unnest(range(1, (len(f) - 1) // 3 + 1)) AS i FROM shaped WHERE shape_ok)
), bad AS (
  SELECT DISTINCT line_id FROM pts
  WHERE NOT regexp_full_match(xs, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
     OR NOT regexp_full_match(ys, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
     OR NOT regexp_full_match(ts, '[+-]?[0-9]+')
     OR TRY_CAST(ts AS BIGINT) IS NULL
), points AS (
  SELECT line_id, batch, traj_id, CAST(seq AS INTEGER) AS seq,
         traj_id || '_' || CAST(seq AS VARCHAR) AS point_id,
         TRY_CAST(xs AS DOUBLE) AS x, TRY_CAST(ys AS DOUBLE) AS y, TRY_CAST(ts AS BIGINT) AS time
  FROM pts WHERE line_id NOT IN (SELECT line_id FROM bad)
)
"""

EXPLODE_POINTS_SQL = _FIELDS + "SELECT * FROM points"

REJECT_TRAJECTORY_LINES_SQL = _FIELDS + """
SELECT line_id, batch, file, value,
       CASE WHEN len(f) = 0 THEN 'empty'
            WHEN len(f) = 1 OR f[1] = '' THEN 'no_points'
            WHEN (len(f) - 1) % 3 <> 0 THEN 'field_count'
            ELSE 'bad_number' END AS reason
FROM shaped
WHERE NOT shape_ok OR line_id IN (SELECT line_id FROM bad)
"""

DATASET_EXTENT_SQL = _FIELDS + """
SELECT min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y FROM points
"""

TRAJECTORY_MBR_SQL = _FIELDS + """
SELECT batch, traj_id, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y,
       count(*) AS points, count(DISTINCT line_id) AS lines
FROM points GROUP BY batch, traj_id
"""

BATCH_EXTENT_SQL = _FIELDS + """
SELECT batch, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y,
       min(time) AS min_time, max(time) AS max_time, count(*) AS points,
       count(*) FILTER (WHERE NOT (x >= 115.47 AND x <= 117.18 AND y >= 39.45 AND y <= 40.60))
         AS outside
FROM points GROUP BY batch
"""

_NODES = r"""
WITH tagged AS (
  SELECT line_id, regexp_replace(value, '^\s+', '') AS v FROM osm_text
), node_lines AS (
  SELECT line_id, split_part(v, '>', 1) AS tag FROM tagged WHERE starts_with(v, '<node ')
), attrs AS (
  SELECT line_id,
    TRY_CAST(coalesce(nullif(regexp_extract(tag, '(^|\s)id\s*=\s*"([^"]*)"', 2), ''),
                      nullif(regexp_extract(tag, '(^|\s)id\s*=\s*''([^'']*)''', 2), '')) AS BIGINT)
      AS node_id,
    TRY_CAST(coalesce(nullif(regexp_extract(tag, '(^|\s)lon\s*=\s*"([^"]*)"', 2), ''),
                      nullif(regexp_extract(tag, '(^|\s)lon\s*=\s*''([^'']*)''', 2), '')) AS DOUBLE)
      AS lon,
    TRY_CAST(coalesce(nullif(regexp_extract(tag, '(^|\s)lat\s*=\s*"([^"]*)"', 2), ''),
                      nullif(regexp_extract(tag, '(^|\s)lat\s*=\s*''([^'']*)''', 2), '')) AS DOUBLE)
      AS lat,
    coalesce(TRY_CAST(coalesce(
      nullif(regexp_extract(tag, '(^|\s)version\s*=\s*"([^"]*)"', 2), ''),
      nullif(regexp_extract(tag, '(^|\s)version\s*=\s*''([^'']*)''', 2), '')) AS INTEGER), 0)
      AS version
  FROM node_lines
), nodes AS (
  SELECT node_id, arg_max(lon, (version, line_id)) AS lon, arg_max(lat, (version, line_id)) AS lat,
         max(version) AS version
  FROM attrs WHERE node_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
  GROUP BY node_id
)
"""

PARSE_OSM_NODES_SQL = _NODES + "SELECT node_id, lon, lat, version FROM nodes"

# Exhaustive nearest node per point id, ties to the smallest node id.
MATCH_EXHAUSTIVE_SQL = (
    _FIELDS.rstrip().rstrip(")").rstrip() + "\n)," + _NODES.strip()[len("WITH"):] + """
, pairs AS (
  SELECT p.point_id, n.node_id,
         sqrt((p.x - n.lon) * (p.x - n.lon) + (p.y - n.lat) * (p.y - n.lat)) AS distance
  FROM points p, nodes n
)
SELECT point_id, arg_min(node_id, (distance, node_id)) AS node_id, min(distance) AS distance
FROM pairs GROUP BY point_id
"""
)

# Widened quadtree leaves by prefix counts (bounds, depth 12, capacity 500,
# ext 0.01).
_QUAD_CTES = """
, cells AS (
  SELECT least(floor((x - 115.47) / (117.18 - 115.47) * 4096), 4095)::BIGINT AS ix,
         least(floor((y - 39.45) / (40.60 - 39.45) * 4096), 4095)::BIGINT AS iy
  FROM points WHERE x >= 115.47 AND x <= 117.18 AND y >= 39.45 AND y <= 40.60
), levels AS (
  SELECT d, ix >> (12 - d) AS cx, iy >> (12 - d) AS cy, count(*) AS n
  FROM cells, range(0, 13) r(d) GROUP BY ALL
), kids AS (
  SELECT o.d + 1 AS d, o.cx * 2 + k.kx AS cx, o.cy * 2 + k.ky AS cy
  FROM levels o, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) k(kx, ky)
  WHERE o.n > 500 AND o.d < 12
), leaves AS (
  SELECT k.d, k.cx, k.cy FROM kids k LEFT JOIN levels l USING (d, cx, cy)
  WHERE coalesce(l.n, 0) <= 500 OR k.d = 12
  UNION ALL
  SELECT d, cx, cy FROM levels WHERE d = 0 AND n <= 500
), rects AS (
  SELECT d, cx, cy,
         115.47::DOUBLE + cx * (117.18::DOUBLE - 115.47::DOUBLE) / pow(2.0, d) AS min_x,
         39.45::DOUBLE + cy * (40.60::DOUBLE - 39.45::DOUBLE) / pow(2.0, d) AS min_y,
         115.47::DOUBLE + (cx + 1) * (117.18::DOUBLE - 115.47::DOUBLE) / pow(2.0, d) AS max_x,
         39.45::DOUBLE + (cy + 1) * (40.60::DOUBLE - 39.45::DOUBLE) / pow(2.0, d) AS max_y
  FROM leaves
)
"""

_QUAD_SELECT = """
SELECT CASE WHEN d = 0 THEN 'r' ELSE 'r' || list_aggregate(list_transform(range(1, d + 1),
         lambda l: '-' || CASE ((cx >> (d - l)) % 2) * 2 + ((cy >> (d - l)) % 2)
                       WHEN 1 THEN 'nw' WHEN 3 THEN 'ne' WHEN 0 THEN 'sw' ELSE 'se' END),
         'string_agg', '') END AS pid,
       CAST(d AS INTEGER) AS depth, min_x, min_y, max_x, max_y,
       min_x - 0.01::DOUBLE AS x0, min_y - 0.01::DOUBLE AS y0,
       max_x + 0.01::DOUBLE AS x1, max_y + 0.01::DOUBLE AS y1
FROM rects
"""

QUADTREE_CELLS_SQL = _FIELDS + _QUAD_CTES + _QUAD_SELECT


_FIXES = """
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY fix_id
      ORDER BY received_at, device_id, traj_id, seq, x NULLS FIRST, y NULLS FIRST, time,
               speed_kmh NULLS FIRST) AS rn
    FROM gps_fixes)
  WHERE rn = 1
), counts AS (
  SELECT fix_id, count(*) AS deliveries, count(DISTINCT received_at) AS delivery_times
  FROM gps_fixes GROUP BY fix_id
), fixes AS (
  SELECT f.fix_id, device_id, traj_id, seq, x, y, time, speed_kmh, received_at,
         deliveries, delivery_times
  FROM firsts f JOIN counts c ON f.fix_id = c.fix_id
), judged AS (
  SELECT *, CASE WHEN x IS NULL OR y IS NULL THEN 'no_position'
                 WHEN x = 0 AND y = 0 THEN 'zero'
                 WHEN NOT (x >= 115.47 AND x <= 117.18 AND y >= 39.45 AND y <= 40.60)
                   THEN 'out_of_area' END AS reason
  FROM fixes
)
"""

CLEAN_FIXES_SQL = _FIXES + """
SELECT fix_id, device_id, traj_id, seq, x, y, time, speed_kmh, received_at, deliveries
FROM judged WHERE reason IS NULL
"""

QUARANTINE_FIXES_SQL = _FIXES + """
SELECT fix_id, device_id, traj_id, seq, x, y, received_at, reason
FROM judged WHERE reason IS NOT NULL
"""

FIX_QUALITY_REPORT_SQL = _FIXES + """
, per_row AS (
  SELECT device_id, count(*) AS rows, count(DISTINCT (fix_id, received_at)) AS deliveries
  FROM gps_fixes GROUP BY device_id
), per_fix AS (
  SELECT device_id, count(*) AS fixes,
         count(*) FILTER (WHERE delivery_times > 1) AS redelivered,
         count(*) FILTER (WHERE reason = 'no_position') AS no_position,
         count(*) FILTER (WHERE reason = 'zero') AS zero,
         count(*) FILTER (WHERE reason = 'out_of_area') AS out_of_area,
         count(*) FILTER (WHERE epoch(received_at) - time > 3600) AS late
  FROM judged GROUP BY device_id
)
SELECT r.device_id, r.rows, coalesce(f.fixes, 0) AS fixes, r.rows - r.deliveries AS copies,
       coalesce(redelivered, 0) AS redelivered, coalesce(no_position, 0) AS no_position,
       coalesce(zero, 0) AS zero, coalesce(out_of_area, 0) AS out_of_area,
       coalesce(late, 0) AS late
FROM per_row r LEFT JOIN per_fix f USING (device_id)
"""

READ_MATCH_RESULTS_SQL = r"""
WITH f AS (
  SELECT run, line_id,
         list_transform(string_split(value, ','), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS f
  FROM result_lines
), ok AS (
  SELECT run, line_id, f[1] AS point_id, CAST(f[2] AS BIGINT) AS node_id,
         CAST(f[3] AS DOUBLE) AS distance
  FROM f
  WHERE len(f) = 3 AND f[1] <> '' AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
)
SELECT run, point_id, arg_max(node_id, line_id) AS node_id, arg_max(distance, line_id) AS distance
FROM ok GROUP BY run, point_id
"""

# Partitioned nearest node per (batch, point_id): candidates are the nodes
# sharing a widened quadtree leaf (default parameters) with the point row;
# ties to the smallest node id.
MATCH_NODE_SQL = (
    _FIELDS.rstrip().rstrip(")").rstrip() + "\n)," + _NODES.strip()[len("WITH"):]
    + _QUAD_CTES + ", wide AS (" + _QUAD_SELECT + """)
, pairs AS (
  SELECT p.batch, p.point_id, n.node_id,
         sqrt((p.x - n.lon) * (p.x - n.lon) + (p.y - n.lat) * (p.y - n.lat)) AS distance
  FROM points p
  JOIN wide w ON p.x >= w.x0 AND p.x <= w.x1 AND p.y >= w.y0 AND p.y <= w.y1
  JOIN nodes n ON n.lon >= w.x0 AND n.lon <= w.x1 AND n.lat >= w.y0 AND n.lat <= w.y1
)
SELECT batch, point_id, arg_min(node_id, (distance, node_id)) AS node_id, min(distance) AS distance
FROM pairs GROUP BY batch, point_id
"""
)
