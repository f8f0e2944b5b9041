"""SQL statements of the jobs' expected results, for tests.

Written in DuckDB's dialect, over the tables as views of the same names.

The statements restate what the jobs compute with a different engine and different arithmetic:
the parse uses DuckDB's own parsers behind the same grammar, and zones are assigned by a plain
SQL ray cast over every zone edge in exact decimal arithmetic, with no index. Tests run both and
compare the results.
"""

from __future__ import annotations

# Grammar of raw trip values, as in ``functions.parse``.
_TS_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"
_DOUBLE = r"\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*"
_LONG = r"\s*[+-]?[0-9]+\s*"

_PARSED_COLUMNS = [
    ("pickup_datetime", "ts"), ("dropoff_datetime", "ts"), ("passenger_count", "long"),
    ("trip_time_in_secs", "long"), ("trip_distance", "double"), ("pickup_longitude", "double"),
    ("pickup_latitude", "double"), ("dropoff_longitude", "double"),
    ("dropoff_latitude", "double"),
]


def _value(col: str, kind: str) -> str:
    missing = f"({col} IS NULL OR {col} = '')"
    if kind == "ts":
        return (f"CASE WHEN {missing} THEN TIMESTAMP '1970-01-01 00:00:00' ELSE "
                f"try_strptime(regexp_extract({col}, '{_TS_PREFIX}', 1), '%Y-%m-%d %H:%M:%S') END")
    if kind == "double":
        return (f"CASE WHEN {missing} THEN 0.0::DOUBLE WHEN regexp_full_match({col}, '{_DOUBLE}') "
                f"THEN TRY_CAST(trim({col}) AS DOUBLE) END")
    return (f"CASE WHEN {missing} THEN 0::BIGINT WHEN regexp_full_match({col}, '{_LONG}') "
            f"THEN TRY_CAST(trim({col}) AS BIGINT) END")


def _errors_sql() -> str:
    values = {c: _value(c, k) for c, k in _PARSED_COLUMNS}
    flags = ", ".join(
        f"CASE WHEN NOT ({c} IS NULL OR {c} = '') AND ({values[c]}) IS NULL THEN '{c}' END"
        for c, _ in _PARSED_COLUMNS)
    return f"list_filter([{flags}], lambda x: x IS NOT NULL)"


# Malformed raw column names of a trip row, in file order.
ERRORS_SQL = _errors_sql()


def _parsed_trips_sql() -> str:
    values = {c: _value(c, k) for c, k in _PARSED_COLUMNS}
    return f"""
SELECT hack_license AS license,
       {values['pickup_datetime']} AS pickup_ts,
       {values['dropoff_datetime']} AS dropoff_ts,
       {values['pickup_longitude']} AS pickup_lon,
       {values['pickup_latitude']} AS pickup_lat,
       {values['dropoff_longitude']} AS dropoff_lon,
       {values['dropoff_latitude']} AS dropoff_lat,
       {values['trip_distance']} AS distance_miles,
       {values['trip_time_in_secs']} AS trip_secs,
       CAST(hour({values['pickup_datetime']}) AS BIGINT) AS pickup_hour,
       {values['passenger_count']} AS passengers,
       src_file,
       {ERRORS_SQL} AS errors
FROM trip_records"""


# Every raw trip row, typed, with the malformed columns named.
PARSED_TRIPS_SQL = _parsed_trips_sql()

TRIP_COLUMNS_SQL = ("license, pickup_ts, dropoff_ts, pickup_lon, pickup_lat, dropoff_lon, "
                    "dropoff_lat, distance_miles, trip_secs, pickup_hour, passengers, src_file")

# Parsed trips without malformed values and without an empty-string licence.
VALID_TRIPS_SQL = f"""
SELECT {TRIP_COLUMNS_SQL} FROM ({PARSED_TRIPS_SQL}) p
WHERE len(errors) = 0 AND license IS DISTINCT FROM ''"""


def with_valid(select: str) -> str:
    """``select`` reading the view ``valid`` of valid trips."""
    return f"WITH valid AS ({VALID_TRIPS_SQL})\n{select}"


def _zone_points_sql(doc: str) -> str:
    """Zone of every distinct trip end point, by a ray cast in exact decimals."""
    dec = "DECIMAL(18,12)"
    return f"""
zone_feats AS (
  SELECT i AS position, json_extract(body, '$.features[' || i || ']') AS f
  FROM (SELECT body, unnest(range(CAST(json_array_length(body, '$.features') AS BIGINT))) AS i
        FROM boundary_docs WHERE doc_name = '{doc}')),
zone_polys AS (
  SELECT position, json_extract_string(f, '$.properties.name') AS name,
         TRY_CAST(json_extract(f, '$.properties.cartodb_id') AS INTEGER) AS cartodb_id,
         json_extract_string(f, '$.geometry.type') AS gtype,
         json_extract(f, '$.geometry.coordinates') AS coords
  FROM zone_feats),
zone_parts AS (
  SELECT position, name, cartodb_id, 0 AS part, coords AS poly FROM zone_polys
  WHERE gtype = 'Polygon'
  UNION ALL
  SELECT position, name, cartodb_id, k AS part, json_extract(coords, '$[' || k || ']') AS poly
  FROM (SELECT *, unnest(range(CAST(json_array_length(coords) AS BIGINT))) AS k
        FROM zone_polys WHERE gtype = 'MultiPolygon')),
zone_rings AS (
  SELECT position, name, cartodb_id, part, r, json_extract(poly, '$[' || r || ']') AS ring
  FROM (SELECT *, unnest(range(CAST(json_array_length(poly) AS BIGINT))) AS r FROM zone_parts)),
zone_vertices AS (
  SELECT position, name, cartodb_id, part, r, v, CAST(json_array_length(ring) AS BIGINT) AS n,
         CAST(json_extract(ring, '$[' || v || '][0]') AS {dec}) AS x,
         CAST(json_extract(ring, '$[' || v || '][1]') AS {dec}) AS y
  FROM (SELECT *, unnest(range(CAST(json_array_length(ring) AS BIGINT))) AS v FROM zone_rings)),
zone_edges AS (
  SELECT a.position, a.name, a.cartodb_id, a.part, a.r,
         a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM zone_vertices a JOIN zone_vertices b
    ON a.position = b.position AND a.part = b.part AND a.r = b.r AND b.v = (a.v + 1) % a.n),
ring_areas AS (
  SELECT position, part, r, abs(sum(x1 * y2 - x2 * y1)) / 2 AS a
  FROM zone_edges GROUP BY position, part, r),
zone_areas AS (
  SELECT position, sum(CASE WHEN r = 0 THEN a ELSE -a END) AS area
  FROM ring_areas GROUP BY position),
zone_ranked AS (
  SELECT p.position, p.name, row_number() OVER (
           ORDER BY p.cartodb_id ASC NULLS LAST, z.area DESC, p.position) AS rank
  FROM (SELECT DISTINCT position, name, cartodb_id FROM zone_polys
        WHERE gtype IN ('Polygon', 'MultiPolygon')) p
  JOIN zone_areas z USING (position)),
trip_points AS (
  SELECT DISTINCT x, y FROM (
    SELECT pickup_lon AS x, pickup_lat AS y FROM valid
    UNION ALL SELECT dropoff_lon, dropoff_lat FROM valid)
  WHERE isfinite(x) AND isfinite(y) AND abs(x) < 1e6 AND abs(y) < 1e6),
point_edge AS (
  SELECT p.x, p.y, e.position,
         (e.x2 - e.x1) * (CAST(p.y AS {dec}) - e.y1)
           - (e.y2 - e.y1) * (CAST(p.x AS {dec}) - e.x1) AS o,
         e.x1, e.y1, e.x2, e.y2, CAST(p.x AS {dec}) AS px, CAST(p.y AS {dec}) AS py
  FROM trip_points p JOIN zone_edges e
    ON CAST(p.y AS {dec}) BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
   AND NOT (e.x1 = e.x2 AND e.y1 = e.y2)),
point_zone_flags AS (
  SELECT x, y, position,
         sum(CASE WHEN (y1 > py) <> (y2 > py) AND o * sign(y2 - y1) > 0 THEN 1 ELSE 0 END)
           AS crossings,
         max(CASE WHEN o = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                  THEN 1 ELSE 0 END) AS on_edge
  FROM point_edge GROUP BY x, y, position),
point_zone AS (
  SELECT f.x, f.y, arg_min(z.name, z.rank) AS zone
  FROM point_zone_flags f JOIN zone_ranked z USING (position)
  WHERE f.crossings % 2 = 1 AND f.on_edge = 0
  GROUP BY f.x, f.y)"""


def with_zoned(select: str, doc: str = "zones_borough.geojson") -> str:
    """``select`` reading ``valid`` and ``zoned`` (valid trips with pickup and drop-off zone)."""
    return f"""WITH valid AS ({VALID_TRIPS_SQL}),
{_zone_points_sql(doc)},
zoned AS (
  SELECT v.*, coalesce(pz.zone, 'NA') AS pickup_zone, coalesce(dz.zone, 'NA') AS dropoff_zone
  FROM valid v
  LEFT JOIN point_zone pz ON v.pickup_lon = pz.x AND v.pickup_lat = pz.y
  LEFT JOIN point_zone dz ON v.dropoff_lon = dz.x AND v.dropoff_lat = dz.y)
{select}"""


SPEED_EXPR = ("CASE WHEN trip_secs <> 0 THEN distance_miles * 1.60934e0 "
              "/ (trip_secs / 3600.0e0) END")
DURATION_SECS_EXPR = "CAST(epoch(dropoff_ts) - epoch(pickup_ts) AS BIGINT)"
DURATION_HOURS_EXPR = f"CAST(trunc({DURATION_SECS_EXPR} / 3600.0e0) AS BIGINT)"
EPOCH_DAY_EXPR = "CAST(CAST(pickup_ts AS DATE) - DATE '1970-01-01' AS BIGINT)"

# Trips that feed the speed report: moving, same named zone at both ends, under 90 km/h.
SPEED_CAPPED_SELECT = f"""
SELECT license, pickup_ts, pickup_zone AS zone, distance_miles, trip_secs,
       {SPEED_EXPR} AS speed_kmh, pickup_hour
FROM zoned
WHERE distance_miles <> 0 AND trip_secs <> 0 AND pickup_zone = dropoff_zone
  AND pickup_zone <> 'NA' AND isfinite({SPEED_EXPR}) AND {SPEED_EXPR} < 90"""

# Cleaned trips of known drivers, numbered in pickup order, and the waits between them.
TIMELINE_SELECT = f"""
SELECT *, row_number() OVER (PARTITION BY license ORDER BY pickup_ts, dropoff_ts, pickup_lon,
         pickup_lat, dropoff_lon, dropoff_lat, distance_miles, trip_secs, pickup_hour,
         passengers, src_file) AS seq
FROM zoned
WHERE {DURATION_HOURS_EXPR} BETWEEN 0 AND 3
  AND pickup_lon <> 0 AND pickup_lat <> 0 AND dropoff_lon <> 0 AND dropoff_lat <> 0
  AND license IS NOT NULL AND license <> 'null'"""

WAITS_SELECT = f"""
SELECT a.license, a.seq, a.dropoff_zone AS zone,
       CAST(epoch(b.pickup_ts) - epoch(a.dropoff_ts) AS BIGINT) AS wait_secs,
       CAST(hour(a.dropoff_ts) AS BIGINT) AS dropoff_hour
FROM ({TIMELINE_SELECT}) a JOIN ({TIMELINE_SELECT}) b
  ON a.license = b.license AND b.seq = a.seq + 1"""
