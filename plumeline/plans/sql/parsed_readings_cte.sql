-- Distinct landed records of the processed endpoint, typed; timestamp NULL when absent or invalid.
WITH landed AS (
  SELECT DISTINCT ON (pull_id, pos) pull_id, pos, pulled_at, requested_sn, requested_day, record
  FROM reading_pulls
),
decoded AS (
  SELECT pull_id, pos, pulled_at AT TIME ZONE 'UTC' AS pulled_at, requested_sn, requested_day, record,
         json(record) AS r
  FROM landed
),
leaves AS (
  SELECT pull_id, pos, pulled_at, requested_sn, requested_day, record,
         coalesce(r->>'sn', requested_sn) AS sn,
         r->>'timestamp' AS raw_timestamp,
         r->'geo'->>'lat' AS geo_lat, r->'geo'->>'lon' AS geo_lon,
         r->>'pm1' AS pm1, r->>'pm25' AS pm25, r->>'pm10' AS pm10, r->>'co' AS co, r->>'no' AS "no",
         r->>'no2' AS no2, r->>'o3' AS o3, r->'met'->>'rh' AS rh, r->'met'->>'temp' AS "temp"
  FROM decoded
),
typed AS (
  SELECT pull_id, pos, pulled_at, requested_sn, requested_day, record, sn, raw_timestamp,
         CASE WHEN regexp_matches(raw_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(raw_timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS "timestamp",
         CASE WHEN regexp_matches(trim(geo_lat), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(geo_lat) AS DOUBLE) END AS geo_lat,
         CASE WHEN regexp_matches(trim(geo_lon), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(geo_lon) AS DOUBLE) END AS geo_lon,
         CASE WHEN regexp_matches(trim(pm1), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(pm1) AS DOUBLE) END AS pm1,
         CASE WHEN regexp_matches(trim(pm25), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(pm25) AS DOUBLE) END AS pm25,
         CASE WHEN regexp_matches(trim(pm10), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(pm10) AS DOUBLE) END AS pm10,
         CASE WHEN regexp_matches(trim(co), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(co) AS DOUBLE) END AS co,
         CASE WHEN regexp_matches(trim("no"), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim("no") AS DOUBLE) END AS "no",
         CASE WHEN regexp_matches(trim(no2), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(no2) AS DOUBLE) END AS no2,
         CASE WHEN regexp_matches(trim(o3), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(o3) AS DOUBLE) END AS o3,
         CASE WHEN regexp_matches(trim(rh), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(rh) AS DOUBLE) END AS rh,
         CASE WHEN regexp_matches(trim("temp"), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim("temp") AS DOUBLE) END AS "temp"
  FROM leaves
),
parsed AS (SELECT * FROM typed WHERE "timestamp" IS NOT NULL),
guarded AS (
  SELECT pull_id, pos, pulled_at, requested_sn, requested_day, sn, "timestamp", geo_lat, geo_lon,
         CASE WHEN pm1 BETWEEN 0 AND 1000 THEN pm1 END AS pm1,
         CASE WHEN pm25 BETWEEN 0 AND 1000 THEN pm25 END AS pm25,
         CASE WHEN pm10 BETWEEN 0 AND 1000 THEN pm10 END AS pm10,
         co, "no", no2, o3, rh, "temp"
  FROM parsed
)
